"""Text operators against brute-force versions over small invented documents."""

import hashlib
import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from brightlake.llm import language_id, mixing, pieces, quality, simhash, substring
from brightlake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_docs(seed=5, n=60):
    """Made-up texts with copies, shared passages, nulls, empties, repeated rows and one long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Ünder", "the", "of"]
    shared = [rng.choice(words) for _ in range(45)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 19, 20, 80, 200]))) for _ in range(n)]
    texts[3] = " ".join(rng.choice(words) for _ in range(80))
    texts[7] = texts[3]
    texts[8] = texts[3] + " tail"
    for i in (10, 20, 30):
        texts[i] = texts[i] + "\n" + " ".join(shared) + "\t" + rng.choice(words)
    texts[40] = " ".join(["again"] * 70)
    texts[41] = " ".join(rng.choice(words) for _ in range(20_000))
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    return rows + [(n, None, None, None, None), (n + 1, "", None, None, 0), (n + 2, " \n\t", "en", "s1", 3), rows[5], (None, texts[3], "en", "s0", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_docs(), DOCS).repartition(3)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(spark, docs):
    rows = [r for r in invented_docs()]
    want = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    named = [r for r in found if r.doc_id is not None]
    assert all(int(r.fingerprint, 16) == want[r.doc_id] for r in named)
    group = {i: i for i in want}
    for _ in want:
        for a in want:
            for b in want:
                if (want[a] ^ want[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in named} == group


@pytest.mark.parametrize("crowd", [1, 64])
@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_are_complete_in_calm_and_crowded_places(spark, crowd, bits):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(10)}
    for p in list(prints)[:4]:
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    got = {(r.src, r.dst) for r in simhash.print_links(table, bits, crowd=crowd).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= bits}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 160)}}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns
    assert 3 in ids and 7 not in ids and ids[5] == 1


def test_different_texts_under_one_id_stay(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, first), (1, second), (1, second), (2, second), (3, third), (3, third), (4, first)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, first), (1, second), (3, third)]


def plain_repeats(rows):
    seen, found = {}, {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i:i + 20]), (doc_id, i)) != (doc_id, i):
                gone[i:i + 20] = [True] * 20
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        found[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return found


def test_repeated_passages_match_a_plain_search(docs):
    named = docs.where("doc_id is not null")
    found = substring.removed_passages(named).collect()
    want = plain_repeats(invented_docs())
    assert len(found) == named.count()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want
    assert want[7][1] and want[20][1] >= 45 and want[40][1]


def test_cut_texts_keep_their_layout(docs):
    named = docs.where("doc_id is not null")
    before = {r.doc_id: r.text for r in named.collect()}
    after = {r.doc_id: r for r in substring.without_repeats(named).collect()}
    want = plain_repeats(invented_docs())
    for doc_id, (n_words, removed, _) in want.items():
        if removed == 0:
            assert after[doc_id].text == before[doc_id]
        elif removed == n_words:
            assert doc_id not in after
        else:
            assert len(after[doc_id].text.split()) == n_words - removed and after[doc_id].n_chars == len(after[doc_id].text)


@pytest.mark.parametrize("work", [simhash.near_duplicates, substring.removed_passages, substring.without_repeats, mixing.interleave,
                                  simhash.keep_one_per_group, mixing.in_mixed_order])
def test_empty_tables_give_empty_results(spark, work):
    assert work(spark.createDataFrame([], DOCS)).count() == 0


CLASHING = ["passages", "at_doc", "had_words", "print", "component_id", "component", "count", "doc", "key", "shard", "places", "mix_slot", "mix_row",
            "of_source", "Quality_Score", "label", "pieces", "words", "start", "span"]


def test_columns_may_have_any_names(spark, docs):
    wide = docs.where("doc_id is not null").withColumns({c: F.lit(c) for c in CLASHING})
    labels = wide.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    kept = quality.keep_good(wide, labels, 0.0)
    assert kept.count() == wide.count()
    for work in (simhash.keep_one_per_group, substring.without_repeats, mixing.in_mixed_order):
        found = work(wide)
        assert found.columns == wide.columns and 0 < found.count() <= wide.count()
        assert found.select(*CLASHING).distinct().collect() == [tuple(CLASHING)]
    placed = mixing.interleave(wide)
    assert sorted(placed.columns) == sorted({*wide.columns, *mixing.ADDED}) and placed.where("mix_slot is null").count() == 0


def test_languages_are_told_apart(spark):
    """The two languages are made up from different syllables."""
    rng = random.Random(3)
    say = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "urg", "pfe"]}
    rows = [(i, " ".join("".join(rng.choice(say[lang]) for _ in range(3)) for _ in range(30)), lang)
            for i in range(80) for lang in [rng.choice(["aa", "bb"])]]
    odd = [(100, None, "aa"), (101, "", None), (102, "12 -- 7!", "aa"), (103, "имя", None), (None, "kato", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    filters = language_id.learn(table.where("doc_id < 60"))
    found = {r.doc_id: r for r in language_id.predict(table, filters).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert found[103].lang_pred in say and all(0 <= r.score <= 1 for r in found.values())
    assert language_id.learn(table.where("false")) is None
    assert {r.lang_pred for r in language_id.predict(table, None).collect()} == {"und"}


def test_false_positives_are_taken_off():
    slots = np.full((16, 1), 0b01000000, np.uint8)
    filters = language_id.Filters(["aa", "bb"], slots, np.array([0.0, 1.0]))
    assert language_id.identify("some words", filters)[0] == "aa"


def test_quality_is_learnt_and_scores_everything(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["plain", "words", "the", "of", "reading"]) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["BUY!!", "$$$", "NOW!!", "###"]) for _ in range(40))
    rows = [(i, good() if i % 3 else bad(), int(bool(i % 3))) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(table.select("doc_id", "text"), table.where("doc_id < 160").select("doc_id", "label"))
    found = quality.score(table.where("doc_id >= 160"), model).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in found)
    odd = spark.createDataFrame([(1, None, 0.1), (None, "", None), (2, "x" * 200_000, 2.0)], "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())
    assert quality.train(table, table.where("false").select("doc_id", "label")) is None
    assert [r.score for r in quality.score(odd, None).collect()] == [0.5] * 3


def test_quality_is_learnt_from_metadata_too(spark):
    rows = [(i, "the same words everywhere", None if i % 10 == 9 else 5000 if i % 2 else 3, i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, visits int, label int")
    model = quality.train(table, table.where("doc_id < 120").select("doc_id", "label"), metadata=["visits"])
    found = quality.score(table.where("doc_id >= 120"), model, metadata=["visits"]).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in found if r.visits is not None)
    assert all(0 <= r.score <= 1 for r in found)


def test_pairs_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    factors, values = rng.normal(size=(6, 4)), rng.normal(size=6)
    pairs = sum(factors[i] @ factors[j] * values[i] * values[j] for i in range(6) for j in range(i))
    score = quality._forward(np.zeros(6), factors, np.arange(6), values, np.array([0]))[0][0]
    assert np.isclose(score, 1 / (1 + np.exp(-pairs)))


@pytest.mark.parametrize("slots", [[1], [1, 1, 1], [500, 300, 150, 50], [7, 3, 1, 1, 1]])
def test_no_source_deviates_by_a_block(slots):
    order = mixing.schedule(slots)
    done = [0] * len(slots)
    for now, source in enumerate(order, 1):
        done[source] += 1
        assert all(abs(d - now * w / sum(slots)) < 1 for d, w in zip(done, slots))
    assert done == slots


@pytest.mark.parametrize("weights", [[1 / 3 ** 0.5, *[0.05] * 20], [0.3, *[0.7 / 99] * 99], [0.3, *[0.7 / 499] * 499]])
def test_long_mixes_keep_to_their_exact_weights(weights):
    target = weights[0] / sum(weights)
    done = 0
    for now, source in enumerate(islice(mixing.schedule(mixing.whole_shares(weights), [10 ** 9] * len(weights)), 50_000), 1):
        done += source == 0
        assert abs(done - now * target) < 1 + 1e-6


def test_many_sources_are_mixed_by_their_exact_weights(spark):
    rows = spark.range(16_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, -1).otherwise(F.col("id") % 100).cast("int").alias("source"))
    found = mixing.interleave(rows, {-1: 0.3, **{i: 0.007 for i in range(100)}}, block_rows=4)
    slots = sorted(r.mix_slot for r in found.where("source = -1 and mix_row = 0").collect())
    assert len(slots) == 1000 and all(abs(i - 0.3 * slot) < 1.01 for i, slot in enumerate(slots))


def test_mixed_documents_are_whole_and_in_proportion(spark):
    rows = [(i, "a" if i < 3000 else "b" if i < 4000 else None) for i in range(4200)]
    found = mixing.interleave(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 0.5, "b": 0.3, None: 0.2}, block_rows=8)
    table = sorted((r.mix_slot, r.mix_row, r.source or "", r.doc_id) for r in found.collect())
    assert sorted(r[3] for r in table) == list(range(4200))
    assert len({r[:2] for r in table}) == 4200
    share = Counter(r[2] for r in table[:800])
    assert abs(share["a"] - 400) <= 8 and abs(share["b"] - 240) <= 8 and abs(share[""] - 160) <= 8


def test_pieces_match_the_public_library(spark):
    import sentencepiece
    path = pieces.default_model()
    vocabulary, model = pieces.load_vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [r[1] for r in invented_docs()] + ["  two  blanks ", "tab\tand\r\nlines\n\n", "日本語 😀 é́", "\0", "aaaaaaaaab" * 9, "<s> <0x0A>"]
    rng = random.Random(8)
    texts += ["a" * 20_000, "".join(rng.choice("theranisoéw日") for _ in range(20_000)), "x " + "ther" * 40 + " y"]
    found = pieces.Encoder(vocabulary).encode(texts)
    assert [f.tolist() for f in found] == [model.encode(t or "") for t in texts]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, "a▁b"])], "doc_id long, text string, pieces int")
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in pieces.encode_column(rows, vocabulary).collect())
