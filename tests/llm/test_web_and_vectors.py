"""Archives, page texts and vector searches over small invented tables."""

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from brightlake.llm import embeddings, html_text, topk, warc


def test_archives_give_back_every_payload(spark, scratch_dir):
    long = "é" * 5000 + warc.VERSION + "x\r\n\r\n" + "y" * 3000
    pages = [(1, "http://a", "p" * 150), (2, None, "p" * 150), (3, "http://b\r\nX: 1", "short"), (4, "http://c", "short"), (5, "u", None),
             (6, "u", ""), (7, "ü", long), (8, "u", "\r\n\r\nHTTP/1.1"), (9, "u", long), (3, "http://b", "short")]
    path = f"{scratch_dir}/archive"
    warc.write_archive(spark.createDataFrame(pages, "record_id long, uri string, payload string"), path, chunk_bytes=1000)
    assert warc.read_chunks(spark, path).agg(F.max(F.octet_length("chunk"))).first()[0] == 1000
    found = sorted((int(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archive(spark, path).collect())
    first = {2: "1", 9: "7"}
    assert found == sorted((i, len((p or "").encode()), hashlib.sha256((p or "").encode()).hexdigest(),
                            "revisit" if i in first else "response", first.get(i)) for i, _, p in pages)


def test_an_empty_archive_is_empty(spark, scratch_dir):
    path = f"{scratch_dir}/empty-archive"
    warc.write_archive(spark.createDataFrame([], "record_id long, uri string, payload string"), path)
    assert warc.read_archive(spark, path).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><div class="post-%d"><h1>Head &amp; line</h1><p>First   <b>bold</b> text that is long enough.
<p>Second<br>part with more words in it.</p><script>var a = "</p>";</script><div class="ad">Buy</div></div>
<div id="comments"><p>A reader's long comment that should never be part of the article text at all.</p></div><aside>Side</aside><footer>End</footer></body></html>"""
TEXT = "Head & line First bold text that is long enough. Second part with more words in it."


def test_main_text_leaves_out_everything_around_it(spark):
    rows = [(i, f"http://host/{i}", PAGE % i, "old") for i in range(5)]
    rows += [(10, "http://host/x", None, None), (11, None, "", None), (12, "http://other/", "just text &lt;3", None), (13, "http://host/y", "<p>Alone</p>", None),
             (14, "http://host/z", "<div><p>unclosed", None)]
    found = {r.page_id: r for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(found[i].text == TEXT and found[i].n_chars == len(TEXT) for i in range(5))
    assert [found[i].text for i in range(10, 15)] == ["", "", "just text <3", "Alone", "unclosed"]


ARTICLE = "<p>An article's first paragraph, long enough to count.</p><p>And its second one, which is about as long.</p>"
ARTICLE_TEXT = "An article's first paragraph, long enough to count. And its second one, which is about as long."


@pytest.mark.parametrize("page", [
    f'<div class="content-sidebar-wrap"><div class="post">{ARTICLE}</div></div>',
    f'<div class="layout has-sidebar">{ARTICLE}</div>',
    f'<form id="aspnetForm"><nav><a>Menu</a></nav><div>{ARTICLE}</div><div class="site-footer"><p>{"Legal words. " * 40}</p></div></form>',
    f'<div class="widget"><article>{ARTICLE}</article></div><div id="comments"><article><p>{"A made-up comment. " * 40}</p></article></div>',
    f'<div class="sidebar"><main>{ARTICLE}</main></div><div class="cookie-notice"><p>{"We use cookies. " * 40}</p></div>'])
def test_wrappers_around_the_page_stay_open(page):
    assert " ".join(b.text for b in html_text.read_page(f"<body>{page}</body>").blocks) == ARTICLE_TEXT


def test_one_long_page_does_not_choose_for_its_host(spark):
    normal = f'<div class="page">{ARTICLE}<ul><li>One item</li></ul></div>'
    glossary = f'<div class="page"><ul>{"<li>A word and what it means.</li>" * 2000}</ul></div>'
    rows = [(i, f"http://host/{i}", glossary if i == 0 else normal) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert html_text.host_paths(pages.select(F.lit("host").alias("host"), "html")).collect() == [("host", "div.page", [], [])]
    assert {r.text for r in html_text.extract(pages).where("page_id > 0").collect()} == {f"{ARTICLE_TEXT} One item"}
    assert html_text.main_text(normal, "div.page>ul") == f"{ARTICLE_TEXT} One item"


def test_articles_in_several_containers_stay_whole():
    text = "The long part of the article. " * 30
    page = ('<body><div class="top"><a href="/">Start</a> <a href="/all">All pages</a></div><div class="content"><h1><a href="/x">Title</a></h1>'
            f'<div class="lead">{{lead}}</div><div class="text"><p>{text}</p></div><ul><li><a href="/s">Source</a></li></ul></div></body>')
    for lead in ("Short.", "A lead that says in a hundred characters what the article is about. " * 2):
        for winner in ("body>div.content>div.text", "body>div.content", "elsewhere", None):
            found = html_text.main_text(page.format(lead=lead), winner)
            assert found.startswith(f"Title {lead.strip()} {text.strip()}") and "Start" not in found
    assert found.endswith("Source")


def test_a_host_agrees_on_what_meaningless_names_hold(spark):
    # Made-up pages whose class names say nothing: a menu, a notice, the article with a title of its own, comments and teasers.
    def page(i):
        words = [f"Word{i}x{j} and more of it." for j in range(8)]
        comments = "".join(f'<div class="k{n}"><p>Reader {i} and {n} says {"a lot " * 30}</p></div>' for n in range(i % 4))
        return (f'<body><div class="a"><ul><li><a href="/{i}">Link {i}</a></li><li><a href="/all">Every page</a></li></ul></div><div class="b">We store data about you.</div>'
                f'<div class="c"><article><header><h1>Title {i}</h1></header><p>{words[0]}</p><div class="d"><p>{words[1]}</p></div><div class="b">Subscribe to hear more.</div>'
                f'<p>{words[2]}</p></article></div><div class="e">{comments}</div></body>'), f"Title {i} {words[0]} {words[1]} {words[2]}"
    rows = [(i, f"http://host/{i}", page(i)[0]) for i in range(12)]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: page(i)[1] for i in range(12)}
    assert "We store" in html_text.main_text(rows[3][2]) and "Reader 3" in html_text.main_text(rows[3][2])


@pytest.mark.parametrize("page, text", [
    ("<div>" * 100_000 + "<p>Deep down</p>", "Deep down"), ("<div class='comment'>" * 50_000 + "<p>Deep down", "Deep down"), ("<a " * 200_000, "<a " * 199_999 + "<a"),
    ("<p>x</b>" + "</i></div></table>" * 50_000, "x"), ('<div class=x">One</div><p title="a>b">two</p><p a=">three', 'One two three'), ("<" * 100_000, "<" * 100_000),
    ('<div class="post"><p>Text of the article.</p></div><div class="discussion"><p>Made-up comment.</p></div>', "Text of the article."), (None, ""), ("", "")])
def test_odd_markup_is_read_in_proportion_to_its_length(page, text):
    started = time.process_time()
    assert html_text.main_text(page) == text
    assert time.process_time() - started < 10


def test_pages_may_have_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "http://host/1", PAGE % 1, "a", "b", "c")], "page_id long, url string, html string, path string, host string, page_host string")
    assert html_text.extract(rows).collect() == [(1, "http://host/1", "a", "b", "c", TEXT, len(TEXT))]


def odd_vectors():
    """Random vectors in tight clusters, with copies and unusable rows."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.12 * (i % 5)).astype(np.float32).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[3][1], 1) for i in range(20)]
    return rows + [(500, None, 1), (501, [0.0] * 8, 1), (502, [float("nan")] * 8, 1), (503, [None] * 8, 1), (550, rows[3][1], None), (551, [], 0), (552, [1.0, 2.0], 0)]


def test_embedding_links_match_all_pairs(spark):
    rows = odd_vectors()
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows)
    usable = [r for r in rows if r[0] < 500]
    unit = np.array([r[1] for r in usable], np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    got = sum(found[r[0]].n_links for r in usable)
    assert 0.98 * near.sum() <= got <= near.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in (500, 501, 502, 503, 550, 551, 552))
    assert all(found[400 + i].component_id <= 3 for i in range(20))


def test_top_k_matches_all_scores(spark):
    usable = [(i, [int(np.floor(x * 256)) for x in v]) for i, v, _ in odd_vectors() if i < 500]
    table = spark.createDataFrame([*usable, (600, None), (None, [1] * 8), (601, [5, 6])], "vec_id long, vector array<int>")
    found = {}
    for r in topk.top_k(table, table.where("vec_id % 50 = 0 or vec_id = 601")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i, v in usable[::50]:
        scores = sorted((-int(np.dot(v, w)), j) for j, w in usable if j != i)[:5]
        assert found[i] == [(j, -s) for s, j in scores]
    assert 601 not in found


def test_links_count_for_both_ends(spark, monkeypatch):
    # Narrow searches miss many pairs from one side or the other.
    monkeypatch.setattr(embeddings, "TARGET_RECALL", 0.3)
    monkeypatch.setattr(embeddings, "CELL_ROWS", 4)
    rows = [(i, v, 0) for i, v, _ in odd_vectors() if i < 500]
    pairs = [(2 * i, v, i) for i, v, _ in rows] + [(2 * i + 1, (np.array(v) + 0.02).tolist(), i) for i, v, _ in rows]
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert sum(found.values()) % 2 == 0
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(spark.createDataFrame(pairs, "vec_id long, embedding array<float>, label int")).collect()}
    assert all(found[2 * i] == found[2 * i + 1] for i, _, _ in rows)


def test_top_k_takes_components_of_any_size(spark, scratch_dir):
    vectors = {i: [float(np.float32(x)) for x in v] for i, v in {0: [9e6, 1.5], 50: [-3e20, 2.0], 1: [9e6, 1.25], 2: [1.0, 0.0], 3: [-9e6, 0.0], 4: [3e37, -1.0]}.items()}
    spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/large/embeddings.parquet")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    clip = lambda n: max(-(1 << 63), min(n, (1 << 63) - 1))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.nearest_vectors(spark, f"{scratch_dir}/large").collect()}
    for q in (0, 50):
        scores = sorted((-clip(sum(x * y for x, y in zip(whole[q], w))), i) for i, w in whole.items() if i != q)
        assert [found[q, n + 1] for n in range(5)] == [(i, -s) for s, i in scores]


def test_empty_vector_tables(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, vector array<int>")
    assert topk.top_k(empty, empty).count() == 0
