"""Lexical search, hard negatives and address rules against plain versions over small invented tables."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from brightlake.llm import lexical, negatives, url_rules
from tests.conftest import data_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(documents, items, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in documents]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    for item, text in items:
        found = []
        for doc, c in counted:
            scale = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * scale))
                        for t in TERM.findall((text or "").translate(SMALL)))
            if score > 0:
                found.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(found)[:k], 1):
            yield item, rank, doc, -score


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "PIECE", 50)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 5)
    monkeypatch.setattr(lexical, "DOCUMENTS_AT_ONCE", 16)
    monkeypatch.setattr(lexical, "SLOTS", 8)
    words = ["ant", "Bee", "été", "ÉTÉ", "x1", "straße", "猫", "o'clock", "a-b", "the", "the", "the"]
    chance = random.Random(5)
    documents = [(i, " ".join(chance.choices(words, k=chance.choice([1, 3, 30, 200])))) for i in range(120)]
    documents += [(200, None), (201, ""), (202, "..."), (203, "the"), (204, "the"), (205, "z" * 300)]
    items = [(i, " ".join(chance.choices(words, k=4))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, ""), (53, "z" * 300 + " the THE")]
    indexed = lexical.index(spark.createDataFrame(documents, "doc_id long, text string"), "doc_id").repartition(3).cache()
    asked = lexical.index(spark.createDataFrame(items, "item_id long, text string"), "item_id").cache()
    found = sorted(map(tuple, lexical.search(indexed, asked, 7).collect()))
    assert found == sorted(ranked(documents, items, 7)) and len(found) > 80
    assert lexical.search(indexed.limit(0), asked).count() == lexical.search(indexed, asked.limit(0)).count() == 0


def test_registered_search_ranks_the_benchmark(spark):
    root = os.path.join(data_root(), "odd")
    found = lexical.benchmark_matches(spark, root)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    documents = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    items = spark.read.parquet(f"{root}/benchmark.parquet").where("item_id < 6").select("item_id", "text").distinct().collect()
    assert sorted(map(tuple, found.where("item_id < 6").collect())) == sorted(ranked(documents, map(tuple, items), 20))


def mined(rows, anchors, percent=(80, 100)):
    rows = {i: (label, [int(x) for x in v]) for i, label, v in rows if label is not None and v is not None}
    for a in anchors:
        label, own = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, (other, v) in rows.items() if i != a and len(v) == len(own))
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            inside = [(n, i) for n, i, same in scores if not same and percent[0] * -p <= 100 * -n <= percent[1] * -p]
            for rank, (n, i) in enumerate(inside[:5], 1):
                yield a, positive, rank, i, -p, -n


@pytest.mark.parametrize("scale", [40, 1e8])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 4)
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(6, 12))
    rows = [(i, int(chance.integers(3)), [float(x) for x in np.floor(scale * (centres[i % 6] + 0.5 * chance.normal(size=12)))]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[0][2]) for i in range(40)]
    rows += [(400, 1, [0.0] * 12), (401, None, rows[1][2]), (402, 2, None), (403, 9, rows[2][2]), (410, 1, [5.0, 1.0]), (411, 2, [5.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    found = negatives.hard_negatives(table.unionByName(table.limit(5)), "vec_id % 10 = 0")
    anchors = [i for i, label, v in rows if i % 10 == 0 and label is not None and v is not None]
    expected = sorted(mined(rows, anchors))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 300
    assert negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_registered_negatives_equal_comparing_all_embeddings(spark):
    root = os.path.join(data_root(), "sf0.001")
    found = negatives.embedding_hard_negatives(spark, root)
    assert found.dtypes == [("anchor_id", "bigint"), ("positive_id", "bigint"), ("rank", "int"), ("negative_id", "bigint"),
                            ("positive_score", "bigint"), ("negative_score", "bigint")]
    rows = []
    for r in spark.read.parquet(f"{root}/embeddings.parquet").collect():
        usable = r.label is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)
        if usable:
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]))
    assert sorted(map(tuple, found.collect())) == sorted(mined(rows, [r[0] for r in rows if r[0] % 100 == 0]))


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(SMALL), match[2]) if match else ("", "")
    fitting = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


ADDRESSES = ["http://a.net/x", "http://A.NET", "https://example.net/en/1", "http://www.example.net/en/1?u=http://b.org/fr/", "http://example.net/de/", "x://my-net/",
             "http://example.com/de/9#top", "http://example.com/de", "http://notexample.com/de/", "http://m.org/fr/", "http://m.org/en/", None, "", "no address", "://net/", "a://b://net/",
             "http://net/", "http://ÄÖ.net/é", "http://a.net:80/", "http://a.net?x", "http://a.net#/"]


def test_rules_judge_addresses_without_links(spark):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(ADDRESSES * 2)], "page_id int, url string, Host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[2:] for r in url_rules.judge(pages, rules, spark.createDataFrame([], "src string, dst string")).collect()}
    assert found == {i: (*judged(u)[:3], judged(u)[3] or "allow") for i, u in enumerate(ADDRESSES * 2)}
    free = url_rules.judge(pages, rules.limit(0), spark.createDataFrame([], "src string, dst string"))
    assert free.where("verdict = 'allow' and rule is null").count() == len(ADDRESSES) * 2


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    links = {  # made-up pages: address -> markup that names another address of the same page
        "http://one.com/a#top": '<link rel="canonical" href="http://one.net/a">',
        "http://two.com/a": "<META HTTP-EQUIV=refresh content='0; URL=http://one.com/a'>",
        "http://three.com/a/b": "<link href=c rel='nofollow canonical'/>",
        "http://three.com/a/c": '<link rel=canonical href="//three.net/">',
        "http://four.com/": '<link rel=canonical href="http://four.net/"><meta http-equiv="refresh" content="5;url=http://example.net/en/">',
        "http://five.com/": '<!-- <link rel="canonical" href="http://one.net/a"> --><script>"<link rel=canonical href=http://one.net/a>"</script><link rel="next" href="http://one.net/a">',
        "http://one.com/fr/": "<p>canonical</p>", "http://m.org/fr/": '<link rel=canonical href="http://one.net/z">', "http://six.com/": None}
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(links.items())], "page_id int, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judge(pages.drop("html"), rules, url_rules.page_links(pages))
    assert {r.url for r in found.where("verdict = 'block'").collect()} == {"http://one.com/a#top", "http://two.com/a", "http://three.com/a/b", "http://three.com/a/c"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_verdicts_follow_the_rules(spark, folder):
    root = os.path.join(data_root(), folder)
    found = url_rules.page_verdicts(spark, root)
    assert found.dtypes == [("page_id", "bigint"), ("host", "string"), ("path", "string"), ("rule", "string"), ("verdict", "string")]
    expected = defaultdict(int)
    for r in spark.read.parquet(f"{root}/pages.parquet").collect():
        host, path, rule, ruling = judged(r.url)
        expected[r.page_id, host, path, rule, ruling or "allow"] += 1
    assert Counter(map(tuple, found.collect())) == Counter(expected)
