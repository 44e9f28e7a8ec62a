"""Removing long passages that repeat within and across documents.

A document is read as a path through the graph whose edges are windows of
consecutive words.  Neighbouring windows that share their smallest short word
group (the anchor) are compacted into one run, so the graph is held in about a
seventh of the rows.  Runs meet on their anchor through Spark joins.  Equal
runs are copies as a whole; only where runs with one anchor differ, that is
where paths branch, are single windows compared.  Everything found is named by
its place in the source text, and checked against that text before it is cut.

Aggregates are staged before they are joined: Spark splits the hot keys of a
join, here passages that very many documents share, only if both of its sides
come straight from a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.rolling import Rolling, text_bytes, word_hashes
from brightlake.llm.staging import staged, unused_name
from brightlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN_SCHEMA = "anchor long, span long, doc_id long, start int, windows int"
WINDOW_SCHEMA = "anchor long, span long, doc_id long, start int"
#: Documents whose results leave a task together.
DOCS_AT_ONCE = 256


class Passages:
    """Hashes of any span of one text's words."""

    def __init__(self, text: str | None):
        hashes = word_hashes(text_bytes(text))
        self.n = len(hashes)
        self.words = Rolling(hashes)

    def spans(self, start: np.ndarray, words: np.ndarray | int) -> np.ndarray:
        return self.words.between(start, start + words, words)

    def all_spans(self, words: int) -> np.ndarray:
        return self.words.between(slice(None, self.n + 1 - words), slice(words, None), words)


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its first smallest one."""
    best, at, have = values, np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        later = best[step:] < best[:-step]
        best, at, have = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step]), have + step
    return at


def window_runs(text: str | None, window_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash of all words, start and number of windows of each run of windows with one anchor."""
    passages = Passages(text)
    if passages.n < window_words:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32, np.int32))
    groups = passages.all_spans(anchor_words)
    anchors = _first_smallest(groups, window_words - anchor_words + 1)
    start = np.flatnonzero(np.diff(anchors, prepend=-1))
    windows = np.diff(start, append=len(anchors))
    spans = passages.spans(start, windows + window_words - 1)
    return groups[anchors[start]].view(np.int64), spans.view(np.int64), start.astype(np.int32), windows.astype(np.int32)


def _cells(column: pa.Array) -> Iterator:
    """A text column's values, or for each list of structs its fields as arrays (None for a null list)."""
    if not pa.types.is_list(column.type):
        yield from (x.as_py() for x in column)
        return
    inner = column.values
    fields = {f.name: inner.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(inner.type)}
    offsets, valid = column.offsets.to_pylist(), column.is_valid().to_pylist()
    for lo, hi, there in zip(offsets, offsets[1:], valid):
        yield {k: v[lo:hi] for k, v in fields.items()} if there else None


def _by_document(work: Callable[..., tuple[np.ndarray, ...]], names: list[str]) -> Callable:
    """A task that runs ``work`` on each row after its first column, and repeats that column beside each result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(i, DOCS_AT_ONCE)
                found = [work(*row) for row in zip(*map(_cells, batch.columns[1:]))]
                rows = np.repeat(np.arange(batch.num_rows), [len(x[0]) for x in found])
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([*columns[:2], batch.column(0).take(pa.array(rows)), *columns[2:]], names)

    return run


def repeated_passages(docs: DataFrame, window_words: int = 20, anchor_words: int = 6) -> DataFrame:
    """``(doc_id, start, words, span)``: passages made of windows whose words also start earlier.

    Earlier means in a smaller ``doc_id``, or sooner in the same document.
    ``span`` is the hash of the passage's words.  Documents without an id
    come before all others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    names = [c.split()[0] for c in RUN_SCHEMA.split(", ")]
    runs = texts.mapInArrow(_by_document(lambda text: window_runs(text, window_words, anchor_words), names), RUN_SCHEMA)
    common = staged(runs.select("anchor").groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    shared = staged(runs.join(common, "anchor"), "repeated-runs")

    place = F.struct("doc_id", "start")
    paths = staged(shared.groupBy("anchor", "span").agg(F.min(place).alias("first"), F.max("windows").alias("windows")), "repeated-paths")
    copies = (shared.join(paths.select("anchor", "span", "first"), ["anchor", "span"]).where(~place.eqNullSafe(F.col("first")))
              .select("doc_id", "start", (F.col("windows") + window_words - 1).alias("words"), "span"))

    branching = staged(paths.groupBy("anchor").count().where("count > 1").select("anchor"), "branching-anchors")
    places = (paths.join(branching, "anchor").groupBy(F.col("first.doc_id").alias("at_doc"))
              .agg(F.collect_list(F.struct("anchor", "first.start", "windows")).alias("runs")))

    def windows_of(text: str | None, wanted: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        passages, count = Passages(text), wanted["windows"]
        start = np.repeat(wanted["start"] - np.cumsum(count) + count, count) + np.arange(count.sum())
        inside = start + window_words <= passages.n
        anchor, start = np.repeat(wanted["anchor"], count)[inside], start[inside]
        return anchor, passages.spans(start, window_words).view(np.int64), start.astype(np.int32)

    names = [c.split()[0] for c in WINDOW_SCHEMA.split(", ")]
    windows = (texts.join(places, texts.doc_id.eqNullSafe(places.at_doc)).select("doc_id", "text", "runs")
               .mapInArrow(_by_document(windows_of, names), WINDOW_SCHEMA))
    firsts = windows.groupBy("anchor", "span").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    single = (windows.join(firsts, ["anchor", "span"]).where(~place.eqNullSafe(F.col("first")))
              .select("doc_id", "start", F.lit(window_words).alias("words"), "span"))
    return copies.unionByName(single)


def _with_passages(docs: DataFrame, window_words: int, into: str) -> DataFrame:
    """``docs`` with the list of each document's repeated passages in column ``into``."""
    at_doc = unused_name(docs, "at_doc")
    found = (repeated_passages(docs, window_words).groupBy(F.col("doc_id").alias(at_doc))
             .agg(F.collect_list(F.struct("start", "words", "span")).alias(into)))
    return docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found[at_doc]), "left").select(*docs.columns, into)


def covered_words(text: str | None, passages: dict[str, np.ndarray] | None) -> np.ndarray | None:
    """Which words of ``text`` the passages cover; None if there are none.

    A passage counts only if the text holds its words at that place.
    """
    if passages is None:
        return None
    source = Passages(text)
    start, words = passages["start"].astype(np.int64), passages["words"].astype(np.int64)
    fits = start + words <= source.n
    start, words = start[fits], words[fits]
    true = source.spans(start, words).view(np.int64) == passages["span"][fits]
    edges = np.bincount(start[true], minlength=source.n + 1) - np.bincount((start + words)[true], minlength=source.n + 1)
    return np.cumsum(edges[:-1]) > 0


def removed_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` for each row of ``docs(doc_id, text)``.

    Every word inside a window of ``window_words`` words that also starts
    earlier counts as removed.  The digest is that of the kept words joined by
    one space.  Null and empty texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, passages in zip(_cells(batch.column(1)), _cells(batch.column(2))):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                covered = covered_words(text, passages)
                kept = words if covered is None else list(compress(words, (~covered).tolist()))
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))] if rows else
                                             [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return (_with_passages(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), window_words, "passages")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string"))


def cut_text(text: str | None, passages: dict[str, np.ndarray] | None) -> str | None:
    """``text`` without the covered words and the white space after them; otherwise unchanged."""
    covered = covered_words(text, passages)
    if covered is None or not covered.any():
        return text
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(covered, prepend=True, append=True)).tolist()
    return "".join(text[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2])).rstrip()


def without_repeats(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` recounted.

    Documents that consist of repeats alone are dropped; all others stay, and
    texts without repeats are unchanged.
    """
    columns = docs.columns
    passages, had_words = unused_name(docs, "passages"), unused_name(docs, "had_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(map(cut_text, _cells(batch.column("text")), _cells(batch.column(passages))))
            cut = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield cut.select([*columns, had_words])

    marked = _with_passages(docs, window_words, passages).withColumn(had_words, F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    cut = marked.mapInArrow(run, marked.drop(passages).schema).where(~F.col(had_words) | (F.col("text") != "")).drop(had_words)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else cut


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of twenty or more words seen earlier."""
    return removed_passages(read_table(spark, root, "documents"))
