"""Ranked lexical search with hashed max-sketches.

An index holds each document's terms and how often they occur.  For a search,
the impacts of a document's terms are folded into a short sketch: one number
for each slot, the greatest impact of all terms hashed there.  Looking up a
query's terms in the sketch gives an upper bound of the document's score, and
one matrix product does so for a batch of documents and queries.  Documents
are scored exactly in the order of their bounds until the next bound falls
below the scores already kept, so nothing that belongs to the answer is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.llm.rolling import BYTE_CODES, Rolling, text_bytes
from brightlake.llm.staging import staged
from brightlake.sources.tables import read_table

#: Slots of a sketch; more slots give closer bounds and cost memory and time.
SLOTS = 1024
#: Documents whose sketches are held at once.
DOCUMENTS_AT_ONCE = 1024
#: Queries searched in one pass over the index.
QUERIES_AT_ONCE = 1024
#: Bytes of a long text that are cut into terms at once.
PIECE = 1 << 20

#: Bytes as they are compared (only A-Z lower-cased), and which of them belong to terms: digits, letters and all of non-ASCII characters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def term_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each term of a text, in order; none for null."""
    data, found, start = text_bytes(text), [np.zeros(0, np.uint64)], 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and IN_TERM[data[end]]:
            end += 1
        piece = data[start:end]
        edges = np.flatnonzero(np.diff(IN_TERM[piece], prepend=False, append=False))
        found.append(Rolling(BYTE_CODES[LOWER[piece]]).between(edges[::2], edges[1::2], edges[1::2] - edges[::2]))
        start = end
    return np.concatenate(found)


def index(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``(key, n_terms, terms, counts)`` of each row: its number of terms, the distinct ones as hashes in ascending order, and their occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                counted = [np.unique(term_hashes(t.as_py()).view(np.int64), return_counts=True) for t in part.column(1)]
                ends = pa.array(np.cumsum([0, *(len(t) for t, _ in counted)]), pa.int32())
                terms, counts = (pa.array(np.concatenate([c[i] for c in counted])) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([c.sum() for _, c in counted], pa.int64()), pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, counts)],
                    ["key", "n_terms", "terms", "counts"])

    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_terms long, terms array<long>, counts array<long>")


class Queries:
    """A batch of queries over one vocabulary of term hashes."""

    def __init__(self, rows: pa.Table):
        self.names = rows["key"].combine_chunks()
        self.terms = [np.asarray(t, np.int64) for t in rows["terms"].to_pylist()]
        self.repeats = [np.asarray(c, np.int64) for c in rows["counts"].to_pylist()]
        self.vocabulary = np.unique(np.concatenate(self.terms))
        self.places = [np.searchsorted(self.vocabulary, t) for t in self.terms]

    def places_in(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` the vocabulary holds, and where."""
        place = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[place] == terms)
        return known, place[known]

    def weigh(self, weights: np.ndarray) -> None:
        """Set the vocabulary's weights; a query's repeated terms count as often as they occur."""
        self.weights = [weights[p] * r for p, r in zip(self.places, self.repeats)]
        self.slots = np.zeros((SLOTS, len(self.terms)))
        for i, (terms, weight) in enumerate(zip(self.terms, self.weights)):
            np.add.at(self.slots[:, i], terms % SLOTS, weight)


def documents_with(indexed: DataFrame, queries: Queries) -> np.ndarray:
    """For each term of the queries' vocabulary, the number of documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(queries.vocabulary), np.int64)
        for batch in batches:
            _, place = queries.places_in(batch.column(0).flatten().to_numpy())
            count += np.bincount(place, minlength=len(count))
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held])], ["place", "documents"])

    counted = indexed.select("terms").mapInArrow(run, "place long, documents long").groupBy("place").agg(F.sum("documents").alias("documents")).toArrow()
    held = np.zeros(len(queries.vocabulary), np.int64)
    held[counted["place"].to_numpy()] = counted["documents"].to_numpy()
    return held


def term_weights(documents: int, held: np.ndarray) -> np.ndarray:
    """Whole-number weights that fall with the number of documents holding a term."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How much each term counts in its document, from its occurrences and the document's length against the mean."""
    scale = 100 - 25 + (25 * lengths * documents) // max(terms, 1)
    return (1_000_000_000 * counts) // (1000 * counts + 12 * scale)


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.ids = [np.zeros(0, np.int64) for _ in queries.terms]
        self.scores = [np.zeros(0, np.int64) for _ in queries.terms]
        self.floor = np.ones(len(queries.terms), np.int64)

    def take(self, ids: np.ndarray, document: np.ndarray, terms: np.ndarray, impact: np.ndarray) -> None:
        """Search documents ``ids``; the other arrays hold one entry for each document's distinct term."""
        sketch = np.zeros((len(ids), SLOTS))
        np.maximum.at(sketch, (document, terms % SLOTS), impact)
        bounds = sketch @ self.queries.slots * (1 + 1e-9)
        known, place = self.queries.places_in(terms)
        width = len(self.queries.vocabulary)
        keys, impact = document[known] * width + place, impact[known]
        for query in np.flatnonzero(bounds.max(axis=0, initial=0) >= self.floor) if len(keys) else ():
            self._search(query, ids, bounds[:, query], keys, impact, width)

    def _search(self, query: int, ids: np.ndarray, bounds: np.ndarray, keys: np.ndarray, impact: np.ndarray, width: int) -> None:
        hopeful = np.flatnonzero(bounds >= self.floor[query])
        hopeful, at, size = hopeful[np.argsort(-bounds[hopeful])], 0, self.k
        while at < len(hopeful) and bounds[hopeful[at]] >= self.floor[query]:
            rows = hopeful[at:at + size]
            asked = rows[:, None] * width + self.queries.places[query]
            found = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            scores = np.where(keys[found] == asked, impact[found], 0) @ self.queries.weights[query]
            some = scores > 0
            all_ids, all_scores = np.append(self.ids[query], ids[rows[some]]), np.append(self.scores[query], scores[some])
            best = np.lexsort((all_ids, -all_scores))[:self.k]
            self.ids[query], self.scores[query] = all_ids[best], all_scores[best]
            if len(best) == self.k:
                self.floor[query] = max(1, self.scores[query][-1])
            at, size = at + size, size * 2


def search(indexed: DataFrame, asked: DataFrame, k: int = 20) -> DataFrame:
    """``(query, rank, doc_id, score)``: the ``k`` best documents with a score above 0 for each query; equal scores go by id.

    Both tables come from :func:`index` and should be staged; documents have
    whole-number ids.  Documents without an id count in the corpus figures but
    are not returned, and each of several rows with one id stands for itself.
    Queries without an id take no part; of several rows with one id, the
    greatest counts.  Terms are told apart by their 64-bit hashes.
    """
    spark = indexed.sparkSession
    figures = indexed.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    one_each = (asked.where("key is not null and n_terms > 0").groupBy("key")
                .agg(F.max(F.struct("terms", "counts")).alias("row")).select("key", "row.*"))
    one_each = staged(one_each, "lexical-queries")
    batches = -(-one_each.count() // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], f"query {asked.schema['key'].dataType.simpleString()}, doc_id long, score long")
    for number in range(batches):
        queries = Queries(one_each.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == number).toArrow())
        if len(queries.terms):
            queries.weigh(term_weights(figures["documents"], documents_with(indexed, queries)))
            found = found.unionByName(_best_of_parts(indexed, queries, k, figures["documents"], figures["terms"], found.schema))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def _best_of_parts(indexed: DataFrame, queries: Queries, k: int, documents: int, terms: int, schema) -> DataFrame:
    """The best documents of each query within each partition of the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                ids, lengths, hashes, counts = whole.slice(start, DOCUMENTS_AT_ONCE).columns
                document = np.repeat(np.arange(len(ids)), hashes.value_lengths().to_numpy())
                impact = impacts(counts.flatten().to_numpy(), lengths.to_numpy()[document], documents, terms)
                best.take(ids.to_numpy(), document, hashes.flatten().to_numpy(), impact)
        row = pa.array(np.repeat(np.arange(len(best.ids)), [len(x) for x in best.ids]))
        yield pa.RecordBatch.from_arrays([queries.names.take(row), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))], schema.names)

    return indexed.where("key is not null and n_terms > 0").select(F.col("key").cast("long"), "n_terms", "terms", "counts").mapInArrow(run, schema)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    documents = staged(index(read_table(spark, root, "documents"), "doc_id"), "lexical-index")
    items = index(read_table(spark, root, "benchmark"), "item_id")
    return search(documents, items).withColumnRenamed("query", "item_id")
