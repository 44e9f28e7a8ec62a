"""Hard negatives: rows of another label that are almost as close to an anchor as one of its own label.

Both searches, for an anchor's positives and for the negatives in a window
below each positive's score, are threshold joins.  A block of vectors keeps
an index over its leading dimensions only: where the norm of a vector's
remaining dimensions times the anchor's norm is below the threshold, they are
left out.  Scores gathered from the index plus the product of the remaining
norms bound the full score, and only pairs that can still reach the threshold
are scored exactly.  Thresholds start high and are lowered until the windows
of every anchor are full or searched to their lower end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.llm.staging import staged
from brightlake.llm.vectors import array_of, is_usable, packed, whole_numbers, whole_products
from brightlake.sources.tables import read_table

BLOCK_ROWS = 4096
ANCHOR_BLOCK = 256
#: How far thresholds are lowered at a time, as a share of the greatest score possible, and where they start.
STEP, START = 0.12, 0.5
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


class SuffixBounded:
    """A block of vectors, indexed as far as a threshold asks for."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = self._rest(self.vectors)

    @staticmethod
    def _rest(vectors: np.ndarray) -> np.ndarray:
        """Norms of the dimensions from each one on; the last column is 0."""
        squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
        return np.sqrt(np.column_stack([squares, np.zeros(len(vectors))]))

    def reaching(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each query and vector, whether their score can reach the query's threshold."""
        queries = queries[:, self.order]
        rest = self._rest(queries)
        norms = np.maximum(rest[:, 0], 1e-300)
        cut = (self.rest >= (thresholds / norms).min()).sum(axis=1).clip(max=self.vectors.shape[1])
        indexed = np.where(np.arange(self.vectors.shape[1]) < cut[:, None], self.vectors, 0)
        remaining = self.rest[np.arange(len(cut)), cut]
        slack = 1e-9 * norms[:, None] * self.rest[:, 0]
        return queries @ indexed.T + rest[:, cut] * remaining + slack >= thresholds[:, None]


def windows_below(scores: np.ndarray, percent: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole numbers between two percentages of each score; an empty window's lower end is out of reach."""
    hundreds, rest = np.divmod(scores, 100)
    low = hundreds * percent[0] - (-rest * percent[0]) // 100
    high = hundreds * percent[1] + rest * percent[1] // 100
    return np.where(low > high, HIGHEST, low), high


def first_in_windows(vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray,
                     k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(query, window, ids, scores)``: the ``k`` best allowed vectors with ``low <= score <= high`` for each query and window.

    ``low`` and ``high`` have one row for each query and one column for each window.
    """
    index = SuffixBounded(vectors)
    most = np.linalg.norm(queries, axis=1) * index.rest[:, 0].max()
    thresholds = np.where(allowed.sum(axis=1) <= k, -np.inf, np.minimum(START * most, high.max(axis=1)))
    active = np.arange(len(queries))
    while len(active):
        short = []
        for query, reaching in zip(active, index.reaching(queries[active], thresholds[active])):
            rows = np.flatnonzero(reaching & allowed[query])
            scores = whole_products(vectors[rows], queries[query])
            order = np.lexsort((ids[rows], -scores))
            rows, scores = rows[order], scores[order]
            inside = (scores >= low[query][:, None]) & (scores <= high[query][:, None])
            unfilled = (inside & (scores >= thresholds[query])).sum(axis=1) < k
            end = low[query][unfilled].min(initial=HIGHEST)
            if thresholds[query] > max(end, -most[query]):
                lower = thresholds[query] - STEP * most[query]
                thresholds[query] = max(lower if lower > 0 else -np.inf, end)
                short.append(query)
                continue
            for window, held in enumerate(inside):
                best = np.flatnonzero(held)[:k]
                yield query, window, ids[rows[best]], scores[best]
        active = np.array(short, np.int64)


def _best_in_windows(blocks: DataFrame, anchors: DataFrame, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """``(anchor_id, window, rank, vec_id, score)``: the ``k`` best rows for each anchor ``(vec_id, label, vector, dims, near)``.

    Without ``percent`` these are rows of the anchor's label; with it, rows of
    other labels in a window below each score in ``near``.  Every block of
    anchors visits every block of vectors, which gives ``k`` rows a window at most.
    """
    asked = packed(staged(anchors, "anchors"), ["dims"], ["vec_id", "label", "vector", "near"], ANCHOR_BLOCK)
    widths = blocks.groupBy("dims").agg(F.max("block").cast("long").alias("last"))
    sent = asked.join(widths, "dims").select("dims", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"),
                                             *(F.col(c).alias(f"anchor_{c}") for c in ("vec_id", "label", "vector", "near")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                ids, labels, vectors, anchor_ids, anchor_labels, queries, near = map(array_of, row)
                allowed = ((anchor_labels[:, None] == labels) == (percent is None)) & (anchor_ids[:, None] != ids)
                everything = np.full((len(queries), 1), LOWEST), np.full((len(queries), 1), HIGHEST)
                low, high = everything if percent is None else windows_below(near.reshape(len(queries), -1), percent)
                found = list(first_in_windows(vectors, ids, allowed, queries, low, high, k))
                sizes = [len(best) for _, _, best, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(anchor_ids[[q for q, *_ in found]], sizes)), pa.array(np.repeat([w for _, w, *_ in found], sizes)),
                     pa.array(np.concatenate([best for _, _, best, _ in found])), pa.array(np.concatenate([scores for *_, scores in found]))],
                    ["anchor_id", "window", "vec_id", "score"])

    found = (blocks.join(sent, ["dims", "block"]).select("vec_id", "label", "vector", "anchor_vec_id", "anchor_label", "anchor_vector", "anchor_near")
             .mapInArrow(run, "anchor_id long, window long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for whole-number vectors ``(vec_id, label, vector)``.

    ``anchors`` is a condition on ``vec_id``.  An anchor's positives are its
    best matches of the same label; its negatives for each of them are the
    best matches of other labels whose score lies between the two ``percent``
    of the positive's.  Equal scores go by id.  Rows with a null take no part,
    and vectors are compared with those of the same length.  An id given
    several times counts once, with its greatest row.
    """
    rows = vectors.where("vec_id is not null and label is not null and vector is not null")
    single = rows.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select(
        "vec_id", F.col("row.label").cast("long").alias("label"), "row.vector", F.size("row.vector").alias("dims"))
    single = staged(single, "labelled-vectors")
    blocks = staged(packed(single, ["dims"], ["vec_id", "label", "vector"], BLOCK_ROWS), "vector-blocks")
    chosen = single.where(anchors)
    near = staged(_best_in_windows(blocks, chosen.withColumn("near", F.array(F.lit(0).cast("long"))), positives), "positives").select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    scores = near.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda x: x["positive_score"]).alias("near"))
    missing = F.array_repeat(F.lit(LOWEST), positives - F.size("near"))
    asked = chosen.join(scores, chosen["vec_id"] == scores["anchor_id"]).select(*single.columns, F.concat("near", missing).alias("near"))
    return _best_in_windows(blocks, asked, negatives, percent).join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh label is moved on by one first, so that some close rows differ in label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").where(is_usable()).select("vec_id", label.alias("label"), whole_numbers("embedding").alias("vector"))
    return hard_negatives(rows, "vec_id % 100 = 0")
