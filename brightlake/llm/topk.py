"""Exact nearest vectors by inner product, with a table of pivot distances.

The distance of every vector to a few dozen pivots is computed once.  By the
triangle inequality, the largest difference between a query's and a
candidate's pivot distances is a lower bound of their own distance, and so
gives an upper bound of their inner product.  Candidates are evaluated in the
order of that bound, and a search ends as soon as the next bound falls below
the lowest score kept.  Nothing that could belong to the answer is passed over.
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

PIVOTS = 32
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 512
EVALUATED_AT_ONCE = 128
FOUND = "query_id long, vec_id long, score long"


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_of_block(query: np.ndarray, own: int, to_query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, to_vectors: np.ndarray,
                  squares: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's ``k`` best candidates but itself; ties go to the smaller id."""
    bound = (query @ query + squares - np.abs(to_vectors - to_query).max(axis=1) ** 2) / 2
    bound += 1e-6 * (1 + query @ query + squares)
    order = np.argsort(-bound)
    kept, scores, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    while at < len(order) and (len(scores) < k or bound[order[at]] >= scores[-1]):
        rows = order[at:at + EVALUATED_AT_ONCE]
        rows = rows[ids[rows] != own]
        kept, scores = np.append(kept, ids[rows]), np.append(scores, whole_products(vectors[rows], query))
        best = np.lexsort((kept, -scores))[:k]
        kept, scores, at = kept[best], scores[best], at + EVALUATED_AT_ONCE
    return kept, scores


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for tables ``(vec_id, vector)`` of whole-number vectors.

    Vectors are compared with those of the same length.  Rows with a null id
    or vector take no part, and a query id given several times counts once.
    Scores beyond 64 bits become the nearest 64-bit number.
    """
    stored = staged(candidates.where("vec_id is not null and vector is not null").select("vec_id", "vector", F.size("vector").alias("dims")), "top-k-vectors")
    chosen = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    pivots: dict[int, np.ndarray] = {n: np.array([r[0] for r in chosen if len(r[0]) == n], np.float64) for n in {len(r[0]) for r in chosen}}

    def distances(vectors: np.ndarray) -> np.ndarray:
        return pivot_distances(vectors, pivots.get(vectors.shape[1], np.zeros((1, vectors.shape[1]))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                table = distances(array_of(batch.column(3)[i]).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([table.ravel()])], [*batch.schema.names, "pivot_table"])

    blocks = packed(stored, ["dims"], ["vec_id", "vector"], CANDIDATE_BLOCK)
    measured = blocks.mapInArrow(measure, blocks.withColumn("pivot_table", F.array(F.lit(0.0))).schema)
    asked = staged(queries.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
                   .select("vec_id", "vector", F.size("vector").alias("dims")), "top-k-queries")
    widths = stored.groupBy("dims").agg(F.ceil(F.count("*") / CANDIDATE_BLOCK).cast("int").alias("blocks"))
    sent = (packed(asked, ["dims"], ["vec_id", "vector"], QUERY_BLOCK).join(widths, "dims")
            .select("dims", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)).alias("block"),
                    F.col("vec_id").alias("query_id"), F.col("vector").alias("query")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                ids, vectors, table, query_ids, queries_ = map(array_of, row)
                vectors, queries_ = vectors.astype(np.float64), queries_.astype(np.float64)
                table, squares = table.reshape(len(ids), -1), (vectors ** 2).sum(axis=1)
                found = [best_of_block(q, own, to_q, vectors, ids, table, squares, k)
                         for q, own, to_q in zip(queries_, query_ids, distances(queries_))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(x) for x, _ in found])), pa.array(np.concatenate([x for x, _ in found])),
                     pa.array(np.concatenate([x for _, x in found]))], ["query_id", "vec_id", "score"])

    found = (measured.join(sent, ["dims", "block"]).select("vec_id", "vector", "pivot_table", "query_id", "query").mapInArrow(search, FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, in whole numbers, of every fiftieth vector among all others."""
    vectors = read_table(spark, root, "embeddings").where(is_usable()).select("vec_id", whole_numbers("embedding").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
