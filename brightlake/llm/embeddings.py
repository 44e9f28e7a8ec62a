"""Near-duplicate embeddings with an inverted multi-index.

Vectors are cut into halves, and each half gets a codebook of its own.  A
vector is stored in the cell of the grid that its two nearest codes name.  A
search visits cells in the order of their distance, summed over both halves,
until pairs at the threshold are found with the target recall, and verifies
every vector there.  Exact copies are folded into one vector first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.components import connected_components
from brightlake.llm.staging import staged
from brightlake.llm.vectors import array_of, is_usable, packed
from brightlake.sources.tables import read_table

#: Vectors the codebooks are fitted on at most; every vector is indexed.
SAMPLE_ROWS = 8192
#: Vectors per cell of the grid that codebooks are sized for.
CELL_ROWS = 512
MOST_CODES = 512
BLOCK_ROWS = 1024
TARGET_RECALL = 0.999


def _squares(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (vectors ** 2).sum(axis=1)[:, None] + (codes ** 2).sum(axis=1) - 2 * vectors @ codes.T


def codebook(half: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``half``'s rows by k-means."""
    random = np.random.default_rng(11)
    centres = half[random.choice(len(half), min(codes, len(half)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(half, centres).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, half)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


class Grid:
    """Two codebooks, and how far beyond its nearest cell a search goes."""

    def __init__(self, sample: np.ndarray, codes: int, threshold: float):
        self.cut = sample.shape[1] // 2
        self.books = codebook(sample[:, :self.cut], codes), codebook(sample[:, self.cut:], codes)
        self.margin = self._margin(sample, threshold)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _squares(vectors[:, :self.cut], self.books[0]), _squares(vectors[:, self.cut:], self.books[1])

    def _margin(self, sample: np.ndarray, threshold: float) -> float:
        """The margin with which partners at exactly the threshold are found often enough."""
        random = np.random.default_rng(13)
        aside = random.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1)[:, None] * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        partners = threshold * sample + (1 - threshold ** 2) ** 0.5 * aside
        rows, beyond = np.arange(len(sample)), np.zeros(len(sample))
        for own, other in zip(self.distances(sample), self.distances(partners)):
            beyond += own[rows, other.argmin(axis=1)] - own.min(axis=1)
        return float(np.quantile(beyond, TARGET_RECALL)) + 1e-9

    def home(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.books[1]) + second.argmin(axis=1)

    def misses(self, vectors: np.ndarray, row: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """For each pair of a row of ``vectors`` and a cell, whether a search for that vector leaves the cell out."""
        first, second = self.distances(vectors)
        limit = first.min(axis=1) + second.min(axis=1) + self.margin
        own, other = np.divmod(cells, len(self.books[1]))
        return second[row, other] > limit[row] - first[row, own]

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The cells that a search for each vector visits, nearest first."""
        found = []
        for first, second in zip(*self.distances(vectors)):
            rows, columns = np.argsort(first), np.argsort(second)
            limit = first[rows[0]] + second[columns[0]] + self.margin
            ends = np.searchsorted(second[columns], limit - first[rows[first[rows] + second[columns[0]] <= limit]], side="right")
            i = np.repeat(np.arange(len(ends)), ends)
            j = np.arange(len(i)) - np.repeat(np.cumsum(ends) - ends, ends)
            cells = rows[i] * len(self.books[1]) + columns[j]
            found.append(cells[np.argsort(first[rows[i]] + second[columns[j]], kind="stable")])
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _joined(rows: np.ndarray, columns: np.ndarray, ids: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For matches between two lists of ids, the smallest id that each can reach through them."""
    own, other = ids.copy(), stored.copy()
    while True:
        low = np.minimum(own[rows], other[columns])
        new_own, new_other = own.copy(), other.copy()
        np.minimum.at(new_own, rows, low)
        np.minimum.at(new_other, columns, low)
        if (new_own == own).all() and (new_other == other).all():
            return own, other
        own, other = new_own, new_other


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal and their cosine reaches
    the threshold.  Rows without an id or label, and vectors that are null,
    zero or not finite, link with nothing and are kept.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable() & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding").where(usable)
    single = staged(rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    widths = {r["n"]: r["count"] for r in single.groupBy(F.size("embedding").alias("n")).count().collect()}
    grids = {}
    for n, count in widths.items():
        sample = single.where(F.size("embedding") == n).orderBy(F.xxhash64("first")).limit(SAMPLE_ROWS).select("embedding").toArrow()
        half = max(1, min(MOST_CODES, round((count / CELL_ROWS) ** 0.5)))
        grids[n] = Grid(_unit(array_of(pa.scalar(sample["embedding"].to_pylist(), pa.list_(pa.list_(pa.float64()))))), half, threshold)

    def place(visiting: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                widths_ = whole.column(1).value_lengths().to_numpy(zero_copy_only=False)
                for n in np.unique(widths_):
                    batch = whole.take(pa.array(np.flatnonzero(widths_ == n)))
                    units = _unit(batch.column(1).flatten().to_numpy().reshape(-1, n))
                    cells = grids[n].visits(units) if visiting else grids[n].home(units)[:, None]
                    row = pa.array(np.repeat(np.arange(len(units)), [len(c) for c in cells]))
                    yield pa.RecordBatch.from_arrays([*(c.take(row) for c in batch.columns), pa.array(np.concatenate(list(cells)))],
                                                     [*batch.schema.names, "cell"])
        return run

    schema = single.withColumn("cell", F.lit(0).cast("long")).select("label", "embedding", "first", "copies", "cell").schema
    keyed = single.select("label", "embedding", "first", "copies")
    keys = [F.col("label"), F.size("embedding").alias("dims"), "cell"]
    stored = packed(staged(keyed.mapInArrow(place(False), schema).select(*keys, "first", "copies", "embedding"), "vector-cells"),
                    ["label", "dims", "cell"], ["first", "copies", "embedding"], BLOCK_ROWS)
    visits = packed(staged(keyed.mapInArrow(place(True), schema).select(*keys, "first", "copies", "embedding"), "vector-visits"),
                    ["label", "dims", "cell"], ["first", "copies", "embedding"], BLOCK_ROWS)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                ids, copies, embedding, asked, asked_copies, query = map(array_of, row)
                embedding, query = _unit(embedding), _unit(query)
                at, hit = np.nonzero(query @ embedding.T >= threshold)
                other = asked[at] != ids[hit]
                at, hit = at[other], hit[other]
                links = np.bincount(at, weights=copies[hit], minlength=len(asked)).astype(np.int64)
                # A vector whose own search would miss the one that found it gets the link from here.
                grid = grids[query.shape[1]]
                missed = grid.misses(embedding, hit, grid.home(query)[at])
                back = np.bincount(hit[missed], weights=asked_copies[at[missed]], minlength=len(ids)).astype(np.int64)
                own, theirs = _joined(at, hit, asked, ids)
                found, met = np.unique(at), np.unique(hit)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in ((asked[found], ids[met]), (own[found], theirs[met]), (links[found], back[met]))],
                    ["src", "dst", "links"])

    pairs = stored.drop("block").join(visits.select("label", "dims", "cell", F.col("first").alias("asked"), F.col("copies").alias("asked_copies"), F.col("embedding").alias("query")), ["label", "dims", "cell"])
    found = staged(pairs.select("first", "copies", "embedding", "asked", "asked_copies", "query").mapInArrow(verify, "src long, dst long, links long"), "vector-links")
    links = found.groupBy(F.col("src").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("src", "dst")).withColumnRenamed("node", "first")
    told = staged(single.join(links, "first", "left").join(groups, "first", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id")), "vector-groups")
    linked = rows.join(told, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(read_table(spark, root, "embeddings"))
