"""Quality scores from a factorisation machine over words and text structure.

Every text becomes a sparse row: its words, hashed into a fixed number of
columns, a dozen statistics of its structure and size, and any numbers that
the table holds about it.  The model has a
weight and a short factor vector for each column, so every pair of columns
interacts through the product of two factors.  Half the difference between the
squared sum and the sum of squares gives all pairs at once, so a score costs
time in proportion to the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.rolling import text_bytes, word_hashes
from brightlake.llm.staging import unused_name
from brightlake.sources.tables import read_table

WORD_BITS = 15
STATISTICS = ("bias", "bytes", "words", "bytes per word", "distinct words", "lines", "upper case", "lower case",
              "digits", "marks", "beyond ASCII", "commonest mark")
FACTORS = 8
#: Labelled rows the model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 10_000
KEEP_AT = 0.3

CODES = np.arange(256)
UPPER, LOWER, DIGIT = ((CODES >= ord(a)) & (CODES <= ord(b)) for a, b in ("AZ", "az", "09"))
MARK = (CODES > 32) & (CODES < 127) & ~UPPER & ~LOWER & ~DIGIT


class Model(NamedTuple):
    """Weights and factors per column, and the scale of the statistics."""

    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def columns_of(text: str | None, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word columns, their values (of unit length together) and the statistics of one text, with its metadata on a log scale."""
    data = text_bytes(text)
    words, counts = np.unique(word_hashes(data) >> np.uint64(64 - WORD_BITS), return_counts=True)
    values = np.sqrt(counts)
    n, size, by_byte = counts.sum(), max(len(data), 1), np.bincount(data, minlength=256)
    statistics = np.array([
        1, np.log1p(len(data)), np.log1p(n), np.log1p(len(data) / max(n, 1)), len(words) / max(n, 1) ** 0.8,
        by_byte[10] / max(n, 1), *(by_byte[kind].sum() / size for kind in (UPPER, LOWER, DIGIT, MARK, CODES > 127)),
        by_byte[MARK].max() / size])
    known = np.array([np.nan if x is None else float(x) for x in metadata])
    statistics = np.concatenate([statistics, np.sign(known) * np.log1p(np.abs(known))])
    return words.astype(np.int32), (values / max(np.sqrt(n), 1)).astype(np.float32), statistics


def _rows(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], mean: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, ...]:
    """Columns, values and row starts of many texts; each row ends with its scaled statistics, missing ones as the mean."""
    own = (1 << WORD_BITS) + np.arange(len(mean))
    scaled = [np.nan_to_num(np.clip((s - mean) / spread, -4, 4)) for _, _, s in found]
    columns = np.concatenate([x for words, _, _ in found for x in (words, own)])
    values = np.concatenate([x for (_, v, _), s in zip(found, scaled) for x in (v, s)])
    lengths = np.array([len(words) + len(own) for words, _, _ in found])
    return columns, values, np.cumsum(lengths) - lengths


def _forward(weights: np.ndarray, factors: np.ndarray, columns: np.ndarray, values: np.ndarray,
             starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = factors[columns] * values[:, None]
    sums = np.add.reduceat(parts, starts)
    pairs = (sums ** 2 - np.add.reduceat(parts ** 2, starts)).sum(axis=1) / 2
    logits = np.add.reduceat(weights[columns] * values, starts) + pairs
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30))), parts, sums


def fit(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 128,
        rate: float = 0.05, decay: float = 1e-4) -> Model | None:
    """Fit by adaptive gradient steps on the logistic loss; None without labelled rows."""
    if not found:
        return None
    random = np.random.default_rng(7)
    statistics = np.ma.masked_invalid(np.stack([s for _, _, s in found]))
    mean, spread = np.ma.filled(statistics.mean(axis=0), 0), np.ma.filled(statistics.std(axis=0), 0) + 1e-3
    mean[0], spread[0] = 0, 1
    size = (1 << WORD_BITS) + len(mean)
    both = np.concatenate([np.zeros((size, 1)), random.normal(0, 0.05, (size, FACTORS))], axis=1)
    seen = np.full_like(both, 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(found))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            columns, values, starts = _rows([found[i] for i in chosen], mean, spread)
            scores, parts, sums = _forward(both[:, 0], both[:, 1:], columns, values, starts)
            row = np.repeat(np.arange(len(chosen)), np.diff(starts, append=len(columns)))
            error = ((scores - labels[chosen])[row] * values)[:, None]
            slopes = np.concatenate([error, error * (sums[row] - parts)], axis=1)
            by_column = np.argsort(columns, kind="stable")
            touched, first = np.unique(columns[by_column], return_index=True)
            slope = np.add.reduceat(slopes[by_column], first) / len(chosen) ** 0.5 + decay * both[touched]
            seen[touched] += slope ** 2
            both[touched] -= rate * slope / np.sqrt(seen[touched])
    return Model(both[:, 0].astype(np.float32), both[:, 1:].astype(np.float32), mean, spread)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, metadata: Sequence[str] = ()) -> Model | None:
    """Fit on ``labels(doc_id, label)`` and their texts; only a bounded sample reaches the driver.

    Rows with a null id or label are left out; of several labels of one
    document the smallest counts.  ``metadata`` names columns of numbers in
    ``docs`` that the model takes into account; ``score`` needs the same ones.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [columns_of(t.as_py(), m.as_py()) for t, m in zip(batch.column(0), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.list_(kind)) for i, kind in enumerate((pa.int32(), pa.float32(), pa.float64()))]
                + [batch.column(1)], ["words", "counts", "statistics", "label"])

    known = F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>").alias("metadata")
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text"), known).join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("label").cast("double"), "metadata")
            .mapInArrow(run, "words array<int>, counts array<float>, statistics array<double>, label double").toArrow())
    found = [tuple(rows.column(i)[j].values.to_numpy(zero_copy_only=False) for i in range(3)) for j in range(rows.num_rows)]
    return fit(found, rows.column("label").to_numpy())


def score(docs: DataFrame, model: Model | None, into: str = "score", metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the probability that each text is good; 0.5 for all without a model.

    Null texts count as empty.  A column already named ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c != into]
    if model is None:
        return docs.select(*kept, F.lit(0.5).alias(into))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            known = [batch.column(c) for c in metadata]
            for i, text in enumerate(batch.column("text")):
                columns, values, starts = _rows([columns_of(text.as_py(), [c[i].as_py() for c in known])], model.mean, model.spread)
                scores.append(float(_forward(model.weights, model.factors, columns, values, starts)[0][0]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*kept, into])

    source = docs.select(*kept)
    return source.mapInArrow(run, source.withColumn(into, F.lit(0.5)).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> Model | None:
    """The model of ``labels.quality``, learnt without the held-out documents."""
    return train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")), metadata=metadata)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, quality_model(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, keep_at: float = KEEP_AT, metadata: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``keep_at``."""
    added = unused_name(docs, "quality_score")
    return score(docs, quality_model(docs, labels, metadata), into=added, metadata=metadata).where(F.col(added) >= keep_at).drop(added)
