"""Language identification with letter-group filters.

Each language keeps the groups of three characters that are typical of it.
All languages share one Bloom filter whose slots hold a bit for each language,
so one lookup tells every language that has a group.  A text's groups are
looked up, the bits are counted for each language, the counts are corrected
for the filter's false positives, and the language with most groups wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.sources.tables import read_table

UNKNOWN = "und"
#: A group belongs to a language if it is at least this share of the language's groups ...
LEAST_SHARE = 1e-5
#: ... and this share of its share in the language that uses it most.
LEAST_OF_PEAK = 0.25
LOOKUPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SLOTS_PER_GROUP = 12
#: Characters looked up at a time, which bounds memory on very long texts.
AT_ONCE = 1 << 20
LETTERS: list[np.ndarray] = []


class Filters(NamedTuple):
    """Languages, commonest first; a row of language bits for each slot; each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def letter_groups(text: str | None) -> np.ndarray:
    """Codes of all groups of three characters; whatever is no letter counts as one space between words."""
    if not LETTERS:
        LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = LETTERS[0][codes]
    kept = letters | np.append(True, letters[:-1])
    codes = np.where(letters, codes, 32)[kept].astype(np.int64)
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:] if letters.any() else codes[:0]


def _places(groups: np.ndarray, slots: int) -> list[np.ndarray]:
    shift = np.uint64(64 - (slots - 1).bit_length())
    mixed = groups.view(np.uint64) ^ (groups.view(np.uint64) >> np.uint64(23))
    return [(mixed * np.uint64(factor)) >> shift for factor in LOOKUPS]


def learn(docs: DataFrame) -> Filters | None:
    """Filters from all rows of ``docs(text, lang)`` with a language; None if there are none.

    Groups are counted over the whole table in Spark.  What reaches the driver
    is bounded: at most ``1 / LEAST_SHARE`` groups for each language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0), batch.column(1)):
                texts.setdefault(lang.as_py(), []).append(text.as_py())
            for lang, own in texts.items():
                groups, counts = np.unique(np.concatenate([letter_groups(t) for t in own]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(groups), pa.string()), pa.array(groups), pa.array(counts)],
                                                 ["lang", "letters", "n"])

    counted = (docs.where("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
               .mapInArrow(run, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    typical = (counted.join(totals, "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= LEAST_SHARE)
               .withColumn("peak", F.max("share").over(Window.partitionBy("letters"))).where(F.col("share") >= LEAST_OF_PEAK * F.col("peak"))
               .select("lang", "letters", "total").toArrow())
    if not typical.num_rows:
        return None
    common = dict(zip(typical["lang"].to_pylist(), typical["total"].to_pylist()))
    languages = sorted(common, key=lambda lang: (-common[lang], lang))
    bits = np.eye(len(languages), dtype=np.uint8)
    own = np.array([languages.index(x) for x in typical["lang"].to_pylist()])
    slots = np.zeros((1 << (SLOTS_PER_GROUP * len(own)).bit_length(), -(-len(languages) // 8)), np.uint8)
    for places in _places(typical["letters"].to_numpy(), len(slots)):
        np.bitwise_or.at(slots, places, np.packbits(bits[own], axis=1))
    full = np.unpackbits(slots, axis=1, count=len(languages)).mean(axis=0)
    return Filters(languages, slots, full ** len(LOOKUPS))


def identify(text: str | None, filters: Filters | None) -> tuple[str, float]:
    """The text's language and its share of all languages' votes."""
    groups = letter_groups(text)
    if not len(groups) or filters is None:
        return UNKNOWN, 0.0
    found = np.zeros(len(filters.languages))
    for i in range(0, len(groups), AT_ONCE):
        first, second = _places(groups[i:i + AT_ONCE], len(filters.slots))
        found += np.unpackbits(filters.slots[first] & filters.slots[second], axis=1, count=len(found)).sum(axis=0, dtype=np.int64)
    votes = np.maximum(found / len(groups) - filters.false_rate, 0) / (1 - filters.false_rate + 1e-12)
    best = int(votes.argmax())
    return filters.languages[best], float(votes[best] / max(votes.sum(), 1e-12))


def predict(docs: DataFrame, filters: Filters | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs(doc_id, text)``.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if nothing was learnt.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(t.as_py(), filters) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents whose language is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = read_table(spark, root, "documents")
    filters = learn(docs.where(~held_out()).select("text", "lang"))
    return predict(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
