"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint: a bit is one if more than half of
the document's word shingles have it set in their hash.  Fingerprints a few
bits apart must agree in most of a handful of blocks, so they are joined on
combinations of blocks and then verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.components import connected_components
from brightlake.llm.staging import staged, unused_name
from brightlake.sources.tables import read_table

HASH_SEED = 42
BITS = 64
#: Shingles whose bits are counted at a time, which bounds memory on very long texts.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - size + 1)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i:i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, print)`` for each row of ``docs(doc_id, text)``; words are lower-cased in A-Z only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, print long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _pairs(groups: DataFrame, max_bits: int) -> DataFrame:
    """Verified links inside each group's array ``prints``."""
    return (groups.select("prints", F.explode("prints").alias("src"))
            .select("src", F.explode(F.filter("prints", lambda p: (p > F.col("src")) & (
                F.bit_count(p.bitwiseXOR(F.col("src"))) <= max_bits))).alias("dst")))


def print_links(prints: DataFrame, max_bits: int = 2, extra_blocks: int = 3, crowd: int = 64) -> DataFrame:
    """``(src, dst)`` fingerprints of distinct ``prints(print)`` that differ in at most ``max_bits`` bits.

    The bits are cut into ``max_bits + extra_blocks`` blocks.  Two close
    fingerprints agree in at least ``extra_blocks`` of them, so each is filed
    under every such combination.  Places with more than ``crowd`` fingerprints
    would give too many pairs; there, each is filed under every value up to
    half the distance away instead.  Close fingerprints still meet, and such a
    place never holds more than that neighbourhood.
    """
    cuts = np.linspace(0, BITS, max_bits + extra_blocks + 1).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts[:-1], cuts[1:])]
    masks = [_signed(sum(chosen)) for chosen in combinations(blocks, extra_blocks)]
    filed = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in masks)))
                          .alias("mask", "place"))
    shared = staged(filed.groupBy("mask", "place").count().where("count > 1"), "simhash-places")
    met = staged(filed.join(shared, ["mask", "place"]), "simhash-blocks")
    calm = met.where(F.col("count") <= crowd).groupBy("mask", "place").agg(F.collect_list("print").alias("prints"))

    reach = [_signed(sum(1 << b for b in bits)) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(BITS), n)]
    crowded = (met.where(F.col("count") > crowd).select("print").distinct()
               .select("print", F.explode(F.transform(F.lit(reach), lambda m: F.col("print").bitwiseXOR(m))).alias("place"))
               .groupBy("place").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))
    return _pairs(calm, max_bits).unionByName(_pairs(crowded, max_bits)).distinct()


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(print, first, component)``: each fingerprint with its smallest ``doc_id`` and its group."""
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(print_links(nodes.select("print"), max_bits)).withColumnRenamed("node", "print")
    return staged(nodes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")), "simhash-roots")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included.  Null and empty texts have fingerprint zero and are linked like
    any other.  Documents without an id take part and are given their group's
    smallest id, or null if it has none.
    """
    prints = staged(fingerprints(docs, shingle_words), "simhash")
    rooted = _grouped(prints, max_bits)
    smallest = staged(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-groups")
    named = staged(rooted.join(smallest, "component").select("print", "component_id"), "simhash-names")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document with the smallest id.

    Repeated rows of that document count as one.  Different texts under one id
    are documents of their own.  Rows without an id stay.
    """
    prints = staged(fingerprints(docs, shingle_words), "simhash")
    kept = staged(_grouped(prints, max_bits).where("first is not null").groupBy("component").agg(F.min(F.struct("first", "print")).alias("best"))
                  .select(F.col("best.first").alias("doc_id"), "best.print"), "simhash-kept")
    shared = staged(prints.where("doc_id is not null").groupBy("doc_id").agg(F.min("print").alias("low"), F.max("print").alias("high"))
                    .where("low < high").select("doc_id"), "simhash-shared-ids")
    named = docs.where("doc_id is not null")
    single = named.join(kept.join(shared, "doc_id", "left_anti").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    several = _kept_texts(named.join(shared, "doc_id", "left_semi"), kept.join(shared, "doc_id", "left_semi"), shingle_words)
    return single.unionByName(several).unionByName(docs.where("doc_id is null"))


def _kept_texts(docs: DataFrame, kept: DataFrame, shingle_words: int) -> DataFrame:
    """One row of ``docs`` for each id and fingerprint in ``kept(doc_id, print)``."""
    added = unused_name(docs, "text_print")
    columns = docs.columns
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.int64())], [*columns, added])

    marked = docs.mapInArrow(run, docs.withColumn(added, F.lit(0).cast("long")).schema)
    return marked.join(kept.withColumnRenamed("print", added), ["doc_id", added], "left_semi").dropDuplicates(["doc_id", added]).select(columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
