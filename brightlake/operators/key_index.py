"""An index that tells which files may hold a key, for keys that minimum and maximum values cannot separate.

Each file has a bitmap with many more places than the file has keys, and each
key sets the place it hashes to.  Only places that are set are stored, a few
bytes for each key.  A lookup opens the files whose place for the key is set: every
file that holds the key, and few others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places of a bitmap for each key of its file, so that fewer than one in so many other files is opened in vain.
PLACES_PER_KEY = 64


def _place(key: str) -> Column:
    """Where ``key`` belongs in a bitmap of two to the power of the column ``bits`` places."""
    return F.pmod(F.xxhash64(key), F.pow(F.lit(2), "bits").cast("long"))


def add_files(rows: DataFrame, key: str, file: str, path: str) -> None:
    """Index the ``key`` of ``rows``, whole files named by the column ``file``, in the table at ``path``.

    Files that the index has are replaced, others are neither read nor
    changed.  Null keys are not indexed.
    """
    keys = rows.where(F.col(key).isNotNull()).select(F.col(file).cast("string").alias("file"), F.col(key).alias("key")).distinct()
    bits = keys.groupBy("file").agg(F.ceil(F.log2(F.count("*") * PLACES_PER_KEY)).cast("int").alias("bits"))
    places = keys.join(bits, "file").select("file", "bits", _place("key").alias("place")).distinct()
    (places.hint("rebalance", "file").sortWithinPartitions("file", "place").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file", "bits").parquet(path))


def files_to_open(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame:
    """``(key, file)``: for each distinct non-null key, the files of the index at ``path`` that may hold it."""
    index = spark.read.schema("place long, file string, bits int").parquet(path)
    sizes = [r[0] for r in index.select("bits").distinct().collect()]
    asked = keys.where(F.col(key).isNotNull()).select(key).distinct()
    if not sizes:
        return asked.limit(0).withColumn("file", F.lit(""))
    placed = asked.select(key, F.explode(F.array(*map(F.lit, sizes))).alias("bits")).withColumn("place", _place(key))
    return placed.join(index, ["bits", "place"]).select(key, "file")
