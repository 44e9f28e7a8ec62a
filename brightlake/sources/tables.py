"""Reading the raw extracts and feeds as batch or streaming DataFrames.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Batch reads let
Catalyst push filters and column pruning into the scan; streaming reads use
the file source on a pattern that only the table's own name matches, because
a file stream cannot watch a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming scan of one table, stored as one file or as a folder of part files."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
