"""Incremental loading of newline-delimited JSON files from a landing folder.

The text file source lists the landing folder (recursively), and its
checkpoint records every file it has committed, so each file is read exactly
once across runs, a rerun with nothing new appends nothing, and files that
arrive between runs are taken by the next run.  A file copied again under
another path is another file.  Each non-blank line becomes one row of the
declared schema, parsed strictly (see ``brightlake.functions.json_lines``);
a line that is not one JSON object keeps its row with every field null, so
row counts per file still reconcile with the files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.json_lines import allow_repeated_names, json_object, typed_member
from brightlake.streaming.append import append_stream

# The customer events contract: (name, type) in column order.
CUSTOMER_EVENT_FIELDS = (("customer_id", "bigint"), ("name", "string"),
                         ("country_code", "string"), ("status", "string"))

# Files are never skipped for their age: every file in the folder is loaded once.
KEEP_ALL_FILES = "36500d"


def parsed_fields(text: Column, fields: Sequence[tuple[str, str]] = CUSTOMER_EVENT_FIELDS) -> list[Column]:
    """One typed column per declared field, all null unless the line is one JSON object."""
    obj = json_object(text)
    return [typed_member(obj, name, type_name).alias(name) for name, type_name in fields]


def relative_path(uri: Column, root: str) -> Column:
    """The part of a file URI below ``root``, whatever scheme or slashes the listing adds."""
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).strip("/")
    return F.regexp_extract(uri, rf"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*{re.escape(bare)}/(.*)$", 1)


def decoded_path(uri: Column) -> Column:
    """A file URI's path as plain text; in paths, unlike in queries, a plus sign is itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def landed_lines(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Streaming rows (raw_text, _source_file) for every line of every file under ``landing_dir``."""
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("maxFileAge", KEEP_ALL_FILES))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir).select(
        F.col("value").alias("raw_text"),
        decoded_path(relative_path(F.col("_metadata.file_path"), landing_dir)).alias("_source_file"))


def landed_events(lines: DataFrame, fields: Sequence[tuple[str, str]] = CUSTOMER_EVENT_FIELDS) -> DataFrame:
    """Typed rows for the non-empty lines, with their file and load time."""
    return (lines.where(F.col("raw_text") != "")
            .select(*parsed_fields(F.col("raw_text"), fields), "_source_file",
                    F.current_timestamp().alias("_ingested_at")))


def ingest_landing_files(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                         fields: Sequence[tuple[str, str]] = CUSTOMER_EVENT_FIELDS,
                         max_files: int | None = None) -> None:
    """Append the rows of every file not yet loaded to the Parquet table at ``target``, then stop."""
    allow_repeated_names(spark)
    append_stream(landed_events(landed_lines(spark, landing_dir, max_files), fields), target, checkpoint)


def rows_per_source_file(events: DataFrame) -> DataFrame:
    """Loaded rows per source file, ordered by file name."""
    return events.groupBy("_source_file").count().orderBy("_source_file")
