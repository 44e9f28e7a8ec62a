"""Intermediate tables that several later steps read.

A staged table is written once below the session's shared checkpoint folder
and read back, so that a lost executor costs a reread and not a recomputation
of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from brightlake.session import run_folder


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
