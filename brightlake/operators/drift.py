"""Schema drift in JSON records: which fields occur, with which types, and which are missing.

Each record is taken apart into names and typed values without a declared
schema, so fields that nobody expects show up instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightlake.functions.json_lines import allow_repeated_names, json_object


def json_type(value: str) -> Column:
    """The JSON type of a variant value: string, number, boolean, null, object or array."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    plain = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    named = F.lit("number")
    for of_variant, name in plain.items():
        named = F.when(kind == of_variant, name).otherwise(named)
    return named


def field_drift(records: DataFrame, expected: Mapping[str, Sequence[str]], text: str = "raw_text", file: str = "file_path", arrived: str = "arrived_at") -> DataFrame:
    """``(field, value_type, finding, lines, files, first_arrived)``: one row for each field name and type in JSON ``records``.

    ``expected`` names the contract's fields and the types each may have.  A
    field that some records lack has a row of type ``absent``.  Records that
    are not one complete JSON object are left out; names compare exactly once
    escapes are resolved, and the last value of a repeated name counts.
    """
    allow_repeated_names(records.sparkSession)
    objects = records.select(F.col(file).alias("file"), F.col(arrived).alias("arrived"), json_object(F.col(text)).alias("object")).where("object is not null")
    fields = objects.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("object").outer()))
    present = fields.select("file", "arrived", F.col("key").alias("field"), json_type("value").alias("value_type"))
    lacking = F.array_compact(F.array(*(F.when(F.try_variant_get("object", f"$['{name}']", "variant").isNull(), F.lit(name)) for name in expected)))
    absent = objects.select("file", "arrived", F.explode(lacking).alias("field"), F.lit("absent").alias("value_type"))
    # Files are counted in two steps, so that a field of every record is reduced before it is shuffled.
    by_file = present.unionByName(absent).groupBy("field", "value_type", "file").agg(F.count("*").alias("lines"), F.min("arrived").alias("first_arrived"))
    finding = F.when(F.col("value_type") == "absent", "missing_field").when(~F.col("field").isin(*expected), "new_field")
    for name, types in expected.items():
        finding = finding.when((F.col("field") == name) & ~F.col("value_type").isin(*types), "wrong_type")
    return (by_file.groupBy("field", "value_type").agg(F.sum("lines").alias("lines"), F.count("*").alias("files"), F.min("first_arrived").alias("first_arrived"))
            .select("field", "value_type", finding.otherwise("expected").alias("finding"), "lines", "files", "first_arrived"))
