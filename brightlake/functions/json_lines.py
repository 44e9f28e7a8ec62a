"""Strict, typed reading of newline-delimited JSON records.

Spark's lenient JSON readers accept trailing text after an object, single
quotes and numbers where strings belong.  Landing contracts need the strict
reading: a record is usable only when the line is exactly one JSON object,
and a member counts only when its JSON type matches the declared column type
(an id sent as ``"12"`` is missing, not 12).  Everything here is a built-in
expression, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON value types, as schema_of_variant names them, that each column type accepts.
VARIANT_TYPE_FOR = {"bigint": "BIGINT", "int": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}


def allow_repeated_names(spark: SparkSession) -> None:
    """Let this session parse objects that name a member twice; the last one counts.

    JSON permits them, but Spark's variants refuse them unless told otherwise.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(text: Column) -> Column:
    """True for an empty or whitespace-only line (null counts as blank)."""
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(True))


def json_object(text: Column) -> Column:
    """The line as a variant when it is exactly one complete JSON object, else null.

    ``try_parse_json`` rejects broken syntax but stops after
    the first value, so the line is also parsed as the only element of an
    array: any second value or stray text then breaks that parse or adds an
    element.
    """
    parsed = F.try_parse_json(text)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    starts_object = text.rlike(r"^\s*\{")
    return F.when(starts_object & single & parsed.isNotNull(), parsed)


def typed_member(obj: Column, name: str, type_name: str) -> Column:
    """Member ``name`` of a JSON object as ``type_name``; null if absent, null or of another JSON type."""
    member = F.try_variant_get(obj, f"$['{name}']", "variant")
    return F.when(F.schema_of_variant(member) == VARIANT_TYPE_FOR[type_name],
                  F.try_variant_get(member, "$", type_name))
