"""Landing-zone jobs: parse landed customer JSON lines and quarantine the unusable ones.

``landing_records`` holds landed lines with their file and line number.  The
quarantine job validates each non-blank line against the customer events
contract, writes the broken lines with every rule they break, and sends the
rest on to the customer events table.  File-by-file incremental loading is
``brightlake.streaming.landing.ingest_landing_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.json_lines import allow_repeated_names, is_blank, json_object
from brightlake.operators.drift import field_drift
from brightlake.plans.retail import publish
from brightlake.session import run_folder
from brightlake.sources.tables import read_table
from brightlake.streaming.landing import parsed_fields

# What landed customer records may hold: field -> JSON types.
CUSTOMER_FIELDS = {"customer_id": ["number"], "name": ["string", "null"], "country_code": ["string", "null"], "status": ["string", "null"]}

QUARANTINE_COLUMNS = ["file_path", "line_number", "raw_text", "reasons"]


def line_reasons(text: Column) -> Column:
    """Rules a non-blank line breaks, in rule order: malformed, or else customer_id_missing."""
    obj = json_object(text)
    customer_id = parsed_fields(text)[0]
    return F.when(obj.isNull(), F.array(F.lit("malformed"))).when(
        customer_id.isNull(), F.array(F.lit("customer_id_missing"))).otherwise(F.array().cast("array<string>"))


def split_landing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid customer events, quarantined lines with reasons) from non-blank landed lines."""
    checked = lines.where(~is_blank(F.col("raw_text"))).withColumn("reasons", line_reasons(F.col("raw_text")))
    bad = checked.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)
    good = checked.where(F.size("reasons") == 0).select(
        *parsed_fields(F.col("raw_text")), F.col("file_path").alias("_source_file"),
        F.greatest(F.current_timestamp(), F.col("arrived_at")).alias("_ingested_at"))
    return good, bad


def landing_parse_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the quarantine of unusable landed lines and the valid customer events; return the quarantine.

    Both tables are made from all landed lines and replace what an earlier run wrote.
    """
    allow_repeated_names(spark)
    good, bad = split_landing_lines(read_table(spark, root, "landing_records"))
    out = target or run_folder(spark, "landing_quarantine")
    good.write.mode("overwrite").parquet(f"{out}/customer_events")
    return publish(spark, bad, f"{out}/quarantine")


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """New, missing and wrongly typed fields of the landed customer records, with extent and first arrival."""
    return field_drift(read_table(spark, root, "landing_records"), CUSTOMER_FIELDS)


# DuckDB reference SQL: strict JSON-object test and typed customer_id, per non-blank line.
LANDING_PARSE_QUARANTINE_SQL = """
WITH lines AS (
  SELECT file_path, line_number, raw_text,
         CASE WHEN json_valid(raw_text) THEN json_type(raw_text) = 'OBJECT' ELSE false END AS is_object
  FROM landing_records WHERE NOT regexp_matches(raw_text, '^\\s*$')
), checked AS (
  SELECT *, CASE WHEN NOT is_object THEN ['malformed']
                 WHEN NOT (coalesce(json_type(raw_text, '$."customer_id"'), 'NULL') IN ('BIGINT', 'UBIGINT')
                           AND try_cast(raw_text ->> '$."customer_id"' AS BIGINT) IS NOT NULL)
                   THEN ['customer_id_missing'] END AS reasons
  FROM lines
)
SELECT file_path, line_number, raw_text, reasons FROM checked WHERE reasons IS NOT NULL
"""

LANDING_SCHEMA_DRIFT_SQL = """
WITH objects AS (
  SELECT file_path, line_number, arrived_at, raw_text FROM landing_records
  WHERE CASE WHEN json_valid(raw_text) THEN json_type(raw_text) = 'OBJECT' ELSE false END),
expected AS (SELECT unnest(['customer_id', 'name', 'country_code', 'status']) AS field),
found AS (
  SELECT file_path, line_number, arrived_at, e.key AS field,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
                     WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type
  FROM objects, json_each(raw_text) e),
everything AS (
  SELECT file_path, arrived_at, field, value_type FROM found
  UNION ALL
  SELECT o.file_path, o.arrived_at, x.field, 'absent' FROM objects o, expected x
  WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.file_path = o.file_path AND f.line_number = o.line_number AND f.field = x.field))
SELECT field, value_type,
       CASE WHEN value_type = 'absent' THEN 'missing_field' WHEN field NOT IN (SELECT field FROM expected) THEN 'new_field'
            WHEN field = 'customer_id' AND value_type <> 'number' OR field <> 'customer_id' AND value_type NOT IN ('string', 'null') THEN 'wrong_type'
            ELSE 'expected' END AS finding,
       count(*)::BIGINT AS lines, count(DISTINCT file_path)::BIGINT AS files, min(arrived_at) AS first_arrived
FROM everything GROUP BY ALL"""
