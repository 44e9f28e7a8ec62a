import os

import pytest
from pyspark.sql import functions as F

from brightlake.functions.json_lines import allow_repeated_names, is_blank, json_object
from brightlake.operators.drift import field_drift
from brightlake.plans import landing
from brightlake.streaming.landing import ingest_landing_files, parsed_fields, rows_per_source_file
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

# Made-up JSON lines for the test, broken in the ways landed files break.
ODD_LINES = [
    ('{"customer_id": 1, "name": "Ann", "country_code": "US", "status": "ACTIVE"}', (1, "Ann", "US", "ACTIVE")),
    ('{"customer_id": "12", "name": "Bo"}', (None, "Bo", None, None)),
    ('{"customer_id": 1.5, "name": "Cy"}', (None, "Cy", None, None)),
    ('{"customer_id": 1.0}', (None, None, None, None)),
    ('{"customer_id": 9223372036854775808}', (None, None, None, None)),
    ('{"customer_id": -9223372036854775808}', (-9223372036854775808, None, None, None)),
    ('{"customer_id": 7, "name": 5, "status": true}', (7, None, None, None)),
    ('{"customer_id": 8, "countryCode": "IN", "extra": [1, 2]}', (8, None, None, None)),
    ('{"Customer_ID": 9}', (None, None, None, None)),
    ('{"customer_id": null, "name": "Łukasz"}', (None, "Łukasz", None, None)),
    ('{"customer_id": 5, "name": "Trunc', (None, None, None, None)),
    ('{"customer_id": 6} trailing', (None, None, None, None)),
    ('{"customer_id": 6}{"customer_id": 7}', (None, None, None, None)),
    ("{'customer_id': 6}", (None, None, None, None)),
    ('[{"customer_id": 6}]', (None, None, None, None)),
    ('42', (None, None, None, None)),
    ('  {"customer_id": 10}\t', (10, None, None, None)),
]


def test_strict_parsing_of_odd_lines(spark):
    df = spark.createDataFrame([(t,) for t, _ in ODD_LINES], "raw_text string")
    got = [tuple(r) for r in df.select(*parsed_fields(F.col("raw_text"))).collect()]
    assert got == [want for _, want in ODD_LINES]


def test_blank_lines_and_reasons(spark):
    df = spark.createDataFrame([("",), ("   ",), (None,), ("{}",), ("oops",), ('{"customer_id": 3}',)], "raw_text string")
    rows = df.select(is_blank(F.col("raw_text")), landing.line_reasons(F.col("raw_text")),
                     json_object(F.col("raw_text")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False]
    assert [r[1] for r in rows[3:]] == [["customer_id_missing"], ["malformed"], []]
    assert [r[2] for r in rows[3:]] == [True, False, True]


def test_the_last_of_repeated_names_counts(spark):
    allow_repeated_names(spark)
    # A made-up line that names a member twice, which JSON permits.
    df = spark.createDataFrame([('{"customer_id": 1, "x": 1, "x": 2, "customer_id": 4}',)], "raw_text string")
    assert df.select(parsed_fields(F.col("raw_text"))[0], landing.line_reasons(F.col("raw_text"))).first()[:] == (4, [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_matches_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(landing.landing_parse_quarantine(spark, root), duck(root), landing.LANDING_PARSE_QUARANTINE_SQL)


def test_quarantine_and_valid_events_cover_every_non_blank_line(spark):
    root = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(os.path.join(root, "landing_records.parquet"))
    good, bad = landing.split_landing_lines(lines)
    non_blank = lines.where(~is_blank(F.col("raw_text"))).count()
    assert good.count() + bad.count() == non_blank
    assert good.where(F.col("customer_id").isNull()).count() == 0
    assert good.where(F.col("_ingested_at") < F.lit("2025-01-01").cast("timestamp")).count() == 0


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_each_file_is_loaded_once_across_runs(spark, scratch_dir):
    base = os.path.join(scratch_dir, "landing_once")
    landing_dir, target, checkpoint = f"{base}/in", f"{base}/events", f"{base}/_cp"
    # Made-up customer files for the test.
    _write(f"{landing_dir}/a/one.json", ['{"customer_id": 1, "name": "A"}', "", '{"customer_id": 2}'])
    ingest_landing_files(spark, landing_dir, target, checkpoint)
    assert spark.read.parquet(target).count() == 2
    ingest_landing_files(spark, landing_dir, target, checkpoint)
    assert spark.read.parquet(target).count() == 2
    _write(f"{landing_dir}/b/two.json", ['{"customer_id": 3}', "not json", "   "])
    _write(f"{landing_dir}/b/copy of one.json", ['{"customer_id": 1, "name": "A"}'])
    ingest_landing_files(spark, landing_dir, target, checkpoint)
    events = spark.read.parquet(target)
    counts = {r[0]: r[1] for r in rows_per_source_file(events).collect()}
    assert counts == {"a/one.json": 2, "b/two.json": 3, "b/copy of one.json": 1}
    assert [r[0] for r in rows_per_source_file(events).collect()] == sorted(counts)
    broken = events.where(F.col("_source_file") == "b/two.json").orderBy("customer_id").collect()
    assert [r.customer_id for r in broken] == [None, None, 3]
    assert events.columns == ["customer_id", "name", "country_code", "status", "_source_file", "_ingested_at"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_matches_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(landing.landing_schema_drift(spark, root), duck(root), landing.LANDING_SCHEMA_DRIFT_SQL)


def test_drift_finds_fields_under_any_name_and_type(spark):
    # Made-up records: escaped and repeated names, every JSON type, and lines that are no objects.
    lines = ['{"id": 1, "n\\u0061me": "x"}', ' { "name" : null , "id":"1", "id": 2.5e3}', '{"id": null, "tags": [1], "more": {"id": 1}, "ok": true, "": -0.1}', '{"id": 1} x', "[1]", "", None]
    records = spark.createDataFrame([(t, f"f{i % 2}", i) for i, t in enumerate(lines)], "raw_text string, file_path string, arrived_at int")
    found = {tuple(r) for r in field_drift(records, {"id": ["number"], "name": ["string", "null"]}).collect()}
    assert found == {("id", "number", "expected", 2, 2, 0), ("id", "null", "wrong_type", 1, 1, 2), ("name", "string", "expected", 1, 1, 0), ("name", "null", "expected", 1, 1, 1),
                     ("name", "absent", "missing_field", 1, 1, 2), ("tags", "array", "new_field", 1, 1, 2), ("more", "object", "new_field", 1, 1, 2),
                     ("ok", "boolean", "new_field", 1, 1, 2), ("", "number", "new_field", 1, 1, 2)}
