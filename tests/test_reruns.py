"""Streams over multi-file tables, jobs that run again on the same target, and runs that must fail."""

import dataclasses
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from brightlake.operators.keyed_table import KeyedTable, apply_batch, read_keyed_table
from brightlake.operators.layout import write_clustered
from brightlake.operators.medallion import bronze_customers, gold_fact_sales
from brightlake.operators.quality import ContractError, ExpectationFailed
from brightlake.operators.fact_table import read_fact_table, refresh_fact_table, write_fact_table
from brightlake.plans import cdc, envelope, governance, landing, retail
from brightlake.streaming import subscriptions
from brightlake.streaming.append import write_changes
from brightlake.streaming.recovery import recover_archive
from brightlake.streaming.state import apply_change_batch, read_current, stream_current_state
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

STREAMS = [
    (retail.checkout_append_stream, retail.CHECKOUT_APPEND_STREAM_SQL),
    (retail.late_sales_by_day, retail.LATE_SALES_BY_DAY_SQL),
    (cdc.customer_change_archive, cdc.CUSTOMER_CHANGE_ARCHIVE_SQL),
    (cdc.customer_cdc_current_state, cdc.CURRENT_STATE_SQL),
]


@pytest.fixture(scope="module")
def split_tables(spark, scratch_dir):
    """The streamed tables, each stored as a folder of several files."""
    root = os.path.join(data_root(), "sf0.001")
    for name in ("customer_feed", "checkout_lines"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/split/{name}.parquet")
    return f"{scratch_dir}/split"


@pytest.mark.parametrize("query,sql", STREAMS, ids=lambda x: getattr(x, "__name__", ""))
def test_streams_read_every_file_of_a_table(spark, split_tables, query, sql):
    assert_same_rows(query(spark, split_tables), duck(os.path.join(data_root(), "sf0.001")), sql)


def test_deleting_the_last_customer_leaves_an_empty_table(spark, scratch_dir):
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "customer_feed.parquet")).where("_change_type = 'insert'").limit(1).cache()
    gone = feed.withColumns({"_change_type": F.lit("delete"), "_commit_version": F.col("_commit_version") + 1})
    target = f"{scratch_dir}/last-customer"
    apply_change_batch(feed, cdc.CUSTOMER_FEED, target, {})
    assert read_current(spark, target).count() == 1
    apply_change_batch(gone, cdc.CUSTOMER_FEED, target, {})
    assert read_current(spark, target).count() == 0


def test_a_replayed_batch_adds_no_audit_row(spark, scratch_dir):
    events = envelope.envelope(spark, os.path.join(data_root(), "sf0.001"))
    for _ in range(2):
        run = envelope.run_entity(spark, events, envelope.CUSTOMER_ENVELOPE, f"{scratch_dir}/replayed")
    assert run["audit"].count() == 1
    more = envelope.run_entity(spark, events.limit(10), envelope.CUSTOMER_ENVELOPE, f"{scratch_dir}/replayed")
    assert more["audit"].count() == 2


def test_similar_principals_get_their_own_views():
    names = {governance.view_name("rows", p) for p in ("ann.lee", "ann_lee", "Ann-Lee", None, "nobody")}
    assert len(names) == 5


def test_a_date_whose_only_sale_is_withdrawn_ends_up_empty(spark, scratch_dir):
    sales = spark.sql("""SELECT * FROM VALUES ('S1', timestamp'2025-01-01 10:00:00', 'C1', 'P1', 1, 0.00BD), ('S2', timestamp'2025-01-02 10:00:00', 'C1', 'P2', 2, 0.00BD)
        AS t(sale_id, sale_ts, customer_id, product_id, quantity, discount_percent)""")
    customers = spark.sql("SELECT 'C1' AS customer_id")
    products = spark.sql("SELECT * FROM VALUES ('P1', 5.00BD), ('P2', 7.00BD) AS t(product_id, unit_price)")
    path = f"{scratch_dir}/withdrawn"
    write_fact_table(gold_fact_sales(sales, customers, products), path)
    left = products.where("product_id = 'P1'")
    refresh_fact_table(spark, path, sales, sales.limit(0), customers, left, customers.limit(0), spark.sql("SELECT 'P2' AS product_id"), f"{scratch_dir}/withdrawn-staging")
    assert [r.sale_id for r in read_fact_table(spark, path).collect()] == ["S1"]
    refresh_fact_table(spark, path, sales, sales.limit(0), customers.limit(0), left, customers, products.limit(0), f"{scratch_dir}/removed-staging")
    assert read_fact_table(spark, path).count() == 0


def small_root():
    return os.path.join(data_root(), "sf0.001")


def test_a_second_run_goes_on_from_the_first(spark, scratch_dir):
    target = f"{scratch_dir}/lasting"
    for job, sql in [(retail.checkout_corrections_merge, retail.CHECKOUT_CORRECTIONS_MERGE_SQL), (retail.gold_fact_sales, retail.GOLD_FACT_SALES_SQL),
                     (cdc.customer_change_archive, cdc.CUSTOMER_CHANGE_ARCHIVE_SQL), (cdc.customer_scd2_history, cdc.CUSTOMER_SCD2_HISTORY_SQL),
                     (envelope.envelope_batch_audit_counts, envelope.ENVELOPE_BATCH_AUDIT_COUNTS_SQL)]:
        for _ in range(2):
            found = job(spark, small_root(), target=f"{target}/{job.__name__}")
        assert_same_rows(found, duck(small_root()), sql)


def test_batches_counted_one_by_one_equal_those_counted_together(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    events = spark.read.parquet(f"{root}/change_envelope.parquet").withColumn("month", F.date_format("_ingested_at", "yyyy-MM"))
    together = cdc.cdc.batch_audit_counts(events, envelope.CUSTOMER_ENVELOPE, F.col("month"))
    months = sorted(r[0] for r in events.select("month").distinct().collect())
    assert len(months) > 1
    for month in [*months, months[-1]]:
        found = cdc.cdc.count_batch(events.where(F.col("month") == month), envelope.CUSTOMER_ENVELOPE, month, f"{scratch_dir}/counted")
    assert sorted(map(tuple, found.select(*together.columns).collect())) == sorted(map(tuple, together.collect()))


def test_corrections_replace_earlier_sales_in_any_order(spark, scratch_dir):
    lines = spark.read.parquet(f"{small_root()}/checkout_lines.parquet")
    merge = lambda rows: retail.merge_sale_corrections(None, rows)
    lines = lines.where("sale_id is not null")
    for part in (1, 0):
        apply_batch(lines.where(F.pmod(F.xxhash64("sale_id", "_ingested_at"), F.lit(2)) == part), ["sale_id"], f"{scratch_dir}/corrections", merge)
    found = read_keyed_table(spark, f"{scratch_dir}/corrections")
    assert_same_rows(found.select(*lines.columns), duck(small_root()), retail.CHECKOUT_CORRECTIONS_MERGE_SQL)


def test_a_batch_rewrites_only_the_files_of_its_keys(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("brightlake.operators.keyed_table.ROWS_PER_BUCKET", 10)
    path = f"{scratch_dir}/buckets"
    best = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    files = lambda table: {r[0] for r in table.select("_metadata.file_path").distinct().collect()}
    first = apply_batch(spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("v")), ["k"], path, best)
    before = files(first)
    second = apply_batch(spark.sql("SELECT 7L AS k, 5 AS v"), ["k"], path, best)
    # The batch's own bucket changes, and one that is split as the table has grown.
    assert len(before) == 20 and len(before & files(second)) >= 18
    assert {(r.k, r.v) for r in second.collect()} == {(k, 5 if k == 7 else 1) for k in range(200)}


def test_buckets_split_as_a_table_grows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("brightlake.operators.keyed_table.ROWS_PER_BUCKET", 50)
    path = f"{scratch_dir}/growing"
    best = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    apply_batch(spark.range(10).select(F.col("id").alias("k"), F.lit(1).alias("v")), ["k"], path, best)
    for end in (3000, 3100, 3400):
        apply_batch(spark.range(end).select(F.col("id").alias("k"), F.lit(end).alias("v")), ["k"], path, best)
    table = KeyedTable(spark, path, ["k"])
    assert sum(table.last.rows.values()) == 3400 and max(table.last.rows.values()) < 200 and len(table.last.rows) > 60
    assert {(r.k, r.v) for r in table.rows().collect()} == {(k, 3400) for k in range(3400)}
    images = table.changed_rows()
    assert images.where("_now").count() == 3400 and images.where("not _now").count() == 3100
    # Each bucket has one older copy at most.
    assert all(len(glob.glob(f"{path}/rows/*/_bucket={b}")) <= 2 for b in table.last.rows)


def test_a_change_that_was_cut_short_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    table = lambda: KeyedTable(spark, f"{scratch_dir}/cut-short", ["k"])
    put = lambda value: table().apply(spark.range(5).withColumnRenamed("id", "k"), lambda old: spark.range(5).select(F.col("id").alias("k"), F.lit(value).alias("v")))
    put(1)
    put(2)
    monkeypatch.setattr(spark, "createDataFrame", None)
    with pytest.raises(TypeError):
        put(3)
    monkeypatch.undo()
    assert {r.v for r in table().rows().collect()} == {2}
    put(4)
    assert {r.v for r in table().rows().collect()} == {4} and {(r.v, r._now) for r in table().changed_rows().collect()} == {(2, False), (4, True)}


@pytest.mark.parametrize("scd_type", [1, 2])
def test_entities_do_not_depend_on_batches(spark, scratch_dir, scd_type):
    spec = dataclasses.replace(envelope.CUSTOMER_ENVELOPE, scd_type=scd_type)
    events = envelope.envelope(spark, small_root())
    late = F.pmod(F.xxhash64("_ingested_at"), F.lit(2)) == 0
    out = f"{scratch_dir}/batches-{scd_type}"
    for batch in (events.where(late), events.where(~late), events.where(late)):
        run = envelope.run_entity(spark, batch, spec, out)
    assert_same_rows(run["current"], duck(small_root()), envelope.ENVELOPE_CURRENT_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/quarantine").select(*envelope.ENVELOPE_COLUMNS, "reasons"), duck(small_root()), envelope.ENVELOPE_QUARANTINE_SQL)
    assert run["audit"].count() == 2


def test_arrivals_are_labelled_against_all_batches_before(spark, scratch_dir):
    # Made-up events: key, version, ordinal.
    batches = [([(1, 5, 0), (2, 5, 0), (2, 5, 0)], ["fresh"] * 3), ([(1, 5, 0), (1, 4, 0), (2, 6, 0), (3, 1, 0)], ["replayed", "late", "fresh", "fresh"]), ([], []),
               ([(1, 4, 0), (3, 1, 1), (2, 5, 9)], ["replayed", "fresh", "late"])]
    for rows, labels in batches:
        events = spark.createDataFrame(rows, "customer_id long, source_commit_version long, source_row_ordinal long")
        found = cdc.cdc.archive_arrivals(events, envelope.CUSTOMER_ENVELOPE, f"{scratch_dir}/arrivals")
        assert sorted(tuple(r) for r in found.select(*events.columns, "arrival").collect()) == sorted((*row, label) for row, label in zip(rows, labels))


def test_landed_lines_are_published_once_by_repeated_runs(spark, scratch_dir):
    for _ in range(2):
        landing.landing_parse_quarantine(spark, small_root(), f"{scratch_dir}/landed-twice")
    events = spark.read.parquet(f"{scratch_dir}/landed-twice/customer_events").count()
    lines = spark.read.parquet(f"{small_root()}/landing_records.parquet")
    assert 0 < events <= lines.count()


def test_a_refresh_may_run_again(spark, scratch_dir):
    sales = spark.sql("""SELECT * FROM VALUES ('S1', timestamp'2025-01-01 10:00:00', 'C1', 'P1', 1, 0.00BD), ('S2', timestamp'2025-01-01 11:00:00', 'C1', 'P1', 2, 0.00BD)
        AS t(sale_id, sale_ts, customer_id, product_id, quantity, discount_percent)""")
    customers, products = spark.sql("SELECT 'C1' AS customer_id"), spark.sql("SELECT 'P1' AS product_id, 5.00BD AS unit_price")
    old, new, path = sales.where("sale_id = 'S1'"), sales.where("sale_id = 'S2'"), f"{scratch_dir}/refreshed-twice"
    write_fact_table(gold_fact_sales(old, customers, products), path)
    for n in range(2):
        refresh_fact_table(spark, path, old, new, customers, products, customers.limit(0), products.limit(0), f"{path}-staging-{n}")
    assert sorted(r.sale_id for r in read_fact_table(spark, path).collect()) == ["S1", "S2"]


def test_histories_accept_sequences_of_any_sortable_type(spark, scratch_dir):
    rows = [(1, dt.datetime(2025, 1, d), "2025-01-%02d" % d, op, str(d)) for d, op in [(1, "UPSERT"), (5, "UPSERT"), (3, "DELETE")]]
    events = spark.createDataFrame(rows, "id long, at timestamp, day string, operation string, name string")
    for column in ("at", "day", "name"):
        spec = cdc.EntitySpec(name="made up", source="", keys=("id",), sequence_by=(column,), payload=("name",) if column != "name" else ())
        found = cdc.cdc.update_history(events, spec, f"{scratch_dir}/sequence-{column}")
        assert [(r.name, r._next is None) for r in found.orderBy(column).collect()] == [("1", False), ("5", True)]


def test_an_empty_first_batch_gives_an_empty_history(spark, scratch_dir):
    none = cdc.changes(spark, small_root()).where("false")
    path = f"{scratch_dir}/empty-history"
    assert cdc.cdc.update_history(none, cdc.CUSTOMER_FEED, path, cdc.history_columns).count() == 0
    assert_same_rows(cdc.customer_scd2_history(spark, small_root(), path), duck(small_root()), cdc.CUSTOMER_SCD2_HISTORY_SQL)


def test_entities_keep_history_if_configured(spark, scratch_dir):
    specs = [dataclasses.replace(cdc.CUSTOMER_FEED, scd_type=2), envelope.CUSTOMER_ENVELOPE]
    found = envelope.apply_entities(spark, small_root(), specs, f"{scratch_dir}/entities")
    assert "history" not in found["customers_envelope"]
    assert_same_rows(cdc.history_columns(found["customers"]["history"]), duck(small_root()), cdc.CUSTOMER_SCD2_HISTORY_SQL)
    assert_same_rows(found["customers"]["current"], duck(small_root()), cdc.CURRENT_STATE_SQL)
    assert_same_rows(found["customers_envelope"]["current"], duck(small_root()), envelope.ENVELOPE_CURRENT_SQL)
    with pytest.raises(ValueError, match="scd_type"):
        envelope.apply_entities(spark, small_root(), [dataclasses.replace(cdc.CUSTOMER_FEED, scd_type=3)], f"{scratch_dir}/entities-3")


def test_an_archive_can_start_at_a_version(spark, scratch_dir):
    feed = cdc.feed(spark, small_root())
    start = cdc.median_version(feed)
    found = cdc.customer_change_archive(spark, small_root(), f"{scratch_dir}/late-archive", start)
    assert found.count() == feed.where(F.col("_commit_version") >= start).count()
    with pytest.raises(cdc.VersionExpired):
        cdc.customer_change_archive(spark, small_root(), f"{scratch_dir}/too-early", feed.agg(F.min("_commit_version")).first()[0] - 1)
    assert not os.path.exists(f"{scratch_dir}/too-early")


@pytest.fixture
def growing_feed(spark, scratch_dir, request):
    """A change feed in a folder of its own, and a way to let further versions arrive."""
    rows, root = cdc.feed(spark, small_root()), f"{scratch_dir}/{request.node.name}"
    ends = cdc.values_at_positions(rows, "_commit_version", lambda n: [n // 2, n])

    def arrive(number):
        low = 0 if number == 0 else ends[number - 1] + 1
        rows.where(F.col("_commit_version").between(low, ends[number])).write.mode("append").parquet(f"{root}/customer_feed.parquet")
        return rows.where(F.col("_commit_version") <= ends[number])

    arrive(0)
    return root, arrive, ends


def test_a_consumer_keeps_its_own_start_and_progress(spark, growing_feed):
    root, arrive, ends = growing_feed
    out = f"{root}/out"
    first = cdc.change_stream_subscribe(spark, root, out)
    starts = {name: spark.read.parquet(f"{out}/{name}/start").first()[0] for name in ("by_version", "by_time")}
    seen = {r.consumer: r["count"] for r in first.groupBy("consumer").count().collect()}
    everything = arrive(1)
    again = {r.consumer: r["count"] for r in cdc.change_stream_subscribe(spark, root, out).groupBy("consumer").count().collect()}
    for name, start in starts.items():
        assert again[name] == everything.where(F.col("_commit_version") >= start).count() > seen[name]
    # The first start has expired by now, which only a new consumer minds.
    newest = cdc.stream_table(spark, root, "customer_feed")
    assert subscriptions.consume(newest, f"{out}/by_version", lambda: cdc.check_retained(0, ends[1])).count() == again["by_version"]
    with pytest.raises(cdc.VersionExpired):
        subscriptions.consume(newest, f"{out}/new", lambda: cdc.check_retained(0, ends[1]))


def test_a_recovered_archive_goes_on_where_the_feed_does(spark, growing_feed):
    root, arrive, ends = growing_feed
    feed, out = cdc.feed(spark, root).cache(), f"{root}/archive"
    # Made up for the test: an archive without the feed's newest version, whose rows all come twice.
    write_changes(feed.where(F.col("_commit_version") < ends[0]), out, "before")
    twice = feed.unionByName(feed.where(F.col("_commit_version") == ends[0]))
    assert recover_archive(twice, out) == twice.count() - feed.where(F.col("_commit_version") < ends[0]).count()
    assert recover_archive(twice, out) == 0
    everything = arrive(1)
    found = cdc.customer_change_archive(spark, root, out)
    assert found.count() == everything.count() + twice.count() - feed.count()
    assert found.select(*feed.columns).exceptAll(everything.unionByName(twice)).count() == 0
    with pytest.raises(cdc.VersionExpired):
        recover_archive(feed.limit(3).withColumn("_commit_version", F.lit(ends[1] + 5)), out)


def test_movement_balances_from_day_to_day(spark):
    found = cdc.gold_customer_movement(spark, os.path.join(data_root(), "odd")).collect()
    days, rows = sorted({r.snapshot_date for r in found}), {(r.snapshot_date, r.country_code): r for r in found}
    for country in {r.country_code for r in found}:
        before = 0
        for day in days:
            r = rows.get((day, country))
            assert (r.customers if r else 0) == before + (r.joined - r.lost + r.moved_in - r.moved_out if r else 0)
            before = r.customers if r else 0


def test_a_late_upsert_does_not_revive_a_deleted_customer(spark, scratch_dir):
    upsert = cdc.feed(spark, small_root()).where("_change_type = 'insert'").limit(1).cache()
    later = lambda kind, by: upsert.withColumns({"_change_type": F.lit(kind), "_commit_version": F.col("_commit_version") + by})
    for batch in (upsert, later("delete", 2), later("update_postimage", 1)):
        apply_change_batch(batch, cdc.CUSTOMER_FEED, f"{scratch_dir}/late-upsert", {})
    assert read_current(spark, f"{scratch_dir}/late-upsert").count() == 0


def test_a_change_without_its_key_stops_the_run_before_any_write(spark, scratch_dir):
    feed = cdc.feed(spark, small_root()).limit(5)
    feed.unionByName(feed.limit(1).withColumn("customer_id", F.lit(None).cast("long"))).write.parquet(f"{scratch_dir}/keyless/customer_feed.parquet")
    target = f"{scratch_dir}/keyless-target"
    with pytest.raises(Exception, match="customer_id_is_present"):
        stream_current_state(cdc.stream_change_feed(spark, f"{scratch_dir}/keyless"), cdc.CUSTOMER_FEED, target, f"{target}-checkpoint", cdc.KEY_RULES)
    assert not os.path.exists(target)
    with pytest.raises(ExpectationFailed, match="customer_id_is_present"):
        apply_change_batch(feed.withColumn("customer_id", F.lit(None).cast("long")), cdc.CUSTOMER_FEED, target, cdc.KEY_RULES)


def test_extracts_that_break_the_contract_are_refused(spark):
    extract = spark.read.parquet(f"{small_root()}/shop_customers.parquet")
    column = extract.columns[0]
    with pytest.raises(ContractError, match=column):
        bronze_customers(extract.drop(column))
    lines = spark.read.parquet(f"{small_root()}/checkout_lines.parquet").limit(3)
    with pytest.raises(ContractError, match="quantity"):
        retail.m.bronze_sales(lines.withColumn("quantity", F.lit("two")))


def test_clustered_files_hold_ranges_apart_from_each_other(spark, scratch_dir):
    path = f"{scratch_dir}/clustered"
    write_clustered(cdc.current_of(cdc.changes(spark, small_root())), ["customer_id"], path, 5)
    ranges = sorted((r[0], r[1]) for r in spark.read.parquet(path).groupBy("_metadata.file_path")
                    .agg(F.min("customer_id"), F.max("customer_id").alias("top")).select("min(customer_id)", "top").collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
