"""Change-data-capture jobs over the customer change feed (row-level feed with commit versions).

Configuration lives in ``CUSTOMER_FEED``; the rules are the generic ones of
``brightlake.operators.cdc``.  Jobs needing a version parameter (median,
thirds, quarters of the distinct commit versions) find it exactly from one
summary pass, collecting at most a bounded number of versions and narrowing
a histogram beyond that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.operators import cdc
from brightlake.operators.cdc import EntitySpec
from brightlake.operators.layout import files_for, write_clustered
from brightlake.operators.medallion import gold_fact_sales
from brightlake.operators.movement import daily_movement
from brightlake.operators.quality import rule_report
from brightlake.operators.sequence import value_spread, values_at_positions
from brightlake.plans.retail import GOLD_FACT_SALES_SQL, publish, silver_inputs
from brightlake.session import run_folder
from brightlake.sources.tables import read_table, stream_table
from brightlake.streaming.append import archive_changes, read_archive
from brightlake.streaming.erasure import erase_deleted
from brightlake.streaming.state import read_current, stream_current_state
from brightlake.streaming.subscriptions import FROM_THE_FIRST, VersionExpired, check_retained, consume, start_of, version_at

FEED_COLUMNS = ["customer_id", "customer_name", "country_code", "status", "updated_at", "_change_type",
                "_commit_version", "_commit_timestamp"]
CURRENT_COLUMNS = ["customer_id", "customer_name", "country_code", "status", "updated_at"]

# The customer change feed: insert and post-images are upserts, delete rows delete,
# pre-images and unknown types are dropped; sequence is (commit version, commit time).
CUSTOMER_FEED = EntitySpec(
    name="customers", source="customer_feed", target="silver.customers_current",
    keys=("customer_id",), sequence_by=("_commit_version", "_commit_timestamp"),
    payload=("customer_name", "country_code", "status", "updated_at"),
    operation_column="_change_type", upsert_values=("insert", "update_postimage"),
    delete_values=("delete",), unknown_operation="drop", carry=("_change_type",),
)
# The update fails when any change row lacks its key.
KEY_RULES = {"customer_id_is_present": "customer_id IS NOT NULL"}
RETENTION_DAYS = 7


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_feed")


def changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.normalize_change_feed(feed(spark, root), CUSTOMER_FEED)


def median_version(df: DataFrame) -> int:
    """The lower middle of the distinct commit versions."""
    return values_at_positions(df, "_commit_version", lambda n: [(n + 1) // 2])[0]


def current_of(changes_df: DataFrame) -> DataFrame:
    return cdc.current_state(changes_df, CUSTOMER_FEED).select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- simple reads

def normalize_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return changes(spark, root)


def latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    return cdc.latest_change_per_key(changes(spark, root), CUSTOMER_FEED).select(*FEED_COLUMNS, "operation")


def feed_commit_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return cdc.commit_change_counts(feed(spark, root))


def cdc_null_key_check(spark: SparkSession, root: str) -> DataFrame:
    """The customer_id_is_present rule evaluated on both change sources."""
    sources = {"customer_feed": feed(spark, root), "change_envelope": read_table(spark, root, "change_envelope")}
    return rule_report(sources, KEY_RULES)


def customer_update_diffs(spark: SparkSession, root: str) -> DataFrame:
    return cdc.update_diffs(feed(spark, root).select(*FEED_COLUMNS), ["customer_id"],
                            list(CUSTOMER_FEED.payload))


# ---------------------------------------------------------------- retention and replay

def retention_window(feed_df: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """One row: as_of (newest commit time), cutoff, earliest replayable version, retained and expired rows."""
    as_of = feed_df.agg(F.max("_commit_timestamp")).first()[0]
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {days * 24} HOURS")
    kept = F.col("_commit_timestamp") >= cutoff
    return feed_df.agg(
        F.min(F.when(kept, F.col("_commit_version"))).alias("earliest_version"),
        F.count_if(kept).alias("retained_rows"),
        F.count_if(~kept).alias("expired_rows"),
    ).select(F.lit(as_of).alias("as_of"), cutoff.alias("cutoff"), "earliest_version",
             F.col("retained_rows").cast("bigint"), F.col("expired_rows").cast("bigint"))


def retained_change_window(spark: SparkSession, root: str) -> DataFrame:
    return retention_window(feed(spark, root))


def read_change_feed(feed_df: DataFrame, start: int, earliest_retained: int) -> DataFrame:
    """Change rows from ``start`` on; fails when ``start`` is older than the earliest retained version."""
    return feed_df.where(F.col("_commit_version") >= check_retained(start, earliest_retained))


def earliest_version(spark: SparkSession, root: str) -> int | None:
    return feed(spark, root).agg(F.min("_commit_version")).first()[0]


def change_feed_from_version(spark: SparkSession, root: str) -> DataFrame:
    """Change rows from the median commit version on, checked against the retained range."""
    rows = feed(spark, root)
    earliest = rows.agg(F.min("_commit_version")).first()[0]
    return read_change_feed(rows, median_version(rows), earliest)


def read_change_feed_since(feed_df: DataFrame, start: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Change rows from the first commit at or after instant ``start`` on, whole versions only.

    The start version is the earliest version with a commit timestamp at or
    after ``start``; every row of that version and later ones is returned, so
    a version is never split.  Fails when ``start`` lies before the retention
    window (``days`` before the newest commit), where changes may be gone.
    """
    window = retention_window(feed_df, days).first()
    if window["as_of"] is not None and start < window["cutoff"]:
        raise VersionExpired(
            f"change feed starting at {start.isoformat()} is gone: retention starts at {window['cutoff'].isoformat()}")
    first = feed_df.where(F.col("_commit_timestamp") >= F.lit(start)).agg(F.min("_commit_version")).first()[0]
    if first is None:
        return feed_df.limit(0)
    return feed_df.where(F.col("_commit_version") >= first)


def stream_change_feed(spark: SparkSession, root: str, start: int | None = None, max_files: int | None = None) -> DataFrame:
    """The change feed as a stream, from version ``start`` on if given; fails if that version has expired."""
    stream = stream_table(spark, root, "customer_feed", max_files)
    if start is None:
        return stream
    return read_change_feed(stream, start, feed(spark, root).agg(F.min("_commit_version")).first()[0])


def change_feed_from_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Change rows for a consumer resuming from three days before the newest commit."""
    rows = feed(spark, root)
    start = rows.agg(F.max("_commit_timestamp") - F.expr("INTERVAL 72 HOURS")).first()[0]
    return read_change_feed_since(rows, start)


def feed_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Backlog of three consumers and whether the next version each needs has expired."""
    rows = feed(spark, root)
    archive, current, newest = values_at_positions(rows, "_commit_version",
                                                   lambda n: [max(1, n // 4), max(1, n // 2), n])
    positions = {"archive": archive, "current": current, "history": newest}
    earliest = retention_window(rows).first()["earliest_version"]
    return consumer_lag(spark, rows, positions, earliest)


def consumer_lag(spark: SparkSession, feed_df: DataFrame, positions: dict[str, int], earliest: int) -> DataFrame:
    """Per consumer: distinct versions and rows above its position, and whether it has a gap.

    A gap is ``position + 1 < earliest replayable``; a missing version number alone is not one.
    """
    consumers = spark.createDataFrame(list(positions.items()), "consumer string, position bigint")
    per_version = feed_df.groupBy("_commit_version").agg(F.count(F.lit(1)).alias("n"))
    # The consumers come from the caller's dict on the driver, so broadcasting them is bounded by it.
    lagging = F.broadcast(consumers).join(per_version, F.col("_commit_version") > F.col("position"), "left")
    return lagging.groupBy("consumer", "position").agg(
        F.count("_commit_version").alias("backlog_versions"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("backlog_rows"),
    ).select("consumer", "position", "backlog_versions", "backlog_rows",
             F.lit(earliest).cast("bigint").alias("earliest_replayable"),
             (F.col("position") + 1 < F.lit(earliest)).alias("gap"))


# ---------------------------------------------------------------- snapshots

def feed_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Change feed between the state at the median version and the final state."""
    ch = changes(spark, root)
    boundary = median_version(feed(spark, root))
    version = feed(spark, root).agg(F.max("_commit_version")).first()[0] + 1
    old = current_of(ch.where(F.col("_commit_version") <= boundary))
    new = current_of(ch)
    return cdc.snapshot_diff(old, new, ["customer_id"], list(CUSTOMER_FEED.payload), F.lit(version).cast("bigint"))


def mutate_with_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply UPDATE, DELETE and INSERT statements to the current table; return the change rows.

    The mutated table and its change rows are written below the run folder.
    """
    out = target or run_folder(spark, "customers_mutated")
    table = publish(spark, current_of(changes(spark, root)), f"{out}/before")
    v0 = feed(spark, root).agg(F.max("_commit_version")).first()[0]
    top_id = table.agg(F.max("customer_id")).first()[0]
    table, upd = cdc.update_where(table, (F.col("status") == "SUSPENDED") & (F.col("country_code") == "NP"),
                                  {"status": F.lit("INACTIVE")}, v0 + 1)
    table, dele = cdc.delete_where(table, F.col("status") == "PENDING", v0 + 2)
    new_row = spark.createDataFrame([(top_id + 1, "New Customer", "US", "ACTIVE", None)],
                                    "customer_id bigint, customer_name string, country_code string, "
                                    "status string, updated_at timestamp")
    table, ins = cdc.insert_rows(table, new_row, v0 + 3)
    publish(spark, table, f"{out}/table")
    return publish(spark, upd.unionByName(dele).unionByName(ins), f"{out}/changes", mode="append")


def hydrate(snapshot: DataFrame, later_changes: DataFrame, boundary: int) -> DataFrame:
    """Current state from a snapshot taken at ``boundary`` plus the changes after it (idempotent)."""
    seeded = (snapshot.withColumn("_commit_version", F.lit(boundary).cast("bigint"))
              .withColumn("_commit_timestamp", F.lit(None).cast("timestamp"))
              .withColumn("operation", F.lit(cdc.UPSERT)).withColumn("_change_type", F.lit("insert")))
    after = later_changes.where(F.col("_commit_version") > boundary)
    return cdc.current_rows(cdc.apply_scd1(seeded, after, CUSTOMER_FEED), CUSTOMER_FEED).select(*CURRENT_COLUMNS)


def cdc_hydrate_from_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Snapshot at the median version loaded as inserts, later changes applied, one target written."""
    ch = changes(spark, root)
    boundary = median_version(feed(spark, root))
    snapshot = current_of(ch.where(F.col("_commit_version") <= boundary))
    out = target or run_folder(spark, "customers_hydrated")
    return publish(spark, hydrate(snapshot, ch, boundary), out)


def rehydrate(snapshot: DataFrame, later_changes: DataFrame, boundary: int,
              last_applied: int, earliest_retained: int) -> DataFrame:
    """The state that replaces one left behind by a gap: the snapshot's rows with the changes after ``boundary``.

    Nothing of the old state is kept, so keys that the lost changes deleted go.
    Refuses when there is no gap to repair.
    """
    if not last_applied + 1 < earliest_retained:
        raise ValueError(f"no gap: last applied {last_applied}, earliest retained {earliest_retained}")
    return hydrate(snapshot, later_changes, boundary)


def rehydrate_after_gap(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """A consumer that stopped at the first third of versions, with changes lost up to two thirds, rebuilt from a fresh snapshot."""
    ch = changes(spark, root)
    b1, b2 = values_at_positions(feed(spark, root), "_commit_version", lambda n: [max(1, n // 3), max(1, n * 2 // 3)])
    snapshot = current_of(ch.where(F.col("_commit_version") <= b2))
    # The feed retains versions after b2 only; the consumer stopped at b1.
    earliest_retained = ch.where(F.col("_commit_version") > b2).agg(F.min("_commit_version")).first()[0]
    rebuilt = rehydrate(snapshot, ch, b2, b1, earliest_retained if earliest_retained is not None else b2 + 1)
    out = target or run_folder(spark, "customers_rehydrated")
    return publish(spark, rebuilt, out)


# ---------------------------------------------------------------- history

def history_columns(h: DataFrame) -> DataFrame:
    """The published history shape: payload, and the versions that open and close each row."""
    return h.select("customer_id", "customer_name", "country_code", "status", "updated_at",
                    F.col("_commit_version").alias("valid_from"),
                    F.col("_next._commit_version").alias("valid_to"))


def history(ch: DataFrame) -> DataFrame:
    spread = value_spread(ch, "_commit_version", cdc.HISTORY_RANGES)
    return history_columns(cdc.scd2_history(ch, CUSTOMER_FEED, spread=spread))


def customer_scd2_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Version history of customers; a run on an existing ``target`` adds to its history."""
    return cdc.update_history(changes(spark, root), CUSTOMER_FEED, target or run_folder(spark, "customers_history"), history_columns)


def state_as_of(history_df: DataFrame, version: int) -> DataFrame:
    v = F.lit(version)
    return history_df.where((F.col("valid_from") <= v) & (F.col("valid_to").isNull() | (v < F.col("valid_to"))))


def customer_state_as_of_version(spark: SparkSession, root: str) -> DataFrame:
    ch = changes(spark, root)
    return state_as_of(history(ch), median_version(feed(spark, root))).select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- streams

def customer_cdc_current_state(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The change feed read as a stream and applied to silver customers_current over triggered runs."""
    out = target or run_folder(spark, "customers_current")
    stream_current_state(stream_change_feed(spark, root), CUSTOMER_FEED, f"{out}/table",
                         f"{out}/_checkpoint", KEY_RULES)
    return read_current(spark, f"{out}/table").select(*CURRENT_COLUMNS)


def customer_change_archive(spark: SparkSession, root: str, target: str | None = None, start: int | None = None) -> DataFrame:
    """Every change row landed unchanged in an append-only archive partitioned by commit date.

    ``start`` is the first commit version to archive; it counts on the first
    run only.  A run on an existing ``target`` goes on where the last one stopped.
    """
    out = target or run_folder(spark, "customer_changes")
    first = start_of(spark, out, lambda: FROM_THE_FIRST if start is None else check_retained(start, earliest_version(spark, root)))
    archive_changes(stream_table(spark, root, "customer_feed").where(F.col("_commit_version") >= first), out)
    return read_archive(spark, out, FEED_COLUMNS)


def change_stream_subscribe(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What two consumers of the change stream have received, one that starts at the median version and one 72 hours before the newest commit.

    A run on an existing ``target`` adds what is new for each.
    """
    out, rows = target or run_folder(spark, "change_consumers"), feed(spark, root)

    def three_days_back() -> int:
        return version_at(rows, rows.agg(F.max("_commit_timestamp") - F.expr("INTERVAL 72 HOURS")).first()[0])

    received = []
    for name, start in (("by_version", lambda: median_version(rows)), ("by_time", three_days_back)):
        table = consume(stream_table(spark, root, "customer_feed"), f"{out}/{name}", lambda: check_retained(start(), earliest_version(spark, root)))
        received.append(table.select(F.lit(name).alias("consumer"), *FEED_COLUMNS))
    return received[0].unionByName(received[1])


def feed_customer(shop_id: str) -> Column:
    """The number under which the change feed holds a shop's customer; null for ids of another form.

    Shop ids are the letter C and ten digits: three for the block of numbers, and seven within it.
    """
    number = F.when(F.col(shop_id).rlike(r"^C[0-9]{10}\z"), F.substring(shop_id, 2, 10).cast("bigint"))
    return F.floor(number / 10_000_000).cast("bigint") * 1_000_000_000 + number % 10_000_000


def gold_fact_customer_at_sale(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The gold sales fact with each customer's country and status as they were at the time of sale."""
    customers, products, sales = silver_inputs(spark, root)
    fact = cdc.with_state_at(gold_fact_sales(sales, customers, products), feed_customer("customer_id"), "sale_ts", changes(spark, root), CUSTOMER_FEED,
                             "_commit_timestamp", {"country_code": "customer_country", "status": "customer_status"})
    return publish(spark, fact, target or run_folder(spark, "fact_customer_at_sale"))


def deleted_customer_erasure(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The change archive after the names of customers deleted at the source were erased from it."""
    out = target or run_folder(spark, "customer_changes")
    customer_change_archive(spark, root, out)
    erase_deleted(spark, out, CUSTOMER_FEED, ["customer_name"], FEED_COLUMNS)
    return read_archive(spark, out, FEED_COLUMNS)


def gold_customer_movement(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily customer numbers by country, written as the gold snapshot table."""
    return publish(spark, daily_movement(changes(spark, root), CUSTOMER_FEED, "country_code", "_commit_timestamp"), target or run_folder(spark, "customer_movement"))


def clustered_current_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current customers written as files of disjoint, sorted customer_id ranges."""
    current = current_of(changes(spark, root))
    out = target or run_folder(spark, "customers_clustered")
    write_clustered(current, ["customer_id"], out, files_for(current, 1_000_000))
    return spark.read.parquet(out)


def key_range_predicates(key: str, low: int, high: int, parts: int) -> list[str]:
    """SQL predicates splitting ``key`` into ``parts`` ranges that together cover every row once.

    The first range also takes null keys and everything below ``low``, the
    last everything from its bound up, so bounds never lose or double a row.
    """
    step = max(1, -(-(high - low + 1) // parts))
    bounds = [low + i * step for i in range(1, parts) if low + i * step <= high]
    if not bounds:
        return ["1 = 1"]
    preds = [f"{key} < {bounds[0]} OR {key} IS NULL"]
    preds += [f"{key} >= {a} AND {key} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{key} >= {bounds[-1]}")
    return preds


def database_snapshot(spark: SparkSession, url: str, table: str, key: str, low: int, high: int,
                      parts: int, properties: dict | None = None) -> DataFrame:
    """Initial snapshot of an operational table read over JDBC in ``parts`` parallel key ranges."""
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, low, high, parts),
                           properties=properties or {})


def read_in_key_ranges(source: DataFrame, key: str, parts: int) -> DataFrame:
    """The same range split applied to a DataFrame source (each range a pushed-down filter)."""
    low, high = source.agg(F.min(key), F.max(key)).first()
    if low is None:
        return source
    pieces = [source.where(p) for p in key_range_predicates(key, low, high, parts)]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def database_snapshot_read(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The current customer table landed as a source, read back in 16 key ranges and landed for hydration.

    The stand-in source is written clustered on the key, as an operational
    table is ordered by its primary key, so each range read skips the files
    and row groups outside its range instead of scanning the whole key column.
    """
    out = target or run_folder(spark, "customer_snapshot")
    current = current_of(changes(spark, root))
    write_clustered(current, ["customer_id"], f"{out}/source", files_for(current, 1_000_000))
    source = spark.read.parquet(f"{out}/source")
    return publish(spark, read_in_key_ranges(source, "customer_id", 16), f"{out}/snapshot")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NORMALIZED = """normalized AS (
  SELECT *, CASE WHEN _change_type = 'delete' THEN 'DELETE' ELSE 'UPSERT' END AS operation
  FROM customer_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete'))"""

_WINNER_ORDER = """(operation = 'UPSERT') DESC, customer_name DESC NULLS LAST, country_code DESC NULLS LAST,
  status DESC NULLS LAST, updated_at DESC NULLS LAST, _change_type DESC"""

_VERSIONS = """versions AS (
  SELECT v, row_number() OVER (ORDER BY v) AS pos, count(*) OVER () AS n
  FROM (SELECT DISTINCT _commit_version AS v FROM customer_feed))"""


def _current_sql(name: str, bound: str = "TRUE") -> str:
    return f"""{name} AS (
  SELECT customer_id, customer_name, country_code, status, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC,
           _commit_timestamp DESC, {_WINNER_ORDER}) AS rn
    FROM normalized WHERE {bound})
  WHERE rn = 1 AND operation = 'UPSERT')"""


NORMALIZE_CHANGE_FEED_SQL = f"WITH {_NORMALIZED} SELECT * FROM normalized"

LATEST_CHANGE_PER_KEY_SQL = f"""WITH {_NORMALIZED}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC,
         _commit_timestamp DESC, {_WINNER_ORDER}) AS rn FROM normalized)
WHERE rn = 1"""

CDC_NULL_KEY_CHECK_SQL = """
SELECT 'customer_feed' AS source_table, 'customer_id_is_present' AS rule, count(*)::BIGINT AS rows_checked,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS violations,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM customer_feed
UNION ALL
SELECT 'change_envelope', 'customer_id_is_present', count(*)::BIGINT,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 FROM change_envelope"""

FEED_COMMIT_CHANGE_COUNTS_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS commit_ts,
       count(*) FILTER (WHERE _change_type = 'insert')::BIGINT AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_preimage')::BIGINT AS preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS postimages,
       count(*) FILTER (WHERE _change_type = 'delete')::BIGINT AS deletes,
       count(*) FILTER (WHERE _change_type IS NULL OR _change_type NOT IN
                        ('insert', 'update_preimage', 'update_postimage', 'delete'))::BIGINT AS other,
       count(*)::BIGINT AS total
FROM customer_feed GROUP BY _commit_version"""

CHANGE_FEED_FROM_VERSION_SQL = f"""WITH {_VERSIONS}
SELECT f.* FROM customer_feed f
WHERE f._commit_version >= (SELECT v FROM versions WHERE pos = (n + 1) // 2)"""

_RETAINED = """retained AS (
  SELECT as_of, as_of - INTERVAL 168 HOURS AS cutoff,
         min(_commit_version) FILTER (WHERE _commit_timestamp >= as_of - INTERVAL 168 HOURS) AS earliest_version,
         count(*) FILTER (WHERE _commit_timestamp >= as_of - INTERVAL 168 HOURS)::BIGINT AS retained_rows,
         count(*) FILTER (WHERE _commit_timestamp < as_of - INTERVAL 168 HOURS)::BIGINT AS expired_rows
  FROM customer_feed, (SELECT max(_commit_timestamp) AS as_of FROM customer_feed) GROUP BY as_of)"""

RETAINED_CHANGE_WINDOW_SQL = f"WITH {_RETAINED} SELECT * FROM retained"

CHANGE_FEED_FROM_TIMESTAMP_SQL = """
WITH start AS (SELECT max(_commit_timestamp) - INTERVAL 72 HOURS AS ts FROM customer_feed),
first_version AS (SELECT min(_commit_version) AS v FROM customer_feed, start WHERE _commit_timestamp >= start.ts)
SELECT f.* FROM customer_feed f, first_version WHERE f._commit_version >= first_version.v"""

FEED_CONSUMER_LAG_SQL = f"""WITH {_VERSIONS}, {_RETAINED},
consumers AS (
  SELECT 'archive' AS consumer, v AS position FROM versions WHERE pos = greatest(1, n // 4)
  UNION ALL SELECT 'current', v FROM versions WHERE pos = greatest(1, n // 2)
  UNION ALL SELECT 'history', v FROM versions WHERE pos = n)
SELECT consumer, position,
       (SELECT count(DISTINCT _commit_version) FROM customer_feed WHERE _commit_version > position)::BIGINT AS backlog_versions,
       (SELECT count(*) FROM customer_feed WHERE _commit_version > position)::BIGINT AS backlog_rows,
       (SELECT earliest_version FROM retained) AS earliest_replayable,
       position + 1 < (SELECT earliest_version FROM retained) AS gap
FROM consumers"""

CURRENT_STATE_SQL = f"WITH {_NORMALIZED}, {_current_sql('cur')} SELECT * FROM cur"

FEED_SNAPSHOT_DIFF_SQL = f"""WITH {_NORMALIZED}, {_VERSIONS},
{_current_sql('old', "_commit_version <= (SELECT v FROM versions WHERE pos = (n + 1) // 2)")},
{_current_sql('new')},
ver AS (SELECT max(_commit_version) + 1 AS v FROM customer_feed)
SELECT n.*, 'insert' AS _change_type, (SELECT v FROM ver) AS _commit_version FROM new n
 WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.customer_id = n.customer_id)
UNION ALL
SELECT o.*, 'delete', (SELECT v FROM ver) FROM old o
 WHERE NOT EXISTS (SELECT 1 FROM new n WHERE o.customer_id = n.customer_id)
UNION ALL
SELECT o.*, 'update_preimage', (SELECT v FROM ver) FROM old o JOIN new n USING (customer_id)
 WHERE (o.customer_name, o.country_code, o.status, o.updated_at) IS DISTINCT FROM
       (n.customer_name, n.country_code, n.status, n.updated_at)
UNION ALL
SELECT n.*, 'update_postimage', (SELECT v FROM ver) FROM old o JOIN new n USING (customer_id)
 WHERE (o.customer_name, o.country_code, o.status, o.updated_at) IS DISTINCT FROM
       (n.customer_name, n.country_code, n.status, n.updated_at)"""

MUTATE_WITH_CHANGES_SQL = f"""WITH {_NORMALIZED}, {_current_sql('cur')},
v AS (SELECT (SELECT max(_commit_version) FROM customer_feed) AS v0, (SELECT max(customer_id) FROM cur) AS top)
SELECT customer_id, customer_name, country_code, status, updated_at, 'update_preimage' AS _change_type,
       v0 + 1 AS _commit_version FROM cur, v WHERE status = 'SUSPENDED' AND country_code = 'NP'
UNION ALL
SELECT customer_id, customer_name, country_code, 'INACTIVE', updated_at, 'update_postimage', v0 + 1
  FROM cur, v WHERE status = 'SUSPENDED' AND country_code = 'NP'
UNION ALL
SELECT customer_id, customer_name, country_code, status, updated_at, 'delete', v0 + 2
  FROM cur, v WHERE status = 'PENDING'
UNION ALL
SELECT top + 1, 'New Customer', 'US', 'ACTIVE', NULL::TIMESTAMPTZ, 'insert', v0 + 3 FROM v"""

_HISTORY = f"""{_NORMALIZED},
events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, _commit_version, _commit_timestamp
                                              ORDER BY {_WINNER_ORDER}) AS rn FROM normalized)
  WHERE rn = 1),
history AS (
  SELECT customer_id, customer_name, country_code, status, updated_at, _commit_version AS valid_from,
         next_version AS valid_to
  FROM (SELECT *, lead(_commit_version) OVER (PARTITION BY customer_id
                                              ORDER BY _commit_version, _commit_timestamp) AS next_version
        FROM events)
  WHERE operation = 'UPSERT')"""

CUSTOMER_SCD2_HISTORY_SQL = f"WITH {_HISTORY} SELECT * FROM history"

CUSTOMER_STATE_AS_OF_VERSION_SQL = f"""WITH {_HISTORY}, {_VERSIONS},
m AS (SELECT v FROM versions WHERE pos = (n + 1) // 2)
SELECT customer_id, customer_name, country_code, status, updated_at FROM history, m
WHERE valid_from <= m.v AND (valid_to IS NULL OR m.v < valid_to)"""

CUSTOMER_UPDATE_DIFFS_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_feed WHERE _change_type IN ('update_preimage', 'update_postimage')),
g AS (
  SELECT customer_id, _commit_version,
         count(*) FILTER (WHERE _change_type = 'update_preimage')::BIGINT AS pre_rows,
         count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS post_rows,
         first({'customer_name': customer_name, 'country_code': country_code, 'status': status,
                'updated_at': updated_at}) FILTER (WHERE _change_type = 'update_preimage') AS pre,
         first({'customer_name': customer_name, 'country_code': country_code, 'status': status,
                'updated_at': updated_at}) FILTER (WHERE _change_type = 'update_postimage') AS post
  FROM d GROUP BY customer_id, _commit_version)
SELECT customer_id, _commit_version, pre_rows, post_rows,
       CASE WHEN pre_rows = 1 AND post_rows = 1 THEN list_filter([
         CASE WHEN pre.customer_name IS DISTINCT FROM post.customer_name THEN 'customer_name' END,
         CASE WHEN pre.country_code IS DISTINCT FROM post.country_code THEN 'country_code' END,
         CASE WHEN pre.status IS DISTINCT FROM post.status THEN 'status' END,
         CASE WHEN pre.updated_at IS DISTINCT FROM post.updated_at THEN 'updated_at' END],
         lambda x: x IS NOT NULL) END AS changed_columns
FROM g"""

CUSTOMER_CHANGE_ARCHIVE_SQL = """
SELECT *, (_commit_timestamp AT TIME ZONE 'UTC')::DATE AS commit_date FROM customer_feed"""

CHANGE_STREAM_SUBSCRIBE_SQL = f"""WITH {_VERSIONS},
starts AS (
  SELECT 'by_version' AS consumer, v AS start FROM versions WHERE pos = (n + 1) // 2
  UNION ALL SELECT 'by_time', min(_commit_version) FROM customer_feed
   WHERE _commit_timestamp >= (SELECT max(_commit_timestamp) - INTERVAL 72 HOURS FROM customer_feed))
SELECT consumer, f.* FROM starts JOIN customer_feed f ON f._commit_version >= start"""

# Each date's full state is built anew here; the job itself never does that.
GOLD_CUSTOMER_MOVEMENT_SQL = f"""WITH {_NORMALIZED},
dated AS (SELECT *, (_commit_timestamp AT TIME ZONE 'UTC')::DATE AS day FROM normalized),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous FROM (SELECT DISTINCT day FROM dated)),
states AS (
  SELECT day, customer_id, country_code FROM (
    SELECT days.day, d.* EXCLUDE (day), row_number() OVER (PARTITION BY days.day, customer_id ORDER BY _commit_version DESC,
           _commit_timestamp DESC, {_WINNER_ORDER}) AS rn
    FROM days JOIN dated d ON d.day <= days.day)
  WHERE rn = 1 AND operation = 'UPSERT'),
pairs AS (
  SELECT coalesce(n.day, o.next) AS day, n.customer_id AS now, o.customer_id AS old, n.country_code AS country, o.country_code AS old_country
  FROM (SELECT s.*, days.previous FROM states s JOIN days USING (day)) n
  FULL JOIN (SELECT s.*, days.day AS next FROM states s JOIN days ON days.previous = s.day) o ON o.next = n.day AND o.customer_id = n.customer_id),
counted AS (
  SELECT day, country, 1 AS customers, (old IS NULL)::INT AS joined, 0 AS lost,
         (old IS NOT NULL AND country IS DISTINCT FROM old_country)::INT AS moved_in, 0 AS moved_out FROM pairs WHERE now IS NOT NULL
  UNION ALL
  SELECT day, old_country, 0, 0, (now IS NULL)::INT, 0, (now IS NOT NULL AND country IS DISTINCT FROM old_country)::INT FROM pairs WHERE old IS NOT NULL)
SELECT day AS snapshot_date, country AS country_code, sum(customers)::BIGINT AS customers, sum(joined)::BIGINT AS joined, sum(lost)::BIGINT AS lost,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out
FROM counted GROUP BY ALL HAVING sum(customers) + sum(joined) + sum(lost) + sum(moved_in) + sum(moved_out) > 0"""

GOLD_FACT_CUSTOMER_AT_SALE_SQL = f"""WITH {_NORMALIZED},
fact AS (SELECT *, CASE WHEN regexp_full_match(customer_id, 'C[0-9]{{10}}') THEN substr(customer_id, 2)::BIGINT END AS n, row_number() OVER () AS row
         FROM ({GOLD_FACT_SALES_SQL})),
states AS (
  SELECT row, arg_max({{'operation': operation, 'country': c.country_code, 'status': c.status}},
                      (_commit_version, _commit_timestamp, operation = 'UPSERT', coalesce(customer_name, ''), coalesce(country_code, ''), coalesce(status, ''))) AS s
  FROM fact JOIN normalized c ON c.customer_id = (n // 10000000) * 1000000000 + n % 10000000 AND _commit_timestamp <= sale_ts GROUP BY row)
SELECT fact.* EXCLUDE (n, row), CASE WHEN s.operation = 'UPSERT' THEN s.country END AS customer_country,
       CASE WHEN s.operation = 'UPSERT' THEN s.status END AS customer_status
FROM fact LEFT JOIN states USING (row)"""

DELETED_CUSTOMER_ERASURE_SQL = """
WITH deletes AS (
  SELECT customer_id, max((_commit_version, _commit_timestamp)) AS last FROM customer_feed d
  WHERE _change_type = 'delete' AND NOT EXISTS (
    SELECT 1 FROM customer_feed u WHERE u.customer_id = d.customer_id AND u._commit_version = d._commit_version
     AND u._commit_timestamp = d._commit_timestamp AND u._change_type IN ('insert', 'update_postimage'))
  GROUP BY customer_id)
SELECT f.* REPLACE (CASE WHEN last IS NULL OR (_commit_version, _commit_timestamp) > last THEN customer_name END AS customer_name),
       (_commit_timestamp AT TIME ZONE 'UTC')::DATE AS commit_date
FROM customer_feed f LEFT JOIN deletes USING (customer_id)"""
