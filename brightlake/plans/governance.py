"""Governance jobs: row filters, column masks, tag policies, privileges, access and lineage review.

Policy decisions are made for an explicit principal and date, because
open-source Spark has no account groups or session identity.  The
principal reviewed by the single-principal jobs is the smallest principal
holding an entitlement active on the review date.  The results are filtered
data, not a security boundary: anyone able to read the underlying files
bypasses them, so filters run before masks and an unknown principal gets no
rows.

The reference SQL constants at the end state each job's result in DuckDB
over the same raw tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.text import mask_email
from brightlake.functions.time import utc_date, utc_instant
from brightlake.operators import governance as g
from brightlake.plans import envelope as env
from brightlake.sources.tables import read_table

REVIEW_DATE = dt.date(2025, 2, 15)
AUDIT_DATE = dt.date(2025, 3, 31)
AUDIT_SINCE = "2025-03-01"
UNUSED_WINDOW_DAYS = 90
LINEAGE_DAYS = 30
FACT_TABLE = "retail_prod.gold.fact_sales"
BRONZE_SALES_TABLE = "retail_prod.bronze.sales"
CATALOG = "retail_prod"

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "city", "loyalty_tier", "email", "country_code"]

# Column tags of shop_customers in order of precedence, and its table tags.
CUSTOMER_COLUMN_TAGS = {"email": ("pii_email", "pii"), "customer_name": ("pii",)}
CUSTOMER_TABLE_TAGS = ("country_restricted",)


def _policy_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "entitlements"), read_table(spark, root, "role_members")


def reviewed_principal(entitlements: DataFrame, as_of: dt.date = REVIEW_DATE) -> str | None:
    return g.first_active_principal(entitlements, as_of)


# ---------------------------------------------------------------- row filters and masks

def entitled_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows the reviewed principal may see on the review date, repeats kept."""
    ents, members = _policy_tables(spark, root)
    customers = read_table(spark, root, "shop_customers").select(*CUSTOMER_COLUMNS)
    return g.country_row_filter(customers, reviewed_principal(ents), ents, members, REVIEW_DATE)


def visible_rows_per_principal(spark: SparkSession, root: str) -> DataFrame:
    """For every known principal: administrator flag, entitled countries and visible customer rows."""
    ents, members = _policy_tables(spark, root)
    return g.visibility_matrix(read_table(spark, root, "shop_customers"), members, ents, REVIEW_DATE)


def masked_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Customer emails as a principal outside the PII readers sees them."""
    customers = read_table(spark, root, "shop_customers")
    return customers.select("customer_id", "email", mask_email("email").alias("email_masked"))


def view_name(prefix: str, principal: str | None) -> str:
    """A temporary view name for one principal: letters, digits and underscores only.

    A digest of the exact name keeps similar principals apart.
    """
    readable = re.sub(r"[^0-9A-Za-z]+", "_", principal or "nobody").strip("_").lower()
    return f"{prefix}_{readable}_{hashlib.sha256(repr(principal).encode()).hexdigest()[:12]}"


def secured_view(spark: SparkSession, rows: DataFrame, principal: str | None, entitlements: DataFrame,
                 members: DataFrame, as_of: dt.date, name: str, email_col: str = "email") -> DataFrame:
    """Row filter, then email mask, published as a temporary view for ``principal``.

    Filtering comes first so a masked value never reveals which rows exist.
    """
    visible = g.country_row_filter(rows, principal, entitlements, members, as_of)
    mask = g.email_mask_for(principal, members)
    cols = [mask(F.col(c)).alias(c) if c == email_col else F.col(c) for c in visible.columns]
    view = view_name(name, principal)
    visible.select(*cols).createOrReplaceTempView(view)
    return spark.table(view)


def secured_customer_view(spark: SparkSession, root: str) -> DataFrame:
    """The envelope's current customer table as the reviewed principal's secured view."""
    ents, members = _policy_tables(spark, root)
    current = env.envelope_entity_apply(spark, root)
    return secured_view(spark, current, reviewed_principal(ents), ents, members, REVIEW_DATE,
                        "customers_envelope_secured")


def redact(c):
    """The central mask for personal names: null stays null, any other value becomes ****."""
    return F.when(c.isNotNull(), F.lit("****"))


def tag_policy_apply(spark: SparkSession, root: str) -> DataFrame:
    """Customers with every tagged policy applied for the reviewed principal.

    Policies are bound to tags, not to columns: ``pii_email`` masks the local
    part of an address, ``pii`` redacts the value (the first tag of a column
    with a policy wins), and the table tag ``country_restricted`` applies the
    dated country row filter.  PII readers see tagged columns unmasked.
    """
    ents, members = _policy_tables(spark, root)
    principal = reviewed_principal(ents)
    customers = read_table(spark, root, "shop_customers").select(*CUSTOMER_COLUMNS)
    masks = {} if g.is_member(members, principal, g.PII_READERS) else {"pii_email": mask_email, "pii": redact}
    filters = {"country_restricted":
               lambda df: g.country_row_filter(df, principal, ents, members, REVIEW_DATE)}
    return g.apply_tag_policies(customers, CUSTOMER_COLUMN_TAGS, masks, filters, CUSTOMER_TABLE_TAGS)


# ---------------------------------------------------------------- privileges and access

def access_tables(access: DataFrame) -> DataFrame:
    return access.select(F.col("object").alias("table_full_name")).where(F.col("table_full_name").isNotNull()).distinct()


def effective(spark: SparkSession, root: str) -> DataFrame:
    grants = read_table(spark, root, "privilege_grants")
    members = read_table(spark, root, "role_members")
    access = read_table(spark, root, "access_log")
    return g.effective_table_privileges(access_tables(access), grants, members)


def effective_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Which principal may SELECT or MODIFY which accessed table, by direct, group and inherited grants."""
    return effective(spark, root)


def privilege_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct table-level grants of one catalog, ordered by schema, table and grantee."""
    grants = read_table(spark, root, "privilege_grants")
    parts = F.split(F.col("object"), r"\.", -1)
    return (grants.where((F.col("scope") == "TABLE") & (F.size(parts) == 3) & (parts[0] == CATALOG))
            .select("grantee", parts[0].alias("table_catalog"), parts[1].alias("table_schema"),
                    parts[2].alias("table_name"), F.col("privilege").alias("privilege_type"))
            .distinct()
            .orderBy("table_schema", "table_name", "grantee"))


def access_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, denials, unknown outcomes and grant changes per principal, object and UTC day."""
    access = read_table(spark, root, "access_log")
    return g.access_summary(access, utc_instant(AUDIT_SINCE), utc_date("event_time"))


def unexplained_access(spark: SparkSession, root: str) -> DataFrame:
    """Allowed SELECT or MODIFY attempts with no effective privilege behind them."""
    access = read_table(spark, root, "access_log")
    return g.unexplained_attempts(access, effective(spark, root)).select(
        "event_time", "principal", "object", "action", "allowed")


def unused_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Effective privileges not used by an allowed attempt in the 90 days before the audit date."""
    access = read_table(spark, root, "access_log")
    since = utc_instant((AUDIT_DATE - dt.timedelta(days=UNUSED_WINDOW_DAYS)).isoformat())
    return g.unused_grants(effective(spark, root), access, since)


def layer_access_violations(spark: SparkSession, root: str) -> DataFrame:
    """Effective table privileges that break the access rules of their layer, with the last time each was used."""
    return g.layer_violations(effective(spark, root), read_table(spark, root, "role_members"), read_table(spark, root, "access_log"))


def entitlement_review(spark: SparkSession, root: str) -> DataFrame:
    """Entitlements expired, expiring within 30 days, not yet valid or never approved on the audit date."""
    return g.entitlement_flags(read_table(spark, root, "entitlements"), AUDIT_DATE)


# ---------------------------------------------------------------- lineage

def table_lineage(spark: SparkSession, root: str) -> DataFrame:
    """One-hop lineage events into the gold sales fact over the last 30 days, repeats kept."""
    events = read_table(spark, root, "lineage_log")
    since = AUDIT_DATE - dt.timedelta(days=LINEAGE_DAYS)
    return (events.where((F.col("target_table_full_name") == FACT_TABLE) & (F.col("event_date") >= F.lit(since)))
            .select("source_table_full_name", "target_table_full_name", "event_time"))


def upstream_lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every table feeding the gold sales fact through any number of hops, with the fewest hops."""
    edges = g.lineage_edges(read_table(spark, root, "lineage_log"))
    return g.reachable_tables(edges, FACT_TABLE, upstream=True)


def downstream_lineage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every table fed by bronze sales through any number of hops, with the fewest hops."""
    edges = g.lineage_edges(read_table(spark, root, "lineage_log"))
    return g.reachable_tables(edges, BRONZE_SALES_TABLE, upstream=False)


def credential_theft_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each principal, the tables that a theft of its credentials may have corrupted, since when, and how many read them."""
    return g.theft_impact(read_table(spark, root, "access_log"), read_table(spark, root, "lineage_log"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ACTIVE = """(valid_from <= DATE '2025-02-15' AND valid_to >= DATE '2025-02-15' AND country_code IS NOT NULL)"""
_P = f"(SELECT min(principal) FROM entitlements WHERE {_ACTIVE})"
_IS_ADMIN = f"EXISTS (SELECT 1 FROM role_members WHERE principal = {_P} AND group_name = 'regional_admins')"
_IS_PII = f"EXISTS (SELECT 1 FROM role_members WHERE principal = {_P} AND group_name = 'pii_readers')"
_ENTITLED = f"(SELECT country_code FROM entitlements WHERE principal = {_P} AND {_ACTIVE})"
_MASK = "regexp_replace({c}, '^[^@]+', '****')"

ENTITLED_CUSTOMER_ROWS_SQL = f"""
SELECT customer_id, customer_name, city, loyalty_tier, email, country_code FROM shop_customers
WHERE {_P} IS NOT NULL AND ({_IS_ADMIN} OR country_code IN {_ENTITLED})"""

VISIBLE_ROWS_PER_PRINCIPAL_SQL = f"""
WITH p AS (SELECT principal FROM role_members UNION SELECT principal FROM entitlements),
adm AS (SELECT DISTINCT principal FROM role_members WHERE group_name = 'regional_admins'),
ent AS (SELECT DISTINCT principal, country_code FROM entitlements WHERE {_ACTIVE}),
per AS (SELECT country_code, count(*) AS n FROM shop_customers GROUP BY country_code),
seen AS (SELECT e.principal, list_sort(list(e.country_code)) AS countries, coalesce(sum(per.n), 0) AS n
         FROM ent e LEFT JOIN per ON e.country_code = per.country_code GROUP BY e.principal)
SELECT p.principal, adm.principal IS NOT NULL AS is_admin,
       CASE WHEN adm.principal IS NOT NULL THEN []::VARCHAR[] ELSE coalesce(seen.countries, []::VARCHAR[]) END,
       (CASE WHEN adm.principal IS NOT NULL THEN (SELECT count(*) FROM shop_customers)
             ELSE coalesce(seen.n, 0) END)::BIGINT
FROM p LEFT JOIN adm ON p.principal = adm.principal LEFT JOIN seen ON p.principal = seen.principal
WHERE p.principal IS NOT NULL"""

MASKED_CUSTOMER_EMAILS_SQL = f"SELECT customer_id, email, {_MASK.format(c='email')} FROM shop_customers"

SECURED_CUSTOMER_VIEW_SQL = f"""
SELECT customer_id, customer_name, country_code, status,
       CASE WHEN {_IS_PII} THEN email ELSE {_MASK.format(c='email')} END AS email
FROM ({env.ENVELOPE_CURRENT_SQL}) base
WHERE {_P} IS NOT NULL AND ({_IS_ADMIN} OR country_code IN {_ENTITLED})"""

EFFECTIVE_PRIVILEGES_SQL = """
WITH gr AS (SELECT grantee, scope, object, upper(trim(privilege, ' ')) AS privilege FROM privilege_grants),
grp AS (SELECT DISTINCT group_name FROM role_members),
principals AS (SELECT principal FROM role_members
               UNION SELECT grantee FROM gr WHERE grantee NOT IN (SELECT group_name FROM grp)),
held AS (SELECT p.principal, gr.scope, gr.object, gr.privilege FROM principals p JOIN gr ON gr.grantee = p.principal
         UNION
         SELECT m.principal, gr.scope, gr.object, gr.privilege FROM role_members m JOIN gr ON gr.grantee = m.group_name),
t AS (SELECT DISTINCT object AS table_full_name, split_part(object, '.', 1) AS c,
             split_part(object, '.', 1) || '.' || split_part(object, '.', 2) AS cs
      FROM access_log WHERE len(string_split(object, '.')) = 3),
acts AS (SELECT unnest(['SELECT', 'MODIFY']) AS action)
SELECT DISTINCT h.principal, t.table_full_name, a.action AS privilege
FROM t, acts a, held h
WHERE h.privilege IN (a.action, 'ALL PRIVILEGES')
  AND ((h.scope = 'TABLE' AND h.object = t.table_full_name) OR (h.scope = 'SCHEMA' AND h.object = t.cs)
       OR (h.scope = 'CATALOG' AND h.object = t.c))
  AND EXISTS (SELECT 1 FROM held u WHERE u.principal = h.principal AND u.scope = 'CATALOG' AND u.object = t.c
              AND u.privilege IN ('USE CATALOG', 'ALL PRIVILEGES'))
  AND EXISTS (SELECT 1 FROM held u WHERE u.principal = h.principal AND u.privilege IN ('USE SCHEMA', 'ALL PRIVILEGES')
              AND ((u.scope = 'SCHEMA' AND u.object = t.cs) OR (u.scope = 'CATALOG' AND u.object = t.c)))"""

PRIVILEGE_INVENTORY_SQL = """
SELECT DISTINCT grantee, split_part(object, '.', 1) AS table_catalog, split_part(object, '.', 2) AS table_schema,
       split_part(object, '.', 3) AS table_name, privilege AS privilege_type
FROM privilege_grants
WHERE scope = 'TABLE' AND len(string_split(object, '.')) = 3 AND split_part(object, '.', 1) = 'retail_prod'
ORDER BY table_schema, table_name, grantee"""

ACCESS_AUDIT_SUMMARY_SQL = """
SELECT principal, object, (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*)::BIGINT,
       count(*) FILTER (WHERE allowed = false)::BIGINT, count(*) FILTER (WHERE allowed IS NULL)::BIGINT,
       count(*) FILTER (WHERE action IN ('GRANT', 'REVOKE'))::BIGINT
FROM access_log WHERE event_time >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
GROUP BY ALL"""

UNEXPLAINED_ACCESS_SQL = f"""
WITH eff AS ({EFFECTIVE_PRIVILEGES_SQL})
SELECT event_time, principal, object, action, allowed FROM access_log a
WHERE allowed AND action IN ('SELECT', 'MODIFY')
  AND NOT EXISTS (SELECT 1 FROM eff WHERE eff.principal = a.principal AND eff.table_full_name = a.object
                  AND eff.privilege = a.action)"""

UNUSED_PRIVILEGES_SQL = f"""
WITH eff AS ({EFFECTIVE_PRIVILEGES_SQL})
SELECT * FROM eff
WHERE NOT EXISTS (SELECT 1 FROM access_log a WHERE a.principal = eff.principal AND a.object = eff.table_full_name
                  AND a.action = eff.privilege AND a.allowed
                  AND a.event_time >= TIMESTAMPTZ '2024-12-31 00:00:00+00')"""

ENTITLEMENT_REVIEW_SQL = """
SELECT * FROM (
  SELECT principal, country_code, valid_from, valid_to,
         coalesce(valid_to < DATE '2025-03-31', false) AS expired,
         coalesce(valid_to >= DATE '2025-03-31' AND valid_to <= DATE '2025-04-30', false) AS expiring,
         coalesce(valid_from > DATE '2025-03-31', false) AS not_yet_valid,
         approved_by IS NULL OR regexp_replace(approved_by, '\\s', '', 'g') = '' AS unapproved
  FROM entitlements)
WHERE expired OR expiring OR not_yet_valid OR unapproved"""

TABLE_LINEAGE_SQL = """
SELECT source_table_full_name, target_table_full_name, event_time FROM lineage_log
WHERE target_table_full_name = 'retail_prod.gold.fact_sales' AND event_date >= DATE '2025-03-01'"""


def _closure_sql(start: str, near: str, far: str) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst
                     FROM lineage_log WHERE source_table_full_name IS NOT NULL),
n AS (SELECT count(*) AS k FROM (SELECT src FROM e UNION SELECT dst FROM e)),
walk(t, hops) AS (
  SELECT '{start}', 0
  UNION
  SELECT e.{far}, walk.hops + 1 FROM walk JOIN e ON e.{near} = walk.t, n WHERE walk.hops < n.k)
SELECT t AS table_full_name, min(hops)::INT AS hops FROM walk WHERE t <> '{start}' GROUP BY t"""


UPSTREAM_LINEAGE_CLOSURE_SQL = _closure_sql(FACT_TABLE, "dst", "src")
DOWNSTREAM_LINEAGE_IMPACT_SQL = _closure_sql(BRONZE_SALES_TABLE, "src", "dst")

LAYER_ACCESS_VIOLATIONS_SQL = f"""
WITH eff AS ({EFFECTIVE_PRIVILEGES_SQL})
SELECT principal, table_full_name, privilege, split_part(table_full_name, '.', 2) AS layer,
       (SELECT max(event_time) FROM access_log a
        WHERE a.principal = eff.principal AND a.object = eff.table_full_name AND a.action = eff.privilege AND a.allowed) AS last_used
FROM eff
WHERE principal NOT IN (SELECT principal FROM role_members WHERE group_name = 'runtime_jobs' AND principal IS NOT NULL)
  AND (split_part(table_full_name, '.', 2) IN ('bronze', 'audit')
       OR split_part(table_full_name, '.', 2) IN ('silver', 'gold') AND privilege = 'MODIFY'
       OR split_part(table_full_name, '.', 2) = 'silver'
          AND principal NOT IN (SELECT principal FROM role_members WHERE group_name = 'data_engineers' AND principal IS NOT NULL))"""

CREDENTIAL_THEFT_IMPACT_SQL = """
WITH RECURSIVE known AS (SELECT DISTINCT * FROM access_log WHERE allowed AND principal IS NOT NULL),
loads AS (SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst, event_time AS loaded
          FROM lineage_log WHERE source_table_full_name IS NOT NULL),
walk(principal, t, since) AS (
  SELECT principal, object, min(event_time) FROM known WHERE action = 'MODIFY' GROUP BY ALL
  UNION
  SELECT principal, dst, min(loaded) FROM walk JOIN loads ON src = t AND loaded >= since GROUP BY ALL),
suspect AS (SELECT principal, t, min(since) AS since FROM walk GROUP BY ALL)
SELECT principal, t AS table_full_name, since AS suspect_since,
       EXISTS (SELECT 1 FROM known k WHERE k.principal = s.principal AND k.object = t AND action = 'MODIFY') AS direct,
       (SELECT count(DISTINCT k.principal) FROM known k
        WHERE k.object = t AND action = 'SELECT' AND k.principal <> s.principal AND k.event_time >= since) AS readers
FROM suspect s"""
