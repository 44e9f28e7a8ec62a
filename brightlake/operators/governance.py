"""Access policies as DataFrame plans: dated row filters, column masks, tag policies, privileges.

Policy tables (entitlements, group memberships, grants) are small next to
the data they guard, but nothing here assumes it: every policy is applied
with equi-joins, so Spark's size-checked broadcast takes a policy side only
when its statistics prove it small, and falls back to a shuffle join
otherwise.  Per-principal decisions that are a single fact (is this
principal an administrator?) are read as one aggregated value.

Privilege resolution follows the catalog model: a grant on a catalog reaches
its schemas and tables, a grant on a schema reaches its tables, and reading
or changing table ``c.s.t`` needs USE CATALOG on ``c``, USE SCHEMA on
``c.s`` and the action itself on the table or an enclosing object.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightlake.functions.text import blank, mask_email
from brightlake.functions.time import utc_date
from brightlake.session import shared_root

ADMIN_GROUP = "regional_admins"
PII_READERS = "pii_readers"
ALL_PRIVILEGES = "ALL PRIVILEGES"
TABLE_ACTIONS = ("SELECT", "MODIFY")


# ---------------------------------------------------------------- dated country row filter

def active_entitlements(entitlements: DataFrame, as_of: dt.date) -> DataFrame:
    """Entitlements valid on ``as_of``, both ends inclusive; an open end (null valid_to) never matches."""
    day = F.lit(as_of)
    return entitlements.where((F.col("valid_from") <= day) & (F.col("valid_to") >= day)
                              & F.col("country_code").isNotNull())


def first_active_principal(entitlements: DataFrame, as_of: dt.date) -> str | None:
    """The smallest principal (code point order) holding an entitlement active on ``as_of``."""
    return active_entitlements(entitlements, as_of).agg(F.min("principal")).first()[0]


def is_member(members: DataFrame, principal: str | None, group: str) -> bool:
    """Whether ``principal`` belongs directly to ``group`` (names compare exactly)."""
    if principal is None:
        return False
    hit = members.where((F.col("principal") == principal) & (F.col("group_name") == group))
    return hit.limit(1).count() > 0


def entitled_countries(entitlements: DataFrame, principal: str, as_of: dt.date) -> DataFrame:
    """Distinct countries of ``principal``'s entitlements active on ``as_of``."""
    return (active_entitlements(entitlements, as_of).where(F.col("principal") == principal)
            .select("country_code").distinct())


def country_row_filter(rows: DataFrame, principal: str | None, entitlements: DataFrame, members: DataFrame,
                       as_of: dt.date, country_col: str = "country_code") -> DataFrame:
    """The rows of ``rows`` that ``principal`` may see on ``as_of``.

    Administrators see everything; other principals see rows whose country
    exactly equals a country of one of their active entitlements; unknown
    principals see nothing.  Rows pass unchanged, repeats kept.
    """
    if principal is None:
        return rows.limit(0)
    if is_member(members, principal, ADMIN_GROUP):
        return rows
    allowed = entitled_countries(entitlements, principal, as_of).withColumnRenamed("country_code", "_country")
    return rows.join(allowed, rows[country_col] == allowed["_country"], "left_semi")


def principals(members: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Every known principal: group members and entitlement holders, distinct, non-null."""
    return (members.select("principal").unionByName(entitlements.select("principal"))
            .where(F.col("principal").isNotNull()).distinct())


def visibility_matrix(rows: DataFrame, members: DataFrame, entitlements: DataFrame, as_of: dt.date,
                      country_col: str = "country_code") -> DataFrame:
    """Per known principal: administrator flag, entitled countries and visible row count.

    Rows are first reduced to one count per country (a partial aggregate
    combined before the shuffle), so the join to entitlements is between two
    small tables however large ``rows`` is.
    """
    per_country = rows.groupBy(F.col(country_col).alias("country_code")).agg(F.count(F.lit(1)).alias("n"))
    total = F.lit(rows.count()).cast("bigint")
    admins = (members.where(F.col("group_name") == ADMIN_GROUP).select("principal").distinct()
              .withColumn("is_admin", F.lit(True)))
    grants = active_entitlements(entitlements, as_of).select("principal", "country_code").distinct()
    seen = (grants.join(per_country, "country_code", "left")
            .groupBy("principal")
            .agg(F.array_sort(F.collect_list("country_code")).alias("countries"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("country_rows")))
    return (principals(members, entitlements)
            .join(admins, "principal", "left").join(seen, "principal", "left")
            .select("principal",
                    F.coalesce("is_admin", F.lit(False)).alias("is_admin"),
                    F.when(F.col("is_admin"), F.array().cast("array<string>"))
                     .otherwise(F.coalesce("countries", F.array().cast("array<string>"))).alias("countries"),
                    F.when(F.col("is_admin"), total)
                     .otherwise(F.coalesce("country_rows", F.lit(0))).cast("bigint").alias("visible_rows")))


# ---------------------------------------------------------------- column masks and tag policies

def email_mask_for(principal: str | None, members: DataFrame) -> Callable[[Column], Column]:
    """The email mask seen by ``principal``: identity for PII readers, local part masked otherwise."""
    if is_member(members, principal, PII_READERS):
        return lambda c: c
    return mask_email


def apply_tag_policies(df: DataFrame, column_tags: Mapping[str, Sequence[str]],
                       masks: Mapping[str, Callable[[Column], Column]],
                       row_filters: Mapping[str, Callable[[DataFrame], DataFrame]] = (),
                       table_tags: Sequence[str] = ()) -> DataFrame:
    """Apply every policy bound to a tag to whatever carries the tag.

    ``column_tags`` maps a column to its tags; each column carrying a tag in
    ``masks`` is replaced by the mask expression (the first matching tag in
    the column's tag order wins).  Each tag of ``table_tags`` with a row
    filter in ``row_filters`` filters the table.  Columns without a tagged
    policy pass unchanged, and the column order is kept.
    """
    out = df
    for tag in table_tags:
        if tag in dict(row_filters):
            out = dict(row_filters)[tag](out)
    cols = []
    for name in out.columns:
        mask = next((masks[t] for t in column_tags.get(name, ()) if t in masks), None)
        cols.append(mask(F.col(name)).alias(name) if mask else F.col(name))
    return out.select(*cols)


# ---------------------------------------------------------------- privileges

def _norm(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def principal_grants(grants: DataFrame, members: DataFrame) -> DataFrame:
    """(principal, scope, object, privilege) held directly or through a group the principal belongs to.

    Principals are the group members and the grantees that are not a group.
    Privileges compare trimmed and upper-cased.
    """
    g = grants.select(F.col("grantee"), F.col("scope"), F.col("object"), _norm("privilege").alias("privilege"))
    groups = members.select(F.col("group_name").alias("grantee")).where(F.col("grantee").isNotNull()).distinct()
    known = (members.select(F.col("principal").alias("grantee"))
             .unionByName(g.select("grantee").join(groups, "grantee", "left_anti"))
             .where(F.col("grantee").isNotNull()).distinct())
    direct = g.join(known, "grantee", "left_semi").withColumnRenamed("grantee", "principal")
    via_group = (members.where(F.col("principal").isNotNull()).select("principal", F.col("group_name").alias("grantee"))
                 .distinct().join(g, "grantee").drop("grantee"))
    return direct.unionByName(via_group).distinct()


def effective_table_privileges(tables: DataFrame, grants: DataFrame, members: DataFrame,
                               actions: Sequence[str] = TABLE_ACTIONS) -> DataFrame:
    """(principal, table_full_name, privilege) for every action a principal may take on a table.

    ``tables`` has one column ``table_full_name`` holding three-part names.
    Each table is expanded to the three objects a grant can name for it (the
    table, its schema and its catalog) and joined once, on scope and object,
    to the grants principals hold; one aggregation per principal and table
    then checks ``USE CATALOG``, ``USE SCHEMA`` and each action.  The output
    is only ever as large as the access it lists.
    """
    held = principal_grants(grants, members)
    parts = F.split(F.col("table_full_name"), r"\.", -1)
    objects = F.array(
        F.struct(F.lit("TABLE").alias("scope"), F.col("table_full_name").alias("object")),
        F.struct(F.lit("SCHEMA").alias("scope"), F.concat_ws(".", parts[0], parts[1]).alias("object")),
        F.struct(F.lit("CATALOG").alias("scope"), parts[0].alias("object")))
    t = (tables.where(F.size(parts) == 3).select("table_full_name").distinct()
         .select("table_full_name", F.inline(objects)))
    reach = t.join(held, ["scope", "object"])

    def grants_any(privilege: str, scopes: Sequence[str]) -> Column:
        hit = F.col("scope").isin(*scopes) & F.col("privilege").isin(privilege, ALL_PRIVILEGES)
        return F.max(hit).alias(f"_{privilege}")

    flags = reach.groupBy("principal", "table_full_name").agg(
        grants_any("USE CATALOG", ["CATALOG"]), grants_any("USE SCHEMA", ["SCHEMA", "CATALOG"]),
        *[grants_any(a, ["TABLE", "SCHEMA", "CATALOG"]) for a in actions])
    usable = flags.where(F.col("_USE CATALOG") & F.col("_USE SCHEMA"))
    allowed = F.array(*[F.when(F.col(f"`_{a}`"), F.lit(a)) for a in actions])
    return usable.select("principal", "table_full_name", F.explode(F.array_compact(allowed)).alias("privilege"))


def unexplained_attempts(access: DataFrame, effective: DataFrame, actions: Sequence[str] = TABLE_ACTIONS) -> DataFrame:
    """Allowed table actions that no effective privilege explains; a null principal is never explained."""
    explained = effective.select(F.col("principal"), F.col("table_full_name").alias("object"),
                                 F.col("privilege").alias("action"))
    allowed = access.where(F.col("allowed") & F.col("action").isin(*actions))
    return allowed.join(explained, ["principal", "object", "action"], "left_anti")


def unused_grants(effective: DataFrame, access: DataFrame, since: Column) -> DataFrame:
    """Effective privileges that no allowed attempt at or after ``since`` used."""
    used = (access.where(F.col("allowed") & (F.col("event_time") >= since))
            .select("principal", F.col("object").alias("table_full_name"), F.col("action").alias("privilege")))
    return effective.join(used, ["principal", "table_full_name", "privilege"], "left_anti")


#: What nobody may do in each layer, and who may all the same: (layer, privilege) -> groups.
LAYER_RULES = {("bronze", "SELECT"): (), ("bronze", "MODIFY"): (), ("audit", "SELECT"): (), ("audit", "MODIFY"): (),
               ("silver", "MODIFY"): (), ("silver", "SELECT"): ("data_engineers",), ("gold", "MODIFY"): ()}


def layer_violations(effective: DataFrame, members: DataFrame, access: DataFrame, rules: Mapping[tuple[str, str], Sequence[str]] = LAYER_RULES,
                     trusted: str = "runtime_jobs") -> DataFrame:
    """``(principal, table_full_name, privilege, layer, last_used)`` for effective privileges that break their layer's rule.

    The layer is the middle part of the table's name.  Members of ``trusted`` may do anything.
    """
    groups = members.where("principal is not null").groupBy("principal").agg(F.collect_set("group_name").alias("_groups"))
    found = effective.withColumn("layer", F.split("table_full_name", r"\.")[1]).join(groups, "principal", "left")
    member_of = lambda group: F.coalesce(F.array_contains("_groups", group), F.lit(False))
    broken = F.lit(False)
    for (layer, privilege), excepted in rules.items():
        rule = (F.col("layer") == layer) & (F.col("privilege") == privilege)
        for group in excepted:
            rule = rule & ~member_of(group)
        broken = broken | rule
    used = (access.where("allowed").groupBy("principal", F.col("object").alias("table_full_name"), F.col("action").alias("privilege"))
            .agg(F.max("event_time").alias("last_used")))
    return (found.where(broken & ~member_of(trusted)).join(used, ["principal", "table_full_name", "privilege"], "left")
            .select("principal", "table_full_name", "privilege", "layer", "last_used"))


# ---------------------------------------------------------------- review of entitlements and access

def entitlement_flags(entitlements: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Entitlements needing attention on ``as_of``: expired, expiring soon, not yet valid or unapproved.

    Each flag is false rather than null when its date is missing, so a row is
    kept exactly when at least one flag is true.
    """
    day = F.lit(as_of)
    to = F.col("valid_to")
    flags = entitlements.select(
        "principal", "country_code", "valid_from", "valid_to",
        F.coalesce(to < day, F.lit(False)).alias("expired"),
        F.coalesce((to >= day) & (to <= F.date_add(day, horizon_days)), F.lit(False)).alias("expiring"),
        F.coalesce(F.col("valid_from") > day, F.lit(False)).alias("not_yet_valid"),
        blank("approved_by").alias("unapproved"))
    return flags.where(F.col("expired") | F.col("expiring") | F.col("not_yet_valid") | F.col("unapproved"))


def access_summary(access: DataFrame, since: Column, day: Column) -> DataFrame:
    """Attempts, denials, unknown outcomes and permission changes per principal, object and day.

    A plain grouped aggregate: Spark combines counts per partition before the
    shuffle, so a principal holding a large share of the log costs one
    partial row per task, not one row per attempt.
    """
    return (access.where(F.col("event_time") >= since)
            .groupBy("principal", "object", day.alias("event_date"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~F.col("allowed")).alias("denied"),
                 F.count_if(F.col("allowed").isNull()).alias("unknown"),
                 F.count_if(F.col("action").isin("GRANT", "REVOKE")).alias("permission_changes")))


# ---------------------------------------------------------------- lineage

def theft_impact(access: DataFrame, lineage: DataFrame) -> DataFrame:
    """What the theft of each principal's credentials may have corrupted: one row for each principal and table.

    A table is suspect from the principal's first write to it, or from the
    first load out of a table that was suspect by then.  Each round follows the
    loads out of the tables that the last round found, or found to be suspect
    earlier; times only ever move back, so loops end.  Of a day's loads between
    two tables only the first counts for tables suspect since an earlier day,
    which keeps frequent loads from multiplying the rows.  ``readers`` counts
    the other principals that read the table since then.
    """
    shared_root(access.sparkSession)
    known = access.where(F.col("allowed") & F.col("principal").isNotNull()).withColumnRenamed("object", "table_full_name")
    written = (known.where("action = 'MODIFY'").groupBy("principal", "table_full_name").agg(F.min("event_time").alias("suspect_since")).checkpoint())
    loads = (lineage.where("source_table_full_name is not null")
             .select(F.col("source_table_full_name").alias("table_full_name"), F.col("target_table_full_name").alias("next"), "event_time",
                     utc_date("event_time").alias("load_day")).distinct().checkpoint())
    first_of_day = loads.groupBy("table_full_name", "next", "load_day").agg(F.min("event_time").alias("event_time")).checkpoint()
    suspect, frontier = written, written
    while not frontier.isEmpty():
        dated = frontier.withColumn("day", utc_date("suspect_since"))
        same_day = dated.join(loads, "table_full_name").where("load_day = day and event_time >= suspect_since")
        later = dated.join(first_of_day, "table_full_name").where("load_day > day")
        found = (same_day.select("principal", "next", "event_time").unionByName(later.select("principal", "next", "event_time"))
                 .groupBy("principal", F.col("next").alias("table_full_name")).agg(F.min("event_time").alias("found")))
        frontier = (found.join(suspect, ["principal", "table_full_name"], "left").where("suspect_since is null or found < suspect_since")
                    .select("principal", "table_full_name", F.col("found").alias("suspect_since")).checkpoint())
        suspect = suspect.unionByName(frontier).groupBy("principal", "table_full_name").agg(F.min("suspect_since").alias("suspect_since")).checkpoint()

    # A reader counts if its last read is not before the table became suspect: a running count back from the latest.
    reads = known.where("action = 'SELECT'").groupBy("principal", "table_full_name").agg(F.max("event_time").alias("last_read"))
    marks = (suspect.select("table_full_name", "principal", F.col("suspect_since").alias("at"), F.lit(0).alias("read"))
             .unionByName(reads.select("table_full_name", "principal", F.col("last_read").alias("at"), F.lit(1).alias("read"))))
    since = F.sum("read").over(Window.partitionBy("table_full_name").orderBy(F.desc("at")))
    counted = marks.withColumn("readers", since).where("read = 0").select("principal", "table_full_name", F.col("at").alias("suspect_since"), "readers")
    own = F.coalesce((F.col("last_read") >= F.col("suspect_since")).cast("long"), F.lit(0))
    keys = ["principal", "table_full_name"]
    return (counted.join(reads, keys, "left").join(written.select(*keys, F.lit(True).alias("direct")), keys, "left")
            .select(*keys, "suspect_since", F.coalesce("direct", F.lit(False)).alias("direct"), (F.col("readers") - own).alias("readers")))


def lineage_edges(events: DataFrame) -> DataFrame:
    """Distinct (source, target) table pairs of lineage events with a known source."""
    return (events.where(F.col("source_table_full_name").isNotNull())
            .select(F.col("source_table_full_name").alias("src"), F.col("target_table_full_name").alias("dst"))
            .distinct())


def reachable_tables(edges: DataFrame, start: str, upstream: bool) -> DataFrame:
    """Every table linked to ``start`` by a path of edges, with the shortest hop count.

    ``upstream`` follows edges backwards (what feeds ``start``), otherwise
    forwards (what ``start`` feeds).  A breadth-first walk: each round joins
    the newest frontier to the edges and keeps only tables not reached in an
    earlier round, so every table is expanded once and cycles end the walk.
    Each round's frontier and the reached set are checkpointed to the shared
    folder, cutting the plan's lineage so a deep graph neither grows the plan
    nor replays every earlier round after a lost executor.  The number of
    rounds is the graph's depth from ``start``; each is one shuffle join.
    """
    shared_root(edges.sparkSession)
    near, far = ("dst", "src") if upstream else ("src", "dst")
    steps = edges.select(F.col(near).alias("table_full_name"), F.col(far).alias("next")).checkpoint()
    reached = (steps.where(F.col("table_full_name") == start)
               .select(F.col("next").alias("table_full_name")).where(F.col("table_full_name") != start)
               .distinct().withColumn("hops", F.lit(1)).checkpoint())
    frontier, hops = reached, 1
    while not frontier.isEmpty():
        hops += 1
        frontier = (frontier.join(steps, "table_full_name")
                    .select(F.col("next").alias("table_full_name")).distinct()
                    .where(F.col("table_full_name") != start)
                    .join(reached, "table_full_name", "left_anti")
                    .withColumn("hops", F.lit(hops)).checkpoint())
        reached = reached.unionByName(frontier).checkpoint()
    return reached.select("table_full_name", F.col("hops").cast("int"))
