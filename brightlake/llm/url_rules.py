"""Allow and block rules for web addresses, carried over to every alias of an address.

Pages name other addresses of themselves in canonical links and redirects.
Addresses joined by such links form one component.  A page that no rule fits
is blocked if a rule blocks any alias of it, unless another rule allows one.
Everything here is a DataFrame expression, from reading the links in a page
to the components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.components import connected_components
from brightlake.llm.staging import staged, unused_name
from brightlake.sources.tables import read_table

#: The rules for the ``pages`` table; a rule fits its host with all subdomains, and paths that start with its own.
PAGE_RULES = "VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash sign; empty for null and where nothing does."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def same_page(url: str) -> Column:
    """The address without its fragment and with a lower-case host, as links are compared."""
    bare = F.substring_index(url, "#", 1)
    return F.concat(F.lower(F.regexp_extract(bare, r"(?s)^(.*?://[^/?#]*)", 1)), F.regexp_replace(bare, r"(?s)^.*?://[^/?#]*", ""))


def _attribute(tag: str, name: str) -> Column:
    found = [F.regexp_extract(tag, rf"(?is)[\s\"'/]{name}\s*=\s*{value}", 1) for value in (r'"([^"]*)"', "'([^']*)'", r"([^\s\"'>]+)")]
    return F.replace(F.trim(F.concat(*found)), F.lit("&amp;"), F.lit("&"))


def page_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)``: the canonical and redirect addresses that ``pages(url, html)`` name in their markup.

    Links within comments and scripts don't count.  Relative addresses are
    completed from the page's own, but ``..`` in them is not resolved.
    """
    markup = F.regexp_replace("html", r"(?is)<!--.*?-->|<script\b.*?</script", "")
    tags = (pages.where(F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|http-equiv"))
            .select("url", F.explode(F.regexp_extract_all(markup, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))).alias("tag")))
    canonical = F.array_contains(F.split(F.lower(_attribute("tag", "rel")), r"\s+"), "canonical")
    refresh = F.lower(_attribute("tag", "http-equiv")) == "refresh"
    named = (F.when(canonical, _attribute("tag", "href"))
             .when(refresh, F.regexp_extract(_attribute("tag", "content"), r"(?i)^[\s\d.]*[;,]\s*url\s*=\s*['\"]?([^'\"]+)", 1)))
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.regexp_extract(path_of("url"), r"(?s)^(.*)/", 1), F.lit("/"))
    full = (F.when(F.col("to").rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), F.col("to"))
            .when(F.col("to").startswith("//"), F.concat(F.substring_index("url", "//", 1), "to"))
            .when(F.col("to").startswith("/"), F.concat(site, "to"))
            .when(F.col("to") != "", F.concat(site, folder, "to")))
    return tags.select("url", named.alias("to")).select(F.col("url").alias("src"), full.alias("dst")).where(F.col("dst").contains("://"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, ruling)`` for each of ``places(host, path)`` that a rule fits; the longest rule wins.

    Rules are looked up by equality: a place asks for its last labels and its
    first characters, once for each number of labels and characters that the
    rules have.  Of rules with equal length the one with the longer host wins,
    then the one that allows.
    """
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters")).distinct().collect()
    asked = [F.struct(F.substring_index("host", ".", -s.labels).alias("host"), F.left("path", F.lit(s.letters)).alias("path")) for s in shapes]
    if not asked:
        return places.limit(0).select("host", "path", F.lit("").alias("rule"), F.lit("").alias("ruling"))
    known = rules.select(F.struct("host", "path").alias("asked"), F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("of_host"), (F.col("verdict") == "allow").alias("allows"),
        F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    keyed = places.distinct().select("host", "path", F.explode(F.array_distinct(F.array(*asked))).alias("asked"))
    best = keyed.join(known, "asked").groupBy("host", "path").agg(F.max("found").alias("found"))
    return best.select("host", "path", "found.rule", F.col("found.verdict").alias("ruling"))


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``(node)``: the linked addresses whose component has one that a rule blocks and none that a rule allows."""
    linked = staged(links.select(same_page("src").alias("src"), same_page("dst").alias("dst")).where("src != dst").distinct(), "address-links")
    found = connected_components(linked)
    members = staged(found.unionByName(found.select(F.col("component").alias("node"), "component")).distinct()
                     .select("node", "component", host_of("node").alias("host"), path_of("node").alias("path")), "address-groups")
    ruled = members.join(fitting_rules(members.select("host", "path"), rules), ["host", "path"])
    barred = ruled.groupBy("component").agg(F.bool_or(F.col("ruling") == "allow").alias("allowed")).where("not allowed").select("component")
    return members.join(staged(barred, "barred-groups"), "component").select("node")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, ``allow`` or ``block``.

    ``rules(host, path, verdict)`` judge the addresses that they fit, and
    ``links(src, dst)`` carry blocks to aliases without a rule of their own.
    What is left is allowed, null addresses included.  Columns of ``pages``
    with one of the new names are replaced; repeated rows stay.
    """
    node = unused_name(pages, "node")
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    address = unused_name(pages, "address")
    placed = pages.withColumn(address, F.col(url)).select(*kept, same_page(address).alias(node), host_of(address).alias("host"), path_of(address).alias("path"))
    ruled = staged(fitting_rules(placed.select("host", "path"), rules), "ruled-places")
    barred = staged(blocked_aliases(links, rules), "blocked-aliases").select(F.col("node").alias(node), F.lit("block").alias("carried"))
    return (placed.join(ruled, ["host", "path"], "left").join(barred, node, "left")
            .select(*kept, "host", "path", "rule", F.coalesce("ruling", "carried", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by its address and its aliases'."""
    pages = read_table(spark, root, "pages")
    return judge(pages.select("page_id", "url"), spark.sql(f"SELECT * FROM {PAGE_RULES}"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
