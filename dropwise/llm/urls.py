"""URL filter: host and path rules, carried over to the aliases that redirects and canonical links declare."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.llm.components import connected_components
from dropwise.plans.storage import store_table

#: (host and path, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?\s*[\d.]*\s*;\s*url\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    rest = F.when(url.contains("://"), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    rest = F.when(url.contains("://"), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What names a page: lower-case host, path and query, without scheme and fragment; null if the url has no host."""
    rest = F.substr(url, F.instr(url, "://") + 3)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_extract(rest, r"(?s)^[^/?#]*([^#]*)", 1)))


def match_rules(places: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Add rule and its verdict (or nulls) to rows with host and path: the longest rule that fits, allow before block in a tie.

    A rule fits its host and all subdomains, for paths that start with its path.
    """
    spark = places.sparkSession
    listed = [(r.partition("/")[0].lower(), "/" + r.partition("/")[2], r, v) for r, v in rules]
    table = spark.createDataFrame(listed, "rule_host string, rule_path string, rule string, rule_verdict string")
    distinct = places.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fits = distinct.withColumn("rule_host", F.explode(parents)).join(table, "rule_host").where(F.startswith("path", "rule_path"))
    rank = F.struct(F.length("rule").alias("size"), (F.col("rule_verdict") == "allow").alias("allow"), "rule", "rule_verdict")
    best = fits.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.rule_verdict")
    return places.join(best, ["host", "path"], "left")


def relative_path(url: Column, target: Column) -> Column:
    """Path and query of a target that is relative to the url's folder or, as `?...`, to its page; `.` and `..` are resolved."""
    path = F.when(path_of(url) == "", F.lit("/")).otherwise(path_of(url))
    parts = F.split(F.concat(F.regexp_extract(path, r"(?s)^(.*/)", 1), F.regexp_extract(target, r"(?s)^[^?#]*", 0)), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    resolved = F.aggregate(
        parts, F.array().cast("array<string>"), lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.array_append(done, part))
    )
    own = F.when(F.substring(target, 1, 1).isin("?", "#"), path).otherwise(F.array_join(resolved, "/"))
    return F.concat(own, F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1))


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Links a, b between the addresses of pages and the targets of their canonical links and refresh redirects."""
    url, html = F.col("url"), F.col("html")
    targets = F.array(
        F.when(F.lower(html).contains("canonical"), F.regexp_extract(html, _CANONICAL, 1)),
        F.when(F.lower(html).contains("http-equiv"), F.regexp_extract(html, _REFRESH, 1)),
    )
    found = pages.select(url, F.explode(targets).alias("target")).where("target <> ''")
    scheme = F.concat(F.substring_index("url", "://", 1), F.lit(":"))
    full = (
        F.when(F.col("target").startswith("//"), F.concat(scheme, "target"))
        .when(F.col("target").startswith("/"), F.concat(scheme, F.lit("//"), host_of(url), "target"))
        .when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("target"))
        .otherwise(F.concat(scheme, F.lit("//"), host_of(url), relative_path(url, F.col("target"))))
    )
    return found.select(address(url).alias("a"), address(full).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its url's rule, else by the rules of its aliases.

    Addresses that canonical links, refresh redirects or `redirects` (from_url, to_url) connect are aliases of one
    another. A page's own rule always decides. Without one, an allowed alias lets it pass, else a blocked alias
    blocks it, else it is allowed. Components come from `connected_components`, so chains and hubs may be of any size.

    A null url, or one without `://`, has an empty host and path, no rule and no alias, and is allowed. Null html
    declares nothing. Repeated rows give repeated results. Returns page_id, host, path, rule, verdict and decided_by
    (rule, alias or default).
    """
    links = declared_aliases(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")))
    members = connected_components(links)
    url = F.concat(F.lit("//://"), F.col("node"))
    known = match_rules(members.select("node", "component", host_of(url).alias("host"), path_of(url).alias("path")), rules)
    spread = known.groupBy("component").agg(F.min("rule_verdict").alias("alias_verdict")).where("alias_verdict IS NOT NULL")  # allow < block
    aliases = store_table(members.join(spread, "component").select("node", "alias_verdict"), "url_aliases")
    judged = match_rules(
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address(F.col("url")).alias("node")), rules
    ).join(aliases, "node", "left")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias").otherwise("default").alias("decided_by"),
    )
