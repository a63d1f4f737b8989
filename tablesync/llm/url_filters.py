"""Allow and block rules for URLs, carried over to pages that are the same page elsewhere.

A rule names a host and the start of a path, such as ``example.com/en/``; it fits
the host and all its subdomains, and the longest fitting rule decides.  Rules say
nothing about a mirror on another host, so pages also share decisions with their
aliases: URLs that redirects and canonical links connect, directly or by a chain.
A page that no rule fits is blocked if an alias is, unless another alias is
expressly allowed.  All other pages are allowed.

Links are read from the pages (canonical links and refresh tags) and, if given,
from a crawler's log of redirects.  Groups of aliases are found as connected
components on the cluster; only URLs with a link take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import ascii_lower, measured, settle
from tablesync.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

# Comments, scripts and styles are passed over whole; what they hold is no tag of the page.
_TAG = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)|<((?:link|meta)\b[^<>]*+)>"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_RULE = "length int, allows boolean, rule string, path string"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, with A to Z lower-cased; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from the host's end up to query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """A URL without scheme and fragment, by which aliases are told apart; null if it has no host."""
    return F.nullif(F.concat(url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)), F.lit(""))


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute, without quotes; empty if there is none."""
    value = F.regexp_extract(tag, rf"(?is)\s{name}\s*=\s*(\"[^\"]*|'[^']*|[^\s\"']+)", 1)
    return F.trim(F.replace(F.regexp_replace(value, "^[\"']", ""), F.lit("&amp;"), F.lit("&")))


def _absolute(base: Column, link: Column) -> Column:
    """A link as a whole URL, seen from the page ``base``; null if it leads nowhere else.  Keeps dot segments."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.coalesce(F.nullif(F.regexp_extract(url_path(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    return (
        F.when((link == "") | link.startswith("#"), None)
        .when(link.rlike(_SCHEME), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, url_path(base), link))
        .otherwise(F.concat(origin, folder, link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target``: canonical links and refreshes to another address in ``pages`` (url, html)."""
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(_TAG), 2)).alias("tag")).where("tag != ''")
    refresh = F.regexp_extract(_attribute(F.col("tag"), "content"), r"(?i)url\s*=\s*[\"']?([^\"'\s]+)", 1)
    link = F.when(F.lower(_attribute(F.col("tag"), "rel")) == "canonical", _attribute(F.col("tag"), "href")).when(
        F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh", refresh
    )
    return tags.select("url", _absolute(F.col("url"), link).alias("target")).where("target IS NOT NULL")


def _with_rule(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``places`` (host, path and others) with ``rule`` and ``allows`` of the longest fitting rule, null if none fits.

    Rules are looked up once per host and for all the domains that it belongs
    to, so their number does not matter.  Of rules of one length, one that allows wins.
    """
    hosts = places.select("host").distinct()
    labels = F.split("host", "[.]")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = hosts.select("host", F.explode(domains).alias("domain")).join(measured(rules, 100), "domain")
    fitting = known.groupBy("host").agg(F.collect_set(F.struct("length", "allows", "rule", "path")).alias("rules"))
    fitting = settle(fitting.withColumnRenamed("host", "known_host"))
    joined = places.join(measured(fitting, 100 + 100 * F.size("rules")), F.col("host") == F.col("known_host"), "left")
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    chosen = joined.withColumn("best", best)
    return chosen.select(*places.columns, F.col("best.rule").alias("rule"), F.col("best.allows").alias("allows"))


def _blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """The addresses that no rule fits and whose aliases are blocked."""
    ends = links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b"))
    members = connected_components(ends.where("a IS NOT NULL AND b IS NOT NULL"))
    urls = members.withColumn("url", F.concat(F.lit("://"), "node"))
    judged = settle(_with_rule(urls.select("node", "root", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), rules))
    groups = judged.groupBy("root").agg(F.bool_or("allows").alias("allowed"))
    blocked = settle(groups.where("NOT allowed").select("root"))
    return judged.where("rule IS NULL").join(measured(blocked, 200), "root", "left_semi").select(F.col("node").alias("address"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): ``page_id, host, path, rule, verdict``.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with the start of a
    path; ``redirects`` are further links (url, target).  ``rule`` is the rule that
    fits the page itself, null if none does.  A URL that is null or has no ``://``
    has an empty host and path and no aliases, and is allowed.  Repeated rows
    give repeated results.
    """
    spark = pages.sparkSession
    split = [(rule.partition("/")[0], len(rule), verdict == ALLOW, rule, rule[rule.index("/") :]) for verdict, rule in rules]
    table = spark.createDataFrame(split, f"domain string, {_RULE}")
    links = page_links(pages)
    blocked = settle(_blocked_aliases(links if redirects is None else links.union(redirects.select("url", "target")), table))
    url = F.col("url")
    judged = _with_rule(pages.select("page_id", _address(url).alias("own_address"), url_host(url).alias("host"), url_path(url).alias("path")), table)
    aliased = judged.join(measured(blocked, 200), (F.col("own_address") == F.col("address")) & F.col("rule").isNull(), "left")
    blocks = F.coalesce(~F.col("allows"), F.col("address").isNotNull())
    return aliased.select("page_id", "host", "path", "rule", F.when(blocks, BLOCK).otherwise(ALLOW).alias("verdict"))
