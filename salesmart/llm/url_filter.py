"""Block and allow rules for web pages, carried over redirects and canonical links.

A page that redirects to another, or names it as its canonical form, is an
alias of it.  Connected components over these links let a blocked page take
its aliases with it, unless a rule allows one of them.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only tell where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"
CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*"
RULE_SCHEMA = "host string, path string, action string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and the path with its leading slash; both empty without a scheme."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def address(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, fragment, tracking or closing slash."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}", ""), "^&", "")
    return F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                    .otherwise(""))


def alias_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for the canonical link and the redirect that a page's HTML declares.

    Targets may be full, start with ``//`` or ``/``, or be relative to the page's
    folder.  Those with ``../``, another scheme or only a fragment are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    targets = F.array(
        F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    host, path = host_and_path(F.col("url"))
    folder = F.concat(host, F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", "")))
    declared = pages.select("url", host.alias("host"), folder.alias("folder"), F.explode(targets).alias("target"))
    return declared.withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&"))).select(
        "url", F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").startswith("/"), F.concat(F.lit("http://"), "host", "target"))
        .when((F.col("host") != "") & ~F.col("target").rlike(r"^$|^[#?]|^[A-Za-z][A-Za-z0-9+.-]*:|\.\./"),
              F.concat(F.lit("http://"), "folder", F.regexp_replace("target", r"^(\./)+", "")))
        .alias("target")).where("target IS NOT NULL AND url IS NOT NULL")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the longest fitting rule with its ``action`` to rows with a ``url``.

    A rule fits its host and all subdomains, if the path starts with the
    rule's.  Rules are looked up once per distinct host, so a host that holds
    much of the table costs no more than any other.
    """
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("parent"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"),
        F.col("action"), F.col("path")).alias("rule"))
    by_host = urls.select("host").distinct().select("host", F.explode(parents).alias("parent")).join(
        rules, "parent").groupBy("host").agg(F.collect_list("rule").alias("rules"))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r.path)))
    return urls.join(by_host, "host", "left").withColumn("best", best).withColumns(
        {"rule": F.col("best.rule"), "action": F.col("best.action")}).drop("rules", "best")


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Judge every page by its rule, or else by what the rules say of its aliases.

    Takes ``page_id, url, html``; ``rules`` has ``host, path, action`` with
    paths that start with a slash; ``links`` has ``url, target`` and defaults
    to what the pages declare.  Returns one row per page: ``page_id, host,
    path, rule, verdict``.  Among aliases without a rule of their own, one
    allowed alias outweighs any blocked one; with neither, a page is allowed.
    A null url or one without a scheme has an empty host and path and no rule.
    """
    links = settle(alias_links(pages) if links is None else links, "alias-links")
    named = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(named)

    judged = match_rules(pages.select("page_id", "url"), rules).withColumn("address", address(F.col("url")))
    # A page outside the table can still be named by a rule and linked to.
    outside = match_rules(links.select(F.col("target").alias("url")), rules).select(
        address(F.col("url")).alias("address"), "action")
    opinions = judged.select("address", "action").unionAll(outside).where("action IS NOT NULL").distinct()
    group = F.coalesce("component", "address")
    of_group = opinions.join(groups, opinions.address == groups.id, "left").groupBy(
        group.alias("group")).agg(F.min("action").alias("by_alias"))
    return judged.join(groups, judged.address == groups.id, "left").withColumn("group", group).join(
        of_group, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "by_alias", F.lit("allow")).alias("verdict"))
