"""URL filtering with block decisions carried over to aliases of a page.

Rules name a host (with all its subdomains) and a path prefix. Pages that no rule
names take the decision of their aliases: URLs tied together by canonical links,
redirects, or spellings that servers redirect to one address. An explicit allow
anywhere among the aliases outweighs their blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.components import connected_components

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that only record where a visitor came from.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"
CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_spelling(url: Column) -> Column:
    """The address that servers commonly redirect a URL's variants to.

    Scheme, ``www.``/``m.`` prefix, fragment, tracking parameters, a trailing
    slash and ``.html`` make no difference.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|\.html?)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.concat(F.lit("&"), query), rf"&({TRACKING})=[^&]*", "")
    return F.when(url.contains("://"),
                  F.concat(host, path, F.regexp_replace(F.regexp_replace(query, "^&", "?"), r"^\?$", "")))


def resolve_target(target: Column, page: Column) -> Column:
    """Address that a link on a page leads to; relative ones start at the page's own address."""
    origin = F.regexp_extract(page, r"^([^/?#]*://[^/?#]*)", 1)
    folder = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*([^?#]*/)", 1)
    joined = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
              .when(target.startswith("//"), F.concat(F.lit("http:"), target))
              .when(target.startswith("/"), F.concat(origin, target))
              .when(target.startswith("?"), F.concat(F.regexp_extract(page, "^([^?#]*)", 1), target))
              .when(target.startswith("#"), F.concat(F.regexp_extract(page, "^([^#]*)", 1), target))
              .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), target)))

    def walk(path: Column, step: Column) -> Column:
        return (F.when(step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1))))
                .when(step == ".", path).otherwise(F.concat(path, F.array(step))))

    steps = F.split(url_path(joined), "/")
    path = F.array_join(F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), walk), "/")
    return F.when(url_path(joined).rlike(r"/\.\.?(/|$)"), F.concat(
        F.regexp_extract(joined, r"^([^/?#]*://[^/?#]*)", 1), path,
        F.regexp_extract(joined, r"^[^?#]*(.*)", 1))).otherwise(joined)


def declared_targets(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Edges (url, target) that pages declare themselves: canonical links and refreshes."""
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0),
                                 r"(?i)href\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0),
                               r"(?i)url\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.select(F.col(url).alias("url"), F.explode(F.array(canonical, refresh)).alias("target"))
    found = found.filter("target != ''").select("url", resolve_target(F.col("target"), F.col("url")).alias("target"))
    return found.filter(F.col("target").rlike("^[^/?#]*://"))


def matched_rules(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The longest rule fitting each row of ``urls`` (url, host, path), as url, rule, decision.

    Every host is looked up under each of its parent domains, an equi-join that
    costs a few rows per URL however many rules there are.
    """
    spark = urls.sparkSession
    table = spark.createDataFrame([(h, p, v) for h, p, v in rules],
                                  "rule_host string, rule_path string, decision string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (urls.select("url", "path", F.explode(suffixes).alias("rule_host"))
            .join(table, "rule_host").filter(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    return (fits.groupBy("url")
            .agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "decision")).alias("best"))
            .select("url", "best.rule", "best.decision"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url", html_col: str | None = "html") -> DataFrame:
    """``allow`` or ``block`` for every row of ``pages``.

    ``rules`` are (host, path prefix, ``allow``/``block``). Returns the id,
    ``host``, ``path``, ``rule`` (null without one), ``verdict`` and ``alias_group``
    (the alias component's smallest address). A URL without ``://`` has an
    empty host and path and no aliases; it is allowed, as is a null URL.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = (rows.select("url", "host", "path").filter("url is not null").distinct()
            .withColumn("address", canonical_spelling(F.col("url"))))
    ruled = urls.join(matched_rules(urls, rules), "url", "left")

    if html_col is None:
        grouped = ruled.withColumn("alias_group", F.col("address"))
    else:
        links = declared_targets(pages, url_col, html_col).select(
            canonical_spelling(F.col("url")).alias("a"), canonical_spelling(F.col("target")).alias("b"))
        # Spellings of one address already share a node, so only links between
        # different addresses need the component search.
        groups = connected_components(links, "a", "b")
        grouped = (ruled.join(groups, ruled.address == groups.node, "left")
                   .withColumn("alias_group", F.coalesce("component", "address")))
    votes = (grouped.filter("decision is not null").groupBy("alias_group")
             .agg(F.max(F.col("decision") == "block").alias("blocked"),
                  F.max(F.col("decision") == "allow").alias("allowed")))
    inherited = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    judged = grouped.join(votes, "alias_group", "left").select(
        "url", "rule", F.coalesce("decision", inherited).alias("verdict"), "alias_group")
    return rows.join(judged, "url", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"), "alias_group")
