"""Judge page addresses by block and allow rules, and carry the decisions over to their aliases.

A rule is a host and a start of the path. It fits an address whose host is the rule's or a subdomain of it
and whose path starts with the rule's; of several that fit, the longest wins. Addresses without a rule take
the decision of the addresses they are equivalent to: pages that redirect to each other or name the same
canonical address form a connected component. If any address of the component is allowed by a rule, those
without a rule are allowed; otherwise, if any is blocked, they are blocked; otherwise they are allowed.

Aliases come from the pages themselves: `<link rel="canonical">`, `<meta http-equiv="refresh">`, and the
address without what never changes the page (the scheme, a fragment, `utm_` parameters). Everything here is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components

#: Host, start of the path, verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _lower(c: Column) -> Column:
    """A-Z to a-z and nothing else."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """The path with its `.` and `..` steps carried out."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    up = F.slice(steps, 2, F.size(steps))
    walked = F.aggregate(up, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                         .when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
                         .otherwise(F.concat(done, F.array(step))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(walked, "/"))).otherwise(path)


def address_of(url: Column) -> Column:
    """The address without its scheme, fragment, `utm_` parameters and `.` or `..` steps."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.concat(host_of(url), without_dots(path_of(url)),
                    F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(F.lit("")))


def target_of(page: Column, link: Column) -> Column:
    """The full url that a link in the html of `page` leads to; null if it leads to no web address."""
    link = F.regexp_replace(link, "(?i)&(?:amp|#38|#x26);", "&")
    site, path = F.concat(F.lit("http://"), host_of(page)), path_of(page)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "(?s)^(.*/)", 1))
    return (F.when(link.rlike("(?i)^https?://"), link)
            .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | link.startswith("#"), None)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, path, link))
            .otherwise(F.concat(site, folder, link)))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of equivalent addresses (a, b) that the pages' canonical links and redirects state.

    Relative targets are resolved against the page's own url.
    """
    tag = r"""(?is)<(?:link|meta)\s[^>]*>"""
    # A substring test is much cheaper than the expression, and most pages have neither tag.
    low = F.lower("html")
    tags = pages.where(low.contains("canonical") | low.contains("refresh")).select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(tag), F.lit(0))).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"""(?i)\srel\s*=\s*["']?canonical\b"""),
                       F.regexp_extract("tag", r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""", 1))
    refresh = F.when(F.col("tag").rlike(r"""(?i)\shttp-equiv\s*=\s*["']?refresh\b"""),
                     F.regexp_extract("tag", r"""(?i);\s*url\s*=\s*["']?([^"'\s>]+)""", 1))
    targets = tags.select("url", F.coalesce(canonical, refresh).alias("to")).where("to != ''")
    full = target_of(F.col("url"), F.col("to"))
    return targets.select(address_of(F.col("url")).alias("a"), address_of(full).alias("b")).where("b is not null")


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule for each distinct (host, path): columns host, path, rule, rule_verdict.

    Each address looks its host and every parent domain up among the rules' hosts, so the work follows the
    number of addresses and not their product with the rules.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = addresses.select("host", "path").distinct().withColumn("rule_host", F.explode(parents))
    name = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(name).alias("n"), name.alias("rule"), F.col("rule_verdict")))
    return (asked.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.rule_verdict"))


def judge(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str, str]] | DataFrame,
          links: DataFrame | None = None) -> DataFrame:
    """For each page (page_id, url, html): page_id, host, path, rule, verdict.

    `links` adds known equivalences, such as a crawler's redirects, as pairs of urls (a, b). A null url, or
    one without `://`, has an empty host and path, no rule and no aliases, and is allowed. Two rules for one
    host and path count as the one that allows.
    """
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")
    rules = rules.groupBy("rule_host", "rule_path").agg(F.min("rule_verdict").alias("rule_verdict"))
    url = F.col("url")
    seen = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                        address_of(url).alias("address"))
    ruled = seen.join(matched_rules(seen, rules), ["host", "path"], "left")
    stated = alias_links(pages)
    if links is not None:
        stated = stated.union(links.select(address_of(F.col("a")), address_of(F.col("b"))))
    member = connected_components(spark, stated.where("a != '' and b != ''"))
    placed = ruled.join(member.withColumnRenamed("node", "address"), "address", "left")
    same = F.coalesce("component", F.col("address"))
    # 'allow' sorts before 'block', so the smallest decision of a component gives allowing precedence.
    decided = (placed.where("rule is not null").groupBy(same.alias("same"))
               .agg(F.min("rule_verdict").alias("shared")))
    # Only pages without a rule look for a shared decision. The others are spread, as one key can't hold them all.
    asks = F.col("rule").isNull() & (F.col("host") != "")
    return (placed.withColumn("same", same).withColumn("_spread", F.when(asks, 0).otherwise(F.xxhash64("page_id").bitwiseOR(F.lit(1))))
            .join(decided.withColumn("_spread", F.lit(0).cast("long")), ["same", "_spread"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("rule_verdict", "shared", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each of the `pages` is blocked or allowed."""
    return judge(spark, spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), RULES)
