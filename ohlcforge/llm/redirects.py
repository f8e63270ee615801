"""Allow and block decisions for web addresses that reach all their aliases.

Rules fit hosts and the start of paths. Pages that no rule fits take the decision of the addresses
they are equal to: two addresses are equal when a redirect or a canonical link leads from one to
the other, or both are spellings of one address that servers redirect to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.llm.staging import components, stage
from ohlcforge.sources.tables import table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, start of the path, decision)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of its text and decision; null if none does. Of rules
    with equal text, allow wins."""
    out = F.lit(None).cast("struct<rule string, verdict string>")
    for at, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r[2] == "allow")):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(start)
        found = F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, found).otherwise(out)
    return out


def spelling(url: Column) -> Column:
    """The address that servers redirect a url's spellings to: without scheme, ``www.``, tracking
    parameters, fragment and a slash at the end. Null without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_") & ~p.startswith("ref="))
    query = F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"/+\z", ""), query))


def resolve(target: Column, base: Column) -> Column:
    """The absolute address that ``target`` means on a page at ``base``. Stays without ``://`` if
    neither has a host."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.regexp_extract(url_path(base), r"(?s)^.*/", 0)
    path = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(path, "/")
    parts = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    path = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    return (
        F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"(?s)^[^#]*", 0), target))
        .when(target.startswith("?"), F.concat(site, url_path(base), target))
        .otherwise(F.concat(site, path, F.regexp_extract(target, r"(?s)[?#].*", 0)))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of each canonical link and immediate redirect that a page's html declares.
    Relative targets start from the page's base element if it has one, else from its url."""

    def address(tag: Column, name: str) -> Column:
        found = F.regexp_extract(tag, rf"(?i)(?<![\w-])(?:{name})\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
        return F.replace(found, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), 1)
    tags = F.filter(tags, lambda tag: tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b|\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    found = pages.select("url", "html", F.explode(tags).alias("tag"))
    found = found.withColumn("target", address(F.col("tag"), "href|url")).where("target != ''")
    base = address(F.regexp_extract("html", r"(?i)<base\b[^>]*>", 0), "href")
    base = F.when(base == "", F.col("url")).otherwise(resolve(base, F.col("url")))
    links = found.select("url", resolve(F.col("target"), base).alias("target"))
    return links.where(F.col("target").contains("://"))


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, default: str = "allow"
) -> DataFrame:
    """``pages`` (with a column url) and host, path, rule and verdict of each row.

    A fitting rule decides. Else a page takes the verdict of the group of equal addresses that
    ``links`` (url, target) and common spellings make: allow if a rule allows any address of the
    group, block if a rule blocks any, otherwise ``default``. Null urls and urls without a host
    have an empty host and path and get ``default``. Repeated rows stay; columns of ``pages`` named
    like a result are replaced, all other names are free.
    """
    results = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*results)
    key = F.xxhash64(spelling(F.col("url")))
    linked = links.select(
        key.alias("a"), F.xxhash64(spelling(F.col("target"))).alias("b"), "url", "target"
    ).where(spelling(F.col("url")).isNotNull() & spelling(F.col("target")).isNotNull())
    linked = stage(linked, "url-links")
    groups = components(linked.select("a", "b"))

    addresses = pages.select("url").union(linked.select("url")).union(linked.select("target"))
    found = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    ruled = addresses.select(key.alias("node"), found["verdict"].alias("verdict")).where("verdict is not null")

    def with_group(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root", "node")

    # "allow" comes before "block", so the smallest verdict gives it precedence.
    ruled = with_group(ruled.groupBy("node").agg(F.min("verdict").alias("verdict")))
    inherited = ruled.groupBy("group").agg(F.min("verdict").alias("inherited"))
    # Urls without a host belong to no group. Keys of their own keep them from meeting in one task.
    own = F.concat(F.lit("/"), F.monotonically_increasing_id())
    judged = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.xxhash64(F.coalesce(spelling(F.col("url")), own)).alias("node"),
    )
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = with_group(judged).join(inherited, "group", "left")
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("host") != "", F.col("inherited")), F.lit(default))
    kept = [F.col(f"row.`{c}`") for c in pages.columns]
    return judged.select(*kept, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the url of every page, with the rule that decided."""
    pages = table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages))
