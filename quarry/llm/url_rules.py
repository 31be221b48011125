"""Allow and block rules for URLs that also hold for their aliases.

A rule names a host, which includes its subdomains, and the beginning of a
path; the longest that fits a URL decides. URLs that redirect to each other or
name each other as canonical are one resource. Where no rule fits, a URL
follows its aliases: allowed if any of them is allowed, else blocked if any is
blocked, else allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.session import materialize
from quarry.sources.tables import read_table

#: Host, path and verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
LINK_TAG = r"(?is)<(?:link|meta)\b[^>]*>"


def url_parts(url: Column) -> dict[str, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": F.translate(host, upper, lower), "path": path}


def resource(url: Column) -> Column:
    """A URL without its fragment, which never reaches the server and can only follow the host."""
    return F.regexp_replace(url, r"(?s)^(.*?://[^#]*)#.*$", "$1")


def links(pages: DataFrame) -> DataFrame:
    """``a, b``: each page's URL and the one it redirects to or names as canonical."""
    tags = F.explode(F.regexp_extract_all(F.col("html"), F.lit(LINK_TAG), F.lit(0)))
    found = pages.filter("url is not null").select(resource(F.col("url")).alias("a"), tags.alias("tag"))
    canonical = F.col("tag").rlike(r"(?is)\brel\s*=\s*[\"']?\s*canonical\b")
    refresh = F.col("tag").rlike(r"(?is)\bhttp-equiv\s*=\s*[\"']?\s*refresh\b")
    href = F.regexp_extract("tag", r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    target = F.regexp_extract("tag", r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    found = found.select("a", F.when(canonical, href).when(refresh, target).alias("to")).filter("to <> ''")
    found = found.withColumn("to", F.replace("to", F.lit("&amp;"), F.lit("&")))
    site = F.regexp_extract("a", r"^[^:/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract("a", r"^[^:/?#]*://[^/?#]*(?:/[^?#]*/|/)?", 0)
    whole = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.substring_index("a", "//", 1), F.col("to")))
        .when(F.col("to").startswith("/"), F.concat(site, F.col("to")))
        .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), F.col("to")))
    )
    return found.select("a", resource(whole).alias("b"))


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, decision`` for the distinct ``url`` that a rule fits; the longest rule wins, of equal ones allow."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    split = urls.select("url", *[c.alias(n) for n, c in url_parts(F.col("url")).items()]).filter("host <> ''")
    named = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), "verdict")
    fitting = split.withColumn("suffix", F.explode(suffixes)).join(named, "suffix").filter(F.startswith("path", "start"))
    rule = F.concat("suffix", "start")
    best = F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), F.col("verdict").alias("decision"))
    return fitting.groupBy("url").agg(F.max(best).alias("best")).select("url", "best.rule", "best.decision")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url, html``).

    ``rules`` has ``host, path, verdict``. A null URL, or one without ``://``,
    has an empty host and path, fits no rule and is allowed. Repeated rows are
    judged alike. Other columns are not read.
    """
    edges = materialize(links(pages), "links")
    own = pages.select("page_id", F.col("url").alias("given"), resource(F.col("url")).alias("url"))
    urls = own.select("url").union(edges.select("a")).union(edges.select("b")).filter("url is not null").distinct()
    decided = materialize(ruled(urls, rules), "ruled")
    members = materialize(connected_components(edges).withColumnRenamed("node", "url"), "aliases")
    allowed = F.max(F.when(F.col("decision") == "allow", 2).when(F.col("decision") == "block", 1).otherwise(0))
    components = members.join(decided, "url").groupBy("component").agg(allowed.alias("strongest"))
    aliases = members.join(components, "component").select("url", F.when(F.col("strongest") == 1, "block").otherwise("allow").alias("by_alias"))
    return (
        own.join(decided, "url", "left").join(aliases, "url", "left")
        .select("page_id", *[F.coalesce(c, F.lit("")).alias(n) for n, c in url_parts(F.col("given")).items()], "rule",
                F.coalesce("decision", "by_alias", F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    rules = spark.createDataFrame([*RULES], "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
