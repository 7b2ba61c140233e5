"""Judge URLs by host and path rules.

Every URL is expanded into the (host suffix, path prefix) expressions that a
rule could name. Expressions meet rules in an equi-join on a short hash prefix;
full digests then confirm the match, and the longest rule decides. The rule
list may be of any size: nothing of it but the distinct lengths of its paths and
hosts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.storage import read_table

#: The rules applied by :func:`judge_pages`: host, path prefix, verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: What a URL gets that no rule fits.
DEFAULT_VERDICT = "allow"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A to Z in lower case; empty without ``://`` or for a null URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest(host: Column, path: Column) -> Column:
    """Digest of an expression. The line feed can't be part of a rule's host."""
    return F.sha2(F.concat_ws("\n", host, path), 256)


def labels_in(host: Column) -> Column:
    """How many labels a host has."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def expressions(host: Column, path: Column, label_counts: list[int], path_lengths: list[int]) -> Column:
    """All (host suffix, path prefix) pairs that a rule could name: the last labels
    of the host and the path's first characters, as many as the numbers given."""
    suffixes = [F.when(labels_in(host) >= n, F.substring_index(host, ".", -n)) for n in label_counts]
    hosts = F.array_compact(F.array(*suffixes).cast("array<string>"))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(
        F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.struct(h.alias("host"), F.substring(path, F.lit(1), n).alias("path"))))
    )


def judge_urls(urls: DataFrame, rules: DataFrame, key: str, default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per row of ``urls``: ``key, host, path, rule, verdict``.

    A rule (``host, path, verdict``) fits its host and all subdomains if the
    URL's path starts with the rule's. The longest fitting rule wins, host and
    path counted together, then the one with the longer host; of equal rules
    that disagree, ``block`` wins. Rules with a null part, or without a host, fit nothing.
    URLs that no rule fits get ``default`` and a null rule. Keys may repeat or
    be null: each row is judged by its own URL.
    """
    usable = rules.where((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull())
    usable = usable.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = sorted(row[0] for row in usable.select(F.length("path")).distinct().collect())
    label_counts = sorted(row[0] for row in usable.select(labels_in(F.col("host"))).distinct().collect())
    parts = urls.select(F.col(key), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    targets = parts.select("host", "path").distinct()
    full = digest(F.col("host"), F.col("path"))
    listed = usable.select(
        F.substring(full, 1, 8).alias("prefix"), full.alias("rule_digest"), "verdict",
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
    )
    tried = targets.select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), label_counts, lengths)).alias("tried"))
    tried = tried.withColumn("digest", digest(F.col("tried.host"), F.col("tried.path"))).drop("tried")
    fitting = tried.withColumn("prefix", F.substring("digest", 1, 8)).join(listed, "prefix")
    order = F.struct(F.length("rule"), "host_length", "rule", "verdict")
    best = (
        fitting.where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    )
    return parts.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Apply ``RULES`` to the URL of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules, "page_id")
