"""Block and allow rules for URLs, looked up by hash.

A rule names a host, which stands for its subdomains too, and the start of a
path. Each URL is expanded into every (host suffix, path prefix) expression that
could be a rule. Expressions meet the rules in an equi-join on the first four
bytes of their SHA-256 digest, which keeps the join key short; the full digest
then confirms the match. The longest matching rule wins, and allow beats block
between rules of one length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    verdict: str  # block or allow
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """Rules as a table (verdict, host, path), the form that :func:`judge_urls` takes."""
    return spark.createDataFrame([(r.verdict, r.host, r.path) for r in rules],
                                 "verdict string, host string, path string")


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))


def _expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every (host suffix, path prefix) of a URL, the prefixes in the given lengths."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.array_distinct(F.transform(F.array(*[F.lit(n) for n in lengths]),
                                            lambda n: F.substring(path, F.lit(1), n)))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda p: F.struct(h.alias("host"), p.alias("path")))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rule`` is the host and path of the rule that decided, null if none fits; the
    verdict is then ``otherwise``. A URL that is null or lacks ``://`` has an empty
    host and path. ``rules`` may be large: only the distinct lengths of their paths
    reach the driver.
    """
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect()
                     if row[0] is not None)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    listed = rules.select("verdict", F.concat("host", "path").alias("rule"),
                          _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    listed = listed.withColumn("key", F.substring("rule_digest", 1, 4)).where(F.col("key").isNotNull())
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"),
                            F.lit(otherwise).alias("verdict"))

    urls = parts.select("host", "path").distinct()
    expressions = urls.select("host", "path", F.explode(
        _expressions(F.col("host"), F.col("path"), lengths)).alias("part"))
    expressions = expressions.select(
        "host", "path", _digest(F.col("part.host"), F.col("part.path")).alias("digest"))
    found = (expressions.withColumn("key", F.substring("digest", 1, 4)).join(listed, "key")
             .where(F.col("digest") == F.col("rule_digest"))
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length("rule").alias("length"),
                                 (F.col("verdict") == "allow").alias("allowed"),
                                 "rule", "verdict")).alias("best")))
    return (parts.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
