"""Approximate answers in one pass: distinct counts, quantiles, heavy hitters, samples.

Each sketch is a fixed-size aggregate merged across tasks, so its memory does
not grow with the table.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.weeks import calendar_year, week_number
from tallyforge.operators.outliers import weekly_counts


def approx_distinct_ids(votes: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct Ids.

    rsd 0.005 keeps 2^16 registers: the 2% bound is about four standard errors.
    """
    return votes.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                     F.approx_count_distinct("Id", rsd).cast("bigint").alias("approx_distinct_ids"))


def approx_distinct_voters_per_week(votes: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Weekly vote count with a HyperLogLog++ estimate of distinct known voters."""
    ts = F.col("CreationDate")
    return (votes.select(calendar_year(ts).alias("Year"), week_number(ts).alias("WeekNumber"),
                         "UserId")
            .groupBy("Year", "WeekNumber")
            .agg(F.count(F.lit(1)).cast("bigint").alias("VoteCount"),
                 F.approx_count_distinct("UserId", rsd).cast("bigint").alias("approx_voters")))


def approx_weekly_count_quantiles(votes: DataFrame, qs=(0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the weekly vote counts (values taken from the data)."""
    weekly = weekly_counts(votes)
    est = weekly.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("VoteCount", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (est.where(F.col("n") > 0)
            .select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value")))


def heavy_hitter_posts(votes: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Posts with at least ``share`` of all votes, without counting every post.

    Pass 1: Spark's frequent-items sketch (``freqItems``) returns a candidate
    superset of every post above ``support``; it has at most 1/support
    entries, which bounds what is broadcast. Pass 2 counts only the candidates
    and keeps those at or above ``share`` of all rows.
    """
    spark = votes.sparkSession
    posts = votes.select("PostId")
    found = posts.stat.freqItems(["PostId"], support).first()[0] or []
    candidates = [int(p) for p in found if p is not None]
    limit = math.ceil(1 / support) + 1
    if len(candidates) > limit:
        raise RuntimeError("frequent-items sketch returned more candidates than its bound")
    cand = spark.createDataFrame([(p,) for p in candidates], "PostId bigint")
    total_rows = posts.count()
    # Counts are whole numbers: count >= share * N exactly when count >= ceil(share * N).
    threshold = math.ceil(Fraction(str(share)) * total_rows)
    counted = (posts.join(F.broadcast(cand), "PostId", "left_semi")
               .groupBy("PostId").agg(F.count(F.lit(1)).cast("bigint").alias("est_votes")))
    return counted.where(F.col("est_votes") >= F.lit(threshold))


def vote_sample(votes: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    ``votes`` must be a Parquet scan. A row's draw is a hash of its stored
    position (file name and row index within the file) and the seed, so the
    same seed on the same stored files keeps the same rows however the scan is
    split into tasks, and exact copies are drawn independently.
    """
    position = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"),
                          F.lit(int(seed)))
    uniform = (position.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    return votes.where(uniform < F.lit(float(fraction))).select(*votes.columns)
