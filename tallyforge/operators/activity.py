"""Vote activity reports over a typed votes table.

All reports are aggregations; Spark combines partial aggregates inside each
task before the shuffle, so a post or user holding a large share of all votes
costs one pre-aggregated row per task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.weeks import (calendar_year, iso_week, iso_weekday, monday_week,
                                        outlier_week)
from tallyforge.operators.outliers import weekly_counts

# Vote type codes used by the reports.
UPVOTE, DOWNVOTE, FAVOURITE, BOUNTY_OPEN, BOUNTY_AWARD = 2, 3, 5, 8, 9


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def post_vote_totals(votes: DataFrame) -> DataFrame:
    t = F.col("VoteTypeId")
    return (votes.where(F.col("PostId").isNotNull())
            .groupBy("PostId")
            .agg(F.count(F.lit(1)).cast("bigint").alias("votes"),
                 _count_if(t == UPVOTE).alias("upvotes"),
                 _count_if(t == DOWNVOTE).alias("downvotes"))
            .withColumn("net_score", F.col("upvotes") - F.col("downvotes")))


def bounty_summary(votes: DataFrame) -> DataFrame:
    t = F.col("VoteTypeId")
    amount = F.col("BountyAmount")
    zero = F.lit(0).cast("decimal(28,3)")
    return (votes.where(t.isin(BOUNTY_OPEN, BOUNTY_AWARD) & F.col("PostId").isNotNull())
            .groupBy("PostId")
            .agg(_count_if(t == BOUNTY_OPEN).alias("opened"),
                 F.coalesce(F.sum(F.when(t == BOUNTY_OPEN, amount)).cast("decimal(28,3)"), zero)
                 .alias("opened_amount"),
                 _count_if(t == BOUNTY_AWARD).alias("awarded"),
                 F.coalesce(F.sum(F.when(t == BOUNTY_AWARD, amount)).cast("decimal(28,3)"), zero)
                 .alias("awarded_amount")))


def user_vote_activity(votes: DataFrame) -> DataFrame:
    t = F.col("VoteTypeId")
    return (votes.where(F.col("UserId").isNotNull())
            .groupBy("UserId")
            .agg(F.count(F.lit(1)).cast("bigint").alias("votes"),
                 _count_if(t == FAVOURITE).alias("favourites"),
                 _count_if(t == BOUNTY_OPEN).alias("bounties"),
                 F.count_distinct("PostId").cast("bigint").alias("posts"),
                 F.min("CreationDate").alias("first_vote"),
                 F.max("CreationDate").alias("last_vote")))


def post_vote_span(votes: DataFrame) -> DataFrame:
    day = F.to_date("CreationDate")
    return (votes.where(F.col("PostId").isNotNull())
            .groupBy("PostId")
            .agg(F.min("CreationDate").alias("first_vote"),
                 F.max("CreationDate").alias("last_vote"),
                 F.count_distinct(day).cast("bigint").alias("vote_days"))
            .withColumn("span_days", F.datediff(F.to_date("last_vote"),
                                                F.to_date("first_vote")).cast("bigint")))


def votes_by_type_name(votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Votes per code with its label; codes without a label keep a null name.

    The join runs after the aggregation, on one row per used code.
    """
    counts = votes.groupBy("VoteTypeId").agg(F.count(F.lit(1)).cast("bigint").alias("votes"))
    labels = vote_types.select(F.col("Id").alias("VoteTypeId"), "Name")
    return counts.join(labels, "VoteTypeId", "left").select("VoteTypeId", "Name", "votes")


def monthly_counts_by_type(votes: DataFrame) -> DataFrame:
    ts = F.col("CreationDate")
    counts = (votes.select(calendar_year(ts).alias("Year"),
                           F.month(ts).cast("bigint").alias("Month"), "VoteTypeId")
              .groupBy("Year", "Month", "VoteTypeId")
              .agg(F.count(F.lit(1)).cast("bigint").alias("votes")))
    month_total = F.sum("votes").over(Window.partitionBy("Year", "Month"))
    return counts.withColumn("share", F.col("votes") / month_total)


def daily_vote_counts(votes: DataFrame) -> DataFrame:
    """Votes per calendar day and the running total (days bounded by the calendar)."""
    daily = (votes.select(F.to_date("CreationDate").alias("vote_date"))
             .groupBy("vote_date").agg(F.count(F.lit(1)).cast("bigint").alias("VoteCount")))
    running = Window.orderBy("vote_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("VoteCount").over(running).cast("bigint"))


def weekday_profile(votes: DataFrame) -> DataFrame:
    ts = F.col("CreationDate")
    counts = (votes.select(calendar_year(ts).alias("Year"), iso_weekday(ts).alias("IsoWeekday"))
              .groupBy("Year", "IsoWeekday").agg(F.count(F.lit(1)).cast("bigint").alias("votes")))
    return counts.withColumn("share", F.col("votes") / F.sum("votes").over(Window.partitionBy("Year")))


def week_numbers_of_days(votes: DataFrame) -> DataFrame:
    days = votes.select(F.to_date("CreationDate").alias("vote_date")).distinct()
    d = F.col("vote_date")
    return days.select(
        "vote_date", calendar_year(d).alias("Year"), F.month(d).cast("bigint").alias("Month"),
        F.dayofmonth(d).cast("bigint").alias("Day"), iso_weekday(d).alias("IsoWeekday"),
        iso_week(d).alias("IsoWeek"), outlier_week(d).alias("WeekNumber"),
        monday_week(d).alias("MondayWeek"))


def top_posts_by_week(votes: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` posts of each week by votes, ties to the smaller PostId.

    ``row_number() <= k`` lets Spark keep only k rows per week in each task
    before the shuffle (a partial window group limit).
    """
    per_post = weekly_counts(votes.where(F.col("PostId").isNotNull()), by=["PostId"])
    w = Window.partitionBy("Year", "WeekNumber").orderBy(F.col("VoteCount").desc(),
                                                         F.col("PostId").asc())
    return (per_post.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("Year", "WeekNumber", "rank", "PostId", F.col("VoteCount").alias("votes")))


def hot_post_weekly_share(votes: DataFrame) -> DataFrame:
    """Per week the busiest post (ties to the smaller id) and its share of votes."""
    per_post = weekly_counts(votes, by=["PostId"])
    # Smallest (-votes, PostId): most votes first, ties to the smaller PostId.
    top = F.min(F.when(F.col("PostId").isNotNull(),
                       F.struct((-F.col("VoteCount")).alias("neg_n"), F.col("PostId").alias("id"))))
    weekly = (per_post.groupBy("Year", "WeekNumber")
              .agg(F.sum("VoteCount").cast("bigint").alias("VoteCount"), top.alias("_top")))
    return (weekly.where(F.col("_top").isNotNull())
            .select("Year", "WeekNumber", "VoteCount",
                    F.col("_top.id").alias("top_post"),
                    (-F.col("_top.neg_n")).cast("bigint").alias("top_votes"),
                    (-F.col("_top.neg_n") / F.col("VoteCount")).alias("top_share")))


def _repeated_ids(votes: DataFrame) -> DataFrame:
    """Ids with more than one row and their row count.

    Counting rows per Id shuffles one narrow pre-aggregated row per (task, Id),
    not whole rows.
    """
    return (votes.groupBy("Id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def _versions_of(votes: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct whole rows (nulls equal to nulls) of the given Ids, with counts."""
    subset = votes.join(ids.select("Id"), "Id", "left_semi")
    return subset.groupBy(*votes.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_ids(votes: DataFrame) -> DataFrame:
    """Ids stored more than once, with row and distinct-version counts.

    Only the repeated Ids' rows are grouped into versions.
    """
    repeated = _repeated_ids(votes)
    versions = _versions_of(votes, repeated)
    return (versions.groupBy("Id")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_versions"),
                 F.min("CreationDate").alias("first_date"),
                 F.max("CreationDate").alias("last_date")))


def key_uniqueness(votes: DataFrame) -> DataFrame:
    """Rows, distinct Ids, repeated Ids and exact copies in one row.

    exact_copies = rows - distinct whole rows; an Id with one row adds
    nothing, so versions are counted for the repeated Ids only.
    """
    per_id = votes.groupBy("Id").agg(F.count(F.lit(1)).alias("_rows"))
    zero = F.lit(0).cast("bigint")
    ids = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).cast("bigint").alias("repeated_ids"),
        zero.alias("exact_copies"))
    versions = _versions_of(votes, per_id.where(F.col("_rows") > 1))
    copies = versions.agg(
        zero.alias("total_rows"), zero.alias("distinct_ids"), zero.alias("repeated_ids"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("exact_copies"))
    # Two single-row aggregates folded into one row.
    both = ids.unionByName(copies).agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                         ["total_rows", "distinct_ids", "repeated_ids",
                                          "exact_copies"]])
    return both.withColumn("is_unique", F.col("distinct_ids") == F.col("total_rows"))


def newest_per_id(votes: DataFrame) -> DataFrame:
    """One row per Id: latest CreationDate, then the greatest remaining values
    compared left to right with nulls lowest. A max aggregate, so it is
    combined map-side like any other."""
    rest = [c for c in votes.columns if c not in ("Id", "CreationDate")]
    best = F.max(F.struct("CreationDate", *rest)).alias("_best")
    return votes.groupBy("Id").agg(best).select("Id", *[F.col(f"_best.{c}").alias(c) for c in
                                                        ["CreationDate", *rest]]).select(*votes.columns)
