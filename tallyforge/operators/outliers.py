"""Weekly vote counts and the outlier-week reports.

Every vote is one row; repeated keys and null columns count too. A week is
an outlier when its count is below ``low`` x mean or above ``high`` x mean
(double precision products, strict inequalities). Weeks without votes are
neither averaged nor reported.

Scale: the weekly count is a partial (map-side) aggregation, so only one row
per (task, week) crosses the shuffle. The weekly table has at most 54 rows
per calendar year, so windows over it with no or coarse partitioning
(the mean, trailing means) work on a few thousand rows at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.weeks import calendar_year, iso_year, week_number
from tallyforge.operators.ranking import row_number_in_groups
from tallyforge.session import shared_dir

LOW = 0.8
HIGH = 1.2
# More than there are loads: taken off their numbers, it puts them before the first of some files.
BEFORE_FILES = 1 << 40


def weekly_counts(votes: DataFrame, rule: str = "outlier", by: list[str] | None = None,
                  date_col: str = "CreationDate") -> DataFrame:
    """(by..., Year, WeekNumber, VoteCount) for every week that has votes.

    Year is the calendar year, except under the ``iso`` rule, where it is the
    ISO week-numbering year so that each ISO week is one group.
    """
    ts = F.col(date_col)
    year = iso_year(ts) if rule == "iso" else calendar_year(ts)
    return (votes.select(*(by or []), year.alias("Year"),
                         week_number(ts, rule).alias("WeekNumber"))
            .groupBy(*(by or []), "Year", "WeekNumber")
            .agg(F.count(F.lit(1)).alias("VoteCount")))


def weekly_changes(versions: DataFrame, ready: DataFrame) -> DataFrame:
    """(place, Year, WeekNumber, VoteCount): by how much each file changes the weekly counts.

    ``ready`` holds the rows of some files, each with the ``place`` of its file, and
    ``versions`` what earlier loads wrote for their Ids (``change`` and ``load_seq``). Each
    row counts for its week until the next load that replaces or deletes the rows of its Id.
    """
    earlier = versions.select("Id", "CreationDate", "change", (F.col("load_seq") - BEFORE_FILES).alias("turn"))
    loaded = ready.select("Id", "CreationDate", F.lit("replace").alias("change"), F.col("place").alias("turn"))
    later = Window.partitionBy("Id").orderBy(F.col("turn").desc()).rangeBetween(Window.unboundedPreceding, -1)
    replaced = F.min(F.when(F.col("change") != "insert", F.col("turn"))).over(later)
    turns = F.array(F.struct(F.col("turn").alias("place"), F.lit(1).alias("votes")),
                    F.struct(F.col("replaced").alias("place"), F.lit(-1).alias("votes")))
    return (earlier.unionByName(loaded).withColumn("replaced", replaced).where("change <> 'delete'")
            .select("CreationDate", F.inline(turns)).where("place > 0")
            .groupBy("place", calendar_year(F.col("CreationDate")).alias("Year"),
                     week_number(F.col("CreationDate"), "outlier").alias("WeekNumber"))
            .agg(F.sum("votes").alias("VoteCount")))


def outside_band(count_col: str, mean_col: str, low: float = LOW, high: float = HIGH):
    n = F.col(count_col).cast("double")
    m = F.col(mean_col)
    return (n < m * F.lit(low)) | (n > m * F.lit(high))


def with_mean(weekly: DataFrame, partition: list[str] | None = None,
              name: str = "mean_count") -> DataFrame:
    """Attach the average weekly count (over the whole table or per ``partition``)."""
    # The weekly table is bounded by the calendar, so a window over it is small.
    w = Window.partitionBy(*(partition or []))
    return weekly.withColumn(name, F.avg(F.col("VoteCount").cast("double")).over(w))


def weekly_vote_counts(votes: DataFrame, rule: str = "outlier",
                       low: float = LOW, high: float = HIGH) -> DataFrame:
    """Every voted week with its count, the mean and the outlier flag."""
    w = with_mean(weekly_counts(votes, rule))
    return w.withColumn("is_outlier", outside_band("VoteCount", "mean_count", low, high))


def outlier_weeks(votes: DataFrame, rule: str = "outlier",
                  low: float = LOW, high: float = HIGH) -> DataFrame:
    """Outlier weeks ordered by Year, then WeekNumber."""
    return (weekly_vote_counts(votes, rule, low, high)
            .where("is_outlier")
            .select("Year", "WeekNumber", "VoteCount")
            .orderBy("Year", "WeekNumber"))


def weekly_summary(votes: DataFrame, rule: str = "outlier",
                   low: float = LOW, high: float = HIGH) -> DataFrame:
    """One row: n_weeks, n_votes, mean_count, n_outliers (zeros on an empty table)."""
    w = with_mean(weekly_counts(votes, rule))
    return w.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_weeks"),
        F.coalesce(F.sum("VoteCount"), F.lit(0)).cast("bigint").alias("n_votes"),
        F.coalesce(F.sum(outside_band("VoteCount", "mean_count", low, high).cast("bigint")),
                   F.lit(0)).cast("bigint").alias("n_outliers"),
    ).select("n_weeks", "n_votes",
             F.when(F.col("n_weeks") > 0, F.col("n_votes") / F.col("n_weeks")).alias("mean_count"),
             "n_outliers")


def outlier_weeks_by_type(votes: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Per VoteTypeId (null is a type), weeks outside the band of that type's mean."""
    w = with_mean(weekly_counts(votes, by=["VoteTypeId"]), ["VoteTypeId"], "type_mean")
    return (w.where(outside_band("VoteCount", "type_mean", low, high))
            .select("VoteTypeId", "Year", "WeekNumber", "VoteCount", "type_mean"))


def outlier_weeks_per_year(votes: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Weeks outside the band of their own calendar year's mean."""
    w = with_mean(weekly_counts(votes), ["Year"], "year_mean")
    return (w.where(outside_band("VoteCount", "year_mean", low, high))
            .select("Year", "WeekNumber", "VoteCount", "year_mean"))


def outlier_weeks_trailing(votes: DataFrame, span: int = 8,
                           low: float = LOW, high: float = HIGH) -> DataFrame:
    """Weeks outside the band of the mean of the ``span`` preceding voted weeks."""
    order = Window.orderBy("Year", "WeekNumber")
    prev = order.rowsBetween(-span, -1)
    w = (weekly_counts(votes)
         .withColumn("_n_prev", F.count(F.lit(1)).over(prev))
         .withColumn("trailing_mean", F.avg(F.col("VoteCount").cast("double")).over(prev)))
    return (w.where((F.col("_n_prev") == span)
                    & outside_band("VoteCount", "trailing_mean", low, high))
            .select("Year", "WeekNumber", "VoteCount", "trailing_mean"))


def robust_outlier_weeks(votes: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Flag outliers repeatedly against the mean of the weeks not yet flagged.

    Round 1 equals :func:`outlier_weeks`; each further round recomputes the
    mean over unflagged weeks and flags unflagged weeks outside its band,
    until a round flags nothing or no week is left. Every other round flags a
    week, so the rounds end. Each is one small job over the cached weekly table.
    """
    state = weekly_counts(votes).withColumn("flag_round", F.lit(None).cast("bigint")).cache()
    mean = None
    for r in count(1):
        mean = state.where(F.col("flag_round").isNull()).agg(
            F.avg(F.col("VoteCount").cast("double")).alias("m")).first()["m"]
        if mean is None:
            break
        n = F.col("VoteCount").cast("double")
        newly = F.col("flag_round").isNull() & ((n < F.lit(mean) * low) | (n > F.lit(mean) * high))
        nxt = state.withColumn("flag_round", F.when(newly, F.lit(r)).otherwise(F.col("flag_round")))
        nxt = nxt.cache()
        flagged_now = nxt.where(F.col("flag_round") == r).count()
        state.unpersist()
        state = nxt
        if flagged_now == 0:
            break
    # The unflagged set did not change in the last round, so its mean is final.
    return (state.where(F.col("flag_round").isNotNull())
            .select("Year", "WeekNumber", "VoteCount", F.col("flag_round").cast("bigint"),
                    F.lit(mean).cast("double").alias("final_mean")))


def outlier_week_drivers(votes: DataFrame, top: int = 10, block_size: int = 1000) -> DataFrame:
    """The ``top`` posts that moved each outlier week furthest from the mean.

    A post's effect is its votes in the week less its usual ones, its total divided by
    the number of voted weeks. Weeks above the mean list the largest effects and weeks
    below it the smallest, posts without a vote in that week included. Equal effects go
    to the smaller PostId, null last.

    Posts without a vote are not paired with every week. All posts are numbered by their
    total and cut into blocks. A week's busiest posts without a vote are in its first
    ``top`` blocks of which not every post got one, so only these are looked through.
    """
    shared_dir(votes.sparkSession)  # checkpoints go to the shared folder
    week = ["Year", "WeekNumber"]
    counts = weekly_counts(votes, by=["PostId"]).withColumnRenamed("VoteCount", "votes").checkpoint()
    weeks = with_mean(counts.groupBy(*week).agg(F.sum("votes").alias("VoteCount")))
    weeks = (weeks.withColumn("n_weeks", F.count(F.lit(1)).over(Window.partitionBy()))
             .where(outside_band("VoteCount", "mean_count"))
             .select(*week, "n_weeks", (F.col("VoteCount") > F.col("mean_count")).alias("above")))

    totals = counts.groupBy("PostId").agg(F.sum("votes").alias("total")).withColumn("table", F.lit(0))
    posts = row_number_in_groups(totals, ["table"], [F.desc("total"), F.asc_nulls_last("PostId")], out="place")
    posts = posts.withColumn("block", F.floor((F.col("place") - 1) / block_size)).drop("table")

    # At most 54 weeks a year, so they are broadcast.
    in_weeks = counts.join(F.broadcast(weeks), week).withColumnRenamed("PostId", "voted_post")
    voted = in_weeks.join(posts, F.col("voted_post").eqNullSafe(F.col("PostId"))).drop("voted_post")
    full = (voted.where(~F.col("above")).groupBy(*week, "block").count().where(F.col("count") == block_size)
            .groupBy(*week).agg(F.collect_list("block").alias("full")))
    blocks = F.sequence(F.lit(0).cast("bigint"), F.size("full") + F.lit(top - 1).cast("bigint"))
    quiet = (weeks.where(~F.col("above")).join(full, week, "left")
             .withColumn("full", F.coalesce("full", F.array().cast("array<bigint>")))
             .withColumn("block", F.explode(F.slice(F.array_except(blocks, "full"), 1, top)))
             .join(posts, "block").join(voted.select(*week, "place"), [*week, "place"], "left_anti")
             .withColumn("votes", F.lit(0).cast("bigint")))

    # The effect times the number of weeks is a whole number, so ties are exact.
    effect = F.col("votes") * F.col("n_weeks") - F.col("total")
    furthest = Window.partitionBy(*week).orderBy(F.abs(effect).desc(), F.asc_nulls_last("PostId"))
    usual = F.col("total") / F.col("n_weeks")
    return (voted.unionByName(quiet.select(voted.columns))
            .where(F.when(F.col("above"), effect > 0).otherwise(effect < 0))
            .withColumn("rank", F.row_number().over(furthest).cast("bigint")).where(F.col("rank") <= top)
            .select(*week, "rank", "PostId", "votes", usual.alias("usual"),
                    (F.col("votes") - usual).alias("effect")))
