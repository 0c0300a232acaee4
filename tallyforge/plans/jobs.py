"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the stored tables of ``tables_dir`` (vote_history,
vote_feed_lines, load_runs, vote_types, dump_archives) and returns a
DataFrame. Jobs that store tables build a fresh warehouse under the
session's shared scratch folder (``spark.checkpoint.dir``) seeded from
vote_history, so runs never interfere with each other or with the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.operators import activity, feed_reports, models, outliers, sketches
from tallyforge.operators.audit import add_typed_values, audit_batch, audit_view, ready_rows
from tallyforge.operators.audit import row_verdict as lenient_verdict
from tallyforge.operators.audit import typed_feed_values as typed_values_of
from tallyforge.operators.merge import replaced_rows
from tallyforge.operators.ranking import row_number_in_groups
from tallyforge.plans.ingest import (FeedLoader, landed_files, load_order_frame, pending_files,
                                     require_landed, seed_load_log)
from tallyforge.plans.views import outlier_weeks_view_sql
from tallyforge.plans.warehouse import Warehouse
from tallyforge.schema import COLUMN_NAMES
from tallyforge.session import fresh_path, shared_dir
from tallyforge.sources.archives import scan_archives
from tallyforge.sources.jsonl import is_blank, parse_records, scan_feed
from tallyforge.sources.tables import VOTE_TABLES, read_table, table_path


def _votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vote_history")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vote_feed_lines")


def new_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A fresh warehouse whose votes table starts as vote_history."""
    wh = Warehouse.open(spark, fresh_path(spark, label))
    wh.create_votes(_votes(spark, tables_dir))
    return wh


# ---- weekly outlier reports ---------------------------------------------

def outlier_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks more than 20% away from the mean weekly vote count, earliest first."""
    return outliers.outlier_weeks(_votes(spark, tables_dir))


def weekly_vote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every voted week with its count, the mean weekly count and the outlier flag."""
    return outliers.weekly_vote_counts(_votes(spark, tables_dir))


def weekly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voted weeks, votes, mean weekly count and number of outlier weeks, in one row."""
    return outliers.weekly_summary(_votes(spark, tables_dir))


def outlier_weeks_monday_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier weeks with Monday-start weeks inside each calendar year."""
    return outliers.outlier_weeks(_votes(spark, tables_dir), rule="monday")


def outlier_weeks_iso_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier weeks over ISO-8601 (week-year, week) pairs: no split or borrowed weeks."""
    return outliers.outlier_weeks(_votes(spark, tables_dir), rule="iso")


def outlier_weeks_by_vote_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier weeks of each vote type against that type's own mean."""
    return outliers.outlier_weeks_by_type(_votes(spark, tables_dir))


def outlier_weeks_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier weeks against the mean of their own calendar year."""
    return outliers.outlier_weeks_per_year(_votes(spark, tables_dir))


def outlier_weeks_trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks more than 20% away from the mean of the eight preceding voted weeks."""
    return outliers.outlier_weeks_trailing(_votes(spark, tables_dir))


def outlier_week_drivers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The posts that pushed each outlier week furthest from the mean, quiet posts included."""
    return outliers.outlier_week_drivers(_votes(spark, tables_dir), top)


def robust_outlier_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers flagged round by round against the mean of the unflagged weeks."""
    return outliers.robust_outlier_weeks(_votes(spark, tables_dir))


def week_numbers_of_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts and the three week numbers of every voting day."""
    return activity.week_numbers_of_days(_votes(spark, tables_dir))


# ---- activity reports ---------------------------------------------------

def post_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: votes, upvotes, downvotes and net score, over every stored row."""
    return activity.post_vote_totals(_votes(spark, tables_dir))


def top_posts_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most voted posts of each week, ties to the smaller PostId."""
    return activity.top_posts_by_week(_votes(spark, tables_dir))


def hot_post_weekly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, the busiest post and its share of the week's votes."""
    return activity.hot_post_weekly_share(_votes(spark, tables_dir))


def bounty_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: bounties opened and awarded, with exact decimal totals."""
    return activity.bounty_summary(_votes(spark, tables_dir))


def user_vote_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known voter: votes, favourites, bounties, distinct posts, first and last vote."""
    return activity.user_vote_activity(_votes(spark, tables_dir))


def votes_by_type_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per vote type code with its stored label; unlabelled codes kept."""
    return activity.votes_by_type_name(_votes(spark, tables_dir),
                                       read_table(spark, tables_dir, "vote_types"))


def post_vote_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: first and last vote, distinct voting days and the span in days."""
    return activity.post_vote_span(_votes(spark, tables_dir))


def monthly_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per calendar month and vote type, with the type's share of the month."""
    return activity.monthly_counts_by_type(_votes(spark, tables_dir))


def daily_vote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per calendar day with the running total since the first day."""
    return activity.daily_vote_counts(_votes(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year, votes per ISO weekday and their share of the year."""
    return activity.weekday_profile(_votes(spark, tables_dir))


def duplicate_ids_in_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, with rows, distinct versions and date range."""
    return activity.duplicate_ids(_votes(spark, tables_dir))


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row comparing distinct Ids with stored rows, repeats and exact copies."""
    return activity.key_uniqueness(_votes(spark, tables_dir))


# ---- sketches and models ------------------------------------------------

def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and a one-pass HyperLogLog estimate of distinct Ids."""
    return sketches.approx_distinct_ids(_votes(spark, tables_dir))


def approx_distinct_voters_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact weekly vote counts with estimated distinct voters."""
    return sketches.approx_distinct_voters_per_week(_votes(spark, tables_dir))


def approx_weekly_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly counts."""
    return sketches.approx_weekly_count_quantiles(_votes(spark, tables_dir))


def heavy_hitter_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts drawing at least 1% of all votes, found with a frequent-items sketch."""
    return sketches.heavy_hitter_posts(_votes(spark, tables_dir))


def vote_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                seed: int = 42) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the votes table."""
    return sketches.vote_sample(_votes(spark, tables_dir), fraction, seed)


def weekly_trend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS coefficients of weekly counts on a trend and a yearly season."""
    return models.weekly_trend_model(_votes(spark, tables_dir))


def weekly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of the eight Monday weeks after the last voted week."""
    return models.weekly_count_forecast(_votes(spark, tables_dir))


def learned_anomaly_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks whose count departs from the fitted trend-and-season model."""
    return models.learned_anomaly_weeks(_votes(spark, tables_dir))


def vote_type_mix_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks clustered by their mix of vote types, with each week's dominant type."""
    return models.vote_type_mix_clusters(_votes(spark, tables_dir))


# ---- feed parsing and audit ---------------------------------------------

def jsonl_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank landed line as six strings plus is_malformed."""
    return scan_feed(_feed(spark, tables_dir))


def typed_feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed line's values cast to their declared types, with validity flags."""
    return typed_values_of(scan_feed(_feed(spark, tables_dir)), ["file_name", "line_no"])


def _audit_of_feed(spark: SparkSession, tables_dir: str, strict: bool = False,
                   reuse: bool = False) -> DataFrame:
    """Audit rows of every landed file; ``reuse`` checkpoints them (in the
    shared checkpoint folder) for reports that read them more than once, so
    the parse and the rank run once."""
    parsed = scan_feed(_feed(spark, tables_dir))
    audited = audit_batch(parsed, ["file_name"], ["line_no"], strict=strict)
    if not reuse:
        return audited
    shared_dir(spark)  # checkpoints go to the shared folder
    return audited.checkpoint()


def staging_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every landed file and return the stored audit rows."""
    wh = Warehouse.open(spark, fresh_path(spark, "staging-audit"))
    feed = _feed(spark, tables_dir)
    FeedLoader(wh).stage(feed, [f.file_name for f in landed_files(feed)])
    return wh.read("staging_votes").select("file_name", "line_no", *COLUMN_NAMES, "rn",
                                           "staging_status", "error_description")


def staging_preview(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` audit rows in landing, file and line order.

    Only the first landed files that together hold ``n`` records are
    audited; ranking is per file, so later files cannot change these rows.
    """
    feed = _feed(spark, tables_dir)
    files = load_order_frame(feed)
    records = (feed.where(~is_blank(F.col("line"))).groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("records")))
    sized = (files.join(records, "file_name", "left").fillna(0, ["records"])
             .withColumn("_before", F.sum("records").over(
                 Window.orderBy("load_order").rowsBetween(Window.unboundedPreceding, -1))))
    # One row per landed file: the window above runs over file metadata only.
    needed = sized.where(F.coalesce(F.col("_before"), F.lit(0)) < n).select("file_name")
    parsed = scan_feed(feed.join(needed, "file_name", "left_semi"))
    audit = audit_view(audit_batch(parsed, ["file_name"], ["line_no"]), ["file_name", "line_no"])
    return (audit.join(files.select("file_name", "landed_at"), "file_name")
            .orderBy("landed_at", "file_name", "line_no").limit(n).drop("landed_at"))


def row_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient per-row verdict of every parsed line (key and date format only)."""
    parsed = scan_feed(_feed(spark, tables_dir))
    ranked = row_number_in_groups(parsed, ["file_name", "Id"],
                                  [F.col("CreationDate").desc_nulls_last(), F.col("line_no").asc()])
    return lenient_verdict(ranked).select("file_name", "line_no", "rn", "status",
                                          "error_description")


def invalid_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column: absent, valid and invalid value counts."""
    return feed_reports.invalid_value_profile(scan_feed(_feed(spark, tables_dir)))


def rejection_reasons_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, audit rows carrying each rejection reason."""
    return feed_reports.rejection_reasons(_audit_of_feed(spark, tables_dir))


def late_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready lines that landed a week or more after their vote day, with the delay."""
    feed = _feed(spark, tables_dir)
    ready = feed_reports.ready_with_order(_audit_of_feed(spark, tables_dir), load_order_frame(feed))
    return feed_reports.late_votes(ready)


def feed_undeclared_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys outside the declared schema per file, with line counts and longest value."""
    return feed_reports.undeclared_keys(_feed(spark, tables_dir))


def malformed_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store lines that are not one JSON object in their own table and return it."""
    feed = _feed(spark, tables_dir).select("file_name", "line_no", "landed_at", "line")
    # Parse a copy of the text so the original line travels with its verdict.
    flagged = parse_records(feed.withColumn("_text", F.col("line")), line_col="_text",
                            keep=["file_name", "line_no", "landed_at", "line"])
    bad = flagged.where("is_malformed").select("file_name", "line_no", "landed_at", "line")
    wh = Warehouse.open(spark, fresh_path(spark, "quarantine"))
    wh.write_partitioned("malformed_lines", bad, "file_name")
    return wh.read("malformed_lines").select("file_name", "line_no", "landed_at", "line")


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with size, landing time, attempts, last status and load order."""
    feed = _feed(spark, tables_dir)
    return feed_reports.file_manifest(feed, read_table(spark, tables_dir, "load_runs"),
                                      load_order_frame(feed))


# ---- loading --------------------------------------------------------------

def ingest_feed_file(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Load one landed file (default: the first in landing order) over vote_history."""
    feed = _feed(spark, tables_dir)
    files = landed_files(feed)
    chosen = files[:1] if file_name is None else [require_landed(feed, file_name)]
    wh = new_warehouse(spark, tables_dir, "ingest-file")
    FeedLoader(wh).load(feed, chosen)
    return wh.votes()


def ingest_all(spark: SparkSession, tables_dir: str, strict: bool = False, times: int = 1,
               label: str = "ingest-all", in_place: bool = False) -> Warehouse:
    feed = _feed(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir, label)
    FeedLoader(wh, strict=strict, in_place=in_place).load(feed, times=times)
    return wh


def ingest_all_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file in landing order; later files win on shared Ids."""
    return ingest_all(spark, tables_dir).votes()


def reload_is_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each file twice in a row; the second load changes nothing."""
    return ingest_all(spark, tables_dir, times=2, label="reload").votes()


def strict_ingest_all_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every file with the strict audit: valid lines ranked on typed values."""
    return ingest_all(spark, tables_dir, strict=True, label="strict").votes()


def upsert_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every file by rewriting only the stored key ranges it touches."""
    return ingest_all(spark, tables_dir, label="in-place", in_place=True).votes()


def load_stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every file; each stored row carries the landing time of its writer."""
    return ingest_all(spark, tables_dir, label="stamped").votes(stamped=True)


def outlier_weeks_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every file, store the table, then report its outlier weeks."""
    wh = ingest_all(spark, tables_dir, label="daily")
    return outliers.outlier_weeks(wh.votes())


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only landed files without a succeeded attempt, recording each attempt."""
    feed = _feed(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir, "resume")
    seed_load_log(wh, read_table(spark, tables_dir, "load_runs"))
    loader = FeedLoader(wh)
    loader.load(feed, pending_files(loader, feed))
    return wh.votes()


def _net(spark: SparkSession, tables_dir: str
         ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(feed lines, vote_history, audit of every file, file load order)."""
    feed = _feed(spark, tables_dir)
    history = _votes(spark, tables_dir)
    audit = _audit_of_feed(spark, tables_dir, reuse=True)
    files = load_order_frame(feed)
    return feed, history, audit, files


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw, audit and typed layers after loading every file.

    typed = stored rows - rows replaced + surviving ready rows, so the loaded
    table is counted without being built.
    """
    feed, history, audit, files = _net(spark, tables_dir)
    replaced, winners = feed_reports.net_change(history, audit, files)

    def count_of(layer: str, df: DataFrame, sign: int = 1) -> DataFrame:
        return df.agg((F.count(F.lit(1)) * sign).alias("row_count")).withColumn(
            "layer", F.lit(layer))

    # The raw layer is a view of the audit layer's raw columns.
    parts = (count_of("raw", audit)
             .unionByName(count_of("audit", audit))
             .unionByName(count_of("typed", history))
             .unionByName(count_of("typed", replaced, -1))
             .unionByName(count_of("typed", winners)))
    return parts.groupBy("layer").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, lines at every load stage: blank, malformed, statuses, inserted, replaced."""
    feed, history, audit, files = _net(spark, tables_dir)
    return feed_reports.load_reconciliation(feed, audit, history, files)


def feed_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vote Id, the net change loading all files makes: insert or update."""
    feed, history, audit, files = _net(spark, tables_dir)
    return feed_reports.change_capture(*feed_reports.net_change(history, audit, files))


def weeks_changed_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks whose vote count changes when all landed files are loaded."""
    feed, history, audit, files = _net(spark, tables_dir)
    return feed_reports.weeks_changed(history, *feed_reports.net_change(history, audit, files))


def rows_replaced_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored votes whose Id has a ready row in the first landed file."""
    feed = _feed(spark, tables_dir)
    lines = feed.where(F.col("file_name").isin([f.file_name for f in landed_files(feed)[:1]]))
    ready = ready_rows(audit_batch(scan_feed(lines), ["file_name"], ["line_no"]))
    return replaced_rows(_votes(spark, tables_dir), ready)


def history_dedup_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the newest row per Id, writing only the votes that are stored more than once."""
    wh = new_warehouse(spark, tables_dir, "repair")
    votes = wh.votes()
    repeated = votes.groupBy("Id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    wh.append_load(activity.newest_per_id(votes.join(repeated, "Id", "left_semi")), source="repair")
    return wh.votes()


def clustered_write(spark: SparkSession, tables_dir: str, range_width: int | None = None) -> DataFrame:
    """Rewrite vote_history partitioned by Id range, sorted by date within ranges."""
    kw = {"range_width": range_width} if range_width else {}
    wh = Warehouse.open(spark, fresh_path(spark, "clustered"), **kw)
    wh.create_votes(_votes(spark, tables_dir), ordered=True)
    return wh.stored().select(*COLUMN_NAMES, "id_range")


def point_lookup(spark: SparkSession, tables_dir: str, key: int | None = None) -> DataFrame:
    """Stored votes of one Id (default: the smallest).

    The table is roughly in order of Id, so the filter skips all parts of its files
    whose Ids lie elsewhere.
    """
    votes = _votes(spark, tables_dir)
    if key is None:
        key = votes.agg(F.min("Id")).first()[0]
    return votes.where(F.col("Id") == F.lit(key).cast("bigint"))


def describe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of each input table with type, nullability and position."""
    rows = []
    for name in VOTE_TABLES:
        for pos, field in enumerate(read_table(spark, tables_dir, name).schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), True, pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "is_nullable boolean, ordinal_position bigint")


def outlier_weeks_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Define the stored outlier_weeks view over the votes table and read it."""
    wh = Warehouse.open(spark, fresh_path(spark, "view"))
    wh.attach_votes(table_path(tables_dir, "vote_history"))
    define_outlier_view(wh)
    view = spark.table(wh.table_name("outlier_weeks"))
    # The weekly report is bounded by the calendar, so printing it is cheap.
    view.show(n=max(1, view.count()), truncate=False)
    return view


def define_outlier_view(wh: Warehouse) -> None:
    """Stored view over the warehouse's votes table, recomputed on every read."""
    wh.register_tables()
    wh.define_view("outlier_weeks", outlier_weeks_view_sql(wh.table_name("votes")))


# Example ad hoc query: each outlier week with the ready feed lines dated in its
# year (the audit is aggregated per year before the join).
DEFAULT_ADHOC_SQL = """
WITH feed AS (
  SELECT year(try_cast(CreationDate AS TIMESTAMP_NTZ)) AS Year, count(*) AS ready_lines
  FROM blog_analysis.staging_votes
  WHERE staging_status = 'READYTOLOAD'
  GROUP BY 1
)
SELECT o.Year, o.WeekNumber, o.VoteCount, coalesce(f.ready_lines, 0) AS ready_lines_in_year
FROM blog_analysis.outlier_weeks o LEFT JOIN feed f ON f.Year = o.Year
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run SQL over the votes table, the audit tables and the outlier view."""
    feed = _feed(spark, tables_dir)
    wh = Warehouse.open(spark, fresh_path(spark, "adhoc"))
    wh.attach_votes(table_path(tables_dir, "vote_history"))
    FeedLoader(wh).stage(feed, [f.file_name for f in landed_files(feed)])
    define_outlier_view(wh)
    return spark.sql(sql)


# ---- archives -------------------------------------------------------------

def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote records inside the compressed export archives, unpacked on the executors."""
    return scan_archives(read_table(spark, tables_dir, "dump_archives"))


def _stage_archives(spark: SparkSession, tables_dir: str, wh: Warehouse) -> DataFrame:
    """Unpack every archive once (stored lines), audit them as one batch, store the audit."""
    keys = ["archive_name", "member_name", "line_no"]
    wh.write_partitioned("archive_lines_load",
                         scan_archives(read_table(spark, tables_dir, "dump_archives")),
                         "archive_name")
    audited = audit_batch(wh.read("archive_lines_load"), [], keys)
    wh.write_partitioned("archive_audit", audit_view(audited, keys), "archive_name")
    return wh.read("archive_audit")


def archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of the export archives loaded as one batch: rank, status and reasons."""
    wh = Warehouse.open(spark, fresh_path(spark, "archive-audit"))
    audit = _stage_archives(spark, tables_dir, wh)
    return audit.select("archive_name", "member_name", "line_no", *COLUMN_NAMES, "rn",
                        "staging_status", "error_description")


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every export archive as one batch over vote_history."""
    wh = new_warehouse(spark, tables_dir, "archive")
    ready = ready_rows(add_typed_values(_stage_archives(spark, tables_dir, wh)))
    wh.append_load(ready)
    return wh.votes()


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes of the export archives that the votes table lacks or holds with other values."""
    wh = Warehouse.open(spark, fresh_path(spark, "reconciliation"))
    keys = ["archive_name", "member_name", "line_no"]
    exported = ready_rows(add_typed_values(_stage_archives(spark, tables_dir, wh)), extra=keys)
    return feed_reports.unlike_stored(exported, _votes(spark, tables_dir), keys)
