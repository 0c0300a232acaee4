"""Warehouse behaviour: key-range rewrites, lookups, views across sessions, load log."""

import glob

from pyspark.sql import functions as F

from helpers import assert_same_bag, rows_of
from tallyforge.plans import jobs
from tallyforge.plans.ingest import FeedLoader, pending_files, seed_load_log
from tallyforge.plans.warehouse import Warehouse
from tallyforge.session import fresh_path
from tallyforge.sources.tables import read_table


def _range_files(wh):
    """Files of each current key range."""
    root = wh.votes_path.removeprefix("file:")
    return {r: sorted(glob.glob(f"{root}/part={part}/id_range={r}/*.parquet")) for r, part in wh.layout.parts.items()}


def test_upsert_rewrites_only_touched_ranges(spark, sf_small):
    wh = Warehouse.open(spark, fresh_path(spark, "ranges"), range_width=500)
    history = read_table(spark, sf_small, "vote_history")
    wh.create_votes(history)
    before = _range_files(wh)
    assert len(before) > 3
    # A made-up batch: two changed votes in two ranges.
    ready = history.orderBy("Id").limit(1).union(history.orderBy(F.desc("Id")).limit(1)) \
        .withColumn("VoteTypeId", F.lit(100).cast("bigint"))
    touched = {r[0] // 500 for r in ready.select("Id").collect()}
    wh.upsert(ready)
    after = _range_files(wh)
    assert set(after) == set(before)
    for d in before:
        if d in touched:
            assert after[d] != before[d]
        else:
            assert after[d] == before[d]
    ids = [r[0] for r in ready.select("Id").collect()]
    assert wh.votes().where(F.col("Id").isin(ids)).where("VoteTypeId = 100").count() == len(ids)
    assert wh.votes().count() == history.count() - history.where(F.col("Id").isin(ids)).count() + 2


def test_point_lookup_reads_one_range(spark, sf_small):
    wh = Warehouse.open(spark, fresh_path(spark, "lookup"), range_width=500)
    wh.create_votes(read_table(spark, sf_small, "vote_history"))
    key = read_table(spark, sf_small, "vote_history").agg(F.max("Id")).first()[0]
    df = wh.point_lookup(key)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "id_range" in plan
    assert_same_bag(rows_of(df), rows_of(read_table(spark, sf_small, "vote_history")
                                         .where(F.col("Id") == key)))


def test_view_survives_a_new_session_and_reopen(spark, sf_small):
    wh = jobs.new_warehouse(spark, sf_small, "view-test")
    jobs.define_outlier_view(wh)
    expected = rows_of(jobs.outlier_weeks(spark, sf_small))
    other = spark.newSession()
    assert rows_of(other.table("blog_analysis.outlier_weeks")) == expected
    other.sql("DROP VIEW blog_analysis.outlier_weeks")
    Warehouse.open(other, wh.root)
    assert rows_of(other.table("blog_analysis.outlier_weeks")) == expected


def test_resume_twice_changes_nothing(spark, sf_small):
    feed = read_table(spark, sf_small, "vote_feed_lines")
    wh = jobs.new_warehouse(spark, sf_small, "resume-twice")
    seed_load_log(wh, read_table(spark, sf_small, "load_runs"))
    loader = FeedLoader(wh)
    first = pending_files(loader, feed)
    loader.load(feed, first)
    once = rows_of(wh.votes())
    log_rows = wh.read("load_log").count()
    assert pending_files(FeedLoader(wh), feed) == []
    FeedLoader(wh).load(feed, pending_files(FeedLoader(wh), feed))
    assert_same_bag(rows_of(wh.votes()), once)
    assert wh.read("load_log").count() == log_rows == 5 + len(first)


def test_missing_file_is_an_error(spark, sf_small):
    import pytest
    with pytest.raises(FileNotFoundError):
        jobs.ingest_feed_file(spark, sf_small, file_name="landing/none.jsonl")


def test_clustered_write_keeps_every_row(spark, sf_odd):
    out = jobs.clustered_write(spark, sf_odd, range_width=1000)
    history = read_table(spark, sf_odd, "vote_history")
    assert_same_bag([r[:6] for r in rows_of(out)], rows_of(history))
    assert out.where(F.col("id_range") != F.floor(F.col("Id") / 1000)).count() == 0


def test_reopen_keeps_range_width(spark, sf_small):
    import pytest
    root = fresh_path(spark, "width")
    wh = Warehouse.open(spark, root, range_width=700)
    wh.create_votes(read_table(spark, sf_small, "vote_history"))
    assert Warehouse.open(spark, root).range_width == 700
    with pytest.raises(ValueError):
        Warehouse.open(spark, root, range_width=1000)


def test_clustered_layout_sorts_each_range_by_date_then_id(spark, sf_odd):
    import pyarrow.parquet as pq
    wh = Warehouse.open(spark, fresh_path(spark, "sorted"), range_width=20_000)
    wh.create_votes(read_table(spark, sf_odd, "vote_history"), ordered=True)
    checked = 0
    for files in _range_files(wh).values():
        keys = []
        for f in files:
            t = pq.read_table(f, columns=["CreationDate", "Id"])
            keys += list(zip(t.column("CreationDate").to_pylist(), t.column("Id").to_pylist()))
        assert keys == sorted(keys)
        checked += 1
    assert checked > 1


def test_files_change_weekly_counts(spark):
    """A row counts for its week until a later load replaces or deletes the rows of its Id."""
    from tallyforge.operators.outliers import weekly_changes
    # Made-up votes in the weeks 10 (March 2), 11 (March 9) and 12 (March 16) of 2026.
    versions = spark.sql("""
        SELECT Id, CAST(day AS TIMESTAMP_NTZ) AS CreationDate, change, CAST(load_seq AS BIGINT) AS load_seq FROM VALUES
          (1L, '2026-03-02', 'insert', 0), (1L, '2026-03-02', 'insert', 0), (2L, '2026-03-02', 'insert', 0),
          (2L, '2026-03-09', 'replace', 4), (3L, '2026-03-02', 'insert', 0), (3L, NULL, 'delete', 5)
          AS t(Id, day, change, load_seq)""")
    ready = spark.sql("""
        SELECT Id, CAST(day AS TIMESTAMP_NTZ) AS CreationDate, CAST(place AS BIGINT) AS place FROM VALUES
          (1L, '2026-03-09', 1), (1L, '2026-03-16', 2), (2L, '2026-03-16', 2), (3L, '2026-03-16', 1)
          AS t(Id, day, place)""")
    changes = {tuple(r) for r in weekly_changes(versions, ready).where("VoteCount <> 0").collect()}
    assert changes == {(1, 2026, 10, -2), (1, 2026, 11, 1), (1, 2026, 12, 1), (2, 2026, 11, -2), (2, 2026, 12, 2)}
