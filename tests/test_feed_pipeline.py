"""Feed parsing, checks, audit and loads against the plain-Python statement of the rules."""

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from helpers import assert_same_bag, norm, rows_of
from tallyforge.operators.audit import audit_batch
from tallyforge.operators.ranking import row_number_in_groups
from tallyforge.plans import jobs
from tallyforge.sources.jsonl import scan_feed
from tallyforge.sources.tables import read_table

FOLDERS = ["sf_small", "sf_odd"]


def _n(t):
    return tuple(norm(x) for x in t)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_jsonl_scan(spark, folder):
    feed = bf.table(folder, "vote_feed_lines")
    want = [_n((r["file_name"], r["line_no"], *[r[c] for c in bf.SIX], r["is_malformed"]))
            for r in bf.scan(feed)]
    assert_same_bag(rows_of(jobs.jsonl_scan(spark, folder)), want)


def test_typed_feed_values(spark, folder):
    feed = bf.table(folder, "vote_feed_lines")
    want = []
    for r in bf.scan(feed):
        vals, ok = bf.typed(r)
        want.append(_n((r["file_name"], r["line_no"], *[vals[c] for c in bf.SIX],
                        ok["Id"], ok["CreationDate"], ok["PostId"], ok["VoteTypeId"],
                        ok["UserId"], ok["BountyAmount"])))
    assert_same_bag(rows_of(jobs.typed_feed_values(spark, folder)), want)


def test_staging_audit(spark, folder):
    feed = bf.table(folder, "vote_feed_lines")
    want = [_n((r["file_name"], r["line_no"], *[r[c] for c in bf.SIX], r["rn"],
                r["staging_status"], r["error_description"]))
            for r in bf.audit(bf.scan(feed))]
    assert_same_bag(rows_of(jobs.staging_audit(spark, folder)), want)


def test_ingest_all_feed_files(spark, folder):
    want = [_n(r) for r in bf.ingest(bf.table(folder, "vote_history"),
                                     bf.table(folder, "vote_feed_lines"))]
    assert_same_bag(rows_of(jobs.ingest_all_feed_files(spark, folder)), want)


def test_strict_ingest(spark, folder):
    want = [_n(r) for r in bf.ingest(bf.table(folder, "vote_history"),
                                     bf.table(folder, "vote_feed_lines"), strict=True)]
    assert_same_bag(rows_of(jobs.strict_ingest_all_feed_files(spark, folder)), want)


def test_ingest_first_file(spark, folder):
    feed = bf.table(folder, "vote_feed_lines")
    first = bf.landed_order(feed)[:1]
    want = [_n(r) for r in bf.ingest(bf.table(folder, "vote_history"), feed, files=first)]
    assert_same_bag(rows_of(jobs.ingest_feed_file(spark, folder)), want)


def test_repeat_and_in_place_loads_equal_single_load(spark, sf_small):
    once = rows_of(jobs.ingest_all_feed_files(spark, sf_small))
    assert_same_bag(rows_of(jobs.reload_is_idempotent(spark, sf_small)), once)
    assert_same_bag(rows_of(jobs.upsert_in_place(spark, sf_small)), once)
    stamped = jobs.load_stamped(spark, sf_small)
    assert_same_bag([r[:6] for r in rows_of(stamped)], once)


def test_net_effect_reports_agree_with_stored_load(spark, sf_small):
    stored = rows_of(jobs.ingest_all_feed_files(spark, sf_small))
    counts = {r[0]: r[1] for r in rows_of(jobs.layer_counts(spark, sf_small))}
    assert counts["typed"] == len(stored)
    assert counts["raw"] == counts["audit"]


def test_hot_group_path_equals_plain_window(spark, sf_small):
    parsed = scan_feed(read_table(spark, sf_small, "vote_feed_lines")).cache()
    order = [F.col("CreationDate").desc_nulls_last(), F.col("line_no").asc()]
    plain = row_number_in_groups(parsed, ["file_name", "Id"], order, hot_group_rows=10 ** 9)
    split = row_number_in_groups(parsed, ["file_name", "Id"], order, hot_group_rows=1)
    assert_same_bag(rows_of(split), rows_of(plain))


def test_audit_drops_nothing(spark, sf_odd):
    parsed = scan_feed(read_table(spark, sf_odd, "vote_feed_lines"))
    audited = audit_batch(parsed, ["file_name"], ["line_no"], hot_group_rows=2)
    assert audited.count() == parsed.count()
    statuses = {r[0] for r in audited.select("staging_status").distinct().collect()}
    assert statuses <= {"FAILED", "DUPLICATE", "READYTOLOAD"}


def test_load_stamp_is_landing_time_of_last_writer(spark, sf_small):
    history = bf.table(sf_small, "vote_history")
    feed = bf.table(sf_small, "vote_feed_lines")
    landed = {r["file_name"]: r["landed_at"] for r in feed}
    audited = bf.audit(bf.scan(feed))
    current = [tuple(r[c] for c in bf.SIX) + (None,) for r in history]
    for f in bf.landed_order(feed):
        ready = [tuple(r["_vals"][c] for c in bf.SIX) + (landed[f],) for r in audited
                 if r["file_name"] == f and r["staging_status"] == "READYTOLOAD"]
        ids = {r[0] for r in ready}
        current = [r for r in current if r[0] not in ids] + ready
    assert_same_bag(rows_of(jobs.load_stamped(spark, sf_small)), [_n(r) for r in current])


def test_id_range_is_exact_for_large_and_negative_ids(spark):
    from tallyforge.plans.warehouse import Warehouse
    wh = Warehouse(spark, "/unused", range_width=1_000_000)
    ids = [9_223_372_036_854_775_807, 9_007_199_254_740_993_000, -1, -1_000_000, -1_000_001, 0,
           999_999, 1_000_000]
    df = spark.createDataFrame([(i,) for i in ids], "Id bigint")
    got = [r[0] for r in df.select(wh.id_range()).collect()]
    assert got == [i // 1_000_000 for i in ids]
