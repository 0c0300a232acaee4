"""Ranking stays exact when one key or the null key holds a third of a batch."""

import random

from pyspark.sql import functions as F

import brute_force as bf
from helpers import assert_same_bag, rows_of
from tallyforge.operators.audit import audit_batch
from tallyforge.operators.ranking import slice_groups
from tallyforge.sources.jsonl import scan_feed


def _skewed_feed(n: int = 3000, seed: int = 5) -> list[dict]:
    # Made-up lines: a third re-send vote 42 with varied dates, a third are
    # malformed or lack an Id (the null key), the rest are ordinary votes.
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        kind = i % 3
        day = 1 + rnd.randrange(28)
        if kind == 0:
            line = ('{"Id":"42","PostId":"%d","VoteTypeId":"2","CreationDate":"2022-03-%02dT00:00:00.000"}'
                    % (rnd.randrange(5), day))
        elif kind == 1:
            line = rnd.choice(['{"PostId":"1","VoteTypeId":"2","CreationDate":"2022-03-%02dT00:00:00.000"}' % day,
                               '{"Id":"7","PostId":"1","VoteTyp', "null", "[1]"])
        else:
            line = ('{"Id":"%d","PostId":"3","VoteTypeId":"3","CreationDate":"2022-04-%02dT00:00:00.000"}'
                    % (1000 + rnd.randrange(n // 2), day))
        rows.append({"file_name": "f%d" % (i % 2), "line_no": i, "line": line, "landed_at": 0})
    return rows


def test_hot_groups_split_over_tasks_and_rank_exactly(spark):
    feed = _skewed_feed()
    lines = spark.createDataFrame([(r["file_name"], r["line_no"], r["line"]) for r in feed],
                                  "file_name string, line_no bigint, line string")
    parsed = scan_feed(lines).cache()
    spark.conf.set("tallyforge.rank.rowsPerTask", "100")
    try:
        audited = audit_batch(parsed, ["file_name"], ["line_no"], hot_group_rows=50)
        got = rows_of(audited.select("file_name", "line_no", "rn", "staging_status",
                                     "error_description"))
        sliced = slice_groups(parsed.where(F.col("Id") == "42"), ["file_name", "Id"],
                              [F.col("CreationDate").desc_nulls_last(), F.col("line_no")], 10)
        slices = sliced.groupBy("file_name").agg(F.count_distinct("_slice").alias("n")).collect()
    finally:
        spark.conf.unset("tallyforge.rank.rowsPerTask")
    want = [(r["file_name"], r["line_no"], r["rn"], r["staging_status"], r["error_description"])
            for r in bf.audit(bf.scan(feed))]
    assert_same_bag(got, want)
    assert all(r["n"] > 1 for r in slices)
