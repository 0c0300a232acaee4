"""SQL verdict function, typed projection and loading JSON Lines files by path."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from helpers import assert_same_bag, rows_of
from tallyforge.functions.sql_functions import register_sql_functions
from tallyforge.operators.audit import project_typed, row_verdict
from tallyforge.operators.ranking import row_number_in_groups
from tallyforge.plans.ingest import ingest_jsonl_path
from tallyforge.plans.warehouse import Warehouse
from tallyforge.session import fresh_path
from tallyforge.sources.jsonl import scan_feed
from tallyforge.sources.tables import read_table


def test_sql_verdict_function_matches_dataframe_rule(spark, sf_odd):
    register_sql_functions(spark)
    parsed = scan_feed(read_table(spark, sf_odd, "vote_feed_lines"))
    ranked = row_number_in_groups(parsed, ["file_name", "Id"],
                                  [F.col("CreationDate").desc_nulls_last(), F.col("line_no")])
    via_df = row_verdict(ranked).select("file_name", "line_no", "status", "error_description")
    via_sql = ranked.selectExpr("file_name", "line_no",
                                "vote_row_verdict(Id, CreationDate, rn) AS v").select(
        "file_name", "line_no", "v.*")
    assert_same_bag(rows_of(via_sql), rows_of(via_df))


def test_project_typed(spark):
    df = spark.createDataFrame([("5", "2022-01-02 00:00:00")], "a string, b string")
    out = project_typed(df, {"Id": "a", "CreationDate": "b"})
    assert out.schema.simpleString() == "struct<Id:bigint,CreationDate:timestamp_ntz>"


# Made-up vote lines for the test: duplicates, a re-sent key written as 007,
# a date that outranks real ones, a cut-off line, a blank line, a bad type.
FILE_A = [
    '{"Id":"1","PostId":"10","VoteTypeId":"2","CreationDate":"2022-01-03T00:00:00.000"}',
    '{"Id":"2","PostId":"11","VoteTypeId":"3","CreationDate":"2022-01-04T00:00:00.000"}',
    '{"Id":"2","PostId":"11","VoteTypeId":"3","CreationDate":"2022-01-04T00:00:00.000"}',
    '{"Id":"3","PostId":"12","VoteTypeId":"2","CreationDate":"unknown"}',
    '{"Id":"3","PostId":"12","VoteTypeId":"2","CreationDate":"2022-01-05T00:00:00.000"}',
    "",
    '{"Id":"4","PostId":"13","VoteTypeI',
    '{"Id":"5","PostId":"x","VoteTypeId":"2","CreationDate":"2022-01-06T00:00:00.000"}',
]
FILE_B = [
    '{"Id":"007","PostId":"20","VoteTypeId":"5","CreationDate":"2022-02-01T00:00:00.000","UserId":"9"}',
    '{"Id":"7","PostId":"21","VoteTypeId":"5","CreationDate":"2022-02-02T00:00:00.000"}',
    '{"Id":"1","PostId":"10","VoteTypeId":"100","CreationDate":"2021-12-31T00:00:00.000"}\r',
    '{"Id":"6","PostId":"22","VoteTypeId":"8","CreationDate":"2022-02-03","BountyAmount":"50.25"}',
]


def test_ingest_jsonl_path(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-", dir="/tmp")
    feed = []
    for i, (name, lines) in enumerate([("a.jsonl", FILE_A), ("b.jsonl", FILE_B)]):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_600_000_000 + i * 100, 1_600_000_000 + i * 100))
        for n, line in enumerate(lines + [""], start=1):
            feed.append({"file_name": name, "line_no": n, "line": line, "landed_at": i})
    wh = Warehouse.open(spark, fresh_path(spark, "path-load"))
    wh.create_votes(spark.createDataFrame([], "Id bigint, PostId bigint, VoteTypeId bigint, "
                                              "CreationDate timestamp_ntz, UserId bigint, "
                                              "BountyAmount decimal(18,3)"))
    loaded = ingest_jsonl_path(wh, folder)
    assert [f.file_name.rsplit("/", 1)[-1] for f in loaded] == ["a.jsonl", "b.jsonl"]
    want = bf.ingest([], feed)
    assert_same_bag(rows_of(wh.votes()), [tuple(bf_norm(v) for v in r) for r in want])
    with pytest.raises(FileNotFoundError):
        ingest_jsonl_path(wh, os.path.join(folder, "missing.jsonl"))


def bf_norm(v):
    from helpers import norm
    return norm(v)
