"""What counts as one JSON object, the text of its values, and times far from UTC."""

import datetime as dt
import os
import time

import pytest

from tallyforge.functions.values import naive_timestamp
from tallyforge.operators.audit import row_verdict
from tallyforge.operators.feed_reports import undeclared_keys
from tallyforge.plans.jobs import ingest_feed_file
from tallyforge.sources.jsonl import parse_records, read_jsonl_files

LINES = {  # made-up lines: the BountyAmount text, or None where the line is malformed
    '{"BountyAmount":"1"}] x': None, '{"BountyAmount":"1"}]': None, '{"BountyAmount":"1"},{}': None,
    '{"BountyAmount":01}': None, '{"BountyAmount":1.}': None, '{"BountyAmount":-}': None,
    '{"BountyAmount":"5",7:"x"}': None, '{1:2}': None, '{"Id":3, 4 :"x"}': None, '{"BountyAmount":{"a":1,2:3}}': None,
    '{"BountyAmount" : 5,"Note":"1:2, 3"}': "5", '{"BountyAmount":1e3}': "1e3", '{"BountyAmount": 10.50 }': "10.50", '{"BountyAmount":-0.10E+2}': "-0.10E+2",
    '{"Note":"a \\" : 5, 01","BountyAmount":"7.0"}': "7.0", '{"BountyAmount":{"a":[1.50,"2, 3",true]}}':
    '{"a":[1.50,"2, 3",true]}', '{"BountyAmount":true,"Id":50.2550}': "true", '{"BountyAmount":""}\r': "",
    '{"Note":"' + 'x\\" 1' * 20_000 + '","BountyAmount":5.0}': "5.0"}


def test_one_object_and_its_text(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "n long, line string")
    got = {r["n"]: None if r["is_malformed"] else r["BountyAmount"] for r in parse_records(lines).collect()}
    assert got == dict(enumerate(LINES.values()))


def test_undeclared_key_counts_once_a_line(spark):
    lines = spark.createDataFrame([("f", 1, '{"Note":"a","Note":"abc","Id":"1"}'), ("f", 2, '{"Note":1.50}'),
                                   ("f", 3, '{"Note":"x"}] y')], "file_name string, line_no long, line string")
    assert [tuple(r) for r in undeclared_keys(lines).collect()] == [("f", "Note", 2, 4)]


def test_date_with_newline_fails_the_verdict(spark):
    day = "2024-01-02T00:00:00.000"
    rows = spark.createDataFrame([("1", day, 1), ("1", day + "\n", 1)], "Id string, CreationDate string, rn long")
    assert [r["status"] for r in row_verdict(rows).orderBy("CreationDate").collect()] == ["READYTOLOAD", "FAILED"]


def test_empty_file_name_is_not_landed(spark, sf_small):
    with pytest.raises(FileNotFoundError):
        ingest_feed_file(spark, sf_small, file_name="")


def test_stamp_keeps_its_reading_in_any_zone(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        stamp = dt.datetime(2026, 1, 5, 3, 0, 0, 250)
        assert spark.range(1).select(naive_timestamp(stamp).cast("string")).first()[0] == "2026-01-05 03:00:00.00025"
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_line_numbers_of_files_read_in_blocks(spark, tmp_path):
    lines = {"a": [f'{{"Id":"{i}"}}' + " " * (i % 40) for i in range(500)], "b": ["", "x\r", "", "y"], "c": []}
    for name, content in lines.items():
        (tmp_path / f"{name}.jsonl").write_bytes("".join(f"{line}\n" for line in content).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        got = read_jsonl_files(spark, str(tmp_path)).collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r["file_name"][-7], r["line_no"], r["line"]) for r in got) == [
        (name, k, line) for name, content in lines.items() for k, line in enumerate(content, start=1)]
