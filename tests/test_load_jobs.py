"""Column maps, held-back files, archives on disk and counts by load."""

import datetime as dt
import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, rows_of
from tallyforge.operators.audit import mapped_rows
from tallyforge.plans import ingest, jobs
from tallyforge.plans.ingest import FeedLoader, ingest_jsonl_path
from tallyforge.plans.warehouse import Warehouse
from tallyforge.schema import TYPED_SCHEMA
from tallyforge.session import fresh_path
from tallyforge.sources.archives import unpack_archives
from tallyforge.sources.tables import read_table


@pytest.fixture()
def empty_warehouse(spark, tmp_path):
    wh = Warehouse.open(spark, str(tmp_path / "warehouse"), database="load_jobs")
    wh.create_votes(spark.createDataFrame([], TYPED_SCHEMA))
    return wh


def feed(spark, files):
    """Landed files of made-up votes, given as pairs of an Id text and a post."""
    rows = [(name, number, f"2024-01-0{day}", f'{{"Id":"{i}","PostId":"{post}","CreationDate":"2024-01-01"}}')
            for day, (name, lines) in enumerate(files.items(), 1) for number, (i, post) in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at string, line string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_unknown_column_stops_before_anything_loads(spark, empty_warehouse):
    for column_map in ({"Id": "Id", "Voter": "UserId"}, {"Id": "Id", "PostId": "NoSuchValue"}):
        with pytest.raises(Exception, match="Voter|NoSuchValue"):
            FeedLoader(empty_warehouse, column_map=column_map)
    assert empty_warehouse.layout.loads == ()


def test_map_may_move_ids(spark, empty_warehouse):
    """Rows go by their own Id; the new ones replace nothing under the Id that they get."""
    one, two = feed(spark, {"a": [(1, 10), (2, 20), (3, 30)]}), feed(spark, {"b": [(1, 11), (2, 21)]})
    FeedLoader(empty_warehouse).load(one)
    FeedLoader(empty_warehouse, column_map={"Id": "Id + 1", "PostId": "PostId * 2"}).load(two)
    for _ in range(2):
        assert sorted(rows_of(empty_warehouse.votes().select("Id", "PostId"))) == [(2, 22), (3, 30), (3, 42)]
        empty_warehouse.fold_loads()
    FeedLoader(empty_warehouse, column_map={"PostId": "PostId"}).load(feed(spark, {"c": [(3, 5)]}))
    for _ in range(2):
        assert_same_bag(rows_of(empty_warehouse.votes().select("Id", "PostId")), [(2, 22), (None, 5)])
        empty_warehouse.fold_loads()


def test_mapped_rows_keep_types(spark):
    ready = spark.createDataFrame([(1, 2, 3, None, 4, None)], TYPED_SCHEMA)
    assert mapped_rows(ready, {"Id": "Id"}).drop("change").schema == TYPED_SCHEMA


def test_added_columns(spark, empty_warehouse):
    """Made-up votes with new keys: rows so far stay, nulls are fine, wrong values fail their line."""
    wh, loader = empty_warehouse, FeedLoader(empty_warehouse)
    loader.load(feed(spark, {"a": [(1, 10), (2, 20), (3, 30)]}))
    wh.add_columns({"Source": "string", "Weight": "double"})
    further = {1: '"Source":"","Weight":"0.5"', 2: '"source":"api","Weight":"heavy"', 3: '"Source":" x ","Weight":2',
               4: '"Source":null'}
    lines = [("b", i, f'{{"Id":{i},"CreationDate":"2024-01-02",{keys}}}') for i, keys in further.items()]
    landed = spark.createDataFrame(lines, "file_name string, line_no bigint, line string").withColumn(
        "landed_at", F.lit("2024-01-03").cast("timestamp_ntz"))
    loader.load(landed)
    want = [(1, None, "", 0.5), (2, 20, None, None), (3, None, " x ", 2.0), (4, None, None, None)]
    for _ in range(2):
        assert sorted(rows_of(wh.votes().select("Id", "PostId", "Source", "Weight"))) == want
        assert sorted(rows_of(spark.table("load_jobs.votes").select("Id", "PostId", "Source", "Weight"))) == want
        wh.fold_loads()
    audit = wh.read("staging_votes").where("file_name = 'b' AND Id = 2").select("Weight", "error_description")
    assert rows_of(audit) == [("heavy", "Invalid Weight")]
    again = Warehouse.open(spark, wh.root, database="load_jobs")
    again.add_columns({"Source": "string"})
    assert again.layout == wh.layout
    for name, kind in {"Source": "double", "userid": "string", "load_seq": "bigint", "a b": "string"}.items():
        with pytest.raises(ValueError, match=name):
            again.add_columns({name: kind})
    again.retract_load("b")
    assert sorted(rows_of(again.votes().select("Id", "PostId", "Source"))) == [(1, 10, None), (2, 20, None), (3, 30, None)]


@pytest.mark.parametrize("share, held", [(0.1, ["b"]), (0.09, ["a", "b"]), (0.2, [])])
def test_file_at_the_limit_loads(spark, empty_warehouse, share, held):
    lines = [(i, 1) for i in range(10, 19)]
    files = {"a": [*lines, ("x", 1)], "b": [("x", 1), *lines[:7], (11, 1), ("y", 1)], "c": [(50, 1), (50, 1)]}
    FeedLoader(empty_warehouse, max_failed_share=share).load(feed(spark, files))
    recorded = rows_of(empty_warehouse.read("held_files").select("file_name", "failed", "total")) if held else []
    assert sorted(recorded) == [(name, {"a": 1, "b": 2}[name], 10) for name in held]
    want = {i for name, votes in files.items() if name not in held for i, _ in votes if i not in ("x", "y")}
    assert {r[0] for r in rows_of(empty_warehouse.votes())} == want
    assert empty_warehouse.read("staging_votes").select("file_name").distinct().count() == 3


def test_new_loads_are_summarised_alone(spark, empty_warehouse):
    FeedLoader(empty_warehouse).load(feed(spark, {"a": [(1, 1), (2, 1)]}))
    empty_warehouse.summarise_loads()
    before = empty_warehouse.read("id_sketches").inputFiles()
    FeedLoader(empty_warehouse).load(feed(spark, {"b": [(2, 1), ("03", 1)]}))
    for _ in range(2):
        empty_warehouse.summarise_loads()
    sketches = empty_warehouse.read("id_sketches")
    assert set(before) < set(sketches.inputFiles())
    assert sorted(rows_of(sketches.select("load_seq", F.hll_sketch_estimate("ids")))) == [(1, 2), (2, 2)]


def archive(members):
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w:gz") as tar:
        for name, content in members.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            tar.addfile(entry, io.BytesIO(content))
    return packed.getvalue()


def test_archives_in_a_folder_become_json_lines_files(spark, tmp_path, empty_warehouse):
    """Made-up exports: blank lines, carriage returns, no last newline, an empty and another member."""
    (tmp_path / "in/2024").mkdir(parents=True)
    vote = '{{"Id":"{}","CreationDate":"2024-01-01"}}'
    (tmp_path / "in/2024/a.tar.gz").write_bytes(archive({
        "dump/v-1.jsonl": f"{vote.format(1)}\n\n{vote.format(2)}\r\n".encode(), "dump/README.txt": b"x\n",
        "dump/v-2.jsonl": f'{vote.format(3)}\n{{"Id":"é "'.encode()}))
    (tmp_path / "in/b.tar.gz").write_bytes(archive({"v.jsonl": vote.format(4).encode(), "none.jsonl": b""}))
    lines = unpack_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, lines.collect())) == [
        ("2024/a.tar.gz", "dump/v-1.jsonl", 1, vote.format(1)), ("2024/a.tar.gz", "dump/v-1.jsonl", 2, ""),
        ("2024/a.tar.gz", "dump/v-1.jsonl", 3, vote.format(2) + "\r"),
        ("2024/a.tar.gz", "dump/v-2.jsonl", 1, vote.format(3)), ("2024/a.tar.gz", "dump/v-2.jsonl", 2, '{"Id":"é "'),
        ("b.tar.gz", "v.jsonl", 1, vote.format(4))]
    ingest_jsonl_path(empty_warehouse, str(tmp_path / "out"))
    assert sorted(r[0] for r in rows_of(empty_warehouse.votes())) == [1, 2, 3, 4]
    one = unpack_archives(spark, str(tmp_path / "in"), str(tmp_path / "one"), "*/a.tar.gz")
    assert one.count() == 5


def test_archive_that_is_cut_off_is_an_error(spark, tmp_path):
    whole = archive({"v.jsonl": b'{"Id":"1"}\n' * 5000})
    for number, broken in enumerate((whole[:-4], whole[:len(whole) // 2], gzip.compress(b"no tar" * 500))):
        (tmp_path / f"in{number}").mkdir()
        (tmp_path / f"in{number}/a.tar.gz").write_bytes(broken)
        with pytest.raises(Exception):
            unpack_archives(spark, str(tmp_path / f"in{number}"), str(tmp_path / f"out{number}"))


def test_repair_keeps_one_row_per_id(spark, sf_odd):
    repaired = jobs.history_dedup_repair(spark, sf_odd)
    assert repaired.count() == repaired.select("Id").distinct().count()
    assert fresh_path(spark, "a") != fresh_path(spark, "a")


def test_many_files_take_few_jobs(spark, empty_warehouse):
    """The number of Spark jobs doesn't grow with the number of landed files."""
    def jobs_for(first, count):
        group = f"load-{first}"
        spark.sparkContext.setJobGroup(group, "load")
        FeedLoader(empty_warehouse).load(feed(spark, {f"{i:03d}": [(1, i), (i, i)] for i in range(first, first + count)}))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few, many = jobs_for(2, 2), jobs_for(4, 6)
    assert many <= few + 5
    assert sorted(rows_of(empty_warehouse.votes().select("Id", "PostId"))) == [(1, 9), *((i, i) for i in range(2, 10))]


def test_broken_file_leaves_the_files_before_it(spark, empty_warehouse):
    """An expression that fails on one row of file c: a and b are stored, and the log names c."""
    loader = FeedLoader(empty_warehouse, column_map={"Id": "Id", "PostId": "assert_true(PostId < 9) IS NULL"})
    with pytest.raises(Exception, match="PostId"):
        loader.load(feed(spark, {"a": [(1, 1)], "b": [(2, 1)], "c": [(3, 9)], "d": [(4, 1)]}))
    assert sorted(r[0] for r in rows_of(empty_warehouse.votes())) == [1, 2]
    log = rows_of(empty_warehouse.read("load_log").select("file_name", "status"))
    assert sorted(log) == [("a", "SUCCEEDED"), ("b", "SUCCEEDED"), ("c", "FAILED")]


def test_load_knows_the_length_of_its_longest_file(spark, empty_warehouse, monkeypatch):
    """The lines are counted with the list of files, so no further pass counts them."""
    bounds = []
    audited = ingest.audit_batch
    monkeypatch.setattr(ingest, "audit_batch",
                        lambda *args, **more: bounds.append(more["total_rows"]) or audited(*args, **more))
    # Made-up landed files with three votes in all.
    lines = spark.createDataFrame(
        [(f, n, dt.datetime(2026, 1, 1), f'{{"Id":"{i}","CreationDate":"2026-01-01"}}')
         for f, n, i in [("b", 1, -1), ("a", 1, 2), ("a", 2, 3)]],
        "file_name string, line_no bigint, landed_at timestamp_ntz, line string")
    assert [(f.file_name, f.lines) for f in FeedLoader(empty_warehouse).load(lines)] == [("a", 2), ("b", 1)]
    assert bounds == [2] and sorted(r["Id"] for r in empty_warehouse.votes().collect()) == [-1, 2, 3]
