"""Changes to the votes table: published whole, merged when read, folded, taken back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, rows_of
from tallyforge.operators.outliers import outlier_weeks
from tallyforge.plans import warehouse
from tallyforge.plans.warehouse import Warehouse
from tallyforge.schema import TYPED_SCHEMA


def votes(spark, ids, post):
    return spark.createDataFrame([(i, post, 2, dt.datetime(2024, 5, 1), None, None) for i in ids], TYPED_SCHEMA)


def posts(rows):
    return sorted((r["Id"], r["PostId"]) for r in rows.collect())


@pytest.mark.parametrize("stop_at", [1, 2, None])
def test_stopped_upsert_leaves_whole_loads(spark, tmp_path, monkeypatch, stop_at):
    """An upsert publishes twice: its rows as a load, then the rewritten key ranges."""
    root, name = str(tmp_path), f"publish_{stop_at}"
    wh = Warehouse.open(spark, root, database=name, range_width=10)
    wh.create_votes(votes(spark, range(1, 20), post=1))
    old = [(i, 1) for i in range(1, 20)]
    new = sorted((dict(old) | dict.fromkeys([5, 15, 25], 9)).items())
    done, write_text = [], warehouse.write_text

    def stop(*args):
        done.append(args)
        if len(done) == stop_at:
            raise KeyboardInterrupt
        write_text(*args)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "write_text", stop)
        if stop_at:
            with pytest.raises(KeyboardInterrupt):
                wh.upsert(votes(spark, [5, 15, 25], post=9))
        else:
            wh.upsert(votes(spark, [5, 15, 25], post=9))
    again = Warehouse.open(spark, root, database=name)
    want = old if stop_at == 1 else new
    assert posts(again.votes()) == want and posts(spark.table(f"{name}.votes")) == want
    again.upsert(votes(spark, [5, 15, 25], post=9))
    assert posts(again.votes()) == new and posts(spark.table(f"{name}.votes")) == new


def test_stopped_creation_can_be_repeated(spark, tmp_path, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "write_text", stop)
        with pytest.raises(KeyboardInterrupt):
            Warehouse.open(spark, str(tmp_path), database="created").create_votes(votes(spark, [1, 2], post=1))
    wh = Warehouse.open(spark, str(tmp_path), database="created")
    assert not wh.has_votes()
    wh.create_votes(votes(spark, [3], post=1))
    assert posts(wh.votes()) == [(3, 1)]


def test_loads_replace_rows_and_fold(spark, tmp_path):
    wh = Warehouse.open(spark, str(tmp_path), database="appended", range_width=10)
    wh.create_votes(votes(spark, [*range(1, 20), 7], post=1))
    files = sorted(tmp_path.glob("votes/**/*.parquet"))
    wh.append_load(votes(spark, [5, 7, 25, 25], post=2))
    wh.append_load(votes(spark, [7, 8], post=3))
    want = sorted([(i, 1) for i in range(1, 20) if i not in (5, 7, 8)]
                  + [(5, 2), (25, 2), (25, 2), (7, 3), (8, 3)])
    assert sorted(tmp_path.glob("votes/**/*.parquet")) == files, "a load rewrites no stored file"
    for folded in (False, True):
        again = Warehouse.open(spark, str(tmp_path), database="appended")
        assert posts(again.votes()) == want and posts(spark.table("appended.votes")) == want
        assert [r["PostId"] for r in again.point_lookup(7).collect()] == [3]
        assert [r["PostId"] for r in again.point_lookup(25).collect()] == [2, 2]
        assert again.loads().count() == (0 if folded else 6)
        again.fold_loads()
    again.upsert(votes(spark, [7], post=5))
    assert [r["PostId"] for r in again.point_lookup(7).collect()] == [5]


def test_reading_never_shuffles_stored_votes(spark, tmp_path):
    """Loads fold on their own, so their Ids can always be broadcast."""
    wh = Warehouse.open(spark, str(tmp_path), database="many_loads", range_width=10, max_waiting_rows=25)
    wh.create_votes(votes(spark, range(60), post=0))
    for number in range(1, 31):
        wh.append_load(votes(spark, [number, number + 1, 60 + number], post=number))
        assert sum(load.rows for load in wh.layout.waiting()) <= 25
    want = {i: 0 for i in range(60)} | {i: min(i, 30) for i in range(1, 32)} | {60 + n: n for n in range(1, 31)}
    assert wh.layout.folded and posts(wh.votes()) == posts(spark.table("many_loads.votes")) == sorted(want.items())
    rows = wh.votes().groupBy("PostId").count()
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert outlier_weeks(wh.votes()).collect() == []


@pytest.mark.parametrize("folds", [(), (1,), (3,), (1, 2, 3)])
def test_retracted_load_was_never_there(spark, tmp_path, folds):
    """Whatever was folded before, each load can be taken back, also after another one."""
    changes = {"a": [1, 2, 2, 30], "b": [2, 3, 31], "c": [1, 31]}

    def loaded(names, name, folds=()):
        wh = Warehouse.open(spark, str(tmp_path / name), database=f"retract_{len(folds)}_{name}", range_width=10)
        wh.create_votes(votes(spark, [1, 2, 3, 3, 3, 14], post=0))
        for number, load in enumerate(names, 1):
            wh.append_load(votes(spark, changes[load], post=ord(load)), source=load)
            if number in folds:
                wh.fold_loads()
        return wh

    wh = loaded("abc", "all", folds)
    for gone, left in (("b", "ac"), ("a", "c"), ("c", "")):
        wh.retract_load(gone)
        want = posts(loaded(left, f"without_{gone}").votes())
        assert posts(wh.votes()) == want == posts(Warehouse.open(spark, wh.root, database=wh.database).votes())
    with pytest.raises(FileNotFoundError):
        wh.retract_load("b")
    wh.append_load(votes(spark, changes["b"], post=7), source="b")
    assert (31, 7) in posts(wh.votes())


def test_versions_and_deletions(spark, tmp_path):
    day = dt.datetime(2024, 6, 1)
    wh = Warehouse.open(spark, str(tmp_path), database="versions", range_width=10)
    wh.create_votes(votes(spark, [1, 2, 2], post=0))
    wh.append_load(votes(spark, [2, 3], post=1), stamp=day, source="a")
    for _ in range(2):
        wh.delete_votes([2, 99])
    assert posts(wh.votes()) == [(1, 0), (3, 1)]
    wh.fold_loads()
    assert posts(wh.votes()) == [(1, 0), (3, 1)]
    wh.append_load(votes(spark, [2, 3], post=2), stamp=day, source="b")
    assert posts(wh.votes()) == [(1, 0), (2, 2), (3, 2)]
    got = rows_of(wh.version_history().select("Id", "PostId", "loaded_from", "valid_from", "replaced_by", "valid_to"))
    assert_same_bag(got, [(1, 0, None, None, None, None), (2, 0, None, None, "a", day), (2, 0, None, None, "a", day),
                          (2, 1, "a", day, "deletion", None), (3, 1, "a", day, "b", day),
                          (2, 2, "b", day, None, None), (3, 2, "b", day, None, None)])


def test_lookup_skips_files_without_the_ids(spark, tmp_path):
    """Ids lie scattered over the files of one key range; only Bloom filters can tell them apart."""
    wh = Warehouse.open(spark, str(tmp_path), database="lookups")
    rows = spark.range(0, 400_000, 2).selectExpr(
        "id AS Id", "1L AS PostId", "2L AS VoteTypeId",
        "timestamp_ntz'2024-01-01' + make_dt_interval(abs(xxhash64(id)) % 500) AS CreationDate",
        "NULL AS UserId", "NULL AS BountyAmount")
    with_small_files = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    for key, value in with_small_files.items():
        spark.conf.set(key, value)
    wh.create_votes(rows)
    for key in with_small_files:
        spark.conf.unset(key)
    files = len(list(tmp_path.glob("votes/**/*.parquet")))
    assert files >= 8
    wh.append_load(votes(spark, [400_001], post=3))
    got = wh.lookup([200_000, 200_001, 200_001, 400_001])
    assert sorted((r.Id, r.PostId, r.found) for r in got.collect()) == [
        (200_000, 1, True), (200_001, None, False), (400_001, 3, True)]
    read = wh.read_ranges([0]).where(F.col("Id").isin([200_000, 200_001]))
    read.collect()
    scanned = [line for line in read._jdf.queryExecution().executedPlan().toString().splitlines() if "Scan" in line]
    assert "PushedFilters: [In(Id" in scanned[0]
    scan = read._jdf.queryExecution().executedPlan()
    while not scan.nodeName().startswith("Scan"):
        scan = scan.children().apply(0)
    assert scan.metrics().apply("numOutputRows").value() <= 2 * 200_000 / files * 1.5
    assert wh.lookup([]).collect() == []
    many = wh.lookup(spark.range(399_000, 401_000).withColumnRenamed("id", "Id"))
    assert many.where("found").count() == 501 and many.count() == 2000


def test_files_written_together_count_in_turn(spark, tmp_path, monkeypatch):
    """Many files take one write, and a stop between two of them leaves the first ones stored."""
    wh = Warehouse.open(spark, str(tmp_path), database="in_turn", range_width=10)
    wh.create_votes(votes(spark, [1, 2, 3], post=0))
    day = dt.datetime(2024, 6, 1)
    rows = [votes(spark, ids, post=n).withColumn("file_name", F.lit(name))
            for n, (name, ids) in enumerate({"a": [1, 2], "b": [2, 4], "d": [1, 4]}.items(), 1)]
    ready, names = rows[0].unionByName(rows[1]).unionByName(rows[2]), ["a", "b", "none", "d"]

    def stop(self, **changes):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            wh.append_loads(ready, [(name, day) for name in names])
    (tmp_path / "_layout" / f"{wh.layout.number}.load=4").unlink()
    (tmp_path / "_layout" / f"{wh.layout.number}.load=3").unlink()
    again = Warehouse.open(spark, str(tmp_path), database="in_turn")
    want = [(1, 1), (2, 2), (3, 0), (4, 2)]
    assert posts(again.votes()) == posts(spark.table("in_turn.votes")) == want
    assert [load.source for load in again.layout.loads] == ["a", "b"]
    again.append_loads(ready, [("none", day), ("d", day)])
    want = [(1, 3), (2, 2), (3, 0), (4, 3)]
    assert posts(again.votes()) == posts(spark.table("in_turn.votes")) == want
    again.fold_loads()
    assert posts(Warehouse.open(spark, str(tmp_path), database="in_turn").votes()) == want
