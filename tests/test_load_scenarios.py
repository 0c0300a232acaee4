"""Loading scenarios on small JSON Lines files built here (all rows are made up)."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyforge.plans.ingest import ingest_jsonl_path
from tallyforge.plans.warehouse import Warehouse
from tallyforge.schema import TYPED_SCHEMA
from tallyforge.session import fresh_path


def _vote(i, day=1, vote_type=2, **extra):
    rec = {"Id": str(i), "PostId": str(100 + i), "VoteTypeId": str(vote_type),
           "CreationDate": "2022-03-%02dT00:00:00.000" % day}
    rec.update(extra)
    return json.dumps(rec)


def _file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


@pytest.fixture()
def setup(spark):
    folder = tempfile.mkdtemp(prefix="scenario-", dir="/tmp")
    wh = Warehouse.open(spark, fresh_path(spark, "scenario"))
    wh.create_votes(spark.createDataFrame([], TYPED_SCHEMA))
    return folder, wh


def test_clean_file_loads_every_row(setup):
    folder, wh = setup
    ingest_jsonl_path(wh, _file(folder, "clean.jsonl", [_vote(i, 1 + i % 28) for i in range(1, 17)]))
    assert wh.votes().count() == 16


def test_exact_copies_load_once(setup):
    folder, wh = setup
    lines = [_vote(i) for i in range(1, 9)] + [_vote(3), _vote(5)]
    ingest_jsonl_path(wh, _file(folder, "dups.jsonl", lines))
    votes = wh.votes()
    assert votes.count() == 8 and votes.select("Id").distinct().count() == 8
    audit = wh.read("staging_votes").groupBy("staging_status").count().collect()
    assert dict((r[0], r[1]) for r in audit) == {"READYTOLOAD": 8, "DUPLICATE": 2}


def test_invalid_keys_and_dates_fail(setup):
    folder, wh = setup
    lines = [_vote(i) for i in range(1, 11)]
    lines += [_vote(0).replace('"Id": "0"', '"Id": "a11"'), _vote(0).replace('"Id": "0"', '"Id": "#12"'),
              _vote(0).replace('"Id": "0"', '"Id": ""'),
              json.dumps({"Id": "14", "CreationDate": "2022-02-30T00:00:00.000"}),
              json.dumps({"Id": "15", "CreationDate": "20222-01-01T00:00:00.000"}),
              json.dumps({"Id": "16", "PostId": "p12", "CreationDate": "2022-03-01T00:00:00.000"})]
    ingest_jsonl_path(wh, _file(folder, "bad.jsonl", lines))
    assert wh.votes().count() == 10
    reasons = {r[0] for r in wh.read("staging_votes").where("staging_status = 'FAILED'")
               .select("error_description").collect()}
    assert reasons == {"Invalid Id", "Invalid CreationDate", "Invalid PostId"}


def test_reload_changes_nothing(setup):
    folder, wh = setup
    path = _file(folder, "votes.jsonl", [_vote(i, 1 + i % 28) for i in range(1, 17)] + [_vote(4)])
    for _ in range(3):
        ingest_jsonl_path(wh, path)
        assert wh.votes().count() == 16


def test_append_overlap_and_replace(setup):
    folder, wh = setup
    ingest_jsonl_path(wh, _file(folder, "a.jsonl", [_vote(i) for i in range(1, 15)]))
    assert wh.votes().count() == 14
    ingest_jsonl_path(wh, _file(folder, "b.jsonl", [_vote(i) for i in range(101, 117)]))
    assert wh.votes().count() == 30
    overlap = [_vote(i, 2) for i in range(101, 109)] + [_vote(i) for i in range(201, 209)]
    ingest_jsonl_path(wh, _file(folder, "c.jsonl", overlap))
    assert wh.votes().count() == 38
    # A later file wins even with an older date, and replaces the whole row.
    ingest_jsonl_path(wh, _file(folder, "d.jsonl", ['{"Id":"1","VoteTypeId":"100",'
                                                    '"CreationDate":"2020-01-01T00:00:00.000"}']))
    row = wh.votes().where(F.col("Id") == 1).collect()
    assert len(row) == 1 and row[0]["VoteTypeId"] == 100 and row[0]["PostId"] is None
    assert wh.votes().count() == 38


def test_missing_file_raises(setup):
    folder, wh = setup
    with pytest.raises(FileNotFoundError):
        ingest_jsonl_path(wh, os.path.join(folder, "nope.jsonl"))
