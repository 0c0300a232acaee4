"""Feed reports, archives, loads with a log, sketches and models."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from helpers import assert_same_bag, norm, rows_of
from tallyforge.operators.feed_reports import unlike_stored
from tallyforge.operators.outliers import outlier_week_drivers
from tallyforge.plans import jobs
from tallyforge.schema import TYPED_SCHEMA


def _n(t):
    return tuple(norm(x) for x in t)


@pytest.fixture(scope="module")
def small(sf_small):
    return sf_small


@pytest.fixture(scope="module")
def feed(small):
    return bf.table(small, "vote_feed_lines")


@pytest.fixture(scope="module")
def history(small):
    return bf.table(small, "vote_history")


def test_row_verdict(spark, small, feed):
    import re
    want = []
    for r in bf.audit(bf.scan(feed)):
        errs = []
        i = r["Id"]
        if i is not None:
            ok = re.fullmatch(r"\s*[+-]?[0-9]+\s*", i, re.ASCII) and -2**63 <= int(i) < 2**63
            if not ok:
                errs.append("Invalid Id")
        d = r["CreationDate"]
        if d is not None and d != "":
            m = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}", d)
            if not (m and bf.p_ts(d)):
                errs.append("Invalid CreationDate")
        if r["rn"] > 1:
            errs.append("Duplicate record")
        want.append((r["file_name"], r["line_no"], r["rn"], "FAILED" if errs else "READYTOLOAD",
                     "; ".join(errs) if errs else None))
    assert_same_bag(rows_of(jobs.row_verdict(spark, small)), want)


def test_archive_scan(spark, small):
    want = [_n((r["archive_name"], r["member_name"], r["line_no"], *[r[c] for c in bf.SIX],
                r["is_malformed"])) for r in bf.archive_records(small)]
    assert_same_bag(rows_of(jobs.archive_scan(spark, small)), want)


def test_archive_ingest(spark, small, history):
    recs = bf.archive_records(small)
    for r in recs:
        r["file_name"] = "batch"
        r["line_no"] = (r["archive_name"], r["member_name"], r["line_no"])
    ready = [tuple(r["_vals"][c] for c in bf.SIX) for r in bf.audit(recs)
             if r["staging_status"] == "READYTOLOAD"]
    ids = {r[0] for r in ready}
    want = [tuple(r[c] for c in bf.SIX) for r in history if r["Id"] not in ids] + ready
    assert_same_bag(rows_of(jobs.archive_ingest(spark, small)), [_n(r) for r in want])


def test_archive_audit(spark, small):
    recs = bf.archive_records(small)
    for r in recs:
        r["file_name"] = "batch"
        r["_pos"] = (r["archive_name"], r["member_name"], r["line_no"])
        r["line_no"], r["_line"] = r["_pos"], r["line_no"]
    want = [_n((r["archive_name"], r["member_name"], r["_line"], *[r[c] for c in bf.SIX], r["rn"],
                r["staging_status"], r["error_description"])) for r in bf.audit(recs)]
    assert_same_bag(rows_of(jobs.archive_audit(spark, small)), want)


def _audited_exports(folder):
    recs = bf.archive_records(folder)
    for r in recs:
        r["file_name"], r["line_no"] = "batch", (r["archive_name"], r["member_name"], r["line_no"])
    return [r for r in bf.audit(recs) if r["staging_status"] == "READYTOLOAD"]


@pytest.mark.parametrize("folder_fixture", ["sf_small", "sf_odd"])
def test_export_reconciliation(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    stored = defaultdict(list)
    for row in bf.table(folder, "vote_history"):
        stored[row["Id"]].append(_n(row[c] for c in bf.SIX))
    want = []
    for r in _audited_exports(folder):
        vote = _n(r["_vals"][c] for c in bf.SIX)
        rows = stored[vote[0]]
        if vote not in rows:
            unlike = [c for c, value, *held in zip(bf.SIX, vote, *rows) if value not in held]
            want.append((*r["line_no"], vote[0], "different" if rows else "missing",
                         ", ".join(unlike) if rows else None))
    assert want
    assert_same_bag(rows_of(jobs.export_reconciliation(spark, folder)), want)


def test_values_spread_over_stored_rows(spark):
    """Every value is stored, but not in one row; nulls equal nulls."""
    stored = spark.createDataFrame([(1, 5, 2, None, None, None), (1, 6, 3, None, 7, None)] * 2, TYPED_SCHEMA)
    votes = spark.createDataFrame([(1, 5, 3, None, None, None), (1, 6, 3, None, 7, None), (1, 9, 3, None, 8, None),
                                   (2, 5, 3, None, None, None)], TYPED_SCHEMA)
    votes = votes.withColumn("line", F.col("Id") * 100 + F.col("PostId"))
    assert sorted(rows_of(unlike_stored(votes, stored, ["line"]))) == [
        (105, 1, "different", ""), (109, 1, "different", "PostId, UserId"), (205, 2, "missing", None)]


@pytest.mark.parametrize("block_size", [1, 3])
def test_quiet_posts_are_found_behind_full_blocks(spark, block_size):
    """Made-up votes: the busiest posts get some each week, so a quiet week's absent posts come after them."""
    days = ["2024-02-05", "2024-02-12", "2024-02-19"]
    votes = [(post, day) for number, day in enumerate(days) for post in range(1, 21)
             for _ in range(20 if number < 2 else int(post <= 7 or post == 9))] + [(None, days[0])]
    table = spark.createDataFrame(votes, "PostId long, day string").withColumn(
        "CreationDate", F.col("day").cast("timestamp_ntz"))
    got = outlier_week_drivers(table, top=4, block_size=block_size).where("WeekNumber = 8")
    total = Counter(post for post, _ in votes)
    effect = {post: votes.count((post, days[2])) - n / 3 for post, n in total.items()}
    want = sorted(effect, key=lambda post: (round(effect[post], 9), post or 99))[:4]
    assert [r[3] for r in sorted(rows_of(got))] == want
    assert want == [8, 10, 11, 12]


def test_load_reconciliation_and_layers(spark, small, feed, history):
    order = bf.landed_order(feed)
    parsed = bf.scan(feed)
    audited = bf.audit(parsed)
    existing = {r["Id"] for r in history}
    want = []
    for f in order:
        lines = [r for r in feed if r["file_name"] == f]
        blank = sum(1 for r in lines if bf.parse_line(r["line"]) == "blank")
        recs = [r for r in parsed if r["file_name"] == f]
        aud = [r for r in audited if r["file_name"] == f]
        st = Counter(r["staging_status"] for r in aud)
        ready_ids = [r["_vals"]["Id"] for r in aud if r["staging_status"] == "READYTOLOAD"]
        inserted = sum(1 for i in ready_ids if i not in existing)
        want.append((f, len(lines), blank, len(recs), sum(r["is_malformed"] for r in recs),
                     st["FAILED"], st["DUPLICATE"], st["READYTOLOAD"], inserted,
                     len(ready_ids) - inserted))
        existing |= set(ready_ids)
    assert_same_bag(rows_of(jobs.load_reconciliation(spark, small)), want)
    final = bf.ingest(history, feed)
    layers = dict(rows_of(jobs.layer_counts(spark, small)))
    assert layers == {"raw": len(parsed), "audit": len(audited), "typed": len(final)}


def test_change_capture_and_weeks_changed(spark, small, feed, history):
    before = [tuple(r[c] for c in bf.SIX) for r in history]
    after = bf.ingest(history, feed)
    b, a = defaultdict(Counter), defaultdict(Counter)
    for r in before:
        b[r[0]][r] += 1
    for r in after:
        a[r[0]][r] += 1
    want = [(i, "insert" if not b[i] else "update", sum(b[i].values()), sum(a[i].values()))
            for i in set(b) | set(a) if b[i] != a[i]]
    assert_same_bag(rows_of(jobs.feed_change_capture(spark, small)), want)
    wb, wa = Counter(bf.week_key(r[3]) for r in before), Counter(bf.week_key(r[3]) for r in after)
    weeks = [(y, w, wb[(y, w)], wa[(y, w)], wa[(y, w)] - wb[(y, w)])
             for (y, w) in set(wb) | set(wa) if wb[(y, w)] != wa[(y, w)]]
    assert_same_bag(rows_of(jobs.weeks_changed_by_feed(spark, small)), weeks)


def test_rows_replaced_by_first_file(spark, small, feed, history):
    first = bf.landed_order(feed)[0]
    ids = {r["_vals"]["Id"] for r in bf.audit(bf.scan(feed))
           if r["file_name"] == first and r["staging_status"] == "READYTOLOAD"}
    want = [_n(tuple(r[c] for c in bf.SIX)) for r in history if r["Id"] in ids]
    assert_same_bag(rows_of(jobs.rows_replaced_by_feed(spark, small)), want)


def test_invalid_value_profile_and_reasons(spark, small, feed):
    parsed = bf.scan(feed)
    prof = Counter()
    for r in parsed:
        vals, _ = bf.typed(r)
        for c in bf.SIX:
            kind = "absent" if r[c] is None else ("valid" if vals[c] is not None else "invalid")
            prof[(r["file_name"], c, kind)] += 1
    files = {r["file_name"] for r in parsed}
    want = [(f, c, prof[(f, c, "absent")], prof[(f, c, "valid")], prof[(f, c, "invalid")])
            for f in files for c in bf.SIX]
    assert_same_bag(rows_of(jobs.invalid_value_profile(spark, small)), want)
    reasons = Counter()
    for r in bf.audit(parsed):
        for reason in filter(None, r["error_description"].split("; ")):
            reasons[(r["file_name"], reason)] += 1
    assert_same_bag(rows_of(jobs.rejection_reasons_by_file(spark, small)),
                    [(f, r, n) for (f, r), n in reasons.items()])


def test_late_votes(spark, small, feed):
    landed = {r["file_name"]: r["landed_at"] for r in feed}
    want = []
    for r in bf.audit(bf.scan(feed)):
        if r["staging_status"] != "READYTOLOAD":
            continue
        t, la = r["_vals"]["CreationDate"], landed[r["file_name"]]
        lag = (la.date() - t.date()).days
        if lag >= 7:
            want.append((r["file_name"], r["line_no"], r["_vals"]["Id"], t, la, lag))
    assert_same_bag(rows_of(jobs.late_votes(spark, small)), want)


def test_undeclared_keys_and_quarantine(spark, small, feed):
    import json
    keys = defaultdict(lambda: [0, 0])
    bad = []
    for r in feed:
        p = bf.parse_line(r["line"])
        if p is None:
            bad.append((r["file_name"], r["line_no"], r["landed_at"], r["line"]))
        elif p != "blank":
            for k, v in json.loads(r["line"]).items():
                if k not in bf.SIX:
                    text = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
                    e = keys[(r["file_name"], k)]
                    e[0] += 1
                    e[1] = max(e[1], len(text))
    assert_same_bag(rows_of(jobs.feed_undeclared_keys(spark, small)),
                    [(f, k, n, m) for (f, k), (n, m) in keys.items()])
    assert_same_bag(rows_of(jobs.malformed_lines_quarantine(spark, small)), bad)


def test_staging_preview_is_first_fifty(spark, small, feed):
    landed = {r["file_name"]: r["landed_at"] for r in feed}
    rows = sorted(bf.audit(bf.scan(feed)),
                  key=lambda r: (landed[r["file_name"]], r["file_name"], r["line_no"]))[:50]
    want = [_n((r["file_name"], r["line_no"], *[r[c] for c in bf.SIX], r["rn"],
                r["staging_status"], r["error_description"])) for r in rows]
    assert rows_of(jobs.staging_preview(spark, small)) == want


def test_resume_applies_only_unloaded_files(spark, small, feed, history):
    runs = bf.table(small, "load_runs")
    done = {r["file_name"] for r in runs if r["status"] == "SUCCEEDED"}
    pending = [f for f in bf.landed_order(feed) if f not in done]
    want = [_n(r) for r in bf.ingest(history, feed, files=pending)]
    assert_same_bag(rows_of(jobs.resume_interrupted_load(spark, small)), want)


def test_describe_and_view(spark, small):
    desc = rows_of(jobs.describe_tables(spark, small))
    vh = [r[1:] for r in desc if r[0] == "vote_history"]
    assert vh == [("Id", "bigint", True, 1), ("PostId", "bigint", True, 2),
                  ("VoteTypeId", "bigint", True, 3), ("CreationDate", "timestamp_ntz", True, 4),
                  ("UserId", "bigint", True, 5), ("BountyAmount", "decimal(18,3)", True, 6)]
    assert rows_of(jobs.outlier_weeks_view(spark, small)) == rows_of(jobs.outlier_weeks(spark, small))


def test_robust_outliers(spark, small, history):
    weekly = Counter(bf.week_key(r["CreationDate"]) for r in history)
    flagged, rnd, mean = {}, 0, None
    while True:
        rnd += 1
        left = {k: n for k, n in weekly.items() if k not in flagged}
        if not left:
            mean = None
            break
        mean = sum(left.values()) / len(left)
        new = [k for k, n in left.items() if n < 0.8 * mean or n > 1.2 * mean]
        if not new:
            break
        for k in new:
            flagged[k] = rnd
    want = [(y, w, weekly[(y, w)], r, norm(mean)) for (y, w), r in flagged.items()]
    assert_same_bag(rows_of(jobs.robust_outlier_weeks(spark, small)), want)


def test_sketch_tolerances(spark, sf_odd):
    hist = bf.table(sf_odd, "vote_history")
    n = len(hist)
    total, est = rows_of(jobs.approx_distinct_ids(spark, sf_odd))[0]
    exact = len({r["Id"] for r in hist})
    assert total == n and abs(est - exact) <= 0.02 * exact
    voters = defaultdict(set)
    counts = Counter()
    for r in hist:
        k = bf.week_key(r["CreationDate"])
        counts[k] += 1
        if r["UserId"] is not None:
            voters[k].add(r["UserId"])
    for y, w, vc, approx in rows_of(jobs.approx_distinct_voters_per_week(spark, sf_odd)):
        e = len(voters[(y, w)])
        assert vc == counts[(y, w)]
        assert abs(approx - e) <= (2 if e < 20 else 0.1 * e)
    ordered = sorted(counts.values())
    for q, value in rows_of(jobs.approx_weekly_count_quantiles(spark, sf_odd)):
        target = math.ceil(q * len(ordered))
        slack = math.ceil(0.01 * len(ordered))
        positions = [i + 1 for i, v in enumerate(ordered) if v == value]
        assert any(abs(p - target) <= slack for p in positions)
    posts = Counter(r["PostId"] for r in hist if r["PostId"] is not None)
    got = dict(rows_of(jobs.heavy_hitter_posts(spark, sf_odd)))
    for p, c in posts.items():
        if c >= 0.01 * n:
            assert p in got
    for p, e in got.items():
        assert posts[p] >= 0.005 * n and abs(e - posts[p]) <= 0.001 * n
    s1 = rows_of(jobs.vote_sample(spark, sf_odd))
    assert abs(len(s1) - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n) + 5
    assert Counter(s1) == Counter(rows_of(jobs.vote_sample(spark, sf_odd)))
    assert not (Counter(s1) - Counter(_n(tuple(r[c] for c in bf.SIX)) for r in hist))


def test_trend_model_is_least_squares(spark, small, history):
    import datetime as dt
    weeks = Counter((r["CreationDate"] - dt.timedelta(days=r["CreationDate"].weekday())).date()
                    for r in history)
    first, last = min(weeks), max(weeks)
    t = np.arange((last - first).days // 7 + 1)
    y = np.array([weeks.get(first + dt.timedelta(days=7 * int(i)), 0) for i in t], dtype=float)
    a = 2 * math.pi * t / 52.1775
    X = np.column_stack([np.ones_like(t, dtype=float), t, np.sin(a), np.cos(a)])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    got = dict(rows_of(jobs.weekly_trend_model(spark, small)))
    for name, b in zip(["intercept", "trend", "sin_year", "cos_year"], beta):
        assert abs(got[name] - b) <= 1e-6 * max(1.0, abs(b))
    fc = rows_of(jobs.weekly_count_forecast(spark, small))
    assert [r[1] for r in fc] == list(range(int(t[-1]) + 1, int(t[-1]) + 9))
    for week_start, tt, f in fc:
        aa = 2 * math.pi * tt / 52.1775
        assert abs(f - (beta[0] + beta[1] * tt + beta[2] * math.sin(aa) + beta[3] * math.cos(aa))) < 1e-6 * max(1, abs(f))
        assert week_start.date() == first + dt.timedelta(days=7 * tt)
