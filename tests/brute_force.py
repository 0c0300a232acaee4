"""Plain-Python statement of the feed rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import functools
import json
import re
from collections import defaultdict

import duckdb

SIX = ["Id", "PostId", "VoteTypeId", "CreationDate", "UserId", "BountyAmount"]
ASCII_WS = " \t\n\r\f\v"


def table(folder: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _reject_constant(name):
    raise ValueError(name)


def parse_line(line: str):
    """'blank', None for a malformed line, or the six raw values."""
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", line):
        return "blank"
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k in SIX:
        v = obj.get(k)
        out[k] = v if (v is None or isinstance(v, str)) else json.dumps(v, separators=(",", ":"))
    return out


def p_bigint(s):
    if s is None:
        return None
    t = s.strip(ASCII_WS)
    if re.fullmatch(r"[+-]?[0-9]+", t, re.ASCII):
        v = int(t)
        if -2 ** 63 <= v < 2 ** 63:
            return v
    return None


_TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
                 r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?Z?")


def p_ts(s):
    if s is None:
        return None
    m = _TS.fullmatch(s.strip(ASCII_WS))
    if not m:
        return None
    y, mo, d, h, mi, sec, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                           int((frac or "").ljust(6, "0")))
    except ValueError:
        return None


def p_amount(s):
    if s is None:
        return None
    t = s.strip(ASCII_WS)
    if re.fullmatch(r"[+-]?[0-9]{1,15}(?:\.[0-9]{1,3})?", t):
        return decimal.Decimal(t).quantize(decimal.Decimal("0.001"))
    return None


PARSERS = {"Id": p_bigint, "PostId": p_bigint, "VoteTypeId": p_bigint,
           "CreationDate": p_ts, "UserId": p_bigint, "BountyAmount": p_amount}


def typed(rec: dict) -> tuple[dict, dict]:
    vals = {c: PARSERS[c](rec[c]) for c in SIX}
    ok = {}
    for c in SIX:
        if c in ("Id", "CreationDate"):
            ok[c] = vals[c] is not None
        else:
            ok[c] = rec[c] is None or vals[c] is not None
    return vals, ok


def scan(feed: list[dict]) -> list[dict]:
    out = []
    for r in feed:
        p = parse_line(r["line"])
        if p == "blank":
            continue
        row = {"file_name": r["file_name"], "line_no": r["line_no"], "is_malformed": p is None}
        row.update(p if p is not None else {c: None for c in SIX})
        out.append(row)
    return out


def _cmp(a, b):
    da, db = a["CreationDate"], b["CreationDate"]
    if da != db:
        if da is None:
            return 1
        if db is None:
            return -1
        return -1 if da > db else 1
    return -1 if a["line_no"] < b["line_no"] else (1 if a["line_no"] > b["line_no"] else 0)


def audit(parsed: list[dict], strict: bool = False) -> list[dict]:
    """Rank, status and reasons for every parsed line."""
    rows = []
    for r in parsed:
        vals, ok = typed(r)
        rows.append({**r, "_vals": vals, "_ok": ok})
    groups = defaultdict(list)
    for r in rows:
        if strict:
            if all(r["_ok"].values()):
                key = (r["file_name"], r["_vals"]["Id"])
                groups[key].append(r)
            else:
                r["rn"] = None
        else:
            groups[(r["file_name"], r["Id"])].append(r)
    for members in groups.values():
        if strict:
            def cmp(a, b):
                da, db = a["_vals"]["CreationDate"], b["_vals"]["CreationDate"]
                if da != db:
                    return -1 if da > db else 1
                return -1 if a["line_no"] < b["line_no"] else 1
            ordered = sorted(members, key=functools.cmp_to_key(cmp))
        else:
            ordered = sorted(members, key=functools.cmp_to_key(_cmp))
        for i, r in enumerate(ordered, start=1):
            r["rn"] = i
    order = ["Id", "CreationDate", "PostId", "VoteTypeId", "UserId", "BountyAmount"]
    for r in rows:
        reasons = [f"Invalid {c}" for c in order if not r["_ok"][c]]
        if r["rn"] is not None and r["rn"] > 1:
            reasons.append("Duplicate record")
        failed = not all(r["_ok"].values())
        r["staging_status"] = ("FAILED" if failed else
                               "DUPLICATE" if r["rn"] > 1 else "READYTOLOAD")
        r["error_description"] = "; ".join(reasons)
    return rows


def landed_order(feed: list[dict]) -> list[str]:
    first = {}
    for r in feed:
        first[r["file_name"]] = min(first.get(r["file_name"], r["landed_at"]), r["landed_at"])
    return [f for f, _ in sorted(first.items(), key=lambda kv: (kv[1], kv[0]))]


def ingest(history: list[dict], feed: list[dict], files: list[str] | None = None,
           strict: bool = False) -> list[tuple]:
    """Apply each file in order: ready rows replace every stored row of their Id."""
    audited = audit(scan(feed), strict=strict)
    by_file = defaultdict(list)
    for r in audited:
        if r["staging_status"] == "READYTOLOAD":
            by_file[r["file_name"]].append(tuple(r["_vals"][c] for c in SIX))
    current = [tuple(r[c] for c in SIX) for r in history]
    for f in (files if files is not None else landed_order(feed)):
        ready = by_file.get(f, [])
        ids = {r[0] for r in ready}
        current = [r for r in current if r[0] not in ids] + ready
    return current


def archive_lines(folder: str) -> list[dict]:
    import io
    import tarfile
    out = []
    for r in table(folder, "dump_archives"):
        with tarfile.open(fileobj=io.BytesIO(r["payload"]), mode="r:*") as tar:
            for m in tar:
                if m.isfile() and m.name.endswith(".jsonl"):
                    text = tar.extractfile(m).read().decode("utf-8", errors="replace")
                    for i, line in enumerate(text.split("\n"), start=1):
                        out.append({"archive_name": r["archive_name"], "member_name": m.name,
                                    "line_no": i, "line": line})
    return out


def archive_records(folder: str) -> list[dict]:
    recs = []
    for r in archive_lines(folder):
        p = parse_line(r["line"])
        if p == "blank":
            continue
        row = {k: r[k] for k in ("archive_name", "member_name", "line_no")}
        row["is_malformed"] = p is None
        row.update(p if p is not None else {c: None for c in SIX})
        recs.append(row)
    return recs


def week_key(t):
    _, iso_week, iso_day = t.isocalendar()
    return (t.year, 0 if (t.month == 1 and t.day <= 7 and iso_day >= 4) else iso_week)
