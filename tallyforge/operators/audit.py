"""Per-line audit of a parsed feed batch: typed values, rank, status, reasons.

The default (lenient) rule ranks before it validates: lines are grouped by
their raw key text within the batch and ranked newest first on the raw date
text, so a group whose top line is invalid loads nothing, ``"unknown"``
outranks every real date, and ``"7"`` and ``"007"`` are different groups.
The strict rule validates first and ranks only valid lines on typed values.
Nothing is dropped: every parsed line gets exactly one audit row.

``columns`` are the columns to check with their types: those of a vote and any that
were added to the table, which are optional and play no part in the ranking.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.functions.values import check_flags, flag_name, typed_columns
from tallyforge.operators.ranking import row_number_in_groups
from tallyforge.schema import (CHECK_ORDER, COLUMN_NAMES, DUPLICATE, DUPLICATE_REASON,
                               FAILED, INVALID_REASON, KEY, READY, RECENCY, VOTE_COLUMNS)

AUDIT_COLUMNS = COLUMN_NAMES + ["rn", "staging_status", "error_description"]
TYPED_PREFIX = "typed_"


def add_typed_values(parsed: DataFrame, columns: dict[str, T.DataType] = VOTE_COLUMNS) -> DataFrame:
    """Append ``typed_<col>`` values and a validity flag for each column."""
    # The flags read the values as columns, so that no text is parsed once more for its flag.
    values = parsed.withColumns({TYPED_PREFIX + c: v for c, v in typed_columns(columns).items()})
    return values.withColumns(check_flags({c: F.col(TYPED_PREFIX + c) for c in columns}))


def typed_feed_values(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, the six typed values and the six flags, per parsed line."""
    t = add_typed_values(parsed)
    return t.select(*keys, *[F.col(TYPED_PREFIX + c).alias(c) for c in COLUMN_NAMES],
                    "id_ok", "date_ok", "post_ok", "type_ok", "user_ok", "bounty_ok")


def _all_ok(columns: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(flag_name(c)) for c in columns])


def _reasons(rn: Column, columns: Iterable[str]) -> Column:
    in_order = [*CHECK_ORDER, *(c for c in columns if c not in CHECK_ORDER)]
    parts = [F.when(~F.col(flag_name(c)), F.lit(INVALID_REASON.get(c, f"Invalid {c}"))) for c in in_order]
    parts.append(F.when(rn > 1, F.lit(DUPLICATE_REASON)))
    return F.concat_ws("; ", *parts)


def audit_batch(parsed: DataFrame, group_cols: list[str], tiebreak: list[str],
                strict: bool = False, hot_group_rows: int | None = None,
                total_rows: int | None = None,
                columns: dict[str, T.DataType] = VOTE_COLUMNS) -> DataFrame:
    """Audit rows for a parsed batch.

    ``group_cols`` are the batch columns that scope ranking (e.g. the file),
    ``tiebreak`` the unique line position used after the date. The result
    keeps every input column and adds the typed values, the flags, ``rn``,
    ``staging_status`` and ``error_description``.

    No group is larger than its batch. Unless ``total_rows`` gives a bound, the lines of each
    batch are counted, which parses none of them.
    """
    if total_rows is None:
        total_rows = parsed.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    t, ok = add_typed_values(parsed, columns), _all_ok(columns)
    ties = [F.col(c).asc() for c in tiebreak]
    if strict:
        # A line that isn't valid is a group of its own, so it outranks none.
        t = t.withColumn("_alone", F.when(~ok, F.struct(*tiebreak)))
        keys = [TYPED_PREFIX + KEY, "_alone"]
        newest = F.col(TYPED_PREFIX + RECENCY)
    else:
        keys, newest = [KEY], F.col(RECENCY)
    ranked = row_number_in_groups(t, group_cols + keys, [newest.desc_nulls_last(), *ties],
                                  hot_group_rows=hot_group_rows, total_rows=total_rows)
    if strict:
        ranked = ranked.withColumn("rn", F.when(ok, F.col("rn"))).drop("_alone")
    status = (F.when(~ok, F.lit(FAILED))
              .when(F.col("rn") > 1, F.lit(DUPLICATE))
              .otherwise(F.lit(READY)))
    return ranked.withColumns({"staging_status": status, "error_description": _reasons(F.col("rn"), columns)})


def audit_view(audited: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """The stored audit columns: keys, six raw strings, rn, status, reasons."""
    return audited.select(*keys, *AUDIT_COLUMNS, *(extra or []))


def project_typed(df: DataFrame, mapping: dict[str, str], types: dict | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Select ``target <- SQL expression`` pairs, each cast to the target's declared type.

    A target without a declared type raises ``ValueError``. ``keep`` are columns to add as
    they are.
    """
    types = types or VOTE_COLUMNS
    if unknown := sorted(set(mapping) - set(types)):
        raise ValueError(f"the table has no column {', '.join(unknown)}")
    return df.select(*[F.expr(e).cast(types[t]).alias(t) for t, e in mapping.items()], *(keep or []))


def mapped_rows(ready: DataFrame, column_map: dict[str, str], columns: dict[str, T.DataType] = VOTE_COLUMNS,
                keep: Iterable[str] = ()) -> DataFrame:
    """``ready`` rows as a load that inserts them through ``column_map``.

    The map gives an SQL expression over a ready row's typed values for each table
    column; columns that it lacks are null. The rows with the ready rows' own Ids are
    removed, whatever Id the map gives the new ones. ``keep`` are columns to add as they are.
    """
    full = {c: column_map.get(c, "NULL") for c in columns} | column_map
    same_id = F.expr(full[KEY]).eqNullSafe(F.col(KEY))
    rows = project_typed(ready.withColumn("change", F.when(same_id, "replace").otherwise("insert")),
                         full, columns, keep=["change", *keep])
    if full[KEY] == KEY:
        return rows
    removed = ready.where(~same_id).select(*[F.col(c) if c == KEY else F.lit(None).cast(t).alias(c)
                                             for c, t in columns.items()], F.lit("delete").alias("change"), *keep)
    return rows.unionByName(removed)


def ready_rows(audited: DataFrame, extra: list[str] | None = None,
               columns: Iterable[str] = VOTE_COLUMNS) -> DataFrame:
    """READYTOLOAD lines as typed ``columns`` (plus ``extra`` columns)."""
    return (audited.where(F.col("staging_status") == READY)
            .select(*[F.col(TYPED_PREFIX + c).alias(c) for c in columns], *(extra or [])))


# Lenient per-row verdict: only the key and the date format are checked.
LENIENT_ID_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
LENIENT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"


def row_verdict(ranked: DataFrame) -> DataFrame:
    """Lenient verdict for rows that already carry ``rn``.

    'Invalid Id' when the key is present and not a signed 64-bit integer
    (white space around allowed); 'Invalid CreationDate' when the date is
    present, non-empty and not exactly ``YYYY-MM-DDTHH:MM:SS.f`` naming a real
    date-time; 'Duplicate record' when rn > 1. Null key or null/empty date
    pass. status is FAILED with any error; the reasons are null when none.
    """
    raw_id = F.col("Id")
    id_text = F.regexp_replace(raw_id, r"^\s+|\s+$", "")
    id_bad = raw_id.isNotNull() & ~(raw_id.rlike(LENIENT_ID_PATTERN)
                                     & id_text.try_cast("bigint").isNotNull())
    d = F.col("CreationDate")
    d_value = F.regexp_replace(d, "T", " ").try_cast("timestamp_ntz")
    d_bad = d.isNotNull() & (d != "") & ~(d.rlike(LENIENT_DATE_PATTERN) & d_value.isNotNull())
    dup = F.col("rn") > 1
    errors = F.concat_ws("; ",
                         F.when(id_bad, F.lit(INVALID_REASON["Id"])),
                         F.when(d_bad, F.lit(INVALID_REASON["CreationDate"])),
                         F.when(dup, F.lit(DUPLICATE_REASON)))
    any_error = id_bad | d_bad | dup
    return ranked.withColumns({
        "status": F.when(any_error, F.lit(FAILED)).otherwise(F.lit(READY)),
        "error_description": F.when(any_error, errors),
    })
