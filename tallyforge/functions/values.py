"""Checks and casts from raw feed text to the declared vote types.

All checks are JVM-side column expressions (regular expressions plus
``try_cast``), so validation stays inside whole-stage code generation.

Accepted forms, after trimming ASCII white space:

* bigint: optional sign and ASCII digits that fit in 64 signed bits;
* timestamp: ``YYYY-MM-DD`` with a real calendar day, optionally followed by
  ``T`` or one space and ``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.f`` (1-6
  fraction digits), optionally then a ``Z`` that is ignored;
* amount: optional sign, 1-15 digits, optionally a point and 1-3 digits.

Columns that a user adds may have other types: any text is a valid string, and the
rest is read as by Spark's cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.schema import REQUIRED, VOTE_COLUMNS

_ASCII_SPACE = " \t\n\r\f\v"
BIGINT_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?Z?$"
)
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,15}(?:\.[0-9]{1,3})?$"


def naive_timestamp(value: dt.datetime | None) -> Column:
    """A literal that keeps the clock reading of ``value`` whatever the local time zone."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def trim_ascii(c: Column) -> Column:
    return F.btrim(c, F.lit(_ASCII_SPACE))


def parse_bigint(raw: Column) -> Column:
    text = trim_ascii(raw)
    return F.when(text.rlike(BIGINT_PATTERN), text.try_cast("bigint"))


def parse_timestamp(raw: Column) -> Column:
    """The pattern fixes the accepted shapes; Spark's cast then checks the
    calendar (no February 30, hour 24 or minute 60) and builds the value."""
    text = trim_ascii(raw)
    return F.when(text.rlike(TIMESTAMP_PATTERN),
                  F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"))


def parse_amount(raw: Column, dtype: T.DecimalType = T.DecimalType(18, 3)) -> Column:
    text = trim_ascii(raw)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(dtype))


def parse_value(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return parse_bigint(raw)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(raw)
    if dtype == VOTE_COLUMNS["BountyAmount"]:
        return parse_amount(raw, dtype)
    return raw if isinstance(dtype, T.StringType) else trim_ascii(raw).try_cast(dtype)


# Flag column names of the typed feed values, in declared column order.
FLAG_NAMES = {
    "Id": "id_ok", "PostId": "post_ok", "VoteTypeId": "type_ok",
    "CreationDate": "date_ok", "UserId": "user_ok", "BountyAmount": "bounty_ok",
}


def flag_name(column: str) -> str:
    """The name of the validity flag of a declared or added column."""
    return FLAG_NAMES.get(column, f"valid_{column}")


def typed_columns(columns: dict[str, T.DataType] = VOTE_COLUMNS) -> dict[str, Column]:
    """Typed value of each raw column (null when absent or invalid)."""
    return {c: parse_value(F.col(c), t).cast(t) for c, t in columns.items()}


def check_flags(typed: dict[str, Column], required: tuple[str, ...] = REQUIRED) -> dict[str, Column]:
    """Validity flag per column.

    A required column is valid only when present and parsable; an optional
    one when absent or parsable. An empty string counts as present.
    """
    flags = {}
    for c, value in typed.items():
        flags[flag_name(c)] = value.isNotNull() if c in required else F.col(c).isNull() | value.isNotNull()
    return flags
