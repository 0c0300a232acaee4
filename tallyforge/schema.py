"""The vote record schema: declared columns, types, key and recency column.

One ordered mapping drives the raw read (all strings), the checks, the casts
and the typed table, so a column added here flows through every layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared vote columns in table order, with their stored types.
VOTE_COLUMNS: dict[str, T.DataType] = {
    "Id": T.LongType(),
    "PostId": T.LongType(),
    "VoteTypeId": T.LongType(),
    "CreationDate": T.TimestampNTZType(),
    "UserId": T.LongType(),
    "BountyAmount": T.DecimalType(18, 3),
}
COLUMN_NAMES = list(VOTE_COLUMNS)
KEY = "Id"
RECENCY = "CreationDate"
REQUIRED = ("Id", "CreationDate")

# The order in which failed checks are listed in an audit row's reasons.
CHECK_ORDER = ("Id", "CreationDate", "PostId", "VoteTypeId", "UserId", "BountyAmount")
# Rejection reason texts of the audit layer, in the order a row lists them
# (one per failed check above, then the duplicate reason).
REASONS = ("Invalid Id", "Invalid CreationDate", "Invalid PostId", "Invalid VoteTypeId",
           "Invalid UserId", "Invalid BountyAmount", "Duplicate record")
INVALID_REASON = dict(zip(CHECK_ORDER, REASONS[:6]))
DUPLICATE_REASON = REASONS[6]

READY = "READYTOLOAD"
DUPLICATE = "DUPLICATE"
FAILED = "FAILED"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COLUMN_NAMES])
TYPED_SCHEMA = T.StructType([T.StructField(c, t) for c, t in VOTE_COLUMNS.items()])

# Default width of one stored key range of the votes table.
DEFAULT_RANGE_WIDTH = 1_000_000
