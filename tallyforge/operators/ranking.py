"""Exact ``row_number`` within groups that stays balanced when one group is huge.

A plain ``row_number().over(Window.partitionBy(keys))`` sends each group to one
task. Feeds can hold a group that is a large share of all rows (every
malformed line shares the null key; one vote can be re-sent many times), so
groups larger than a threshold take a second path:

1. the hot groups are range-partitioned on (keys, order), which splits one
   group over many tasks in order;
2. each task numbers its slice of the group locally;
3. per (task, group) slice counts - at most a few rows per task - give each
   slice the number of rows of its group in earlier tasks, added as offset.

The slices are checkpointed before the offsets are taken so that a re-run
of the range shuffle cannot move rows between tasks. Ordinary groups keep
the single window. The order must be total within a group (end it with a
unique tie-break) for the numbering to be deterministic.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.session import shared_dir

HOT_GROUP_ROWS_CONF = "tallyforge.rank.hotGroupRows"
ROWS_PER_TASK_CONF = "tallyforge.rank.rowsPerTask"
DEFAULT_HOT_GROUP_ROWS = 2_000_000
DEFAULT_ROWS_PER_TASK = 2_000_000
# Broadcast the hot-key list only while it stays this small; it holds at most
# (rows / hot threshold) keys, and is joined by shuffle beyond this size.
MAX_BROADCAST_KEYS = 200_000


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def slice_groups(rows: DataFrame, keys: list[str], order: list[Column],
                 n_tasks: int) -> DataFrame:
    """Range-partition ``rows`` on (keys, order) into ``n_tasks`` slices and number
    each slice's rows per group: adds _slice, _local_rn and _slice_rows."""
    sliced = (rows.repartitionByRange(n_tasks, *[F.col(k) for k in keys], *order)
              .withColumn("_slice", F.spark_partition_id()))
    slice_window = Window.partitionBy("_slice", *keys)
    return (sliced
            .withColumn("_local_rn", F.row_number().over(slice_window.orderBy(*order)))
            .withColumn("_slice_rows", F.count(F.lit(1)).over(slice_window)))


def row_number_in_groups(df: DataFrame, keys: list[str], order: list[Column],
                         out: str = "rn", hot_group_rows: int | None = None,
                         total_rows: int | None = None) -> DataFrame:
    """Add ``out`` = row_number() over (partition by keys order by order).

    ``total_rows``, when known, is a number of rows that no group exceeds. If it is too
    small for a hot group, the group sizes aren't counted.
    """
    hot_limit = hot_group_rows or _conf_int(df, HOT_GROUP_ROWS_CONF, DEFAULT_HOT_GROUP_ROWS)
    window = Window.partitionBy(*keys).orderBy(*order)
    if total_rows is not None and total_rows <= hot_limit:
        return df.withColumn(out, F.row_number().over(window).cast("bigint"))

    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows"))
    hot = sizes.where(F.col("_group_rows") > hot_limit)
    summary = hot.agg(F.count(F.lit(1)).alias("groups"),
                      F.sum("_group_rows").alias("rows")).first()
    if not summary or not summary["groups"]:
        return df.withColumn(out, F.row_number().over(window).cast("bigint"))

    hot_keys = hot.select(*keys)
    if summary["groups"] <= MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)
    cold = df.join(hot_keys, _null_safe_on(df, hot_keys, keys), "left_anti")
    cold = cold.withColumn(out, F.row_number().over(window).cast("bigint"))

    hot_rows = df.join(hot_keys, _null_safe_on(df, hot_keys, keys), "left_semi")
    shared_dir(df.sparkSession)  # checkpoints go to the shared folder
    per_task = _conf_int(df, ROWS_PER_TASK_CONF, DEFAULT_ROWS_PER_TASK)
    n_tasks = max(2, math.ceil(summary["rows"] / per_task))
    sliced = slice_groups(hot_rows, keys, order, n_tasks).checkpoint()
    # One row per (slice, group): bounded by tasks x groups per task.
    offsets = (sliced.select("_slice", *keys, "_slice_rows").distinct()
               .withColumn("_offset", F.coalesce(F.sum("_slice_rows").over(
                   Window.partitionBy(*keys).orderBy("_slice")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_slice_rows"))
    offsets = offsets.withColumnsRenamed({k: f"_o_{k}" for k in keys})
    # Each slice holds at most per_task / hot_limit + 2 groups; broadcast the
    # offsets only while that bound stays small, else join them by shuffle.
    if n_tasks * (per_task // hot_limit + 2) <= MAX_BROADCAST_KEYS:
        offsets = F.broadcast(offsets)
    on = (sliced["_slice"] == offsets["_slice"])
    for k in keys:
        on = on & sliced[k].eqNullSafe(offsets[f"_o_{k}"])
    hot_ranked = (sliced.join(offsets, on, "inner")
                  .withColumn(out, (F.col("_offset") + F.col("_local_rn")).cast("bigint"))
                  .select(*df.columns, out))
    return cold.unionByName(hot_ranked)
