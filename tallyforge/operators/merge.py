"""Upsert rules for the typed votes table.

A batch's ready rows replace *all* stored rows of their Id, as whole rows,
nulls included, even when the stored row is newer; Ids that the batch only
has on failed or duplicate lines keep their stored rows. Both sides are
filtered and typed before any join, so no raw text is ever compared with a
typed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replaced_rows(current: DataFrame, ready: DataFrame) -> DataFrame:
    """Stored rows that the batch would replace (left semi join): each once."""
    return current.join(ready.select("Id").distinct(), "Id", "left_semi")


def last_writer(ready_all: DataFrame, order_col: str = "load_order") -> DataFrame:
    """Ready rows of the last batch, per Id, that carries the Id.

    Equivalent to applying the batches one after another: a later batch's
    ready rows replace everything earlier batches wrote for the Id.
    """
    last = ready_all.groupBy("Id").agg(F.max(order_col).alias("_last"))
    on = (ready_all["Id"] == last["Id"]) & (ready_all[order_col] == last["_last"])
    return ready_all.join(last, on, "left_semi")


def apply_batches(history: DataFrame, ready_all: DataFrame,
                  order_col: str = "load_order") -> tuple[DataFrame, DataFrame]:
    """Net result of loading every batch in order over ``history``.

    Returns (final table rows, winners) where winners are the ready rows that
    survive, still carrying their batch columns.
    """
    winners = last_writer(ready_all, order_col)
    touched = ready_all.select("Id").distinct()
    kept = history.join(touched, "Id", "left_anti")
    cols = history.columns
    return winners.select(*cols).unionByName(kept.select(*cols)), winners


VERSION_COLUMNS = ["loaded_from", "valid_from", "replaced_by", "valid_to"]


def row_versions(first: DataFrame, loads: DataFrame) -> DataFrame:
    """Each row of ``first`` and ``loads`` with the loads that wrote and replaced it.

    A row is replaced by the next load that replaces or deletes the rows of its Id. The
    loads of one Id are gathered in a list, which is no longer than there are loads.
    """
    load = F.struct("load_seq", "loaded_from", "DW_INSERT")
    replacing = (loads.where("change <> 'insert'").groupBy("Id")
                 .agg(F.sort_array(F.collect_set(load)).alias("replacing")))
    rows = (first.withColumns({"load_seq": F.lit(0).cast("bigint"), "change": F.lit("insert")})
            .select(loads.columns).unionByName(loads.where("change <> 'delete'")))
    later = F.get(F.filter("replacing", lambda one: one["load_seq"] > F.col("load_seq")), 0)
    return (rows.join(replacing, "Id", "left").withColumn("next", later)
            .select("*", F.col("DW_INSERT").alias("valid_from"), F.col("next.loaded_from").alias("replaced_by"),
                    F.col("next.DW_INSERT").alias("valid_to")))
