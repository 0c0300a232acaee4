"""Readers for the stored input tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of a vote warehouse folder, one Parquet dataset each.
VOTE_TABLES = ("vote_history", "vote_feed_lines", "load_runs", "vote_types", "dump_archives")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; projections and filters applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(folder, name))
