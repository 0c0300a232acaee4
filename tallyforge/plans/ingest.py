"""Feed ingestion: land, audit and upsert landed JSON Lines files.

A load has two phases:

1. **Stage** every file of the batch at once: parse, rank and check the
   lines and store one audit partition per file (the raw layer is a view of
   its raw columns). Ranking works within a file only, so this does not
   depend on the votes table and runs as one parallel job for all files.
2. **Apply** the files in landing order (landed_at, file_name): each file's
   ready rows replace all stored rows of their Ids. One job writes the rows of all
   files, each file as a load of its own beside the table. The loads are then
   published one after another, so a stop resumes from the last stored file and a
   failed file leaves the table as it was before that file. In place, the key
   ranges that hold the loaded Ids are written anew at the end.

Between the two, a file with too many failed records can be held back as a whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.operators.audit import (add_typed_values, audit_batch, audit_view, mapped_rows,
                                        project_typed, ready_rows)
from tallyforge.plans.warehouse import LOAD_LOG_SCHEMA, LOAD_LOG_STRUCT, Warehouse
from tallyforge.schema import FAILED
from tallyforge.session import path_exists, small_table
from tallyforge.sources.jsonl import scan_feed

SUCCEEDED, FAILED_RUN = "SUCCEEDED", "FAILED"


@dataclass(frozen=True)
class LandedFile:
    file_name: str
    landed_at: dt.datetime
    load_order: int
    lines: int | None = None


def landed_files(feed_lines: DataFrame) -> list[LandedFile]:
    """Landed files in load order. One small row per file reaches the driver."""
    rows = (feed_lines.groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")).collect())
    rows.sort(key=lambda r: [(r[c] is not None, r[c]) for c in ("landed_at", "file_name")])  # nulls first
    return [LandedFile(r["file_name"], r["landed_at"], i + 1, r["lines"]) for i, r in enumerate(rows)]


def longest(files: list[LandedFile]) -> int | None:
    """The number of lines of the longest of ``files``, or None if one has not been counted."""
    return None if any(f.lines is None for f in files) else max((f.lines for f in files), default=0)


def load_order_frame(feed_lines: DataFrame) -> DataFrame:
    """file_name -> landed_at, load_order, as a DataFrame (no driver round trip)."""
    files = feed_lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    # One row per landed file: a window over the file list is small.
    return files.withColumn("load_order", F.row_number().over(
        Window.orderBy("landed_at", "file_name")).cast("bigint"))


class FeedLoader:
    """Loads landed feed files into a :class:`Warehouse`, with every column of its votes.

    ``column_map`` gives the table columns to fill and an SQL expression for each, over a
    ready row's typed values. ``max_failed_share`` is the highest share of failed
    records that a file may have; a file above it is held back.
    """

    def __init__(self, warehouse: Warehouse, strict: bool = False,
                 hot_group_rows: int | None = None, in_place: bool = False,
                 column_map: dict[str, str] | None = None, max_failed_share: float | None = None):
        if column_map is not None:  # an unknown column or expression stops here, not within a load
            no_rows = warehouse.spark.createDataFrame([], warehouse.schemas["votes"])
            project_typed(no_rows.select(*warehouse.columns), column_map, warehouse.columns)
        self.wh = warehouse
        self.spark = warehouse.spark
        self.strict = strict
        self.hot_group_rows = hot_group_rows
        self.in_place = in_place
        self.column_map = column_map
        self.max_failed_share = max_failed_share
        self._next_run_id: int | None = None

    # ---- phase 1 ---------------------------------------------------------
    def stage(self, feed_lines: DataFrame, files: list[str], most_lines: int | None = None) -> None:
        """Parse, rank and check ``files`` and store one audit partition per file.

        The audit rows keep the six raw strings and the malformed flag, so the
        raw layer is a view over them and the batch is parsed and written once.
        ``most_lines`` is the number of lines of the longest file, if it is known.
        """
        batch = feed_lines.where(F.col("file_name").isin(files))
        audited = audit_batch(scan_feed(batch, self.wh.columns), ["file_name"], ["line_no"], strict=self.strict,
                              hot_group_rows=self.hot_group_rows, total_rows=most_lines, columns=self.wh.columns)
        stored = audit_view(audited, ["file_name", "line_no"], extra=["is_malformed", *self.wh.layout.added])
        self.wh.write_partitioned("staging_votes", stored, "file_name")

    def audit_of(self, files: Iterable[LandedFile]) -> DataFrame:
        """The stored audit rows of ``files`` (only their partitions are listed)."""
        return self.wh.read_partitions("staging_votes", "file_name", [f.file_name for f in files])

    def accepted(self, files: Iterable[LandedFile]) -> list[LandedFile]:
        """Staged ``files`` without those that have too many failed records.

        These are recorded in ``held_files``. Blank lines are no records.
        """
        files = list(files)
        if self.max_failed_share is None:
            return files
        limit = Fraction(str(self.max_failed_share))
        failed = F.count(F.when(F.col("staging_status") == FAILED, 1))
        counts = (self.wh.read("staging_votes").where(F.col("file_name").isin([f.file_name for f in files]))
                  .groupBy("file_name").agg(failed, F.count(F.lit(1))).collect())
        held = {name: (failed, total) for name, failed, total in counts if failed > limit * total}
        if held:
            self.wh.append("held_files", self.spark.createDataFrame(
                [(f.file_name, f.landed_at, *held[f.file_name]) for f in files if f.file_name in held],
                self.wh.schemas["held_files"]))
        return [f for f in files if f.file_name not in held]

    # ---- phase 2 ---------------------------------------------------------
    def apply(self, files: list[LandedFile]) -> None:
        """Upsert staged ``files`` in the given order and record an attempt for each.

        If that fails, each half is applied on its own. So the files before a broken one
        are stored, and the log names the broken one.
        """
        started = dt.datetime.now()
        try:
            columns = self.wh.columns
            ready = ready_rows(add_typed_values(self.audit_of(files), columns), ["file_name"], columns)
            if self.column_map is not None:
                ready = mapped_rows(ready, self.column_map, columns, keep=["file_name"])
            self.wh.append_loads(ready, [(f.file_name, f.landed_at) for f in files])
            if self.in_place:
                self.wh.fold_loads()
        except Exception as exc:
            if len(files) == 1:
                self.record(files, started, FAILED_RUN, str(exc))
                raise
        else:
            return self.record(files, started, SUCCEEDED, None)
        middle = len(files) // 2
        self.apply(files[:middle])
        self.apply(files[middle:])

    def record(self, files: list[LandedFile], started: dt.datetime, status: str, message: str | None) -> None:
        if self._next_run_id is None:
            self._next_run_id = 1
            if path_exists(self.spark, self.wh.path("load_log")):
                top = self.wh.read("load_log").agg(F.max("run_id")).first()[0]
                self._next_run_id = (top or 0) + 1
        ended = dt.datetime.now()
        rows = [(run_id, f.file_name, started, ended, status, message)
                for run_id, f in enumerate(files, self._next_run_id)]
        self._next_run_id += len(rows)
        self.wh.append("load_log", small_table(self.spark, rows, LOAD_LOG_SCHEMA).coalesce(1))

    def succeeded_files(self) -> set[str]:
        """Files with a SUCCEEDED attempt in the load log (one row per attempt)."""
        if not path_exists(self.spark, self.wh.path("load_log")):
            return set()
        rows = (self.wh.read("load_log").where(F.col("status") == SUCCEEDED)
                .select("file_name").distinct().collect())
        return {r["file_name"] for r in rows}

    def load(self, feed_lines: DataFrame, files: list[LandedFile] | None = None,
             times: int = 1) -> list[LandedFile]:
        """Stage then apply ``files`` (default: all landed files) in order; returns those applied."""
        files = files if files is not None else landed_files(feed_lines)
        if not files:
            return []
        self.stage(feed_lines, [f.file_name for f in files], longest(files))
        files = self.accepted(files)
        if files:
            self.apply([f for f in files for _ in range(times)])
        return files


def seed_load_log(warehouse: Warehouse, load_runs: DataFrame) -> None:
    """Start the warehouse's load log from an existing attempt log."""
    if not path_exists(warehouse.spark, warehouse.path("load_log")):
        warehouse.append("load_log", load_runs.select(
            *[F.col(f.name).cast(f.dataType) for f in LOAD_LOG_STRUCT.fields]))


def pending_files(loader: FeedLoader, feed_lines: DataFrame) -> list[LandedFile]:
    """Landed files without a SUCCEEDED attempt, in load order."""
    done = loader.succeeded_files()
    return [f for f in landed_files(feed_lines) if f.file_name not in done]


def require_landed(feed_lines: DataFrame, file_name: str) -> LandedFile:
    for f in landed_files(feed_lines):
        if f.file_name == file_name:
            return f
    raise FileNotFoundError(f"no landed file named {file_name!r}")


def ingest_jsonl_path(warehouse: Warehouse, path: str, strict: bool = False) -> list[LandedFile]:
    """Load JSON Lines files at ``path`` (a file, folder or glob) into the warehouse.

    Each file is one batch, applied in order of modification time, then
    name, with the same audit and upsert as a landed file. A path that does
    not exist raises FileNotFoundError before anything is written.
    """
    from tallyforge.sources.jsonl import read_jsonl_files
    spark = warehouse.spark
    if not any(ch in path for ch in "*?[") and not path_exists(spark, path):
        raise FileNotFoundError(path)
    lines = read_jsonl_files(spark, path)
    return FeedLoader(warehouse, strict=strict).load(lines)
