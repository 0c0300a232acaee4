"""The vote warehouse: Parquet tables under one root folder plus a catalog namespace.

Tables (folders under ``root``):

* ``votes``: the typed table, partitioned by ``id_range = floor(Id / W)`` and
  sorted by date within each range, with a Bloom filter of the Ids, so lookups
  and upserts read little. ``DW_INSERT`` and ``loaded_from`` tell the landing time
  and the name of the file that wrote a row.
* ``loads``: what each load changed since the table was created, one folder
  ``load_seq=N`` for each. ``change`` says whether a row replaces the stored rows of
  its Id, is inserted beside them, or only deletes them. The loads are kept, so each
  can be taken back and every version of a vote can be listed.
* ``staging_votes``: the audit layer, one row per parsed line: the six raw
  strings, the malformed flag, rank, status and reasons, partitioned by batch
  (file) so that a reload of one file replaces only its own partition. The
  raw layer ``staging_votes_load`` is a view of its raw columns.
* ``load_log``: one row per load attempt (append only).
* ``held_files``: files that were held back, with their failed and total records.
* ``malformed_lines``: quarantined lines that are not one JSON object.

Written files are never changed. A small file in ``_layout`` names the folders that make
up the votes, and the catalog's ``votes`` is a view over exactly these. Every change writes
new folders first and is published by the next such file and view. If it stops before
that, the votes are as they were. The loads of several files are written together; a mark
beside the layout file then publishes one after another, so a stop leaves whole files.
One process at a time may write to a warehouse.

Loads are merged when the votes are read. Their Ids are broadcast for that, so reading
never shuffles the stored votes. Once the loads hold more rows than may be
broadcast, they are folded: the key ranges they touch are written anew.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.functions.sql_functions import register_sql_functions
from tallyforge.functions.values import naive_timestamp
from tallyforge.operators.merge import VERSION_COLUMNS, row_versions
from tallyforge.plans.views import merged_votes_sql
from tallyforge.schema import COLUMN_NAMES, DEFAULT_RANGE_WIDTH, KEY, VOTE_COLUMNS
from tallyforge.session import file_system, list_dir_names, path_exists, small_table, write_text

LOAD_LOG_SCHEMA = ("run_id bigint, file_name string, started_at timestamp_ntz, "
                   "ended_at timestamp_ntz, status string, message string")
# Columns that describe a stored row's load, and names that merged loads need.
LOAD_COLUMNS = {"DW_INSERT": T.TimestampNTZType(), "loaded_from": T.StringType()}
MERGE_NAMES = {"last_seq", "found"}


def table_schemas(columns: dict[str, T.DataType]) -> dict[str, str]:
    """Declared schemas of the stored tables (partition columns last) for votes with ``columns``.

    With them, a table that a batch left without data files reads as empty, and files
    written before a column was added have nulls there.
    """
    typed = ", ".join(f"{c} {kind.simpleString()}" for c, kind in (columns | LOAD_COLUMNS).items())
    raw = ", ".join(f"{c} string" for c in columns)
    audit = f"line_no bigint, {raw}, rn bigint, staging_status string, error_description string"
    return {
        "votes": f"{typed}, part bigint, id_range bigint",
        "loads": f"{typed}, change string, load_seq bigint",
        "staging_votes": f"{audit}, is_malformed boolean, file_name string",
        "malformed_lines": "line_no bigint, landed_at timestamp_ntz, line string, file_name string",
        "held_files": "file_name string, landed_at timestamp_ntz, failed bigint, total bigint",
        "id_sketches": "ids binary, load_seq bigint",
        "archive_lines_load": f"member_name string, line_no bigint, {raw}, is_malformed boolean, archive_name string",
        "archive_audit": f"member_name string, {audit}, archive_name string",
    }


# Catalog name of each stored table.
CATALOG_TABLES = {"votes": "votes_files", "loads": "votes_loads", "staging_votes": "staging_votes",
                  "load_log": "load_log", "malformed_lines": "malformed_lines", "held_files": "held_files"}
LOAD_LOG_STRUCT = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("message", T.StringType())])

# So many rows of loads may wait to be folded: their Ids are broadcast when votes are read.
MAX_WAITING_ROWS = 1_000_000
# A list of at most so many Ids is looked up by the Bloom filters, a longer one by a join.
FILTERED_IDS = 1_000
BLOOM_FILTER = {"parquet.bloom.filter.enabled#Id": "true", "parquet.bloom.filter.adaptive.enabled": "true",
                "parquet.bloom.filter.fpp#Id": "0.001"}
DELETE, INSERT, REPLACE = "delete", "insert", "replace"


@dataclass(frozen=True)
class Load:
    """One load: its number, what it loaded, its rows, and whether it was taken back."""

    number: int
    source: str | None
    rows: int
    retracted: bool = False


@dataclass(frozen=True)
class Layout:
    """The folders that make up the votes table.

    ``parts`` gives the part that holds each key range, ``first_part`` the one that the
    table was created with, and ``folded`` the last load that the parts include. ``added``
    are the columns that votes have besides the declared ones, with their types. Loads
    after ``unmarked`` count only once they have a mark.
    """

    number: int = 0
    range_width: int = DEFAULT_RANGE_WIDTH
    first_part: int = 0
    parts: dict[int, int] = field(default_factory=dict)
    loads: tuple[Load, ...] = ()
    folded: int = 0
    added: dict[str, str] = field(default_factory=dict)
    unmarked: int | None = None

    def waiting(self) -> list[Load]:
        """Loads to merge when the votes are read."""
        return [load for load in self.loads if load.number > self.folded and not load.retracted]

    def stored_sql(self) -> str:
        """The condition for rows of the current parts, over their partition columns."""
        ranges = sorted(self.parts)
        # Neighbouring ranges of one part make one condition.
        runs = groupby(enumerate(ranges), lambda item: (self.parts[item[1]], item[1] - item[0]))
        spans = [(part, [r for _, r in run]) for (part, _), run in runs]
        return " OR ".join(f"part = {part} AND id_range BETWEEN {run[0]} AND {run[-1]}"
                           for part, run in spans) or "false"

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Layout:
        stored = json.loads(text)
        return cls(**{**stored, "parts": {int(r): part for r, part in stored["parts"].items()},
                      "loads": tuple(Load(**load) for load in stored["loads"])})


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str = "blog_analysis",
                 range_width: int | None = None, max_waiting_rows: int = MAX_WAITING_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.max_waiting_rows = max_waiting_rows
        self.layout = Layout(range_width=int(range_width or DEFAULT_RANGE_WIDTH))
        self._width_given = range_width is not None
        self._made_parts: set[int] = set()  # folded parts that this object wrote

    # ---- paths -----------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def votes_path(self) -> str:
        return self.path("votes")

    @property
    def range_width(self) -> int:
        return self.layout.range_width

    @property
    def columns(self) -> dict[str, T.DataType]:
        """The columns of a vote with their types, added ones last."""
        return VOTE_COLUMNS | {name: T.DataType.fromDDL(kind) for name, kind in self.layout.added.items()}

    @property
    def schemas(self) -> dict[str, str]:
        return table_schemas(self.columns)

    # ---- namespace -------------------------------------------------------
    @classmethod
    def open(cls, spark: SparkSession, root: str, **kw) -> Warehouse:
        """Open (or create) a warehouse and register its tables, views and SQL functions."""
        wh = cls(spark, root, **kw)
        wh._load_layout()
        wh.register_tables()
        register_sql_functions(spark, wh.database)
        if path_exists(spark, wh.path("_views")):
            for row in spark.read.json(wh.path("_views")).collect():
                spark.sql(row["ddl"])
        return wh

    def _load_layout(self) -> None:
        names = list_dir_names(self.spark, self.path("_layout"))
        numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
        if not numbers:
            return
        text = self.spark.read.text(f"{self.path('_layout')}/{max(numbers)}.json", wholetext=True).first()[0]
        stored = Layout.from_json(text)
        if self._width_given and stored.range_width != self.range_width:
            raise ValueError(f"votes table is laid out with range width {stored.range_width}, "
                             f"not {self.range_width}")
        if stored.unmarked is not None:
            marks = [name for name in names if re.fullmatch(rf"{stored.number}\.load=\d+", name)]
            last = max([stored.unmarked, *_numbers(marks)])
            stored = replace(stored, unmarked=None, loads=tuple(x for x in stored.loads if x.number <= last))
        self.layout = stored

    def _publish(self, **changes) -> None:
        """Make a changed layout the current one, and the catalog's ``votes`` a view of it."""
        self._store_layout(**changes)
        if self.spark.catalog.tableExists(f"{self.database}.{CATALOG_TABLES['loads']}"):
            self._refresh("votes")
            self._refresh("loads")
            self._define_votes_view()

    def _store_layout(self, **changes) -> None:
        self.layout = replace(self.layout, number=self.layout.number + 1, **changes)
        write_text(self.spark, f"{self.path('_layout')}/{self.layout.number}.json", self.layout.to_json())

    def _define_votes_view(self) -> None:
        stored = f"(SELECT * FROM {self.table_name(CATALOG_TABLES['votes'])} WHERE {self.layout.stored_sql()})"
        numbers = ", ".join(str(load.number) for load in self.layout.waiting())
        loads = numbers and (f"(SELECT * FROM {self.table_name(CATALOG_TABLES['loads'])} "
                             f"WHERE load_seq IN ({numbers}))")
        self._create_view("votes", merged_votes_sql(stored, loads, [*self.columns, "DW_INSERT"],
                                                    broadcast=self._few_waiting()))

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.path('_catalog')}'")

    def table_name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _create_view(self, name: str, select_sql: str) -> str:
        ddl = f"CREATE OR REPLACE VIEW {self.table_name(name)} AS {select_sql}"
        self.spark.sql(ddl)
        return ddl

    def define_view(self, name: str, select_sql: str) -> None:
        """Create or replace a stored view and record its definition."""
        ddl = self._create_view(name, select_sql)
        (self.spark.createDataFrame([(name, ddl)], "name string, ddl string")
         .write.mode("overwrite").json(f"{self.path('_views')}/name={name}"))

    def register_tables(self) -> None:
        """Catalog tables over the stored folders, declared with their schemas.

        The tables are not declared partitioned, so every read lists the
        folder and sees what was written since; the declared schema lets an
        empty table read as empty. ``votes`` is a view of the current votes, and
        the raw layer is a view of the audit layer.
        """
        self.ensure_namespace()
        for table, name in CATALOG_TABLES.items():
            done = (self.has_votes() if table in ("votes", "loads")
                    else path_exists(self.spark, self.path(table)))
            if done:
                schema = self.schemas.get(table, LOAD_LOG_SCHEMA)
                self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
                self.spark.sql(f"CREATE TABLE {self.table_name(name)} ({schema}) "
                               f"USING parquet LOCATION '{self.path(table)}'")
        if self.has_votes():
            self._define_votes_view()
        if path_exists(self.spark, self.path("staging_votes")):
            raw = ", ".join(["file_name", "line_no", *self.columns, "is_malformed"])
            self.define_view("staging_votes_load",
                             f"SELECT {raw} FROM {self.table_name('staging_votes')}")

    def attach_votes(self, path: str) -> None:
        """Let the catalog's ``votes`` stand for the Parquet table at ``path``, without a copy."""
        self.ensure_namespace()
        self.define_view("votes", f"SELECT {', '.join(COLUMN_NAMES)} FROM parquet.`{path}`")

    def _refresh(self, table: str) -> None:
        name = f"{self.database}.{CATALOG_TABLES.get(table, table)}"
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)

    # ---- votes table -----------------------------------------------------
    def has_votes(self) -> bool:
        """True once the votes table was completely created."""
        return self.layout.number > 0

    def id_range(self, id_col: str = KEY) -> Column:
        """floor(Id / W), exact for every 64-bit Id (whole-number division, which rounds towards 0).

        Rows without an Id, which only a column map can make, are in range 0.
        """
        key, width = F.col(id_col), F.lit(self.range_width).cast("bigint")
        below = F.when(key % width < 0, F.lit(1)).otherwise(F.lit(0))
        return F.coalesce(F.call_function("div", key, width) - below, F.lit(0)).cast("bigint")

    def _stored_form(self, rows: DataFrame, *further: str) -> DataFrame:
        """The stored columns of ``rows`` in their types; those that ``rows`` lacks are null."""
        return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
                             for c, kind in (self.columns | LOAD_COLUMNS).items()], *further)

    def _laid_out(self, df: DataFrame, full: bool = False) -> DataFrame:
        """Rows with id_range, grouped into write tasks by range and sorted by date.

        ``full`` range-partitions on (id_range, CreationDate, Id): a crowded
        range is split over consecutive tasks, so its files read in name order
        are sorted. Otherwise the rebalance hint is used: no sampling pass, and
        adaptive execution still splits a crowded range; each file is sorted.
        """
        df = self._stored_form(df).withColumn("id_range", self.id_range())
        grouped = (df.repartitionByRange("id_range", "CreationDate", "Id") if full
                   else df.hint("rebalance", "id_range"))
        return grouped.sortWithinPartitions("id_range", "CreationDate", "Id")

    def _write_part(self, rows: DataFrame, full: bool = False) -> tuple[int, list[int]]:
        """Store ``rows`` as a new part of the votes table; its number and its key ranges."""
        part = _next_number(list_dir_names(self.spark, self.votes_path))
        folder = f"{self.votes_path}/part={part}"
        (self._laid_out(rows, full).write.options(**BLOOM_FILTER).mode("errorifexists")
         .partitionBy("id_range").parquet(folder))
        return part, _numbers(list_dir_names(self.spark, folder))

    def create_votes(self, rows: DataFrame, ordered: bool = False, range_width: int | None = None) -> None:
        """Create the votes table from ``rows`` when it does not exist yet.

        ``ordered`` range-partitions the write so that the files of a crowded
        range, read in name order, are sorted as a whole; otherwise each file is
        sorted and no sampling pass over ``rows`` is needed.
        """
        if self.has_votes():
            return
        if range_width:
            self.layout = replace(self.layout, range_width=int(range_width))
        part, ranges = self._write_part(rows, full=ordered)
        fs, path = file_system(self.spark, self.root)
        fs.mkdirs(path(self.path("loads")))
        self._publish(first_part=part, parts=dict.fromkeys(ranges, part))
        self.register_tables()

    def add_columns(self, columns: dict[str, str]) -> None:
        """Add columns to the votes, each a name with an SQL type: null in every row so far.

        No stored file is written anew. Later loads read the JSON key of the same name,
        which may be missing; a value that isn't valid for the type fails its line. Adding
        a column again does nothing, unless its type differs.
        """
        added = {name: T.DataType.fromDDL(kind).simpleString() for name, kind in columns.items()}
        fields = T.StructType.fromDDL(", ".join(table_schemas(VOTE_COLUMNS).values()))
        taken = {name.lower() for name in (*fields.fieldNames(), *MERGE_NAMES, *self.layout.added)}
        for name, kind in added.items():
            if self.layout.added.get(name) == kind:
                continue
            if name.lower() in taken or not re.fullmatch(r"(?!typed_|valid_)[A-Za-z][A-Za-z0-9_]*", name):
                raise ValueError(f"the votes can't have a further column {name!r} of type {kind}")
            taken.add(name.lower())
        if not self.has_votes():
            self.layout = replace(self.layout, added=self.layout.added | added)
        elif added.items() - self.layout.added.items():
            self._store_layout(added=self.layout.added | added)
            self.register_tables()

    def stored(self) -> DataFrame:
        """The current key ranges, without the loads that wait to be folded."""
        return self.read("votes").where(self.layout.stored_sql())

    def read_ranges(self, ranges: Iterable[int], parts: dict[int, int] | None = None) -> DataFrame:
        """Stored rows of the given key ranges only: just their folders are listed and read."""
        parts = self.layout.parts if parts is None else parts
        paths = [f"{self.votes_path}/part={parts[r]}/id_range={r}" for r in sorted(set(ranges)) if r in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schemas["votes"])
        return (self.spark.read.schema(self.schemas["votes"]).option("basePath", self.votes_path)
                .parquet(*paths))

    def touched_ranges(self, rows: DataFrame) -> list[int]:
        """Distinct key ranges of ``rows``: at most one value per stored range."""
        return [r[0] for r in rows.select(self.id_range().alias("r")).distinct().collect()]

    def votes(self, stamped: bool = False) -> DataFrame:
        """The current votes: stored rows with all loads since applied."""
        cols = [*self.columns, "DW_INSERT"] if stamped else self.columns
        return self._with_loads(self.stored(), self.loads()).select(*cols)

    def versions_of(self, ids: DataFrame) -> DataFrame:
        """Every row of the Ids in ``ids`` that is stored or waits to be folded: Id, CreationDate,
        ``change`` and ``load_seq``, which is 0 for stored rows. Only their key ranges are read."""
        columns = [KEY, "CreationDate", "change", "load_seq"]
        stored = self.read_ranges(self.touched_ranges(ids)).withColumns(
            {"change": F.lit(INSERT), "load_seq": F.lit(0).cast("bigint")})
        return stored.select(*columns).unionByName(self.loads().select(*columns)).join(ids.select(KEY), KEY, "left_semi")

    def lookup(self, ids: DataFrame | Iterable[int]) -> DataFrame:
        """The votes of the given Ids, and one row with ``found`` false for each Id without any.

        Only key ranges that can hold one of the Ids are read. Within them, a short list
        also skips the parts of files whose Bloom filters have none of the Ids.
        """
        ids = _id_table(self.spark, ids).distinct()
        listed = [r[0] for r in ids.limit(FILTERED_IDS + 1).collect()]
        stored, loads = self.read_ranges(self.touched_ranges(ids)), self.loads()
        if len(listed) <= FILTERED_IDS:
            stored, loads = (rows.where(F.col(KEY).isin(listed)) for rows in (stored, loads))
        votes = self._with_loads(stored, loads).select(*self.columns, F.lit(True).alias("found"))
        return ids.join(votes, KEY, "left").select(*self.columns, F.coalesce("found", F.lit(False)).alias("found"))

    def point_lookup(self, key: int) -> DataFrame:
        """Rows with Id = key; of the stored ranges, only the one that can hold it is read."""
        found = F.col(KEY) == F.lit(key)
        stored = self.read_ranges([int(key) // self.range_width]).where(found)
        return self._with_loads(stored, self.loads().where(found)).select(*self.columns)

    # ---- loads -----------------------------------------------------------
    def loads(self, loads: list[Load] | None = None) -> DataFrame:
        """Rows of ``loads``, by default of all that wait to be folded, with the number of their load."""
        loads = [load for load in (self.layout.waiting() if loads is None else loads) if load.rows]
        if not loads:
            return self.spark.createDataFrame([], self.schemas["loads"]).limit(0)
        return (self.spark.read.schema(self.schemas["loads"]).option("basePath", self.path("loads"))
                .parquet(*[f"{self.path('loads')}/load_seq={load.number}" for load in loads]))

    def _few_waiting(self) -> bool:
        """Whether the Ids of the loads that wait to be folded may be broadcast."""
        return sum(load.rows for load in self.layout.waiting()) <= self.max_waiting_rows

    def _with_loads(self, stored: DataFrame, loads: DataFrame, broadcast: bool | None = None) -> DataFrame:
        """``stored`` rows with ``loads`` applied one after another. An Id's rows depend
        on no other Id, so both sides may be cut to the same Ids first."""
        broadcast = self._few_waiting() if broadcast is None else broadcast
        return self.spark.sql(merged_votes_sql("{stored}", "{loads}", [*self.columns, *LOAD_COLUMNS], broadcast),
                              stored=stored, loads=loads)

    def append_load(self, ready: DataFrame, stamp=None, source: str | None = None) -> None:
        """Replace all current rows of the Ids in ``ready`` by its rows, all or none of them.

        No stored file is read or rewritten, unless too many rows wait to be folded by
        now. Rows may have a ``change`` of their own: ``delete`` removes the current rows
        of the Id and adds none, ``insert`` adds a row and removes none. ``source`` names
        what is loaded, so that it can be taken back.
        """
        number = self._next_load()
        counted = Observation()
        (self._load_form(ready.withColumns({"DW_INSERT": naive_timestamp(stamp), "loaded_from": F.lit(source)}))
         .observe(counted, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").parquet(f"{self.path('loads')}/load_seq={number}"))
        self._publish(loads=(*self.layout.loads, Load(number, source, counted.get.get("rows", 0))))
        if not self._few_waiting():
            self.fold_loads()

    def append_loads(self, ready: DataFrame, files: list[tuple[str, dt.datetime]]) -> None:
        """Load ``files``, given as names with their landing times, one after another.

        ``ready`` holds the rows of all of them, each with its ``file_name``. The result is
        that of :meth:`append_load` for each file in turn, but one job writes all rows, and
        the stored votes are folded once at most. A file may be listed more than once.
        """
        first = self._next_load()
        numbered = small_table(
            self.spark, [(name, stamp, number) for number, (name, stamp) in enumerate(files, first)],
            "loaded_from string, DW_INSERT timestamp_ntz, load_seq bigint")
        rows = ready.join(F.broadcast(numbered), F.col("file_name") == F.col("loaded_from"))
        counted = Observation()
        (self._load_form(rows, "load_seq").observe(counted, F.count(F.lit(1)).alias("rows"))
         .write.mode("append").partitionBy("load_seq").parquet(self.path("loads")))
        written = set(_numbers(list_dir_names(self.spark, self.path("loads"))))
        loads = [Load(number, name, int(number in written)) for number, (name, _) in enumerate(files, first)]
        if len(files) == 1:
            counts = {first: counted.get.get("rows", 0)}
        else:
            counts = dict(self.loads(loads).groupBy("load_seq").count().collect())  # one row for each load
        self._publish_in_turn([replace(load, rows=counts.get(load.number, 0)) for load in loads])
        if not self._few_waiting():
            self.fold_loads()

    def _publish_in_turn(self, loads: list[Load]) -> None:
        """Let written ``loads`` count, each from the moment that it has its mark."""
        before = self.layout
        self._store_layout(loads=(*before.loads, *loads), unmarked=loads[0].number - 1)
        self.layout = replace(before, number=self.layout.number)
        fs, path = file_system(self.spark, self.root)
        for load in loads:
            fs.createNewFile(path(f"{self.path('_layout')}/{self.layout.number}.load={load.number}"))
            self.layout = replace(self.layout, loads=(*self.layout.loads, load))
        self._publish()

    def _next_load(self) -> int:
        """A number above those of all loads; a load without rows has no folder."""
        written = _next_number(list_dir_names(self.spark, self.path("loads")))
        return max([written, *(load.number + 1 for load in self.layout.loads)])

    def _load_form(self, ready: DataFrame, *further: str) -> DataFrame:
        change = F.col("change") if "change" in ready.columns else F.lit(REPLACE)
        return self._stored_form(ready.withColumn("change", change), "change", *further)

    def delete_votes(self, ids: DataFrame | Iterable[int]) -> None:
        """Remove the votes with the given Ids. They stay away until a later load brings them back."""
        ids = _id_table(self.spark, ids).distinct().withColumn("change", F.lit(DELETE))
        self.append_load(ids.select(*[F.col(c) if c == KEY else F.lit(None).alias(c) for c in self.columns],
                                    "change"), source="deletion")

    def upsert(self, ready: DataFrame, stamp=None, source: str | None = None) -> None:
        """Like :meth:`append_load`, and write the key ranges that hold these Ids anew at once."""
        self.append_load(ready, stamp, source)
        self.fold_loads()

    def fold_loads(self) -> None:
        """Write all loads into the key ranges they touch, so that reads have none to merge.

        Only these ranges are listed, read and written; their list is small.
        """
        waiting = self.layout.waiting()
        if not waiting:
            return
        loads = self.loads()
        touched = self.touched_ranges(loads)
        self._replace_ranges(touched, self._with_loads(self.read_ranges(touched), loads),
                             folded=waiting[-1].number)

    def _replace_ranges(self, ranges: list[int], rows: DataFrame, **changes) -> None:
        """Publish ``rows`` as the new content of the given key ranges."""
        part, written = self._write_part(rows)
        self._made_parts.add(part)
        kept = {r: p for r, p in self.layout.parts.items() if r not in set(ranges)}
        self._publish(parts=kept | dict.fromkeys(written, part), **changes)
        fs, path = file_system(self.spark, self.root)
        for old in self._made_parts.difference(self.layout.parts.values(), [part]):
            fs.delete(path(f"{self.votes_path}/part={old}"), True)
            self._made_parts.remove(old)

    def retract_load(self, source: str) -> None:
        """Take back what was loaded from ``source``, as if it had never been loaded.

        Ids that it wrote last get back the rows they had before, and those that a later
        load wrote keep theirs. If the load waits to be folded, it is only left out from
        now on. Else the key ranges it touched are built again from the first rows and
        the other loads.
        """
        gone = [load for load in self.layout.loads if load.source == source and not load.retracted]
        if not gone:
            raise FileNotFoundError(f"nothing loaded from {source!r}")
        loads = tuple(replace(load, retracted=load.retracted or load in gone) for load in self.layout.loads)
        folded = [load for load in gone if load.number <= self.layout.folded]
        if not folded:
            return self._publish(loads=loads)
        touched = self.touched_ranges(self.loads(folded))
        others = self.loads([load for load in loads if load.number <= self.layout.folded and not load.retracted])
        rows = self._with_loads(self.read_ranges(touched, self._first_parts()),
                                others.where(self.id_range().isin(touched)), broadcast=False)
        self._replace_ranges(touched, rows, loads=loads)

    def _first_parts(self) -> dict[int, int]:
        folder = f"{self.votes_path}/part={self.layout.first_part}"
        return dict.fromkeys(_numbers(list_dir_names(self.spark, folder)), self.layout.first_part)

    def version_history(self) -> DataFrame:
        """Every row the votes table ever held, with the loads that wrote and replaced it."""
        first = self.read("votes").where(F.col("part") == self.layout.first_part)
        loads = self.loads([load for load in self.layout.loads if not load.retracted])
        return row_versions(first, loads).select(*self.columns, *VERSION_COLUMNS)

    def summarise_loads(self, sketch_bits: int = 16) -> None:
        """Store a sketch of the distinct Ids of each load, and of the first rows as load 0.

        Only loads without a sketch are read. Sketches can be united, so the Ids of all
        loads up to any are counted without their rows, with an error of about 0.4%.
        """
        done = set(_numbers(list_dir_names(self.spark, self.path("id_sketches"))))
        rows = self.loads([load for load in self.layout.loads if load.number not in done and not load.retracted])
        rows = rows.where(F.col("change") != DELETE).select(KEY, "load_seq")
        if 0 not in done:
            first = self.read("votes").where(F.col("part") == self.layout.first_part)
            rows = rows.unionByName(first.select(KEY, F.lit(0).cast("bigint").alias("load_seq")))
        (rows.groupBy("load_seq").agg(F.hll_sketch_agg(KEY, F.lit(sketch_bits)).alias("ids"))
         .write.mode("append").partitionBy("load_seq").parquet(self.path("id_sketches")))

    # ---- batch layers ----------------------------------------------------
    def write_partitioned(self, table: str, df: DataFrame, by: str) -> None:
        """Replace the partitions of ``table`` present in ``df`` (one per batch)."""
        (df.hint("rebalance", by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(by).parquet(self.path(table)))
        self._refresh(table)

    def read_partitions(self, table: str, column: str, values: Iterable[str]) -> DataFrame:
        """Rows of some partitions of ``table``, listing only these partitions' folders.

        Partition folder names carry %-escaped values; one listing of the
        table's top folder maps the values to their folders.
        """
        prefix, values = f"{column}=", set(values)
        paths = [f"{self.path(table)}/{name}" for name in list_dir_names(self.spark, self.path(table))
                 if name.startswith(prefix) and unquote(name[len(prefix):]) in values]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return (self.spark.read.schema(self.schemas[table]).option("basePath", self.path(table))
                .parquet(*paths))

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in self.schemas:
            reader = reader.schema(self.schemas[table])
        elif table == "load_log":
            reader = reader.schema(LOAD_LOG_STRUCT)
        return reader.parquet(self.path(table))

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))
        self._refresh(table)


def _numbers(names: list[str]) -> list[int]:
    """The numbers in folder names like ``id_range=5``."""
    return [int(name.split("=", 1)[1]) for name in names if "=" in name]


def _next_number(names: list[str]) -> int:
    return max(_numbers(names), default=0) + 1


def _id_table(spark: SparkSession, ids: DataFrame | Iterable[int]) -> DataFrame:
    """One column ``Id`` without nulls."""
    if not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(int(i),) for i in ids], "Id bigint")
    return ids.select(F.col(KEY).cast("bigint").alias(KEY)).where(F.col(KEY).isNotNull())
