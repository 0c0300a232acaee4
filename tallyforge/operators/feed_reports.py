"""Reports over landed feed files and what loading them changes.

The "what changes" reports use the net effect of loading every file in
order (:func:`tallyforge.operators.merge.apply_batches`), which equals the
table a file-by-file load leaves, without writing anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.values import FLAG_NAMES
from tallyforge.operators.audit import TYPED_PREFIX, add_typed_values
from tallyforge.operators.merge import apply_batches, replaced_rows
from tallyforge.operators.outliers import weekly_counts
from tallyforge.schema import COLUMN_NAMES, DUPLICATE, FAILED, KEY, READY, REASONS
from tallyforge.sources.jsonl import is_blank, json_text, parse_key_maps


def _unpivot(df: DataFrame, keys: list[str], pairs: dict[str, list[str]], name_col: str,
             value_cols: list[str]) -> DataFrame:
    """Turn one row per key with several column groups into one row per group."""
    assert all(len(cols) == len(value_cols) for cols in pairs.values())
    args = ", ".join(
        f"'{label}', " + ", ".join(f"`{c}`" for c in cols) for label, cols in pairs.items())
    expr = f"stack({len(pairs)}, {args}) as ({name_col}, {', '.join(value_cols)})"
    return df.selectExpr(*[f"`{k}`" for k in keys], expr)


def invalid_value_profile(parsed: DataFrame) -> DataFrame:
    """Per file and column: absent, valid and invalid value counts.

    Counted in one aggregation per file, then unpivoted (18 sums per file).
    """
    t = add_typed_values(parsed)
    aggs = []
    for c in COLUMN_NAMES:
        raw = F.col(c)
        valid = F.col(TYPED_PREFIX + c).isNotNull()
        aggs += [F.count(F.when(raw.isNull(), 1)).alias(f"{c}__absent"),
                 F.count(F.when(raw.isNotNull() & valid, 1)).alias(f"{c}__valid"),
                 F.count(F.when(raw.isNotNull() & ~valid, 1)).alias(f"{c}__invalid")]
    per_file = t.groupBy("file_name").agg(*aggs)
    pairs = {c: [f"{c}__absent", f"{c}__valid", f"{c}__invalid"] for c in COLUMN_NAMES}
    out = _unpivot(per_file, ["file_name"], pairs, "column_name", ["absent", "valid", "invalid"])
    return out.select("file_name", "column_name", *[F.col(c).cast("bigint") for c in
                                                    ["absent", "valid", "invalid"]])


def rejection_reasons(audit: DataFrame) -> DataFrame:
    """Per file, audit rows carrying each reason (rows with several count under each)."""
    reasons = F.split(F.col("error_description"), "; ")
    aggs = [F.count(F.when(F.array_contains(reasons, r), 1)).alias(f"r{i}")
            for i, r in enumerate(REASONS)]
    per_file = audit.groupBy("file_name").agg(*aggs)
    pairs = {r: [f"r{i}"] for i, r in enumerate(REASONS)}
    out = _unpivot(per_file, ["file_name"], pairs, "reason", ["row_count"])
    return out.where(F.col("row_count") > 0).select(
        "file_name", "reason", F.col("row_count").cast("bigint"))


def late_votes(ready: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Ready lines whose landing day is at least ``min_lag_days`` after their vote day."""
    lag = F.datediff(F.to_date("landed_at"), F.to_date("CreationDate")).cast("bigint")
    return (ready.withColumn("lag_days", lag).where(F.col("lag_days") >= min_lag_days)
            .select("file_name", "line_no", "Id", "CreationDate", "landed_at", "lag_days"))


def undeclared_keys(feed_lines: DataFrame) -> DataFrame:
    """Keys outside the declared schema (case-sensitive), per file."""
    maps = parse_key_maps(feed_lines.select("file_name", "line_no", "line"), keep=["file_name", "line_no"])
    entries = maps.select("file_name", "line_no", F.explode("fields").alias("key_name", "value"))
    declared = F.lit(COLUMN_NAMES)
    extra = entries.where(~F.array_contains(declared, F.col("key_name")))
    # A JSON null has no text in the map; its JSON text is "null".
    length = F.coalesce(F.length(json_text(F.col("value"))), F.lit(4))
    by_line = extra.groupBy("file_name", "line_no", "key_name").agg(F.max(length).alias("length"))
    return (by_line.groupBy("file_name", "key_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"),
                 F.max("length").cast("bigint").alias("max_value_length")))


def lost_votes(audit: DataFrame, files: DataFrame, history: DataFrame) -> DataFrame:
    """Valid lines whose Id is ready neither in their file nor in a later one, per file and Id.

    An invalid line with the same raw Id outranked them. ``in_votes_table`` tells whether
    the loaded table has an older version of the vote. ``audit`` holds the typed values.
    """
    valid = reduce(lambda a, b: a & b, [F.col(flag) for flag in FLAG_NAMES.values()])
    per_file = (audit.where(valid).join(files, "file_name")
                .groupBy(F.col(TYPED_PREFIX + "Id").alias("Id"), "file_name", "load_order")
                .agg(F.count(F.lit(1)).alias("valid_lines"),
                     F.max(F.when(F.col("staging_status") == READY, F.col("load_order"))).alias("ready")))
    # One row for each file that sends the Id.
    last_ready = F.max("ready").over(Window.partitionBy("Id"))
    lost = (per_file.withColumn("last_ready", last_ready)
            .where(F.coalesce("last_ready", F.lit(0)) < F.col("load_order")))
    stored = (history.select("Id").join(lost.select("Id").distinct(), "Id", "left_semi")
              .distinct().withColumn("stored", F.lit(True)))
    return lost.join(stored, "Id", "left").select(
        "file_name", "Id", "valid_lines",
        F.coalesce("stored", F.col("last_ready").isNotNull()).alias("in_votes_table"))


def ready_with_order(audit: DataFrame, files: DataFrame) -> DataFrame:
    """Ready rows, typed, with their file's landed_at and load_order."""
    t = add_typed_values(audit.where(F.col("staging_status") == READY))
    return (t.join(files, "file_name")
            .select(*[F.col(TYPED_PREFIX + c).alias(c) for c in COLUMN_NAMES],
                    "file_name", "line_no", "landed_at", "load_order"))


def load_reconciliation(feed_lines: DataFrame, audit: DataFrame, history: DataFrame,
                        files: DataFrame) -> DataFrame:
    """Per file: lines, blanks, records, malformed, statuses, inserted, replaced."""
    line_stats = feed_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank(F.col("line")), 1)).alias("blank_lines"))
    s = F.col("staging_status")
    audit_stats = audit.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_malformed"), 1)).alias("malformed"),
        F.count(F.when(s == FAILED, 1)).alias("failed"),
        F.count(F.when(s == DUPLICATE, 1)).alias("duplicate"),
        F.count(F.when(s == READY, 1)).alias("ready"))
    ready = ready_with_order(audit, files).select("Id", "file_name", "load_order")
    first_ready = ready.groupBy("Id").agg(F.min("load_order").alias("_first"))
    stored = (history.select("Id").join(ready.select("Id").distinct(), "Id", "left_semi")
              .distinct().withColumn("_in_history", F.lit(True)))
    judged = (ready.join(first_ready, "Id").join(stored, "Id", "left")
              .withColumn("_existed", F.coalesce("_in_history", F.lit(False))
                          | (F.col("_first") < F.col("load_order"))))
    move_stats = judged.groupBy("file_name").agg(
        F.count(F.when(~F.col("_existed"), 1)).alias("inserted"),
        F.count(F.when(F.col("_existed"), 1)).alias("replaced"))
    counts = ["lines", "blank_lines", "records", "malformed", "failed", "duplicate", "ready",
              "inserted", "replaced"]
    out = (line_stats.join(audit_stats, "file_name", "left")
           .join(move_stats, "file_name", "left"))
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in counts])


def net_effect(history: DataFrame, audit: DataFrame, files: DataFrame) -> DataFrame:
    """The votes table after loading every landed file in order."""
    ready = ready_with_order(audit, files)
    final, _ = apply_batches(history.select(*COLUMN_NAMES), ready)
    return final


def net_change(history: DataFrame, audit: DataFrame, files: DataFrame
               ) -> tuple[DataFrame, DataFrame]:
    """(stored rows that loading replaces, ready rows that survive).

    Only Ids with a ready row can change, so every "what changes" report is
    computed from these two sides instead of the whole table before and after.
    The replaced side is a semi join of the table with the ready Ids, which
    adaptive execution broadcasts when the ready Ids are small.
    """
    ready = ready_with_order(audit, files)
    _, winners = apply_batches(history.select(*COLUMN_NAMES), ready)
    replaced = history.select(*COLUMN_NAMES).join(ready.select("Id").distinct(), "Id", "left_semi")
    return replaced, winners.select(*COLUMN_NAMES)


def change_capture(replaced: DataFrame, winners: DataFrame) -> DataFrame:
    """Per Id whose bag of rows differs: insert/update and row counts.

    Bags are compared with signed counts per distinct whole row (nulls equal
    to nulls): +1 for each stored row before, -1 for each after. Ids without
    a ready row keep their rows and are not looked at.
    """
    before = replaced.select(*COLUMN_NAMES).withColumn("_side", F.lit(1))
    after = winners.select(*COLUMN_NAMES).withColumn("_side", F.lit(-1))
    per_row = (before.unionByName(after).groupBy(*COLUMN_NAMES)
               .agg(F.sum("_side").alias("_diff"),
                    F.count(F.when(F.col("_side") == 1, 1)).alias("_b"),
                    F.count(F.when(F.col("_side") == -1, 1)).alias("_a")))
    per_id = per_row.groupBy("Id").agg(
        F.sum("_b").cast("bigint").alias("rows_before"),
        F.sum("_a").cast("bigint").alias("rows_after"),
        F.max(F.abs("_diff")).alias("_max_diff"))
    return (per_id.where(F.col("_max_diff") > 0)
            .select("Id", F.when(F.col("rows_before") == 0, F.lit("insert"))
                    .otherwise(F.lit("update")).alias("change_type"),
                    "rows_before", "rows_after"))


def weeks_changed(history: DataFrame, replaced: DataFrame, winners: DataFrame) -> DataFrame:
    """Weeks whose vote count differs before and after loading (missing = 0).

    count_after = count_before - replaced rows + surviving ready rows, per week.
    """
    before = weekly_counts(history).select("Year", "WeekNumber",
                                           F.col("VoteCount").alias("_b"), F.lit(0).alias("_d"))
    minus = weekly_counts(replaced).select("Year", "WeekNumber", F.lit(0).alias("_b"),
                                           (-F.col("VoteCount")).alias("_d"))
    plus = weekly_counts(winners).select("Year", "WeekNumber", F.lit(0).alias("_b"),
                                         F.col("VoteCount").alias("_d"))
    both = (before.unionByName(minus).unionByName(plus).groupBy("Year", "WeekNumber")
            .agg(F.sum("_b").cast("bigint").alias("count_before"),
                 F.sum("_d").cast("bigint").alias("delta")))
    return (both.where(F.col("delta") != 0)
            .select("Year", "WeekNumber", "count_before",
                    (F.col("count_before") + F.col("delta")).alias("count_after"), "delta"))


def file_manifest(feed_lines: DataFrame, load_runs: DataFrame, files: DataFrame) -> DataFrame:
    """Landed files with size, landing time, attempts, last status and load order."""
    sizes = feed_lines.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    runs = load_runs.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(F.struct("started_at", "run_id", "status")).alias("_last"),
        F.max((F.col("status") == "SUCCEEDED").cast("int")).alias("_ok"))
    out = files.join(sizes, "file_name").join(runs, "file_name", "left")
    return out.select(
        "file_name", "landed_at", "n_lines",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_last.status").alias("last_status"),
        F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("loaded"),
        "load_order")


def first_seen(ready: DataFrame) -> DataFrame:
    """First ready line per typed Id in (landed_at, file_name, line_no) order.

    A min aggregate over a struct led by the arrival position, combined
    map-side, so a frequently re-sent Id does not gather in one task.
    """
    pos = F.struct("landed_at", "file_name", "line_no", *COLUMN_NAMES)
    first = ready.groupBy("Id").agg(F.min(pos).alias("_f"))
    return first.select(*[F.col(f"_f.{c}").alias(c) for c in COLUMN_NAMES],
                        F.col("_f.file_name").alias("file_name"),
                        F.col("_f.line_no").alias("line_no"))



def unlike_stored(votes: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """``votes`` that equal no ``stored`` row, each with what is wrong.

    ``different_columns`` names the columns whose value no stored row of the Id has. It is
    null if there is no such row, and empty if the values are only spread over several.
    Stored rows that are equal count once, so an Id that is stored very often costs little.
    """
    values = [c for c in COLUMN_NAMES if c != KEY]
    candidates = replaced_rows(stored.select(*COLUMN_NAMES), votes).distinct()
    both = votes.join(candidates.select(KEY, F.struct(*values).alias("stored")), KEY, "left")
    same = {c: F.col(c).eqNullSafe(F.col(f"stored.{c}")) for c in values}
    compared = both.groupBy(*keys, KEY).agg(
        F.count("stored").alias("rows"), F.max(F.struct(*values).eqNullSafe(F.col("stored"))).alias("found"),
        *[F.max(equal).alias(f"same_{c}") for c, equal in same.items()])
    missing = F.col("rows") == 0
    different = F.concat_ws(", ", *[F.when(~F.col(f"same_{c}"), c) for c in values])
    return compared.where(missing | ~F.col("found")).select(
        *keys, KEY, F.when(missing, "missing").otherwise("different").alias("problem"),
        F.when(~missing, different).alias("different_columns"))
