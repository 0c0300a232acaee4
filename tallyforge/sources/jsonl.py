"""JSON Lines parsing with a declared all-string schema.

A line is *well formed* when, ignoring surrounding white space, it is
exactly one JSON object. The check puts the line in an array before a closing
mark, an object that holds the line's hash, and asks for exactly these two
elements: two objects in a row, trailing text or comments, a bare ``null``, an
array, single quotes or a cut-off object all fail it. A line cannot hold its
own hash, so it cannot close the array early either. Non-string values keep
their JSON text, keys match case-sensitively and absent keys give null.
Malformed lines become all-null records flagged ``is_malformed`` instead of
failing the read.

The JSON parser would write the number ``1e3`` as ``1000.0``. Bare numbers are
therefore quoted before parsing, between two characters that Unicode keeps out
of texts, and these marks are taken off the values again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.schema import COLUMN_NAMES, RAW_SCHEMA

# Strict JSON: no single quotes, no NaN/Infinity, no comments, no unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

BLANK_PATTERN = r"^\s*$"
END_KEY = "_end"
# The stretch up to the next bare number, stepping over strings, and the number. A number
# before a colon is no value but a name without quotes, which isn't JSON, so it stays bare.
BARE_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)")
MAYBE_BARE_NUMBER = r"(?:\"\s*:|[\[,])\s*-?[0-9]"
OPEN, CLOSE = "\ufdd0", "\ufdd1"


def is_blank(line: Column) -> Column:
    """Empty or only white space (carriage returns included)."""
    return line.rlike(BLANK_PATTERN)


def _single_object(line: Column, element_type: T.DataType) -> tuple[Column, Column]:
    """The line's record, and whether the line is exactly one object."""
    quoted = F.when(line.rlike(MAYBE_BARE_NUMBER), F.regexp_replace(
        line, BARE_NUMBER, f'$1"{OPEN}$2{CLOSE}"')).otherwise(line)
    end = F.md5(line.cast("binary"))
    wrapped = F.concat(F.lit("["), quoted, F.lit(f',{{"{END_KEY}":"'), end, F.lit('"}]'))
    elements = F.from_json(wrapped, T.ArrayType(element_type), JSON_OPTIONS)
    ok = ((F.size(elements) == 2) & F.get(elements, 0).isNotNull()
          & (F.get(elements, 1)[END_KEY] == end))
    return F.get(elements, 0), F.coalesce(ok, F.lit(False))


def json_text(value: Column) -> Column:
    """A parsed value without the marks around its numbers."""
    return F.when(value.contains(OPEN), F.regexp_replace(
        value, f'"?{OPEN}([^{CLOSE}]*){CLOSE}"?', "$1")).otherwise(value)


def parse_records(lines: DataFrame, line_col: str = "line",
                  schema: T.StructType = RAW_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """One row per non-blank line: ``keep`` columns, the declared string
    columns and ``is_malformed``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    rec, well_formed = _single_object(
        F.col(line_col), T.StructType([*schema.fields, T.StructField(END_KEY, T.StringType())]))
    parsed = (lines.where(~is_blank(F.col(line_col)))
              .select(*keep, F.when(well_formed, rec).alias("_rec"),
                      (~well_formed).alias("is_malformed")))
    return parsed.select(*keep, *[json_text(F.col("_rec")[c]).alias(c) for c in schema.fieldNames()],
                         "is_malformed")


def scan_feed(feed_lines: DataFrame, columns: Iterable[str] = COLUMN_NAMES) -> DataFrame:
    """Parse landed feed lines: file_name, line_no, the raw strings of ``columns``, is_malformed."""
    return parse_records(feed_lines.select("file_name", "line_no", "line"),
                         schema=T.StructType([T.StructField(c, T.StringType()) for c in columns]),
                         keep=["file_name", "line_no"])


def parse_key_maps(lines: DataFrame, line_col: str = "line",
                   keep: list[str] | None = None) -> DataFrame:
    """Well-formed lines as ``map<string,string>`` of every key they hold.

    A key that a line repeats stands in its map as often.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    rec, ok = _single_object(F.col(line_col), T.MapType(T.StringType(), T.StringType()))
    return (lines.where(~is_blank(F.col(line_col)))
            .select(*keep, rec.alias("fields"), ok.alias("_ok"))
            .where("_ok").drop("_ok"))


def read_jsonl_files(spark: SparkSession, path: str, folders: list[str] | None = None) -> DataFrame:
    """Lines of JSON Lines files under ``path``: file_name, line_no, landed_at, line.

    ``folders`` names columns that the folders of the files give (``name=value``).

    Files of any size are read in blocks, by many tasks. A line's 1-based number is its
    place in its block plus the lines of the file's earlier blocks. landed_at is the
    file's modification time.
    """
    folders = folders or []
    schema = ", ".join(f"{name} string" for name in ["value", *folders])
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path).select(
        *folders,
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block")
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
              .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"),
        "landed_at", "line", *folders)
