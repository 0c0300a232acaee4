"""Reader for gzip-compressed tar exports of JSON Lines vote files.

Spark has no tar source, so unpacking is a small Arrow-batched Python step
that runs inside tasks, one archive at a time, where the payload is read.
Each ``.jsonl`` member becomes (member_name, line_no, line) rows, read line by line;
the JSON parsing itself stays on the JVM (:func:`tallyforge.sources.jsonl.parse_records`).
"""

from __future__ import annotations

import gzip
import tarfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.session import file_system
from tallyforge.sources.jsonl import parse_records, read_jsonl_files

MEMBER_LINES_SCHEMA = "archive_name string, member_name string, line_no bigint, line string"


def archive_lines(archives: DataFrame, batch_bytes: int = 8_000_000) -> DataFrame:
    """Unpack every archive (archive_name, payload) on the executors: one row per member line.

    Only a newline ends a line, and one at the member's end starts no further line. The
    compressed payload is all that a task holds, besides ``batch_bytes`` of lines, so a
    member may be larger than memory. An archive that can't be read to its end is an
    error. The unpacking function is a closure, so it travels to the Python workers
    by value and needs no installed copy of this package there.
    """

    def member_lines(payload: pa.Buffer) -> Iterator[tuple[str, int, str]]:
        with gzip.open(pa.BufferReader(payload)) as unzipped:
            with tarfile.open(fileobj=unzipped, mode="r|") as tar:
                for member in tar:
                    if member.isfile() and member.name.endswith(".jsonl"):
                        for number, line in enumerate(tar.extractfile(member), start=1):
                            yield member.name, number, line.removesuffix(b"\n").decode("utf-8", "replace")
            while unzipped.read(1 << 20):  # checks the rest of the file
                pass

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.string()))],
                names=["archive_name", "member_name", "line_no", "line"])

        rows, size = [], 0
        for batch in batches:
            for name, payload in zip(batch["archive_name"].to_pylist(), batch["payload"]):
                for row in member_lines(payload.as_buffer()):
                    rows.append((name, *row))
                    size += len(row[2]) + 100
                    if size >= batch_bytes:
                        yield as_batch()
                        rows, size = [], 0
        if rows:
            yield as_batch()

    # Spark bounds the batches by bytes as well as rows (maxBytesPerBatch), so a task
    # holds few large archives at a time and each is unpacked where it is read.
    return archives.select("archive_name", "payload").mapInArrow(unpack, MEMBER_LINES_SCHEMA)


def scan_archives(archives: DataFrame) -> DataFrame:
    """Vote records of all ``.jsonl`` members, parsed with the declared schema."""
    return parse_records(archive_lines(archives), keep=["archive_name", "member_name", "line_no"])


def read_archive_files(spark: SparkSession, folder: str, pattern: str = "") -> DataFrame:
    """Archives in ``folder`` and its subfolders: archive_name, their path within it, and payload.

    ``pattern`` names a file, a subfolder or a path pattern within the folder. Spark reads
    a file as one value, which may have 2 GB.
    """
    fs, path = file_system(spark, folder)
    top = fs.makeQualified(path(folder)).toString().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{folder.rstrip('/')}/{pattern}"))
    return files.select(F.expr(f"substring(path, {len(top) + 1})").alias("archive_name"),
                        F.col("content").alias("payload"))


def unpack_archives(spark: SparkSession, folder: str, target: str, pattern: str = "") -> DataFrame:
    """Write each ``.jsonl`` member of the archives in ``folder`` as a JSON Lines file under ``target``.

    The files can be loaded by path. Returns their lines with the archive, the member
    and the 1-based number of each.
    """
    names = ["archive_name", "member_name"]
    (archive_lines(read_archive_files(spark, folder, pattern)).sortWithinPartitions(*names, "line_no")
     .select("line", *names).write.partitionBy(*names).text(target))
    return read_jsonl_files(spark, target, names).select(*names, "line_no", "line")
