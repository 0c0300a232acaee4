"""Short codes for vectors, from codebooks that are learned for each part of a vector.

Vectors become integers and are cut into equal parts. Each part has a codebook of a
few entries, and a vector's code names the nearest entry of each. The entries are
moved to the mean of their parts in some rounds, in whole numbers, so every run and
every cluster gives the same codes.

The nearest entry is found by Orchard's search. Each entry has a list of the others,
nearest first. The search goes along the list of the best entry so far, and jumps to
the list of a better one when it meets it. Entries seen before are skipped. It ends
where the list is further from its owner than twice the distance to the best entry,
as the triangle inequality leaves nothing nearer behind that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.vectors import as_matrix, finite_vectors, longest, summed_arrays
from tallyforge.session import shared_dir

UNITS = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


class Codebook:
    """The entries of one part and each entry's list of the others, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.apart = squared_distances(entries[:, None], entries[None])
        others = np.argsort(self.apart + np.diag(np.full(len(entries), -1)), axis=1, kind="stable")
        self.others = others[:, 1:]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, of equally near ones the first, and its squared distance.

        All points search at the same time; each step looks at one place of each one's list.
        """
        best = np.zeros(len(points), np.int64)
        distance = squared_distances(points, self.entries[best])
        place = np.zeros(len(points), np.int64)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[:, 0] = True
        going = np.arange(len(points)) if len(self.entries) > 1 else np.zeros(0, np.int64)
        while len(going):
            owner = best[going]
            entry = self.others[owner, place[going]]
            near = self.apart[owner, entry] <= 4 * distance[going]
            going, entry = going[near], entry[near]
            place[going] += 1
            new = ~seen[going, entry]
            at, entry = going[new], entry[new]
            seen[at, entry] = True
            found = squared_distances(points[at], self.entries[entry])
            better = (found < distance[at]) | (found == distance[at]) & (entry < best[at])
            at = at[better]
            best[at], distance[at], place[at] = entry[better], found[better], 0
            going = going[place[going] < self.others.shape[1]]
        return best, distance


def in_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Whole numbers by part, vector and place within the part."""
    units = np.floor(as_matrix(vectors, parts * width) * UNITS).astype(np.int64)
    return units.reshape(-1, parts, width).swapaxes(0, 1)


def _summed_parts(entries: np.ndarray):
    """Each task's number and sum of the parts nearest to each entry, as one array."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = entries.shape
        books = [Codebook(book) for book in entries]
        sums = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for book, points, total in zip(books, in_parts(batch["embedding"], parts, width), sums):
                np.add.at(total, book.nearest(points)[0], np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.int64()))], names=["sums"])
    return assign


def _codes(entries: np.ndarray):
    """Each row's code and the squared distances of its parts, summed."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = entries.shape
        books = [Codebook(book) for book in entries]
        for batch in batches:
            found = [book.nearest(points) for book, points
                     in zip(books, in_parts(batch["embedding"], parts, width))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found), pa.int64())],
                names=["vec_id", "label", "code", "error"])
    return encode


def learn_codebooks(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> np.ndarray:
    """Entries by part, entry and place, from ``vectors`` (vec_id, embedding) without gaps.

    The rows with the least ids are the first entries. Each round moves an entry to the
    mean, rounded down, of the parts nearest to it; one without any stays. Without rows
    there are no entries. Only the codebooks pass through the driver.
    """
    width = max(1, -(-longest(vectors) // parts))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size).select("embedding").toArrow()
    entries = in_parts(first["embedding"].combine_chunks(), parts, width)
    for _ in range(rounds if entries.size else 0):
        sums = summed_arrays(vectors.select("embedding").mapInArrow(_summed_parts(entries), "sums array<long>"),
                             "sums").reshape(parts, -1, width + 1)
        counts = sums[:, :, -1:]
        entries = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), entries)
    return entries


def compress_vectors(rows: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 for ``rows`` (vec_id, embedding, label).

    ``code`` holds two hexadecimal digits for each part, ``error`` the squared distance
    between the vector and what its code stands for, and ``label_error`` that of all
    rows with the same label; rows without a label count as having the same.
    ``codebooks_sha256`` identifies the codebooks. Repeated rows count as often as they
    occur. Vectors that are null or hold nulls or infinite numbers are left out, so a
    table without others gives no rows. ``size`` is at most 256.
    """
    shared_dir(rows.sparkSession)  # checkpoints go to the shared folder
    vectors = finite_vectors(rows, "vec_id", F.col("label").cast("string").alias("label"))
    entries = learn_codebooks(vectors, parts, size, rounds)
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    if not entries.size:
        vectors = vectors.limit(0)
    coded = vectors.mapInArrow(_codes(entries), "vec_id long, label string, code string, error long").checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
