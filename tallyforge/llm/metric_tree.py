"""Exact search for the vectors with the highest inner products, over metric trees.

An inner product is no distance. But if every vector gets one more number that brings
all to the same length, and queries get a zero there, the highest inner products are
the smallest Euclidean distances, and the triangle inequality can rule rows out.

1. Each block of rows becomes an M-tree: the rows are split between two far apart
   ones until they fit into pages. A page keeps its centre, its covering radius and
   the distance of each row from the centre, and of the centre from that of the block.
2. Queries come in blocks too, and each block of them meets each tree once. A query
   starts with a limit: the score of its k-th best match in a small sample of rows.
3. Within a tree a query visits pages by their least possible distance and stops at
   the first that can't hold a match. The stored distances rule out pages before the
   distance from their centre is computed, and rows before their score is.
4. The best of all trees are ranked. Rows that tie with the limit are kept until then,
   so ties are settled by id over the whole table.

Pages and blocks have a bounded size however many rows are equal or alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.vectors import as_matrix, finite_vectors
from tallyforge.session import shared_dir

UNITS = 64
PAGE_ROWS = 512
TREE_ROWS = 16_384
QUERY_ROWS = 2_048
SAMPLE_ROWS = 4_096
# Distances are compared with this much room for rounding.
ROOM = 1e-6
# Few rows are still spread over so many tasks.
LEAST_TREES = 8


def whole_units(vectors: pa.Array, width: int) -> np.ndarray:
    """Numbers in units of 1/64, rounded down."""
    return np.floor(as_matrix(vectors, width) * UNITS)


def scores_of(queries: np.ndarray, rows: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of all pairs; ``exact`` if doubles hold them without rounding."""
    if exact:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


@dataclass
class Page:
    """Rows near a centre, those with the least ids first."""

    rows: np.ndarray
    centre: int
    distances: np.ndarray

    @property
    def radius(self) -> float:
        return self.distances.max()


class MetricTree:
    """Pages over the vectors of one block; ``length`` is the squared length all are brought to."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        self.ids, self.vectors, self.length = ids, vectors, length
        self.lift = np.sqrt(np.maximum(length - (vectors**2).sum(axis=1), 0))
        self.root = 0
        self.pages = [self._page(rows) for rows in self._split(np.arange(len(ids)))]
        self.centres = np.array([page.centre for page in self.pages])
        self.radii = np.array([page.radius for page in self.pages])
        self.from_root = self._apart(self.root, self.centres)

    def _apart(self, one: int, rows: np.ndarray) -> np.ndarray:
        """Distances of ``rows`` from row ``one``."""
        shared = self.vectors[rows] @ self.vectors[one] + self.lift[rows] * self.lift[one]
        return np.sqrt(np.maximum(2 * (self.length - shared), 0))

    def _split(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """``rows`` in groups that fit into a page, each divided between two far apart rows."""
        waiting = [rows]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= PAGE_ROWS:
                yield rows
                continue
            one = rows[self._apart(rows[0], rows).argmax()]
            from_one = self._apart(one, rows)
            nearer = from_one < self._apart(rows[from_one.argmax()], rows)
            if nearer.all() or not nearer.any():  # equal rows
                nearer = np.arange(len(rows)) < len(rows) // 2
            waiting += [rows[nearer], rows[~nearer]]

    def _page(self, rows: np.ndarray) -> Page:
        middle = self.vectors[rows].mean(axis=0)
        centre = rows[((self.vectors[rows] - middle) ** 2).sum(axis=1).argmin()]
        return Page(rows, centre, self._apart(centre, rows))

    def search(self, ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int,
               exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, row id and score of every match that can be among the best ``k``."""
        squares = (queries**2).sum(axis=1) + self.length
        limits = limits.copy()

        def reach() -> np.ndarray:  # no match is further away than this
            return np.sqrt(np.maximum(squares - 2 * limits, 0)) + ROOM

        def distance(at: np.ndarray, row: int | np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squares[at] - 2 * (queries[at] @ self.vectors[row].T).T, 0)).T

        everyone = np.arange(len(queries))
        # What is known of a centre's distance without computing it.
        least = np.abs(distance(everyone, self.root)[:, None] - self.from_root) - self.radii
        to_centre = np.full(least.shape, np.nan)
        for page in range(len(self.pages)):
            near = np.flatnonzero(least[:, page] <= reach())
            to_centre[near, page] = distance(near, self.centres[page])
            least[near, page] = to_centre[near, page] - self.radii[page]
        order = np.argsort(least, axis=1, kind="stable")

        found = [(np.zeros(0, np.int64),) * 3]
        for step in range(len(self.pages)):
            going = np.flatnonzero(least[everyone, order[:, step]] <= reach())
            if not len(going):
                break
            for number in np.unique(order[going, step]):
                page, at = self.pages[number], going[order[going, step] == number]
                far = reach()[at]
                centre = to_centre[at, number]
                first, last = (centre - far).min(), (centre + far).max()
                rows = page.rows[(page.distances >= first) & (page.distances <= last)]
                scores = scores_of(queries[at], self.vectors[rows], exact)
                query, row = np.nonzero((scores >= limits[at][:, None]) & (self.ids[rows] != ids[at][:, None]))
                found.append((at[query], self.ids[rows[row]], scores[query, row]))
            found = [self._best(*map(np.concatenate, zip(*found)), k, limits)]
        return found[0]

    @staticmethod
    def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int, limits: np.ndarray):
        """The best ``k`` matches of each query; raises the limits of those that have so many."""
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        rank = np.arange(len(query)) - np.repeat(starts, np.diff([*starts, len(query)]))
        last = rank == k - 1
        limits[query[last]] = np.maximum(limits[query[last]], score[last])
        kept = rank < k
        return query[kept], row[kept], score[kept]


def _blocks(width: int, size: int, first_limits: Callable | None = None):
    """Up to ``size`` rows of a task as one: their ids, their vectors in units of 1/64, and limits."""
    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([part["vec_id"].to_numpy() for part in parts])
        vectors = np.concatenate([whole_units(part["embedding"], width) for part in parts])
        arrays = [ids, vectors.astype(np.float32)]
        if first_limits:
            arrays.append(first_limits(ids, vectors))
        return pa.RecordBatch.from_arrays([pa.array([array.tobytes()], pa.binary()) for array in arrays],
                                          names=["ids", "vectors", "limits"][:len(arrays)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            at = 0
            while at < len(batch):
                parts.append(batch.slice(at, size - rows))
                at, rows = at + len(parts[-1]), rows + len(parts[-1])
                if rows == size:
                    yield block(parts)
                    parts, rows = [], 0
        if rows:
            yield block(parts)
    return pack


def highest_products(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best matches of each query among all other rows.

    ``rows`` hold vec_id and embedding; ``is_query`` says which are queries. A vector's
    numbers are taken in units of 1/64, rounded down, and a score is their inner
    product; of equal scores the lesser vec_id comes first. With fewer other rows, all
    are returned. Vectors that are null or hold nulls or infinite numbers take no part,
    nor do rows without a vec_id. Rows that share a vec_id are candidates of their own,
    and one query, the one with the least vector. Numbers beyond 2**18 lose precision.
    """
    spark = rows.sparkSession
    shared_dir(spark)  # checkpoints go to the shared folder
    vectors = finite_vectors(rows.where(F.col("vec_id").isNotNull()), "vec_id", is_query.alias("asks"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * UNITS), F.lit(2)))
    count, width, length = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding")), F.max(square)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    exact = length < 2**53

    # Any rows will do for the first limits; these are spread over the table.
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    sample_ids = sample["vec_id"].to_numpy()
    sample_rows = whole_units(sample["embedding"].combine_chunks(), width)

    def first_limits(ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        scores = np.where(ids[:, None] == sample_ids, -np.inf, scores_of(queries, sample_rows, exact))
        if scores.shape[1] < k:
            return np.full(len(ids), -np.inf)
        return np.partition(scores, -k, axis=1)[:, -k]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, own = (np.frombuffer(pair[name], np.int64) for name in ("ids", "query_ids"))
                block, queries = (np.frombuffer(pair[name], np.float32).astype(float).reshape(-1, width)
                                  for name in ("vectors", "queries"))
                query, row, score = MetricTree(ids, block, length).search(
                    own, queries, np.frombuffer(pair["limits"]), k, exact)
                yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(row), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    tasks = max(LEAST_TREES, -(-count // TREE_ROWS))
    trees = (vectors.select("vec_id", "embedding").coalesce(tasks)
             .mapInArrow(_blocks(width, TREE_ROWS), "ids binary, vectors binary")
             .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    # Numbers without gaps if all tasks make as many trees.
    task, place = F.shiftright("number", 33), F.col("number").bitwiseAND(2**33 - 1)
    n_trees, n_tasks = trees.agg(F.count(F.lit(1)), F.max(task) + 1).first()
    trees = trees.withColumn("tree", (task + place * n_tasks) % n_trees).drop("number")

    queries = vectors.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = (queries.repartition(-(-count // TREE_ROWS))
              .mapInArrow(_blocks(width, QUERY_ROWS, first_limits), "ids binary, vectors binary, limits binary")
              .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "limits",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_trees - 1).cast("long"))).alias("tree")))
    found = (trees.repartition(n_trees, "tree").join(blocks.repartition(n_trees, "tree"), "tree")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
