"""Embedding vectors: which rows count, and their numbers as matrices inside tasks.

A vector takes part if it isn't null and holds neither nulls nor numbers that aren't
finite. Of vectors of different lengths, the shorter ones count as filled up with zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``embedding``, as doubles, of the rows whose vector takes part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("embedding").isNotNull() & finite).select(*columns, vector.alias("embedding"))


def longest(vectors: DataFrame) -> int:
    """The length of the longest vector; 0 without any."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 0


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, filled up with zeros to ``width``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(vectors) * width:
        lengths = np.diff(vectors.offsets.to_numpy())
        if (lengths == width).all():
            return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors.to_pylist()):
        row[:len(vector)] = vector
    return matrix


def summed_arrays(arrays: DataFrame, column: str | Column, zero: str = "long") -> np.ndarray:
    """The sum, place by place, of a column of equally long arrays.

    Tasks send one array each, so what reaches the driver is as long as one array.
    """
    places = arrays.select(F.posexplode(column).alias("place", "value"))
    sums = places.groupBy("place").agg(F.sum("value").cast(zero).alias("value")).toArrow().sort_by("place")
    return sums["value"].to_numpy()
