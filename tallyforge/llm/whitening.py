"""Whitening of vectors: uncorrelated components of variance one.

The covariance is never gathered from all rows at once. Each task keeps the
eigenvalues and eigenvectors of what it has seen and adds one centred vector at a
time, a large batch of them as the few that stand for it. Such a rank-one update moves every eigenvalue to the next root of a secular
equation between its neighbours; directions that the vector doesn't touch, and all
but one of equal eigenvalues, are set apart first (deflation) and stay as they are.
The spectra of tasks are added in the same way, eigenvector by eigenvector, a few at
a time. At last all rows are projected on the basis found, which makes their
covariance nearly diagonal, and the small rest is solved exactly (Rayleigh-Ritz). So
rounding in the long chains of updates doesn't reach the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.vectors import as_matrix, finite_vectors, longest, summed_arrays
from tallyforge.session import shared_dir

UNITS = 64
OFFSET = 1_000_000
HALVINGS = 40
MERGED_AT_ONCE = 8
# Eigenvalues below this share of the largest are no variance but rounding.
NO_VARIANCE = 1e-12


class Spectrum:
    """Eigenvalues, ascending, and eigenvectors of a growing sum of v v'."""

    def __init__(self, size: int):
        self.values = np.zeros(size)
        self.vectors = np.eye(size)

    def _join_equal_values(self, weights: np.ndarray, tolerance: float) -> None:
        """Turn the eigenvectors of equal eigenvalues so that only the last has a weight."""
        bounds = np.flatnonzero(np.diff(self.values) > tolerance) + 1
        for start, end in zip([0, *bounds], [*bounds, len(weights)]):
            size = np.linalg.norm(weights[start:end])
            if end - start > 1 and size > 0:
                mirror = weights[start:end].copy()
                mirror[-1] += size if mirror[-1] >= 0 else -size
                mirror /= np.linalg.norm(mirror)
                turned = self.vectors[:, start:end]
                turned -= 2 * np.outer(turned @ mirror, mirror)
                weights[start:end] -= 2 * mirror * (mirror @ weights[start:end])
                weights[start:end - 1] = 0

    def add(self, vector: np.ndarray) -> None:
        weights = vector @ self.vectors
        largest = self.values[-1] + weights @ weights
        tolerance = 1e-14 * largest
        if (np.diff(self.values) <= tolerance).any():
            self._join_equal_values(weights, tolerance)
        touched = np.flatnonzero(weights * weights > tolerance * 1e-2)
        if not len(touched):
            return
        old, squares = self.values[touched], weights[touched] ** 2
        # apart[i, j] = old[i] - old[j]. Each new value is its old one plus a step.
        apart = old[:, None] - old
        low, high = np.zeros(len(old)), np.append(np.diff(old), squares.sum())
        for _ in range(HALVINGS):
            step = (low + high) / 2
            beyond = 1 + (squares[:, None] / (apart - step)).sum(axis=0) > 0
            high, low = np.where(beyond, step, high), np.where(beyond, low, step)
        moved = apart - (low + high) / 2
        # The weights for which these values are exact keep the vectors orthogonal.
        ratios = moved / (apart + np.eye(len(old)))
        turn = np.sqrt(np.abs(ratios.prod(axis=1)))[:, None] * np.sign(weights[touched])[:, None] / moved
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, touched] = self.vectors[:, touched] @ turn
        self.values[touched] = old - np.diag(moved)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]


def centred_by(count: int, sums: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """``count`` times the difference of each vector from the mean, in whole numbers."""
    def centred(vectors: pa.Array) -> np.ndarray:
        return (np.floor(as_matrix(vectors, len(sums)) * UNITS).astype(np.int64) + OFFSET) * count - sums
    return centred


SPECTRUM = "part int, eigenvalues array<double>, eigenvectors array<double>"


def _spectrum_row(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([spectrum.values], pa.list_(pa.float64())),
         pa.array([spectrum.vectors.ravel()], pa.list_(pa.float64()))],
        names=["part", "eigenvalues", "eigenvectors"])


def _task_spectra(centred, count: int, size: int):
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(size)
        for batch in batches:
            rows = centred(batch["embedding"]) / count
            # Turned into as few rows as they have numbers, with the same sum of v v'.
            for vector in np.linalg.qr(rows, mode="r") if len(rows) > size else rows:
                spectrum.add(vector)
        yield _spectrum_row(TaskContext.get().partitionId(), spectrum)
    return update


def _merge_spectra(size: int):
    def merge(spectra: pa.Table) -> pa.Table:
        merged = Spectrum(size)
        for values, vectors in zip(spectra["eigenvalues"].to_pylist(), spectra["eigenvectors"].to_pylist()):
            scaled = np.reshape(vectors, (size, size)) * np.sqrt(np.maximum(values, 0))
            for vector in scaled[:, np.array(values) > 0].T:
                merged.add(vector)
        return pa.Table.from_batches([_spectrum_row(spectra["part"][0].as_py() // MERGED_AT_ONCE, merged)])
    return merge


def estimated_basis(vectors: DataFrame, centred, count: int, size: int) -> np.ndarray:
    """Orthogonal columns close to the eigenvectors of the covariance of all rows."""
    shared_dir(vectors.sparkSession)  # checkpoints go to the shared folder
    spectra = (vectors.select("embedding").mapInArrow(_task_spectra(centred, count, size), SPECTRUM)
               .checkpoint())
    parts = spectra.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        spectra = (spectra.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE))
                   .applyInArrow(_merge_spectra(size), SPECTRUM))
        parts = -(-parts // MERGED_AT_ONCE)
    basis = np.reshape(spectra.first()["eigenvectors"], (size, size))
    return np.linalg.qr(basis)[0]


def second_moments(vectors: DataFrame, centred, count: int, onto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariance of all rows after their projection ``onto`` some columns."""
    size = onto.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            projected = centred(batch["embedding"]) / count @ onto
            total[0] += projected.sum(axis=0)
            total[1:] += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["moments"])

    moments = summed_arrays(vectors.select("embedding").mapInArrow(project, "moments array<double>"),
                            "moments", "double").reshape(size + 1, size) / count
    return moments[0], moments[1:] - np.outer(moments[0], moments[0])


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whiten_vectors(rows: DataFrame, components: int = 32) -> DataFrame:
    """The first ``components`` whitened components of ``rows`` (vec_id, embedding), one row for each.

    A vector's numbers are taken in units of 1/64, rounded down. ``n`` is the number of
    vectors, ``deviation`` the squared distance from their mean times n squared (null if
    it exceeds 64 bits), ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of the result is from the identity at most.
    Components without variance can't be whitened and have no rows: equal vectors, or a
    single one, give none. Repeated rows count as often as they occur. Vectors that are
    null or hold nulls or infinite numbers are left out.
    """
    vectors = finite_vectors(rows, "vec_id")
    size = longest(vectors)
    if not size:
        return rows.sparkSession.createDataFrame([], WHITENED)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            total[0] += len(batch)
            total[1:] += centred_by(1, np.zeros(size, np.int64))(batch["embedding"]).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], names=["sums"])

    count, *sums = summed_arrays(vectors.select("embedding").mapInArrow(add_up, "sums array<long>"), "sums").tolist()
    centred = centred_by(count, np.array(sums))
    basis = estimated_basis(vectors, centred, count, size)
    _, covariance = second_moments(vectors, centred, count, basis)
    values, turn = np.linalg.eigh(covariance)
    values, turn = values[::-1], turn[:, ::-1]
    found = min(components, int((values > NO_VARIANCE * values[0]).sum()) if values[0] > 0 else 0)
    if not found:
        return rows.sparkSession.createDataFrame([], WHITENED)
    scaled = basis @ turn[:, :found] / np.sqrt(values[:found])
    explained = values[:found] / values.sum()
    _, after = second_moments(vectors, centred, count, scaled)
    error = float(np.abs(after - np.eye(found)).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = centred(batch["embedding"])
            fits = (moved.astype(float) ** 2).sum(axis=1) < 2.0**63
            each = np.repeat(np.arange(len(batch)), found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(each), count)), pa.array((moved**2).sum(axis=1)[each], mask=~fits[each]),
                 pa.array((moved / count @ scaled).ravel()), pa.array(np.tile(explained, len(batch))),
                 pa.array(np.full(len(each), error))],
                names=[field.split()[0] for field in WHITENED.split(", ")])

    return vectors.mapInArrow(whiten, WHITENED)
