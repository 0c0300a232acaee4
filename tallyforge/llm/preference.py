"""Quality scores learned from preference pairs (the Bradley-Terry model).

A document's score is a weighted sum of features of its text. The chance that
one document is preferred to another is the logistic function of their score
difference, so the weights come from a logistic regression on the feature
differences of pairs (good, bad). A quantile of the labelled documents' scores
then becomes the limit between good and bad.

Every labelled document is in at least one pair, and the limit is set by the scores of
all of them. Only sums over documents and pairs reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Few documents are paired several times each, to have about so many pairs.
LEAST_PAIRS = 20_000
LIMIT_STEPS = 10_000
LIMIT = 0.3  # documents that score at least this are taken as good
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                b" ", b"\n", b".", b",", b"!?", b"|", b"#*$%&<>", b"\"'()-:;/@_=+[]{}~^`\\")
FEATURES = len(BYTE_CLASSES) + 10
_CLASS_OF = np.full(256, len(BYTE_CLASSES), np.intp)  # the last class: bytes beyond ASCII and controls
for _number, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_members)] = _number


def text_features(text: bytes) -> np.ndarray:
    """Shares of byte classes, and figures on words, lines and their repetition."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    n, w = max(len(text), 1), max(len(words), 1)
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = np.bincount(_CLASS_OF, by_byte, len(BYTE_CLASSES) + 1) / n
    pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1) if len(words) > 1 else 1.0
    return np.array([
        *shares, len(b"".join(words)) / w / 10, len(set(words)) / w, pairs,
        sum(a == b for a, b in zip(words, words[1:])) / w,
        len(set(lines)) / max(len(lines), 1), np.log1p(len(words)) / 10,
        min(w / max(len(lines), 1), 200) / 200, min(text.count(b".") / w, 1), float(not words)])


@dataclass(frozen=True)
class QualityModel:
    """Feature means, spreads and weights, and the score that counts as the limit."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    limit: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.spread) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the learned limit lies at ``LIMIT``."""
        shifted = self.raw(features) - self.limit + np.log(LIMIT / (1 - LIMIT))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def _numbered(labelled: DataFrame) -> DataFrame:
    """Number the documents of each kind from 0, in an order that has nothing to do with their texts."""
    order = F.xxhash64("doc_id")
    rows = labelled.withColumn("slice", F.pmod(order, F.lit(1024)))
    sizes = rows.groupBy("good", "slice").count()  # at most 2,048 rows
    earlier = Window.partitionBy("good").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("good", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("good", "slice").orderBy(order, "doc_id"))
    return (rows.withColumn("place", place).join(F.broadcast(before), ["good", "slice"])
            .select("good", "features", (F.col("before") + F.col("place") - 1).alias("number")))


def _pairs(labelled: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """The features of a good and a bad document in each row; every document is in one at least."""
    numbered = _numbered(labelled)
    many, few = max(n_good, n_bad), min(n_good, n_bad)
    times = min(few, -(-LEAST_PAIRS // many))
    more, fewer = numbered.where(F.col("good") == (n_good >= n_bad)), numbered.where(F.col("good") != (n_good >= n_bad))
    more = (more.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
            .select(F.col("features").alias("more"), ((F.col("number") + F.col("shift")) % few).alias("number")))
    pairs = more.join(fewer.select("number", F.col("features").alias("fewer")), "number")
    names = ("more", "fewer") if n_good >= n_bad else ("fewer", "more")
    return pairs.select(*[F.col(name).alias(kind) for name, kind in zip(names, ("better", "worse"))])


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), FEATURES)


def _total(rows: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``compute`` over all batches of ``rows``; one array of each task reaches the driver."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = compute(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])
    return np.sum([r[0] for r in rows.mapInArrow(add_up, "total array<double>").collect()], axis=0)


def _fit_weights(pairs: DataFrame, spread: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Newton steps on the logistic loss of all pairs."""
    n, weights = FEATURES, np.zeros(FEATURES)
    for _ in range(25):
        def slopes(batch: pa.RecordBatch, weights: np.ndarray = weights) -> np.ndarray:
            difference = (_matrix(batch, "better") - _matrix(batch, "worse")) / spread
            wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
            curve = (difference * (wrong * (1 - wrong))[:, None]).T @ difference
            return np.concatenate([[len(batch)], difference.T @ wrong, curve.ravel()])
        count, *sums = _total(pairs, slopes)
        slope, curve = np.array(sums[:n]) / count, np.array(sums[n:]).reshape(n, n) / count
        step = np.linalg.solve(curve + penalty * np.eye(n), slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _best_limit(labelled: DataFrame, model: QualityModel) -> float:
    """The score that parts the labelled documents best, each kind counting alike."""
    def raw(batch: pa.RecordBatch) -> np.ndarray:
        return model.raw(_matrix(batch, "features"))

    # Nearly all scores lie within ten spreads of their mean; the outer steps take the rest.
    count, total, squares = _total(labelled, lambda b: np.array([len(b), raw(b).sum(), (raw(b) ** 2).sum()]))
    centre = total / count
    reach = 10 * np.sqrt(max(squares / count - centre ** 2, 0)) + 1e-9
    limits = np.linspace(centre - reach, centre + reach, LIMIT_STEPS)

    def below(batch: pa.RecordBatch) -> np.ndarray:
        good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
        steps = np.searchsorted(limits, raw(batch), side="right")
        return np.concatenate([np.bincount(steps[kind], minlength=LIMIT_STEPS + 1) for kind in (good, ~good)])

    good, bad = _total(labelled, below).reshape(2, -1)
    right = 1 - np.cumsum(good)[:-1] / good.sum() + np.cumsum(bad)[:-1] / bad.sum()
    return float(limits[np.isclose(right, right.max())].mean())


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t or b"") for t in texts.to_pylist()], pa.list_(pa.float64()))
    return compute(text.cast("binary"))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    Labels that are null or have no document are left out. Without good and bad ones
    there is nothing to prefer: every text then scores ``LIMIT``.
    """
    kinds = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = docs.select("doc_id", _features(F.col("text")).alias("features")).join(kinds, "doc_id").persist()
    counts = dict(labelled.groupBy("good").count().collect())
    if len(counts) < 2:
        labelled.unpersist()
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    n = sum(counts.values())
    mean = _total(labelled, lambda b: _matrix(b, "features").sum(0)) / n
    spread = np.sqrt(_total(labelled, lambda b: ((_matrix(b, "features") - mean) ** 2).sum(0)) / n) + 1e-3
    pairs = _pairs(labelled, counts[True], counts[False]).persist()
    model = QualityModel(mean, spread, _fit_weights(pairs, spread), 0.0)
    model = replace(model, limit=_best_limit(labelled, model))
    pairs.unpersist()
    labelled.unpersist()
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a text column from 0 to 1; null counts as the empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [text_features(t or b"") for t in texts.to_pylist()]
        return pa.array(model.scores(np.array(features).reshape(len(features), -1)), pa.float64())
    return score(text.cast("binary"))
