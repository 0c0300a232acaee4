"""Search, codes and whitening of vectors against brute force, odd rows included."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import metric_tree
from tallyforge.llm.codebooks import Codebook, compress_vectors
from tallyforge.llm.metric_tree import highest_products
from tallyforge.llm.whitening import Spectrum, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, tree long, part int"


def table(spark, vectors, ids=None, parts=3):
    """Vectors with labels and with columns whose names the operators use inside."""
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v],
             None if i % 4 == 3 else i % 3, "x", 7, 7) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def odd_vectors(count=230, size=12, seed=5):
    """Clusters, repeated vectors and ties, and vectors that take no part."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 0.4, (6, size))
    vectors = [list(np.round(centres[i % 6] + random.normal(0, 0.1, size), 2)) for i in range(count)]
    for i in range(0, count, 7):
        vectors[i] = vectors[0]
    vectors[3], vectors[20] = None, None
    vectors[11] = [None, *vectors[12][1:]]
    vectors[40] = [math.nan, *vectors[12][1:]]
    vectors[60] = [*vectors[12][1:], -math.inf]
    vectors[80] = [0.0] * size
    return vectors


def whole(vectors, units):
    """Id and numbers in units, as single-precision input gives them, of the vectors that take part."""
    return {i: [math.floor(float(np.float32(x)) * units) for x in v] for i, v in enumerate(vectors)
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("page_rows", [5, 512])
def test_search_equals_brute_force(spark, monkeypatch, page_rows):
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", page_rows)
    vectors = odd_vectors()
    got = highest_products(table(spark, vectors), F.col("vec_id") % 20 == 0, k=5).collect()
    units, want = whole(vectors, 64), []
    for query in (i for i in units if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(units[query], v)), i) for i, v in units.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(row) for row in got) == want


def test_trees_rule_out_pages_and_rows(monkeypatch):
    random = np.random.default_rng(1)
    vectors = np.floor(random.normal(0, 300, (40, 8)).repeat(100, axis=0) + random.normal(0, 3, (4000, 8)))
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", 100)
    seen, scores_of = [], metric_tree.scores_of
    monkeypatch.setattr(metric_tree, "scores_of", lambda q, r, exact: seen.append(len(q) * len(r)) or scores_of(q, r, exact))
    ids = np.arange(4000)
    tree = metric_tree.MetricTree(ids, vectors, (vectors**2).sum(axis=1).max())
    query, row, score = tree.search(ids[:50], vectors[:50], np.full(50, -np.inf), 10, True)
    all_scores = vectors[:50] @ vectors.T
    np.fill_diagonal(all_scores, -np.inf)
    assert (np.sort(all_scores, axis=1)[:, :-11:-1].ravel() == score).all()
    assert sum(seen) < 0.5 * 50 * 4000


def test_search_with_few_rows_large_numbers_and_none(spark):
    assert highest_products(table(spark, [None, [math.nan]]), F.lit(True)).collect() == []
    got = highest_products(table(spark, [[2.0**20, 1.0], [2.0**20], [-1.0, 0.5]], ids=[5, 3, 9]), F.lit(True))
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == {
        (5, 1): (3, 2**52), (5, 2): (9, -(2**32) + 2048), (3, 1): (5, 2**52), (3, 2): (9, -(2**32)),
        (9, 1): (5, -(2**32) + 2048), (9, 2): (3, -(2**32))}


def brute_codes(vectors, parts, size, rounds):
    """The same codebooks by comparing every part with every entry."""
    units = whole(vectors, 4096)
    width = len(next(iter(units.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in units.items()}
    books = [[cut[i][p] for i in sorted(cut)[:size]] for p in range(parts)]

    def nearest(book, point):
        return min((sum((a - b) ** 2 for a, b in zip(entry, point)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for i in cut:
                members[nearest(book, cut[i][p])[1]].append(cut[i][p])
            books[p] = [[sum(x) // len(members[at]) for x in zip(*members[at])] if at in members else entry
                        for at, entry in enumerate(book)]
    codes = {i: [nearest(book, part) for book, part in zip(books, cut[i])] for i in cut}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{at:02x}" for _, at in c), sum(d for d, _ in c)) for i, c in codes.items()}, digest


@pytest.mark.parametrize("count", [230, 9])
def test_codes_equal_brute_force(spark, count):
    vectors = odd_vectors()[:count]
    got = compress_vectors(table(spark, vectors), parts=4, size=16, rounds=6).collect()
    want, digest = brute_codes(vectors, 4, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert {r.codebooks_sha256 for r in got} == {digest}
    by_label = defaultdict(int)
    for i, (_, error) in want.items():
        by_label[None if i % 4 == 3 else i % 3] += error
    assert {r.vec_id: r.label_error for r in got} == {i: by_label[None if i % 4 == 3 else i % 3] for i in want}


def test_entries_that_are_equal_or_equally_near():
    book = Codebook(np.array([[5, 0], [0, 0], [5, 0], [10, 0], [-5, 0]]))
    index, distance = book.nearest(np.array([[5, 0], [-2, 0], [7, 1], [10, 3], [-9, 0]]))
    assert index.tolist() == [0, 1, 0, 3, 4] and distance.tolist() == [0, 4, 5, 9, 16]


def test_codes_and_components_of_no_rows(spark):
    for rows in (table(spark, [None]), table(spark, [[math.inf]]), table(spark, [None]).limit(0)):
        assert compress_vectors(rows).collect() == [] and whiten_vectors(rows).collect() == []


def test_rank_one_updates_follow_the_sum():
    random = np.random.default_rng(2)
    vectors = random.normal(0, 1, (300, 20)) * np.geomspace(1, 1e-3, 20)
    vectors[100:120] = vectors[100]
    vectors[200] = 0
    spectrum = Spectrum(20)
    for vector in vectors:
        spectrum.add(vector)
    want = np.linalg.eigvalsh(vectors.T @ vectors)
    assert np.allclose(spectrum.values, want, rtol=1e-6, atol=1e-9 * want[-1])
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(20), atol=1e-9)


@pytest.mark.parametrize("parts", [1, 11])
def test_whitening_equals_one_eigendecomposition(spark, parts):
    vectors = odd_vectors()
    got = whiten_vectors(table(spark, vectors, parts=parts), components=8).collect()
    units = whole(vectors, 64)
    x = np.array([units[i] for i in sorted(units)]) + 1_000_000
    moved = x * len(x) - x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1][:8], basis[:, ::-1][:, :8]
    want = moved / len(x) @ basis / np.sqrt(values)
    found = np.zeros_like(want)
    place = {i: at for at, i in enumerate(sorted(units))}
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == len(x) and r.deviation == (moved[place[r.vec_id]] ** 2).sum() and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / np.trace(np.cov(x.T, bias=True))) < 1e-9
    assert len(got) == 8 * len(x)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)


def test_components_without_variance_are_left_out(spark):
    line = [[0.5 * i, 1.0, 0.25 * i] for i in range(6)]
    assert {r.component for r in whiten_vectors(table(spark, line)).collect()} == {1}
    assert whiten_vectors(table(spark, [[1.0, 2.0]] * 5)).collect() == []
