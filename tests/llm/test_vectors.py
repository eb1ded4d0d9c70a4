"""Nearest neighbours and clusters against brute force over made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkframe.llm import clustering, neighbours

SCHEMA = "vec_id long, embedding array<float>, cluster string, rank int, first int"


def _vectors(spark, rows):
    """Vectors with columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


def _odd_vectors(dimensions: int, count: int, seed: int = 3) -> list[tuple]:
    """Vectors in a few clumps, a large group of equal ones, and some that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions))
    points = (centres[rng.integers(0, 5, count)] + 0.3 * rng.normal(size=(count, dimensions))).astype(np.float32).tolist()
    points[count // 2:] = [points[0]] * (count - count // 2)
    unusable = [None, [], [0.0] * dimensions, [None] * dimensions, [1.0, *[math.nan] * (dimensions - 1)], [math.inf] * dimensions, [1.0]]
    return [*enumerate(points), *enumerate(unusable, count), (None, points[1])]


def _brute_force(rows, dimensions, count):
    usable = {
        i: np.array(v, dtype=float) for i, v in rows
        if i is not None and v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    return {
        query: sorted((float(np.sqrt(((vector - usable[query]) ** 2).sum())), i) for i, vector in usable.items() if i != query)[:count]
        for query in usable if query % 10 == 0
    }


def test_full_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ENTRIES", 16)
    rows = _odd_vectors(6, 300)
    docs = _vectors(spark, [*rows, rows[0], rows[20]])
    found = neighbours.nearest_neighbours(docs, F.col("vec_id") % 10 == 0, count=5, recall=1.0).collect()
    expected = _brute_force(rows, 6, 5)
    got = {query: [] for query in expected}
    for row in sorted(found, key=lambda r: r["rank"]):
        got[row["query_id"]].append((row["score"], row["vec_id"]))
    hits = sum(len(set(i for _, i in got[q]) & set(i for _, i in expected[q])) for q in expected)
    assert hits >= 0.98 * 5 * len(expected)
    for query, near in got.items():
        assert near == sorted(near) and len(near) == 5 and query not in [i for _, i in near]
    # Half of the vectors are equal: their nearest are the five smallest other ids, at distance 0.
    assert [i for _, i in got[200]] == [0, 150, 151, 152, 153] and got[200][4][0] == 0


def test_measured_search_finds_most_true_neighbours(spark, small_dir):
    embeddings = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    rows = [tuple(row) for row in embeddings.select("vec_id", "embedding").collect()]
    expected = _brute_force(rows, 64, 10)
    found = neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 10 == 0).collect()
    hits = {(row["query_id"], row["vec_id"]) for row in found} & {(q, i) for q, near in expected.items() for _, i in near}
    assert len(hits) >= 0.9 * 10 * len(expected)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_too_few_vectors(spark, rows):
    assert neighbours.nearest_neighbours(_vectors(spark, rows), F.col("vec_id") == 0).collect() == []
    assert len(clustering.centroid_clusters(_vectors(spark, rows), dimensions=2).collect()) == sum(bool(v) for _, v in rows)


def test_pairs_of_centroids_come_in_order_of_distance():
    index = neighbours.MultiIndex(np.random.default_rng(1).normal(size=(40, 4)), 6)
    index.sizes[:] = np.arange(36).reshape(6, 6) % 4
    first, second = np.random.default_rng(2).random((2, 6))
    total = first[:, None] + second
    for wanted in (1, 7, 20, 1000):
        cells = [(a, b) for a, seconds in index.cells(first, second, wanted).items() for b in seconds]
        order, seen, expected = np.argsort(total.ravel()), 0, []
        for a, b in (divmod(int(cell), 6) for cell in order):
            if seen < wanted and index.sizes[a, b]:
                expected.append((a, b))
                seen += index.sizes[a, b]
        assert sorted(cells) == sorted(expected)


def test_clusters_equal_brute_force(spark):
    rows = _odd_vectors(4, 120)
    docs = _vectors(spark, [*rows, *[(7, [9.0, 1.0, -3.0, 0.5])] * 3, (500, [2e6, 0.0, 0.0, 0.0])])
    got = clustering.centroid_clusters(docs, clusters=5, rounds=4, dimensions=4, scale=16).collect()
    usable = [
        (i, [math.floor(16 * x) for x in v]) for i, v in docs.select("vec_id", "embedding").collect()
        if v and len(v) == 4 and all(x is not None and math.isfinite(x) and abs(16 * x) <= clustering.LARGEST for x in v)
    ]
    text = lambda i: "" if i is None else str(i)
    start = sorted(usable, key=lambda row: (hashlib.sha256(f"1:{text(row[0])}".encode()).hexdigest(), row[1]))[:5]
    centroids, points = np.array([v for _, v in start]), np.array([v for _, v in usable])
    for step in range(5):
        squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        if step < 4:
            for number in np.unique(own):
                centroids[number] = points[own == number].sum(axis=0) // (own == number).sum()
    near = squares.min(axis=1)
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    expected = [
        (i, int(k), int(d), int(near[own == k].sum()), int(near.sum()), digest(centroids[k])) for (i, _), k, d in zip(usable, own, near)
    ]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
