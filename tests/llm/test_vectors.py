"""Clustering and hard-negative search against direct computation on made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import centroids, hard_negatives
from rollbook.llm.common import whole_components


def test_whole_components(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan"), 1.0],), ([float("-inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_components(F.col("v"), 256).alias("v")).collect()
    assert [r["v"] for r in found] == [[128, -1], None, None, None, None, []]


def test_walsh_hadamard_keeps_distances():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-900, 900, (2, 5, 64))
    gap = centroids.walsh_hadamard(a) - centroids.walsh_hadamard(b)
    assert ((gap ** 2).sum(axis=1) == 64 * ((a - b) ** 2).sum(axis=1)).all()
    assert sorted(centroids.coarse_to_fine(64)) == list(range(64)) and centroids.coarse_to_fine(64)[0] == 0


def direct_nearest(vectors, middle):
    distances = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_nearest_centroid_equals_all_distances():
    """Also with equal centroids, vectors on a border between two, and clustered vectors."""
    rng = np.random.default_rng(2)
    middle = rng.integers(-300, 300, (9, 16))
    middle[5] = middle[2]
    vectors = np.concatenate([rng.integers(-300, 300, (200, 16)), middle, middle + 1, (middle[:1] + middle[1:2]) // 2])
    for found, expected in zip(centroids.nearest_centroids(vectors, middle), direct_nearest(vectors, middle)):
        assert (found == expected).all()
    with pytest.raises(ValueError, match="components"):
        centroids.nearest_centroids(vectors * 10_000_000, middle)


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    rows = np.concatenate([rng.integers(-9, 9, (60, 8)) + 40 * (i % 3 - 1) for i in range(3)])
    rows[:20] = rows[0]  # repeated vectors
    vectors = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], "id long, vector array<long>, cluster_name string")
    first = [rows[0].tolist(), rows[1].tolist(), rows[70].tolist(), [10_000] * 8]  # nothing is near the last one
    expected = np.array(first)
    for _ in range(4):
        nearest, _ = direct_nearest(rows, expected)
        for i in set(nearest.tolist()):
            expected[i] = np.floor(rows[nearest == i].sum(axis=0) / (nearest == i).sum())
    found = centroids.find_centroids(vectors, first, 4)
    assert (found == expected).all()
    cluster, distance = direct_nearest(rows, expected)
    assigned = centroids.assign_clusters(vectors, found).orderBy("id").collect()
    assert [(r["cluster"], r["distance"]) for r in assigned] == list(zip(cluster.tolist(), distance.tolist()))
    assert {r["inertia"] for r in assigned} == {distance.sum()} and {r["cluster_name"] for r in assigned} == {"x"}
    assert all(r["cluster_inertia"] == distance[cluster == r["cluster"]].sum() for r in assigned)


def test_clusters_of_nothing(spark):
    nothing = spark.createDataFrame([], "id long, vector array<long>")
    assert centroids.assign_clusters(nothing, centroids.find_centroids(nothing, [], 3)).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(np.meshgrid(*[range(1 << bits)] * dimensions)).reshape(dimensions, -1).T
    keys = list(map(bytes, hilbert_keys := hard_negatives.hilbert_keys(cells, bits)))
    assert len(set(keys)) == len(cells) == len(hilbert_keys)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def direct_negatives(rows, n_positives, n_negatives):
    """Straight from the definition, over all pairs."""
    usable = [(i, label, np.array(v)) for i, label, v in rows if None not in (i, label, v)]
    for anchor, label, vector in usable:
        if anchor % 4:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, other, v in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            inside = [(-n, i) for n, i, other in scored if other != label and -30 * score <= -100 * n <= -90 * score]
            for rank, (n, i) in enumerate(inside[:n_negatives], 1):
                yield anchor, positive, rank, i, -score, n


@pytest.mark.parametrize("block_rows, group_rows", [(1024, 1000), (4, 3)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block_rows, group_rows):
    """With ties, repeated vectors, a label that most rows have, one of a single row, negative scores and nulls."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group_rows)
    rng = random.Random(4)
    middles = [[rng.randint(-9, 9) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), [m + rng.randint(-2, 2) for m in rng.choice(middles)]) for i in range(90)]
    rows += [(100, 7, middles[0]), (101, 1, middles[0]), (102, 2, middles[0]), (None, 1, middles[0]), (104, None, middles[0]), (108, 1, None),
             (112, 1, [0] * 6), (116, 2, [-x for x in middles[0]])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 4 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == sorted(direct_negatives(rows, 3, 4))


def test_hard_negatives_of_short_vectors_and_of_nothing(spark):
    rows = [(0, 1, [5, 0]), (1, 1, [4]), (2, 2, [3, 9]), (3, 2, [])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    found = hard_negatives.mine_hard_negatives(table, F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 20, 15)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("id") == 0).count() == 0
