import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm.centroids import Tournament, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def made_up_vectors(seed, n=300, dimensions=6):
    """Made-up vectors around a few points, with repeated rows, ties and unusable ones."""
    rnd = random.Random(seed)
    points = [[rnd.choice([-1.0, -0.25, 0.0, 0.5]) for _ in range(dimensions)] for _ in range(7)]
    rows = [(i, [x + rnd.choice([0, 0, 0.01, -0.02]) for x in rnd.choice(points)]) for i in range(n)]
    rows += rows[:20] + [(None, points[0]), (n, None), (n + 1, []), (n + 2, points[0] + [1.0]),
                         (n + 3, [None] * dimensions), (n + 4, [math.nan] * dimensions),
                         (n + 5, [math.inf] + [0.0] * (dimensions - 1)), (n + 6, [1e30] * dimensions)]
    return [(i, v, "x") for i, v in rows]


def brute_force(rows, dimensions, clusters, rounds, seed):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
              if v and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    first = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in usable if i is not None)
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in usable:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(vs) for column in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = [(i, *nearest(v)) for i, v in usable]
    inertia = [sum(d for _, d, k in found if k == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, inertia[k], sum(inertia), digests[k]) for i, d, k in found), key=str)


@pytest.mark.parametrize("seed, clusters, rounds", [(1, 12, 4), (2, 5, 0), (3, 1000, 1)])
def test_matches_a_search_over_all_centroids(spark, seed, clusters, rounds):
    rows = made_up_vectors(seed)
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), 6, clusters, rounds, seed)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, 6, clusters, rounds, seed)


def test_without_usable_vectors_there_are_no_rows(spark):
    for rows in ([], [(1, None, None), (2, [1.0], None)]):
        assert cluster_vectors(spark.createDataFrame(rows, SCHEMA), 6, 3, 2, 1).count() == 0


def test_large_components_are_compared_exactly():
    # One step apart at a size where squared distances exceed what a double holds exactly.
    size = 2**26
    centroids = [[size] * 64, [-size] * 64, [size] * 63 + [size - 1]]
    winners, distances = Tournament(centroids).nearest(np.array([[size] * 63 + [size - 1], [-size] * 63 + [1 - size]]))
    assert winners.tolist() == [2, 1] and distances.tolist() == [0, 1]
