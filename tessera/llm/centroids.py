"""Clusters integer vectors around centroids by a tournament of bisectors.

The points as near to centroid a as to centroid b form a plane. Its normal 2 (b - a) and its
threshold b.b - a.a are integers, computed once per round for every pair. A vector then
needs one linear test per centroid after the first: a positive sign puts the current winner
out, zero keeps the one of smaller number. Only the distance to the last winner is computed.

Tasks send one row per centroid and round, with the sums of its vectors; the vectors
themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become integers in steps of 1 / SCALE.
SCALE = 256
_BLOCK = 4096

_ASSIGNED = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def largest_component(bits: int, dimensions: int) -> int:
    """The largest integer component with which every test and distance fits that many bits."""
    return math.isqrt(2 ** (bits - 2) // dimensions)


def cluster_vectors(vectors: DataFrame, dimensions: int, clusters: int, rounds: int, seed: int,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every vector.

    Distances are squared and counted in integer steps. Vectors with another number of
    components, or with one that is null, NaN, infinite or so large that a distance could
    exceed 64 bits (with 64 components: beyond 524,288), have no row.
    The first centroids are the vectors whose ids have the smallest hashes (fewer if there
    are fewer vectors with an id); each round then moves every centroid to the floor of its
    vectors' mean, and one without vectors stays. Repeated rows count as often as given."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    centroids = _first_centroids(rows, dimensions, clusters, seed)
    for _ in range(rounds if centroids else 0):
        found = _summaries(rows, centroids, dimensions)
        centroids = [[total // found[i][0] for total in found[i][2]] if i in found else old
                     for i, old in enumerate(centroids)]
    inertia = {i: row[1] for i, row in _summaries(rows, centroids, dimensions).items()} if centroids else {}
    found = rows.mapInArrow(_assigned(centroids, dimensions, inertia), f"id {kind}, {_ASSIGNED}")
    return found.withColumnRenamed("id", id_column)


def _first_centroids(rows: DataFrame, dimensions: int, clusters: int, seed: int) -> list[list[int]]:
    """The vectors with the smallest hashes of their ids.

    Only hashes below a bound reach the driver, a few times as many as are needed."""
    hashed = rows.filter("id is not null").select(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("id"), "vector")
    share = 4 * clusters / max(rows.count(), 1)
    while True:
        bound = f"{min(int(share * 16**12), 16**12 - 1):012x}g"
        found = hashed.filter(F.col("id") < bound).mapInArrow(_steps(dimensions), "id string, vector array<long>")
        first = sorted(map(tuple, found.collect()))[:clusters]
        if len(first) == clusters or share >= 1:
            return [vector for _, vector in first]
        share *= 4


def _summaries(rows: DataFrame, centroids: list[list[int]], dimensions: int) -> dict[int, tuple]:
    """For each centroid with vectors: their number, summed distances and summed components."""
    parts = rows.select("vector").mapInArrow(
        _summed(centroids, dimensions), "cluster int, n long, distance long, sums array<long>")
    total = lambda value: F.sum(value.cast("decimal(38,0)"))
    found = parts.groupBy("cluster").agg(F.sum("n"), total(F.col("distance")),
                                         *[total(F.col("sums")[i]) for i in range(dimensions)])
    return {row[0]: (row[1], int(row[2]), [int(s) for s in row[3:]]) for row in found.collect()}  # one per centroid


def integer_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and these vectors in integer steps, one per line."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    places = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(invalid="ignore"):
        steps = np.floor(values * SCALE)
        usable = (np.abs(steps) <= largest_component(62, dimensions)).all(axis=1)
    return places[usable], steps[usable].astype(np.int64)


class Tournament:
    """Finds the nearest centroid of integer vectors; the smaller number wins a tie."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        squares = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and its squared distance."""
        largest = max(np.abs(vectors).max(initial=0), np.abs(self.centroids).max())
        exact = np.float64 if largest <= largest_component(53, vectors.shape[1]) else np.int64
        normals, winners = self.normals.astype(exact), np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), _BLOCK):
            block, winner = vectors[start : start + _BLOCK].astype(exact), winners[start : start + _BLOCK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", normals[winner, rival], block)
                winner[side > self.thresholds[winner, rival]] = rival
        return winners, ((vectors - self.centroids[winners]) ** 2).sum(axis=1)


def _steps(dimensions: int):
    """The usable vectors in integer steps."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, vectors = integer_vectors(batch["vector"], dimensions)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(places) + 1) * dimensions, pa.int32()), pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(places)), lists], names=["id", "vector"])
    return steps


def _summed(centroids: list[list[int]], dimensions: int):
    """One row per centroid that is nearest to a vector of this task."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament, found = Tournament(centroids), {}
        for batch in batches:
            _, vectors = integer_vectors(batch["vector"], dimensions)
            winners, distances = tournament.nearest(vectors)
            for i in np.unique(winners).tolist():
                own = winners == i
                n, distance, sums = found.get(i, (0, 0, [0] * dimensions))
                found[i] = (n + int(own.sum()), distance + sum(distances[own].tolist()),
                            [a + b for a, b in zip(sums, vectors[own].sum(axis=0).tolist())])
        columns = zip(*((i, *sums) for i, sums in found.items())) if found else [[]] * 4
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["cluster", "n", "distance", "sums"])
    return summed


def _assigned(centroids: list[list[int]], dimensions: int, inertia: dict[int, int]):
    """Each usable vector's centroid and distance, with the sums over its cluster and over all."""
    total, digests = sum(inertia.values()), [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not centroids:
            return
        tournament = Tournament(centroids)
        of_cluster = np.array([inertia.get(i, 0) for i in range(len(centroids))], np.int64)
        for batch in batches:
            places, vectors = integer_vectors(batch["vector"], dimensions)
            winners, distances = tournament.nearest(vectors)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(places)), pa.array(winners, pa.int32()), pa.array(distances),
                 pa.array(of_cluster[winners]), pa.array(np.full(len(places), total)),
                 pa.array(digests).take(pa.array(winners))],
                names=["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])
    return assigned
