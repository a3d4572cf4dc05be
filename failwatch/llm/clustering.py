"""Exact k-means that skips most distance computations by geometric bounds.

Each vector carries an upper bound on the distance to its own centroid and a
lower bound on the distance to any other. When centroids move, the lower bound
need not give way by the longest move: all members of a cluster lie in a sphere,
and plane geometry tells how much closer a moved centroid can have come to any
point of it. Only vectors whose bounds overlap are compared with all centroids,
in integers, so the result equals that of a full scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import stored
from failwatch.session import ship_package

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64  # a component x becomes floor(SCALE * x)
# Largest size of a scaled component. Squared distances of 64 components then fit 64 bits.
LARGEST = 2 ** 27
# Share of a bound given up at each step, far above the rounding errors of doubles.
MARGIN = 1e-9
MOST_LONG = 2 ** 63 - 1


def closing_in(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, the most by which another centroid can have come closer to one of its members.

    Members of cluster i lie within ``radius[i]`` of ``old[i]``. For a centroid that moves along a
    path, points whose distance shrinks by the same amount form a hyperbola around the path's middle,
    inside the cone of its asymptotes. So a point gains at most the path's length times the cosine of
    its angle to the path, seen from the middle. The smallest angle in a sphere is that of its tangent.
    """
    path = new - old
    length = np.linalg.norm(path, axis=1)
    to_sphere = old[:, None] - (old + new)[None] / 2
    distance = np.linalg.norm(to_sphere, axis=2)
    cosine = np.einsum("ijd,jd->ij", to_sphere, path) / np.maximum(distance * length, 1e-300)
    half_width = np.arcsin(np.clip(radius[:, None] / np.maximum(distance, 1e-300), 0, 1))
    angle = np.maximum(0.0, np.arccos(np.clip(cosine, -1, 1)) - half_width)
    gain = length * np.where(distance <= radius[:, None], 1.0, np.maximum(0.0, np.cos(angle)))
    np.fill_diagonal(gain, 0.0)
    return gain.max(axis=1)


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the centroid in the same row, in integers."""
    gap = points - centroids
    return np.einsum("nd,nd->n", gap, gap)


def reassign(points: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: np.ndarray,
             moved: np.ndarray, closer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid (of equals the first) and bounds of each point, and how many points were compared with all centroids.

    ``moved`` is how far each centroid moved since the bounds held, ``closer`` the result of :func:`closing_in`.
    """
    cluster, upper = cluster.copy(), upper + moved[cluster]
    lower = lower - closer[cluster] - MARGIN * (1 + lower)
    unsure = np.flatnonzero(upper >= lower)
    upper[unsure] = np.sqrt(squared(points[unsure], centroids[cluster[unsure]]))
    unsure = unsure[upper[unsure] >= lower[unsure]]
    if len(unsure):
        some = points[unsure]
        far = np.einsum("nd,nd->n", some, some)[:, None] - 2 * (some @ centroids.T) + np.einsum("kd,kd->k", centroids, centroids)
        cluster[unsure] = best = far.argmin(axis=1)
        row = np.arange(len(unsure))
        upper[unsure] = np.sqrt(far[row, best])
        far[row, best] = MOST_LONG
        lower[unsure] = np.sqrt(far.min(axis=1)) if len(centroids) > 1 else np.inf
    return cluster, upper, lower, len(unsure)


def _map_points(state: DataFrame, schema: str, centroids, moved, closer, last: bool) -> DataFrame:
    ship_package(state.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors, cluster, upper, lower = batch.columns
            points = vectors.flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            cluster, upper, lower, _ = reassign(points, cluster.to_numpy(), upper.to_numpy(), lower.to_numpy(), centroids, moved, closer)
            number = pa.array(cluster, pa.int32())
            if last:
                yield pa.record_batch([ids, number, pa.array(squared(points, centroids[cluster]))], ["id", "cluster", "distance"])
            else:
                yield pa.record_batch([ids, vectors, number, pa.array(upper), pa.array(lower)], ["id", "vector", "cluster", "upper", "lower"])

    return state.mapInArrow(run, schema)


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int = DIMENSIONS) -> DataFrame:
    """``id`` and integer ``vector`` of the rows with exactly ``dimensions`` finite components."""
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double") * SCALE))).cast("int")
    return (vectors.where((F.size(vector) == dimensions) & finite)
            .select(F.col(f"`{id_col}`").cast("long").alias("id"), F.transform(vector, whole).alias("vector")))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, id_col: str = "vec_id",
                    vector_col: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster, squared distance, inertias and the centroid's digest of every usable vector.

    A vector is usable with exactly ``dimensions`` components, none NULL or not finite; others are
    left out. Components beyond ``LARGEST / SCALE`` count as that value. The vectors whose
    SHA-256 of ``1:<id>`` is smallest are the first centroids; a NULL id comes last. With fewer vectors than ``clusters``
    each starts its own. Ties go to the smaller cluster number, and empty clusters keep their centroid.
    Repeated rows count each time. Sums beyond 64 bits stay at the largest long. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = stored(scaled_vectors(vectors, id_col, vector_col, dimensions))
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    moved = closer = np.zeros(len(first))
    # Bounds that say nothing make the first round compare every vector with all centroids.
    state = points.select("id", "vector", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    for _ in range(rounds if first else 0):
        state = stored(_map_points(state, "id long, vector array<int>, cluster int, upper double, lower double", centroids, moved, closer, False))
        sums = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("upper").alias("radius"),
                                            *[F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dimensions)]).collect()
        new, radius = centroids.copy(), np.zeros(len(first))
        for row in sums:
            new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
            radius[row["cluster"]] = row["radius"] * (1 + MARGIN)
        moved = np.linalg.norm((new - centroids).astype(float), axis=1)
        closer = closing_in(centroids.astype(float), new.astype(float), radius)
        centroids = new
    placed = stored(_map_points(state, "id long, cluster int, distance long", centroids, moved, closer, True))
    total = {r["cluster"]: int(r["total"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    rows = [(c, min(t, MOST_LONG), min(sum(total.values()), MOST_LONG), digest(c)) for c, t in total.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(F.broadcast(about), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
