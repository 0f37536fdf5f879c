"""Cluster peers into geographic regions with spherical k-means.

Locations are unit vectors, so regions may span the date line or a pole. Aggregating peers on a
one-degree grid gives initial centroids close to the final ones, which are then refined over all
peers. Vectors are summed as integers, so the result doesn't depend on the partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.sources.folders import snapshot
from stakelens.staging.peers import current_peers

DEFAULT_NUM_REGIONS = 8
EARTH_RADIUS_KM = 6371
# The fit has converged when every centroid is within this distance of the mean of its peers.
CONVERGENCE_TOLERANCE_KM = 10

_AXES = ("x", "y", "z")
_FIXED_POINT_SCALE = 1e9
_SEEDING_TRIALS = 8
_SEEDING_ITERATIONS = 100


def get_geolocated_peers(documents: DataFrame) -> DataFrame:
    """Return current peers with valid coordinates, excluding (0, 0), which marks a failed lookup."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    peers = current_peers(
        documents, ["geo_location.latitude", "geo_location.longitude"]
    )
    is_valid = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    return peers.filter(is_valid).select("node_id", latitude, longitude)


def _with_vector(points: DataFrame) -> DataFrame:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return points.withColumns(
        {
            axis: F.rint(coord * _FIXED_POINT_SCALE).cast("int")
            for axis, coord in zip(_AXES, vector)
        }
    )


def _vector_sum() -> Column:
    return F.array(
        *[F.sum(F.col(axis).cast("decimal(10,0)")).cast("double") for axis in _AXES]
    ).alias("sum")


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _init_centroids(points: DataFrame, num_regions: int) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs over the non-empty grid cells (at most 65,341)."""
    grid = points.groupBy(F.floor("latitude"), F.floor("longitude")).agg(_vector_sum())
    cell_sums = np.array(sorted(cell["sum"] for cell in grid.collect()))
    weights = np.linalg.norm(cell_sums, axis=1)
    cells = _normalize_vectors(cell_sums, cell_sums)
    if len(cells) <= num_regions:
        return cells

    def run_kmeans(rng: np.random.Generator) -> np.ndarray:
        centroids = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centroids) < num_regions:
            cost = weights * np.maximum(1 - (cells @ centroids.T).max(axis=1), 1e-18)
            centroids = np.vstack(
                [centroids, cells[rng.choice(len(cells), p=cost / cost.sum())]]
            )
        for _ in range(_SEEDING_ITERATIONS):
            membership = np.eye(num_regions)[(cells @ centroids.T).argmax(axis=1)]
            centroids, prev_centroids = (
                _normalize_vectors(membership.T @ cell_sums, centroids),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return centroids

    trials = [
        run_kmeans(np.random.default_rng(seed)) for seed in range(_SEEDING_TRIALS)
    ]
    return max(
        trials, key=lambda centroids: (cell_sums @ centroids.T).max(axis=1).sum()
    )


def _with_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of the nearest centroid as ``region`` and the squared chord distance to it as ``chord``."""

    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            (F.col(axis) - float(coord)) ** 2
            for axis, coord in zip(_AXES, centroid * _FIXED_POINT_SCALE)
        )

    distances = points.withColumn("chords", F.array(*map(squared_distance, centroids)))
    min_dist = F.array_min("chords")
    return distances.withColumns(
        {
            "chord": min_dist,
            "region": (F.array_position("chords", min_dist) - 1).cast("int"),
        }
    )


def _fit_centroids(
    points: DataFrame, centroids: np.ndarray, num_regions: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points, adding the farthest point as a centroid while there are too few regions."""
    vector = F.array(*_AXES)
    while True:
        clusters = sorted(
            _with_nearest_centroid(points, centroids)
            .groupBy("region")
            .agg(
                _vector_sum(),
                F.max(F.struct("chord", vector.alias("vector"))).alias("remotest"),
                (F.min(vector) != F.max(vector)).alias("divisible"),
            )
            .collect()
        )
        active_centroids = centroids[[row["region"] for row in clusters]]
        means = _normalize_vectors(
            np.array([row["sum"] for row in clusters]), active_centroids
        )
        # Points within two fixed-point units (about a centimetre) of their centroid count as the same location.
        farthest_points = [
            row["remotest"]
            for row in clusters
            if row["divisible"] and row["remotest"]["chord"] > 4
        ]
        if len(clusters) < num_regions and farthest_points:
            centroids = np.vstack(
                [means, np.array(max(farthest_points)["vector"]) / _FIXED_POINT_SCALE]
            )
        elif (
            np.linalg.norm(means - active_centroids, axis=1).max() * EARTH_RADIUS_KM
            > CONVERGENCE_TOLERANCE_KM
        ):
            centroids = means
        else:
            return active_centroids


def with_regions(
    points: DataFrame, num_regions: int = DEFAULT_NUM_REGIONS
) -> DataFrame:
    """Add each point's ``region``, numbered from west to east, and that region's centroid in degrees.

    No region is empty, and there are fewer than ``num_regions`` only if there are fewer distinct locations.
    """
    vectors = snapshot(_with_vector(points))
    centroids = np.eye(1, 3)
    if vectors.count:
        centroids = _fit_centroids(
            vectors.rows, _init_centroids(vectors.rows, num_regions), num_regions
        )
    x, y, z = centroids.T
    latitudes = np.degrees(np.arctan2(z, np.hypot(x, y)))
    longitudes = np.degrees(np.arctan2(y, x))
    order = np.argsort(longitudes, kind="stable")
    return _with_nearest_centroid(vectors.rows, centroids[order]).select(
        *points.columns,
        "region",
        F.get(F.lit(latitudes[order].tolist()), "region").alias("centre_latitude"),
        F.get(F.lit(longitudes[order].tolist()), "region").alias("centre_longitude"),
    )
