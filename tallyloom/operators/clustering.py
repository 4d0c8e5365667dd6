"""K-means clustering initialized from existing group assignments.

Spark ML's ``KMeans`` does not accept initial centroids. Initializing from existing groups guarantees clusters that
are at least as compact as those groups, and needs no random seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import named

_CONVERGENCE_TOLERANCE = 1e-9

Centroid = list[float]


def with_standardized_point(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``point``, an array of the z-scores of ``columns``. Null inputs count as 0, and constant columns map to 0."""
    features = [F.coalesce(named(name).cast("double"), F.lit(0.0)) for name in columns]
    stats = df.agg(
        *(F.struct(F.avg(v), F.stddev_pop(v), F.min(v) < F.max(v)) for v in features)
    ).first()
    z_scores = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
    return df.withColumn("point", F.array(*z_scores))


def with_cluster(
    points_df: DataFrame, dimensions: int, init_column: str, num_clusters: int
) -> DataFrame:
    """Run k-means and add ``cluster``, the ID of the centroid nearest to each row's ``point``.

    ``init_column`` holds the initial assignments, with at most ``num_clusters`` groups. The result has fewer clusters
    only if there are too few distinct points. Each iteration runs one aggregation over ``points_df``, which should be
    materialized, and collects only the centroids.
    """
    mean_point = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(dimensions))
    ).alias("centre")

    def compute_centroids(assignment: Column) -> list[Centroid]:
        rows = points_df.groupBy(assignment).agg(mean_point).take(num_clusters + 1)
        if len(rows) > num_clusters:
            raise ValueError(
                f"{init_column} divides the rows into more than {num_clusters} groups"
            )
        return sorted(row.centre for row in rows)

    centroids = compute_centroids(named(init_column))
    # Moving a centroid always reduces the within-cluster variance, so no assignment repeats and the loop terminates.
    while True:
        previous_centroids = _add_missing_centroids(points_df, centroids, num_clusters)
        centroids = compute_centroids(_nearest_centroid(previous_centroids))
        if _has_converged(previous_centroids, centroids):
            return points_df.withColumn(
                "cluster", _nearest_centroid(previous_centroids)
            )


def _add_missing_centroids(
    points_df: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Seed each missing cluster with the point farthest from its nearest existing centroid."""
    while 0 < len(centroids) < num_clusters:
        distance, point = points_df.agg(
            F.max(F.struct(F.array_min(_squared_distances(centroids)), "point"))
        ).first()[0]
        if distance <= _CONVERGENCE_TOLERANCE**2:
            break
        centroids = sorted([*centroids, point])
    return centroids


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances))


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(F.lit(centroids).cast("array<array<double>>"), squared_distance)


def _has_converged(before: Sequence[Centroid], after: Sequence[Centroid]) -> bool:
    return len(before) == len(after) and all(
        abs(old - new) <= _CONVERGENCE_TOLERANCE
        for pair in zip(before, after)
        for old, new in zip(*pair)
    )
