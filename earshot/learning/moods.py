"""K-means clustering of tracks into moods by their audio features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    sqrt,
    struct,
)

from earshot.schemas import RATIO_FEATURES
from earshot.sources.store import TableStore

Centroids = Sequence[Sequence[float]]

# Clustering has converged once at most this fraction of tracks would be reassigned.
_CONVERGENCE_TOLERANCE = 0.015
_TRACKS_PER_TASK = 1_000_000


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}d, 2)"
            for name, value in zip(RATIO_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _cluster_means(points: DataFrame, centroids: Centroids) -> dict[int, list[float]]:
    """Return the mean of each non-empty cluster. Decimal sums make it independent of row order."""
    sums = [
        F.sum(col(name).cast("decimal(18,15)")).cast("double")
        for name in RATIO_FEATURES
    ]
    mean = array(*[total / count("*") for total in sums])
    return dict(
        sorted(points.groupBy(_nearest_centroid(centroids)).agg(mean).collect())
    )


def _farthest_point(points: DataFrame, centroids: Centroids) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    min_sq_distance = array_min(_squared_distances(centroids)).alias("gap")
    farthest = points.agg(
        F.max(struct(min_sq_distance, array(*RATIO_FEATURES).alias("point")))
    ).first()[0]
    return farthest.point if farthest.gap > 1e-24 else None


def _fill_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> tuple[Centroids, Centroids]:
    """Return the centroids and means of ``k`` non-empty clusters, or as many as the data allows.

    Each missing cluster is seeded at the farthest point.
    """
    while True:
        means = _cluster_means(points, centroids)
        centroids = [centroids[cluster_id] for cluster_id in means]
        new_centroid = (
            _farthest_point(points, centroids) if len(centroids) < k else None
        )
        if new_centroid is None:
            return centroids, list(means.values())
        centroids.append(new_centroid)


def _refine_centroids(
    points: DataFrame, centroids: Centroids, k: int
) -> tuple[Centroids, Centroids]:
    """Repeat :func:`_fill_empty_clusters` until nearly every point is nearest to its cluster mean.

    This is needed because MLlib may leave a cluster empty or stop before convergence.
    """
    while True:
        centroids, means = _fill_empty_clusters(points, centroids, k)
        is_reassigned = (_nearest_centroid(centroids) != _nearest_centroid(means)).cast(
            "int"
        )
        if points.agg(avg(is_reassigned)).first()[0] <= _CONVERGENCE_TOLERANCE:
            return centroids, means
        centroids = means


def _fit_kmeans(points: DataFrame, num_points: int, k: int) -> Centroids:
    """Fit k-means on deterministically partitioned, sorted rows, as seeding depends on layout."""
    partitioned = points.repartition(num_points // _TRACKS_PER_TASK + 4, "track_id")
    vector = array_to_vector(array(*RATIO_FEATURES)).alias("features")
    vectors = partitioned.sortWithinPartitions("track_id").select(vector)
    model = KMeans(k=k, seed=0, tol=0.01).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def assign_moods(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each track's nearest centroid as ``mood_id``, and its ``distance`` from it."""
    return _with_cluster_distance(points, centroids, centroids)


def _with_cluster_distance(
    points: DataFrame, assignment_centroids: Centroids, centroids: Centroids
) -> DataFrame:
    distance = sqrt(get(_squared_distances(centroids), col("mood_id"))).alias(
        "distance"
    )
    return points.withColumn("mood_id", _nearest_centroid(assignment_centroids)).select(
        "track_id", "mood_id", distance
    )


def fit_mood_clusters(points: DataFrame, store: TableStore, k: int = 8) -> DataFrame:
    """Cluster tracks into ``k`` moods and return each track's assignment.

    ``points`` is the output of :func:`~earshot.learning.audio.select_audio_features`. The cluster
    means are saved in the store's ``notes`` under ``centres``, for use by :func:`assign_moods`.
    """
    num_points = points.count()
    assignment_centroids, centroids = (
        _refine_centroids(points, _fit_kmeans(points, num_points, k), k)
        if num_points
        else ([], [])
    )
    with store.change() as txn:
        txn.notes["centres"] = centroids
    return _with_cluster_distance(points, assignment_centroids, centroids)
