"""Clustering of feeds by failure profile, so that similar feeds can share thresholds and remediation steps."""

from __future__ import annotations

import itertools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from feedvitals.functions.grading import ISSUES
from feedvitals.session import materialize

ISSUE_SHARE_COLUMNS = dict(
    zip(("fetch_stale_share", "source_stale_share", "lag_high_share"), ISSUES)
)

_ATTEMPTS_PER_START = 10


def build_failure_profiles(health: DataFrame) -> DataFrame:
    """Compute the fraction of each feed's buckets that have each primary issue."""
    return health.groupBy("feed_type").agg(
        *[
            (count_if(col("primary_issue") == issue) / count("*")).alias(column)
            for column, issue in ISSUE_SHARE_COLUMNS.items()
        ]
    )


def cluster_feeds(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Add a zero-based ``cluster_id`` using the lowest-cost model from ``n_init`` seeded k-means runs.

    If there are at most ``n_clusters`` distinct profiles, each gets its own cluster.
    """
    points = materialize(profiles).withColumn("point", array(*ISSUE_SHARE_COLUMNS))
    distinct_points = sorted(
        point for (point,) in points.select("point").distinct().take(n_clusters + 1)
    )
    if len(distinct_points) <= n_clusters:
        centroids = array(*map(lit, distinct_points)).cast("array<array<double>>")
        clustered = points.withColumn(
            "cluster_id", array_position(centroids, col("point")).cast("int") - 1
        )
    else:
        vectors = points.withColumn("features", array_to_vector(col("point")))
        clustered = _fit_best_kmeans(vectors, n_clusters, n_init).transform(vectors)
    return clustered.select(*profiles.columns, "cluster_id")


def _fit_best_kmeans(vectors: DataFrame, n_clusters: int, n_init: int) -> KMeansModel:
    # With many duplicate profiles, an initialization step may find only one new centroid, so run one per cluster.
    kmeans = KMeans(
        k=n_clusters,
        initSteps=n_clusters,
        maxIter=100,
        tol=0.0,
        predictionCol="cluster_id",
    )
    models = (
        kmeans.setSeed(seed).fit(vectors)
        for seed in range(n_init * _ATTEMPTS_PER_START)
    )
    valid_models = (
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters
    )
    best_model = min(
        itertools.islice(valid_models, n_init),
        key=lambda model: model.summary.trainingCost,
        default=None,
    )
    if best_model is None:
        raise RuntimeError(
            f"k-means found no split into {n_clusters} non-empty clusters."
        )
    return best_model
