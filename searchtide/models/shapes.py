"""Cluster keywords by the seasonal shape of their interest over a year."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.arrays import array_sum
from searchtide.operators.matrices import MONTH_COLUMNS
from searchtide.workspace import materialize

# K-means has converged once no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 5e-4


@dataclass(frozen=True)
class ShapeClusters:
    """Each keyword's ``cluster`` and squared ``distance`` to its centroid, plus the centroids."""

    members: DataFrame
    centres: DataFrame


def cluster_shapes(
    profiles: DataFrame, n_clusters: int = 8, max_iterations: int = 40, seed: int = 0
) -> ShapeClusters:
    """Cluster monthly profiles with k-means after normalizing each by its annual total."""
    year_sum = F.col("year_sum")
    shape = F.array(*[F.try_divide(F.col(name), year_sum) for name in MONTH_COLUMNS])
    with_totals = profiles.withColumn(
        "year_sum", reduce(add, map(F.col, MONTH_COLUMNS))
    )
    shapes = materialize(
        with_totals.filter(year_sum > 0).select("keyword", shape.alias("shape"))
    )
    assignments = _assign_clusters(shapes, n_clusters, max_iterations, seed)

    means = [F.avg(F.col("shape")[i]) for i in range(len(MONTH_COLUMNS))]
    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_keywords"),
        *[mean.alias(name) for mean, name in zip(means, MONTH_COLUMNS)],
    )
    squared_diffs = F.zip_with(
        "shape", F.array(*MONTH_COLUMNS), lambda x, mean: F.pow(x - mean, 2)
    )
    # Safe to broadcast: there is only one row per cluster.
    members = assignments.join(F.broadcast(centroids), "cluster").select(
        "keyword", "shape", "cluster", array_sum(squared_diffs).alias("distance")
    )
    return ShapeClusters(members, centroids)


def _assign_clusters(
    shapes: DataFrame, n_clusters: int, max_iterations: int, seed: int
) -> DataFrame:
    # Spark's k-means fails unless it starts with k distinct centroids. Cap k at the number of distinct
    # shapes, and allow one initialization step per additional centroid in case outliers dominate sampling.
    k = len(shapes.select("shape").distinct().take(n_clusters))
    if k < 2:
        return shapes.withColumn("cluster", F.lit(0))
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(
        k=k,
        initSteps=k - 1,
        maxIter=max_iterations,
        tol=_CONVERGENCE_TOLERANCE,
        seed=seed,
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .withColumnRenamed("prediction", "cluster")
    )
