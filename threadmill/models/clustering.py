"""K-means clustering of comment embeddings into topics."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.vectors import squared_distance
from threadmill.models.convergence import check_convergence
from threadmill.sources.scratch import materialize
from threadmill.sources.snapshot_table import SnapshotTable

# K-means has converged when no centroid moves by more than this fraction of the data's total standard deviation.
CONVERGENCE_TOLERANCE = 0.003
MAX_ITERATIONS = 100


def cluster(
    embeddings: DataFrame,
    centroid_table: SnapshotTable,
    num_clusters: int = 16,
    seed: int = 0,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each `(comment_id, embedding)` row a k-means `cluster_id` and its `squared_distance` to the centroid.

    Overwrites `centroid_table`, a `layouts.CLUSTER_CENTROIDS` table, with the exact mean of each cluster's members.
    Emits a `ConvergenceWarning` if the centroids have not converged after `max_passes` iterations.
    """
    points = materialize(embeddings.select("comment_id", "embedding")).withColumn(
        "features", array_to_vector(F.col("embedding"))
    )
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", F.lit(0))
    else:
        stddev = math.sqrt(
            points.select(Summarizer.variance(F.col("features")))
            .first()[0]
            .toArray()
            .sum()
        )
        k_means = KMeans(
            k=num_clusters,
            predictionCol="cluster_id",
            tol=CONVERGENCE_TOLERANCE * stddev,
            maxIter=max_passes,
            seed=seed,
        )
        model = k_means.fit(points)
        check_convergence("the centres", model.summary.numIter, max_passes)
        assignments = model.transform(points)

    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroid_table.replace(
        assignments.groupBy("cluster_id").agg(
            F.count("*").alias("size"), centroid.alias("centre")
        )
    )
    return assignments.join(F.broadcast(centroid_table.read()), "cluster_id").select(
        "comment_id",
        "cluster_id",
        squared_distance("embedding", "centre").alias("squared_distance"),
    )
