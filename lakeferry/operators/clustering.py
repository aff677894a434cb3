"""MLlib k-means clustering that guarantees non-empty clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    zip_with,
)

# Training stops once the centroids converge, almost always well before this limit.
_MAX_ITERATIONS = 200

# In rare cases an initialization leads to an empty cluster, so retry with a different seed.
_SEEDS = range(20)


def k_means(df: DataFrame, vector_col: str, k: int) -> DataFrame:
    """Add each point's 0-based ``cluster`` and its ``distance`` to the cluster centroid.

    Produces ``k`` clusters, or one per distinct vector if there are fewer. ``df`` is read
    several times and should be materialized.
    """
    distinct_vectors = [row[0] for row in df.select(vector_col).distinct().take(k + 1)]
    if len(distinct_vectors) <= k:
        centroid_array = lit(distinct_vectors).cast("array<array<double>>")
        cluster = (array_position(centroid_array, col(vector_col)) - 1).cast("int")
        return df.withColumns({"cluster": cluster, "distance": lit(0.0)})

    clustered_df = _with_clusters(df, vector_col, k)
    mean = array(
        *(avg(col(vector_col)[axis]) for axis in range(len(distinct_vectors[0])))
    )
    centroids = dict(clustered_df.groupBy("cluster").agg(mean).collect())
    centroid = lit([centroids[cluster] for cluster in range(k)])[col("cluster")]
    squared_diffs = zip_with(vector_col, centroid, lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.withColumn("distance", distance)


def _with_clusters(df: DataFrame, vector_col: str, k: int) -> DataFrame:
    features_df = df.withColumn("_features", array_to_vector(col(vector_col)))
    kmeans = KMeans(
        featuresCol="_features", predictionCol="cluster", k=k, maxIter=_MAX_ITERATIONS
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).setTol(0.0).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("_features")
    raise RuntimeError(
        f"none of {len(_SEEDS)} starts gave {k} clusters that all have points"
    )
