"""Topic clusters of paper embeddings (spherical k-means with Spark ML).

Vectors are scaled to unit length in Arrow batches with numpy, then
clustered with ``pyspark.ml.clustering.KMeans`` (k-means|| initialisation,
distributed Lloyd iterations). On unit vectors Euclidean k-means groups by
cosine similarity.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def unit_vectors(vectors: DataFrame, vec_col: str = "embedding", out_col: str = "unit") -> DataFrame:
    """Each vector divided by (its L2 norm + 1e-10); a zero vector stays zero.

    Runs as one numpy pass per Arrow batch: array lambdas in SQL are
    interpreted element by element and are far slower for 768-value vectors.
    """
    import pyarrow as pa
    from pyspark.sql import types as T

    from paperlake.operators.similarity import normalise, to_matrix

    src = vectors.withColumn(vec_col, F.col(vec_col).cast("array<double>"))
    schema = T.StructType(src.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()), True)])

    def run(batches):
        for batch in batches:
            m = normalise(to_matrix(batch.column(vec_col))) if len(batch) else np.zeros((0, 0))
            n, d = m.shape if m.size else (len(batch), 0)
            offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32) if d else np.zeros(n + 1, np.int32))
            unit = pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, unit], names=[*batch.schema.names, out_col])

    return src.mapInArrow(run, schema)


def default_k(n: int) -> int:
    """About sqrt(n / 2) clusters, at least 2."""
    return max(2, round(math.sqrt(max(n, 1) / 2)))


def fit_centroids(
    units: DataFrame,
    k: int,
    seed: int = 42,
    max_iter: int = 20,
    unit_col: str = "unit",
) -> np.ndarray:
    """Cluster centres of all unit vectors; only the k centres reach the driver."""
    from paperlake.session import durable

    features = durable(units.select(array_to_vector(unit_col).alias("features")))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(features)
    return np.asarray([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])


def embedding_clusters(vectors: DataFrame, k: int | None = None, seed: int = 42) -> DataFrame:
    """Assign each stored embedding row to a topic cluster.

    Returns arxiv_id, embedded_at, cluster, similarity (cosine to the
    cluster's centre) and cluster_size.
    """
    from paperlake.operators.ann import assign_clusters

    units = unit_vectors(vectors.where(F.col("embedding").isNotNull()))
    k = k or default_k(units.count())
    centroids = fit_centroids(units, k, seed)
    assigned = assign_clusters(vectors, centroids)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(F.broadcast(sizes), "cluster").select(
        "arxiv_id", F.timestamp_micros("ts").alias("embedded_at"), "cluster", F.col("cos").alias("similarity"),
        "cluster_size",
    )
