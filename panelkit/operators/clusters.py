"""Group vectors into clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.joins import materialized

# Starts always made, and made at most while a cluster stays empty.
STARTS = 12
MAX_STARTS = 40


def clustered(df: DataFrame, vector: str, k: int, starts: int = STARTS) -> DataFrame:
    """``df`` with its ``cluster`` (1 to ``k``) and the ``distance`` from its vector to the cluster's mean.

    ``vector`` is a column of arrays of finite doubles, all equally long. The split is the best of
    several k-means runs, judged first by the clusters in use and then by the sum of squared
    distances. Equal vectors are clustered as one that weighs more, so they share a cluster,
    and any number of copies costs one row. Up to ``k`` different vectors have a cluster each.
    An empty table gives an empty result.
    """
    rows = materialized(df, "vectors")
    features = array_to_vector(vector).alias("features")
    points = materialized(rows.groupBy(vector).agg(F.count(F.lit(1)).cast("double").alias("weight"))
                          .select("weight", features), "points")
    different = points.count()
    if not different:
        return rows.select("*", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    # A vector alone decides its cluster, so rows get theirs where they are read.
    if different <= k:
        numbers = rows.select(vector).distinct().withColumn("cluster", F.row_number().over(Window.orderBy(vector)))
        split = rows.join(F.broadcast(numbers), vector)
    else:
        split = (_best_model(points, k, starts).transform(rows.select("*", features)).drop("features")
                 .withColumn("cluster", F.col("cluster") + 1))
    at = F.posexplode(vector).alias("at", "value")
    means = materialized(split.select("cluster", at).groupBy("cluster", "at").agg(F.avg("value").alias("mean"))
                         .groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "mean"))), lambda m: m["mean"]).alias("centre")), "centres")
    squares = F.zip_with(vector, "centre", lambda x, m: (x - m) * (x - m))
    return split.join(F.broadcast(means), "cluster").select(
        *rows.columns, "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance"))


def _best_model(points: DataFrame, k: int, starts: int) -> KMeansModel:
    """The best of several runs; further ones are made while a cluster stays empty."""
    best, best_rank = None, None
    for seed in range(MAX_STARTS):
        if seed >= starts and -best_rank[0] == k:
            break
        # Random starts take k different vectors, where the other way may find fewer in a small table;
        # only the solver by rows can go on from fewer.
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, solver="row", weightCol="weight", predictionCol="cluster",
                       initMode="random" if seed % 2 else "k-means||").fit(points)
        rank = (-sum(size > 0 for size in model.summary.clusterSizes), model.summary.trainingCost)
        if best is None or rank < best_rank:
            best, best_rank = model, rank
    return best
