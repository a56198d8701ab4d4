"""Dividing rows into segments of similar points by distributed k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segments(points: DataFrame, column: str, k: int, starts: int = 5, max_iter: int = 40, seed: int = 1) -> DataFrame:
    """The distinct non-null points of an array column, each with its ``segment`` from 0 to ``k`` - 1.

    Equal points are counted once and weighted by their number, so the work depends
    on how many different points there are. k-means runs from several starts, each
    spread over the points by sampling in Spark; the one with the smallest sum of
    squared distances whose segments all hold points is used. With at most ``k``
    distinct points each is a segment of its own.
    """
    weighted = points.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("weight"))
    weighted = weighted.withColumn("features", array_to_vector(column)).persist()
    try:
        few = weighted.limit(k + 1).count() <= k
        if few:
            return weighted.select(column, (F.row_number().over(Window.orderBy(column)) - 1).alias("segment"))
        best = None
        for start in range(starts):
            model = KMeans(k=k, seed=seed + start, maxIter=max_iter, tol=1e-4, weightCol="weight").fit(weighted)
            summary = model.summary
            rank = (-sum(size > 0 for size in summary.clusterSizes), summary.trainingCost)
            if best is None or rank < best[0]:
                best = rank, model
    finally:
        weighted.unpersist()
    return best[1].transform(weighted).select(column, F.col("prediction").alias("segment"))
