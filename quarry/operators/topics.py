"""Describe clusters of vectors by their mean direction and most typical member."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import divide


def mean_vectors(rows: DataFrame, by: str, vector_col: str = "coords") -> DataFrame:
    """``by, n, mean``: the coordinate-wise mean of each group's vectors, of any length."""
    return (rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                                 Summarizer.mean(array_to_vector(vector_col)).alias("mean"))
            .select(by, "n", vector_to_array("mean").alias("mean")))


def dot(a: Column, b: Column) -> Column:
    """Sum of the products of two vectors' elements."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unit(v: Column) -> Column:
    """``v`` scaled to length 1; null for a zero vector."""
    length = F.sqrt(dot(v, v))
    return F.when(length > 0, divide(v, length))


def describe_clusters(labelled: DataFrame) -> DataFrame:
    """``cluster_id, n_vectors, direction, typical_id`` of labelled vectors.

    ``labelled`` has ``point_id, coords, cluster_id``. The typical member has
    the greatest cosine similarity to the mean direction, the lowest id on a
    tie; zero vectors have no direction and are never typical. Equal vectors
    give equal similarities, so ties are exact.
    """
    means = mean_vectors(labelled, "cluster_id").select(
        "cluster_id", F.col("n").alias("n_vectors"), unit(F.col("mean")).alias("direction"))
    likeness = dot(unit(F.col("coords")), F.col("direction"))
    # There is one row of means per cluster.
    typical = (labelled.join(means, "cluster_id").withColumn("likeness", likeness)
               .where(F.col("likeness").isNotNull()).groupBy("cluster_id")
               .agg(F.max(F.struct("likeness", -F.col("point_id")))["col2"].alias("typical_id")))
    return means.join(typical, "cluster_id", "left").select(
        "cluster_id", "n_vectors", "direction", (-F.col("typical_id")).alias("typical_id"))
