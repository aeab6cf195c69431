"""Points to cluster: validation, the quarantine, and the text point format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSION = 6
INFINITY = float("inf")


def reject_reason(coords: Column, dim: int = DIMENSION) -> Column:
    """Null for a usable vector, else the first of: null, dimension, null_element, not_finite."""
    bad_value = F.exists(coords, lambda x: F.isnan(x) | (F.abs(x) == F.lit(INFINITY)))
    return (F.when(coords.isNull(), F.lit("null"))
            .when(F.size(coords) != dim, F.lit("dimension"))
            .when(F.exists(coords, lambda x: x.isNull()), F.lit("null_element"))
            .when(bad_value, F.lit("not_finite")))


def valid_points(points: DataFrame, dim: int = DIMENSION, coords: str = "coords") -> DataFrame:
    """``point_id, coords`` of usable points, one row per point_id.

    Rows repeating a point_id are copies, so any one of them is kept.
    """
    return (points.where(reject_reason(F.col(coords), dim).isNull())
            .select("point_id", F.col(coords).alias("coords"))
            .dropDuplicates(["point_id"]))


def point_rejects(points: DataFrame, dim: int = DIMENSION, coords: str = "coords") -> DataFrame:
    """``point_id, reason`` for every distinct point_id that cannot be clustered."""
    return (points.select("point_id", reject_reason(F.col(coords), dim).alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


#: A decimal number in ASCII digits, with optional sign, fraction, exponent and blanks around it.
NUMBER = r"\A *-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source, line_no, line`` of every line of text files, numbered from 1 in each file.

    A file may be read in several splits; the lines counted in the splits
    before give a split its first number.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    splits = lines.groupBy("source", "split").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("skipped", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return lines.join(splits, ["source", "split"]).select(
        "source", (F.col("place") - F.col("first") + F.col("skipped") + 1).alias("line_no"), "line")


def line_coords(line: Column, dim: int) -> Column:
    """The numbers of a point line; null unless it has exactly ``dim`` finite ones."""
    fields = F.split(line, ",", -1)
    numbers = F.transform(fields, lambda x: F.when(x.rlike(NUMBER), F.trim(x).try_cast("double")))
    return F.when((F.size(fields) == dim) & F.forall(
        numbers, lambda x: x.isNotNull() & (F.abs(x) < F.lit(INFINITY))), numbers)
