"""Buyer profiles from the lines of CSV files with a header.

Line 1 of a file is its header if it names ``user_id``, ``age_range`` and
``gender``, in any order; other lines are read by these names. A line is good
if it has three fields, its user is a number, and age and gender are each a
number or missing (empty, or the two characters ``""``). All other lines are
bad, and so is every line of a file without a header. Numbers are ASCII digits
that fit their type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.activity import DIGITS, MISSING

PROFILE_FIELDS = {"user_id": "bigint", "age_range": "int", "gender": "int"}


def _number(field: Column, kind: str) -> Column:
    return F.when(field.rlike(DIGITS), field.try_cast(kind))


def _headers(lines: DataFrame) -> DataFrame:
    """``source, header`` of every file that starts with a header."""
    names = F.split("line", ",", -1)
    return (lines.where((F.col("line_no") == 1)
                        & (F.sort_array(names) == F.array(*map(F.lit, sorted(PROFILE_FIELDS)))))
            .groupBy("source").agg(F.first(names).alias("header")))


def typed_profiles(lines: DataFrame) -> DataFrame:
    """``source, line_no``, the three values, and ``bad_line`` for every line but the headers.

    A bad line has null values and its text in ``bad_line``.
    """
    # One row per file, so Spark can send it to the lines.
    read = lines.join(_headers(lines), "source", "left").where(
        F.col("header").isNull() | (F.col("line_no") != 1))
    fields, good = F.split("line", ",", -1), F.col("header").isNotNull()
    good &= F.size(fields) == len(PROFILE_FIELDS)
    values = {}
    for name, kind in PROFILE_FIELDS.items():
        field = F.get(fields, F.array_position("header", name).cast("int") - 1)
        values[name] = _number(field, kind)
        known = values[name].isNotNull()
        good &= known if name == "user_id" else known | field.isin("", MISSING)
    good = F.coalesce(good, F.lit(False))
    return read.select(
        "source", "line_no", *[F.when(good, v).alias(name) for name, v in values.items()],
        F.when(~good, F.col("line")).alias("bad_line"))


def load_profiles(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write good profiles to ``<path>/part=profiles``, bad lines to ``<path>/part=quarantine``.

    Returns what was written, as one table.
    """
    typed = typed_profiles(lines)
    bad = F.when(F.col("bad_line").isNull(), "profiles").otherwise("quarantine")
    typed.withColumn("part", bad).write.partitionBy("part").parquet(path)
    schema = T.StructType([*typed.schema, T.StructField("part", T.StringType())])
    return spark.read.schema(schema).parquet(path).drop("part")
