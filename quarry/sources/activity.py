"""Raw flat activity log: nine comma-separated fields per line.

A line is accepted when splitting it at every comma gives exactly nine
fields and the ninth (the action code) is one or more ASCII digits.  Numeric
fields become numbers only when they are all digits and fit their type;
anything else (the two characters ``""``, empty text, letters, signs,
blanks) becomes null.  Rejected lines keep their text and get a reason:
``field_count`` or ``action``.

Parsing is a pure projection, so it runs inside the scan's stage with no
shuffle and Catalyst prunes the fields a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of a flat activity line, with the type of each field.
ACTIVITY_FIELDS: list[tuple[str, str]] = [
    ("user_id", "bigint"),
    ("age_range", "int"),
    ("gender", "int"),
    ("item_id", "bigint"),
    ("cat_id", "bigint"),
    ("seller_id", "bigint"),
    ("brand_id", "bigint"),
    ("time_stamp", "string"),
    ("action_type", "int"),
]

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}

FLAT_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind]) for name, kind in ACTIVITY_FIELDS])

ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("line_no", T.LongType())]
    + FLAT_SCHEMA.fields)

# "$" would also match before a final line break.
DIGITS = r"\A[0-9]+\z"
# The text that stands for a missing value in the flat log.
MISSING = '""'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from a Parquet table (``source, line_no, line``) or from text files.

    Lines of text files carry the name of their file and no number.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def _fields(line: Column) -> Column:
    # limit -1 keeps trailing empty fields, so "a,...,h," has nine fields.
    return F.split(line, ",", -1)


def reject_reason(line: Column) -> Column:
    """Null for an accepted line, else ``field_count`` or ``action``."""
    fields = _fields(line)
    return (F.when(F.size(fields) != 9, F.lit("field_count"))
            .when(~F.get(fields, 8).rlike(DIGITS), F.lit("action")))


def _typed(field: Column, kind: str) -> Column:
    if kind == "string":
        return F.when(~field.isin(MISSING, ""), field)
    return F.when(field.rlike(DIGITS), field.try_cast(kind))


def typed_fields(line: Column) -> list[Column]:
    """The nine typed columns of an (accepted) line."""
    fields = _fields(line)
    return [_typed(F.get(fields, i), kind).alias(name)
            for i, (name, kind) in enumerate(ACTIVITY_FIELDS)]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input row with its typed fields and a ``reason`` (null if kept)."""
    return lines.select(
        "source", "line_no", "line", reject_reason(F.col("line")).alias("reason"),
        *typed_fields(F.col("line")))


def accepted_activity(lines: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines, one per input row, repeats kept."""
    return (lines.where(reject_reason(F.col("line")).isNull())
            .select("source", "line_no", *typed_fields(F.col("line"))))


def rejected_activity(lines: DataFrame) -> DataFrame:
    """Rejected input rows with their reason, one per input row."""
    return (lines.select("source", "line_no", "line",
                         reject_reason(F.col("line")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def format_flat_line(df: DataFrame) -> DataFrame:
    """One ``line`` per row in field order, a null written as ``""``."""
    parts = [F.coalesce(F.col(name).cast("string"), F.lit(MISSING))
             for name, _ in ACTIVITY_FIELDS]
    return df.select(F.concat_ws(",", *parts).alias("line"))
