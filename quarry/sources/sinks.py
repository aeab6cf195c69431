"""Text sinks and their readers.

Formats:

* ranked words: ``rank<TAB>word,count``;
* key counts: ``key<TAB>count``, largest first;
* pair lists: ``[a,b]<TAB>[x,y]``;
* centres: ``id,count,x1,...,xd``, one folder per iteration;
* labelled points: ``x1,...,xd<TAB>cluster_id``;
* headerless comma-separated rows, a null written as ``""``;
* comma-separated tables with a header of real column names.

Small ranked results are written as one sorted file.  Large results are
range-partitioned by their order, so the part files, read in name order,
are in order too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING = '""'


def _write_lines(lines: DataFrame, path: str, order: Sequence[Column] | None,
                 single_file: bool) -> None:
    if single_file:
        lines = lines.repartition(1)
        if order is not None:
            lines = lines.sortWithinPartitions(*order)
    elif order is not None:
        lines = lines.orderBy(*order)
    lines.select("value").write.mode("overwrite").text(path)


def write_ranked_words(ranked: DataFrame, path: str) -> None:
    """``rank<TAB>word,count`` lines in rank order, one file."""
    lines = ranked.select(
        "rank", F.format_string("%d\t%s,%d", "rank", "word", "n").alias("value"))
    _write_lines(lines, path, [F.col("rank")], single_file=True)


def write_key_counts(ranked: DataFrame, key: str, path: str,
                     count_col: str = "n") -> None:
    """``key<TAB>count`` lines, largest count first (then key), one file."""
    lines = ranked.select(
        key, count_col,
        F.concat_ws("\t", F.col(key).cast("string"), F.col(count_col).cast("string"))
        .alias("value"))
    _write_lines(lines, path, [F.col(count_col).desc(), F.col(key)], single_file=True)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``position, line`` of a small text file, numbered from 1 in file order."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split("value", "\n")).alias("before", "line"))
    return (lines.where(F.col("line") != "")
            .select((F.col("before") + 1).alias("position"), "line"))


def write_pair_lists(pairs: DataFrame, path: str, in_order: bool = False,
                     compression: str | None = None) -> None:
    """``[a,b]<TAB>[x,y]`` lines ordered by a then b, across sorted part files.

    ``in_order`` says that ``pairs`` are sorted already. ``compression`` names
    a codec for the files, such as ``gzip``; Spark reads them back alike.
    """
    value = F.format_string(
        "[%s,%s]\t[%s]", "person_a", "person_b", F.array_join("common", ","))
    lines = pairs if in_order else pairs.orderBy("person_a", "person_b")
    lines.select(value.alias("value")).write.mode("overwrite").text(path, compression=compression)


def read_pair_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``[a,b]<TAB>[x,y]`` lines back into ``person_a, person_b, common``."""
    raw = spark.read.text(path)
    parts = F.split("value", "\t", 2)
    pair = F.split(F.regexp_extract(F.get(parts, 0), r"^\[(.*)\]$", 1), ",", -1)
    common = F.regexp_extract(F.get(parts, 1), r"^\[(.*)\]$", 1)
    return raw.select(F.get(pair, 0).alias("person_a"), F.get(pair, 1).alias("person_b"),
                      F.split(common, ",", -1).alias("common"))


def write_csv_rows(df: DataFrame, path: str) -> None:
    """Headerless comma-separated rows in column order, a null written as ``""``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in df.columns]
    df.select(F.concat_ws(",", *parts).alias("value")).write.mode("overwrite").text(path)


def read_csv_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless comma-separated rows written by ``write_csv_rows``."""
    return (spark.read.schema(schema).option("nullValue", MISSING)
            .option("quote", "\u0000").csv(path))


def write_csv_with_header(df: DataFrame, path: str, order: Sequence[Column] | None = None,
                          single_file: bool = False) -> None:
    """Comma-separated rows under a header of the column names, nulls left empty.

    ``single_file`` is for small results such as a top-k ranking.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order is not None:
            out = out.sortWithinPartitions(*order)
    elif order is not None:
        out = out.orderBy(*order)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv_with_header(spark: SparkSession, path: str,
                         types: dict[str, str] | None = None) -> DataFrame:
    """Read comma-separated files whose first line names the columns.

    Every column is read as text, then the columns named in ``types`` are
    converted with ``try_cast`` by name, so a field that does not parse
    becomes null instead of failing the job; column order in the file does
    not matter.  Other columns stay text.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    types = types or {}
    missing = sorted(set(types) - set(raw.columns))
    if missing:
        raise ValueError(f"columns {missing} are not in the header of {path}")
    return raw.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                        for c in raw.columns])


def write_centres(history: DataFrame, path: str) -> None:
    """Centres as ``id,count,x1,...,xd`` lines in a folder per iteration."""
    value = F.concat_ws(",", F.col("cluster_id").cast("string"),
                        F.col("n_points").cast("string"),
                        F.array_join(F.transform("center", lambda x: x.cast("string")), ","))
    (history.select("iteration", "cluster_id", value.alias("value"))
     .repartition(1).sortWithinPartitions("iteration", "cluster_id")
     .select("iteration", "value")
     .write.mode("overwrite").partitionBy("iteration").text(path))


def write_centre_iteration(centres: DataFrame, path: str, iteration: int) -> None:
    """Write one iteration's centres into ``<path>/iteration=<i>``.

    Iteration 0 starts a run and replaces whatever an earlier run left in
    ``path``; later iterations leave the others alone.
    """
    value = F.concat_ws(",", F.col("cluster_id").cast("string"),
                        F.col("n_points").cast("string"),
                        F.array_join(F.transform("center", lambda x: x.cast("string")), ","))
    lines = (centres.select("cluster_id", value.alias("value"))
             .repartition(1).sortWithinPartitions("cluster_id").select("value"))
    if iteration == 0:
        (lines.withColumn("iteration", F.lit(0)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("iteration").text(path))
    else:
        lines.write.mode("overwrite").text(f"{path.rstrip('/')}/iteration={iteration}")


def read_centres(spark: SparkSession, path: str) -> DataFrame:
    """Read centre folders back into ``iteration, cluster_id, n_points, center``."""
    raw = spark.read.text(path)
    parts = F.split("value", ",", -1)
    return raw.select(
        F.col("iteration").cast("int").alias("iteration"),
        F.get(parts, 0).cast("int").alias("cluster_id"),
        F.get(parts, 1).cast("bigint").alias("n_points"),
        F.slice(parts, 3, F.size(parts) - 2).cast("array<double>").alias("center"))


def write_labelled_points(labelled: DataFrame, path: str, coords: str = "coords") -> None:
    """``x1,...,xd<TAB>cluster_id`` lines, one per labelled point."""
    value = F.concat(
        F.array_join(F.transform(coords, lambda x: x.cast("string")), ","),
        F.lit("\t"), F.col("cluster_id").cast("string"))
    labelled.select(value.alias("value")).write.mode("overwrite").text(path)


def read_labelled_points(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled point lines back into ``coords array<double>, cluster_id int``."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        F.split(F.get(parts, 0), ",", -1).cast("array<double>").alias("coords"),
        F.get(parts, 1).cast("int").alias("cluster_id"))
