"""Remove lines that repeat across many documents, such as menus and licence texts.

Every line is normalised (white space stripped at both ends, A-Z lower-cased)
and hashed; the documents holding each hash are counted; lines over the
threshold go, except in the document with the largest id that holds them; the
remaining lines are put together again by position.

Only hashes and positions travel for the counting. Each text is shuffled at
most once, to meet the list of its dropped positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import SPACES, bind, column, lower_ascii, other_columns, stored
from quarry.sources.tables import read_table


def line_key(line: Column) -> Column:
    """The form under which two lines count as the same."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def _key_hash(key: Column) -> list[Column]:
    # 96 bits: two different lines of one corpus practically never share both.
    return [F.xxhash64(key).alias("h1"), F.hash(key).alias("h2")]


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines removed, plus ``n_lines`` and ``n_dropped``.

    A line counts when its key has at least ``min_chars`` characters, and is
    repeated when at least ``min_docs`` rows hold it. A null text is one
    empty line and comes back empty. Rows with equal ids are separate
    documents, and all of them keep a line whose largest id they carry. A null
    id ranks below every other. Input columns called ``n_lines`` or
    ``n_dropped`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"),
        other_columns(docs, text_col).alias("rest"))
    split = F.split("text", "\n", -1)
    keys = rows.select("id", F.explode(F.array_distinct(F.transform(split, line_key))).alias("key"))
    repeated = stored(spark, (
        keys.where(F.char_length("key") >= min_chars)
        .groupBy(*_key_hash(F.col("key")))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
        .where((F.col("n_docs") >= min_docs) & F.col("keeper").isNotNull())
        .select("h1", "h2", "keeper")), "repeated-lines")

    text_hash = F.xxhash64("text")
    lines = rows.select("id", text_hash.alias("text_hash"), F.posexplode(split).alias("pos", "line"))
    dropped = (
        lines.select("id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "text_hash", "pos", *_key_hash(F.col("key")))
        .join(repeated, ["h1", "h2"])
        .where(F.col("id").isNull() | (F.col("id") < F.col("keeper")))
        .groupBy(F.col("id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
        .agg(F.collect_set("pos").alias("gone")))

    joined = rows.join(
        dropped, F.col("id").eqNullSafe(F.col("dropped_id")) & (text_hash == F.col("dropped_hash")),
        "left")
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"))) + 1
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("gone"))
    rebuilt = bind(split, lambda parts: F.array_join(F.transform(kept, lambda i: parts[i]), "\n"))
    result = joined.select(
        "rest", F.when(F.col("gone").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
    added = {"n_lines", "n_dropped"}
    return result.select(
        *(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c)
          for c in docs.columns if c not in added), *sorted(added, reverse=True))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in and dropped for every document, and the SHA-256 of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, E' \t\n\x0b\f\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
repeated AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
  SELECT k.*, coalesce(k.doc_id < r.keeper, false) AS gone
  FROM keyed k LEFT JOIN repeated r USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), ''))
         AS kept_sha256
FROM marked GROUP BY doc_id
"""
