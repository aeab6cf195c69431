"""Corpus jobs over the ``text_lines`` and ``stop_words`` tables, or over paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.operators.ranking import top_k
from quarry.session import scratch_path
from quarry.sources.sinks import write_ranked_words
from quarry.sources.sorted_files import read_all, write_sorted
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "text_lines"), read_table(spark, data_dir, "stop_words")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent cleaned words, case-sensitive."""
    return text.top_words(*_inputs(spark, data_dir))


def top_words_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent cleaned words after lower-casing the text."""
    return text.top_words(*_inputs(spark, data_dir), fold_case=True)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every kept word, case-sensitive."""
    return text.word_counts(*_inputs(spark, data_dir))


def text_token_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, tokens found, tokens kept and distinct kept words."""
    return text.token_counters(*_inputs(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct kept words."""
    return text.approx_distinct_words(*_inputs(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words above 0.5% of the kept tokens, found with bounded memory."""
    return text.approx_top_words(*_inputs(spark, data_dir))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words that most set each document apart from the others (TF-IDF)."""
    return text.keywords(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def top_words_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the ranking job writes for the corpus."""
    out = scratch_path(spark, "top-words")
    top_words_job(spark, f"{data_dir}/text_lines.parquet", out,
                  stop_word_paths=[f"{data_dir}/stop_words.parquet"])
    return spark.read.text(out).withColumnRenamed("value", "line")


def _read_column(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    tables = [p for p in paths if p.rstrip("/").endswith(".parquet")]
    files = [p for p in paths if p not in tables]
    parts = [spark.read.parquet(p).select(name) for p in tables]
    if files:
        parts.append(spark.read.text(files).withColumnRenamed("value", name))
    return reduce(DataFrame.unionAll, parts)


def top_words_job(spark: SparkSession, input_path: str, output_path: str,
                  stop_word_paths: list[str] | None = None, fold_case: bool = False,
                  k: int = 100) -> dict:
    """Rank words of text files (or a Parquet ``line`` table) and write them.

    A path ending in ``.parquet`` is read as a table with a ``line`` (stop
    lists: ``word``) column; anything else as plain text files, one line per
    row.  Stop lists hold literal entries and add up.  Writes
    ``rank<TAB>word,count`` lines and returns the lines read and tokens kept.
    """
    lines = _read_column(spark, [input_path], "line")
    stop = _read_column(spark, stop_word_paths, "word") if stop_word_paths else None
    read_obs, kept_obs = Observation("lines"), Observation("kept")
    lines = lines.observe(read_obs, F.count(F.lit(1)).alias("lines_read"))
    kept = text.kept_words(lines, stop, fold_case=fold_case).observe(
        kept_obs, F.count(F.lit(1)).alias("tokens_kept"))
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    write_ranked_words(ranked.select("rank", "word", "n"), output_path)
    return {**read_obs.get, **kept_obs.get}


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, the files and lines in which it stands, read from the saved index."""
    path = scratch_path(spark, "word-index")
    write_sorted(text.word_index(*_inputs(spark, data_dir)), path, "word", "source")
    return read_all(spark, path)


# --- reference SQL ----------------------------------------------------------

def _kept_sql(fold_case: bool) -> str:
    line = "lower(line)" if fold_case else "line"
    return rf"""
WITH t AS (
  SELECT unnest(string_split_regex(
           regexp_replace({line}, '[\pP[:punct:]]', '', 'g'), '[ \t\n\r\f]+')) AS word
  FROM text_lines),
k AS (SELECT word FROM t
      WHERE word <> '' AND length(word) >= 3
        AND word NOT IN (SELECT word FROM stop_words))
"""


def _top_sql(fold_case: bool) -> str:
    return _kept_sql(fold_case) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM k GROUP BY word)
ORDER BY n DESC, word LIMIT 100
"""


TOP_WORDS_SQL = _top_sql(False)
TOP_WORDS_FOLDED_SQL = _top_sql(True)
WORD_COUNTS_SQL = _kept_sql(False) + "SELECT word, count(*) AS n FROM k GROUP BY word"
TEXT_TOKEN_COUNTERS_SQL = rf"""
WITH per_line AS (
  SELECT len(list_filter(string_split_regex(
           regexp_replace(line, '[\pP[:punct:]]', '', 'g'), '[ \t\n\r\f]+'),
           lambda x: x <> '')) AS n FROM text_lines),
{_kept_sql(False).split('WITH', 1)[1]}
SELECT (SELECT count(*) FROM per_line) AS n_lines,
       (SELECT CAST(sum(n) AS BIGINT) FROM per_line) AS n_tokens,
       (SELECT count(*) FROM k) AS n_kept,
       (SELECT count(DISTINCT word) FROM k) AS n_distinct
"""

TOP_WORDS_LINES_SQL = f"""
SELECT concat(rank, chr(9), word, ',', n) AS line FROM ({TOP_WORDS_SQL})
"""

WORD_INDEX_SQL = r"""
WITH t AS (
  SELECT source, line_no, unnest(string_split_regex(
           regexp_replace(lower(line), '[\pP[:punct:]]', '', 'g'), '[ \t\n\r\f]+')) AS word
  FROM text_lines)
SELECT word, source, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines
FROM t WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word, source
"""
