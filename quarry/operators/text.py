"""Word counting over a corpus of lines.

Rules: optionally lower-case; delete punctuation; split at blanks; drop
tokens equal to a stop-word entry (entries are literal and never cleaned);
drop tokens under ``min_length`` code points; count.  Counting is
a partial-then-final aggregation, so a very common word is combined on the
map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import token_array
from quarry.operators.ranking import top_k
from quarry.operators.sketches import approx_distinct, heavy_hitters
from quarry.session import checkpoint_root

#: Bytes of text whose words a task counts and ranks in memory.
TEXT_PER_TASK = 16_000_000


def tokens(lines: DataFrame, col: str = "line", fold_case: bool = False) -> DataFrame:
    """One ``word`` row per token of every line."""
    return lines.select(F.explode(token_array(F.col(col), fold_case)).alias("word"))


def _stop_list(stop_words: DataFrame | None) -> DataFrame | None:
    if stop_words is None:
        return None
    return stop_words.select("word").distinct()


def kept_words(lines: DataFrame, stop_words: DataFrame | None, col: str = "line",
               fold_case: bool = False, min_length: int = 3) -> DataFrame:
    """Tokens that are not stop words and have at least ``min_length`` code points."""
    words = tokens(lines, col, fold_case).where(F.length("word") >= min_length)
    stop = _stop_list(stop_words)
    if stop is not None:
        words = words.join(stop, "word", "left_anti")
    return words


def word_counts(lines: DataFrame, stop_words: DataFrame | None, col: str = "line",
                fold_case: bool = False, min_length: int = 3) -> DataFrame:
    """``word, n`` for every kept word.

    Words are counted first, so each stop word is removed once.
    """
    counts = (kept_words(lines, None, col, fold_case, min_length)
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    stop = _stop_list(stop_words)
    return counts if stop is None else counts.join(stop, "word", "left_anti")


def top_words(lines: DataFrame, stop_words: DataFrame | None, col: str = "line",
              fold_case: bool = False, min_length: int = 3, k: int = 100) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent kept words, ties by word."""
    counts = word_counts(lines, stop_words, col, fold_case, min_length)
    order: list[Column] = [F.col("n").desc(), F.col("word").asc()]
    return top_k(counts, order, k).select("rank", "word", "n")


def token_counters(lines: DataFrame, stop_words: DataFrame | None, col: str = "line",
                   fold_case: bool = False, min_length: int = 3) -> DataFrame:
    """One row: lines read, tokens found, tokens kept, distinct kept words.

    Line and token totals come from the lines, kept totals from the word
    counts; both feed one final aggregation over their union.
    """
    per_line = lines.select(
        F.lit(1).cast("bigint").alias("n_lines"),
        F.size(token_array(F.col(col), fold_case)).cast("bigint").alias("n_tokens"),
        F.lit(0).cast("bigint").alias("n_kept"), F.lit(0).cast("bigint").alias("n_distinct"))
    per_word = word_counts(lines, stop_words, col, fold_case, min_length).select(
        F.lit(0).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_tokens"),
        F.col("n").alias("n_kept"), F.lit(1).cast("bigint").alias("n_distinct"))
    both = per_line.unionByName(per_word)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_lines", "n_tokens", "n_kept", "n_distinct")])


def approx_distinct_words(lines: DataFrame, stop_words: DataFrame | None,
                          col: str = "line", lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the number of distinct kept words.

    ``lg_config_k=16`` keeps a relative standard error of about 0.4%.
    """
    return approx_distinct(kept_words(lines, stop_words, col), "word", lg_config_k,
                           "words_estimate")


def approx_top_words(lines: DataFrame, stop_words: DataFrame | None, col: str = "line",
                     report_share: float = 0.005, support: float = 0.001) -> DataFrame:
    """Words holding at least ``report_share`` of the kept tokens, with counts."""
    return heavy_hitters(kept_words(lines, stop_words, col), "word", report_share, support)


def keywords(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
             min_length: int = 3) -> DataFrame:
    """The ``k`` words of each document with the highest TF-IDF score.

    The score is ``n * ln((N + 1) / (df + 1))``: occurrences in the document,
    number of documents, documents that hold the word. Ties go to the word
    that sorts first. A document without words has no rows.

    Texts are shuffled by document. Their words take many times the room of a
    packed text, so the number of tasks follows from the length of the texts.
    The spread of common words is known to every task, and that of the others
    lies below ``rare``, which bounds their scores. Only words that can still be
    among the ``k`` best are then joined with their exact spread.
    """
    n_docs, length = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text_col))).first()
    rare = max(n_docs // 1000, 2)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-(length or 0) // TEXT_PER_TASK))
    words = (docs.select(id_col, text_col).repartition(tasks, id_col)
             .select(id_col, F.explode(token_array(F.col(text_col), True)).alias("word")))
    found = (words.where(F.length("word") >= min_length)
             .groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("n")))
    checkpoint_root(docs.sparkSession)
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("df")).checkpoint(eager=True)

    def score(df: Column) -> Column:
        return F.col("n") * F.log(F.lit(n_docs + 1.0) / (df + 1))

    common = spread.where(F.col("df") >= rare).withColumnRenamed("df", "known")
    least = Window.partitionBy(id_col).orderBy(F.col("least").desc())
    hopeful = (found.join(F.broadcast(common), "word", "left")
               .withColumn("least", score(F.coalesce("known", F.lit(rare))))
               .withColumn("most", score(F.coalesce("known", F.lit(1))))
               .withColumn("place", F.row_number().over(least))
               .withColumn("bar", F.min(F.when(F.col("place") <= k, F.col("least")))
                           .over(Window.partitionBy(id_col)))
               .where(F.col("most") >= F.col("bar")).select(id_col, "word", "n"))
    order = Window.partitionBy(id_col).orderBy(F.col("score").desc(), F.col("word"))
    return (hopeful.join(spread, "word").withColumn("score", score(F.col("df")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(id_col, "rank", "word", "n", "df", "score"))


def word_index(lines: DataFrame, stop_words: DataFrame | None, min_length: int = 3) -> DataFrame:
    """``word, source, n, lines``: occurrences in each file, and the numbers of its lines.

    Text is lower-cased. Occurrences are counted per line first, so a common
    word is combined before it is shuffled.
    """
    found = (lines.select("source", "line_no", F.explode(token_array(F.col("line"), True)).alias("word"))
             .where(F.length("word") >= min_length)
             .groupBy("word", "source", "line_no").agg(F.count(F.lit(1)).alias("n")))
    stop = _stop_list(stop_words)
    if stop is not None:
        found = found.join(stop, "word", "left_anti")
    return (found.groupBy("word", "source")
            .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines")))
