"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest hashes of a text's five-word shingles.
Fingerprints of parts merge into the fingerprint of the whole, and two
fingerprints estimate how alike two texts are, how much of one lies in the
other, and how many distinct shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.rows import SPACES, bind, column
from quarry.operators.ranking import number_rows
from quarry.sources.tables import read_table

WORDS = 5
K = 64


def fingerprint(text: Column, k: int = K) -> Column:
    """The ``k`` smallest distinct shingle hashes of ``text``, ascending.

    Words are separated by ASCII white space. A text of fewer than five words
    has one shingle, all of it; a null or blank text has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), lambda w: w != "")

    def shingles(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(ws) - WORDS, F.lit(0)))
        hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(ws, i + j) for j in range(WORDS))))
        return F.when(F.size(ws) > 0, hashed).otherwise(F.array().cast("array<bigint>"))

    return F.slice(F.sort_array(F.array_distinct(bind(words, shingles))), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two texts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two texts; 1 for two blank ones."""
    both = F.size(F.array_intersect(merge(a, b, k), F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        both / F.greatest(F.size(merge(a, b, k)), F.lit(1)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for a blank first."""
    union = distinct_shingles(merge(a, b, k), k)
    share = resemblance(a, b, k) * union / distinct_shingles(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def merged_fingerprints(docs: DataFrame, key_col: str, text_col: str = "text",
                        k: int = K) -> DataFrame:
    """One fingerprint per value of ``key_col``: columns ``key`` and ``fingerprint``.

    Each task keeps only its ``k`` smallest hashes of a key before the
    shuffle, so a key that holds most rows costs no more than another.
    Rows without a key form a group; keys without any shingle are left out.
    """
    hashes = docs.select(
        column(key_col).alias("key"), F.explode(fingerprint(column(text_col), k)).alias("h"))
    smallest = Window.partitionBy("key").orderBy("h")
    return (hashes.groupBy("key", "h").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= k)
            .groupBy("key").agg(F.sort_array(F.collect_list("h")).alias("fingerprint")))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints follow an edit: each document against a copy whose second
    half comes from the next document, and against the next document itself.

    The document after the last one is the first.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("print", fingerprint(F.col("text")))
    ids = read_table(spark, data_dir, "documents").select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n"))
    ranked = number_rows(ids, [F.col("doc_id")], "place")
    before = ranked.select(
        F.col("doc_id").alias("id"), F.floor(F.col("n") / 2).cast("int").alias("half"),
        (F.col("place") % max(ids.count(), 1) + 1).alias("place"))
    # The next document sends its first characters, so only those travel twice.
    after = before.join(ranked.select("place", "doc_id"), "place").select("id", "half", "doc_id")
    sent = docs.join(after, "doc_id").select(
        F.col("id").alias("doc_id"), "half", F.col("print").alias("next_print"),
        F.substring("text", F.lit(1), F.col("half")).alias("tail"))
    head = F.substring("text", F.lit(1), F.char_length("text") - F.col("half"))
    edited = docs.join(sent, "doc_id").select(
        "doc_id", "text", "print", "next_print", F.concat(head, "tail").alias("edited"))
    edited = edited.withColumn("edited_print", fingerprint(F.col("edited")))
    return edited.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        resemblance(F.col("print"), F.col("next_print")).alias("near_next"))
