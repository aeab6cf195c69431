"""Turn a raw document table into packed training sequences.

Toxic documents go first, then lines that many documents repeat, then near
duplicates, then documents that contain benchmark items. What is left is
tokenized and packed. Every stage reads what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.packing import pack_documents
from quarry.llm.rows import stored
from quarry.llm.similarity_join import group_similar
from quarry.llm.toxicity import THRESHOLD, score_texts, training_network
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labels, does not reject."""
    scored = score_texts(docs, training_network(spark, data_dir))
    return scored.where(F.col("score") < THRESHOLD).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that others repeat; ``n_chars`` follows the new text."""
    kept = drop_repeated_lines(docs)
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = group_similar(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(stored(spark, copies, "near-duplicates"), "doc_id", "left_anti").select(
        docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token windows; the tokenizer's folder is named by ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing what each one keeps."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
