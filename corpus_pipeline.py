"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents:

1. ``quality_rules`` drops documents that fail the rules or are outliers.
2. ``exact_dedup`` leaves one document per text.
3. ``near_dedup`` leaves one document per group of near duplicates.
4. ``mask_pii`` masks personal data.
5. ``pack`` places the documents in sequences of 2,048 tokens.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm import exact_dedup, packing, pii, quality_rules, simhash
from haulbook.llm.queries import SEQUENCE_TOKENS, read_table
from haulbook.llm.workspace import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.drop_rejected_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per text, the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per near-duplicate group, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data masked; ``n_chars`` follows the masked text."""
    masked = docs.withColumn("text", pii.masked(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per piece of a document with its place in a training sequence."""
    return packing.pack_documents(docs, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mask_pii", mask_personal_data),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), name)
    return docs
