"""The corpus operators applied to the tables of one folder.

Every function takes ``(spark, folder)``, reads whole Parquet tables there
(``documents``: doc_id, text, lang, source, n_chars; ``labels``: doc_id,
quality; ``pages``: page_id, url; ``benchmark``: item_id, text) and returns one
row per input row, per piece of a document where documents are cut, or per
finding of an audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm import (
    decontamination,
    exact_dedup,
    importance_resampling,
    language_id,
    packing,
    pii,
    piece_codec,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    source_audit,
    url_filter,
)

URL_RULES = [
    url_filter.Rule("org", "/", url_filter.ALLOW),
    url_filter.Rule("example.org", "/es/", url_filter.BLOCK),
    url_filter.Rule("example.org", "/en/1", url_filter.BLOCK),
    url_filter.Rule("com", "/fr/", url_filter.ALLOW),
    url_filter.Rule("com", "/de/", url_filter.BLOCK),
]
SHARDS = 24
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, 0 to ``folds - 1``, by the checksum of its id; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds, their digest, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    strict = F.filter("found", lambda s: s["kind"].isin(*pii.STRICT_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in pii.STRICT_KINDS],
        F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of those with the same text stays: the largest id."""
    groups = exact_dedup.duplicate_groups(read_table(spark, folder, "documents"), keep="largest")
    return groups.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text decoded from them."""
    coded = piece_codec.encode_and_decode(read_table(spark, folder, "documents"))
    return coded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles learned from four of five folds."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs.where(~held_out))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, by rule or else by the model for addresses."""
    pages = read_table(spark, folder, "pages")
    judged = url_filter.judge_urls(pages, URL_RULES, url_filter.learn_url_model(spark))
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "block_probability")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; row counts of shards differ by at most one."""
    dealt = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return dealt.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "position",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in token sequences of a fixed length."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), SEQUENCE_TOKENS)
    return packed.withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"))
    return judged.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and the terms that stand out."""
    return source_audit.audit_sources(read_table(spark, folder, "documents"), min_docs=10, top_terms=10)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark texts, with every document's score."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = importance_resampling.resample(docs, target, percent=25, min_words=20, seed=7)
    return drawn.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of which."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = decontamination.find_benchmark_passages(docs, items, window_words=10)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )
