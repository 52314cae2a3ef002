"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A document's fingerprint holds, per bit, whether the majority of its word
shingles' hashes set that bit. Two fingerprints within ``max_distance`` bits of
each other always share a value that lies within half that distance of both, so:

1. every distinct fingerprint emits all its variants within half the radius
   (65 variants for a distance of 2);
2. the variants are shuffled, and fingerprints meeting on one variant are
   linked, neighbour to neighbour in sorted order. All fingerprints around one
   variant are within ``max_distance`` of each other, so this chain loses no
   component, and there are never more of them than the ball has points;
3. the links are made distinct, verified by their bit distance, and joined
   into connected components.

Copies share one fingerprint, so large groups of copies cost one row each.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.components import connected_components
from haulbook.llm.workspace import Workspace

HASH_SEED = 42
# Bits set in each byte value, lowest bit first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256
_SLICE = 1 << 18


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text as a signed integer; 0 for a text without words.

    Words are split at ASCII white space, A-Z are lower-cased, repeated
    shingles count as often as they occur, and a text with fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    else:
        shingles, total = iter([b" ".join(words)]), 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    counts = np.zeros(2048, dtype=np.int64)
    for i in range(0, total, _SLICE):
        codes = hashes[i : i + _SLICE].view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        counts += np.bincount(codes.ravel(), minlength=2048)
    set_bits = np.einsum("bv,vk->bk", counts.reshape(8, 256), _BYTE_BITS).ravel()
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text_column: str, output: str, shingle_words: int) -> DataFrame:
    """Add the fingerprint of every whole text as a ``bigint`` column."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(output, fingerprint(F.col(text_column)))


def ball_masks(radius: int) -> list[int]:
    """Every 64-bit mask with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` (``a < b``) that join all of the distinct ``fp`` values within ``max_distance`` bits."""
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits, 2 or more")
    masks = F.array(*[F.lit(m).cast("bigint") for m in ball_masks(max_distance // 2)])
    variants = fingerprints.select("fp", F.explode(masks).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant")
    )
    meeting = Window.partitionBy("variant").orderBy("fp")
    return (
        variants.select(F.lag("fp").over(meeting).alias("a"), F.col("fp").alias("b"))
        .where("a is not null")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``id``, ``fingerprint`` (bigint),
    ``component_id`` (the smallest id reachable, the row's own included).

    Null and empty texts, and texts of white space alone, have fingerprint 0
    and are linked like any other. Repeated rows stay repeated. A null id never
    becomes a component id unless the whole component has none. An empty table
    gives an empty result. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = work.save(with_fingerprint(rows, "text", "fp", shingle_words).select("id", "fp"), "fingerprints")
    groups = _components(rows, max_distance, work)
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = work.save(groups.join(smallest, "root").select("fp", "component_id"), "components")
    return rows.join(component, "fp").select("id", F.col("fp").alias("fingerprint"), "component_id")


def _components(rows: DataFrame, max_distance: int, work: Workspace) -> DataFrame:
    """``fp``, ``first_id`` (smallest id) and ``root`` (a fingerprint of its component) of each distinct fingerprint."""
    distinct = work.save(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")
    links = work.save(fingerprint_links(distinct.select("fp"), max_distance), "links")
    members = connected_components(links, work)
    return distinct.join(members, distinct.fp == members.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """One row of ``docs``, with all its columns, per group that ``near_duplicates`` finds.

    The row with the smallest id stays; null ids come last, and of rows with
    the same id any one stays. Rows are told apart by a number written with
    them, so repeated rows leave exactly one.
    """
    work = Workspace(docs.sparkSession, "simhash")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(id_column).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.col(text_column).alias("text"),
    )
    rows = work.save(with_fingerprint(rows, "text", "fp", shingle_words).drop("text"), "rows")
    groups = _components(rows.select("id", "fp"), max_distance, work).select("fp", "root")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    per_text = rows.groupBy("fp").agg(first.alias("first"))
    stays = per_text.join(groups, "fp").groupBy("root").agg(F.min("first").alias("first"))
    stays = groups.join(stays, "root").select("fp", F.col("first.row").alias("stays"))
    # Most documents stay, so the rows to drop are the smaller table to join to the texts.
    dropped = work.save(rows.select("row", "fp").join(stays, "fp").where("row != stays").select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
