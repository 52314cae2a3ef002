"""Finding passages of benchmark items in training documents.

An item's windows are its runs of ten words (a shorter item is one window). A
document is contaminated where it holds all of a window, word for word. This is
a set join with a containment threshold of one, done by prefix filtering:

1. A window is a set of shingles, runs of five words. One job counts how often
   the corpus holds each of them. A window with a shingle that never occurs
   can't occur either and is dropped.
2. The other windows are ordered by rarity of their shingles. Where everything
   must match, the prefix is the rarest shingle alone: a document without it
   can't hold the window.
3. Documents are joined to windows on that shingle only. Its place fixes where
   the window would start, and it must start and end within the document.
4. What is left is verified word by word.

Documents are sent to the join only where they hold a wanted shingle, with the
words around it. A bitmap of fixed size tells the tasks which shingles are
wanted; what it lets through by chance fails the join or the last check.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.words import LETTERS_AND_DIGITS
from haulbook.llm.workspace import Workspace

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# The bitmap has 2^26 bits, 8 MB.
_BITMAP_BITS = 26
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS_AND_DIGITS).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, as non-negative 64-bit integers."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.int64)
    each = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i : i + count]) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(1)).astype(np.int64)


def item_windows(items: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Distinct windows of ``item``, binary ``text`` rows: ``words``, ``items`` and ``shingles`` (hash and offset)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = split_words(text)
                size = min(window_words, len(words))
                if not size:
                    continue
                hashes, inside = shingle_hashes(words, min(shingle_words, size)), size - min(shingle_words, size) + 1
                starts = range(len(words) - size + 1)
                yield pa.record_batch(
                    [
                        pa.array([item] * len(starts), pa.string()),
                        pa.array([words[s : s + size] for s in starts], pa.list_(pa.binary())),
                        pa.array([hashes[s : s + inside] for s in starts], pa.list_(pa.int64())),
                    ],
                    ["item", "words", "hashes"],
                )

    windows = items.select("item", "text").mapInArrow(run, "item string, words array<binary>, hashes array<bigint>")
    shingles = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("offset")))
    return windows.groupBy("words", "hashes").agg(F.collect_set("item").alias("items")).select("words", "items", shingles.alias("shingles"))


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The bitmap with the bits of all ``hash`` values set, as bytes."""
    bit = F.expr(f"(hash & {2**_BITMAP_BITS - 1}) + 1")
    blocks = hashes.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(2**_BITMAP_BITS // 8, np.uint8)
    for row in blocks.collect():
        start = (row["block"] - 1) * len(row["bits"])
        bitmap[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _wanted(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Places of the hashes that the bitmap holds."""
    bits = hashes & (2**_BITMAP_BITS - 1)
    return np.flatnonzero((bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1)


def shingle_counts(texts: DataFrame, hashes: DataFrame, sizes: list[int]) -> DataFrame:
    """How often the binary ``text`` rows hold each wanted shingle: ``hash`` and ``uses``."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap_of(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            for i in range(0, len(batch), 1000):
                found = [np.empty(0, np.int64)]
                for text in batch.column("text").slice(i, 1000):
                    words = split_words(text.as_py())
                    for size in sizes:
                        of_size = shingle_hashes(words, size)
                        found.append(of_size[_wanted(of_size, bitmap)])
                distinct, uses = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(distinct), pa.array(uses)], ["hash", "uses"])

    return texts.select("text").mapInArrow(run, "hash bigint, uses bigint").groupBy("hash").agg(F.sum("uses").alias("uses"))


def prefix_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest shingle of every window whose shingles all occur: ``hash``, ``offset``, ``words``, ``items``."""
    each = windows.select("words", "items", F.inline("shingles")).join(counts, "hash", "left")
    rarest = each.groupBy("words").agg(
        F.min(F.struct("uses", "hash", "offset")).alias("first"),
        F.first("items").alias("items"),
        F.count_if(F.col("uses").isNull()).alias("missing"),
    )
    return rarest.where("missing = 0").select("first.hash", "first.offset", "words", "items")


def candidate_places(docs: DataFrame, prefixes: DataFrame, sizes: list[int], window_words: int, shingle_words: int) -> DataFrame:
    """``id``, ``n_words`` and ``places`` of wanted shingles, with the words that a window there could cover.

    Shingles shorter than ``shingle_words`` stand for whole windows and need no words around them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(prefixes))
    id_type = docs.schema["id"].dataType.simpleString()
    reach = window_words - shingle_words
    place = pa.struct([("hash", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("around", pa.list_(pa.binary()))])

    def places(words: list[bytes], bitmap: np.ndarray) -> Iterator[tuple[int, int, int, list[bytes]]]:
        for size in sizes:
            hashes, beside = shingle_hashes(words, size), reach if size == shingle_words else 0
            for at in _wanted(hashes, bitmap).tolist():
                start = max(at - beside, 0)
                yield int(hashes[at]), at, at - start, words[start : at + size + beside]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, names = shared.value, ("hash", "at", "before", "around")
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                split = [split_words(t.as_py()) for t in part.column("text")]
                found = [[dict(zip(names, p)) for p in places(words, bitmap)] for words in split]
                columns = [part.column("id"), pa.array(map(len, split), pa.int64()), pa.array(found, pa.list_(place))]
                yield pa.record_batch(columns, ["id", "n_words", "places"])

    schema = f"id {id_type}, n_words bigint, places array<struct<hash:bigint,at:bigint,before:bigint,around:array<binary>>>"
    return docs.select("id", "text").mapInArrow(run, schema)


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined into one."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(last["end"] >= s["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, none, add)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    Words are runs of letters and digits; A-Z are lower-cased and everything
    outside ASCII counts as a letter. Returns one row per document: ``id``,
    ``n_words``, ``spans`` (array of ``start``, ``end``: the words covered,
    end exclusive, joined where they touch) and ``items`` (ids of the items
    found, as sorted text). Both are empty for clean documents.

    Null texts have no words, and an item without words is never found. A null
    item id counts as empty text. Items with the same id count as one; repeated
    documents and null ids each keep their row. An empty benchmark leaves every
    document clean, an empty table of documents gives an empty result, and
    other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "decontamination")

    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    rows = docs.select(F.col(id_column).alias("id"), text(text_column).cast("binary").alias("text"))
    items = benchmark.select(text(item_column).alias("item"), text(item_text_column).cast("binary").alias("text"))
    windows = work.save(item_windows(items, window_words, shingle_words), "windows")
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle_words))).distinct().collect())
    counts = shingle_counts(rows, windows.select(F.inline("shingles")), sizes)
    prefixes = work.save(prefix_shingles(windows, counts), "prefixes")

    places = candidate_places(rows, prefixes, sizes, window_words, shingle_words).withColumn("row", F.monotonically_increasing_id())
    places = work.save(places, "places")
    start = F.col("at") - F.col("offset")
    first = F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1
    joined = places.select("row", "n_words", F.inline("places")).join(prefixes, "hash")
    fits = joined.where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
    same = fits.where(F.slice("around", first.cast("int"), F.size("words")) == F.col("words"))
    found = same.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.size("words")).alias("end")))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    every = places.select("row", "id", "n_words").join(found.select("row", _merged(F.col("spans")).alias("spans"), "items"), "row", "left")
    return every.select(
        "id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
