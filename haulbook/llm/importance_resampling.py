"""Drawing the documents that look most like a target set, with some chance.

Words and word pairs are hashed into a fixed number of buckets. A bucket's gain
is the log ratio of its share in the target texts to its share in the corpus;
a document's weight is the mean gain of its features, looked up in one array.
Noise drawn from the document's id is added (the Gumbel trick), so taking the
highest scores is sampling without replacement in proportion to the weights.

The scores are written once. The score at which the draw ends is found by
bisection: exact count jobs over the written scores narrow the range, and where
scores tie, the ids are searched the same way. Only the drawn rows are then
range-partitioned, to number them in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.words import LETTERS_AND_DIGITS
from haulbook.llm.workspace import Workspace

BUCKETS = 10_000
# A count job splits the range in so many equal parts: eight halvings at once.
_PARTS = 256
_LAST_ID = 2**63 - 1


def feature_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words in a UTF-8 text, and the bucket of every word and every pair of neighbours.

    A checksum can be carried on, so a pair's starts from that of its first word.
    """
    words = text.translate(LETTERS_AND_DIGITS).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    hashes = np.fromiter(single, np.int64, len(single)), np.fromiter(pairs, np.int64, max(len(single) - 1, 0))
    return len(words), np.concatenate(hashes) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket over all binary ``text`` rows. Its size is that of the bucket array, whatever the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = ((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weigh(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` to ``id``, ``text`` rows, in place of the text."""
    shared = rows.sparkSession.sparkContext.broadcast(gains)
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words, features = feature_buckets(text.as_py(), len(gains))
                found.append((words, len(features), int(gains[features].sum()) // max(len(features), 1)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))]
            yield pa.record_batch([batch.column("id"), *columns], ["id", "n_words", "n_features", "weight"])

    return rows.select("id", "text").mapInArrow(run, f"id {id_type}, n_words bigint, n_features bigint, weight bigint")


def _noise(id_column: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def nth_value(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The ``n``-th smallest value of an integer column, and how many rows are below it.

    Each job counts the rows in equal parts of the range left and goes on in
    the part that holds the ``n``-th.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        width = -(-(high - low + 1) // _PARTS)
        part = F.expr(f"cast((cast({column} as decimal(20, 0)) - {low}) div {width} as int)").alias("part")
        counts = dict(rows.where(F.col(column).between(low, high)).groupBy(part).count().collect())
        for i in sorted(counts):
            if below + counts[i] >= n:
                low, high = low + i * width, min(high, low + (i + 1) * width - 1)
                break
            below += counts[i]
    return low, below


def _first_rows(rows: DataFrame, keys: list[str], n: int) -> Column:
    """Condition for the first ``n`` rows by ``keys``, the last of which is unique."""
    chosen, tied, left = F.lit(False), F.lit(True), n
    for key in keys:
        value, below = nth_value(rows.where(tied), key, left)
        chosen = chosen | (tied & (F.col(key) < value))
        tied, left = tied & (F.col(key) == value), left - below
        if rows.where(tied).count() == left:
            return chosen | tied
    raise ValueError(f"{keys[-1]} is not unique")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Score every document against the ``target`` texts and draw the highest scores.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn (rounded down). Returns one row per document: ``id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest
    score, null when not drawn). Equal scores are ranked by the smaller id.

    Ids must be integers. A null id comes last among equal scores; repeated
    ids are told apart by their place in the table, so the number drawn is
    always exact. A null or empty text has no features and weight 0. With no
    target texts, weights only reflect how rare a document's features are. An
    empty table gives an empty result, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "resampling")

    def binary(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("text")

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), binary(text_column))
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(target.select(binary(target_column)), buckets))
    scored = _weigh(rows, gains).withColumn("score", F.col("weight") + _noise(F.col("id"), seed))
    order = {"by_score": -F.col("score"), "by_id": F.coalesce("id", F.lit(_LAST_ID)), "by_row": F.monotonically_increasing_id()}
    scored = work.save(scored.withColumns(order), "scores")

    eligible = scored.where(F.col("n_words") >= min_words)
    wanted = eligible.count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    drawn = (F.col("n_words") >= min_words) & _first_rows(eligible, list(order), wanted)
    ranged = scored.where(drawn).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = work.save(ranged, "drawn")
    sizes = ranged.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = ranged.withColumn("place", place).join(before, "part").select(*columns, (F.col("before") + F.col("place")).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))
