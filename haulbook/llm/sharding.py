"""A reproducible shuffle into shards by a Feistel permutation of row numbers.

Rows are numbered 0 to n - 1 in an order that depends only on their content.
A keyed Feistel network permutes a grid just larger than n; numbers that land
outside 0 to n - 1 are permuted again until they land inside (cycle walking),
so the result is a permutation of exactly the n row numbers. Position ``p``
goes to shard ``p mod shards`` at slot ``p div shards``: sizes differ by at most
one row, slots have no gaps, and anyone who knows n and the key can compute
where a row is without looking at the others.

Everything is column expressions and shuffles of narrow rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.llm.workspace import Workspace

_ROUNDS = 6


def _permuted(number: Column, rows: int, seed: int) -> tuple[Column, int]:
    """One pass of the network over a grid of ``a`` by ``b`` numbers; returns it and the grid's size."""
    a = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    b = max(1, -(-rows // a))
    keys = F.array(*[F.lit(seed * _ROUNDS + r).cast("bigint") for r in range(_ROUNDS)])

    def scramble(state: Column, key: Column) -> Column:
        left, right = state["left"], state["right"]
        turned = F.pmod(key, F.lit(2)) == 0
        return F.struct(
            F.when(turned, F.pmod(left + F.pmod(F.xxhash64(key, right), F.lit(a)), F.lit(a))).otherwise(left).alias("left"),
            F.when(turned, right).otherwise(F.pmod(right + F.pmod(F.xxhash64(key, left), F.lit(b)), F.lit(b))).alias("right"),
        )

    start = F.struct(F.floor(number / F.lit(b)).cast("bigint").alias("left"), F.pmod(number, F.lit(b)).cast("bigint").alias("right"))
    return F.aggregate(keys, start, scramble, lambda s: s["left"] * F.lit(b) + s["right"]), a * b


def _longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """Most passes that a number outside 0 to rows - 1 needs to land inside.

    Fewer than sqrt(rows) + 1 numbers of the grid lie outside. Each pass brings
    at least one of them inside, unless all that are left only lead to each
    other; no row ever reaches those.
    """
    number, grid = _permuted(F.col("id"), rows, seed)
    outside, left, passes = spark.range(rows, grid), grid - rows, 0
    while rows and left:
        still = outside.select(number.alias("id")).where(F.col("id") >= rows).collect()
        if len(still) == left:
            break
        outside, left, passes = spark.createDataFrame(still, "id bigint"), len(still), passes + 1
    return passes


def shuffled_position(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """The position, 0 to rows - 1, of row ``number`` in the shuffle that ``seed`` names."""
    first, _ = _permuted(number, rows, seed)
    steps = F.sequence(F.lit(0), F.lit(_longest_walk(spark, rows, seed)))
    return F.aggregate(
        F.transform(steps, lambda s: s.cast("bigint")),
        F.lit(-1).cast("bigint"),
        lambda at, _: F.when(at < 0, first).when(at < rows, at).otherwise(_permuted(at, rows, seed)[0]),
    )


def number_rows(rows: DataFrame, work: Workspace) -> tuple[DataFrame, int]:
    """Add ``row_number`` (from 0, no gaps) to narrow rows, in an order fixed by their content.

    Rows fall into about sqrt(n) buckets by hash. Equal rows are counted first
    and numbered as one block, so a row repeated very often does not fill a
    bucket. No task sees more than one bucket or one row per bucket.
    """
    counted = work.save(rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies")), "rows")
    total = counted.agg(F.sum("_copies")).first()[0] or 0
    buckets = math.isqrt(total) + 1
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(buckets)))
    earlier = (Window.unboundedPreceding, -1)
    sizes = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    starts = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(*earlier)), F.lit(0)).alias("_start")
    )
    before = F.sum("_copies").over(Window.partitionBy("_bucket").orderBy(*rows.columns).rowsBetween(*earlier))
    numbered = counted.withColumn("_before", F.coalesce(before, F.lit(0))).join(starts, "_bucket")
    copy = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1))
    return numbered.select(*rows.columns, (F.col("_start") + F.col("_before")).alias("_first"), copy.alias("_copy")).select(
        *rows.columns, (F.col("_first") + F.col("_copy")).alias("row_number")
    ), total


def shard_documents(
    docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deal documents into ``shards`` shards in a reproducible random order.

    Returns one row per input row: ``id``, ``size`` (UTF-8 bytes of the text
    plus 8), ``text_crc32``, ``position``, ``shard``, ``slot``. The same rows,
    shard count and seed give the same result, in whatever order and
    partitions the rows arrive.

    A null text has no bytes. Null ids are numbered like any other, rows alike
    in id and text take places of their own, and an empty table gives an empty
    result. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    numbered, total = number_rows(rows, Workspace(docs.sparkSession, "sharding"))
    position = shuffled_position(docs.sparkSession, F.col("row_number"), total, seed)
    return numbered.withColumn("position", position).select(
        "id",
        "size",
        "text_crc32",
        "position",
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / F.lit(shards)).cast("bigint").alias("slot"),
    )
