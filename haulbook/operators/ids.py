"""Dense ids in sheet order.

A published table numbers its rows 1..N in sheet order, like a database
sequence filled by inserts in that order. A global ``row_number()`` would pull
every row into one task, and ``monotonically_increasing_id`` leaves gaps, so
the rows are cut into buckets of consecutive sheet rows instead:

1. ``bucket = src_row >> bucket_bits``; since ``src_row`` is unique, a bucket
   holds at most ``2 ** bucket_bits`` rows whatever the data looks like.
2. One shuffle by bucket; within it each bucket is numbered by ``src_row``.
3. The per-bucket counts (one small row per bucket) get a running sum, which
   is the number of rows in all earlier buckets.
4. ``id = offset of the bucket + number within the bucket``.

The bucket shuffle is reused for both the counts and the numbering, and the
result depends only on the data, never on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 65,536 consecutive sheet rows per numbering bucket.
ID_BUCKET_BITS = 16


def dense_ids(df: DataFrame, order_col: str, id_col: str, bucket_bits: int = ID_BUCKET_BITS) -> DataFrame:
    """Add ``id_col``: the 1-based rank of each row by ``order_col``, with no gaps.

    ``order_col`` must be a unique, non-null integer column (a sheet row
    number). The rows keep all their columns.
    """
    bucketed = df.withColumn("_id_bucket", F.shiftright(F.col(order_col), bucket_bits)).repartition("_id_bucket")
    counts = bucketed.groupBy("_id_bucket").agg(F.count(F.lit(1)).alias("_id_rows"))
    before = Window.orderBy("_id_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_id_bucket",
        F.coalesce(F.sum("_id_rows").over(before), F.lit(0)).cast("bigint").alias("_id_offset"),
    )
    within = Window.partitionBy("_id_bucket").orderBy(order_col)
    numbered = bucketed.withColumn("_id_rank", F.row_number().over(within))
    return numbered.join(offsets, "_id_bucket").select(
        *[F.col(c) for c in df.columns],
        (F.col("_id_offset") + F.col("_id_rank")).cast("bigint").alias(id_col),
    )
