"""Sharing costs that belong to no trip, such as insurance and overhead, among the month's trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.text import money
from haulbook.operators.ids import ID_BUCKET_BITS

_CENTS = "decimal(22,0)"


def skipped_costs(linked_fuel: DataFrame, linked_expenses: DataFrame) -> DataFrame:
    """``month`` (its first day) and ``cents`` of sound fuel and expense rows that found no load, summed."""

    def pick(linked: DataFrame, day: str, cost: str) -> DataFrame:
        return linked.where(F.col("valid") & F.col("load_id").isNull()).select(
            F.trunc(day, "month").alias("month"), (F.col(cost) * 100).cast("decimal(12,0)").alias("cents")
        )

    rows = pick(linked_fuel, "stop_date", "total_cost").unionByName(pick(linked_expenses, "expense_date", "amount"))
    return rows.groupBy("month").agg(F.sum("cents").cast(_CENTS).alias("cents"))


def _pools(costs: DataFrame, months: DataFrame) -> DataFrame:
    """Costs per month with loads. Other months' costs go to the last such month before, or else to the first.

    Both inputs hold one row per calendar month, so one task can order them.
    """
    both = months.select("month", F.col("month").alias("with_loads"), F.lit(0).cast(_CENTS).alias("cents")).unionByName(
        costs.select("month", F.lit(None).cast("date").alias("with_loads"), "cents")
    )
    so_far = F.max("with_loads").over(Window.orderBy("month"))
    first = F.min("with_loads").over(Window.partitionBy())
    placed = both.select(F.coalesce(so_far, first).alias("month"), "cents")
    return placed.groupBy("month").agg(F.sum("cents").cast(_CENTS).alias("pool"))


def profit_after_shared_costs(profit: DataFrame, costs: DataFrame) -> DataFrame:
    """Net profit of every load before and after its share of the month's ``costs``.

    A month's costs are shared in proportion to miles. Each load gets its exact
    share rounded down to cents; the cents left over go one each to the loads
    with the largest parts cut off, ties to the lower ``load_id``. The shares
    add up to all costs, unless there are no loads.

    Loads with the same miles in a month have the same share and the same part
    cut off. So the cents are dealt to mileages, of which a month has few. Only
    the loads of the one part that gets some cents but not enough for all are
    ordered, in buckets of consecutive ids.
    """
    loads = profit.select("load_id", "load_date", "total_miles", "net_profit", F.trunc("load_date", "month").alias("month"))
    mileages = loads.groupBy("month", "total_miles").agg(F.count(F.lit(1)).alias("n"))
    months = mileages.groupBy("month").agg(F.sum(F.col("total_miles") * F.col("n")).cast("decimal(20,0)").alias("miles"))
    exact = F.col("pool") * F.col("total_miles").cast("decimal(10,0)")
    shares = (
        mileages.join(months, "month")
        .join(_pools(costs, months), "month")
        .withColumn("exact", exact)
        .withColumn("share", F.expr("exact div miles"))
        .withColumn("cut", F.expr("exact % miles"))
    )
    month, by_cut = Window.partitionBy("month"), Window.partitionBy("month", "cut")
    up_to_cut = Window.partitionBy("month").orderBy(F.desc("cut"))
    given = F.sum(F.col("share") * F.col("n")).over(month)
    dealt = shares.select(
        "month",
        "total_miles",
        "share",
        F.sum("n").over(by_cut).alias("takers"),
        # What is left for this part after all larger ones.
        (F.col("pool") - given - F.sum("n").over(up_to_cut) + F.sum("n").over(by_cut)).cast("bigint").alias("left"),
    )
    shared = loads.join(dealt, ["month", "total_miles"])
    some = (F.col("left") > 0) & (F.col("left") < F.col("takers"))
    whole = shared.where(~some).withColumn("extra", F.col("left") >= F.col("takers"))
    ranked = _rank_in_month(shared.where(some)).withColumn("extra", F.col("rank") <= F.col("left")).drop("rank")
    cents = F.col("share") + F.col("extra").cast("int")
    cost = money(cents.cast(_CENTS) * F.lit("0.01").cast("decimal(2,2)"))
    return whole.unionByName(ranked).select(
        "load_id", "load_date", "net_profit", cost.alias("shared_cost"), money(F.col("net_profit") - cost).alias("full_profit")
    )


def _rank_in_month(loads: DataFrame) -> DataFrame:
    """Add ``rank``: each load's place by ``load_id`` among the given loads of its month."""
    placed = loads.withColumn("bucket", F.shiftright("load_id", ID_BUCKET_BITS))
    earlier = Window.partitionBy("month").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("month", "bucket").agg(F.count(F.lit(1)).alias("rows")).select(
        "month", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("month", "bucket").orderBy("load_id"))
    return placed.withColumn("within", within).join(before, ["month", "bucket"]).withColumn(
        "rank", F.col("before") + F.col("within")
    ).drop("bucket", "before", "within")
