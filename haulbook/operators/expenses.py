"""Spending reports on the published receipts and fuel purchases.

Category text is compared exactly, as typed: ``food`` and ``Food`` are
different categories here (``category_spellings`` in the quality module lists
such variants). Fuel is never part of the expense reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.text import money, month_of, ratio
from haulbook.schema import GALLONS_SUM

DEFAULT_CATEGORIES = ("Food", "Maintenance")

DETAIL_COLUMNS = [
    "load_id",
    "load_date",
    "dropoff_location",
    "expense_date",
    "category",
    "amount",
    "item_description",
    "reason_for_expense",
]


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Spending per month of the receipt date and per category; largest first within a month."""
    return (
        expenses.groupBy(month_of("expense_date").alias("month"), "category")
        .agg(money(F.sum("amount")).alias("total_spent"))
        .orderBy("month", F.desc("total_spent"), "category")
    )


def category_totals(monthly: DataFrame) -> DataFrame:
    """All-time spending per category."""
    return monthly.groupBy("category").agg(money(F.sum("total_spent")).alias("total_spent"))


def category_share(monthly: DataFrame) -> DataFrame:
    """All-time spending per category and its percentage of all spending.

    The grand total is a one-row aggregate joined to every category by a
    broadcast of that single row.
    """
    totals = category_totals(monthly)
    grand = totals.agg(F.sum("total_spent").alias("_grand")).withColumn("_one", F.lit(1))
    return (
        totals.withColumn("_one", F.lit(1))
        .join(F.broadcast(grand), "_one")
        .select(
            "category",
            "total_spent",
            F.try_divide(F.col("total_spent").cast("double") * F.lit(100.0), F.col("_grand").cast("double")).alias(
                "share_pct"
            ),
        )
    )


def expense_details(expenses: DataFrame, loads: DataFrame) -> DataFrame:
    """Each receipt with its load's date and destination; chronological."""
    return order_details(receipts_with_load(expenses, loads))


def _row_order(expenses: DataFrame) -> str:
    """The expense id, or the sheet row for matched rows not yet numbered (same order)."""
    return "expense_id" if "expense_id" in expenses.columns else "src_row"


def receipts_with_load(expenses: DataFrame, loads: DataFrame) -> DataFrame:
    """The rows of ``expense_details``, unordered, with their place in the sheet as ``_row``."""
    lookup = loads.select("load_id", "load_date", "dropoff_location")
    order = _row_order(expenses)
    return expenses.join(lookup, "load_id").select(
        "load_id",
        "load_date",
        "dropoff_location",
        "expense_date",
        "category",
        "amount",
        F.col("description").alias("item_description"),
        F.col("notes").alias("reason_for_expense"),
        F.col(order).alias("_row"),
    )


def order_details(details: DataFrame) -> DataFrame:
    return details.orderBy("load_date", "expense_date", "_row").drop("_row")


def trip_expense_breakdown(
    expenses: DataFrame,
    loads: DataFrame,
    dropoff: str = "Carden Crossing DC, IN",
    load_date: dt.date | str = dt.date(2023, 1, 9),
) -> DataFrame:
    """Category totals of the receipts of the trips to ``dropoff`` on ``load_date``; smallest first.

    The filter applies to the loads before the join, so only the chosen
    loads' receipts are read past the join.
    """
    if isinstance(load_date, str):
        load_date = dt.date.fromisoformat(load_date)
    chosen = loads.where((F.col("dropoff_location") == F.lit(dropoff)) & (F.col("load_date") == F.lit(load_date)))
    # One trip can hold a tenth of all receipts, so they are summed before the join.
    per_load = expenses.groupBy("load_id", "category").agg(F.sum("amount").alias("amount"))
    picked = per_load.join(chosen.select("load_id"), "load_id", "left_semi")
    return (
        picked.groupBy("category")
        .agg(money(F.sum("amount")).alias("amount"))
        .orderBy("amount", "category")
    )


def category_spend(monthly: DataFrame, categories: tuple[str, ...] | list[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """All-time totals of the listed categories (exact text); 0 when a category has none."""
    spark = monthly.sparkSession
    wanted = spark.createDataFrame([(c, i) for i, c in enumerate(categories)], "category string, _ord int")
    totals = monthly.where(F.col("category").isin(list(categories))).groupBy("category").agg(
        F.sum("total_spent").alias("_sum")
    )
    return (
        F.broadcast(wanted)
        .join(totals, "category", "left")
        .orderBy("_ord")
        .select("category", money(F.coalesce(F.col("_sum"), F.lit(0))).alias("total_spent"))
    )


def load_expense_drilldown(expenses: DataFrame, loads: DataFrame, load_id: DataFrame | int) -> DataFrame:
    """All receipts of the chosen load with its date and destination, by receipt date then id.

    ``load_id`` is a number or a one-column frame of a few ids (for
    example the load a trip key maps to).
    """
    if isinstance(load_id, DataFrame):
        ids = F.broadcast(load_id.select(F.col(load_id.columns[0]).cast("bigint").alias("load_id")).distinct())
    else:
        ids = F.broadcast(loads.sparkSession.range(1).select(F.lit(int(load_id)).cast("bigint").alias("load_id")))
    # The chosen load's row is broadcast and every receipt streams past it,
    # however many receipts the load has.
    the_load = loads.join(ids, "load_id", "left_semi").select("load_id", "load_date", "dropoff_location")
    order = _row_order(expenses)
    return (
        expenses.join(ids, "load_id", "left_semi")
        .join(F.broadcast(the_load), "load_id")
        .select(
            "load_id",
            "load_date",
            "dropoff_location",
            "expense_date",
            "category",
            "amount",
            F.col("description").alias("item_description"),
            F.col("notes").alias("reason_for_expense"),
            F.col(order).alias("_row"),
        )
        .orderBy("expense_date", "_row")
        .drop("_row")
    )


def route_expense_mix(expenses: DataFrame, loads: DataFrame) -> DataFrame:
    """Non-fuel spending per lane and category.

    Receipts are first summed per (load, category), so the lane lookup joins
    one row per load and category instead of every receipt.
    """
    per_load = expenses.groupBy("load_id", "category").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_spent")
    )
    lanes = loads.select("load_id", "pickup_location", "dropoff_location")
    return (
        per_load.join(lanes, "load_id")
        .groupBy("pickup_location", "dropoff_location", "category")
        .agg(
            F.sum("_rows").cast("bigint").alias("expense_rows"),
            F.count(F.lit(1)).cast("bigint").alias("loads"),
            money(F.sum("_spent")).alias("total_spent"),
        )
    )


def fuel_price_by_month(fuel_stops: DataFrame) -> DataFrame:
    """Gallons, spend and volume-weighted price per gallon per month of purchase."""
    return (
        fuel_stops.groupBy(month_of("stop_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.sum("gallons").cast(GALLONS_SUM).alias("gallons"),
            money(F.sum("total_cost")).alias("total_cost"),
        )
        .withColumn("price_per_gallon", ratio(F.col("total_cost"), F.col("gallons")))
        .orderBy("month")
    )


def fuel_price_by_location(fuel_stops: DataFrame) -> DataFrame:
    """Volume-weighted price per gallon at each purchase location; dearest first."""
    return (
        fuel_stops.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.sum("gallons").cast(GALLONS_SUM).alias("gallons"),
            money(F.sum("total_cost")).alias("total_cost"),
        )
        .withColumn("price_per_gallon", ratio(F.col("total_cost"), F.col("gallons")))
        .orderBy(F.desc_nulls_last("price_per_gallon"), F.asc_nulls_first("location"))
    )
