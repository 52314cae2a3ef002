"""Approximate spreads and distinct counts.

Both use mergeable sketches (Greenwald-Khanna quantile summaries for
``percentile_approx``, HyperLogLog++ for ``approx_count_distinct``), so each
task summarises its rows and only the small sketches are shuffled, however
many rows a lane or category holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.text import month_of, ratio

# Rank error of the quantile sketch is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Items a spread sketch keeps per level: its rank error stays well below 1 % of the trips, and up to so many are exact.
SPREAD_SKETCH_SIZE = 2_000


def approx_route_profit_quantiles(profit: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per lane: trips and approximate quartiles of per-trip profit per mile."""
    x = ratio(F.col("net_profit"), F.col("total_miles"))
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return (
        profit.groupBy("pickup_location", "dropoff_location")
        .agg(F.count(F.lit(1)).alias("number_of_trips"), q.alias("_q"))
        .select(
            "pickup_location",
            "dropoff_location",
            "number_of_trips",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def approx_category_amount_quantiles(expenses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: receipts and the approximate median and 90th percentile amount."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        expenses.groupBy("category")
        .agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q"))
        .select("category", "receipts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_active_lanes_by_month(loads: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month of the load date: loads, and approximate distinct lanes and destinations.

    A missing location counts as one value. Hashing skips nulls, so each
    location is paired with whether it is missing.
    """

    def places(*names: str) -> F.Column:
        return F.struct(*[x for n in names for x in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))])

    return (
        loads.groupBy(month_of("load_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.approx_count_distinct(places("pickup_location", "dropoff_location"), rsd).alias("lanes"),
            F.approx_count_distinct(places("dropoff_location"), rsd).alias("destinations"),
        )
        .orderBy("month")
    )


def lane_month_summaries(profit: DataFrame) -> DataFrame:
    """One summary per lane and ``month`` of the load date: ``trips`` and a mergeable ``sketch`` of profit per mile."""
    x = ratio(F.col("net_profit"), F.col("total_miles"))
    return profit.groupBy("pickup_location", "dropoff_location", month_of("load_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double(x, F.lit(SPREAD_SKETCH_SIZE)).alias("sketch")
    )


def save_lane_months(profit: DataFrame, path: str) -> None:
    """Append the summaries of these loads to those saved under ``path``, one folder per month.

    Loads that arrive later add a summary to their own months; no other month is touched.
    """
    lane_month_summaries(profit).repartition("month").write.mode("append").partitionBy("month").parquet(path)


def lane_spread_by_period(summaries: DataFrame) -> DataFrame:
    """Trips and quartiles of profit per mile per lane and month, quarter and year, from saved summaries alone.

    Each quartile is the figure of an actual trip of the lane and period.
    """
    year, month = F.substring("month", 1, 4), F.substring("month", 6, 2).cast("int")
    quarter = F.concat(year, F.lit("-Q"), F.ceil(month / 3).cast("string"))
    periods = F.explode(F.array("month", quarter, year)).alias("period")
    merged = summaries.select("pickup_location", "dropoff_location", periods, "trips", "sketch").groupBy(
        "pickup_location", "dropoff_location", "period"
    ).agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", F.lit(SPREAD_SKETCH_SIZE)).alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100.0)).alias(f"p{q}") for q in (25, 50, 75)]
    return merged.select("pickup_location", "dropoff_location", "period", "trips", *quartiles)
