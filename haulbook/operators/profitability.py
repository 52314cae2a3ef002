"""Per-load costs and profit, and the lane and month reports built on them.

Costs are aggregated per load on each child table first and then joined to
the loads, so each fuel purchase and each receipt counts once and no join
multiplies rows. The aggregates are partial per task: a load that carries a
large share of all receipts shuffles one row per task, not its receipts.

``cost_mode="fanout"`` reproduces the figures of a report that joins both
child tables to the loads at once before summing: a load with ``n`` fuel rows
and ``m`` receipts then counts its fuel ``max(m, 1)`` times and its receipts
``max(n, 1)`` times. The multipliers are applied to the per-load sums, which
gives the same numbers without building the ``n x m`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.text import money, month_of, ratio
from haulbook.schema import GALLONS_SUM

EXACT = "exact"
FANOUT = "fanout"

PROFIT_COLUMNS = [
    "load_id",
    "load_date",
    "pickup_location",
    "dropoff_location",
    "revenue",
    "total_miles",
    "total_fuel_cost",
    "total_other_expenses",
    "total_cost",
    "net_profit",
    "cost_per_mile",
    "miles_per_gallon",
]


def per_load_child_totals(loads: DataFrame, fuel_stops: DataFrame, expenses: DataFrame) -> DataFrame:
    """Counts and sums of each load's fuel purchases and receipts; 0 when it has none."""
    fuel = fuel_stops.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_fuel_stops"),
        F.sum("total_cost").alias("fuel_cost"),
        F.sum("gallons").alias("gallons"),
    )
    other = expenses.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_expenses"),
        F.sum("amount").alias("other_expenses"),
    )
    return costs_of_all(loads, fuel, other)


def costs_of_all(loads: DataFrame, *costs: DataFrame) -> DataFrame:
    """Child counts and sums of every load, from frames that hold some of them for some loads."""
    joined = loads.select("load_id")
    for part in costs:
        joined = joined.join(part, "load_id", "left")
    zero = F.lit(0)
    return joined.select(
        "load_id",
        F.coalesce("n_fuel_stops", zero.cast("bigint")).alias("n_fuel_stops"),
        money(F.coalesce("fuel_cost", zero)).alias("fuel_cost"),
        F.coalesce("gallons", zero).cast(GALLONS_SUM).alias("gallons"),
        F.coalesce("n_expenses", zero.cast("bigint")).alias("n_expenses"),
        money(F.coalesce("other_expenses", zero)).alias("other_expenses"),
    )


def load_profitability(
    loads: DataFrame, fuel_stops: DataFrame, expenses: DataFrame, cost_mode: str = EXACT
) -> DataFrame:
    """Net profit, cost per mile and miles per gallon of every load.

    Unordered; ``order_newest_first`` gives the report order.
    """
    return profit_after_costs(loads, per_load_child_totals(loads, fuel_stops, expenses), cost_mode)


def profit_after_costs(loads: DataFrame, totals: DataFrame, cost_mode: str = EXACT, newest_first: bool = False) -> DataFrame:
    """``load_profitability`` from the child counts and sums of every load.

    With ``newest_first`` it comes in report order. Rows are then sorted before
    the figures that follow from others are added, so these are not shuffled.
    """
    if cost_mode not in (EXACT, FANOUT):
        raise ValueError(f"unknown cost_mode {cost_mode!r}")
    fuel, gallons, other = F.col("fuel_cost"), F.col("gallons"), F.col("other_expenses")
    if cost_mode == FANOUT:
        fuel_times = F.greatest(F.col("n_expenses"), F.lit(1))
        other_times = F.greatest(F.col("n_fuel_stops"), F.lit(1))
        fuel, gallons, other = fuel * fuel_times, gallons * fuel_times, other * other_times
    rows = loads.join(totals, "load_id").select(
        "load_id",
        "load_date",
        "pickup_location",
        "dropoff_location",
        "revenue",
        "total_miles",
        money(fuel).alias("total_fuel_cost"),
        money(other).alias("total_other_expenses"),
        gallons.alias("_gallons"),
        (F.col("n_fuel_stops") > 0).alias("_has_fuel"),
    )
    if newest_first:
        rows = order_newest_first(rows)
    total_cost = money(F.col("total_fuel_cost") + F.col("total_other_expenses"))
    return rows.select(
        *PROFIT_COLUMNS[:8],
        total_cost.alias("total_cost"),
        money(F.col("revenue") - total_cost).alias("net_profit"),
        ratio(total_cost, F.col("total_miles")).alias("cost_per_mile"),
        F.when(F.col("_has_fuel"), ratio(F.col("total_miles"), F.col("_gallons"))).alias("miles_per_gallon"),
    )


def order_newest_first(profit: DataFrame) -> DataFrame:
    """Report order: newest load date first, then load id."""
    return profit.orderBy(F.desc("load_date"), F.asc("load_id"))


def _per_mile(x: str) -> Column:
    return ratio(F.col(x), F.col("total_miles"))


def route_performance(profit: DataFrame) -> DataFrame:
    """Per lane (pickup, dropoff): trips and unweighted means of per-trip ratios.

    ``avg_mpg`` averages only the trips that bought fuel. Best lane first.
    """
    return (
        profit.groupBy("pickup_location", "dropoff_location")
        .agg(
            F.count(F.lit(1)).alias("number_of_trips"),
            F.avg(_per_mile("net_profit")).alias("avg_profit_per_mile"),
            F.avg(_per_mile("revenue")).alias("avg_revenue_per_mile"),
            F.avg(_per_mile("total_cost")).alias("avg_cost_per_mile"),
            F.avg("miles_per_gallon").alias("avg_mpg"),
        )
        .orderBy(
            F.desc_nulls_last("avg_profit_per_mile"),
            F.asc_nulls_first("pickup_location"),
            F.asc_nulls_first("dropoff_location"),
        )
    )


def trip_profit_series(profit: DataFrame) -> DataFrame:
    """Mean net profit per chart label ``<dropoff> (MM-dd)``; loads without a dropoff are left out."""
    label = F.concat(F.col("dropoff_location"), F.lit(" ("), F.date_format("load_date", "MM-dd"), F.lit(")"))
    return (
        profit.where(F.col("dropoff_location").isNotNull())
        .groupBy(label.alias("trip_label"))
        .agg(F.sum("net_profit").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select("trip_label", (F.col("_sum").cast("double") / F.col("_n")).alias("net_profit"))
    )


def destination_ranking(routes: DataFrame) -> DataFrame:
    """Per destination, the unweighted mean of its lanes' average profit per mile; best first."""
    return (
        routes.where(F.col("dropoff_location").isNotNull())
        .groupBy("dropoff_location")
        .agg(F.avg("avg_profit_per_mile").alias("avg_profit_per_mile"))
        .orderBy(F.desc_nulls_last("avg_profit_per_mile"), F.asc("dropoff_location"))
    )


def lowest_profit_trips(profit: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` loads first by (net_profit, load_id): a top-k, planned without a full sort."""
    return profit.select("load_id", "net_profit").orderBy("net_profit", "load_id").limit(k)


def monthly_profit(profit: DataFrame) -> DataFrame:
    """Revenue, costs and profit per month of the load date."""
    return (
        profit.groupBy(month_of("load_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("total_miles").cast("bigint").alias("total_miles"),
            money(F.sum("revenue")).alias("revenue"),
            money(F.sum("total_fuel_cost")).alias("fuel_cost"),
            money(F.sum("total_other_expenses")).alias("other_expenses"),
            money(F.sum("net_profit")).alias("net_profit"),
        )
        .orderBy("month")
    )


def route_monthly_profit(profit: DataFrame) -> DataFrame:
    """Per lane and month of the load date: trips, miles, money and profit per mile."""
    return (
        profit.groupBy("pickup_location", "dropoff_location", month_of("load_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_miles").cast("bigint").alias("total_miles"),
            money(F.sum("revenue")).alias("revenue"),
            money(F.sum("total_cost")).alias("total_cost"),
            money(F.sum("net_profit")).alias("net_profit"),
        )
        .withColumn("profit_per_mile", ratio(F.col("net_profit"), F.col("total_miles")))
    )


def route_profit_trend(profit: DataFrame) -> DataFrame:
    """Average profit per mile of each lane and month next to that of the calendar month before.

    Each load weighs the same. A month whose predecessor has no loads on the lane has no row.
    """
    month = F.trunc("load_date", "month")
    monthly = profit.groupBy("pickup_location", "dropoff_location", month.alias("_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(_per_mile("net_profit")).alias("avg_profit_per_mile")
    )
    lane = Window.partitionBy("pickup_location", "dropoff_location").orderBy("_month")
    before = monthly.withColumns(
        {
            "_previous": F.lag("_month").over(lane),
            "previous_trips": F.lag("trips").over(lane),
            "previous_avg_profit_per_mile": F.lag("avg_profit_per_mile").over(lane),
        }
    )
    return before.where(F.add_months("_previous", 1) == F.col("_month")).select(
        "pickup_location",
        "dropoff_location",
        month_of("_month").alias("month"),
        "trips",
        "previous_trips",
        "avg_profit_per_mile",
        "previous_avg_profit_per_mile",
        (F.col("avg_profit_per_mile") - F.col("previous_avg_profit_per_mile")).alias("change"),
    )


def driver_wait_cost(loads: DataFrame, mph: float = 50) -> DataFrame:
    """Revenue per hour of each lane, with driving alone and with unpaid waiting counted.

    The sheets record miles, so driving hours are miles at an average speed of
    ``mph``. Both figures are ratios of the lane's sums: longer trips weigh more.
    """
    hours = F.col("drive_hours") + F.col("wait_hours").cast("double")
    return (
        loads.groupBy("pickup_location", "dropoff_location")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money(F.sum("revenue")).alias("revenue"),
            (F.sum("total_miles").cast("double") / F.lit(float(mph))).alias("drive_hours"),
            money(F.coalesce(F.sum("wait_time_hours"), F.lit(0))).alias("wait_hours"),
        )
        .withColumn("revenue_per_driving_hour", ratio(F.col("revenue"), F.col("drive_hours")))
        .withColumn("revenue_per_hour", F.when(hours > 0, ratio(F.col("revenue"), hours)))
    )


def loss_causes(profit: DataFrame, expenses: DataFrame) -> DataFrame:
    """The largest cost of every load that lost money, and whether it alone caused the loss.

    Costs are the load's fuel and its expenses per category; those of 0 don't
    count. Ties go to fuel, then to the first category in code-point order.
    """
    spent = expenses.groupBy("load_id", "category").agg(money(F.sum("amount")).alias("_spent")).where("_spent != 0")
    largest = spent.groupBy("load_id").agg(F.min(F.struct((-F.col("_spent")).alias("less"), "category")).alias("_top"))
    losses = profit.where(F.col("net_profit") < 0).join(largest, "load_id", "left")
    fuel, other = F.col("total_fuel_cost"), money(-F.col("_top.less"))
    by_fuel = (fuel != 0) & (other.isNull() | (fuel >= other))
    amount = F.when(by_fuel, fuel).otherwise(other)
    return losses.select(
        "load_id",
        "load_date",
        "dropoff_location",
        "net_profit",
        F.when(by_fuel, "fuel").when(other.isNotNull(), "expense").alias("cause"),
        F.when(~by_fuel, F.col("_top.category")).alias("category"),
        money(amount).alias("cause_amount"),
        F.coalesce(F.col("net_profit") + amount >= 0, F.lit(False)).alias("sunk_by_cause"),
    )


def fanout_inflation(loads: DataFrame, fuel_stops: DataFrame, expenses: DataFrame) -> DataFrame:
    """Loads whose cost the multiplied report overstates, true and reported cost side by side."""
    totals = per_load_child_totals(loads, fuel_stops, expenses)
    fuel_times = F.greatest(F.col("n_expenses"), F.lit(1))
    other_times = F.greatest(F.col("n_fuel_stops"), F.lit(1))
    true_cost = money(F.col("fuel_cost") + F.col("other_expenses"))
    reported = money(F.col("fuel_cost") * fuel_times + F.col("other_expenses") * other_times)
    rows = loads.select("load_id", "revenue").join(totals, "load_id").select(
        "load_id",
        "n_fuel_stops",
        "n_expenses",
        true_cost.alias("true_cost"),
        reported.alias("reported_cost"),
        "revenue",
    )
    true_profit = F.col("revenue") - F.col("true_cost")
    reported_profit = F.col("revenue") - F.col("reported_cost")
    return rows.where(F.col("true_cost") != F.col("reported_cost")).select(
        "load_id",
        "n_fuel_stops",
        "n_expenses",
        "true_cost",
        "reported_cost",
        money(F.col("reported_cost") - F.col("true_cost")).alias("overstatement"),
        ((true_profit >= 0) != (reported_profit >= 0)).alias("sign_flips"),
    )


def childless_loads(loads: DataFrame, fuel_stops: DataFrame, expenses: DataFrame) -> DataFrame:
    """Loads lacking fuel purchases, receipts or both."""
    return childless_by_totals(loads, per_load_child_totals(loads, fuel_stops, expenses))


def childless_by_totals(loads: DataFrame, totals: DataFrame) -> DataFrame:
    """``childless_loads`` from the child counts of every load."""
    return (
        loads.select("load_id", "load_date", "dropoff_location")
        .join(totals.select("load_id", "n_fuel_stops", "n_expenses"), "load_id")
        .select(
            "load_id",
            "load_date",
            "dropoff_location",
            (F.col("n_fuel_stops") > 0).alias("has_fuel"),
            (F.col("n_expenses") > 0).alias("has_expenses"),
        )
        .where(~(F.col("has_fuel") & F.col("has_expenses")))
    )
