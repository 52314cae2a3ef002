"""Low, typical and high trips, the extremes, and the findings built on them.

Every pick is a global aggregate (``min``/``max`` over structs that carry the
tie-break), which Spark computes partially per task and merges; no operator
here sorts all loads or moves them into one task. The picks are at most three
loads, so joining them back to the per-load rows broadcasts at most three rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.text import money, money_text, ratio, round2_half_even
from haulbook.operators.profitability import PROFIT_COLUMNS

LOW, AVG, HIGH = "LOW", "AVG", "HIGH"
# Role precedence when one load is picked twice: the later role wins.
ROLE_RANK = {LOW: 1, AVG: 2, HIGH: 3}


def _one_row(df: DataFrame) -> DataFrame:
    """Tag a single-row aggregate so it can be joined to every row by broadcast."""
    return F.broadcast(df.withColumn("_one", F.lit(1)))


def pick_roles(profit: DataFrame) -> DataFrame:
    """The representative loads: ``load_id``, ``role`` (the highest it holds) and ``first_pick``.

    LOW and HIGH are the first and last loads by (net_profit, load_id). The
    others are candidates; with ``c`` of them summing to ``s``, AVG is the one
    with the smallest exact ``|net_profit * c - s|``, then lower net_profit,
    then lower load_id. With no candidates AVG is LOW. ``first_pick`` is the
    rank (1 LOW, 2 AVG, 3 HIGH) of the first role the load was picked for.
    """
    key = F.struct("net_profit", "load_id")
    stats = profit.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("net_profit").alias("_sum"),
        F.min(key).alias("_low"),
        F.max(key).alias("_high"),
    ).where(F.col("_n") > 0)
    stats = stats.select(
        F.col("_low.load_id").alias("_low_id"),
        F.col("_high.load_id").alias("_high_id"),
        F.greatest(F.col("_n") - F.lit(2), F.lit(0)).alias("_c"),
        (F.col("_sum") - F.col("_low.net_profit") - F.col("_high.net_profit")).alias("_s"),
    )
    candidates = (
        profit.select("load_id", "net_profit")
        .withColumn("_one", F.lit(1))
        .join(_one_row(stats), "_one")
        .where((F.col("load_id") != F.col("_low_id")) & (F.col("load_id") != F.col("_high_id")))
    )
    distance = F.abs(F.col("net_profit") * F.col("_c") - F.col("_s"))
    avg_pick = candidates.agg(F.min(F.struct(distance.alias("d"), "net_profit", "load_id")).alias("_avg"))
    picks = (
        stats.withColumn("_one", F.lit(1))
        .join(_one_row(avg_pick.select(F.col("_avg.load_id").alias("_avg_id"))), "_one")
        .select(
            F.explode(
                F.array(
                    F.struct(F.col("_low_id").alias("load_id"), F.lit(1).alias("rank")),
                    F.struct(F.coalesce("_avg_id", "_low_id").alias("load_id"), F.lit(2).alias("rank")),
                    F.struct(F.col("_high_id").alias("load_id"), F.lit(3).alias("rank")),
                )
            ).alias("p")
        )
        .select("p.load_id", "p.rank")
    )
    role = F.element_at(F.array(F.lit(LOW), F.lit(AVG), F.lit(HIGH)), F.max("rank"))
    return picks.groupBy("load_id").agg(role.alias("role"), F.min("rank").alias("first_pick"))


def _label(role: str = "role") -> F.Column:
    return F.concat(F.col(role), F.lit("\n"), F.coalesce(F.col("dropoff_location"), F.lit("None")))


def representative_trips(profit: DataFrame) -> DataFrame:
    """The LOW, AVG and HIGH trips with their profit rows; one row per picked load."""
    roles = pick_roles(profit)
    return (
        profit.join(F.broadcast(roles), "load_id")
        .select("role", _label().alias("trip_label"), *PROFIT_COLUMNS, F.col("first_pick").alias("_first"))
        .orderBy("_first")
        .drop("_first")
    )


def trip_expense_comparison(picks: DataFrame, expenses: DataFrame) -> DataFrame:
    """What each representative trip spent in every category that any of them spent in.

    Trips without expenses are left out. Categories are compared exactly, and a
    trip without a category has 0 there. Largest category first.
    """
    spent = (
        expenses.join(F.broadcast(picks.select("load_id")), "load_id", "left_semi")
        .groupBy("load_id", "category")
        .agg(money(F.sum("amount")).alias("amount"))
    )
    # At most three trips, so each category carries its amounts in a map of at most three entries.
    by_category = spent.groupBy("category").agg(
        money(F.sum("amount")).alias("category_total"),
        F.map_from_entries(F.collect_list(F.struct("load_id", "amount"))).alias("_amounts"),
    )
    trips = picks.join(spent, "load_id", "left_semi").agg(F.collect_list(F.struct("role", "trip_label", "load_id")).alias("_trips"))
    return (
        by_category.withColumn("_one", F.lit(1))
        .join(_one_row(trips), "_one")
        .select("category", "category_total", "_amounts", F.explode("_trips").alias("_trip"))
        .select(
            "_trip.*",
            "category",
            money(F.coalesce(F.try_element_at("_amounts", F.col("_trip.load_id")), F.lit(0))).alias("amount"),
            "category_total",
        )
        .orderBy(F.desc("category_total"), "category", "trip_label")
    )


def trip_expense_coverage(picks: DataFrame, details: DataFrame) -> DataFrame:
    """Expense rows of each representative trip, flagging trips with none."""
    counts = details.join(F.broadcast(picks.select("load_id")), "load_id", "left_semi").groupBy("load_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return picks.select("load_id", "trip_label").join(counts, "load_id", "left").select(
        "load_id",
        "trip_label",
        F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("n_expenses"),
        F.col("_n").isNull().alias("is_missing"),
    )


def trip_comparison_summary(profit: DataFrame) -> DataFrame:
    """The picked trips side by side, in order of their first role (LOW, AVG, HIGH).

    Per-mile figures are rounded to two places with halves to even.
    """
    roles = pick_roles(profit)
    return (
        profit.join(F.broadcast(roles), "load_id")
        .orderBy("first_pick")
        .select(
            "load_id",
            "dropoff_location",
            "total_miles",
            "revenue",
            "total_cost",
            "net_profit",
            round2_half_even(ratio(F.col("net_profit"), F.col("total_miles"))).alias("profit_per_mile"),
            round2_half_even(ratio(F.col("total_cost"), F.col("total_miles"))).alias("expenses_per_mile"),
        )
    )


def profit_extremes(profit: DataFrame) -> DataFrame:
    """The most and least profitable loads; ties go to the latest date, then the lowest id."""
    day = F.datediff(F.col("load_date"), F.lit("1970-01-01").cast("date"))
    carried = [F.col("load_id"), F.col("load_date"), F.col("dropoff_location"), F.col("net_profit")]
    most = F.max(F.struct(F.col("net_profit").alias("k1"), day.alias("k2"), (-F.col("load_id")).alias("k3"), *carried))
    least = F.min(F.struct(F.col("net_profit").alias("k1"), (-day).alias("k2"), F.col("load_id").alias("k3"), *carried))
    both = profit.agg(F.count(F.lit(1)).alias("_n"), most.alias("most"), least.alias("least")).where(F.col("_n") > 0)
    rows = both.select(
        F.explode(
            F.array(
                F.struct(F.lit("most").alias("kind"), F.col("most").alias("r")),
                F.struct(F.lit("least").alias("kind"), F.col("least").alias("r")),
            )
        ).alias("x")
    )
    return rows.select(
        F.col("x.kind").alias("kind"),
        F.col("x.r.load_id").alias("load_id"),
        F.col("x.r.load_date").alias("load_date"),
        F.col("x.r.dropoff_location").alias("dropoff_location"),
        F.col("x.r.net_profit").alias("net_profit"),
    )


def loss_diagnosis(profit: DataFrame) -> DataFrame:
    """Revenue against fuel and other costs of the least profitable load, if it lost money."""
    least = profit_extremes(profit).where((F.col("kind") == "least") & (F.col("net_profit") < 0))
    return profit.join(F.broadcast(least.select("load_id")), "load_id", "left_semi").select(
        "load_id", "dropoff_location", "revenue", "total_cost", "total_fuel_cost", "total_other_expenses"
    )


def insights(profit: DataFrame, spend: DataFrame) -> DataFrame:
    """Findings as sentences: best and worst trip, a losing trip's cost, food and maintenance totals.

    ``spend`` is ``category_spend`` for Food and Maintenance.
    """
    extremes = profit_extremes(profit)
    where_when = F.concat(
        F.lit(" on the trip to "),
        F.coalesce(F.col("dropoff_location"), F.lit("an unknown destination")),
        F.lit(" loaded "),
        F.date_format("load_date", "yyyy-MM-dd"),
    )
    most = extremes.where(F.col("kind") == "most").select(
        F.lit(1).alias("seq"),
        F.lit("most").alias("kind"),
        "load_id",
        F.col("net_profit").alias("amount"),
        F.concat(F.lit("Most profitable: net profit of "), money_text(F.col("net_profit")), where_when, F.lit(".")).alias(
            "message"
        ),
    )
    least = extremes.where(F.col("kind") == "least").select(
        F.lit(2).alias("seq"),
        F.lit("least").alias("kind"),
        "load_id",
        F.col("net_profit").alias("amount"),
        F.concat(F.lit("Least profitable: net profit of "), money_text(F.col("net_profit")), where_when, F.lit(".")).alias(
            "message"
        ),
    )
    loss = (
        loss_diagnosis(profit)
        .join(F.broadcast(extremes.where(F.col("kind") == "least").select("load_id", "load_date")), "load_id")
        .select(
            F.lit(3).alias("seq"),
            F.lit("loss").alias("kind"),
            "load_id",
            F.col("total_cost").alias("amount"),
            F.concat(
                F.lit("That trip lost money: its costs of "),
                money_text(F.col("total_cost")),
                F.lit(" (fuel "),
                money_text(F.col("total_fuel_cost")),
                F.lit(", other "),
                money_text(F.col("total_other_expenses")),
                F.lit(") exceeded its revenue of "),
                money_text(F.col("revenue")),
                where_when,
                F.lit("."),
            ).alias("message"),
        )
    )
    food = spend.where(F.col("category") == "Food").select(
        F.lit(4).alias("seq"),
        F.lit("food").alias("kind"),
        F.lit(None).cast("bigint").alias("load_id"),
        F.col("total_spent").alias("amount"),
        F.concat(F.lit("Total spent on food: "), money_text(F.col("total_spent")), F.lit(".")).alias("message"),
    )
    maintenance = spend.where((F.col("category") == "Maintenance") & (F.col("total_spent") > 0)).select(
        F.lit(5).alias("seq"),
        F.lit("maintenance").alias("kind"),
        F.lit(None).cast("bigint").alias("load_id"),
        F.col("total_spent").alias("amount"),
        F.concat(F.lit("Total spent on maintenance: "), money_text(F.col("total_spent")), F.lit(".")).alias("message"),
    )
    out = most.unionByName(least).unionByName(loss).unionByName(food).unionByName(maintenance)
    return out.select(
        F.col("seq").cast("int").alias("seq"), "kind", "load_id", money(F.col("amount")).alias("amount"), "message"
    ).orderBy("seq")
