"""What changed in each trip's figures between two states of the sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.text import money

_FIGURES = {"revenue": "revenue_change", "total_fuel_cost": "fuel_change", "total_other_expenses": "other_change"}


def profit_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Loads that were ``added``, ``removed`` or ``changed``, and by how much each figure moved their profit.

    Both inputs are per-load profits with the load's sheet row as ``src_row``,
    since ids shift when rows come and go. A missing load counts as 0 in the
    changes, so they add up to the difference between the two reports; its net
    profit is NULL. A receipt that moved to another load shows at both.
    """
    was = old.select("src_row", F.struct("net_profit", *_FIGURES).alias("old"))
    now = new.select("src_row", F.struct("net_profit", *_FIGURES).alias("new"))

    def change(figure: str) -> Column:
        return money(F.coalesce(f"new.{figure}", F.lit(0)) - F.coalesce(f"old.{figure}", F.lit(0)))

    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = was.join(now, "src_row", "full").select(
        "src_row",
        kind.alias("change"),
        F.col("old.net_profit").alias("old_net_profit"),
        F.col("new.net_profit").alias("new_net_profit"),
        *[change(figure).alias(name) for figure, name in _FIGURES.items()],
    )
    moved = [F.col(name) != 0 for name in _FIGURES.values()]
    return rows.where((F.col("change") != "changed") | moved[0] | moved[1] | moved[2])
