"""Running totals equal the reports over the whole tables. Made-up edits of the sample tabs."""

from __future__ import annotations

import datetime as dt
import re
import uuid

import pytest
from pyspark.sql import functions as F

from haulbook.operators import expenses, profitability

BUCKET_BITS = 11


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_sorting_a_report_moves_no_derived_figures(spark, capsys):
    """Made-up loads: costs per mile and profits are worked out after the rows were sorted."""
    loads = spark.createDataFrame(
        [(1, dt.date(2024, 5, 6), "A", "B", 100, 500), (2, dt.date(2024, 5, 7), "A", "C", 50, 80), (3, dt.date(2024, 5, 7), "A", "C", 10, 90)],
        "load_id bigint, load_date date, pickup_location string, dropoff_location string, total_miles int, revenue int",
    ).withColumn("revenue", F.col("revenue").cast("decimal(10,2)"))
    costs = "n_fuel_stops bigint, fuel_cost decimal(38,2), gallons decimal(38,3), n_expenses bigint, other_expenses decimal(38,2)"
    totals = profitability.costs_of_all(loads, spark.createDataFrame([], f"load_id bigint, {costs}"))
    report = profitability.profit_after_costs(loads, totals, newest_first=True)
    report.explain("formatted")
    sorted_rows = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\n]*)\]\nArguments: rangepartitioning", capsys.readouterr().out)
    assert len(sorted_rows) == 1 and "load_date#" in sorted_rows[0]
    assert not re.search("net_profit|total_cost|per_", sorted_rows[0])
    assert [(r.load_id, int(r.net_profit)) for r in report.collect()] == [(2, 80), (3, 90), (1, 500)]
