"""Operator behaviour on small, hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulbook.operators import comparison, profitability
from haulbook.operators.cleaning import clean_expenses, clean_fuel_stops, clean_loads
from haulbook.operators.ids import dense_ids
from haulbook.operators.linking import EMPTY_PROBLEMS, link_children, suggest_trip_links
from haulbook.schema import EXPENSE_SHEET, FUEL_SHEET, LOAD_SHEET, sheet_schema
from tests.compare import SPLIT_EARLY


def _loads(spark, rows):
    return spark.createDataFrame(rows, sheet_schema(LOAD_SHEET))


def test_clean_loads_parses_and_flags(spark):
    rows = [
        (1, "2024-05-06", "A, IL", "B, IN", "412.5", "$1,943.19", "TRUE", "0.8", None),
        (2, "5/6/2024", "A, IL", "B, IN", "1,250", "1943", "maybe", "", "note"),
        (3, " 2024-05-06", None, "", "0", "-12.005", "", "100", None),
        (4, "2025-02-30", "x" * 256, None, "-12", "1.005", "no", "2h", ""),
        (5, None, None, None, None, None, None, None, None),
        (6, "", "", "", "", "", "", "", ""),
        (7, "14.07.2024", "A", "B", "2147483648", "99999999.995", "Y", "99.994", None),
        (8, "2024-2-9", "A", "B", "12.5", "100000000", "0", "1.0049999999", None),
    ]
    out = {r["src_row"]: r for r in clean_loads(_loads(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 7, 8]
    r = out[1]
    assert (r.load_date, r.total_miles, r.revenue, r.is_drop_and_hook, r.wait_time_hours) == (
        dt.date(2024, 5, 6), 413, None, True, Decimal("0.80"))
    assert (r.parse_ok, r.valid) == (False, False)
    r = out[2]
    assert (r.load_date, r.total_miles, r.revenue, r.is_drop_and_hook, r.wait_time_hours) == (
        dt.date(2024, 5, 6), None, Decimal("1943.00"), None, Decimal("0.00"))
    r = out[3]
    assert (r.load_date, r.dropoff_location, r.total_miles, r.revenue, r.is_drop_and_hook, r.wait_time_hours) == (
        None, None, 0, Decimal("-12.01"), False, None)
    assert r.parse_ok is False
    r = out[4]
    assert (r.load_date, r.total_miles, r.revenue, r.is_drop_and_hook, r.wait_time_hours, r.notes) == (
        None, -12, Decimal("1.01"), False, None, None)
    r = out[7]
    assert (r.total_miles, r.revenue, r.is_drop_and_hook, r.wait_time_hours) == (None, None, True, Decimal("99.99"))
    r = out[8]
    assert (r.load_date, r.total_miles, r.revenue, r.wait_time_hours, r.parse_ok, r.valid) == (
        dt.date(2024, 2, 9), 13, None, Decimal("1.00"), False, False)


def test_child_rules(spark):
    fuel = spark.createDataFrame(
        [(1, "2024-01-01 to B, IN", "2024-01-02", "31.7", "0.00", "C, OH", None),
         (2, "x", "2024-01-02", "1000", "5", None, None),
         (3, None, "2024-01-02", "999.9995", "$5", "L" * 256, None)],
        sheet_schema(FUEL_SHEET),
    )
    got = {r["src_row"]: r for r in clean_fuel_stops(fuel).collect()}
    assert (got[1].gallons, got[1].total_cost, got[1].parse_ok, got[1].valid) == (Decimal("31.700"), Decimal("0.00"), True, False)
    assert (got[2].gallons, got[2].parse_ok) == (None, False)
    assert (got[3].gallons, got[3].total_cost, got[3].parse_ok) == (None, None, False)
    exp = spark.createDataFrame(
        [(1, "t", "2024-01-01", "Food ", "0.00", None, None),
         (2, "t", "2024-01-01", "c" * 101, "-1", None, None),
         (3, "t", "2024-01-01", None, "1", None, None)],
        sheet_schema(EXPENSE_SHEET),
    )
    got = {r["src_row"]: r for r in clean_expenses(exp).collect()}
    assert (got[1].category, got[1].valid) == ("Food ", True)
    assert (got[2].parse_ok, got[2].valid) == (True, False)
    assert got[3].valid is False


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = [(i * 7 + (i % 3),) for i in range(500)]
    df = spark.createDataFrame(rows, "src_row long").repartition(13)
    got = dense_ids(df, "src_row", "id", bucket_bits=3).orderBy("src_row").collect()
    assert [r.id for r in got] == list(range(1, 501))
    assert [r.src_row for r in got] == sorted(r[0] for r in rows)


def test_receipts_of_a_hot_trip_are_split_over_tasks(spark):
    for key, value in SPLIT_EARLY.items():
        spark.conf.set(key, value)
    try:
        trip = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 4 > 0, F.concat(F.lit("cold"), F.col("id")))
        no_problems = F.expr(EMPTY_PROBLEMS)
        children = spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("src_row"), trip.alias("trip"), no_problems.alias("parse_problems"), no_problems.alias("rule_problems")
        )
        keys = spark.createDataFrame([("hot", 1), ("cold3", 2)], "trip string, load_id long")
        linked = link_children(children, keys)
        found = Counter(r.load_id for r in linked.collect())
        assert found == {1: 40_000, 2: 1, None: 19_999}
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in SPLIT_EARLY:
            spark.conf.unset(key)


def _profit_rows(spark, profits):
    rows = [
        (i + 1, dt.date(2024, 1, 1) + dt.timedelta(days=i), "P", "D%d" % i, Decimal("1000.00"), 100,
         Decimal("0"), Decimal("0"), Decimal("0"), Decimal(p), 0.0, None)
        for i, p in enumerate(profits)
    ]
    schema = ("load_id long, load_date date, pickup_location string, dropoff_location string, revenue decimal(10,2), "
              "total_miles int, total_fuel_cost decimal(38,2), total_other_expenses decimal(38,2), "
              "total_cost decimal(38,2), net_profit decimal(38,2), cost_per_mile double, miles_per_gallon double")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    "profits,expected",
    [
        ([], []),
        (["5.00"], [("HIGH", 1)]),
        (["5.00", "1.00"], [("AVG", 2), ("HIGH", 1)]),
        (["5.00", "1.00", "3.00"], [("LOW", 2), ("AVG", 3), ("HIGH", 1)]),
        # Four loads: the two candidates tie on distance; the lower profit is AVG.
        (["1.00", "2.00", "4.00", "9.00"], [("LOW", 1), ("AVG", 2), ("HIGH", 4)]),
    ],
)
def test_representative_roles(spark, profits, expected):
    got = comparison.representative_trips(_profit_rows(spark, profits)).select("role", "load_id").collect()
    assert [tuple(r) for r in got] == expected


def test_comparison_rounds_halves_to_even(spark):
    profit = _profit_rows(spark, ["12.50", "100.00", "-30.00"])
    got = {r.load_id: r.profit_per_mile for r in comparison.trip_comparison_summary(profit).collect()}
    assert got[1] == 0.12


def test_fanout_multiplies_per_load_sums(spark):
    loads = spark.createDataFrame(
        [(1, dt.date(2025, 7, 26), "Laredo, TX", "Chicago, IL", 1180, Decimal("2800.00"))],
        "load_id long, load_date date, pickup_location string, dropoff_location string, total_miles int, revenue decimal(10,2)",
    )
    fuel = spark.createDataFrame(
        [(1, 1, Decimal("135.000"), Decimal("513.00")), (2, 1, Decimal("90.000"), Decimal("351.00"))],
        "fuel_id long, load_id long, gallons decimal(6,3), total_cost decimal(10,2)",
    )
    exp = spark.createDataFrame(
        [(1, 1, Decimal("450.00")), (2, 1, Decimal("38.75")), (3, 1, Decimal("18.45"))],
        "expense_id long, load_id long, amount decimal(10,2)",
    )
    exact = profitability.load_profitability(loads, fuel, exp).first()
    fan = profitability.load_profitability(loads, fuel, exp, cost_mode="fanout").first()
    assert (exact.total_cost, exact.net_profit) == (Decimal("1371.20"), Decimal("1428.80"))
    assert (fan.total_cost, fan.net_profit) == (Decimal("3606.40"), Decimal("-806.40"))
    assert fan.miles_per_gallon == pytest.approx(1180 / 675)


def test_suggested_loads_for_skipped_rows(spark):
    """The nearest day wins, then the largest load id; unreadable texts get no load."""
    loads = spark.createDataFrame(
        [(1, dt.date(2024, 5, 5), "Gary, IN"), (2, dt.date(2024, 5, 7), "gary, in "), (3, dt.date(2024, 6, 1), "Gary, IN"), (4, dt.date(2024, 6, 2), None)],
        "load_id bigint, load_date date, dropoff_location string",
    )
    texts = ["2024-05-06 to GARY, IN", " 5/5/2024 to Gary, IN ", "2024-06-03 to Gary, IN", "2024-02-30 to Gary, IN", "2024-06-02 to ", "shop", None]
    columns = "src_row bigint, trip string, {} decimal(10,2), parse_ok boolean, load_id bigint"
    fuel = spark.createDataFrame([(i, t, Decimal(i), True, None) for i, t in enumerate(texts)], columns.format("total_cost"))
    receipts = spark.createDataFrame([(0, texts[0], None, True, None), (1, texts[0], None, True, 9), (2, texts[0], None, False, None)], columns.format("amount"))
    found = {(r.table_name, r.src_row): (r.load_id, r.days_off, r.cost) for r in suggest_trip_links(fuel, receipts, loads).collect()}
    assert found.pop(("expenses", 0)) == (2, 1, None)
    assert [found["fuel_stops", i] for i in range(2)] == [(2, 1, 0), (1, 0, 1)]
    assert [found["fuel_stops", i] for i in range(2, 7)] == [(None, None, i) for i in range(2, 7)] and len(found) == 7
