"""Named queries over a folder of sheet tables.

Each function takes a session and ``sheets_dir``, a folder holding
``load_sheet``, ``fuel_sheet`` and ``expense_sheet`` as Parquet, and returns
a DataFrame. The reports read the three published tables as the ingest job
would publish them from those tabs (built in the same plan); to report on
tables already published, call the operators in ``haulbook.operators`` on
``haulbook.sources.published.read_published``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators import approx, comparison, expenses, linking, profitability, quality, restatement, shared_costs
from haulbook.operators.cleaning import clean_expenses as _clean_expenses
from haulbook.operators.cleaning import clean_fuel_stops as _clean_fuel_stops
from haulbook.operators.cleaning import clean_loads as _clean_loads
from haulbook.plans.ingest import Ingest, stager
from haulbook.schema import LOAD_SHEET
from haulbook.session import new_run_dir
from haulbook.sources.sheets import SheetTabs, read_sheet, read_sheets


def ingest_of(spark: SparkSession, sheets_dir: str) -> Ingest:
    """The ingest of a query that returns ids. Only the loads are written, into a fresh shared folder."""
    return Ingest(read_sheets(spark, sheets_dir), stage=stager(spark, new_run_dir(spark, "query")))


def rows_of(spark: SparkSession, sheets_dir: str) -> Ingest:
    """The ingest of a query that returns no ids: nothing is numbered or written."""
    return Ingest(read_sheets(spark, sheets_dir), numbered=False)


def loads_of(spark: SparkSession, sheets_dir: str, numbered: bool = False) -> Ingest:
    """The ingest of a query that reads the loads tab alone."""
    tabs = SheetTabs(read_sheet(spark, sheets_dir, LOAD_SHEET), None, None)
    return Ingest(tabs, stager(spark, new_run_dir(spark, "query")) if numbered else None, numbered)


def _profit(ing: Ingest, mode: str = profitability.EXACT) -> DataFrame:
    return profitability.load_profitability(ing.loads, ing.fuel_rows, ing.expense_rows, cost_mode=mode)


def written_profit(ing: Ingest, mode: str = profitability.EXACT) -> DataFrame:
    """Per-load profit, written once for reports that read it several times."""
    return ing.stage("load_profitability", _profit(ing, mode))


# Ingest ---------------------------------------------------------------------


def clean_loads(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Every non-blank loads row typed and checked, with ``parse_ok`` and ``valid``."""
    return _clean_loads(read_sheet(spark, sheets_dir, "load_sheet"))


def clean_fuel_stops(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Every non-blank fuel row typed and checked, keeping its trip text."""
    return _clean_fuel_stops(read_sheet(spark, sheets_dir, "fuel_sheet"))


def clean_expenses(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Every non-blank receipt row typed and checked, keeping its trip text."""
    return _clean_expenses(read_sheet(spark, sheets_dir, "expense_sheet"))


def assign_load_ids(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Dense load ids of the valid loads, in sheet order."""
    return loads_of(spark, sheets_dir, numbered=True).numbered_loads.select("src_row", "load_id")


def trip_key_map(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Trip key -> receiving load, with the number of loads holding the key."""
    return loads_of(spark, sheets_dir, numbered=True).key_map


def resolve_fuel_stops(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """The published fuel_stops table."""
    return ingest_of(spark, sheets_dir).fuel_stops


def resolve_expenses(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """The published expenses table."""
    return ingest_of(spark, sheets_dir).expenses


def orphan_rows(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Readable fuel and expense rows whose trip text matches no load."""
    return rows_of(spark, sheets_dir).orphans


def suggest_trip_links(spark: SparkSession, sheets_dir: str, max_days: int = 1) -> DataFrame:
    """For every skipped fuel or expense row, the load it most likely belongs to."""
    ing = ingest_of(spark, sheets_dir)
    return linking.suggest_trip_links(ing.linked_fuel, ing.linked_expenses, ing.loads, max_days)


def constraint_violations(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Every broken parsing or table rule that blocks publishing."""
    return rows_of(spark, sheets_dir).violations


def ingest_summary(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """One-row account of an ingest run."""
    return rows_of(spark, sheets_dir).summary()


# Profitability ----------------------------------------------------------------


def per_load_child_totals(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Per-load counts and sums of fuel purchases and receipts."""
    ing = ingest_of(spark, sheets_dir)
    return profitability.per_load_child_totals(ing.loads, ing.fuel_rows, ing.expense_rows)


def load_profitability(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Profit of every load, each child row counted once; newest first."""
    return profitability.order_newest_first(_profit(ingest_of(spark, sheets_dir)))


def load_profitability_fanout(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Profit of every load with fuel and receipt sums multiplied as a double join does."""
    return profitability.order_newest_first(_profit(ingest_of(spark, sheets_dir), profitability.FANOUT))


def route_performance(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Lane averages of per-trip ratios; best lane first."""
    return profitability.route_performance(_profit(rows_of(spark, sheets_dir)))


def route_performance_fanout(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Lane averages on the multiplied per-load sums."""
    return profitability.route_performance(_profit(rows_of(spark, sheets_dir), profitability.FANOUT))


def trip_profit_series(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Mean net profit per chart label (destination and month-day)."""
    return profitability.trip_profit_series(_profit(rows_of(spark, sheets_dir)))


def destination_ranking(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Destinations by the mean of their lanes' average profit per mile."""
    routes = profitability.route_performance(_profit(rows_of(spark, sheets_dir)))
    return profitability.destination_ranking(routes)


def lowest_profit_trips(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """The five least profitable loads."""
    return profitability.lowest_profit_trips(_profit(ingest_of(spark, sheets_dir)), k=5)


def monthly_profit(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Revenue, costs and profit per month of the load date."""
    return profitability.monthly_profit(_profit(rows_of(spark, sheets_dir)))


def route_monthly_profit(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Per lane and month: trips, miles, money and profit per mile."""
    return profitability.route_monthly_profit(_profit(rows_of(spark, sheets_dir)))


def route_profit_trend(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Change of each lane's average profit per mile from one month to the next."""
    return profitability.route_profit_trend(_profit(rows_of(spark, sheets_dir)))


def driver_wait_cost(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Revenue per driver hour of each lane, with and without unpaid waiting."""
    return profitability.driver_wait_cost(loads_of(spark, sheets_dir).loads)


def fanout_inflation(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Loads whose cost the multiplied report overstates."""
    ing = ingest_of(spark, sheets_dir)
    return profitability.fanout_inflation(ing.loads, ing.fuel_rows, ing.expense_rows)


def childless_loads(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Loads without fuel purchases, receipts or both."""
    ing = ingest_of(spark, sheets_dir)
    return profitability.childless_loads(ing.loads, ing.fuel_rows, ing.expense_rows)


def profit_after_shared_costs(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """What each load earns once costs linked to no trip are shared among the month's loads."""
    ing = ingest_of(spark, sheets_dir)
    costs = shared_costs.skipped_costs(ing.linked_fuel, ing.linked_expenses)
    return shared_costs.profit_after_shared_costs(written_profit(ing), costs)


def restated_profit(old: SheetTabs, new: SheetTabs) -> DataFrame:
    """Loads whose figures differ between two exports of the tabs, and by how much."""
    reports = [_profit(Ingest(tabs, numbered=False)).withColumnRenamed("load_id", "src_row") for tabs in (old, new)]
    return restatement.profit_restatements(*reports)


# Expenses and fuel --------------------------------------------------------------


def monthly_expenses(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Spending per receipt month and category."""
    return expenses.monthly_expenses(rows_of(spark, sheets_dir).expense_rows)


def category_share(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """All-time spending per category and its share of the total."""
    return expenses.category_share(expenses.monthly_expenses(rows_of(spark, sheets_dir).expense_rows))


def category_spend(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """All-time Food and Maintenance totals."""
    return expenses.category_spend(expenses.monthly_expenses(rows_of(spark, sheets_dir).expense_rows))


def expense_details(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Every receipt with its load's date and destination, in chronological order."""
    ing = ingest_of(spark, sheets_dir)
    return expenses.expense_details(ing.expense_rows, ing.loads)


def trip_expense_breakdown(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Category totals of the trips to the default destination on the default date."""
    ing = rows_of(spark, sheets_dir)
    return expenses.trip_expense_breakdown(ing.expense_rows, ing.loads)


# The trip whose receipts the drill-down shows unless told otherwise.
DRILLDOWN_TRIP = "2023-01-09 to Carden Crossing DC, IN"


def load_expense_drilldown(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """All receipts of the load that receives the default trip's children."""
    ing = ingest_of(spark, sheets_dir)
    chosen = ing.key_map.where(F.col("trip") == F.lit(DRILLDOWN_TRIP)).select("load_id")
    return expenses.load_expense_drilldown(ing.expense_rows, ing.loads, chosen)


def route_expense_mix(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Non-fuel spending per lane and category."""
    ing = rows_of(spark, sheets_dir)
    return expenses.route_expense_mix(ing.expense_rows, ing.loads)


def fuel_price_by_month(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Gallons, spend and price per gallon per purchase month."""
    return expenses.fuel_price_by_month(rows_of(spark, sheets_dir).fuel_rows)


def fuel_price_by_location(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Price per gallon at each purchase location; dearest first."""
    return expenses.fuel_price_by_location(rows_of(spark, sheets_dir).fuel_rows)


# Comparison and findings ---------------------------------------------------------


def representative_trips(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """The LOW, AVG and HIGH trips."""
    return comparison.representative_trips(written_profit(ingest_of(spark, sheets_dir)))


def trip_expense_coverage(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Expense rows of each representative trip."""
    ing = ingest_of(spark, sheets_dir)
    picks = comparison.representative_trips(written_profit(ing))
    return comparison.trip_expense_coverage(picks, ing.expense_rows)


def trip_expense_comparison(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """What the representative trips spent per expense category."""
    ing = ingest_of(spark, sheets_dir)
    return comparison.trip_expense_comparison(comparison.representative_trips(written_profit(ing)), ing.expense_rows)


def profit_extremes(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """The most and least profitable loads."""
    return comparison.profit_extremes(_profit(ingest_of(spark, sheets_dir)))


def loss_diagnosis(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Costs of the least profitable load when it lost money."""
    return comparison.loss_diagnosis(written_profit(ingest_of(spark, sheets_dir)))


def loss_causes(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """The largest cost of every trip that lost money."""
    ing = ingest_of(spark, sheets_dir)
    return profitability.loss_causes(written_profit(ing), ing.expense_rows)


def insights(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Findings as sentences with their figures."""
    ing = ingest_of(spark, sheets_dir)
    spend = expenses.category_spend(expenses.monthly_expenses(ing.expense_rows))
    return comparison.insights(written_profit(ing), spend)


# Data quality -------------------------------------------------------------------


def duplicate_child_entries(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Fuel and expense rows entered more than once."""
    tabs = read_sheets(spark, sheets_dir)
    return quality.duplicate_child_entries(tabs.fuel, tabs.expenses)


def trip_key_collisions(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Loads sharing a trip key, the winner and its linked children."""
    ing = ingest_of(spark, sheets_dir)
    return quality.trip_key_collisions(ing.numbered_loads, ing.key_map, ing.fuel_rows, ing.expense_rows)


def unmatched_trip_texts(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Orphan trip texts by frequency, with a likely intended key."""
    ing = rows_of(spark, sheets_dir)
    return quality.unmatched_trip_texts(ing.orphans, ing.key_map)


def violation_counts(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Violations per table, column and rule."""
    return quality.violation_counts(rows_of(spark, sheets_dir).violations)


def child_date_anomalies(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Children dated before their load or over 30 days after it."""
    ing = ingest_of(spark, sheets_dir)
    return quality.child_date_anomalies(ing.loads, ing.fuel_stops, ing.expenses, max_days=30)


def category_spellings(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Categories typed in several ways."""
    return quality.category_spellings(rows_of(spark, sheets_dir).expense_rows)


# Approximate -------------------------------------------------------------------


def approx_route_profit_quantiles(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Approximate quartiles of profit per mile per lane."""
    return approx.approx_route_profit_quantiles(_profit(rows_of(spark, sheets_dir)))


def lane_spread_by_period(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """Save one summary of profit per mile per lane and month; answer months, quarters and years from these."""
    path = f"{target or new_run_dir(spark, 'lane_spread')}/lane_months"
    approx.save_lane_months(_profit(rows_of(spark, sheets_dir)), path)
    # The month is text, not the date that Spark would read from the folder's name.
    summaries = spark.read.schema("pickup_location string, dropoff_location string, trips bigint, sketch binary, month string")
    return approx.lane_spread_by_period(summaries.parquet(path))


def approx_category_amount_quantiles(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Approximate median and 90th percentile receipt per category."""
    return approx.approx_category_amount_quantiles(rows_of(spark, sheets_dir).expense_rows)


def approx_active_lanes_by_month(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Approximate distinct lanes and destinations per month."""
    return approx.approx_active_lanes_by_month(loads_of(spark, sheets_dir).loads)


# Models -------------------------------------------------------------------------


def trip_loss_model(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Held-out predictions of which loads lose money, from lane, date, miles and revenue.

    Trains on the earlier 80% of load dates and scores the later loads.
    """
    from haulbook.models.trip_loss import held_out_predictions

    predictions, _ = held_out_predictions(written_profit(ingest_of(spark, sheets_dir)))
    return predictions
