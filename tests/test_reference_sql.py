"""Every query with reference SQL returns exactly what the SQL states.

Runs on the small sample and on the odd sample (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from haulbook.plans import jobs
from haulbook.plans import queries as q
from haulbook.plans.reference_sql import available, reference_sql
from tests.compare import SPLIT_EARLY, assert_same

JOBS = {
    "publish_clean_tables": jobs.publish_clean_tables,
    "full_refresh": jobs.full_refresh,
    "trip_comparison_summary": jobs.trip_comparison_summary,
    "trip_comparison_summary_fanout": jobs.trip_comparison_summary_fanout,
}
# Queries whose row order is part of the result.
ORDERED = {
    "load_profitability",
    "load_profitability_fanout",
    "monthly_expenses",
    "expense_details",
    "trip_expense_breakdown",
    "lowest_profit_trips",
    "trip_comparison_summary",
    "trip_comparison_summary_fanout",
    "load_expense_drilldown",
    "category_spend",
    "trip_expense_comparison",
    "publish_clean_tables",
}


def _query(name):
    return JOBS.get(name) or getattr(q, name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, sample):
    sheets_dir = request.getfixturevalue(sample)
    result = _query(name)(spark, sheets_dir)
    assert_same(result, sheets_dir, reference_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize(
    "name", ["resolve_expenses", "orphan_rows", "expense_details", "constraint_violations", "child_date_anomalies"]
)
def test_splitting_hot_partitions_keeps_results(spark, odd_dir, name):
    """With tiny limits, the partitions of frequent trip texts and loads are split; results stay exact."""
    for key, value in SPLIT_EARLY.items():
        spark.conf.set(key, value)
    try:
        result = _query(name)(spark, odd_dir)
        assert_same(result, odd_dir, reference_sql(name), ordered=name in ORDERED)
    finally:
        for key in SPLIT_EARLY:
            spark.conf.unset(key)
