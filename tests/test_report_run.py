"""The run that writes every report."""

from __future__ import annotations

from haulbook.operators import profitability
from haulbook.plans.jobs import report_run


def test_costs_per_load_are_added_up_once(spark, small_dir, monkeypatch):
    calls, add_up = [], profitability.per_load_child_totals
    monkeypatch.setattr(profitability, "per_load_child_totals", lambda *tables: calls.append(1) or add_up(*tables))
    rows = {r["report"]: r["rows"] for r in report_run(spark, small_dir).collect()}
    assert len(calls) == 1
    assert len(rows) == 30 and rows["load_profitability"] == rows["load_profitability_fanout"] > 0
