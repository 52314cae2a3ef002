"""Plan shape: the work stays in the JVM, with no Python operators."""

from __future__ import annotations

import pytest

from haulbook.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name", ["load_profitability", "expense_details", "constraint_violations", "representative_trips", "route_expense_mix"]
)
def test_no_python_in_plan(spark, small_dir, name):
    plan = getattr(q, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)

