"""Costs of no trip are shared to the cent; restated figures add up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from haulbook.operators import shared_costs
from haulbook.operators.restatement import profit_restatements

PROFIT = "load_id bigint, load_date date, total_miles int, net_profit decimal(38,2)"
COSTS = "month date, cents decimal(22,0)"


def _plain(loads, costs):
    """Shares in cents by load id, one load at a time."""
    months = sorted({d.replace(day=1) for _, d, _, _ in loads})
    pools = defaultdict(int)
    for month, cents in costs:
        pools[max((m for m in months if m <= month), default=months[0])] += int(cents)
    shares = {}
    for month in months:
        rows = [(i, miles) for i, d, miles, _ in loads if d.replace(day=1) == month]
        total = sum(miles for _, miles in rows)
        exact = {i: divmod(pools[month] * miles, total) for i, miles in rows}
        left = pools[month] - sum(share for share, _ in exact.values())
        lucky = sorted(exact, key=lambda i: (-exact[i][1], i))[:left]
        shares |= {i: share + (i in lucky) for i, (share, _) in exact.items()}
    return shares


def test_shares_equal_a_plain_version(spark, monkeypatch):
    """Few mileages, so that many loads tie for the last cents; months without loads before, between and after."""
    monkeypatch.setattr(shared_costs, "ID_BUCKET_BITS", 3)
    rng = random.Random(5)
    days = [dt.date(2021, m, d) for m in (2, 3, 6) for d in (1, 15, 28)]
    loads = [(i, rng.choice(days), rng.choice([100, 100, 100, 250, 300]), Decimal("10.00")) for i in range(1, 200)]
    costs = [(dt.date(2021, m, 1), Decimal(rng.randrange(1, 99_999))) for m in (1, 2, 4, 6, 9)]
    out = shared_costs.profit_after_shared_costs(spark.createDataFrame(loads, PROFIT), spark.createDataFrame(costs, COSTS)).collect()
    assert {r.load_id: int(r.shared_cost * 100) for r in out} == _plain(loads, costs)
    assert len(out) == len(loads) and all(r.full_profit == r.net_profit - r.shared_cost for r in out)
    assert sum(r.shared_cost for r in out) * 100 == sum(c for _, c in costs)


def test_nothing_to_share(spark):
    loads = spark.createDataFrame([(1, dt.date(2021, 2, 1), 10, Decimal("5.00"))], PROFIT)
    none = spark.createDataFrame([], COSTS)
    assert [r.shared_cost for r in shared_costs.profit_after_shared_costs(loads, none).collect()] == [0]
    assert shared_costs.profit_after_shared_costs(loads.limit(0), none).collect() == []


def test_restatements(spark):
    columns = "src_row bigint, net_profit decimal(38,2), revenue decimal(10,2), total_fuel_cost decimal(38,2), total_other_expenses decimal(38,2)"

    def rows(*values):
        return spark.createDataFrame([(i, *map(Decimal, v)) for i, *v in values], columns)

    old = rows((1, 70, 100, 20, 10), (2, 70, 100, 20, 10), (3, 70, 100, 20, 10), (5, 70, 100, 20, 10))
    # Row 3 keeps its profit although two figures changed.
    new = rows((1, 70, 100, 20, 10), (2, 60, 90, 20, 10), (3, 70, 100, 10, 20), (4, -5, 0, 5, 0))
    out = {r[0]: tuple(r)[1:] for r in profit_restatements(old, new).collect()}
    assert out == {
        2: ("changed", 70, 60, -10, 0, 0),
        3: ("changed", 70, 70, 0, -10, 10),
        4: ("added", None, -5, 0, 5, 0),
        5: ("removed", 70, None, -100, -20, -10),
    }
