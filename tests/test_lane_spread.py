"""Quartiles from merged monthly summaries against sorted profits per mile. Made-up loads."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from haulbook.operators import approx

SCHEMA = "pickup_location string, dropoff_location string, load_date date, net_profit decimal(38,2), total_miles int"


def _loads():
    draw = random.Random(5)
    day = dt.date(2024, 1, 1)
    busy = [("A", "B", day + dt.timedelta(draw.randrange(500)), draw.randrange(-900, 3000), 100) for _ in range(30_000)]
    few = [(None, "B", day + dt.timedelta(draw.randrange(500)), draw.randrange(9), 10) for _ in range(40)]
    return busy + few


def test_every_period_is_within_the_stated_error(spark, tmp_path):
    loads = _loads()
    for part in (loads[:20_000], loads[20_000:]):  # the second part arrives later
        rows = spark.createDataFrame([(*r[:3], Decimal(r[3]), r[4]) for r in part], SCHEMA)
        approx.save_lane_months(rows, str(tmp_path / "s"))
    saved = spark.read.schema("pickup_location string, dropoff_location string, trips bigint, sketch binary, month string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in approx.lane_spread_by_period(saved.parquet(str(tmp_path / "s"))).collect()}
    want = defaultdict(list)
    for a, b, day, profit, miles in loads:
        for period in (f"{day:%Y-%m}", f"{day.year}-Q{(day.month + 2) // 3}", f"{day.year}"):
            want[a, b, period].append(profit / miles)
    assert found.keys() == want.keys()
    for key, values in want.items():
        values.sort()
        assert found[key][0] == len(values)
        slack = 0 if len(values) < 100 else math.ceil(0.01 * len(values))
        for q, x in zip((0.25, 0.5, 0.75), found[key][1:]):
            rank = math.ceil(q * len(values))
            assert x in values
            assert bisect_left(values, x) + 1 - slack <= rank <= bisect_right(values, x) + slack


def test_no_loads(spark, tmp_path):
    assert approx.lane_spread_by_period(approx.lane_month_summaries(spark.createDataFrame([], SCHEMA))).count() == 0
