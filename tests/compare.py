"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

SHEET_TABLES = ("load_sheet", "fuel_sheet", "expense_sheet")
# Settings under which even small tables have skewed partitions that Spark splits.
SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def duckdb_rows(sheets_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SHEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sheets_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v)
    if isinstance(v, dt.date):
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", Decimal(v))
    return ("o", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel=1e-9) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return va == vb


def assert_same(result: DataFrame, sheets_dir: str, sql: str, ordered: bool = False) -> None:
    """Spark ``result`` holds the same columns and rows as the DuckDB ``sql``."""
    cols, expected = duckdb_rows(sheets_dir, sql)
    assert result.columns == cols, (result.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {i}: {g} != {w}"
