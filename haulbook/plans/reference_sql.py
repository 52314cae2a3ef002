"""DuckDB reference SQL for the named queries, used to test the Spark plans.

The SQL files beside this module state each query's result in plain SQL over
views named ``load_sheet``, ``fuel_sheet`` and ``expense_sheet``. The shared
ingest steps are one list of common table expressions
(``published_tables.sql``); each query file continues that list, and the
representative-trip queries also use ``representative_picks.sql`` over the
per-load rows of the chosen cost mode.
"""

from __future__ import annotations

from importlib import resources

# Queries built on the LOW/AVG/HIGH picks, and the per-load rows they pick from.
PICKS_OVER = {
    "representative_trips": "profit",
    "trip_expense_comparison": "profit",
    "trip_comparison_summary": "profit",
    "trip_comparison_summary_fanout": "profit_fanout",
}


def _text(name: str) -> str:
    return resources.files("haulbook.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("haulbook.plans").joinpath("sql")
    skip = {"published_tables", "representative_picks"}
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in skip)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _text(name).strip()
    parts = ["WITH", _text("published_tables").strip()]
    if name in PICKS_OVER:
        parts.append(f", prof AS (SELECT * FROM {PICKS_OVER[name]}),")
        parts.append(_text("representative_picks").strip())
    if not body.startswith(","):
        body = "\n" + body
    parts.append(body)
    return "\n".join(parts)
