"""Jobs with outputs: publishing, full refresh, report runs and CSV exports.

Each job takes the session, the folder of sheet tables and an optional target
folder. Without a target, a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) is used, so nothing lands on a machine-local disk.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from haulbook.operators import comparison, expenses, profitability, quality
from haulbook.plans import publishing
from haulbook.plans.ingest import TABLE_ORDER, stager
from haulbook.plans.queries import ingest_of, written_profit
from haulbook.schema import EXPENSE_SHEET, FUEL_SHEET, LOAD_SHEET, SHEET_COLUMNS, SHEETS
from haulbook.session import new_run_dir
from haulbook.sources import published as pub
from haulbook.sources.csv_export import read_csv_text, read_sheet_export, write_csv
from haulbook.sources.database_dump import read_dump, write_dump
from haulbook.sources.sheets import SheetTabs, read_sheet, read_sheets


# Reports of a run that are computed at the same time.
REPORTS_AT_ONCE = 6


class RefreshRejected(RuntimeError):
    """Raised by ``full_refresh`` when a rule is broken; nothing was published."""

    def __init__(self, summary: dict):
        super().__init__(
            f"refresh rejected: {summary['violating_rows']} sheet rows break rules; the last snapshot stays published"
        )
        self.summary = summary


def publish_clean_tables(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """Publish the valid, linked rows; set bad rows and orphans aside instead of failing.

    Writes one snapshot under ``target`` with the tables ``loads``,
    ``fuel_stops`` and ``expenses``, the violating rows with their raw cells and
    broken rules, and the orphans, committed together. Returns per table
    ``rows_read``, ``published``, ``orphaned`` and ``quarantined``.
    """
    return _publish_tabs(spark, read_sheets(spark, sheets_dir), target or new_run_dir(spark, "publish"))


def publish_csv_export(spark: SparkSession, exports_dir: str, target: str | None = None) -> DataFrame:
    """``publish_clean_tables`` from the sheet's own CSV exports.

    ``exports_dir`` holds ``load_sheet.csv``, ``fuel_sheet.csv`` and
    ``expense_sheet.csv``, each a file or a folder of files. A missing export or
    heading raises an error before anything is published.
    """
    work_dir = new_run_dir(spark, "csv-cells")
    tabs = {s: read_sheet_export(spark, f"{exports_dir.rstrip('/')}/{s}.csv", s, work_dir) for s in SHEETS}
    sheets = SheetTabs(tabs[LOAD_SHEET], tabs[FUEL_SHEET], tabs[EXPENSE_SHEET])
    return _publish_tabs(spark, sheets, target or new_run_dir(spark, "publish"))


def _publish_tabs(spark: SparkSession, tabs: SheetTabs, target: str) -> DataFrame:
    return publish_counts(spark, target, publishing.publish_tabs(spark, target, tabs).run_id)


def publish_counts(spark: SparkSession, target: str, run_id: str | None = None) -> DataFrame:
    """Per-table account of a snapshot, from the rows it stores."""
    counts = publishing.status_counts(pub.snapshot_of(spark, target, run_id))
    tables = spark.createDataFrame([(t, i) for i, t in enumerate(TABLE_ORDER)], "table_name string, ord int")
    known = tables.join(counts, "table_name", "left").na.fill(0)
    return known.orderBy("ord").select(
        "table_name", (F.col("published") + F.col("orphaned") + F.col("quarantined")).alias("rows_read"), "published", "orphaned", "quarantined"
    )


def database_dump(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """Publish, then write the tables as a script that rebuilds them in a PostgreSQL database.

    The script lies under ``<target>/dump``. Returns its data lines with
    ``table_name`` and ``row_id``, as read back from the files.
    """
    target = target or new_run_dir(spark, "database")
    publish_clean_tables(spark, sheets_dir, f"{target}/published")
    snapshot = pub.snapshot_of(spark, f"{target}/published")
    write_dump({t: snapshot.table(t) for t in TABLE_ORDER}, f"{target}/dump")
    return read_dump(spark, f"{target}/dump")


def full_refresh(
    spark: SparkSession, sheets_dir: str, target: str | None = None, raise_on_reject: bool = False
) -> DataFrame:
    """Publish all three tables together, or nothing when any rule is broken.

    Orphans are skipped and never block. On rejection the last snapshot stays
    the published one; with ``raise_on_reject`` the job then raises
    ``RefreshRejected`` so a scheduler marks the run failed. Returns one row:
    ``status``, rows written per table, ``orphans`` and ``violating_rows``.
    """
    target = target or new_run_dir(spark, "refresh")
    counts: dict[str, Row] = {}

    def sound(snapshot: pub.Snapshot) -> bool:
        counts.update({r["table_name"]: r for r in publishing.status_counts(snapshot).collect()})
        return not any(r["quarantined"] for r in counts.values())

    published = publishing.publish_tabs(spark, target, read_sheets(spark, sheets_dir), accept=sound)
    rows = {t: counts[t]["published"] if published and t in counts else 0 for t in TABLE_ORDER}
    summary = {
        "status": "published" if published else "rejected",
        **rows,
        "orphans": sum(r["orphaned"] for r in counts.values()),
        "violating_rows": sum(r["quarantined"] for r in counts.values()),
    }
    if raise_on_reject and not published:
        raise RefreshRejected(summary)
    return spark.createDataFrame(
        [tuple(summary[k] for k in ("status", "loads", "fuel_stops", "expenses", "orphans", "violating_rows"))],
        "status string, loads bigint, fuel_stops bigint, expenses bigint, orphans bigint, violating_rows bigint",
    )


def _comparison_csv(spark: SparkSession, sheets_dir: str, mode: str, target: str | None) -> DataFrame:
    profit = written_profit(ingest_of(spark, sheets_dir), mode)
    # At most three rows: cut the lineage once, then export and return the same rows.
    summary = comparison.trip_comparison_summary(profit).checkpoint()
    target = target or new_run_dir(spark, "comparison")
    write_csv(summary, f"{target}/trip_comparison_summary", single_file=True)
    return summary


def trip_comparison_summary(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """LOW, AVG and HIGH trips side by side, also written as one headered CSV file."""
    return _comparison_csv(spark, sheets_dir, profitability.EXACT, target)


def trip_comparison_summary_fanout(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """The comparison summary on the multiplied per-load sums, also written as CSV."""
    return _comparison_csv(spark, sheets_dir, profitability.FANOUT, target)


def sheet_csv_roundtrip(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """Export the tabs as headered CSV and read them back by header name.

    Columns are written in reverse order to show that binding is by name.
    Returns ``sheet``, ``src_row`` and ``cells`` (data cells in table order).
    """
    target = target or new_run_dir(spark, "csv")
    out = None
    for sheet in SHEETS:
        cols = SHEET_COLUMNS[sheet]
        raw = read_sheet(spark, sheets_dir, sheet)
        path = f"{target}/{sheet}"
        write_csv(raw.select(*reversed(cols), F.col("src_row").cast("string").alias("src_row")), path)
        back = read_csv_text(spark, path, ["src_row", *cols])
        part = back.select(
            F.lit(sheet).alias("sheet"), F.col("src_row").cast("bigint").alias("src_row"), F.array(*cols).alias("cells")
        )
        out = part if out is None else out.unionByName(part)
    return out


def register_published_views(spark: SparkSession, root: str, run_id: str | None = None) -> list[str]:
    """Register the newest snapshot's tables as temp views named loads, fuel_stops, expenses."""
    snapshot = pub.snapshot_of(spark, root, run_id)
    for t in TABLE_ORDER:
        snapshot.table(t).createOrReplaceTempView(t)
    return list(TABLE_ORDER)


# Monthly spending, written against the published table names.
MONTHLY_EXPENSES_SQL = """
SELECT date_format(expense_date, 'yyyy-MM') AS month, category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_spent
FROM expenses
GROUP BY date_format(expense_date, 'yyyy-MM'), category
ORDER BY month, total_spent DESC, category
"""


def sql_over_published(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """Publish, register the tables under their names and run report SQL on them."""
    target = target or new_run_dir(spark, "sql")
    publish_clean_tables(spark, sheets_dir, target)
    register_published_views(spark, target)
    return spark.sql(MONTHLY_EXPENSES_SQL)


def report_run(spark: SparkSession, sheets_dir: str, target: str | None = None) -> DataFrame:
    """Publish, then compute every report over the published tables and write them.

    Chart tables and reports go to ``<target>/reports/<name>`` as Parquet, the
    comparison summary also as one CSV file, and the findings as Parquet.
    Returns one row per written output: ``report``, ``rows`` and ``path``.
    """
    target = target or new_run_dir(spark, "reports")
    publish_clean_tables(spark, sheets_dir, f"{target}/published")

    snapshot = pub.snapshot_of(spark, f"{target}/published")
    loads, fuel, exp = (snapshot.table(t) for t in TABLE_ORDER)
    # Several reports rest on these three, so each is computed once.
    totals = stager(spark, new_run_dir(spark, "report-totals"))("load_totals", profitability.per_load_child_totals(loads, fuel, exp))
    stage = stager(spark, f"{target}/reports")
    profit, multiplied = (
        stage(name, profitability.profit_after_costs(loads, totals, mode, newest_first=True))
        for name, mode in (("load_profitability", profitability.EXACT), ("load_profitability_fanout", profitability.FANOUT))
    )
    monthly = expenses.monthly_expenses(exp)
    routes = profitability.route_performance(profit)
    spend = expenses.category_spend(monthly)
    picks = comparison.representative_trips(profit)
    reports = {
        "monthly_expenses": monthly,
        "route_performance": routes,
        "expense_details": expenses.expense_details(exp, loads),
        "trip_profit_series": profitability.trip_profit_series(profit),
        "category_share": expenses.category_share(monthly),
        "destination_ranking": profitability.destination_ranking(routes),
        "trip_expense_breakdown": expenses.trip_expense_breakdown(exp, loads),
        "route_performance_fanout": profitability.route_performance(multiplied),
        "route_monthly_profit": profitability.route_monthly_profit(profit),
        "route_profit_trend": profitability.route_profit_trend(profit),
        "route_expense_mix": expenses.route_expense_mix(exp, loads),
        "driver_wait_cost": profitability.driver_wait_cost(loads),
        "fuel_price_by_month": expenses.fuel_price_by_month(fuel),
        "fuel_price_by_location": expenses.fuel_price_by_location(fuel),
        "representative_trips": picks,
        "trip_expense_coverage": comparison.trip_expense_coverage(picks, exp),
        "trip_expense_comparison": comparison.trip_expense_comparison(picks, exp),
        "loss_causes": profitability.loss_causes(profit, exp),
        "trip_comparison_summary": comparison.trip_comparison_summary(profit),
        "profit_extremes": comparison.profit_extremes(profit),
        "loss_diagnosis": comparison.loss_diagnosis(profit),
        "category_spend": spend,
        "insights": comparison.insights(profit, spend),
        "lowest_profit_trips": profitability.lowest_profit_trips(profit),
        "monthly_profit": profitability.monthly_profit(profit),
        "childless_loads": profitability.childless_by_totals(loads, totals),
        "child_date_anomalies": quality.child_date_anomalies(loads, fuel, exp),
    }
    # Most reports keep only some of the cores busy, so several are computed at a time.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        list(pool.map(stage, reports, reports.values()))
    written = [(name, f"{target}/reports/{name}") for name in ("load_profitability", "load_profitability_fanout", *reports)]
    write_csv(spark.read.parquet(f"{target}/reports/trip_comparison_summary"), f"{target}/reports/trip_comparison_summary_csv", single_file=True)
    written.append(("trip_comparison_summary_csv", f"{target}/reports/trip_comparison_summary_csv"))
    out = None
    for name, path in written:
        fmt = "csv" if name.endswith("_csv") else "parquet"
        df = spark.read.options(header="true", multiLine="true").csv(path) if fmt == "csv" else spark.read.parquet(path)
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        out = part if out is None else out.unionByName(part)
    return out
