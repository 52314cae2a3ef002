"""The ingest plan: raw tabs to the three published tables, orphans and violations.

``Ingest`` wires the operators together once, lazily: every attribute is a
DataFrame plan, and nothing runs until a caller acts on one. The same
instance feeds the published tables, the quality reports and the run
summaries, so one job that needs several of them shares the scans and
shuffles Spark can reuse.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.parse import all_blank
from haulbook.operators import cleaning, linking
from haulbook.schema import EXPENSE_SHEET, FUEL_SHEET, LOAD_SHEET, SHEET_COLUMNS
from haulbook.sources.sheets import SheetTabs

TABLE_ORDER = ["loads", "fuel_stops", "expenses"]


Stage = Callable[[str, DataFrame], DataFrame]


def stager(spark: SparkSession, folder: str) -> Stage:
    """Write a shared intermediate frame once to ``folder`` and read it back."""

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return stage


def _no_stage(name: str, df: DataFrame) -> DataFrame:
    return df


class Ingest:
    """Lazily built ingest frames for one set of tabs.

    ``stage``, when given, writes a frame that several parts of a plan read and
    returns the written table: the numbered loads, and child rows before they
    are numbered. Everything else is read from the tabs in the same plan, so a
    report types only the columns it needs and writes no copy of a tab.

    Numbering costs a shuffle and a written table. With ``numbered=False`` the
    loads keep their sheet row as ``load_id``: enough for reports that only ask
    which rows belong to a load, or to the same one.
    """

    def __init__(self, tabs: SheetTabs, stage: Stage | None = None, numbered: bool = True):
        self.tabs = tabs
        self.stage = stage or _no_stage
        self._numbered = numbered

    # Typing and validation -------------------------------------------------
    @cached_property
    def checked_loads(self) -> DataFrame:
        return cleaning.check_loads(self.tabs.loads)

    @cached_property
    def checked_fuel(self) -> DataFrame:
        return cleaning.check_fuel_stops(self.tabs.fuel)

    @cached_property
    def checked_expenses(self) -> DataFrame:
        return cleaning.check_expenses(self.tabs.expenses)

    # Numbering and linking -------------------------------------------------
    @cached_property
    def numbered_loads(self) -> DataFrame:
        valid = linking.valid_loads(self.checked_loads)
        if not self._numbered:
            return valid.withColumn("load_id", F.col("src_row"))
        return self.stage("numbered_loads", linking.number_loads(self.stage("valid_loads", valid)))

    @cached_property
    def key_map(self) -> DataFrame:
        return linking.trip_key_map(self.numbered_loads)

    @cached_property
    def linked_fuel(self) -> DataFrame:
        return linking.link_children(self.checked_fuel, self.key_map)

    @cached_property
    def linked_expenses(self) -> DataFrame:
        return linking.link_children(self.checked_expenses, self.key_map)

    # Matched child rows without ids, for reports -------------------------------
    @cached_property
    def fuel_rows(self) -> DataFrame:
        return linking.matched_rows(self.linked_fuel, cleaning.FUEL_COLUMNS)

    @cached_property
    def expense_rows(self) -> DataFrame:
        return linking.matched_rows(self.linked_expenses, cleaning.EXPENSE_COLUMNS)

    # Published tables ------------------------------------------------------
    @cached_property
    def loads(self) -> DataFrame:
        return linking.loads_table(self.numbered_loads)

    @cached_property
    def fuel_stops(self) -> DataFrame:
        return linking.resolve_fuel_stops(self.stage("fuel_rows", self.fuel_rows))

    @cached_property
    def expenses(self) -> DataFrame:
        return linking.resolve_expenses(self.stage("expense_rows", self.expense_rows))

    def published(self) -> dict[str, DataFrame]:
        return {"loads": self.loads, "fuel_stops": self.fuel_stops, "expenses": self.expenses}

    # Rows set aside ----------------------------------------------------------
    @cached_property
    def orphans(self) -> DataFrame:
        return linking.orphan_rows(self.linked_fuel, self.linked_expenses)

    @cached_property
    def violations(self) -> DataFrame:
        return linking.constraint_violations(self.checked_loads, self.linked_fuel, self.linked_expenses)

    @cached_property
    def status(self) -> DataFrame:
        return linking.row_status(self.checked_loads, self.linked_fuel, self.linked_expenses)

    # Run accounts ------------------------------------------------------------
    def blank_rows(self) -> DataFrame:
        """``table_name`` and ``src_row`` of every all-blank sheet row."""
        frames = [
            (self.tabs.loads, "loads", LOAD_SHEET),
            (self.tabs.fuel, "fuel_stops", FUEL_SHEET),
            (self.tabs.expenses, "expenses", EXPENSE_SHEET),
        ]
        out = None
        for df, table, sheet in frames:
            part = df.where(all_blank(SHEET_COLUMNS[sheet])).select(F.lit(table).alias("table_name"), "src_row")
            out = part if out is None else out.unionByName(part)
        return out

    def summary(self) -> DataFrame:
        """One row: trips mapped, rows published, orphans, violating rows and blank rows."""
        tagged = (
            self.status.select("table_name", "status")
            .unionByName(self.blank_rows().select("table_name", F.lit("blank").alias("status")))
            .unionByName(self.key_map.select(F.lit("trips").alias("table_name"), F.lit("mapped").alias("status")))
        )

        def n(cond: F.Column) -> F.Column:
            return F.count(F.when(cond, F.lit(1))).cast("bigint")

        t, s = F.col("table_name"), F.col("status")
        return tagged.agg(
            n(t == "trips").alias("trips_mapped"),
            n((t == "loads") & (s == "published")).alias("loads"),
            n((t == "fuel_stops") & (s == "published")).alias("fuel_stops"),
            n((t == "expenses") & (s == "published")).alias("expenses"),
            n(s == "orphan").alias("orphans"),
            n(s == "violating").alias("violating_rows"),
            n(s == "blank").alias("blank_rows"),
        )
