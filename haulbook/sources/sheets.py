"""Reading the three logbook tabs.

A tab arrives as a table of text cells plus ``src_row``, the sheet row number.
Columns are bound by name, never by position, so an export with extra or
reordered columns reads the same.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.schema import EXPENSE_SHEET, FUEL_SHEET, LOAD_SHEET, SHEET_COLUMNS, SHEETS


@dataclass(frozen=True)
class SheetTabs:
    """The raw loads, fuel and expenses tabs, all cells as text."""

    loads: DataFrame
    fuel: DataFrame
    expenses: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {LOAD_SHEET: self.loads, FUEL_SHEET: self.fuel, EXPENSE_SHEET: self.expenses}


def as_sheet(df: DataFrame, sheet: str) -> DataFrame:
    """Select a tab's columns by name, every data cell as text."""
    cols = SHEET_COLUMNS[sheet]
    missing = [c for c in ["src_row", *cols] if c not in df.columns]
    if missing:
        raise ValueError(f"{sheet} lacks columns {missing}")
    return df.select(F.col("src_row").cast("bigint").alias("src_row"), *[F.col(c).cast("string").alias(c) for c in cols])


def sheet_path(directory: str, sheet: str) -> str:
    return os.path.join(directory, f"{sheet}.parquet")


def read_sheet(spark: SparkSession, directory: str, sheet: str) -> DataFrame:
    """One tab stored as Parquet at ``<directory>/<sheet>.parquet``."""
    return as_sheet(spark.read.parquet(sheet_path(directory, sheet)), sheet)


def read_sheets(spark: SparkSession, directory: str) -> SheetTabs:
    """All three tabs from a directory of Parquet tables."""
    tabs = {s: read_sheet(spark, directory, s) for s in SHEETS}
    return SheetTabs(tabs[LOAD_SHEET], tabs[FUEL_SHEET], tabs[EXPENSE_SHEET])
