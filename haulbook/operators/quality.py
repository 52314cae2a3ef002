"""Data-quality reports that help the people keying the sheets fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.parse import all_blank
from haulbook.functions.text import fold_case_trim, money
from haulbook.schema import EXPENSE_SHEET, FUEL_SHEET, SHEET_COLUMNS


def duplicate_child_entries(fuel_sheet: DataFrame, expense_sheet: DataFrame) -> DataFrame:
    """Groups of raw fuel or expense rows whose data cells are all equal (double entry).

    NULL equals NULL and differs from ''. Grouping is partial per task, so a
    group of many copies shuffles one row per task.
    """

    def groups(sheet_df: DataFrame, sheet: str, table: str) -> DataFrame:
        cols = SHEET_COLUMNS[sheet]
        return (
            sheet_df.where(~all_blank(cols))
            .groupBy(*cols)
            .agg(F.min("src_row").alias("first_src_row"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(table).alias("table_name"), "first_src_row", "copies", "trip")
        )

    return groups(fuel_sheet, FUEL_SHEET, "fuel_stops").unionByName(groups(expense_sheet, EXPENSE_SHEET, "expenses"))


def trip_key_collisions(
    numbered_loads: DataFrame, key_map: DataFrame, fuel_stops: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Valid loads whose trip key is shared, which of them wins, and its linked children."""
    shared = key_map.where(F.col("n_loads") >= 2).select("trip", F.col("load_id").alias("_winner"))
    children = (
        fuel_stops.select("load_id")
        .unionByName(expenses.select("load_id"))
        .groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("_children"))
    )
    return (
        numbered_loads.select("trip", "load_id", "src_row")
        .join(shared, "trip")
        .join(children, "load_id", "left")
        .select(
            "trip",
            "load_id",
            "src_row",
            (F.col("load_id") == F.col("_winner")).alias("is_winner"),
            F.coalesce(F.col("_children"), F.lit(0).cast("bigint")).alias("children"),
        )
    )


def unmatched_trip_texts(orphans: DataFrame, key_map: DataFrame) -> DataFrame:
    """Orphan trip texts by frequency, with the key they probably meant.

    ``near_key`` is a key equal to the text after trimming spaces at both
    ends and ignoring case; the smallest such key when several qualify.
    """

    def fold(c: str) -> F.Column:
        return F.lower(F.trim(F.col(c)))

    counts = orphans.groupBy("trip").agg(
        F.count(F.when(F.col("table_name") == "fuel_stops", F.lit(1))).alias("fuel_rows"),
        F.count(F.when(F.col("table_name") == "expenses", F.lit(1))).alias("expense_rows"),
    )
    near = key_map.groupBy(fold("trip").alias("_folded")).agg(F.min("trip").alias("near_key"))
    return (
        counts.withColumn("_folded", fold("trip"))
        .join(near, "_folded", "left")
        .select("trip", "fuel_rows", "expense_rows", "near_key")
        .orderBy(F.desc(F.col("fuel_rows") + F.col("expense_rows")), F.asc_nulls_first("trip"))
    )


def violation_counts(violations: DataFrame) -> DataFrame:
    """Violations per table, column and rule, with the first sheet row showing each."""
    return violations.groupBy("table_name", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.min("src_row").alias("first_src_row")
    )


def child_date_anomalies(
    loads: DataFrame, fuel_stops: DataFrame, expenses: DataFrame, max_days: int = 30
) -> DataFrame:
    """Fuel and expense rows dated before their load or more than ``max_days`` after it."""
    children = fuel_stops.select(
        F.lit("fuel_stops").alias("table_name"),
        F.col("fuel_id").alias("row_id"),
        "load_id",
        F.col("stop_date").alias("child_date"),
    ).unionByName(
        expenses.select(
            F.lit("expenses").alias("table_name"),
            F.col("expense_id").alias("row_id"),
            "load_id",
            F.col("expense_date").alias("child_date"),
        )
    )
    dates = loads.select("load_id", "load_date")
    joined = children.join(dates, "load_id")
    days = F.datediff(F.col("child_date"), F.col("load_date"))
    return joined.select(
        "table_name", "row_id", "load_id", "load_date", "child_date", days.cast("int").alias("days_after")
    ).where((F.col("days_after") < 0) | (F.col("days_after") > F.lit(max_days)))


def category_spellings(expenses: DataFrame) -> DataFrame:
    """Category texts that differ only in case or surrounding white space.

    Receipts are summed per exact text first; only those per-text rows are
    grouped by their folded form.
    """
    per_text = expenses.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("expense_rows"), money(F.sum("amount")).alias("total_spent")
    )
    folded = per_text.withColumn("folded", fold_case_trim("category"))
    shared = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") >= 2)
    return folded.join(shared, "folded", "left_semi").select("folded", "category", "expense_rows", "total_spent")
