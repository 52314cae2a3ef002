"""Typing and validating the three sheet tabs.

Each ``check_*`` operator reads a raw, all-text tab and returns one row per
non-blank sheet row (``with_blank``: every sheet row) with:

- ``src_row`` and the raw cells as ``raw_<column>``;
- the typed values under the published column names (NULL when blank or
  unreadable, except the defaults of the loads tab);
- ``parse_problems``: cells that are non-blank but unreadable or too large;
- ``rule_problems``: broken table rules (required cell, positive or
  non-negative amount, text length).

Problems are ``array<struct<column_name, rule>>``, so the cleaned tables and
the list of violations come from the same expressions. The ``clean_*``
operators project the typed view with ``parse_ok`` and ``valid`` flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulbook.functions.parse import (
    all_blank,
    blank_to_null,
    date_value,
    failed,
    flag_value,
    is_blank,
    longer_than,
    rounded_decimal,
    within,
)
from haulbook.schema import (
    CATEGORY_MAX_CHARS,
    EXPENSE_SHEET,
    FUEL_SHEET,
    GALLONS,
    LOAD_SHEET,
    LOCATION_MAX_CHARS,
    MONEY,
    SHEET_COLUMNS,
    WAIT_HOURS,
)

# Largest magnitudes the storage types hold (exclusive), after rounding.
MONEY_LIMIT = 10**8
WAIT_LIMIT = 100
MILES_LIMIT = 2**31
GALLONS_LIMIT = 1000

PROBLEM_TYPE = T.ArrayType(
    T.StructType([T.StructField("column_name", T.StringType()), T.StructField("rule", T.StringType())])
)


LOAD_COLUMNS = [
    "load_date",
    "pickup_location",
    "dropoff_location",
    "total_miles",
    "revenue",
    "is_drop_and_hook",
    "wait_time_hours",
    "notes",
]
FUEL_COLUMNS = ["stop_date", "gallons", "total_cost", "location", "notes"]
EXPENSE_COLUMNS = ["expense_date", "category", "amount", "description", "notes"]



def _problem(cond: Column, column: str, rule: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _problems(items: list[Column]) -> Column:
    if not items:
        return F.array().cast(PROBLEM_TYPE)
    return F.array_compact(F.array(*items)).cast(PROBLEM_TYPE)


def _raw_rows(sheet_df: DataFrame, sheet: str, with_blank: bool) -> DataFrame:
    cols = SHEET_COLUMNS[sheet]
    return (sheet_df if with_blank else sheet_df.where(~all_blank(cols))).select(
        F.col("src_row").cast("bigint").alias("src_row"), *[F.col(c).alias("raw_" + c) for c in cols]
    )


def check_loads(load_sheet: DataFrame, with_blank: bool = False) -> DataFrame:
    """Typed loads with their parse and rule problems."""
    rows = _raw_rows(load_sheet, LOAD_SHEET, with_blank)
    # Each cell is parsed once here; the checks below read the parsed columns.
    parsed = rows.select(
        "*",
        date_value("raw_load_date").alias("load_date"),
        blank_to_null("raw_pickup_location").alias("pickup_location"),
        blank_to_null("raw_dropoff_location").alias("dropoff_location"),
        rounded_decimal("raw_total_miles", 0).alias("_miles"),
        rounded_decimal("raw_revenue", 2).alias("_revenue"),
        flag_value("raw_is_drop_and_hook").alias("is_drop_and_hook"),
        rounded_decimal("raw_wait_time_hours", 2).alias("_wait"),
        blank_to_null("raw_notes").alias("notes"),
    )
    typed = parsed.select(
        *[c for c in parsed.columns if not c.startswith("_")],
        within("_miles", MILES_LIMIT, T.IntegerType()).alias("total_miles"),
        within("_revenue", MONEY_LIMIT, MONEY).alias("revenue"),
        F.when(is_blank("raw_wait_time_hours"), F.lit(0).cast(WAIT_HOURS))
        .otherwise(within("_wait", WAIT_LIMIT, WAIT_HOURS))
        .alias("wait_time_hours"),
    )
    return typed.select(
        "src_row",
        *["raw_" + c for c in SHEET_COLUMNS[LOAD_SHEET]],
        *LOAD_COLUMNS,
        _problems(
            [
                _problem(failed("raw_load_date", "load_date"), "load_date", "parse"),
                _problem(failed("raw_total_miles", "total_miles"), "total_miles", "parse"),
                _problem(failed("raw_revenue", "revenue"), "revenue", "parse"),
                _problem(F.col("is_drop_and_hook").isNull(), "is_drop_and_hook", "parse"),
                _problem(F.col("wait_time_hours").isNull(), "wait_time_hours", "parse"),
            ]
        ).alias("parse_problems"),
        _problems(
            [
                _problem(is_blank("raw_load_date"), "load_date", "required"),
                _problem(is_blank("raw_total_miles"), "total_miles", "required"),
                _problem(F.col("total_miles") <= 0, "total_miles", "positive"),
                _problem(is_blank("raw_revenue"), "revenue", "required"),
                _problem(longer_than("pickup_location", LOCATION_MAX_CHARS), "pickup_location", "length"),
                _problem(longer_than("dropoff_location", LOCATION_MAX_CHARS), "dropoff_location", "length"),
            ]
        ).alias("rule_problems"),
    )


def check_fuel_stops(fuel_sheet: DataFrame, with_blank: bool = False) -> DataFrame:
    """Typed fuel purchases with their parse and rule problems."""
    rows = _raw_rows(fuel_sheet, FUEL_SHEET, with_blank)
    parsed = rows.select(
        "*",
        blank_to_null("raw_trip").alias("trip"),
        date_value("raw_stop_date").alias("stop_date"),
        rounded_decimal("raw_gallons", 3).alias("_gallons"),
        rounded_decimal("raw_total_cost", 2).alias("_cost"),
        blank_to_null("raw_location").alias("location"),
        blank_to_null("raw_notes").alias("notes"),
    )
    typed = parsed.select(
        *[c for c in parsed.columns if not c.startswith("_")],
        within("_gallons", GALLONS_LIMIT, GALLONS).alias("gallons"),
        within("_cost", MONEY_LIMIT, MONEY).alias("total_cost"),
    )
    return typed.select(
        "src_row",
        *["raw_" + c for c in SHEET_COLUMNS[FUEL_SHEET]],
        "trip",
        *FUEL_COLUMNS,
        _problems(
            [
                _problem(failed("raw_stop_date", "stop_date"), "stop_date", "parse"),
                _problem(failed("raw_gallons", "gallons"), "gallons", "parse"),
                _problem(failed("raw_total_cost", "total_cost"), "total_cost", "parse"),
            ]
        ).alias("parse_problems"),
        _problems(
            [
                _problem(is_blank("raw_stop_date"), "stop_date", "required"),
                _problem(is_blank("raw_gallons"), "gallons", "required"),
                _problem(F.col("gallons") <= 0, "gallons", "positive"),
                _problem(is_blank("raw_total_cost"), "total_cost", "required"),
                _problem(F.col("total_cost") <= 0, "total_cost", "positive"),
                _problem(longer_than("location", LOCATION_MAX_CHARS), "location", "length"),
            ]
        ).alias("rule_problems"),
    )


def check_expenses(expense_sheet: DataFrame, with_blank: bool = False) -> DataFrame:
    """Typed receipts with their parse and rule problems."""
    rows = _raw_rows(expense_sheet, EXPENSE_SHEET, with_blank)
    parsed = rows.select(
        "*",
        blank_to_null("raw_trip").alias("trip"),
        date_value("raw_expense_date").alias("expense_date"),
        blank_to_null("raw_category").alias("category"),
        rounded_decimal("raw_amount", 2).alias("_amount"),
        blank_to_null("raw_description").alias("description"),
        blank_to_null("raw_notes").alias("notes"),
    )
    typed = parsed.select(
        *[c for c in parsed.columns if not c.startswith("_")],
        within("_amount", MONEY_LIMIT, MONEY).alias("amount"),
    )
    return typed.select(
        "src_row",
        *["raw_" + c for c in SHEET_COLUMNS[EXPENSE_SHEET]],
        "trip",
        *EXPENSE_COLUMNS,
        _problems(
            [
                _problem(failed("raw_expense_date", "expense_date"), "expense_date", "parse"),
                _problem(failed("raw_amount", "amount"), "amount", "parse"),
            ]
        ).alias("parse_problems"),
        _problems(
            [
                _problem(is_blank("raw_expense_date"), "expense_date", "required"),
                _problem(is_blank("raw_category"), "category", "required"),
                _problem(longer_than("category", CATEGORY_MAX_CHARS), "category", "length"),
                _problem(is_blank("raw_amount"), "amount", "required"),
                _problem(F.col("amount") < 0, "amount", "non_negative"),
            ]
        ).alias("rule_problems"),
    )


def with_flags(checked: DataFrame) -> DataFrame:
    """Add ``parse_ok`` (no unreadable cell) and ``valid`` (no problem at all)."""
    parse_ok = F.size("parse_problems") == 0
    return checked.withColumn("parse_ok", parse_ok).withColumn(
        "valid", parse_ok & (F.size("rule_problems") == 0)
    )


def clean_loads(load_sheet: DataFrame) -> DataFrame:
    """Every non-blank loads row, typed, with ``parse_ok`` and ``valid``.

    Repeated rows are kept: each sheet row is a load of its own.
    """
    return with_flags(check_loads(load_sheet)).select("src_row", *LOAD_COLUMNS, "parse_ok", "valid")


def clean_fuel_stops(fuel_sheet: DataFrame) -> DataFrame:
    """Every non-blank fuel row, typed, keeping its trip text for lookup."""
    return with_flags(check_fuel_stops(fuel_sheet)).select("src_row", "trip", *FUEL_COLUMNS, "parse_ok", "valid")


def clean_expenses(expense_sheet: DataFrame) -> DataFrame:
    """Every non-blank receipt row, typed, keeping its trip text for lookup."""
    return with_flags(check_expenses(expense_sheet)).select(
        "src_row", "trip", *EXPENSE_COLUMNS, "parse_ok", "valid"
    )
