"""Table layouts: raw sheet tabs, cleaned rows and published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the three tabs as tables, and the names of the tables they publish.
LOAD_SHEET = "load_sheet"
FUEL_SHEET = "fuel_sheet"
EXPENSE_SHEET = "expense_sheet"
SHEETS = (LOAD_SHEET, FUEL_SHEET, EXPENSE_SHEET)

LOADS = "loads"
FUEL_STOPS = "fuel_stops"
EXPENSES = "expenses"
PUBLISHED = (LOADS, FUEL_STOPS, EXPENSES)

# Sheet tab -> published table it feeds.
TABLE_OF_SHEET = {LOAD_SHEET: LOADS, FUEL_SHEET: FUEL_STOPS, EXPENSE_SHEET: EXPENSES}

# Data columns of each tab, in sheet order. Every cell is text; src_row is the
# sheet row number and is not a data cell.
SHEET_COLUMNS = {
    LOAD_SHEET: [
        "load_date",
        "pickup_location",
        "dropoff_location",
        "total_miles",
        "revenue",
        "is_drop_and_hook",
        "wait_time_hours",
        "notes",
    ],
    FUEL_SHEET: ["trip", "stop_date", "gallons", "total_cost", "location", "notes"],
    EXPENSE_SHEET: ["trip", "expense_date", "category", "amount", "description", "notes"],
}

# Headings of each tab as people see them in the sheet and its CSV exports, in sheet order.
SHEET_HEADINGS = {
    LOAD_SHEET: [
        "Load Date",
        "Pickup Location",
        "Dropoff Location",
        "Total Miles",
        "Revenue",
        "Is Drop and Hook",
        "Wait Time Hours",
        "Notes",
    ],
    FUEL_SHEET: ["Trip", "Stop Date", "Gallons", "Total Cost", "Location", "Notes"],
    EXPENSE_SHEET: ["Trip", "Expense Date", "Category", "Amount", "Item Description (What)", "Notes (Why)"],
}


def sheet_schema(sheet: str) -> T.StructType:
    """All-text schema of a tab, with the sheet row number first."""
    fields = [T.StructField("src_row", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in SHEET_COLUMNS[sheet]]
    return T.StructType(fields)


# Storage types of the published tables.
MONEY = T.DecimalType(10, 2)
GALLONS = T.DecimalType(6, 3)
WAIT_HOURS = T.DecimalType(4, 2)
# Sums of money over many rows.
MONEY_SUM = T.DecimalType(38, 2)
GALLONS_SUM = T.DecimalType(38, 3)

# Longest text the relational tables accept.
LOCATION_MAX_CHARS = 255
CATEGORY_MAX_CHARS = 100

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), False),
        T.StructField("load_date", T.DateType(), False),
        T.StructField("pickup_location", T.StringType(), True),
        T.StructField("dropoff_location", T.StringType(), True),
        T.StructField("total_miles", T.IntegerType(), False),
        T.StructField("revenue", MONEY, False),
        T.StructField("is_drop_and_hook", T.BooleanType(), True),
        T.StructField("wait_time_hours", WAIT_HOURS, True),
        T.StructField("notes", T.StringType(), True),
    ]
)

FUEL_STOPS_SCHEMA = T.StructType(
    [
        T.StructField("fuel_id", T.LongType(), False),
        T.StructField("load_id", T.LongType(), False),
        T.StructField("stop_date", T.DateType(), False),
        T.StructField("gallons", GALLONS, False),
        T.StructField("total_cost", MONEY, False),
        T.StructField("location", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

EXPENSES_SCHEMA = T.StructType(
    [
        T.StructField("expense_id", T.LongType(), False),
        T.StructField("load_id", T.LongType(), False),
        T.StructField("expense_date", T.DateType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("amount", MONEY, False),
        T.StructField("description", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

PUBLISHED_SCHEMAS = {LOADS: LOADS_SCHEMA, FUEL_STOPS: FUEL_STOPS_SCHEMA, EXPENSES: EXPENSES_SCHEMA}
