"""Tabs are read anew by every run, and typed cells follow their exact form."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulbook.functions.parse import NUMBER_PATTERN
from haulbook.functions.text import fold_case_trim
from haulbook.operators.approx import approx_active_lanes_by_month
from haulbook.plans import queries
from haulbook.schema import LOAD_SHEET, SHEET_COLUMNS


def _tab(spark, rows: int):
    cells = {"load_date": "2024-01-05", "pickup_location": "A, IL", "dropoff_location": "B, IN", "total_miles": "10", "revenue": "5.00"}
    return spark.range(rows).select(
        F.col("id").alias("src_row"), *[F.lit(cells.get(c)).cast("string").alias(c) for c in SHEET_COLUMNS[LOAD_SHEET]]
    )


def test_a_replaced_tab_is_read_again(spark, tmp_path):
    path = str(tmp_path / f"{LOAD_SHEET}.parquet")
    _tab(spark, 3).write.parquet(path)
    assert queries.clean_loads(spark, str(tmp_path)).count() == 3
    _tab(spark, 7).write.mode("overwrite").parquet(path)
    assert queries.clean_loads(spark, str(tmp_path)).count() == 7


def test_a_number_ends_with_its_digits(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("5.00\n",), ("-1.5",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(NUMBER_PATTERN)).collect()] == [True, False, False, True]


def test_case_folding_and_missing_places(spark):
    rows = spark.createDataFrame([(" Straße ",), ("STRASSE",)], "t string")
    assert {r[0] for r in rows.select(fold_case_trim("t")).collect()} == {"strasse"}
    lanes = [("A", None), (None, "A"), ("A", "B"), (None, None)]
    loads = spark.createDataFrame(lanes, "pickup_location string, dropoff_location string")
    found = approx_active_lanes_by_month(loads.withColumn("load_date", F.to_date(F.lit("2024-01-05")))).first()
    assert (found.lanes, found.destinations) == (4, 3)
