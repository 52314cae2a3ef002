"""Publishing from CSV files with the sheet's own headings. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from haulbook.plans.jobs import publish_clean_tables, publish_csv_export
from haulbook.sources.csv_export import read_sheet_export
from haulbook.sources.published import read_published

LOADS = """Dropoff Location,Load Date,Dispatcher,Pickup Location,Total Miles,Revenue,Is Drop and Hook,Wait Time Hours,Notes
"Joliet, IL",2024-03-01,Kim,"Gary, IN",60,500.00,TRUE,1.5,"two
lines"
,,,,,,,,
"Peru, IN",2024-03-02,Kim,"Gary, IN",none,400.00,FALSE,0,
"""
MORE_LOADS = LOADS.splitlines()[0] + '\n"Peru, IN",2024-03-03,Kim,"Gary, IN",80,450.00,FALSE,0,\n'
FUEL = """Trip,Stop Date,Gallons,Total Cost,Location,Notes
"2024-03-01 to Joliet, IL",2024-03-01,10.000,40.00,"Gary, IN",
"2024-03-09 to Nowhere",2024-03-01,10.000,40.00,"Gary, IN",
"""
EXPENSES = """Trip,Expense Date,Category,Amount,Item Description (What),Notes (Why)
"2024-03-03 to Peru, IN",2024-03-03,Toll,7.50,"Bridge, both ways",
"""


def _exports(folder, expenses=EXPENSES):
    (folder / "load_sheet.csv").mkdir(parents=True)
    (folder / "load_sheet.csv" / "part-1.csv").write_text(LOADS)
    (folder / "load_sheet.csv" / "part-2.csv").write_text(MORE_LOADS)
    (folder / "fuel_sheet.csv").write_text(FUEL)
    if expenses:
        (folder / "expense_sheet.csv").write_text(expenses)
    return str(folder)


def test_publishes_by_heading_and_numbers_rows_as_the_sheet_does(spark, tmp_path):
    target = str(tmp_path / "out")
    counts = {r.table_name: tuple(r)[1:] for r in publish_csv_export(spark, _exports(tmp_path / "in"), target).collect()}
    assert counts == {"loads": (3, 2, 0, 1), "fuel_stops": (2, 1, 1, 0), "expenses": (1, 1, 0, 0)}
    loads = read_published(spark, target, "loads").orderBy("load_id").collect()
    assert [(r.load_id, r.dropoff_location, r.notes) for r in loads] == [(1, "Joliet, IL", "two\nlines"), (2, "Peru, IN", None)]
    assert [r.src_row for r in read_published(spark, target, "quarantine").collect()] == [4]
    assert [r.src_row for r in read_published(spark, target, "orphans").collect()] == [3]
    assert read_published(spark, target, "expenses").first().load_id == 2


@pytest.mark.parametrize("expenses", [None, EXPENSES.replace("Amount", "Sum")])
def test_a_missing_file_or_heading_leaves_the_last_snapshot(spark, small_dir, tmp_path, expenses):
    target = str(tmp_path / "out")
    publish_clean_tables(spark, small_dir, target)
    before = read_published(spark, target, "loads").count()
    with pytest.raises(Exception, match="expense_sheet"):
        publish_csv_export(spark, _exports(tmp_path / "in", expenses), target)
    assert read_published(spark, target, "loads").count() == before


def test_numbering_rows_leaves_cells_in_place(spark, tmp_path, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read_sheet_export(spark, f"{_exports(tmp_path / 'in')}/load_sheet.csv", "load_sheet", str(tmp_path / "cells")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in capsys.readouterr().out
