"""CSV round trip of the tabs, and the trip-loss model's held-out quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulbook.models.trip_loss import held_out_predictions
from haulbook.operators import profitability
from haulbook.plans import jobs
from haulbook.plans.ingest import Ingest
from haulbook.schema import SHEET_COLUMNS, SHEETS
from haulbook.sources.sheets import read_sheet, read_sheets


def test_csv_round_trip_keeps_every_cell(spark, odd_dir):
    back = jobs.sheet_csv_roundtrip(spark, odd_dir)
    for sheet in SHEETS:
        cols = SHEET_COLUMNS[sheet]
        original = read_sheet(spark, odd_dir, sheet).select(
            "src_row", F.array(*[F.when(F.col(c) != "", F.col(c)) for c in cols]).alias("want")
        )
        got = back.where(F.col("sheet") == sheet).select(
            "src_row", F.transform("cells", lambda x: F.when(x != "", x)).alias("got")
        )
        assert got.count() == original.count()
        diff = original.join(got, "src_row", "full").where(~F.col("want").eqNullSafe(F.col("got")))
        assert diff.count() == 0, diff.limit(3).collect()


def test_trip_loss_model_beats_chance_on_later_loads(spark, odd_dir):
    ing = Ingest(read_sheets(spark, odd_dir))
    profit = profitability.load_profitability(ing.loads, ing.fuel_rows, ing.expense_rows)
    predictions, auc = held_out_predictions(profit)
    later = predictions.count()
    assert later > 0
    assert auc is not None and auc > 0.6
