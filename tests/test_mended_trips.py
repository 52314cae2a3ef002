"""Trip texts with a slip find the one load they can mean. Made-up loads and texts."""

from __future__ import annotations

import datetime as dt
import uuid

from haulbook.functions.text import trip_key
from haulbook.operators import linking

MAY = dt.date(2024, 5, 6)
JUNE = dt.date(2024, 6, 1)
LOADS = [
    (1, MAY, "Ferrow, IL"), (2, MAY, "ferrow, IL "), (3, JUNE, "Carden, IN"), (4, MAY, None),
    (5, JUNE, "Dale, OH"), (6, JUNE, "Gale, OH"), (7, MAY, "Hale, OH"), (8, MAY, "A"),
]


def test_mended_trips(spark):
    loads = spark.createDataFrame(LOADS, "load_id bigint, load_date date, dropoff_location string")
    loads = loads.withColumn("trip", trip_key("load_date", "dropoff_location"))
    expected = {
        " 5/6/2024 to FERROW, il": 2,  # case, spaces and date form: the last load of the day
        "2024-05-06 to Ferow, IL": 2,  # a letter missing
        "2024-06-01 to Cardenn, IN": 3,  # one too many
        "2024-6-1 to Barden, IN": 3,  # a wrong one
        "2024-06-01 to Crden, I": None,  # two slips
        "2024-06-01 to Cadren, IN": None,  # letters swapped are two slips
        "2024-05-06 to Carden, IN": None,  # a known place, but no load on that day
        "2024-06-01 to Hale, OH": None,  # known from another day, so not taken for Dale or Gale
        "2024-06-01 to ale, OH": None,  # Dale or Gale
        "2024-05-06 to ale, OH": 7,  # only Hale on that day
        "2024-05-06 to B": 8,
        "2024-05-06 to None.": None,
        "2024-02-30 to Carden, IN": None,
        "2024-05-06 to " + "x" * 5000: None,
        "Overhead": None,
        None: None,
    }
    rows = [("expenses", i, t) for i, t in enumerate([*expected, "2024-05-06 to Ferow, IL"])]
    orphans = spark.createDataFrame(rows, "table_name string, src_row bigint, trip string")
    out = linking.mended_trips(orphans, loads).collect()
    assert {r.trip: r.load_id for r in out} == {t: i for t, i in expected.items() if i}
    assert len(out) == 1 + sum(i is not None for i in expected.values())  # one text is on two rows
    assert {r.mended_trip for r in out if r.load_id == 2} == {"2024-05-06 to ferrow, IL "}
