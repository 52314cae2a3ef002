"""A dump, read as PostgreSQL's client reads it, gives back every row."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from decimal import Decimal
from pathlib import Path

import pytest

from haulbook.schema import PUBLISHED_SCHEMAS
from haulbook.session import shared_dir
from haulbook.sources import database_dump

UNESCAPED = {"\\\\": "\\", "\\t": "\t", "\\n": "\n", "\\r": "\r"}
DAY = dt.date(2024, 5, 6)


def _run(folder: str) -> tuple[list[str], dict[str, list[list]]]:
    """Statements outside data blocks in file order, and the rows of each table."""
    statements, rows, table = [], {}, None
    for file in sorted(Path(folder).glob("*/part-*")):
        for line in file.read_bytes().decode().split("\n")[:-1]:
            copy = re.fullmatch(r"COPY (\w+) \(.*\) FROM stdin WITH \(ENCODING 'UTF8'\);", line)
            if line == "\\.":
                table = None
            elif table:
                cells = [None if c == "\\N" else re.sub(r"\\.", lambda m: UNESCAPED[m[0]], c) for c in line.split("\t")]
                rows[table].append(cells)
            elif copy:
                table = copy[1]
                rows.setdefault(table, [])
            else:
                statements.append(line)
        assert table is None, "a block ends in the file it began in"
    return statements, rows


@pytest.fixture
def tables(spark):
    """Made-up rows whose notes hold every character that COPY escapes."""
    notes = ["tab\there", "C:\\new\\N", "two\r\nlines", "\\.", "", None, "nul\0l", "é 🚚"]
    loads = [(i, DAY, "Here, IL", None, 10 + i, Decimal("-1.50"), i % 2 == 0, Decimal("0.00"), n) for i, n in enumerate(notes, 1)]
    fuel = [(1, 2, DAY, Decimal("31.700"), Decimal("99.90"), None, "x")]
    rows = {"loads": loads, "fuel_stops": fuel, "expenses": []}
    return {t: spark.createDataFrame(r, PUBLISHED_SCHEMAS[t]) for t, r in rows.items()}


def test_dump_gives_back_every_row(spark, tables, monkeypatch):
    monkeypatch.setattr(database_dump, "BLOCK_ROWS", 3)
    path = f"{shared_dir(spark)}/haulbook-tests/dump-{uuid.uuid4().hex[:8]}"
    database_dump.write_dump(tables, path)
    statements, rows = _run(path)

    loads = sorted(rows["loads"], key=lambda r: int(r[0]))
    assert [r[8] for r in loads] == ["tab\there", "C:\\new\\N", "two\r\nlines", "\\.", "", None, "null", "é 🚚"]
    assert loads[0][:8] == ["1", "2024-05-06", "Here, IL", None, "11", "-1.50", "f", "0.00"]
    assert rows["fuel_stops"] == [["1", "2", "2024-05-06", "31.700", "99.90", None, "x"]]
    assert "expenses" not in rows

    text = "\n".join(statements)
    assert text.index("BEGIN;") < text.index("CREATE TABLE loads") < text.index("CREATE TABLE fuel_stops")
    assert text.count("REFERENCES loads(load_id)") == 2 and text.count("BIGSERIAL PRIMARY KEY") == 3
    assert text.count("setval") == 3 and statements[-1] == "COMMIT;"

    back = database_dump.read_dump(spark, path).collect()
    assert sorted((r.table_name, r.row_id) for r in back) == [("fuel_stops", 1)] + [("loads", i) for i in range(1, 9)]


def test_unfinished_dump_creates_nothing(spark, tables):
    """Without its last table the dump stops, and the script that creates the tables is missing."""
    path = f"{shared_dir(spark)}/haulbook-tests/dump-{uuid.uuid4().hex[:8]}"
    failing = spark.range(1).selectExpr("cast(raise_error('lost') as bigint) as expense_id")
    with pytest.raises(Exception, match="lost"):
        database_dump.write_dump(tables | {"expenses": failing}, path)
    assert not list(Path(path).glob("0_tables*/part-*"))


def test_lines_are_written_where_the_rows_are(spark, tables):
    """Each task writes a file of its own: the rows are not brought together first."""
    path = f"{shared_dir(spark)}/haulbook-tests/dump-{uuid.uuid4().hex[:8]}"
    database_dump.write_dump(tables | {"loads": tables["loads"].coalesce(1).repartition(2)}, path)
    assert len(list(Path(path).glob("1_loads/part-*"))) == 2
    assert len(_run(path)[1]["loads"]) == 8
