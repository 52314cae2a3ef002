"""The published tables as a script for PostgreSQL's own client.

A dump is a folder of text files. Run in name order in one session, they
create, fill and finish the tables in an empty database::

    cat dump/*/part-* | psql --set ON_ERROR_STOP=1 logbook

=================  =====================================================
``0_tables``       creates the tables with keys, references and checks
``1_loads``        data, in as many files as Spark has tasks
``2_fuel_stops``   data
``3_expenses``     data
``4_finish``       lets new rows get ids above the largest, and commits
=================  =====================================================

``0_tables`` is written last and opens the transaction that ``4_finish``
commits. A dump that was not finished has no tables to fill and fails at once,
and a run that stops midway leaves the database empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulbook.sources.jdbc import PARENT_FIRST, TABLE_DDL

# Most rows of one COPY statement.
BLOCK_ROWS = 65_536


def _folder(path: str, table: str) -> str:
    return f"{path.rstrip('/')}/{PARENT_FIRST.index(table) + 1}_{table}"


def _copy_text(field: T.StructField) -> Column:
    """A value in COPY's text format; NULL is ``\\N``."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        text = F.when(c, "t").when(~c, "f")
    elif isinstance(field.dataType, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(field.dataType, T.StringType):
        text = F.translate(c, "\0", "")  # the database can't hold it
        for raw, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(raw), F.lit(escaped))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def copy_lines(table: DataFrame) -> DataFrame:
    """``row_id`` (the first column) and ``line``, a row's values in COPY's text format."""
    return table.select(
        F.col(table.columns[0]).alias("row_id"), F.concat_ws("\t", *[_copy_text(f) for f in table.schema]).alias("line")
    )


def _write_table(name: str, table: DataFrame, path: str) -> None:
    """Write each task's lines where they are, in blocks between a COPY statement and the end mark."""
    statement = f"COPY {name} ({', '.join(table.columns)}) FROM stdin WITH (ENCODING 'UTF8');"
    block_rows = BLOCK_ROWS

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                lines = batch.column(0).slice(start, block_rows)
                marks = [pa.array([text], lines.type) for text in (statement, "\\.")]
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([marks[0], lines, marks[1]])], ["line"])

    framed = copy_lines(table).select("line").mapInArrow(blocks, "line string")
    # One file per task: a limit on rows per file would cut blocks in two.
    framed.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def _write_script(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "line string").coalesce(1).write.mode("overwrite").text(path, lineSep="\n")


def write_dump(tables: dict[str, DataFrame], path: str) -> None:
    """Write ``loads``, ``fuel_stops`` and ``expenses`` as a dump under ``path``, a new folder."""
    spark, path = tables["loads"].sparkSession, path.rstrip("/")
    for name in PARENT_FIRST:
        _write_table(name, tables[name], _folder(path, name))
    ids = {name: tables[name].columns[0] for name in PARENT_FIRST}
    next_ids = [
        f"SELECT setval(pg_get_serial_sequence('{name}', '{i}'), coalesce(max({i}), 0) + 1, false) FROM {name};" for name, i in ids.items()
    ]
    _write_script(spark, "\n".join([*next_ids, "COMMIT;"]), f"{path}/4_finish")
    creation = TABLE_DDL.strip().replace("IF NOT EXISTS ", "").replace("BIGINT PRIMARY KEY", "BIGSERIAL PRIMARY KEY")
    _write_script(spark, f"\\set ON_ERROR_STOP on\nBEGIN;\n{creation}", f"{path}/0_tables")


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """``table_name``, ``row_id`` and ``line`` of every data line of a dump."""
    out = None
    for name in PARENT_FIRST:
        lines = spark.read.text(_folder(path, name), lineSep="\n").where(F.col("value").rlike("^[0-9]"))
        row_id = F.substring_index("value", "\t", 1).cast("bigint")
        part = lines.select(F.lit(name).alias("table_name"), row_id.alias("row_id"), F.col("value").alias("line"))
        out = part if out is None else out.unionByName(part)
    return out
