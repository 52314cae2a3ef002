"""CSV exports of sheet tabs and reports.

Sheet cells hold commas, double quotes, line breaks, leading and trailing
spaces, emoji and accents. The options here keep them exact: fields are
quoted where needed with inner quotes doubled, white space is never trimmed on
either side, and records may span lines. Columns are bound by header name on
read, so the column order of a file does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.schema import SHEET_COLUMNS, SHEET_HEADINGS

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write ``df`` as headered CSV. ``single_file`` only for bounded reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS, compression=compression).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV files, every column as text, selecting ``columns`` by header name.

    Multi-line records cannot be split inside a file, so each file is read by
    one task; write many files to read in parallel.
    """
    df = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_sheet_export(spark: SparkSession, path: str, sheet: str, work_dir: str) -> DataFrame:
    """A tab exported from the sheet as CSV, in one file or in several whose names sort in row order.

    Cells are found by the sheet's own headings, in any order; other columns are
    ignored. ``src_row`` is the row's place in the sheet, where the headings are
    row 1. The cells are written to ``work_dir`` once, so numbers stay the same
    whenever a later step reads them again.
    """
    rows = spark.read.options(**READ_OPTIONS).csv(path)
    headings = SHEET_HEADINGS[sheet]
    missing = [h for h in headings if h not in rows.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks headings {missing}")
    # A file with multi-line cells is read by one task, so its rows get consecutive numbers.
    rows.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_at"),
        *[F.col(f"`{h}`").alias(c) for h, c in zip(headings, SHEET_COLUMNS[sheet])],
    ).write.option("compression", "zstd").parquet(f"{work_dir}/{sheet}")
    cells = spark.read.parquet(f"{work_dir}/{sheet}")
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = cells.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    starts = files.select("_file", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at") - F.col("_first") + 2
    # One small row per file: the cells stay where they are.
    return cells.join(F.broadcast(starts), "_file").select(place.alias("src_row"), *SHEET_COLUMNS[sheet])
