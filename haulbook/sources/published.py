"""The published tables: snapshots stored by bucket of sheet rows.

A tab's rows are cut into buckets of 65,536 consecutive sheet rows. A run
writes whole buckets, blank and rejected rows included, each row with what
became of it::

    <root>/<table>/run=<run id>/bucket=<n>/status=<published|orphaned|quarantined|blank>/

A snapshot is a list of buckets, each with the run that wrote it, its number of
published rows and those of all buckets before it. A run that changes a few
buckets writes only these; the snapshot takes the others from earlier runs.

Ids must have no gaps, so one new row shifts the ids of all rows after it.
Files therefore hold a row's place within its bucket, and the id is worked out
when the table is read: the published rows in earlier buckets plus that place.
A child row names its load in the same way.

A snapshot becomes visible when its commit is created: a file named by the
next number, which only one run can create. Two runs that started from the same
snapshot thus can't both follow it, and the later one has to start again.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulbook.operators.cleaning import EXPENSE_COLUMNS, FUEL_COLUMNS, LOAD_COLUMNS, PROBLEM_TYPE
from haulbook.operators.ids import ID_BUCKET_BITS
from haulbook.schema import PUBLISHED_SCHEMAS

COMMITS = "_commits"
TABLES = ("loads", "fuel_stops", "expenses")
COLUMNS = {"loads": LOAD_COLUMNS, "fuel_stops": FUEL_COLUMNS, "expenses": EXPENSE_COLUMNS}
ID_COLUMNS = {"loads": "load_id", "fuel_stops": "fuel_id", "expenses": "expense_id"}

PUBLISHED, ORPHANED, QUARANTINED, BLANK = "published", "orphaned", "quarantined", "blank"

# Costs per load, kept by bucket of loads for snapshots that report them.
LOAD_COSTS = "load_costs"


class Overtaken(RuntimeError):
    """Another run has committed since this one started."""


def new_run_id() -> str:
    """Unique id of one publishing run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def bucket_of(src_row: str = "src_row") -> Column:
    return F.shiftright(F.col(src_row), ID_BUCKET_BITS)


def stored_schema(table: str) -> T.StructType:
    """Columns of a stored row: its cells' checksum, typed values, problems, place, and a child's load.

    ``mark``, the checksum, is null where the typed values in their usual form give it.
    ``typed_trip`` is what the sheet says where ``trip`` is a mended text.
    """
    typed = {f.name: f.dataType for f in PUBLISHED_SCHEMAS[table].fields}
    fields = [("src_row", T.LongType()), ("mark", T.LongType()), ("trip", T.StringType())]
    fields += [(c, typed[c]) for c in COLUMNS[table]]
    fields += [("parse_problems", PROBLEM_TYPE), ("rule_problems", PROBLEM_TYPE), ("cells", T.ArrayType(T.StringType()))]
    if table != "loads":
        fields += [("load_bucket", T.LongType()), ("load_place", T.IntegerType()), ("typed_trip", T.StringType())]
    fields += [("place", T.IntegerType()), ("run", T.StringType()), ("bucket", T.LongType()), ("status", T.StringType())]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def run_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def snapshot_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{run_id}"


def stored_rows(spark: SparkSession, root: str, table: str, paths: list[str]) -> DataFrame:
    """Rows of a run's folder or of single buckets, with ``run``, ``bucket`` and ``status``."""
    if not paths:
        return spark.createDataFrame([], stored_schema(table))
    return spark.read.schema(stored_schema(table)).option("basePath", f"{root.rstrip('/')}/{table}").parquet(*paths)


@dataclass(frozen=True)
class Snapshot:
    """One committed state of the three tables."""

    spark: SparkSession
    root: str
    number: int
    run_id: str
    name: str | None = None

    def buckets(self) -> DataFrame:
        """``table_name``, ``bucket``, ``run``, rows by status, and ``before``: published rows in earlier buckets."""
        return self.spark.read.parquet(f"{snapshot_dir(self.root, self.run_id)}/buckets")

    def stored(self, table: str, only: list[int] | None = None, but: list[int] | None = None) -> DataFrame:
        """Stored rows of all buckets, of ``only`` some, or of all ``but`` some.

        The driver lists one folder per bucket, as Spark itself would to read them.
        """
        live = self.buckets().where(F.col("table_name") == table).select("run", "bucket").collect()
        wanted = [b for b in live if (only is None or b["bucket"] in only) and (but is None or b["bucket"] not in but)]
        paths = [f"{run_path(self.root, table, b['run'])}/bucket={b['bucket']}" for b in wanted]
        return stored_rows(self.spark, self.root, table, paths)

    def has_more(self, table: str, buckets: list[int]) -> bool:
        """Whether a table has other buckets than these."""
        return not self.buckets().where((F.col("table_name") == table) & ~F.col("bucket").isin(buckets)).isEmpty()

    def _before(self, table: str, bucket: str, name: str) -> DataFrame:
        return self.buckets().where(F.col("table_name") == table).select(F.col("bucket").alias(bucket), F.col("before").alias(name))

    def table(self, table: str) -> DataFrame:
        """A published table with its ids."""
        rows = self.stored(table).where(F.col("status") == PUBLISHED).join(self._before(table, "bucket", "_before"), "bucket")
        own = (F.col("_before") + F.col("place")).alias(ID_COLUMNS[table])
        if table == "loads":
            return rows.select(own, *COLUMNS[table])
        return self.with_load_id(rows).select(own, "load_id", *COLUMNS[table])

    def with_load_id(self, rows: DataFrame) -> DataFrame:
        """Rows that name their load by ``load_bucket`` and ``load_place``, with its ``load_id``."""
        linked = rows.join(self._before("loads", "load_bucket", "_loads_before"), "load_bucket")
        return linked.withColumn("load_id", F.col("_loads_before") + F.col("load_place")).drop("_loads_before")

    def _report_path(self, name: str) -> str:
        return f"{snapshot_dir(self.root, self.run_id)}/reports/{name}"

    def has_report(self, name: str) -> bool:
        target, fs = _file_system(self.spark, self._report_path(name))
        return fs.exists(target)

    def report(self, name: str) -> DataFrame:
        """A report that was committed with this snapshot."""
        return self.spark.read.parquet(self._report_path(name))

    def write_report(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self._report_path(name))

    def quarantine(self) -> DataFrame:
        """Rejected rows: ``table_name``, ``src_row``, ``cells`` (text in sheet order) and ``problems``."""
        problems = F.when(F.col("linked"), F.concat("parse_problems", "rule_problems")).otherwise(F.col("parse_problems"))
        return self._set_aside(QUARANTINED).select("table_name", "src_row", "cells", problems.alias("problems"))

    def orphans(self) -> DataFrame:
        """Readable child rows whose trip text matches no load: ``table_name``, ``src_row`` and ``trip``."""
        return self._set_aside(ORPHANED).select("table_name", "src_row", "trip")

    def _set_aside(self, status: str) -> DataFrame:
        out = None
        for table in TABLES:
            linked = F.lit(True) if table == "loads" else F.col("load_place").isNotNull()
            cells = F.col("cells")
            if table != "loads":  # the first cell is the trip text, mended where it was
                cells = F.when(F.col("typed_trip").isNull(), cells).otherwise(F.concat(F.array("trip"), F.slice("cells", 2, F.size("cells"))))
            rows = self.stored(table).where(F.col("status") == status).select(
                F.lit(table).alias("table_name"), "src_row", "trip", cells.alias("cells"), "parse_problems", "rule_problems", linked.alias("linked")
            )
            out = rows if out is None else out.unionByName(rows)
        return out


def write_buckets(
    spark: SparkSession, root: str, run_id: str, parent: Snapshot | None, touched: dict[str, list[int]]
) -> DataFrame:
    """List the buckets of a run's snapshot: those it wrote, and the parent's that it did not touch."""
    listed = None
    for table in TABLES:
        written = stored_rows(spark, root, table, [run_path(root, table, run_id)])
        counts = written.groupBy("run", "bucket").agg(
            *[F.count_if(F.col("status") == s).alias(s) for s in (PUBLISHED, ORPHANED, QUARANTINED, BLANK)]
        )
        part = counts.select(F.lit(table).alias("table_name"), "*")
        if parent:
            kept = parent.buckets().where((F.col("table_name") == table) & ~F.col("bucket").isin(touched[table]))
            part = part.unionByName(kept.select(part.columns))
        listed = part if listed is None else listed.unionByName(part)
    earlier = Window.partitionBy("table_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    listed = listed.withColumn("before", F.coalesce(F.sum(PUBLISHED).over(earlier), F.lit(0)))
    path = f"{snapshot_dir(root, run_id)}/buckets"
    listed.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Computes a report from a snapshot and, if there is one, the snapshot it follows.
Report = Callable[[Snapshot, Snapshot | None], DataFrame]


def write_reports(snapshot: Snapshot, parent: Snapshot | None, reports: dict[str, Report]) -> None:
    """Compute reports in the given order and store each as part of the snapshot."""
    for name, report in reports.items():
        snapshot.write_report(name, report(snapshot, parent))


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def _create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole text, or return False when it already exists.

    The text is written beside it first. Local and network disks then link the
    file to its name, and other file systems (HDFS) rename it; neither replaces
    a file that is there.
    """
    target, fs = _file_system(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(draft.toUri().getPath(), target.toUri().getPath())
        else:
            context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
            keep_existing = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
            context.rename(fs.makeQualified(draft), fs.makeQualified(target), keep_existing)
    except Exception as e:
        if not isinstance(e, FileExistsError) and "FileAlreadyExists" not in str(e):
            raise
        return False
    finally:
        fs.delete(draft, False)
    return True


def commit(snapshot: Snapshot) -> None:
    """Make a snapshot the newest, or raise ``Overtaken`` when its number is taken."""
    path = f"{snapshot.root.rstrip('/')}/{COMMITS}/{snapshot.number:012d}.json"
    entry = {"number": snapshot.number, "run_id": snapshot.run_id, "name": snapshot.name, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    if not _create_once(snapshot.spark, path, json.dumps(entry)):
        raise Overtaken(f"snapshot {snapshot.number} of {snapshot.root} was committed by another run")


def discard(spark: SparkSession, root: str, run_id: str) -> None:
    """Remove what an uncommitted run wrote. Only the job that began the run may do so."""
    for path in (*[run_path(root, t, run_id) for t in (*TABLES, LOAD_COSTS)], snapshot_dir(root, run_id)):
        target, fs = _file_system(spark, path)
        fs.delete(target, True)


def commits(spark: SparkSession, root: str) -> list[Snapshot]:
    """All committed snapshots, oldest first."""
    path = f"{root.rstrip('/')}/{COMMITS}"
    target, fs = _file_system(spark, path)
    if not fs.exists(target):
        return []
    log = spark.read.schema("number bigint, run_id string, name string").json(path)
    return [Snapshot(spark, root, r["number"], r["run_id"], r["name"]) for r in log.orderBy("number").collect()]


def latest(spark: SparkSession, root: str) -> Snapshot | None:
    """The newest snapshot, or None when nothing was published."""
    return next(reversed(commits(spark, root)), None)


def snapshot_of(spark: SparkSession, root: str, run_id: str | None = None) -> Snapshot:
    """The newest snapshot, or that of ``run_id``."""
    found = [s for s in commits(spark, root) if run_id in (None, s.run_id)]
    if not found:
        raise FileNotFoundError(f"nothing has been published under {root}" + (f" by run {run_id}" if run_id else ""))
    return found[-1]


def read_published(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """``loads``, ``fuel_stops``, ``expenses``, ``quarantine`` or ``orphans`` of the newest snapshot (or of ``run_id``)."""
    snapshot = snapshot_of(spark, root, run_id)
    aside = {"quarantine": snapshot.quarantine, "orphans": snapshot.orphans}
    return aside[table]() if table in aside else snapshot.table(table)
