"""Session settings and shared working folders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings a cluster job of this library should run with. Adaptive execution
# re-plans joins from runtime sizes, merges small shuffle partitions and splits
# skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the adaptive-execution settings on a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or need a place for their outputs write there, so
    every executor can read what another wrote.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not base:
        raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/haulbook/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
