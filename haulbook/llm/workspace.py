"""Tables that one job writes to the shared folder to cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.session import new_run_dir


class Workspace:
    """Intermediate tables of one run, in a fresh folder under ``spark.checkpoint.dir``.

    A written table survives the loss of any executor, and later steps start
    from it instead of computing everything below again. ``drop`` removes a
    table that this run wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._written: dict[int, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self._written):03d}-{name}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        path = self._written.get(id(saved))
        if path is None:
            raise ValueError("this workspace did not write that table")
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
