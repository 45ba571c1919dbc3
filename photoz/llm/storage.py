"""Intermediate tables of one job, in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from photoz.session import scratch_path


class Tables:
    """Writes intermediate results as Parquet, which cuts lineage and survives lost executors.

    A table that a later step replaces can be dropped; what the returned result
    still reads stays in the shared folder until that folder is cleared.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_path(spark, job)
        self.made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote."""
        if name in self.made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.made.discard(name)
