"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs and jobs that read an intermediate result more than once
store it as Parquet where every executor can read it, so a lost executor
costs a re-read and not a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridgeline.session import checkpoint_dir


class Scratch:
    """Tables of one run, in a folder of their own that no other run uses."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/ridgeline-{uuid.uuid4().hex}"
        self._stored = 0

    def path(self) -> str:
        """A new path in this run's folder."""
        self._stored += 1
        return f"{self.root}/{self._stored}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a frame that reads it back."""
        path = self.path()
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._scratch_path = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this run stored and no longer needs."""
        path = getattr(stored, "_scratch_path", None)
        if path is None or not path.startswith(self.root):
            raise ValueError("only tables stored by this run can be dropped")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
