"""Where jobs write their tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), under a fresh run folder per job run, so executors on
any host can read what others wrote and a rerun never overwrites an earlier
result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder to write job tables into."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    root = conf_dir or (os.path.dirname(sc_dir) if sc_dir else None)
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return os.path.join(shared_root(spark), "shelfwise", job, uuid.uuid4().hex)


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once as a table in a new run folder and return the table.

    This cuts the lineage like a checkpoint but computes the plan only once
    (an eager ``checkpoint()`` runs it for the count and again for the files).
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Stager:
    """Writes the tables in between of one job, ``DataFrame -> DataFrame``, and removes them at its end."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._written: dict[str, DataFrame] = {}

    def __call__(self, df: DataFrame) -> DataFrame:
        path = run_folder(self.spark, self.name)
        df.write.parquet(path)
        self._written[path] = self.spark.read.parquet(path)
        return self._written[path]

    def done(self, table: DataFrame) -> None:
        """Remove a table that this object returned, once nothing reads it any more."""
        for path in [path for path, written in self._written.items() if written is table]:
            del self._written[path]
            remove(self.spark, path)

    def last(self, df: DataFrame) -> DataFrame:
        """Write the job's result, remove every table that this object wrote before, and return the result."""
        before, self._written = self._written, {}
        result = self(df)
        for path in before:
            remove(self.spark, path)
        return result


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stager(spark: SparkSession, name: str) -> Stager:
    """A ``DataFrame -> DataFrame`` that materialises under ``name``."""
    return Stager(spark, name)
