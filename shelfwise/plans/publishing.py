"""Tables that readers see in whole versions only.

A version is written to a folder of its own, which nobody reads yet. One small
log entry then makes it the current one; Spark moves that single file into place
when it is complete, so a reader finds the old version or the new one and never
parts of both. A stop at any point leaves the version before readable, and the
next publication starts afresh.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ENTRY = "folder string, columns string"


class NotPublished(LookupError):
    """The table has no such version."""


class PublishedTable:
    """A versioned table under ``root``, with one writer at a time and any number of readers.

    ``keep`` versions stay; older ones are removed if this object has written
    them itself, so a reader has until then to finish.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark, self.root, self.keep = spark, root, keep
        self._own: list[tuple[int, str]] = []

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *parts))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _log(self) -> DataFrame | None:
        if not self._files().exists(self._path("log")):
            return None
        return self.spark.read.schema(f"{_ENTRY}, version int").parquet(os.path.join(self.root, "log"))

    def version(self) -> int | None:
        """The current version's number; None before the first."""
        log = self._log()
        return None if log is None else log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """A version of the table, the current one by default."""
        log = self._log()
        found = None if log is None else log.where(F.lit(version is None) | (F.col("version") == F.lit(version))).orderBy(F.desc("version")).first()
        if found is None:
            raise NotPublished(f"{self.root} has no version {version or ''}")
        return self.spark.read.schema(StructType.fromJson(json.loads(found.columns))).parquet(os.path.join(self.root, found.folder))

    def publish(self, table: DataFrame) -> int:
        """Write ``table`` as the next version and make it the current one."""
        version, folder = (self.version() or 0) + 1, os.path.join("versions", uuid.uuid4().hex)
        table.write.parquet(os.path.join(self.root, folder))
        entry = self.spark.createDataFrame([(folder, table.schema.json())], _ENTRY)
        entry.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.root, "log", f"version={version}"))
        self._own.append((version, folder))
        while len(self._own) > self.keep:
            old, folder = self._own.pop(0)
            self._files().delete(self._path("log", f"version={old}"), True)
            self._files().delete(self._path(folder), True)
        return version

    def publish_once(self, table: DataFrame) -> DataFrame:
        """The current version; ``table`` becomes it if there is none yet."""
        if self.version() is None:
            self.publish(table)
        return self.read()
