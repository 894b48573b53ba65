"""A table that is replaced in one step.

Every version is a Parquet folder of its own below the table's path. Spark marks a
folder as complete when all its files are in place, and readers take the newest complete
version. So a load that stops half-way changes nothing for them, and the next one starts
from the version before. Old versions stay until whoever owns the path removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self, pattern: str) -> list[int]:
        found = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version-*{pattern}")
        files = found.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [int(s.getPath().toString().split("/version-")[-1].split("/")[0]) for s in files.globStatus(found) or []]

    def read(self) -> DataFrame | None:
        """The newest complete version; None before the first one."""
        complete = self._versions("/_SUCCESS")
        return self.spark.read.parquet(f"{self.path}/version-{max(complete):09d}") if complete else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write a new version, which may be made from the current one, and read it back.

        Two loads at once cannot both succeed: they would write the same folder."""
        number = max(self._versions(""), default=0) + 1
        rows.write.mode("error").parquet(f"{self.path}/version-{number:09d}")
        return self.read()
