"""A keyed table stored as numbered versions on shared storage.

Every write creates the next version folder; readers read the newest
committed version, and earlier versions stay readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courierflow.sources.store import exists


class VersionedTable:
    """Versions live in `<path>/v=<n>`."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def _version_path(self, n: int) -> str:
        return f"{self.path}/v={n:06d}"

    def latest_version(self) -> int | None:
        """Newest committed version number, probing upward from the first."""
        n = None
        while exists(self.spark, self._version_path(0 if n is None else n + 1)):
            n = 0 if n is None else n + 1
        return n

    def read(self, version: int | None = None) -> DataFrame:
        """A version of the table, the newest by default."""
        n = self.latest_version() if version is None else version
        if n is None:
            raise FileNotFoundError(f"no version of {self.path} yet")
        return self.spark.read.parquet(self._version_path(n))

    def write(self, df: DataFrame) -> int:
        """Write `df` as the next version; returns its number."""
        current = self.latest_version()
        n = 0 if current is None else current + 1
        df.write.mode("overwrite").parquet(self._version_path(n))
        return n
