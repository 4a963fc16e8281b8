"""Versioned tables on plain Parquet, written once per micro-batch.

Each version lives in ``<path>/v=<version>/a=<attempt>/``; an attempt is
complete when Spark's ``_SUCCESS`` marker is present. Readers take the newest
complete attempt of a version, so a batch that failed half-way is invisible,
and a replayed batch whose version is complete is skipped. Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A table written as numbered versions, each exactly once, read by its newest complete version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs_list(self, path: str) -> list:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        return [(s.getPath().getName(), s.getPath().toString(), s.isDirectory()) for s in fs.listStatus(p)]

    def _complete_attempt(self, version_path: str) -> str | None:
        done = []
        for name, full, is_dir in self._fs_list(version_path):
            if is_dir and name.startswith("a="):
                if any(n == "_SUCCESS" for n, _, _ in self._fs_list(full)):
                    done.append(full)
        return sorted(done)[0] if done else None

    def _version_names(self) -> list[tuple[int, str]]:
        """All version folders (complete or not), newest first, from one listing."""
        out = [(int(name[2:]), full) for name, full, is_dir in self._fs_list(self.path)
               if is_dir and name.startswith("v=")]
        return sorted(out, reverse=True)

    def versions(self) -> dict[int, str]:
        """Complete versions and the folder holding each."""
        out = {}
        for v, full in self._version_names():
            attempt = self._complete_attempt(full)
            if attempt:
                out[v] = attempt
        return out

    def complete_between(self, lo: int, hi: int) -> dict[int, str]:
        """Complete versions v with lo < v <= hi; only those versions are inspected."""
        out = {}
        for v, full in self._version_names():
            if lo < v <= hi:
                attempt = self._complete_attempt(full)
                if attempt:
                    out[v] = attempt
        return out

    def newest_at_or_before(self, version: int) -> tuple[int, str] | None:
        """The newest complete version not after ``version``, checking from the newest down."""
        for v, full in self._version_names():
            if v <= version:
                attempt = self._complete_attempt(full)
                if attempt:
                    return v, attempt
        return None

    def has(self, version: int) -> bool:
        """Whether ``version`` has a complete attempt."""
        return self._complete_attempt(f"{self.path}/v={version:012d}") is not None

    def write(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as ``version`` unless that version is already complete."""
        if self.has(version):
            return False
        df.write.mode("errorifexists").parquet(f"{self.path}/v={version:012d}/a={uuid.uuid4().hex}")
        return True

    def empty(self) -> DataFrame:
        """An empty table with this table's schema."""
        return self.spark.createDataFrame([], self.schema)

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest complete version (older than ``before`` if given), or an empty table."""
        for v, full in self._version_names():
            if before is not None and v >= before:
                continue
            attempt = self._complete_attempt(full)
            if attempt:
                return self.spark.read.schema(self.schema).parquet(attempt)
        return self.empty()

    def all_versions(self, upto: int | None = None) -> DataFrame:
        """Every complete version (up to ``upto`` inclusive), unioned."""
        paths = [p for v, p in sorted(self.versions().items()) if upto is None or v <= upto]
        if not paths:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(*paths)
