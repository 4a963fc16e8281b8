"""Tables kept in parts, such as hash buckets or days, of which a change rewrites only those it touches.

A small file, ``newest.json``, says which folder holds each part now. It is replaced in one step
when all new parts are written, so readers see a whole state, and a run that fails half-way changes
nothing. Nothing else is ever overwritten or deleted, and no folder is listed to find the
newest state.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

PART = "part"


class PartTable:
    """A table of named parts under ``path``, each in a Parquet folder of its own."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _file(self, name: str):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), self.spark._jsc.hadoopConfiguration())

    def state(self) -> tuple[int, dict[str, str]]:
        """The newest version (-1 before the first) and the folder of each part, relative to the table's."""
        path, files = self._file("newest.json")
        if not files.util().exists(path):
            return -1, {}
        stream = files.open(path)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        found = json.loads(text)
        return found["version"], found["parts"]

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The whole table, or only the named parts of it."""
        folders = [f"{self.path}/{folder}" for part, folder in self.state()[1].items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, part: Column, version: int, dropped: tuple[str, ...] = ()) -> None:
        """Make ``rows`` the new content of the parts they fall in, and take the ``dropped`` parts away.

        A part that is named in ``dropped`` and gets rows keeps those rows alone.
        """
        written = uuid.uuid4().hex
        self.write_rows(rows.select(*self.schema.names, part.cast("string").alias(PART)), f"{self.path}/{written}")
        folder, files = self._file(written)
        entries = files.util().listStatus(folder)
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        parts = {name: kept for name, kept in self.state()[1].items() if name not in dropped}
        self._point(version, parts | {name.split("=", 1)[1]: f"{written}/{name}" for name in names})

    def write_rows(self, rows: DataFrame, folder: str) -> None:
        """Write rows with their part's name into a new folder."""
        rows.write.partitionBy(PART).parquet(folder)

    def drop(self, dropped: list[str], version: int) -> None:
        """Take parts away without reading them."""
        self._point(version, {name: kept for name, kept in self.state()[1].items() if name not in dropped})

    def _point(self, version: int, parts: dict[str, str]) -> None:
        jvm = self.spark._jvm
        draft, files = self._file(f"newest-{uuid.uuid4().hex}.json")
        flags = jvm.java.util.EnumSet.of(jvm.org.apache.hadoop.fs.CreateFlag.CREATE)
        options = self.spark._sc._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$CreateOpts"), 1)
        options[0] = getattr(jvm.org.apache.hadoop.fs, "Options$CreateOpts").createParent()
        stream = files.create(draft, flags, options)
        stream.write(json.dumps({"version": version, "parts": parts}).encode())
        stream.close()
        renames = self.spark._sc._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
        renames[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
        files.rename(draft, self._file("newest.json")[0], renames)
