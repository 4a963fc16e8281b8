"""CSV files that read back exactly as written.

Options: every field quoted, quotes escaped by doubling, nulls written as
\\N (so an empty string stays distinct from null), no white-space trimming,
and multi-line records on read so embedded newlines survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_TOKEN = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def escape_null_text(df: DataFrame) -> DataFrame:
    """Keep a text that looks like the null token apart from null, by one more backslash."""
    return df.select(*[F.regexp_replace(f.name, r"^(\\+N)\z", r"\\$1").alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def _unescape_null_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.regexp_replace(f.name, r"^\\(\\+N)\z", "$1").alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header under ``path``.

    By default an existing ``path`` is an error; pass ``mode='overwrite'``
    only for a folder the caller owns and means to replace.
    """
    escape_null_text(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Read CSV written by ``write_csv``; types are inferred only when no schema is given."""
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return _unescape_null_text(reader.csv(path))


def read_latin1_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Latin-1 CSV with a header, keeping only rows with the expected field count.

    A spare trailing column is added to the schema: over-long lines fill it
    and are dropped; short lines are padded with nulls and kept.
    """
    spare = StructType(list(schema.fields) + [StructField("_spare", StringType())])
    df = (spark.read.option("header", "true").option("encoding", "ISO-8859-1")
          .option("multiLine", "false").option("mode", "PERMISSIVE").schema(spare).csv(path))
    return df.where(F.col("_spare").isNull()).drop("_spare")
