"""The coin dimension as a CSV file (id, symbol, name, market_cap_rank)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.sources import csv_files


def load_coins(spark: SparkSession, path: str) -> DataFrame:
    """Read a coin list, one CSV file with a header, into the coin dimension.

    ``pos`` is each record's place in the file, from 0. A file with line breaks inside quotes
    is read as one split, so rows are numbered in file order. A rank that is no number is null.
    """
    fields = [T.StructField(name, T.StringType()) for name in ("id", "symbol", "name", "market_cap_rank")]
    return csv_files.read_csv(spark, path, T.StructType(fields)).select(
        F.monotonically_increasing_id().cast("int").alias("pos"), "id", "symbol", "name",
        F.col("market_cap_rank").try_cast("int").alias("market_cap_rank"))
