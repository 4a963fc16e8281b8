"""A reproducible shuffle of a table into shards, with computable places.

Rows are numbered 0 to n-1 and a keyed permutation of that range gives each row its
place in the shuffled order. Place p lies in shard p mod k at slot p div k, so a
loader can compute where any row went, and which row lies at any place, without an
index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
BUCKETS = 4096


def _mix(half: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser: each bit of ``half`` and ``key`` changes about half of the result's bits."""
    with np.errstate(over="ignore"):
        x = half + np.uint64(key)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """A permutation of 0 to n-1, fixed by ``seed``, at the given numbers.

    A balanced Feistel network permutes the smallest range 4^b that holds n numbers.
    Results of n or more are permuted again (cycle walking) until they fall inside,
    which takes under four turns on average and keeps the map one to one.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [int(k) for k in np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS)]

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        return (left << half) | right

    out = network(np.asarray(numbers).astype(np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def number_rows(rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``row_number``, 0 to n-1 without gaps, decided by the rows and not by their layout.

    Rows are ranked by ``key`` and then by all other columns within hash buckets of
    ``key``; running totals of the buckets' counts, a table of ``buckets`` rows at most,
    shift each bucket's ranks behind the earlier ones. Equal rows get neighbouring numbers.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    rank = Window.partitionBy("_bucket").orderBy(key, *[c for c in rows.columns if c != key])
    return bucketed.withColumn("_rank", F.row_number().over(rank) - 1) \
        .join(shifts, "_bucket") \
        .withColumn("row_number", F.col("_rank") + F.col("_shift")) \
        .drop("_bucket", "_rank", "_shift")


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Deal the rows over ``shards`` shards in shuffled order.

    Adds ``row_number``, ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard);
    columns of these names are replaced. Shard sizes differ by one row at most. All columns
    must be sortable: pass ids and digests, and join texts to the result. Null keys are
    numbered like any other; an empty table gives an empty result.
    """
    numbered = number_rows(rows.drop("row_number", "shard", "slot"), key)
    n = rows.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    return numbered.withColumn("_place", place("row_number")) \
        .withColumn("shard", (F.col("_place") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long")) \
        .drop("_place")
