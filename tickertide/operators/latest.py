"""Latest-value tables: the net effect of upserting records in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["broker_time", "partition", "offset"]


def latest_by_key(df: DataFrame, key: str | list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` (and ``order`` columns) of the row greatest in ``order``.

    One hash aggregate with a struct ordering key; partial aggregation keeps
    one row per key per task, so a hot key does not pile up in one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_struct = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in dict.fromkeys(values + order)])
    return (df.groupBy(*keys).agg(F.max_by(payload, order_struct).alias("_last"))
            .select(*keys, "_last.*"))
