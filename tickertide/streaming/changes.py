"""Latest-change tables kept current from streams.

Upserts are merges by an ordering key (broker time, partition, offset for
messages; fetched_at for landed responses), so the table does not depend on
micro-batch boundaries, and a replayed batch writes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide import schemas
from tickertide.operators import candles, charts, messages
from tickertide.operators.latest import ARRIVAL_ORDER, latest_by_key
from tickertide.operators.tiles import market_tiles
from tickertide.sources import publish
from tickertide.sources.parts import PartTable
from tickertide.sources.snapshots import VersionedTable
from tickertide.streaming.runner import start, upsert_rows

FLAT_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("change", T.DoubleType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
NESTED_TABLE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("token", T.StringType())]
    + [T.StructField(h, T.DoubleType()) for h in schemas.HORIZONS]
    + [T.StructField("broker_time", T.TimestampType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType())])
CANDLE_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("change", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])
HORIZON_TABLE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("token", T.StringType())]
    + [T.StructField(h, T.DoubleType()) for h in schemas.HORIZONS]
    + [T.StructField("fetched_at", T.TimestampType())])


def _upsert_by_order(table: PartTable, key: str, order: list[str], values: list[str], on_change=None):
    """foreachBatch callback: merge the batch's newest rows per key into the table."""
    cols = table.schema.names

    def merge(previous: DataFrame, rows: DataFrame) -> DataFrame:
        return latest_by_key(previous.unionByName(rows), key, order, values).select(*cols)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        """Merge batch ``batch_id``, unless the table has it already."""
        def changed(previous: DataFrame, merged: DataFrame) -> None:
            on_change(merged.join(previous.select(key, *order), [key, *order], "left_anti"), batch_id)

        # One row per key is kept in memory, not the batch.
        upsert_rows(table, latest_by_key(batch.select(*cols), key, order, values).select(*cols), key, batch_id,
                    merge, changed if on_change else None)
    return upsert


def start_flat_upsert(messages_df: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                      trigger: str = "10 seconds"):
    """Latest valid flat change per ticker, in arrival order."""
    valid = messages.valid_flat_changes(messages.parse_flat_changes(messages_df)).select(
        *[f.name for f in FLAT_TABLE.fields])
    table = PartTable(messages_df.sparkSession, table_path, FLAT_TABLE)
    writer = valid.writeStream.outputMode("append").foreachBatch(
        _upsert_by_order(table, "id", ARRIVAL_ORDER, ["change"]))
    return start(writer, checkpoint, available_now, None if available_now else trigger)


def start_nested_upsert(messages_df: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                        trigger: str = "10 seconds"):
    """Latest valid nested change per coin slug, in arrival order."""
    valid = messages.valid_nested_changes(messages.parse_nested_changes(messages_df)).select(
        *[f.name for f in NESTED_TABLE.fields])
    table = PartTable(messages_df.sparkSession, table_path, NESTED_TABLE)
    writer = valid.writeStream.outputMode("append").foreachBatch(
        _upsert_by_order(table, "id", ARRIVAL_ORDER, ["token", *schemas.HORIZONS]))
    return start(writer, checkpoint, available_now, None if available_now else trigger)


MESSAGE_FILE = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType())])


def _publisher(path: str, body_fn):
    """Publish changed rows as JSON messages, once per micro-batch (a replay is skipped)."""
    def publish_changed(changed: DataFrame, batch_id: int) -> None:
        """Write the changed rows of batch ``batch_id`` to the outbox once."""
        outbox = VersionedTable(changed.sparkSession, path, MESSAGE_FILE)
        outbox.write(publish.as_messages(changed, body_fn(), F.col("id")), batch_id)
    return publish_changed


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Every message published by a live change job."""
    return VersionedTable(spark, path, MESSAGE_FILE).all_versions()


def start_live_candle_changes(responses: DataFrame, universe: DataFrame, table_path: str,
                              messages_path: str, checkpoint: str, available_now: bool = True,
                              trigger: str = "15 seconds"):
    """Per universe ticker, the change of its newest usable candle response."""
    pairs = universe.select(F.col("base_asset").alias("id"),
                             F.concat(F.col("base_asset"), F.lit("USDT")).alias("pair"))
    dec = candles.decode_klines(responses.select("pair", "fetched_at", "body"))
    rows = (dec.where(F.col("klines").isNotNull()).join(pairs, "pair", "inner")
            .select("id", candles.response_change(F.col("klines")).alias("change"), "fetched_at"))
    table = PartTable(responses.sparkSession, table_path, CANDLE_TABLE)
    body = _publisher(messages_path, lambda: F.struct("id", "change"))

    def publish_non_null(changed: DataFrame, batch_id: int) -> None:
        """Publish only changes that could be computed."""
        body(changed.where(F.col("change").isNotNull()), batch_id)
    writer = rows.writeStream.outputMode("append").foreachBatch(
        _upsert_by_order(table, "id", ["fetched_at"], ["change"], publish_non_null))
    return start(writer, checkpoint, available_now, trigger)


def start_live_horizon_changes(responses: DataFrame, watch: DataFrame, table_path: str,
                               messages_path: str, checkpoint: str, available_now: bool = True,
                               trigger: str = "60 seconds"):
    """Per watchlist coin, the three changes of its newest chart with a prices array."""
    ids = watch.select("id")
    dec = charts.decode_prices(responses.select("id", "fetched_at", "body"))
    p = charts.numeric_prices(F.col("prices"))
    rows = (dec.where(F.col("prices").isNotNull()).join(ids, "id", "inner")
            .select("id", F.col("id").alias("token"), *charts.horizon_changes(p), "fetched_at"))
    table = PartTable(responses.sparkSession, table_path, HORIZON_TABLE)
    body = _publisher(messages_path, lambda: F.struct("id", F.struct("token", *schemas.HORIZONS).alias("change")))
    writer = rows.writeStream.outputMode("append").foreachBatch(
        _upsert_by_order(table, "id", ["fetched_at"], ["token", *schemas.HORIZONS], body))
    return start(writer, checkpoint, available_now, trigger)


def read_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The newest state of a latest-change table."""
    return PartTable(spark, table_path, schema).read()


def current_tiles(spark: SparkSession, table_path: str, nested: bool = False) -> DataFrame:
    """Market tiles from the newest state of a latest-change table.

    Recomputed from the keyed table on every call, so coins added since the
    last refresh appear too.
    """
    if nested:
        return market_tiles(read_table(spark, table_path, NESTED_TABLE), "change_percent_five_min")
    return market_tiles(read_table(spark, table_path, FLAT_TABLE))
