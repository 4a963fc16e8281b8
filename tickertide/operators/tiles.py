"""Market tiles for the dashboard and packing of small results into arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def market_tiles(latest: DataFrame, change_col: str = "change") -> DataFrame:
    """coin, change, signed size = change * 100, colour green when change > 0 else red."""
    change = F.col(change_col)
    return (latest.where(F.col("id").isNotNull() & (F.col("id") != "") & change.isNotNull())
            .select(F.col("id").alias("coin"), change.alias("change"),
                    (change * F.lit(100.0)).alias("size"),
                    F.when(change > 0, F.lit("green")).otherwise(F.lit("red")).alias("color")))


def percent_label(value):
    """Two decimals and a percent sign, rounded half away from zero on the decimal value."""
    rounded = F.round(value.try_cast("decimal(38,18)"), 2).cast("decimal(38,2)")
    sign = F.when((value < 0) & (rounded == 0), F.lit("-")).otherwise(F.lit(""))
    # Values of 1e20 and more don't fit the decimal type; they have no decimals to round either.
    return F.coalesce(F.concat(sign, rounded.cast("string"), F.lit("%")), F.format_string("%.2f%%", value))


def _field(name: str):
    return lambda r: r[name]


def to_payload(df: DataFrame, order: list, columns: dict[str, str]) -> DataFrame:
    """One row of aligned arrays, ordered by ``order``; an empty input gives empty arrays.

    ``columns`` maps output array names to input columns. Only small results
    (a top-k, one row per coin) are packed this way.
    """
    keys = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    values = [F.col(c).alias(f"_v{j}") for j, c in enumerate(columns.values())]
    packed = df.agg(F.sort_array(F.collect_list(F.struct(*keys, *values))).alias("rows"))
    return packed.select(*[F.transform("rows", _field(f"_v{j}")).alias(out)
                           for j, out in enumerate(columns)])
