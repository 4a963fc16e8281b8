"""Metrics observed while a job runs, without an extra pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# The latest Observation per job name; ``.get`` returns its metrics once the
# job's result has been computed.
observations: dict[str, Observation] = {}


def observe_count(df: DataFrame, name: str, **conditions: Column) -> DataFrame:
    """Count rows meeting each condition as they flow through ``df``."""
    obs = Observation(name)
    observations[name] = obs
    metrics = [F.count_if(c).alias(k) for k, c in conditions.items()] or [F.count("*").alias("rows")]
    return df.observe(obs, *metrics)
