"""Technical indicators of a price series: moving averages and relative strength."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMA_LENGTH, WMA_LENGTH, RSI_LENGTH = 9, 45, 14


class _Series:
    """The indicators of one pair, computed piece by piece in time order."""

    def __init__(self):
        self.seen = 0
        self.ema = None
        self.closes = np.empty(0)  # the latest ones, as many as the next piece needs
        self.gain = self.loss = 0.0

    def _smooth(self, start: float, moves: np.ndarray) -> np.ndarray:
        """Wilder's average: the mean of the first moves, then each new one counts 1 / RSI_LENGTH."""
        first = max(0, RSI_LENGTH + 1 - self.seen)
        summed = accumulate(moves[:first] / RSI_LENGTH, initial=start)
        *opening, start = summed
        later = accumulate(moves[first:], lambda mean, move: ((RSI_LENGTH - 1) * mean + move) / RSI_LENGTH, initial=start)
        return np.array([*opening, *later])[1:]

    def add(self, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """EMA, WMA and RSI at each of the next closes; NaN where there is none yet."""
        n = len(closes)
        weight = 2 / (EMA_LENGTH + 1)
        start = closes[0] if self.ema is None else weight * closes[0] + (1 - weight) * self.ema
        ema = np.array(list(accumulate(closes[1:], lambda mean, close: weight * close + (1 - weight) * mean, initial=start)))

        known = np.r_[self.closes, closes]
        wma = np.full(n, np.nan)
        if len(known) >= WMA_LENGTH:
            weights = np.arange(1, WMA_LENGTH + 1)
            means = np.lib.stride_tricks.sliding_window_view(known, WMA_LENGTH) @ weights / weights.sum()
            wma[n - len(means):] = means

        moves = np.diff(known[-n - 1:], prepend=known[:1] if not self.seen else [])
        gain, loss = self._smooth(self.gain, np.maximum(moves, 0)), self._smooth(self.loss, np.maximum(-moves, 0))
        both = gain + loss
        ready = (np.arange(self.seen + 1, self.seen + n + 1) > RSI_LENGTH) & (both > 0)
        rsi = np.divide(100 * gain, both, out=np.full(n, np.nan), where=ready)

        self.seen += n
        self.ema, self.gain, self.loss, self.closes = ema[-1], gain[-1], loss[-1], known[1 - WMA_LENGTH:]
        return ema, wma, rsi


def _indicators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Indicators of rows that arrive sorted by pair and time; a pair may span many batches."""
    pair, series = None, _Series()
    for batch in batches:
        names, closes = batch["pair"].to_numpy(), batch["close"].to_numpy()
        parts = []
        for part in np.split(np.arange(len(batch)), np.flatnonzero(names[1:] != names[:-1]) + 1):
            if len(part):
                if names[part[0]] != pair:
                    pair, series = names[part[0]], _Series()
                parts.append(series.add(closes[part]))
        if parts:
            ema, wma, rsi = (np.concatenate(column) for column in zip(*parts))
            yield batch.assign(ema_9=ema, wma_45=wma, rsi_14=rsi)


def technical_indicators(candles: DataFrame) -> DataFrame:
    """EMA over 9, WMA over 45 and RSI over 14 closes, at each candle of a pair.

    ``candles`` has one row per pair and open_time; those without a close are left out, and
    gaps in time are not filled. Each average builds on the one before, so a pair's candles
    pass through one task in order, half a million a year at most. They stream: a task holds
    one batch, whatever the length of the history.
    """
    closes = candles.where("close is not null").select("pair", F.unix_micros("open_time").alias("micros"), "close")
    return (closes.repartition("pair").sortWithinPartitions("pair", "micros")
            .mapInPandas(_indicators, "pair string, micros long, close double, "
                                      "ema_9 double, wma_45 double, rsi_14 double")
            .select("pair", F.timestamp_micros("micros").alias("open_time"), "close", "ema_9", "wma_45", "rsi_14"))
