"""Which instruments of the two venues are the same market, judged by price alone."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.functions import symbol_key


def _by_day(histories: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """The closes of all instruments as a day x instrument matrix, NaN where there is none."""
    closes = np.full((len(days), len(histories)), np.nan)
    for i, (own, values) in enumerate(zip(histories["days"], histories["closes"])):
        closes[np.searchsorted(days, own), i] = values
    return closes


def _compare_fn(min_days: int, max_median: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            closes_b = _by_day(b, days := np.unique(np.concatenate([*b["days"]])))
            has_b = ~np.isnan(closes_b)
            for symbol, own, values in zip(a["symbol"], a["days"], a["closes"]):
                own, values = np.asarray(own), np.asarray(values)
                known = np.isin(own, days)
                at, close_a = np.searchsorted(days, own[known]), values[known][:, None]
                close_b, shared = closes_b[at], has_b[at]
                with np.errstate(invalid="ignore", over="ignore"):
                    dev = 2.0 * np.abs(close_a - close_b) / (close_a + close_b)
                    n, near = shared.sum(axis=0), (dev <= max_median).sum(axis=0)
                # A median within the limit takes half of the days.
                for j in np.flatnonzero((n >= min_days) & (2 * near >= n)).tolist():
                    ranked = np.sort(dev[shared[:, j], j])
                    median = 0.5 * ranked[(n[j] - 1) // 2] + 0.5 * ranked[n[j] // 2]
                    if median <= max_median:
                        found.append((symbol, b["symbol"].iat[j], int(n[j]), float(median)))
        return pd.DataFrame(found, columns=["symbol_a", "symbol_b", "days", "median_dev"])

    return compare


def instrument_matches(
    daily_a: DataFrame, daily_b: DataFrame, min_days: int = 30, max_median: float = 0.1, block_size: int = 512
) -> DataFrame:
    """Every two instruments whose daily closes differ by at most ``max_median`` in the median.

    An instrument's closes travel as one row.  Each venue's instruments are
    hashed into blocks of about ``block_size``, and each two blocks are compared
    in one task, which holds a block's closes as a day x instrument matrix.  So
    nothing is shuffled per pair of instruments, however many have similar prices.
    """
    latest = daily_b.groupBy("instrument_id", "session_day").agg(F.max_by("close", "candle_ts").alias("close"))

    def histories(daily: DataFrame, symbol: str) -> DataFrame:
        day = F.struct(F.unix_date("session_day").alias("day"), "close")
        # One close per day, so a history is bounded by the calendar.
        closes = daily.where("close > 0 and session_day is not null").groupBy(F.col(symbol).alias("symbol")).agg(F.collect_list(day).alias("h"))
        return closes.where("symbol is not null").select("symbol", F.col("h.day").alias("days"), F.col("h.close").alias("closes"))

    def blocks(daily: DataFrame, symbol: str):
        return daily.agg(F.greatest(F.ceil(F.countDistinct(symbol) / block_size), F.lit(1)).cast("int")).scalar()

    a, b = histories(daily_a, "symbol"), histories(latest, "instrument_id")
    blocks_a, blocks_b = blocks(daily_a, "symbol"), blocks(daily_b, "instrument_id")

    def dealt(rows: DataFrame, own: str, other: str):
        rows = rows.withColumns({"blocks_a": blocks_a, "blocks_b": blocks_b})
        rows = rows.withColumn(own, F.pmod(F.xxhash64("symbol"), f"blocks_{own[-1]}").cast("int"))
        every = F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other[-1]}") - 1)).alias(other)
        return rows.select("symbol", "days", "closes", own, every).groupBy("block_a", "block_b")

    found = dealt(a, "block_a", "block_b").cogroup(dealt(b, "block_b", "block_a")).applyInPandas(
        _compare_fn(min_days, max_median), "symbol_a string, symbol_b string, days bigint, median_dev double")
    best = [F.col("median_dev") == F.min("median_dev").over(Window.partitionBy(s)) for s in ("symbol_a", "symbol_b")]
    return found.select(
        "symbol_a", "symbol_b", "days", "median_dev", (symbol_key("symbol_a", "/") == symbol_key("symbol_b", "-")).alias("same_key"),
        (best[0] & best[1]).alias("mutual"),
    )
