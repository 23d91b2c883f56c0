"""Daily candles from 4-hour bars, and calendar gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.functions import symbol_key


def resample_ohlcv(bar_table: DataFrame, separator: str = "/") -> DataFrame:
    """Roll bars up to one candle per (symbol, session_day).

    First non-null open, last non-null close, extreme high and low, summed
    volume (0 when none).  ``min_by``/``max_by`` with a guarded ordering key
    skip missing prices and run as hash aggregation with map-side combining.
    """
    ts = F.col("open_time")
    daily = bar_table.groupBy("symbol", "session_day").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), ts)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), ts)).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return daily.select(
        "symbol",
        symbol_key("symbol", separator).alias("key"),
        "session_day",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "bars",
    )


def fill_calendar(daily: DataFrame) -> DataFrame:
    """Add a row for every empty day inside each symbol's first..last range,
    with null prices, volume 0 and bars 0.

    The calendar is built from one tiny per-symbol aggregate and joined to the
    candles on (symbol, session_day); its size is days x symbols, bounded by
    the calendar rather than by the data volume.
    """
    span = daily.groupBy("symbol").agg(
        F.min("session_day").alias("first"), F.max("session_day").alias("last")
    )
    calendar = span.select(
        "symbol",
        F.explode(
            F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))
        ).alias("session_day"),
    )
    filled = calendar.join(daily, ["symbol", "session_day"], "left")
    return filled.select(
        "symbol",
        F.coalesce("key", symbol_key("symbol", "/")).alias("key"),
        "session_day",
        "open",
        "high",
        "low",
        "close",
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        F.coalesce("bars", F.lit(0).cast("bigint")).alias("bars"),
    )
