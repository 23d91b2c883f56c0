"""Typed scans of the landed candle tables, keeping every landed row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.functions import epoch_ms_to_ts, iso_to_ts, nan_to_null, parse_decimal

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def scan_intraday_candles(bars: DataFrame) -> DataFrame:
    """Venue a's 4-hour bars with a UTC ``open_time``; NaN becomes null."""
    return bars.select(
        "request_id",
        "symbol",
        epoch_ms_to_ts("open_time_ms").alias("open_time"),
        *[nan_to_null(c).alias(c) for c in VALUE_COLUMNS],
    )


def scan_daily_candles(candles: DataFrame) -> DataFrame:
    """Venue b's daily candles parsed from text; non-decimal text is null."""
    return candles.select(
        "request_id",
        "instrument_id",
        iso_to_ts("candle_time").alias("candle_ts"),
        *[parse_decimal(c).alias(c) for c in VALUE_COLUMNS],
    )
