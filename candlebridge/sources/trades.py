"""Typed scans of the landed trade snapshots in each venue's own fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.functions import INTEGER_PATTERN, parse_decimal, round_half_even


def scan_trades_a(trades: DataFrame, places: int = 8) -> DataFrame:
    """Venue a's trades: decimal texts to doubles rounded to ``places``."""
    return trades.select(
        "request_id",
        "symbol",
        "trade_id",
        *[
            round_half_even(parse_decimal(c), places).alias(c)
            for c in ("price", "qty", "quote_qty")
        ],
        "trade_time_ms",
        "is_buyer_maker",
        "is_best_match",
    )


def scan_trades_b(trades: DataFrame, places: int = 8) -> DataFrame:
    """Venue b's trades: numeric fields converted, the time kept as text."""
    tid = F.col("trade_id")
    return trades.select(
        "request_id",
        "instrument_id",
        "trade_time",
        F.when(tid.rlike(INTEGER_PATTERN), tid.try_cast("bigint")).alias("trade_id"),
        round_half_even(parse_decimal("price"), places).alias("price"),
        round_half_even(parse_decimal("size"), places).alias("size"),
        "side",
    )
