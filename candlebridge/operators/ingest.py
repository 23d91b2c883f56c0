"""Ingest: one current version per bar, candle and trade.

Pages and daily refreshes overlap, so one bar is landed by several requests,
sometimes while it was still open.  The version fetched last wins; the
ordering key is ``(requested_at, request_id)`` from the request log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.functions import (
    DECIMAL_PATTERN,
    epoch_ms_to_ts,
    fetch_order,
    fetch_time,
    is_decimal_text,
    iso_to_ts,
    parse_decimal,
    session_day,
    symbol_key,
)
from candlebridge.session import partitions_for
from candlebridge.sources.candles import VALUE_COLUMNS, scan_intraday_candles

def _fetch():
    """The order of fetches: request time, then request id."""
    return F.struct("requested_at", "request_id")


def _fetch_order(rows: DataFrame, request_times: DataFrame) -> DataFrame:
    """Attach the fetch time of each landed row's request.  Rows whose request
    is missing from the log are kept and order before every known fetch."""
    return rows.join(request_times, "request_id", "left")


def intraday_bar_ingest(
    bars: DataFrame,
    request_times: DataFrame,
    offset_hours: int = 16,
    bar_hours: int = 4,
) -> DataFrame:
    """Venue a's bar table: one row per (symbol, open_time), latest fetch wins.

    ``versions`` counts the distinct value tuples landed for the bar (nulls
    equal); ``is_final`` tells whether the kept fetch came after the bar closed.
    Both levels are hash aggregations: the fetch order is one decimal key and
    each value is picked with its own ``max_by``.
    """
    scanned = _fetch_order(scan_intraday_candles(bars), request_times).withColumn(
        "fetch", fetch_order("requested_at", "request_id")
    )
    # First level: one row per distinct landed version, with its latest fetch.
    # Partial aggregation collapses overlapping pages before the shuffle.
    versions = scanned.groupBy("symbol", "open_time", *VALUE_COLUMNS).agg(
        F.max("fetch").alias("fetch")
    )
    bars_now = versions.groupBy("symbol", "open_time").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.max_by(c, "fetch").alias(c) for c in VALUE_COLUMNS],
        F.max("fetch").alias("fetch"),
    )
    return bars_now.select(
        "symbol",
        symbol_key("symbol", "/").alias("key"),
        "open_time",
        session_day("open_time", offset_hours).alias("session_day"),
        *VALUE_COLUMNS,
        F.coalesce(
            fetch_time("fetch")
            >= F.timestamp_add("HOUR", F.lit(bar_hours), F.col("open_time")),
            F.lit(False),
        ).alias("is_final"),
        "versions",
    )


def daily_candle_ingest(candles: DataFrame, request_times: DataFrame) -> DataFrame:
    """Venue b's candle table: one row per (instrument_id, candle_ts).

    Values are parsed from the kept row's text; text that is not a plain
    decimal number becomes null and is counted in ``bad_values``.  Texts are
    parsed before the aggregation so every picked value is fixed-width and
    the aggregation stays hash-based.
    """
    bad = sum(
        (
            F.when(F.col(c).isNotNull() & ~is_decimal_text(c, DECIMAL_PATTERN), 1).otherwise(0)
            for c in VALUE_COLUMNS
        ),
        F.lit(0),
    )
    rows = _fetch_order(
        candles.select(
            "request_id",
            "instrument_id",
            iso_to_ts("candle_time").alias("candle_ts"),
            *[parse_decimal(c).alias(c) for c in VALUE_COLUMNS],
            bad.cast("int").alias("bad_values"),
        ),
        request_times,
    ).withColumn("fetch", fetch_order("requested_at", "request_id"))
    kept = rows.groupBy("instrument_id", "candle_ts").agg(
        *[F.max_by(c, "fetch").alias(c) for c in (*VALUE_COLUMNS, "bad_values")],
        F.max("fetch").alias("fetch"),
    )
    return kept.select(
        "instrument_id",
        symbol_key("instrument_id", "-").alias("key"),
        "candle_ts",
        F.to_date("candle_ts").alias("session_day"),
        *VALUE_COLUMNS,
        F.coalesce(
            fetch_time("fetch") >= F.timestamp_add("HOUR", F.lit(24), F.col("candle_ts")),
            F.lit(False),
        ).alias("is_final"),
        "bad_values",
    )


def trade_rows(venue_a_trades: DataFrame, venue_b_trades: DataFrame) -> DataFrame:
    """Both venues' landed trade rows in one shape, one row per landed row."""
    a = venue_a_trades.select(
        F.lit("a").alias("venue"),
        "request_id",
        "symbol",
        F.col("trade_id").cast("string").alias("trade_id"),
        epoch_ms_to_ts("trade_time_ms").alias("ts"),
        parse_decimal("price").alias("price"),
        parse_decimal("qty").alias("size"),
        parse_decimal("quote_qty").alias("quote_size"),
        F.when(F.col("is_buyer_maker"), "sell")
        .when(~F.col("is_buyer_maker"), "buy")
        .alias("side"),
    )
    b_price, b_size = parse_decimal("price"), parse_decimal("size")
    b = venue_b_trades.select(
        F.lit("b").alias("venue"),
        "request_id",
        F.col("instrument_id").alias("symbol"),
        "trade_id",
        iso_to_ts("trade_time").alias("ts"),
        b_price.alias("price"),
        b_size.alias("size"),
        (b_price * b_size).alias("quote_size"),
        "side",
    )
    return a.unionByName(b)


TRADE_VALUES = ("ts", "price", "size", "quote_size", "side")


def trade_ingest(
    venue_a_trades: DataFrame, venue_b_trades: DataFrame, request_times: DataFrame
) -> DataFrame:
    """One row per (venue, symbol, trade_id) however many snapshots hold it.

    The rows are clustered once by the trade's identity, so deduplicating the
    copies of one request and merging the snapshots share a single shuffle.
    The hottest pair spreads over many tasks because trade_id is in the key.
    """
    landed = trade_rows(venue_a_trades, venue_b_trades)
    rows = _fetch_order(landed, request_times)
    per_request = (
        rows.repartition(partitions_for(landed), "venue", "symbol", "trade_id")
        .groupBy("venue", "symbol", "trade_id", "request_id")
        .agg(
            F.any_value(F.struct(*TRADE_VALUES)).alias("t"),
            F.any_value("requested_at").alias("requested_at"),
        )
    )
    merged = per_request.groupBy("venue", "symbol", "trade_id").agg(
        F.max_by("t", _fetch()).alias("t"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min("request_id").alias("first_request"),
    )
    return merged.select(
        "venue",
        "symbol",
        symbol_key("symbol", "-").alias("key"),
        "trade_id",
        *[F.col(f"t.{c}").alias(c) for c in TRADE_VALUES],
        "snapshots",
        "first_request",
    )
