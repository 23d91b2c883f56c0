"""Listing responses: venue a's market map and venue b's instrument array.

Listing bodies are JSON text in ``api_requests.body``.  They are parsed with
``from_json`` on declared schemas, one response per row, so every date and
every split response is handled by one distributed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.functions import symbol_key

# Fields of one venue b instrument, kept as the text that was sent.
INSTRUMENT_SCHEMA = (
    "array<struct<instrument_id:string, base_currency:string, "
    "quote_currency:string, tick_size:string, state:string>>"
)
# Value of one venue a market, keyed by the market name.
MARKET_SCHEMA = "map<string, struct<base:string, quote:string, active:boolean>>"

SEPARATORS = {"a": "/", "b": "-"}


def _listing_calls(requests: DataFrame, venue: str, endpoint: str) -> DataFrame:
    return requests.where(
        (F.col("venue") == venue)
        & (F.col("endpoint") == endpoint)
        & (F.col("http_status") == 200)
    )


def scan_instruments(requests: DataFrame) -> DataFrame:
    """One row per element of every successful venue b instrument listing."""
    calls = _listing_calls(requests, "b", "instruments").where(
        F.json_array_length("body").isNotNull()
    )
    return (
        calls.select(
            "request_id",
            "requested_at",
            F.explode(F.from_json("body", INSTRUMENT_SCHEMA)).alias("i"),
        )
        .where(F.col("i").isNotNull())
        .select(
            "request_id",
            "requested_at",
            "i.instrument_id",
            "i.base_currency",
            "i.quote_currency",
            "i.tick_size",
            "i.state",
        )
    )


def scan_markets(requests: DataFrame) -> DataFrame:
    """One row per key of every successful venue a market listing."""
    calls = _listing_calls(requests, "a", "markets").where(
        F.json_object_keys("body").isNotNull()
    )
    return calls.select(
        "request_id",
        "requested_at",
        F.explode(F.from_json("body", MARKET_SCHEMA)).alias("market", "m"),
    ).select(
        "request_id",
        "requested_at",
        "market",
        F.col("m.base").alias("base"),
        F.col("m.quote").alias("quote"),
        F.col("m.active").alias("active"),
    )


def _listing_rows(requests: DataFrame) -> DataFrame:
    markets = scan_markets(requests).select(
        F.lit("a").alias("venue"),
        "request_id",
        "requested_at",
        F.col("market").alias("native_symbol"),
        "base",
        "quote",
        "active",
    )
    instruments = scan_instruments(requests).where(
        F.col("instrument_id").isNotNull()
    ).select(
        F.lit("b").alias("venue"),
        "request_id",
        "requested_at",
        F.col("instrument_id").alias("native_symbol"),
        F.col("base_currency").alias("base"),
        F.col("quote_currency").alias("quote"),
        (F.col("state") == "live").alias("active"),
    )
    return markets.unionByName(instruments)


def listing_ingest(requests: DataFrame) -> DataFrame:
    """The listings table: one row per (venue, listing_date, native_symbol).

    A venue's listing on a date is the union of that date's successful
    responses; a symbol in several of them keeps the values of the latest.
    """
    rows = _listing_rows(requests).withColumn(
        "listing_date", F.to_date("requested_at")
    )
    latest = F.struct("requested_at", "request_id")
    return (
        rows.groupBy("venue", "listing_date", "native_symbol")
        .agg(F.max_by(F.struct("base", "quote", "active"), latest).alias("v"))
        .select(
            "venue",
            "listing_date",
            "native_symbol",
            F.when(F.col("venue") == "a", symbol_key("native_symbol", "/"))
            .otherwise(symbol_key("native_symbol", "-"))
            .alias("key"),
            "v.base",
            "v.quote",
            "v.active",
        )
    )


def listing_response_report(requests: DataFrame) -> DataFrame:
    """Per venue and listing date: listing calls, failed calls, and successful
    responses whose body is not JSON of the expected shape."""
    calls = requests.where(
        ((F.col("venue") == "a") & (F.col("endpoint") == "markets"))
        | ((F.col("venue") == "b") & (F.col("endpoint") == "instruments"))
    )
    ok = F.col("http_status") == 200
    parsed = F.when(
        F.col("venue") == "a", F.from_json("body", MARKET_SCHEMA).isNotNull()
    ).otherwise(
        F.json_array_length("body").isNotNull()
        & F.from_json("body", INSTRUMENT_SCHEMA).isNotNull()
    )
    return calls.groupBy("venue", F.to_date("requested_at").alias("listing_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~ok).alias("failed"),
        F.count_if(ok & ~F.coalesce(parsed, F.lit(False))).alias("unparsable"),
    )
