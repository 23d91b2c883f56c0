"""Listing jobs: parsed listings, common pairs, collisions and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlebridge.operators import symbols
from candlebridge.session import saved
from candlebridge.sources import Landed
from candlebridge import sources


def scan_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue b's instrument listings, one row per instrument per response."""
    return sources.scan_instruments(Landed.read(spark, tables_dir).requests)


def scan_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue a's market listings, one row per market per response."""
    return sources.scan_markets(Landed.read(spark, tables_dir).requests)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.listing_ingest(Landed.read(spark, tables_dir).requests)


def listing_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write both venues' listings by venue, date and native name, and read them back."""
    return saved(_listings(spark, tables_dir), "listings", table_dir)


def common_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs listed on both venues on their latest listing dates."""
    return symbols.common_symbols(_listings(spark, tables_dir))


def symbol_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys standing for several native names on one venue."""
    return symbols.symbol_collisions(_listings(spark, tables_dir))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additions, removals and status changes between listing dates."""
    return symbols.listing_changes(_listings(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals per listed symbol and venue."""
    return symbols.listing_history(_listings(spark, tables_dir))


def unlisted_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with data but no listing, and listed keys without data."""
    landed = Landed.read(spark, tables_dir)
    return symbols.unlisted_data(
        sources.listing_ingest(landed.requests),
        landed.intraday_bars,
        landed.daily_candles,
        landed.venue_a_trades,
        landed.venue_b_trades,
    )


def sample_pairs(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k common pairs drawn reproducibly from a seed."""
    return symbols.draw_pairs(common_symbols(spark, tables_dir), k, seed)


def listing_response_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue and listing date: listing calls, failed calls and successful
    responses whose body is not JSON of the expected shape."""
    return sources.listing_response_report(Landed.read(spark, tables_dir).requests)
