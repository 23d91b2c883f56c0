"""Scans of the landed tables and of the listing responses."""

from candlebridge.sources.tables import Landed, LANDED_TABLES
from candlebridge.sources.listings import scan_instruments, scan_markets, listing_ingest, listing_response_report
from candlebridge.sources.candles import scan_intraday_candles, scan_daily_candles
from candlebridge.sources.trades import scan_trades_a, scan_trades_b

__all__ = [
    "Landed",
    "LANDED_TABLES",
    "scan_instruments",
    "scan_markets",
    "listing_ingest",
    "listing_response_report",
    "scan_intraday_candles",
    "scan_daily_candles",
    "scan_trades_a",
    "scan_trades_b",
]
