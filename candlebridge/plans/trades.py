"""Trade jobs over both venues' overlapping trade snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlebridge import sources
from candlebridge.operators import ingest, price_gaps, trades as ops
from candlebridge.session import saved, small_reads
from candlebridge.sources import Landed


def _trades(landed: Landed) -> DataFrame:
    return ingest.trade_ingest(landed.venue_a_trades, landed.venue_b_trades, landed.request_times())


def scan_trades_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue a's landed trades in its own fields, numbers converted."""
    return sources.scan_trades_a(Landed.read(spark, tables_dir).venue_a_trades)


def scan_trades_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue b's landed trades in its own fields, numbers converted."""
    return sources.scan_trades_b(Landed.read(spark, tables_dir).venue_b_trades)


def trade_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write both venues' trades, each trade once, in one shape, and read them back."""
    with small_reads(spark):
        return saved(_trades(Landed.read(spark, tables_dir)), "trades", table_dir)


def latest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest 1,000 trades per pair on venue a and 100 on venue b."""
    return ops.latest_trades(_trades(Landed.read(spark, tables_dir)))


def trade_bars_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles from each venue's distinct trades."""
    return ops.trade_bars_hourly(_trades(Landed.read(spark, tables_dir)))


def trade_vwap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VWAP, volume and trade count per venue, pair and session day."""
    return ops.trade_vwap_daily(_trades(Landed.read(spark, tables_dir)))


def trade_side_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taker buy and sell volume per venue, pair and hour."""
    return ops.trade_side_imbalance(_trades(Landed.read(spark, tables_dir)))


def cross_venue_trade_gap_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly gap between the venues' VWAPs for pairs traded on both."""
    return ops.cross_venue_trade_gap_hourly(_trades(Landed.read(spark, tables_dir)))


def trade_snapshot_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much successive trade snapshots overlap, per venue and pair."""
    landed = Landed.read(spark, tables_dir)
    rows = landed.venue_a_trades.select(
        F.lit("a").alias("venue"), "symbol", "request_id", F.col("trade_id").cast("string").alias("trade_id")
    ).unionByName(
        landed.venue_b_trades.select(
            F.lit("b").alias("venue"), F.col("instrument_id").alias("symbol"), "request_id", "trade_id"
        )
    )
    return ops.trade_snapshot_overlap(rows, landed.request_times())


def trade_candle_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and price range of venue a's trades against its 4-hour bars."""
    landed = Landed.read(spark, tables_dir)
    bars = ingest.intraday_bar_ingest(landed.intraday_bars, landed.request_times())
    return ops.trade_candle_reconciliation(ops.trade_bars_hourly(_trades(landed).where("venue = 'a'")), bars)


def approx_distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trades per venue and landed symbol."""
    landed = Landed.read(spark, tables_dir)
    rows = landed.venue_a_trades.select(
        F.lit("a").alias("venue"), "symbol", F.col("trade_id").cast("string").alias("trade_id")
    ).unionByName(
        landed.venue_b_trades.select(
            F.lit("b").alias("venue"), F.col("instrument_id").alias("symbol"), "trade_id"
        )
    )
    return ops.approx_distinct_trades(rows)


def approx_trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of trade notional."""
    return ops.approx_quantiles(
        _trades(Landed.read(spark, tables_dir)),
        ["venue", "symbol"],
        "quote_size",
        {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99},
    )


def quote_qty_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue a trades whose quoted notional is not price x quantity."""
    landed = Landed.read(spark, tables_dir)
    return ops.quote_qty_check(landed.venue_a_trades, landed.request_times())


def large_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades above twenty times their pair's median notional."""
    notional = _trades(Landed.read(spark, tables_dir)).select("venue", "symbol", "trade_id", "ts", "quote_size")
    # The median takes several passes; they read one written table.
    return ops.large_trades(saved(notional, "notional"))


def trade_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue b's trades against the venue a price in force at their time."""
    priced = ops.with_reference_price(_trades(Landed.read(spark, tables_dir)))
    return ops.abnormal_trade_prices(saved(priced, "priced"))


def trade_price_outside_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue a trades priced outside their final 4-hour bar's range."""
    landed = Landed.read(spark, tables_dir)
    bars = ingest.intraday_bar_ingest(landed.intraday_bars, landed.request_times())
    return ops.trade_price_outside_candle(_trades(landed), bars)


def trade_coverage_by_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each 4-hour bar's volume covered by collected trades."""
    landed = Landed.read(spark, tables_dir)
    bars = ingest.intraday_bar_ingest(landed.intraday_bars, landed.request_times())
    return ops.trade_coverage_by_bar(_trades(landed), bars)


def venue_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the venues' one-minute returns at every lag up to ten minutes."""
    return price_gaps.venue_lead_lag(_trades(Landed.read(spark, tables_dir)))


def price_gap_episodes(spark: SparkSession, tables_dir: str, max_age: int = 300, min_gap: float = 0.002) -> DataFrame:
    """Periods in which a pair traded at clearly different prices on the two venues."""
    trades = _trades(Landed.read(spark, tables_dir)).select("venue", "symbol", "key", "trade_id", "ts", "price")
    return price_gaps.price_gap_episodes(saved(trades, "trades"), max_age, min_gap)
