"""Quality jobs: the health of the collection job and of the landed data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlebridge.operators import ingest, quality, quarantine
from candlebridge.session import fresh_dir, saved
from candlebridge.sources import Landed


def _landed_tables(landed: Landed) -> dict[str, DataFrame]:
    return {
        "intraday_bars": landed.intraday_bars,
        "daily_candles": landed.daily_candles,
        "venue_a_trades": landed.venue_a_trades,
        "venue_b_trades": landed.venue_b_trades,
    }


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing bars inside each market's history on both venues."""
    landed = Landed.read(spark, tables_dir)
    return quality.candle_gaps(landed.intraday_bars, landed.daily_candles)


def candle_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars landed with more than one set of values."""
    landed = Landed.read(spark, tables_dir)
    return quality.candle_revisions(landed.intraday_bars, landed.daily_candles, landed.request_times())


def candle_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and venue counts of dirty candles."""
    landed = Landed.read(spark, tables_dir)
    bars = ingest.intraday_bar_ingest(landed.intraday_bars, landed.request_times())
    candles = ingest.daily_candle_ingest(landed.daily_candles, landed.request_times())
    return quality.candle_quality_summary(bars, candles)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred numeric type of each landed text column."""
    return quality.coerce_numeric(_landed_tables(Landed.read(spark, tables_dir)))


def request_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of the collection job per venue and endpoint."""
    landed = Landed.read(spark, tables_dir)
    per_request = quality.landed_rows_per_request(_landed_tables(landed))
    return quality.request_health(landed.requests, per_request)


def lost_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed calls never retried successfully."""
    return quality.lost_fetches(Landed.read(spark, tables_dir).requests)


def landing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose rows were landed more than once."""
    return quality.landing_duplicates(_landed_tables(Landed.read(spark, tables_dir)))


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose landed rows differ from the reported count."""
    landed = Landed.read(spark, tables_dir)
    per_request = quality.landed_rows_per_request(_landed_tables(landed))
    return quality.row_count_check(landed.requests, per_request)


def landing_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part the landed candles and trades into clean tables and rejected rows, and list what is wrong with those.

    Writes ``clean/TABLE`` with the columns as landed and ``rejected/TABLE``
    with ``reasons`` beside them, below ``out_dir``.  Each distinct landed row
    is in one of the two.
    """
    landed, out, found = Landed.read(spark, tables_dir), out_dir or fresh_dir(spark, "quarantine"), []
    for name, rows in _landed_tables(landed).items():
        table = quarantine.TABLES[name]
        judged = saved(quarantine.with_reasons(rows, landed.requests, table), "judged")
        judged.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out}/clean/{name}")
        rejected = saved(judged.where(F.size("reasons") > 0), name, f"{out}/rejected/{name}")
        found.append(rejected.select(
            F.lit(name).alias("table_name"), "request_id", F.col(table.symbol).alias("symbol"),
            F.col(table.item).cast("string").alias("item"), F.explode("reasons").alias("reason")))
    return reduce(DataFrame.unionByName, found)
