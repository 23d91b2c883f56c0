"""Candle jobs: ingest, daily roll-up, alignment, scoring and repair."""

from __future__ import annotations

import datetime as dt
from copy import copy
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlebridge.operators import align, anomalies, backtest, ingest, matching, quality, resample, stats, symbols
from candlebridge.operators import trades as trade_ops
from candlebridge import sources
from candlebridge.functions import differs, iso_to_ts, relative_deviation
from candlebridge.session import saved
from candlebridge.sources import Landed, listing_ingest as _listing_ingest


class CandleInputs:
    """The derived tables most candle jobs share, built lazily from one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.landed = Landed.read(spark, tables_dir)
        self.chosen: DataFrame | None = None

    def of_pairs(self, chosen: DataFrame) -> CandleInputs:
        """The same inputs with the candles of the chosen pairs alone.

        Other symbols go before any deduplication, alignment or scoring."""
        only = copy(self)
        only.chosen = chosen.select("symbol_a", "symbol_b").distinct()
        bars, candles = self.landed.intraday_bars, self.landed.daily_candles
        only.landed = replace(
            self.landed,
            intraday_bars=bars.join(only.chosen.withColumnRenamed("symbol_a", "symbol"), "symbol", "left_semi"),
            daily_candles=candles.join(only.chosen.withColumnRenamed("symbol_b", "instrument_id"), "instrument_id", "left_semi"),
        )
        return only

    def between(self, start: dt.datetime | None, end: dt.datetime | None) -> CandleInputs:
        """The same inputs with the candles that begin in ``start <= time < end``
        (UTC); None sets no bound.  Landed rows outside are not read further."""
        only, bars, candles = copy(self), self.landed.intraday_bars, self.landed.daily_candles
        for bound, later in ((start, True), (end, False)):
            if bound is None:
                continue
            # Whole milliseconds, rounded up: no bar begins between two of them.
            ms = -((dt.datetime(1970, 1, 1) - bound) // dt.timedelta(milliseconds=1))
            time = F.lit(bound.isoformat()).cast("timestamp_ntz")
            bar, candle = F.col("open_time_ms") >= ms, iso_to_ts("candle_time") >= time
            bars, candles = bars.where(bar if later else ~bar), candles.where(candle if later else ~candle)
        only.landed = replace(self.landed, intraday_bars=bars, daily_candles=candles)
        return only

    def fetched_by(self, cutoff: dt.datetime) -> CandleInputs:
        """The same inputs as they were at ``cutoff`` (UTC): without later calls
        and the rows that those landed."""
        only, time = copy(self), F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        later = self.landed.requests.where(F.col("requested_at") > time).select("request_id")
        only.landed = replace(
            self.landed,
            requests=self.landed.requests.where(F.col("requested_at") <= time),
            intraday_bars=self.landed.intraday_bars.join(later, "request_id", "left_anti"),
            daily_candles=self.landed.daily_candles.join(later, "request_id", "left_anti"),
        )
        return only

    def listings(self) -> DataFrame:
        return _listing_ingest(self.landed.requests)

    def pairs(self) -> DataFrame:
        pairs = symbols.common_symbols(self.listings())
        return pairs if self.chosen is None else pairs.join(self.chosen, ["symbol_a", "symbol_b"], "left_semi")

    def bars(self) -> DataFrame:
        return ingest.intraday_bar_ingest(
            self.landed.intraday_bars, self.landed.request_times()
        )

    def daily_a(self) -> DataFrame:
        return resample.resample_ohlcv(self.bars())

    def filled_a(self) -> DataFrame:
        return resample.fill_calendar(self.daily_a())

    def daily_b(self) -> DataFrame:
        return ingest.daily_candle_ingest(
            self.landed.daily_candles, self.landed.request_times()
        )

    def merged(self) -> DataFrame:
        return align.merged_candles(self.pairs(), self.filled_a(), self.daily_b())


def intraday_bar_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write venue a's bar table, the latest fetched version of each bar, and read it back."""
    return saved(CandleInputs(spark, tables_dir).bars(), "bars", table_dir)


def daily_candle_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write venue b's candle table, parsed from text, latest fetch of each candle, and read it back."""
    return saved(CandleInputs(spark, tables_dir).daily_b(), "candles", table_dir)


def resample_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue a's daily candles on the 16:00 UTC session day."""
    return CandleInputs(spark, tables_dir).daily_a()


def fill_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue a's daily candles with empty days filled in."""
    return CandleInputs(spark, tables_dir).filled_a()


def merged_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned daily candles of both venues for every common pair."""
    return CandleInputs(spark, tables_dir).merged()


def merged_candles_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full daily history of both venues per pair, without gate or repair."""
    inputs = CandleInputs(spark, tables_dir)
    return align.merged_candles_outer(inputs.pairs(), inputs.daily_a(), inputs.daily_b())


def deviation_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative deviation per price field and its z-score over each pair."""
    scored = anomalies.deviation_zscore(CandleInputs(spark, tables_dir).merged())
    return scored.select(
        *align.PAIR_COLS,
        "day",
        *[f"dev_{f}" for f in align.PRICES],
        *[f"z_{f}" for f in align.PRICES],
    )


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which venue b disagrees abnormally with venue a."""
    return anomalies.flag_outliers(CandleInputs(spark, tables_dir).merged())


def smooth_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored, repaired and head-trimmed aligned candles of every pair."""
    return anomalies.smooth_anomalies(CandleInputs(spark, tables_dir).merged())


def repaired_daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired candles of every pair with more than 366 aligned days."""
    return anomalies.repaired_daily_candles(CandleInputs(spark, tables_dir).merged())


def repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every venue b price the repair changes."""
    return anomalies.repair_audit(CandleInputs(spark, tables_dir).merged())


def post_repair_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired venue b candles whose prices no longer form a range."""
    smoothed = anomalies.smooth_anomalies(CandleInputs(spark, tables_dir).merged())
    return anomalies.post_repair_range_violations(smoothed)


def history_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned days per common pair and its eligibility."""
    inputs = CandleInputs(spark, tables_dir)
    return symbols.history_gate(inputs.pairs(), inputs.merged())


def daily_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the venues' daily returns per common pair."""
    return stats.daily_return_correlation(CandleInputs(spark, tables_dir).merged())


def venue_basis_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear fit of venue b's close on venue a's, per pair."""
    return stats.venue_basis_regression(CandleInputs(spark, tables_dir).merged())


def venue_deviation_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly close deviation and abnormal days per pair."""
    flagged = anomalies.with_flags(anomalies.deviation_zscore(CandleInputs(spark, tables_dir).merged()))
    return stats.venue_deviation_monthly(flagged)


def venue_volume_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume of both venues and venue b's share, per pair."""
    return stats.venue_volume_share(CandleInputs(spark, tables_dir).merged())


def approx_deviation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the close deviation."""
    scored = anomalies.deviation_zscore(CandleInputs(spark, tables_dir).merged())
    return trade_ops.approx_quantiles(
        scored, list(align.PAIR_COLS), "dev_close", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def realized_volatility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily realised volatility of each venue a market."""
    return stats.realized_volatility_daily(CandleInputs(spark, tables_dir).bars())


def top_volume_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten venue a markets with the largest recent quote volume."""
    return stats.top_volume_pairs(CandleInputs(spark, tables_dir).daily_a())


def pair_return_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of daily returns between every two venue a markets."""
    return stats.pair_return_correlation_matrix(CandleInputs(spark, tables_dir).daily_a())


def pair_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History span of each venue and shared or missing days per pair."""
    inputs = CandleInputs(spark, tables_dir)
    return align.pair_history_stats(inputs.pairs(), inputs.daily_a(), inputs.daily_b(), inputs.merged())


def filter_time_range(
    spark: SparkSession, tables_dir: str, start: dt.datetime | str | None = "recent", end: dt.datetime | str | None = "recent"
) -> DataFrame:
    """Both venues' candles that begin in a range of UTC times, in one shape.

    None sets no bound.  ``"recent"`` ends at the start of the day of the latest
    request, and begins 200 days before the end."""
    inputs = CandleInputs(spark, tables_dir)
    if "recent" in (start, end):
        latest = inputs.landed.requests.agg(F.max("requested_at").cast("date").alias("day")).first()["day"]
        midnight = latest and dt.datetime.combine(latest, dt.time())
        end = midnight if end == "recent" else end
        if start == "recent":
            start = end and end - dt.timedelta(days=200)
    inside = inputs.between(start, end)
    values = ("open", "high", "low", "close", "volume")
    a = inside.bars().select(F.lit("a").alias("venue"), "symbol", F.col("open_time").alias("ts"), *values)
    b = inside.daily_b().select(F.lit("b").alias("venue"), F.col("instrument_id").alias("symbol"), F.col("candle_ts").alias("ts"), *values)
    return a.unionByName(b)


def pair_key_ambiguity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common pairs that share their key with another, with what their
    histories have in common: unrelated instruments show by a large deviation."""
    inputs = CandleInputs(spark, tables_dir)
    names = inputs.pairs().groupBy("key").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("symbol_a").alias("names_a"), F.countDistinct("symbol_b").alias("names_b")
    ).where("pairs > 1").drop("pairs")
    ambiguous = inputs.of_pairs(inputs.pairs().join(names, "key", "left_semi"))
    pairs, merged = ambiguous.pairs(), ambiguous.merged()
    history = align.pair_history_stats(pairs, ambiguous.daily_a(), ambiguous.daily_b(), merged)
    # One value per day of a pair, so an exact median is small.
    close = merged.select("symbol_a", "symbol_b", relative_deviation("close_a", "close_b").alias("dev"))
    compared = close.groupBy("symbol_a", "symbol_b").agg(F.count("dev").alias("compared_days"), F.median("dev").alias("median_dev"))
    found = history.join(names, "key").join(compared, ["symbol_a", "symbol_b"], "left")
    return found.select(
        *align.PAIR_COLS, "names_a", "names_b", "first_day_a", "last_day_a", "first_day_b", "last_day_b",
        "aligned_days", "only_a", "only_b", F.coalesce("compared_days", F.lit(0).cast("bigint")).alias("compared_days"), "median_dev",
    )


def repair_restatements(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Values of repaired candles that differ from what a run at ``cutoff``
    (UTC; by default a week before the latest request) would have published.

    Days and pairs that only one of the runs has are not listed."""
    inputs = CandleInputs(spark, tables_dir)
    if cutoff is None:
        latest = inputs.landed.requests.agg(F.max("requested_at").alias("at")).first()["at"]
        cutoff = (latest or dt.datetime(1970, 1, 8)) - dt.timedelta(days=7)
    then = anomalies.repaired_daily_candles(inputs.fetched_by(cutoff).merged())
    now = anomalies.repaired_daily_candles(inputs.merged())
    fields = (*align.A_COLS, *align.B_COLS)
    values = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"then.{f}").alias("before"), F.col(f"now.{f}").alias("after")) for f in fields
    ])).alias("v")
    keys = ["symbol_a", "symbol_b", "day"]
    same_day = [F.col(f"then.{k}") == F.col(f"now.{k}") for k in keys]
    both = then.alias("then").join(now.alias("now"), same_day).select("now.key", *[f"now.{k}" for k in keys], values)
    return both.select("key", *keys, "v.*").where(differs("before", "after"))


def instrument_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments of the two venues that are the same market by their prices, whatever their names."""
    inputs = CandleInputs(spark, tables_dir)
    # Both tables are read twice: to count the instruments, and to compare them.
    return matching.instrument_matches(saved(inputs.daily_a(), "daily_a"), saved(inputs.daily_b(), "daily_b"))


def repair_backtest(
    spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = (2.5, 5.0, 7.5, 10.0)
) -> DataFrame:
    """What the repair makes of known errors in the eligible pairs' prices, at several thresholds."""
    merged = CandleInputs(spark, tables_dir).merged()
    days = F.count(F.lit(1)).over(Window.partitionBy("symbol_a", "symbol_b"))
    eligible = merged.withColumn("days", days).where(F.col("days") >= anomalies.MIN_ALIGNED_DAYS).drop("days")
    return backtest.repair_backtest(eligible, thresholds)


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest candle calls that would complete both venues' landed history."""
    inputs = CandleInputs(spark, tables_dir)
    return quality.refetch_plan(inputs.bars(), inputs.daily_b(), inputs.listings(), inputs.landed.requests)


def scan_intraday_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue a's landed 4-hour bars as typed rows, every landed row kept."""
    return sources.scan_intraday_candles(Landed.read(spark, tables_dir).intraday_bars)


def scan_daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue b's landed daily candles parsed from text, every row kept."""
    return sources.scan_daily_candles(Landed.read(spark, tables_dir).daily_candles)
