"""Streaming jobs over candles and the request log.

A job can be stopped and started again with the same ``state_dir``, and goes on
where it was.  Each returns the table that it keeps current.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlebridge.operators import align, anomalies, quality, resample, symbols
from candlebridge.session import fresh_dir, saved
from candlebridge.sources import Landed, listing_ingest
from candlebridge.sources.candles import scan_daily_candles, scan_intraday_candles
from candlebridge.streaming.changes import ChangingTable, landed_stream, month_number, run_batches
from candlebridge.streaming.incremental import CANDLE_COLUMNS, CANDLE_KEY, bars_of, candle_updates

#: Parts that candles are stored in where jobs need a pair's whole history.
KEY_PARTS = 64


def stream_daily_resample(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Venue a's daily candles while 4-hour bars land, late and revised ones included.

    A batch reads the months of its own bars and rolls up the days it changed.
    """
    state = state_dir or fresh_dir(spark, "stream_daily_resample")
    month = month_number("session_day")
    candles = ChangingTable(spark, os.path.join(state, "candles"), CANDLE_COLUMNS, CANDLE_KEY, month)
    daily = ChangingTable(
        spark, os.path.join(state, "daily"),
        "symbol string, key string, session_day date, open double, high double, low double, close double, "
        "volume double, bars bigint", ["symbol", "session_day"], month,
    )

    def each(changed: DataFrame, batch: int) -> None:
        changed = candles.append(changed, batch)
        days = changed.select("symbol", "session_day").distinct()
        bars = bars_of(candles.current(like=changed)).join(days, ["symbol", "session_day"], "left_semi")
        daily.append(resample.resample_ohlcv(bars), batch)

    run_batches(candle_updates(spark, tables_dir, "a", max_files), state, each)
    return daily.current()


class PairHistory:
    """Both venues' candles of the common pairs, stored by key."""

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str):
        part = F.pmod(F.xxhash64("key"), F.lit(KEY_PARTS))
        self.candles = ChangingTable(spark, os.path.join(state_dir, "candles"), CANDLE_COLUMNS, CANDLE_KEY, part)
        self.pairs = saved(symbols.common_symbols(listing_ingest(Landed.read(spark, tables_dir).requests)), "pairs")

    def touched(self, changed: DataFrame, batch: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Store a batch; the pairs it touches, their whole history, and their candles side by side."""
        changed = self.candles.append(changed, batch)
        keys = changed.select("key").distinct()
        pairs = self.pairs.join(keys, "key", "left_semi")
        history = self.candles.current(like=changed).join(pairs.select("key").distinct(), "key", "left_semi")
        daily_a = resample.fill_calendar(resample.resample_ohlcv(bars_of(history)))
        daily_b = history.where("venue = 'b'").withColumnRenamed("symbol", "instrument_id")
        return pairs, history, align.merged_candles(pairs, daily_a, daily_b)


def stream_spike_flags(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Days with abnormal deviations between the venues while both venues' candles land.

    Scores cover a pair's whole history, so a new day can add or withdraw flags
    on earlier days: a batch scores every pair it touches again and replaces
    the pair's list of flagged days, which may become empty.
    """
    state = state_dir or fresh_dir(spark, "stream_spike_flags")
    history = PairHistory(spark, tables_dir, state)
    flags = ["flag_open", "flag_high", "flag_low", "flag_close", "high_clamp", "low_clamp"]
    day = ", ".join(["day: date", *[f"{f}: boolean" for f in flags]])
    flagged = ChangingTable(
        spark, os.path.join(state, "flags"), f"key string, symbol_a string, symbol_b string, days array<struct<{day}>>",
        ["key", "symbol_a", "symbol_b"],
    )

    def each(changed: DataFrame, batch: int) -> None:
        pairs, _, merged = history.touched(changed, batch)
        days = anomalies.flag_outliers(merged).groupBy(*flagged.key).agg(F.collect_list(F.struct("day", *flags)).alias("days"))
        flagged.append(pairs.join(days, flagged.key, "left"), batch)

    run_batches(candle_updates(spark, tables_dir, max_files=max_files), state, each)
    return flagged.current().select(*flagged.key, F.inline("days"))


def live_repair_feed(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Publish each day's repaired candles once, as soon as both venues have
    it final, and never revise a published day.

    A day is ready for a pair when venue b's candle of that day is final and
    venue a's last 4-hour bar of the session day has landed in final form.
    A day whose close is abnormal also waits for the next day, whose open
    replaces that close.  The repair scores the pair over the history landed so
    far.  The first three days of a pair's history are never published, as in
    the batch repair.
    """
    state = state_dir or fresh_dir(spark, "live_repair_feed")
    history = PairHistory(spark, tables_dir, state)
    values = ", ".join(f"{c} double" for c in (*align.A_COLS, *align.B_COLS))
    published = ChangingTable(
        spark, os.path.join(state, "published"),
        f"key string, symbol_a string, symbol_b string, day date, {values}, published_batch bigint",
        ["symbol_a", "symbol_b", "day"], F.pmod(F.xxhash64("key"), F.lit(KEY_PARTS)),
    )

    def each(changed: DataFrame, batch: int) -> None:
        _, candles, merged = history.touched(changed, batch)
        final = candles.where("is_final")
        last_bar = F.timestamp_add("HOUR", F.lit(36), F.col("session_day").cast("timestamp_ntz"))
        a_done = final.where((F.col("venue") == "a") & (F.col("begin") == last_bar))
        b_done = final.where("venue = 'b'")
        ready = anomalies.smooth_anomalies(merged, settled_only=True)
        for symbol, done in (("symbol_a", a_done), ("symbol_b", b_done)):
            done = done.select(F.col("symbol").alias(symbol), F.col("session_day").alias("day"))
            ready = ready.join(done, [symbol, "day"], "left_semi")
        new = ready.join(published.current(before=batch).select(*published.key), published.key, "left_anti")
        published.append(new.withColumn("published_batch", F.lit(batch).cast("long")), batch)

    run_batches(candle_updates(spark, tables_dir, max_files=max_files), state, each)
    return published.current()


def stream_request_health(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily health counts of the collection job while requests and their rows
    land in any order; a landed row counts once its request is known.

    The state store holds each request with the keys of its landed rows, at
    most a page of them.  A batch counts the days of its own requests again.
    """
    state = state_dir or fresh_dir(spark, "stream_request_health")
    call = ["venue", "endpoint", "requested_at", "http_status", "row_count"]
    requests = landed_stream(spark, tables_dir, "api_requests", max_files)
    events = [requests.select("request_id", F.struct(*call).alias("call"), F.lit(None).cast("string").alias("row"))]
    for table, key in quality.COPY_KEYS.items():
        rows = landed_stream(spark, tables_dir, table, max_files)
        events.append(rows.select("request_id", F.concat_ws(":", F.lit(table), key).alias("row")))
    seen = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).groupBy("request_id").agg(
        F.max("call").alias("call"), F.size(F.collect_set("row")).cast("long").alias("landed")
    )

    month = month_number("requested_at")
    calls = ChangingTable(
        spark, os.path.join(state, "requests"),
        "request_id bigint, venue string, endpoint string, requested_at timestamp_ntz, http_status int, "
        "row_count int, landed bigint", ["request_id"], month,
    )
    health = ChangingTable(
        spark, os.path.join(state, "health"),
        "venue string, endpoint string, day date, calls bigint, ok bigint, throttled bigint, server_errors bigint, "
        "rows_reported bigint, rows_landed bigint", ["venue", "endpoint", "day"],
    )

    def each(changed: DataFrame, batch: int) -> None:
        changed = calls.append(changed.where("call is not null").select("request_id", "call.*", "landed"), batch)
        day = F.to_date("requested_at").alias("day")
        days = changed.select("venue", "endpoint", day).distinct()
        known = calls.current(like=changed).withColumn("day", day).join(days, ["venue", "endpoint", "day"], "left_semi")
        health.append(quality.request_health(known.drop("landed"), known.select("request_id", "landed")), batch)

    run_batches(seen, state, each)
    return health.current()


def overdue_bar_alarms(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Bars that the collection job should have delivered and hasn't, or delivered late, while candles land.

    The state store holds the slots that each call landed rows for, at most a
    page of them, so rows may land in any order, again, and before their call
    is in the log.  Deadlines are checked against the log at every run: an
    alarm needs no new rows, and goes when a call in time lands late.
    """
    state = state_dir or fresh_dir(spark, "overdue_bar_alarms")
    bars = scan_intraday_candles(landed_stream(spark, tables_dir, "intraday_bars", max_files))
    candles = scan_daily_candles(landed_stream(spark, tables_dir, "daily_candles", max_files))
    rows = bars.select("request_id", F.lit("a").alias("venue"), "symbol", F.col("open_time").alias("begin")).unionByName(
        candles.select("request_id", F.lit("b").alias("venue"), F.col("instrument_id").alias("symbol"), F.col("candle_ts").alias("begin"))
    )
    pages = ChangingTable(
        spark, os.path.join(state, "pages"), "venue string, symbol string, request_id bigint, slots array<bigint>",
        ["venue", "symbol", "request_id"],
    )
    run_batches(quality.slots_per_call(rows), state, pages.append)
    return quality.overdue_bars(pages.current(), Landed.read(spark, tables_dir).requests)
