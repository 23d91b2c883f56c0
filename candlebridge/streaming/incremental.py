"""Both venues' candles as streaming state, and venue a's bar table made of it."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlebridge.functions import fetch_order, fetch_time, session_day, symbol_key
from candlebridge.session import fresh_dir
from candlebridge.sources import Landed
from candlebridge.sources.candles import VALUE_COLUMNS, scan_daily_candles, scan_intraday_candles
from candlebridge.streaming.changes import ChangingTable, landed_stream, month_number, run_batches

CANDLE_KEY = ["venue", "symbol", "begin"]
CANDLE_COLUMNS = (
    "venue string, key string, symbol string, begin timestamp_ntz, session_day date, open double, high double, "
    "low double, close double, volume double, is_final boolean, versions bigint"
)
#: Per venue: what separates the currencies of a symbol, the hours of a candle, and the hour its days begin.
VENUES = {"a": ("/", 4, 16), "b": ("-", 24, 0)}


def candle_updates(spark: SparkSession, tables_dir: str, venues: str = "ab", max_files: int | None = None) -> DataFrame:
    """Every candle's latest fetched values, kept in the state store.

    ``versions`` counts its distinct landed values, nulls equal.  Landing a
    request again changes neither.
    """
    scans = {"a": ("intraday_bars", scan_intraday_candles), "b": ("daily_candles", scan_daily_candles)}
    rows = []
    for venue in venues:
        table, scan = scans[venue]
        landed = scan(landed_stream(spark, tables_dir, table, max_files))
        rows.append(landed.toDF("request_id", "symbol", "begin", *VALUE_COLUMNS).withColumn("venue", F.lit(venue)))
    times = Landed.read(spark, tables_dir).request_times()
    fetched = reduce(DataFrame.unionByName, rows).join(times, "request_id", "left")
    # Adding 0.0 makes a negative zero equal to zero in the text as well.
    values = F.struct(*[F.col(c) + F.lit(0.0) for c in VALUE_COLUMNS]).cast("string")
    state = fetched.withColumn("fetch", fetch_order("requested_at", "request_id")).groupBy(*CANDLE_KEY).agg(
        F.max_by(F.struct(*VALUE_COLUMNS), "fetch").alias("v"), F.max("fetch").alias("fetch"),
        F.size(F.collect_set(values)).cast("long").alias("versions"),
    )

    def of_venue(value) -> Column:
        return F.when(F.col("venue") == "a", value("a")).otherwise(value("b"))

    closed = of_venue(lambda v: F.timestamp_add("HOUR", F.lit(VENUES[v][1]), F.col("begin")))
    return state.select(
        *CANDLE_KEY, of_venue(lambda v: symbol_key("symbol", VENUES[v][0])).alias("key"),
        of_venue(lambda v: session_day("begin", VENUES[v][2])).alias("session_day"),
        *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS],
        F.coalesce(fetch_time("fetch") >= closed, F.lit(False)).alias("is_final"), "versions",
    )


def bars_of(candles: DataFrame) -> DataFrame:
    """Venue a's candles as its bar table."""
    return candles.where("venue = 'a'").select(
        "symbol", "key", F.col("begin").alias("open_time"), "session_day", *VALUE_COLUMNS, "is_final", "versions"
    )


def incremental_candle_merge(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Venue a's bar table, kept current from newly landed requests.

    Batches cost work for their own rows only.  The job can stop at any point
    and resume with the same ``state_dir``; requests may land in any order and
    again.
    """
    state = state_dir or fresh_dir(spark, "incremental_candle_merge")
    table = ChangingTable(spark, os.path.join(state, "candles"), CANDLE_COLUMNS, CANDLE_KEY, month_number("session_day"))
    run_batches(candle_updates(spark, tables_dir, "a", max_files), state, table.append)
    return bars_of(table.current())
