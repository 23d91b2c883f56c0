"""Trade streams kept in Spark's state store.

Both venues' trade snapshots are read as one stream.  A streaming aggregation
keeps each trade's latest copy, so a batch costs work in proportion to its own
rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlebridge.functions import fetch_order
from candlebridge.operators import ingest, trades
from candlebridge.session import fresh_dir
from candlebridge.sources import Landed
from candlebridge.streaming.changes import ChangingTable, landed_stream, run_batches

KEY = ["venue", "symbol", "trade_id"]
VALUES = ["ts", "price", "size", "quote_size", "side"]
RANKED = ["trade_id", "ts", "price", "size", "side", "rank"]
#: Parts that trades are stored in, by symbol.
SYMBOL_PARTS = 64


def _trade_updates(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    """Per trade, the values of its latest fetched copy."""
    times = Landed.read(spark, tables_dir).request_times()
    rows = ingest.trade_rows(
        landed_stream(spark, tables_dir, "venue_a_trades", max_files),
        landed_stream(spark, tables_dir, "venue_b_trades", max_files),
    )
    fetched = rows.join(times, "request_id", "left").withColumn("fetch", fetch_order("requested_at", "request_id"))
    return fetched.groupBy(*KEY).agg(F.max_by(F.struct(*VALUES), "fetch").alias("t")).select(*KEY, "t.*")


def _trade_table(spark: SparkSession, state_dir: str) -> ChangingTable:
    return ChangingTable(
        spark, os.path.join(state_dir, "trades"),
        "venue string, symbol string, trade_id string, ts timestamp_ntz, price double, size double, "
        "quote_size double, side string", KEY, F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_PARTS)),
    )


def stream_trade_dedup(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep one row per trade while both venues' snapshots land, in any order
    and batching; a restart resumes from the checkpoint and state store."""
    state = state_dir or fresh_dir(spark, "stream_trade_dedup")
    table = _trade_table(spark, state)
    run_batches(_trade_updates(spark, tables_dir, max_files), state, table.append)
    return table.current()


def stream_latest_trades(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files: int | None = None,
    limit_a: int = 1000,
    limit_b: int = 100,
) -> DataFrame:
    """Keep the latest trades per pair current as snapshots land.

    Each batch merges a pair's kept top rows with the trades the batch changed
    and ranks them again, work bounded by the limit.  Only when a ranked trade
    changed its time, so that a trade left out before might now belong, is the
    pair ranked from all of its trades.
    """
    state = state_dir or fresh_dir(spark, "stream_latest_trades")
    table, pair = _trade_table(spark, state), ["venue", "symbol"]
    top = ChangingTable(
        spark, os.path.join(state, "latest"),
        "venue string, symbol string, trades array<struct<trade_id: string, ts: timestamp_ntz, price: double, "
        "size: double, side: string, rank: int>>", pair,
    )
    shown = [*KEY, "ts", "price", "size", "side"]

    def each(changed: DataFrame, batch: int) -> None:
        changed = table.append(changed, batch)
        kept = top.current(before=batch).join(changed.select(*pair).distinct(), pair, "left_semi").select(*pair, F.inline("trades"))
        moved = kept.alias("k").join(changed.alias("c"), KEY).where(~F.col("k.ts").eqNullSafe(F.col("c.ts"))).select(*pair).distinct()
        rows = kept.join(changed, KEY, "left_anti").select(*shown).unionByName(changed.select(*shown))
        if not moved.isEmpty():
            whole = table.current(like=changed.join(moved, pair, "left_semi")).join(moved, pair, "left_semi")
            rows = rows.join(moved, pair, "left_anti").unionByName(whole.select(*shown))
        ranked = trades.latest_trades(rows, limit_a, limit_b)
        top.append(ranked.groupBy(*pair).agg(F.collect_list(F.struct(*RANKED)).alias("trades")), batch)

    run_batches(_trade_updates(spark, tables_dir, max_files), state, each)
    return top.current().select(*pair, F.inline("trades"))
