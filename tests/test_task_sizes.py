"""Heavy steps are dealt out by the number of landed rows, so that tasks stay small on large tables."""

import datetime as dt

import pytest

from candlebridge.operators import ingest, matching, quarantine, trades
from candlebridge.plans import trades as trade_jobs
from candlebridge.session import partitions_for

TRADES_A = ("request_id long, symbol string, trade_id long, price string, qty string, quote_qty string, "
            "trade_time_ms long, is_buyer_maker boolean, is_best_match boolean")
TRADES_B = "request_id long, instrument_id string, trade_time string, trade_id string, price string, size string, side string"
REQUESTS = "request_id long, venue string, endpoint string, http_status int, symbol string, requested_at timestamp_ntz"


@pytest.fixture()
def landed(spark):
    rows = [(1, "AB", i, "2.0", "3.0", "7.0", 1_600_000_000_000 + i, True, True) for i in range(200)]
    requests = [(1, "a", "trades", 200, "AB", dt.datetime(2021, 1, 1))]
    return (spark.createDataFrame(rows, TRADES_A), spark.createDataFrame([], TRADES_B), spark.createDataFrame(requests, REQUESTS))


def test_a_task_gets_a_quarter_of_a_million_rows(spark):
    assert partitions_for(spark.range(10_000_000)) == 40
    assert partitions_for(spark.range(10)) == spark.sparkContext.defaultParallelism


def test_trades_are_merged_in_as_many_tasks_as_their_number_asks_for(landed, monkeypatch):
    monkeypatch.setattr(ingest, "partitions_for", lambda rows: 37)
    a, b, requests = landed
    table = ingest.trade_ingest(a, b, requests.select("request_id", "requested_at"))
    assert table.rdd.getNumPartitions() == 37 and table.count() == 200


def test_landed_rows_are_checked_in_as_many_tasks_as_their_number_asks_for(landed, monkeypatch):
    monkeypatch.setattr(quarantine, "partitions_for", lambda rows: 37)
    a, _, requests = landed
    judged = quarantine.with_reasons(a, requests, quarantine.TABLES["venue_a_trades"])
    assert judged.rdd.getNumPartitions() == 37 and judged.count() == 200


def test_notionals_are_checked_in_as_many_tasks_as_their_number_asks_for(landed, monkeypatch):
    monkeypatch.setattr(trades, "partitions_for", lambda rows: 37)
    a, _, requests = landed
    wrong = trades.quote_qty_check(a, requests.select("request_id", "requested_at"))
    assert wrong.rdd.getNumPartitions() == 37 and wrong.count() == 200


def test_trades_are_read_in_small_pieces_while_they_are_stored(spark, landed, scratch, monkeypatch):
    name, seen = "spark.sql.files.maxPartitionBytes", []
    a, b, requests = landed
    for table, rows in (("venue_a_trades", a), ("venue_b_trades", b), ("api_requests", requests), ("intraday_bars", b), ("daily_candles", b)):
        rows.write.parquet(f"{scratch}/{table}.parquet")
    before, write = spark.conf.get(name), trade_jobs.saved
    monkeypatch.setattr(trade_jobs, "saved", lambda *args: seen.append(spark.conf.get(name)) or write(*args))
    assert trade_jobs.trade_ingest(spark, scratch).count() == 200
    assert seen == [str(8 << 20)] and spark.conf.get(name) == before


def test_instruments_are_compared_without_a_row_per_pair_and_day(spark):
    # Thirty instruments a venue with nearly equal prices: every two of them match.
    day = "date_add(date'2021-01-01', cast(id % 40 as int))"
    rows = spark.range(1200).selectExpr("cast(id div 40 as string) as name", f"{day} as session_day", "100 + id div 40 * 0.01D as close")
    a = rows.withColumnRenamed("name", "symbol")
    b = rows.withColumnRenamed("name", "instrument_id").selectExpr("*", "cast(session_day as timestamp_ntz) as candle_ts")
    found = matching.instrument_matches(a, b, block_size=8)
    assert found.count() == 900 and found.where("days = 40").count() == 900
    assert found.where("mutual").count() == found.where("symbol_a = symbol_b").count() == 30
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
