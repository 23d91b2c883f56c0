"""Streaming jobs over tables that land in several files and two waves, with
a restart in between, must end equal to the batch jobs."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from candlebridge.plans import candles, quality, sql_definitions, trades
from candlebridge.streaming import incremental, jobs
from candlebridge.streaming import trades as trade_streams
from candlebridge.streaming.changes import ChangingTable, month_number
from frames import assert_same_rows

LANDED = ["api_requests", "intraday_bars", "daily_candles", "venue_a_trades", "venue_b_trades"]


@pytest.fixture(scope="module")
def waves(spark, data_root, tmp_path_factory):
    """Each landed table split by request into four buckets of files; the
    first wave lands buckets 1 and 3, the second wave buckets 0 and 2, so
    requests land out of time order."""
    src = f"{data_root}/sf0.001"
    root = str(tmp_path_factory.mktemp("landed"))
    for name in LANDED:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        bucket = F.pmod(F.xxhash64("request_id"), F.lit(4))
        for b in range(4):
            df.where(bucket == b).repartition(2).write.parquet(os.path.join(root, f"b{b}", f"{name}.parquet"))
    return src, root


def _land(root, target, buckets, name_of_copy="first"):
    for name in LANDED:
        os.makedirs(os.path.join(target, f"{name}.parquet"), exist_ok=True)
        for b in buckets:
            folder = os.path.join(root, f"b{b}", f"{name}.parquet")
            for f in os.listdir(folder):
                if f.endswith(".parquet"):
                    os.link(os.path.join(folder, f), os.path.join(target, f"{name}.parquet", f"{name_of_copy}-b{b}-{f}"))


def _same(got, want, cols):
    """Same rows; sums of doubles may differ in the last bits with the order
    in which batches added them."""
    assert_same_rows(got.select(*cols).toPandas(), want.select(*cols).toPandas(), rel=1e-12, abs_=1e-12)


def _two_waves(spark, job, waves, tmp_path):
    src, root = waves
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    _land(root, landing, [1, 3])
    job(spark, landing, state_dir=state, max_files=1)
    # The second wave lands next to the first; the job restarts and resumes.
    _land(root, landing, [0, 2])
    return job(spark, landing, state_dir=state, max_files=2)


def test_trade_dedup(spark, waves, tmp_path):
    got = _two_waves(spark, trade_streams.stream_trade_dedup, waves, tmp_path)
    want = trades.trade_ingest(spark, waves[0])
    _same(got, want, ["venue", "symbol", "trade_id", "ts", "price", "size", "quote_size", "side"])


def test_daily_resample(spark, waves, tmp_path):
    got = _two_waves(spark, jobs.stream_daily_resample, waves, tmp_path)
    _same(got, candles.resample_ohlcv(spark, waves[0]), candles.resample_ohlcv(spark, waves[0]).columns)


def test_spike_flags(spark, waves, tmp_path):
    got = _two_waves(spark, jobs.stream_spike_flags, waves, tmp_path)
    want = candles.flag_outliers(spark, waves[0])
    _same(got, want, want.columns)


def test_request_health(spark, waves, tmp_path):
    got = _two_waves(spark, jobs.stream_request_health, waves, tmp_path)
    want = quality.request_health(spark, waves[0])
    _same(got, want, want.columns)


def test_latest_trades(spark, waves, tmp_path):
    got = _two_waves(spark, trade_streams.stream_latest_trades, waves, tmp_path)
    want = trades.latest_trades(spark, waves[0])
    _same(got, want, want.columns)


def test_incremental_merge_replays_harmlessly(spark, waves, tmp_path):
    _two_waves(spark, incremental.incremental_candle_merge, waves, tmp_path)
    # Requests that land a second time, in files of their own.
    landing = str(tmp_path / "landing")
    _land(waves[1], landing, [1, 2], "again")
    got = incremental.incremental_candle_merge(spark, landing, state_dir=str(tmp_path / "state"))
    want = candles.intraday_bar_ingest(spark, waves[0])
    _same(got, want, want.columns)


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    table = ChangingTable(spark, str(tmp_path / "t"), "id long, day date, n long", ["id"], month_number("day"))
    assert table.current().count() == 0
    first = spark.sql("select id, date'2024-01-31' + cast(id as int) day, id n from range(4)")
    for _ in "ab":
        table.append(first, 0)
    changed = table.append(first.where("id = 3").withColumn("n", F.lit(9)), 1)
    assert sorted((r.id, r.n) for r in table.current().collect()) == [(0, 0), (1, 1), (2, 2), (3, 9)]
    assert sorted((r.id, r.n) for r in table.current(like=changed).collect()) == [(1, 1), (2, 2), (3, 9)]
    assert sorted((r.id, r.n) for r in table.current(before=1).collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_live_feed_never_revises(spark, waves, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(waves[1], landing, [0, 1, 3])
    before = {tuple(r) for r in jobs.live_repair_feed(spark, landing, state_dir=state).collect()}
    _land(waves[1], landing, [2])
    after = [tuple(r) for r in jobs.live_repair_feed(spark, landing, state_dir=state).collect()]
    assert before and before < set(after)
    assert len({r[1:4] for r in after}) == len(after)


def test_overdue_alarms(spark, tmp_path):
    """Made-up calls of two symbols; times are hours since 2024-01-01 00:00."""
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def land(calls, bars, candles=()):
        at = "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, {})"
        log = [f"select {i}L request_id, '{v}' venue, 'candles' endpoint, '{s}' symbol, {at.format(h)} requested_at, {code} http_status"
               for i, v, s, h, code in calls]
        a = spark.createDataFrame([(i, s, 1704067200000 + h * 3600000) for i, s, h in bars], "request_id long, symbol string, open_time_ms long")
        b = spark.createDataFrame([(i, s, f"2024-01-{d:02}T16:00:00.000Z") for i, s, d in candles], "request_id long, instrument_id string, candle_time string")
        for name, rows in [("api_requests", spark.sql(" union all ".join(log)) if log else None), ("intraday_bars", a), ("daily_candles", b)]:
            if rows is not None:
                kind = "double" if name == "intraday_bars" else "string"
                values = [] if name == "api_requests" else ["open", "high", "low", "close", "volume"]
                rows = rows.select("*", *[F.lit(1).cast(kind).alias(c) for c in values])
                rows.write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))
        for name in ("venue_a_trades", "venue_b_trades"):
            rows = spark.range(0).withColumnRenamed("id", "request_id")
            rows.write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))
        found = jobs.overdue_bar_alarms(spark, landing, state_dir=state)
        midnight = F.lit("2024-01-01").cast("timestamp_ntz")
        hours = [F.timestamp_diff("HOUR", midnight, c) for c in ("slot_start", "deadline", "arrived_at")]
        return sorted(tuple(r) for r in found.select("venue", "symbol", *hours).collect())

    # The slot of 0 to 4 is fetched unfinished, then in time; that of 4 to 8 never, that of 8 to 12 late.
    calls = [(1, "a", "X/Y", 1, 200), (2, "a", "X/Y", 5, 200), (3, "a", "X/Y", 13, 200), (4, "a", "X/Y", 39, 200)]
    assert land(calls, [(1, "X/Y", 0), (2, "X/Y", 0), (4, "X/Y", 8)]) == [("a", "X/Y", 4, 34, None), ("a", "X/Y", 8, 38, 39)]
    # A later call of another symbol alone moves the clock; the slot of 12 to 16 is overdue from 42 on.
    calls = [(5, "b", "X-Y", 41, 200)]
    assert len(land(calls, [])) == 2
    calls = [(6, "b", "X-Y", 42, 500)]
    assert land(calls, [])[2:] == [("a", "X/Y", 12, 42, None)]
    # Rows of the call at 13 land last of all: both of its slots had come in time.
    assert land([], [(3, "X/Y", 4), (3, "X/Y", 8)]) == [("a", "X/Y", 12, 42, None)]
    # Venue b's day from 16:00 to 16:00 ends at 40, before its first call at 41; the next one is fetched late.
    calls = [(7, "b", "X-Y", 91, 200)]
    found = [r for r in land(calls, [], [(7, "X-Y", 2)]) if r[0] == "b"]
    assert found == [("b", "X-Y", 40, 90, 91)]


def test_overdue_alarms_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.1"
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = con.execute(sql_definitions.BARS_OVERDUE_BY_26_HOURS).fetchall()
    assert want
    assert sorted(map(tuple, jobs.overdue_bar_alarms(spark, folder).collect()), key=str) == sorted(want, key=str)
