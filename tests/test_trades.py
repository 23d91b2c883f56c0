"""Trade analytics against brute-force versions on made-up and landed rows."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candlebridge.operators import stats, trades
from candlebridge.plans import candles, trades as trade_jobs


def test_exact_median_matches_pandas(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in [("hot", 5001), ("even", 10), ("one", 1), ("ties", 8)]:
        vals = rng.lognormal(size=n).round(3) if g != "ties" else [1.0, 1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 3.0]
        rows += [(g, float(v)) for v in vals]
    rows.append(("even", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in trades.exact_median(df, ["g"], "v").collect()}
    want = pd.DataFrame(rows, columns=["g", "v"]).groupby("g")["v"].median().to_dict()
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == want[g]


def test_large_trades_against_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = trade_jobs.trade_ingest(spark, folder).toPandas()
    med = table.groupby(["venue", "symbol"])["quote_size"].median().rename("m").reset_index()
    joined = table.merge(med, on=["venue", "symbol"])
    want = set(joined.loc[joined.quote_size > 20 * joined.m, "trade_id"])
    got = {r.trade_id for r in trade_jobs.large_trades(spark, folder).collect()}
    assert got == want


def test_quote_qty_check_finds_mismatches(spark):
    # Made-up trades: one exact, one off by two units, one tie rounded to even, one bad text.
    rows = [
        (1, "ABC", 1, "0.00003799", "59.00000000", "0.00224141"),
        (1, "ABC", 2, "0.00003799", "59.00000000", "0.00224143"),
        (1, "ABC", 3, "0.00000005", "0.50000000", "0.00000002"),
        (1, "ABC", 4, "x", "1.00000000", "1.00000000"),
    ]
    df = spark.createDataFrame(rows, "request_id long, symbol string, trade_id long, price string, qty string, quote_qty string")
    req = spark.createDataFrame([(1, dt.datetime(2021, 1, 1))], "request_id long, requested_at timestamp_ntz")
    got = {r.trade_id: r for r in trades.quote_qty_check(df, req).collect()}
    assert set(got) == {2, 4}
    assert got[2].expected == 0.00224141 and got[4].price is None


def test_correlation_matrix_against_self_join(spark, data_root):
    daily = candles.CandleInputs(spark, f"{data_root}/sf0.01").daily_a()
    got = {(r.symbol_1, r.symbol_2): (r.n, r.corr) for r in stats.pair_return_correlation_matrix(daily, block_size=2).collect()}
    r = stats.daily_log_returns(daily)
    a = r.select(F.col("symbol").alias("symbol_1"), "session_day", F.col("r").alias("x"))
    b = r.select(F.col("symbol").alias("symbol_2"), "session_day", F.col("r").alias("y"))
    brute = (
        a.join(b, "session_day").where("symbol_1 < symbol_2").groupBy("symbol_1", "symbol_2")
        .agg(F.count("*").alias("n"), stats.safe_corr("x", "y").alias("c"))
        .where("n >= 30").collect()
    )
    want = {(w.symbol_1, w.symbol_2): (w.n, w.c) for w in brute}
    assert got.keys() == want.keys()
    for k, (n, c) in want.items():
        assert got[k][0] == n
        if c is None or abs(c) < 1e-12:
            continue
        assert got[k][1] is not None and abs(got[k][1] - c) < 1e-9


def test_latest_trades_limits_and_ranks(spark, data_root):
    latest = trade_jobs.latest_trades(spark, f"{data_root}/sf0.01")
    per = latest.groupBy("venue", "symbol").agg(F.max("rank").alias("m"), F.count("*").alias("n")).collect()
    for r in per:
        assert r.m == r.n and r.n <= (1000 if r.venue == "a" else 100)
