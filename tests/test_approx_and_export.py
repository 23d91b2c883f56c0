"""Approximate jobs against exact answers, and the export's guarantees."""

import math
import os

import pandas as pd
import pytest

from candlebridge.plans import candles, trades


def _rank_ok(values, q, got):
    vals = sorted(values)
    n = len(vals)
    exact = math.ceil(q * n)
    if got not in vals:
        return False
    lo = vals.index(got) + 1
    hi = n - vals[::-1].index(got)
    slack = 1 if n < 100 else 0.01 * n
    return lo - slack <= exact <= hi + slack


def test_trade_size_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    table = trades.trade_ingest(spark, folder).toPandas()
    got = trades.approx_trade_size_quantiles(spark, folder).toPandas()
    for r in got.itertuples():
        vals = table[(table.venue == r.venue) & (table.symbol == r.symbol)].quote_size.dropna().tolist()
        assert r.n == len(vals)
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            assert _rank_ok(vals, q, getattr(r, col)), (r.symbol, col)


def test_deviation_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = candles.deviation_zscore(spark, folder).toPandas()
    got = candles.approx_deviation_quantiles(spark, folder).toPandas()
    for r in got.itertuples():
        vals = scored[(scored.symbol_a == r.symbol_a) & (scored.symbol_b == r.symbol_b)].dev_close.dropna().tolist()
        assert r.n == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, getattr(r, col))


def test_distinct_trades_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {(r.venue, r.symbol): r.approx_trades for r in trades.approx_distinct_trades(spark, folder).collect()}
    a = pd.read_parquet(f"{folder}/venue_a_trades.parquet", columns=["symbol", "trade_id"])
    b = pd.read_parquet(f"{folder}/venue_b_trades.parquet", columns=["instrument_id", "trade_id"])
    exact = {("a", s): n for s, n in a.groupby("symbol").trade_id.nunique().items()}
    exact.update({("b", s): n for s, n in b.groupby("instrument_id").trade_id.nunique().items()})
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
