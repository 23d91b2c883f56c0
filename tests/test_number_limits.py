"""Long ids, long numbers and stray line breaks keep their exact meaning."""

import decimal
from datetime import datetime

from pyspark.sql import functions as F

from candlebridge.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN, fetch_order, fixed_decimal
from candlebridge.operators.trades import quote_qty_check, trade_bars_hourly


def test_a_final_line_break_is_not_part_of_a_number(spark):
    row = spark.range(1).select(*[F.lit("15\n").rlike(p) for p in (DECIMAL_PATTERN, NUMBER_PATTERN, INTEGER_PATTERN)]).first()
    assert not any(row)


def test_trades_of_one_instant_follow_ids_of_43_digits(spark):
    ts = datetime(2021, 6, 30, 5)
    ids = ["3" * 43, "1" * 43, "2" * 43]
    trades = spark.createDataFrame(
        [("b", "X-Y", i, ts, p, 1.0, p, "buy") for i, p in zip(ids, (30.0, 10.0, 20.0))],
        "venue string, symbol string, trade_id string, ts timestamp_ntz, price double, size double, quote_size double, side string",
    )
    bar = trade_bars_hourly(trades).first()
    assert (bar["open"], bar["close"]) == (10.0, 30.0)


def test_later_fetches_win_for_any_request_id(spark):
    rows = spark.createDataFrame(
        [(datetime(2021, 1, 1, 0, 0, 0, 0), 9 * 10**18), (datetime(2021, 1, 1, 0, 0, 0, 5), 1)],
        "at timestamp_ntz, id long",
    )
    assert rows.agg(F.max_by("id", fetch_order("at", "id"))).first()[0] == 1


def test_long_quantities_and_small_prices_are_checked_exactly(spark):
    # Made-up trades: right ones, some that are off by a little, some with bad text.
    cases = [
        (1, "1.50000000", "123456789012.00000000", "185185183518.00000000"),
        (2, "0.0000000012", "1000000000.0", "1.2"),
        (3, "2", "3", "6"),
        (4, "2", "3", "6.00000002"),
        (5, "2\n", "3", "6"),
        (6, "1", "1234567890123", "1234567890123"),
        (7, "1", "1234567890123", "1234567890124"),
        (8, "3", "1" + "0" * 50, "3" + "0" * 50 + ".00000002"),
        (9, "1" + "0" * 30, "2", "none"),
    ]
    trades = spark.createDataFrame(
        [(1, "XY", *c) for c in cases], "request_id long, symbol string, trade_id long, price string, qty string, quote_qty string"
    )
    times = spark.createDataFrame([(1, datetime(2021, 1, 1))], "request_id long, requested_at timestamp_ntz")
    found = {r["trade_id"]: r["expected"] for r in quote_qty_check(trades, times).collect()}
    assert found == {4: 6.0, 5: None, 7: 1234567890123.0, 8: 3e50, 9: 2e30}


def test_decimals_of_any_length_are_rounded_exactly(spark):
    texts = ["0", "-0.000000001", ".5", "3.", "0.000000005", "0.000000015", "0.0000000150", "-1.9999999951", "9" * 40 + ".999999995",
             "00012.345", "1" * 50, "0.123456785000001", "-7", "99.99999999", "12.34567890123", "1e5", "", "NaN", None]
    def plain(t):
        ok = t and t.lower() == t and "e" not in t
        if not ok:
            return None
        with decimal.localcontext(prec=200):
            x = decimal.Decimal(t).quantize(decimal.Decimal("1e-8"), decimal.ROUND_HALF_EVEN)
        return f"{abs(x) if not x else x:f}"
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fixed_decimal("t").alias("x")).collect()
    assert {r.t: r.x for r in rows} == {t: plain(t) for t in texts}
