"""Scoring and repair rules on made-up aligned rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from candlebridge.operators import align, anomalies

SCHEMA = ", ".join(
    f"{c} {'date' if c == 'day' else 'string' if c in align.PAIR_COLS else 'double'}" for c in align.ALIGNED_COLS
)


def _merged(spark, b_rows, a_row=(10.0, 10.0, 10.0, 10.0, 1.0)):
    """b_rows: (open_b, high_b, low_b, close_b) per day; venue a is constant."""
    rows = []
    for i, (o, h, l, c) in enumerate(b_rows):
        rows.append(("AB", "A/B", "A-B", dt.date(2020, 1, 1) + dt.timedelta(i), *a_row, o, h, l, c, 1.0))
    return spark.createDataFrame(rows, SCHEMA)


def _flagged(spark, rows):
    """rows: (open_b, close_b, flag_open, flag_close) with venue a at 10."""
    data = [
        ("AB", "A/B", "A-B", dt.date(2020, 1, 1) + dt.timedelta(i), 10.0, 10.0, 10.0, 10.0, 1.0, o, 10.0, 10.0, c, 1.0, fo, fc)
        for i, (o, c, fo, fc) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, SCHEMA + ", flag_open boolean, flag_close boolean")
    return df.withColumns({"high_clamp": F.lit(False), "low_clamp": F.lit(False)})


def _repaired(spark, rows):
    out = anomalies.apply_repairs(_flagged(spark, rows)).orderBy("day").collect()
    return [(r.open_b_new, r.close_b_new) for r in out]


def test_flagged_open_takes_previous_close(spark):
    assert _repaired(spark, [(10.0, 11.0, False, False), (99.0, 12.0, True, False), (12.0, 13.0, False, False)])[1] == (11.0, 12.0)


def test_flagged_close_takes_next_open(spark):
    assert _repaired(spark, [(10.0, 99.0, False, True), (11.0, 12.0, False, False)])[0] == (10.0, 11.0)


def test_close_then_open_spike_survives(spark):
    got = _repaired(spark, [(10.0, 99.0, False, True), (98.0, 12.0, True, False)])
    assert got == [(10.0, 99.0), (99.0, 12.0)]


def test_missing_neighbours_give_null(spark):
    got = _repaired(spark, [(50.0, 10.0, True, False), (10.0, 60.0, False, True)])
    assert got[0][0] is None and got[1][1] is None


def test_clamps_only_narrow_the_range(spark):
    data = [
        ("AB", "A/B", "A-B", dt.date(2020, 1, d), 10.0, 10.0, 10.0, 10.0, 1.0, 10.0, hb, lb, 10.0, 1.0)
        for d, hb, lb in [(1, 50.0, 1.0), (2, 5.0, 20.0)]
    ]
    df = spark.createDataFrame(data, SCHEMA).withColumns(
        {"z_open": F.lit(None).cast("double"), "z_close": F.lit(None).cast("double"),
         "z_high": F.lit(9.0), "z_low": F.lit(-9.0)}
    )
    out = anomalies.apply_repairs(anomalies.with_flags(df)).orderBy("day").collect()
    assert [(r.high_b_new, r.low_b_new) for r in out] == [(10.0, 10.0), (5.0, 20.0)]


def test_constant_deviation_gives_no_score(spark):
    scored = anomalies.deviation_zscore(_merged(spark, [(11.0, 11.0, 11.0, 11.0)] * 5)).collect()
    assert all(r.z_open is None for r in scored)
    single = anomalies.deviation_zscore(_merged(spark, [(11.0, 11.0, 11.0, 11.0)])).collect()
    assert single[0].z_close is None


def test_threshold_needs_59_rows(spark):
    # One deviation of 1 (b = 30 against a = 10) among zeros: z = (n-1)/sqrt(n).
    for n, flagged in [(58, False), (59, True)]:
        rows = [(10.0, 10.0, 10.0, 10.0)] * (n - 1) + [(10.0, 10.0, 10.0, 30.0)]
        scored = anomalies.with_flags(anomalies.deviation_zscore(_merged(spark, rows)))
        top = scored.orderBy(F.desc("z_close")).first()
        assert math.isclose(top.z_close, (n - 1) / math.sqrt(n), rel_tol=1e-12)
        assert top.flag_close is flagged


def test_flagged_open_on_fourth_row_reads_trimmed_row(spark):
    rows = [(10.0, 10.0, 10.0, 10.0)] * 70
    rows[2] = (10.0, 10.0, 10.0, 10.5)  # the close the repair will copy
    rows[3] = (30.0, 10.0, 10.0, 10.0)  # an open spike on the fourth row
    out = anomalies.smooth_anomalies(_merged(spark, rows)).orderBy("day").collect()
    assert len(out) == 67
    assert out[0].open_b == 10.5


def test_flat_candles_are_kept(spark):
    rows = [(10.0, 10.0, 10.0, 10.0)] * 10
    merged = _merged(spark, rows, a_row=(10.0, 10.0, 10.0, 10.0, 0.0))
    out = anomalies.smooth_anomalies(merged).collect()
    assert len(out) == 7 and all(r.open_b == 10.0 and r.volume_a == 0.0 for r in out)


def test_iterative_repair_reaches_a_fixpoint(spark, data_root):
    from candlebridge.plans.candles import CandleInputs

    merged = CandleInputs(spark, f"{data_root}/sf0.001").merged()
    result = anomalies.iterative_spike_repair(merged)
    assert result.count() == anomalies.smooth_anomalies(merged).count()
    rounds = {r.symbol_b: r.rounds for r in result.select("symbol_b", "rounds").distinct().collect()}
    assert all(0 <= v <= 20 for v in rounds.values())
    assert max(rounds.values()) >= 1
