"""How well the repair finds and mends errors whose true values are known."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.operators.align import PAIR_COLS, PRICES
from candlebridge.operators.anomalies import apply_repairs, deviation_zscore, with_flags
from candlebridge.session import saved

#: Of every hundred rows of a pair, the one whose price is falsified, and by what factor.
ERRORS = {"open": (20, 2.0), "high": (40, 2.0), "low": (60, 0.5), "close": (80, 2.0)}


def with_known_errors(merged: DataFrame) -> DataFrame:
    """``merged`` with falsified venue b prices; ``true_f`` holds the value before, null where nothing changed."""
    number = F.row_number().over(Window.partitionBy("symbol_a", "symbol_b").orderBy("day"))
    rows = merged.withColumn("number", number)
    for f, (at, factor) in ERRORS.items():
        price = F.col(f"{f}_b")
        rows = rows.withColumn(f"true_{f}", F.when((F.col("number") % 100 == at) & (price != 0), price))
        rows = rows.withColumn(f"{f}_b", F.when(F.col(f"true_{f}").isNotNull(), price * factor).otherwise(price))
    return rows.drop("number")


def repair_backtest(merged: DataFrame, thresholds: tuple[float, ...] = (2.5, 5.0, 7.5, 10.0)) -> DataFrame:
    """Per threshold, pair and price field: errors planted and caught, other flags, and what is left of the errors.

    Scores don't depend on the threshold, so they are computed and written once.
    """
    scored = saved(deviation_zscore(with_known_errors(merged)), "scored")
    rows = reduce(DataFrame.unionByName, [
        apply_repairs(with_flags(scored, t)).withColumn("threshold", F.lit(float(t))) for t in thresholds])
    fields = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"flag_{f}").alias("flag"), F.col(f"true_{f}").alias("true"), F.col(f"{f}_b_new").alias("repaired"))
        for f in PRICES
    ])).alias("v")
    planted = F.col("true").isNotNull()
    left = F.when(planted, F.abs(F.col("repaired") - F.col("true")) / F.abs("true"))
    return rows.select("threshold", *PAIR_COLS, fields).select("threshold", *PAIR_COLS, "v.*").groupBy("threshold", *PAIR_COLS, "field").agg(
        F.count_if(planted).alias("planted"), F.count_if(planted & F.col("flag")).alias("caught"),
        F.count_if(~planted & F.col("flag")).alias("other_flags"), F.avg(left).alias("mean_error"),
    )
