"""Aligning the two venues' daily candles per common pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.functions import round_half_even

FIELDS = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")
A_COLS = tuple(f"{f}_a" for f in FIELDS)
B_COLS = tuple(f"{f}_b" for f in FIELDS)
PAIR_COLS = ("key", "symbol_a", "symbol_b")
ALIGNED_COLS = (*PAIR_COLS, "day", *A_COLS, *B_COLS)


def _side(daily: DataFrame, symbol_col: str, name: str, suffix: str) -> DataFrame:
    return daily.select(
        F.col(symbol_col).alias(name),
        F.col("session_day").alias("day"),
        *[F.col(f).alias(f"{f}_{suffix}") for f in FIELDS],
    )


def merged_candles(
    pairs: DataFrame, daily_a: DataFrame, daily_b: DataFrame, places: int = 8
) -> DataFrame:
    """Both venues' daily candles side by side on the days both have.

    ``daily_a`` is venue a's gap-filled daily table (symbol, session_day, ...),
    ``daily_b`` venue b's candle table (instrument_id, session_day, ...).
    Values are rounded to ``places`` decimals, half to even; nothing else is
    filtered or changed.
    """
    a = _side(daily_a, "symbol", "symbol_a", "a")
    b = _side(daily_b, "instrument_id", "symbol_b", "b")
    joined = pairs.select(*PAIR_COLS).join(a, "symbol_a").join(b, ["symbol_b", "day"])
    return joined.select(
        *PAIR_COLS,
        "day",
        *[round_half_even(c, places).alias(c) for c in (*A_COLS, *B_COLS)],
    )


def merged_candles_outer(
    pairs: DataFrame,
    daily_a: DataFrame,
    daily_b: DataFrame,
    trim_tail: int = 2,
    places: int = 8,
) -> DataFrame:
    """Every day from a pair's first to last day on either venue, minus the
    last ``trim_tail`` days; a side without a candle has null prices and
    volume 0."""
    p = pairs.select(*PAIR_COLS)
    a = p.join(_side(daily_a, "symbol", "symbol_a", "a"), "symbol_a")
    b = p.join(_side(daily_b, "instrument_id", "symbol_b", "b"), "symbol_b")
    days = a.select(*PAIR_COLS, "day").unionByName(b.select(*PAIR_COLS, "day"))
    span = days.groupBy(*PAIR_COLS).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    calendar = span.select(
        *PAIR_COLS,
        F.explode(
            F.sequence(
                "first",
                F.date_sub("last", trim_tail),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("day"),
    ).where(F.datediff("last", "first") >= trim_tail)
    out = calendar.join(a, [*PAIR_COLS, "day"], "left").join(
        b, [*PAIR_COLS, "day"], "left"
    )
    vals = []
    for c in (*A_COLS, *B_COLS):
        v = round_half_even(c, places)
        if c.startswith("volume"):
            v = F.coalesce(v, F.lit(0.0))
        vals.append(v.alias(c))
    return out.select(*PAIR_COLS, "day", *vals)


def named_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``name``, which tells pairs apart in column and file names.

    It is the key, or both native names where several pairs share the key."""
    natives = F.concat_ws("_", F.replace("symbol_a", F.lit("/"), F.lit("~")), F.replace("symbol_b", F.lit("/"), F.lit("~")))
    alone = F.count(F.lit(1)).over(Window.partitionBy("key")) == 1
    return pairs.select(*PAIR_COLS).distinct().withColumn("name", F.when(alone, F.col("key")).otherwise(natives))


def wide_panel(repaired: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the chosen pairs on the days every chosen pair has a row.

    ``chosen`` holds the pairs (symbol_a, symbol_b).  A day is kept when its row count equals the number of
    chosen pairs (a scalar subquery), so a row counts even when its prices
    are null.  An empty choice gives no rows.
    """
    picked = chosen.select("symbol_a", "symbol_b").distinct()
    n = picked.agg(F.count(F.lit(1))).scalar()
    rows = repaired.join(picked, ["symbol_a", "symbol_b"], "left_semi")
    per_day = Window.partitionBy("day")
    return (
        rows.withColumn("present", F.count(F.lit(1)).over(per_day))
        .where(F.col("present") == n)
        .select("day", *PAIR_COLS, *A_COLS, *B_COLS)
    )


def pair_history_stats(
    pairs: DataFrame, daily_a: DataFrame, daily_b: DataFrame, merged: DataFrame
) -> DataFrame:
    """Per common pair: first and last day on each venue, shared days, and
    days found on only one venue (venue a's own candles, not gap-filled)."""
    p = pairs.select(*PAIR_COLS)
    a = daily_a.select(F.col("symbol").alias("symbol_a"), F.col("session_day").alias("day"))
    b = daily_b.select(F.col("instrument_id").alias("symbol_b"), F.col("session_day").alias("day"))
    days_a = p.join(a, "symbol_a").withColumn("in_a", F.lit(True))
    days_b = p.join(b, "symbol_b").withColumn("in_b", F.lit(True))
    both = days_a.join(days_b, [*PAIR_COLS, "day"], "full")
    per_pair = both.groupBy(*PAIR_COLS).agg(
        F.min(F.when(F.col("in_a"), F.col("day"))).alias("first_day_a"),
        F.max(F.when(F.col("in_a"), F.col("day"))).alias("last_day_a"),
        F.min(F.when(F.col("in_b"), F.col("day"))).alias("first_day_b"),
        F.max(F.when(F.col("in_b"), F.col("day"))).alias("last_day_b"),
        F.count_if(F.col("in_a") & F.col("in_b").isNull()).alias("only_a"),
        F.count_if(F.col("in_b") & F.col("in_a").isNull()).alias("only_b"),
    )
    aligned = merged.groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("aligned_days"))
    out = p.join(per_pair, list(PAIR_COLS), "left").join(aligned, ["symbol_a", "symbol_b"], "left")
    return out.select(
        *PAIR_COLS,
        "first_day_a",
        "last_day_a",
        "first_day_b",
        "last_day_b",
        F.coalesce("aligned_days", F.lit(0).cast("bigint")).alias("aligned_days"),
        F.coalesce("only_a", F.lit(0).cast("bigint")).alias("only_a"),
        F.coalesce("only_b", F.lit(0).cast("bigint")).alias("only_b"),
    )
