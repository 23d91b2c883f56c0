"""Scoring venue b against venue a, flagging and repairing abnormal prices.

A pair's statistics cover its whole aligned history, so every step is a
window partitioned by the pair.  A pair has one row per day, which bounds a
window partition by the calendar whatever the data volume.  Statistics, lag,
lead and row numbers share one shuffle and one sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.functions import null_safe_changed, relative_deviation, round_half_even
from candlebridge.operators.align import A_COLS, B_COLS, PAIR_COLS, PRICES

THRESHOLD = 7.5


def _pair_w():
    """The pair's whole history.  Ordered by day with a full frame, so the
    statistics share one sort with the day-ordered lag, lead and row number."""
    return (
        Window.partitionBy("symbol_a", "symbol_b")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _day_w():
    return Window.partitionBy("symbol_a", "symbol_b").orderBy("day")
HEAD_TRIM = 3
MIN_ALIGNED_DAYS = 367


def deviation_zscore(merged: DataFrame) -> DataFrame:
    """Per price field: ``dev = 2|a - b| / (a + b)`` and its z-score over the
    pair's whole history (sample standard deviation).  Keeps merged columns."""
    out = merged.select(
        "*", *[relative_deviation(f"{f}_a", f"{f}_b").alias(f"dev_{f}") for f in PRICES]
    )
    return out.select(
        "*",
        *[
            F.try_divide(
                F.col(f"dev_{f}") - F.avg(f"dev_{f}").over(_pair_w()),
                F.stddev_samp(f"dev_{f}").over(_pair_w()),
            ).alias(f"z_{f}")
            for f in PRICES
        ],
    )


def with_flags(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``flag_f = |z_f| > threshold`` (false for null z) and the clamp masks."""
    flags = {
        f"flag_{f}": F.coalesce(F.abs(f"z_{f}") > threshold, F.lit(False)) for f in PRICES
    }
    out = scored.withColumns(flags)
    return out.withColumns(
        {
            "high_clamp": F.coalesce(
                F.col("flag_high") & (F.col("high_b") > F.col("high_a")), F.lit(False)
            ),
            "low_clamp": F.coalesce(
                F.col("flag_low") & (F.col("low_b") < F.col("low_a")), F.lit(False)
            ),
        }
    )


def flag_outliers(merged: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Days on which at least one of venue b's prices is abnormal."""
    flagged = with_flags(deviation_zscore(merged), threshold)
    return flagged.where(
        F.col("flag_open") | F.col("flag_high") | F.col("flag_low") | F.col("flag_close")
    ).select(
        *PAIR_COLS,
        "day",
        "flag_open",
        "flag_high",
        "flag_low",
        "flag_close",
        "high_clamp",
        "low_clamp",
    )


def apply_repairs(flagged: DataFrame) -> DataFrame:
    """The repair rules, in order, on rows that carry flags.

    1. A flagged open takes the previous row's landed close.
    2. A flagged close takes the next row's open *after* step 1, so a spike on
       a close followed by one on the next open survives, as intended.
    3. A flagged high above venue a's high takes venue a's high.
    4. A flagged low below venue a's low takes venue a's low.
    Steps 1 and 2 are separate projections over the same window.
    """
    step1 = flagged.withColumn(
        "open_b_new",
        F.when(F.col("flag_open"), F.lag("close_b").over(_day_w())).otherwise(F.col("open_b")),
    )
    return step1.withColumns(
        {
            "close_b_new": F.when(
                F.col("flag_close"), F.lead("open_b_new").over(_day_w())
            ).otherwise(F.col("close_b")),
            "high_b_new": F.when(F.col("high_clamp"), F.col("high_a")).otherwise(
                F.col("high_b")
            ),
            "low_b_new": F.when(F.col("low_clamp"), F.col("low_a")).otherwise(
                F.col("low_b")
            ),
        }
    )


def repair_all_rows(merged: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scores, flags and repaired values for every aligned row, with the row's
    position in its pair (``day_index``) and the pair's row count."""
    repaired = apply_repairs(with_flags(deviation_zscore(merged), threshold))
    return repaired.withColumns(
        {
            "day_index": F.row_number().over(_day_w()),
            "pair_days": F.count(F.lit(1)).over(_pair_w()),
        }
    )


def _repaired_values(rows: DataFrame, places: int) -> DataFrame:
    b_new = {
        "open_b": "open_b_new",
        "high_b": "high_b_new",
        "low_b": "low_b_new",
        "close_b": "close_b_new",
        "volume_b": "volume_b",
    }
    return rows.select(
        *PAIR_COLS,
        "day",
        *[round_half_even(c, places).alias(c) for c in A_COLS],
        *[round_half_even(b_new[c], places).alias(c) for c in B_COLS],
    )


def smooth_anomalies(
    merged: DataFrame,
    threshold: float = THRESHOLD,
    head_trim: int = HEAD_TRIM,
    places: int = 8,
    settled_only: bool = False,
) -> DataFrame:
    """Score, repair, drop each pair's first ``head_trim`` rows and round.

    ``settled_only`` leaves out a last row whose close is flagged: its repair
    needs the open of a day that has not come yet."""
    rows = repair_all_rows(merged, threshold).where(F.col("day_index") > head_trim)
    if settled_only:
        rows = rows.where(~F.col("flag_close") | (F.col("day_index") < F.col("pair_days")))
    return _repaired_values(rows, places)


def repaired_daily_candles(
    merged: DataFrame,
    threshold: float = THRESHOLD,
    head_trim: int = HEAD_TRIM,
    min_days: int = MIN_ALIGNED_DAYS,
    places: int = 8,
) -> DataFrame:
    """smooth_anomalies for the pairs with at least ``min_days`` aligned rows,
    counted before the head trim.  Scores use each pair's whole history."""
    rows = repair_all_rows(merged, threshold).where(
        (F.col("day_index") > head_trim) & (F.col("pair_days") >= min_days)
    )
    return _repaired_values(rows, places)


def repair_audit(merged: DataFrame, threshold: float = THRESHOLD, places: int = 8) -> DataFrame:
    """Every venue b price the repair changes, with before, after and z."""
    rows = repair_all_rows(merged, threshold)
    field = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"{f}_b").alias("before"),
                    F.col(f"{f}_b_new").alias("after"),
                    F.col(f"z_{f}").alias("z"),
                )
                for f in PRICES
            ]
        )
    ).alias("c")
    cells = rows.select(*PAIR_COLS, "day", field).select(*PAIR_COLS, "day", "c.*")
    return cells.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *PAIR_COLS,
        "day",
        "field",
        round_half_even("before", places).alias("before"),
        round_half_even("after", places).alias("after"),
        "z",
    )


def post_repair_range_violations(smoothed: DataFrame) -> DataFrame:
    """Repaired venue b candles whose four prices no longer form a range."""
    o, h, l, c = (F.col(f"{f}_b") for f in PRICES)
    complete = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    broken = (l > h) | (l > F.least(o, c)) | (h < F.greatest(o, c))
    return smoothed.where(complete & broken).select(
        *PAIR_COLS, "day", "open_b", "high_b", "low_b", "close_b"
    )


def iterative_spike_repair(
    merged: DataFrame,
    threshold: float = THRESHOLD,
    max_rounds: int = 20,
    head_trim: int = HEAD_TRIM,
    places: int = 8,
) -> DataFrame:
    """Repeat scoring and repair until a round changes nothing (or
    ``max_rounds``), so spikes that masked each other are found too.

    Each round is one window pass over the pairs that the round before changed:
    a pair whose round changed nothing stays unchanged in every later round and
    is set aside.  ``rounds`` counts the rounds that changed a pair.  Each
    round's result is checkpointed to the shared work folder, which cuts the
    lineage and lets a lost executor recompute from the last round only.
    """
    from candlebridge.session import work_dir

    work_dir(merged.sparkSession)
    base_cols = [*PAIR_COLS, "day", *A_COLS, *B_COLS]
    state = merged.select(*base_cols, F.lit(0).alias("rounds")).checkpoint(eager=True)
    settled: list[DataFrame] = []
    for _ in range(max_rounds):
        rep = apply_repairs(with_flags(deviation_zscore(state), threshold))
        changed_row = (
            null_safe_changed("open_b", "open_b_new")
            | null_safe_changed("close_b", "close_b_new")
            | null_safe_changed("high_b", "high_b_new")
            | null_safe_changed("low_b", "low_b_new")
        )
        rep = rep.withColumn(
            "pair_changed", F.max(changed_row.cast("int")).over(_pair_w())
        )
        nxt = rep.select(
            *PAIR_COLS,
            "day",
            *A_COLS,
            F.col("open_b_new").alias("open_b"),
            F.col("high_b_new").alias("high_b"),
            F.col("low_b_new").alias("low_b"),
            F.col("close_b_new").alias("close_b"),
            "volume_b",
            (F.col("rounds") + F.col("pair_changed")).alias("rounds"),
            "pair_changed",
        ).checkpoint(eager=True)
        settled.append(nxt.where("pair_changed = 0").drop("pair_changed"))
        state = nxt.where("pair_changed = 1").drop("pair_changed")
        if state.isEmpty():
            break
    ranked = reduce(DataFrame.unionByName, settled, state).withColumn("day_index", F.row_number().over(_day_w()))
    return ranked.where(F.col("day_index") > head_trim).select(
        *PAIR_COLS,
        "day",
        *[round_half_even(c, places).alias(c) for c in (*A_COLS, *B_COLS)],
        F.col("rounds").cast("int").alias("rounds"),
    )
