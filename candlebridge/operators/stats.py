"""Per-pair statistics over aligned and daily candles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.operators.align import PAIR_COLS

PAIR = ["symbol_a", "symbol_b"]


def _varies(x: str) -> F.Column:
    return F.coalesce(F.var_samp(x) > 0, F.lit(False))


def safe_corr(x: str, y: str) -> F.Column:
    """Pearson correlation that gives null, rather than failing under ANSI
    arithmetic, when a series does not vary or has fewer than two values."""
    return F.try_divide(
        F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y))
    )


def daily_return_correlation(merged: DataFrame, min_returns: int = 3) -> DataFrame:
    """Correlation of the two venues' log returns between consecutive rows of
    each pair, using rows where all four closes are positive."""
    w = Window.partitionBy(*PAIR).orderBy("day")
    prev_a, prev_b = F.lag("close_a").over(w), F.lag("close_b").over(w)
    rows = merged.select(
        *PAIR_COLS,
        "close_a",
        "close_b",
        prev_a.alias("prev_a"),
        prev_b.alias("prev_b"),
    )
    ok = (
        (F.col("close_a") > 0)
        & (F.col("close_b") > 0)
        & (F.col("prev_a") > 0)
        & (F.col("prev_b") > 0)
    )
    rets = rows.select(
        *PAIR_COLS,
        F.when(ok, F.ln(F.col("close_a") / F.col("prev_a"))).alias("r_a"),
        F.when(ok, F.ln(F.col("close_b") / F.col("prev_b"))).alias("r_b"),
    )
    agg = rets.groupBy(*PAIR_COLS).agg(
        F.count("r_a").alias("n_returns"),
        safe_corr("r_a", "r_b").alias("c"),
        _varies("r_a").alias("va"),
        _varies("r_b").alias("vb"),
    )
    return agg.select(
        *PAIR_COLS,
        "n_returns",
        F.when(
            (F.col("n_returns") >= min_returns) & F.col("va") & F.col("vb"), F.col("c")
        ).alias("corr"),
    )


def venue_basis_regression(merged: DataFrame) -> DataFrame:
    """Least-squares fit ``close_b = alpha + beta close_a`` per pair."""
    rows = merged.where(F.col("close_a").isNotNull() & F.col("close_b").isNotNull())
    agg = rows.groupBy(*PAIR_COLS).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("close_a", "close_b").alias("cov"),
        F.var_samp("close_a").alias("var_a"),
        F.var_samp("close_b").alias("var_b"),
        F.avg("close_a").alias("mean_a"),
        F.avg("close_b").alias("mean_b"),
    )
    fit = (F.col("n") >= 2) & (F.col("var_a") > 0)
    beta = F.try_divide(F.col("cov"), F.col("var_a"))
    return agg.select(
        *PAIR_COLS,
        "n",
        F.when(fit, F.col("mean_b") - beta * F.col("mean_a")).alias("alpha"),
        F.when(fit, beta).alias("beta"),
        F.when(
            fit & (F.col("var_b") > 0),
            F.try_divide(F.col("cov") * F.col("cov"), F.col("var_a") * F.col("var_b")),
        ).alias("r2"),
    )


def venue_deviation_monthly(flagged: DataFrame) -> DataFrame:
    """Per pair and calendar month: days, mean and max close deviation, and
    days with an abnormal close.  ``flagged`` carries dev_close and flag_close."""
    return (
        flagged.withColumn("month", F.trunc("day", "month"))
        .groupBy(*PAIR_COLS, "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("dev_close").alias("mean_dev"),
            F.max("dev_close").alias("max_dev"),
            F.count_if(F.col("flag_close")).alias("flagged_days"),
        )
    )


def venue_volume_share(merged: DataFrame) -> DataFrame:
    """Monthly base volume of both venues on shared days, and venue b's share."""
    agg = (
        merged.withColumn("month", F.trunc("day", "month"))
        .groupBy(*PAIR_COLS, "month")
        .agg(
            F.coalesce(F.sum("volume_a"), F.lit(0.0)).alias("volume_a"),
            F.coalesce(F.sum("volume_b"), F.lit(0.0)).alias("volume_b"),
        )
    )
    return agg.withColumn(
        "share_b",
        F.try_divide(F.col("volume_b"), F.col("volume_a") + F.col("volume_b")),
    )


def realized_volatility_daily(bar_table: DataFrame, bar_hours: int = 4) -> DataFrame:
    """Square root of summed squared log returns between adjacent bars of each
    session day; a window partition holds one day of one market."""
    w = Window.partitionBy("symbol", "session_day").orderBy("open_time")
    prev_close = F.lag("close").over(w)
    prev_time = F.lag("open_time").over(w)
    adjacent = F.timestamp_add("HOUR", F.lit(bar_hours), prev_time) == F.col("open_time")
    ok = adjacent & (F.col("close") > 0) & (prev_close > 0)
    rets = bar_table.select(
        "symbol", "session_day", F.when(ok, F.ln(F.col("close") / prev_close)).alias("r")
    )
    agg = rets.groupBy("symbol", "session_day").agg(
        F.count("r").cast("int").alias("n_returns"), F.sum(F.col("r") * F.col("r")).alias("ss")
    )
    return agg.select(
        "symbol",
        "session_day",
        "n_returns",
        F.when(F.col("n_returns") > 0, F.sqrt("ss")).alias("vol"),
    )


def top_volume_pairs(daily: DataFrame, days: int = 30, top: int = 10) -> DataFrame:
    """The ``top`` symbols by quote volume over the last ``days`` session days
    of the data (close x volume, days without a close skipped)."""
    last = daily.agg(F.max("session_day")).scalar()
    window_rows = daily.where(F.col("session_day") > F.date_sub(last, days))
    per_symbol = window_rows.groupBy("symbol").agg(
        F.coalesce(
            F.sum(F.when(F.col("close").isNotNull(), F.col("close") * F.col("volume"))),
            F.lit(0.0),
        ).alias("quote_volume")
    )
    best = per_symbol.orderBy(F.col("quote_volume").desc(), "symbol").limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("quote_volume").desc(), "symbol")).cast("int"),
    )
    return ranked.select("rank", "symbol", "quote_volume")


def daily_log_returns(daily: DataFrame) -> DataFrame:
    """(symbol, session_day, r) with r = ln(close_d / close_(d-1)) when both
    calendar days have a positive close."""
    by_day = Window.partitionBy("symbol").orderBy("session_day")  # one row per day
    rows = daily.select(
        "symbol", "session_day", "close",
        F.when(F.lag("session_day").over(by_day) == F.date_sub("session_day", 1), F.lag("close").over(by_day)).alias("prev_close"),
    )
    return rows.where((F.col("close") > 0) & (F.col("prev_close") > 0)).select(
        "symbol", "session_day", F.ln(F.col("close") / F.col("prev_close")).alias("r")
    )


def _block_correlation_fn(min_days: int):
    """The per-block-pair function, built as a closure so executors receive it
    by value and need no copy of this package."""

    def _block_correlations(pdf: pd.DataFrame) -> pd.DataFrame:
        """Pairwise-complete correlation sums for the symbols of two blocks.

        The block pair's returns become two day x symbol matrices; masked matrix
        products give, for every symbol pair, the count and sums over the days
        both have a return, the way a distributed matrix multiply would."""
        bi, bj = pdf["block_i"].iloc[0], pdf["block_j"].iloc[0]
        left = pdf[pdf["block"] == bi]
        right = pdf[pdf["block"] == bj]
        x = left.pivot_table(index="session_day", columns="symbol", values="r", aggfunc="first")
        y = right.pivot_table(index="session_day", columns="symbol", values="r", aggfunc="first")
        days = x.index.union(y.index)
        x, y = x.reindex(days), y.reindex(days)
        mx, my = x.notna().to_numpy(float), y.notna().to_numpy(float)
        xv, yv = np.nan_to_num(x.to_numpy(float)), np.nan_to_num(y.to_numpy(float))
        n = mx.T @ my
        sx, sy = xv.T @ my, mx.T @ yv
        sxx, syy = (xv * xv).T @ my, mx.T @ (yv * yv)
        sxy = xv.T @ yv
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sy / n
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            corr = cov / np.sqrt(vx * vy)
        flat = (vx <= 1e-12 * np.maximum(sxx, 1e-300)) | (vy <= 1e-12 * np.maximum(syy, 1e-300))
        corr[flat | ~np.isfinite(corr)] = np.nan
        names_x, names_y = np.array(x.columns, object)[:, None], np.array(y.columns, object)[None, :]
        # Within one block each pair stands twice.
        i, j = np.nonzero((n >= min_days) & ((names_x < names_y) if bi == bj else (names_x != names_y)))
        one, two = names_x[i, 0], names_y[0, j]
        swap = one > two
        return pd.DataFrame({
            "symbol_1": np.where(swap, two, one), "symbol_2": np.where(swap, one, two),
            "n": n[i, j].astype("int64"), "corr": corr[i, j],
        })

    return _block_correlations


def pair_return_correlation_matrix(
    daily: DataFrame, min_days: int = 30, block_size: int = 64
) -> DataFrame:
    """Correlation of daily returns for every two symbols with at least
    ``min_days`` common return days.

    The symbols are hashed into blocks of about ``block_size``; each block
    pair is one task that multiplies the two blocks' day x symbol matrices.
    No per-day symbol pairs are ever materialised, and a task holds two
    blocks of returns, bounded by block size x calendar days.
    """
    rets = daily_log_returns(daily)
    blocks = daily.agg(F.ceil(F.countDistinct("symbol") / block_size).cast("int")).scalar()
    tagged = rets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks").cast("int"))
    partners = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    fanned = tagged.select("*", partners).select(
        "symbol",
        "session_day",
        "r",
        "block",
        F.least("block", "other").alias("block_i"),
        F.greatest("block", "other").alias("block_j"),
    )
    schema = "symbol_1 string, symbol_2 string, n bigint, corr double"
    return fanned.groupBy("block_i", "block_j").applyInPandas(_block_correlation_fn(min_days), schema)
