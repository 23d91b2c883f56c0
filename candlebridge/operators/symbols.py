"""Symbols: matching listings across venues, listing history and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("symbol_a", "symbol_b")


def latest_listings(listings: DataFrame, venue: str) -> DataFrame:
    """One venue's rows on its latest listing date.  The date is a scalar
    subquery, so the listings are filtered rather than joined."""
    rows = listings.where(F.col("venue") == venue)
    latest = rows.agg(F.max("listing_date")).scalar()
    return rows.where(F.col("listing_date") == latest)


def common_symbols(listings: DataFrame) -> DataFrame:
    """Pairs listed on both venues on their latest listing dates, matched on
    the separator-free key.  Every match is kept: a key with two native names
    on one venue gives two rows."""
    a = latest_listings(listings, "a").select("key", F.col("native_symbol").alias("symbol_a"))
    b = latest_listings(listings, "b").select("key", F.col("native_symbol").alias("symbol_b"))
    return a.join(b, "key").select("key", "symbol_a", "symbol_b").distinct()


def symbol_collisions(listings: DataFrame) -> DataFrame:
    """Keys that stand for several native names on one venue, on any date."""
    names = listings.select("venue", "key", "native_symbol").distinct()
    per_key = names.groupBy("venue", "key").agg(
        F.count(F.lit(1)).alias("names")
    ).where(F.col("names") > 1)
    return names.join(per_key, ["venue", "key"]).select(
        "venue", "key", "native_symbol", "names"
    )


def listing_dates(listings: DataFrame) -> DataFrame:
    """Each venue's listing dates with their position, previous and next date.

    The window holds one row per venue and date, so its partitions are bounded
    by the calendar, not by the number of listed symbols."""
    w = Window.partitionBy("venue").orderBy("listing_date")
    return (
        listings.select("venue", "listing_date")
        .distinct()
        .select(
            "venue",
            "listing_date",
            F.row_number().over(w).alias("date_index"),
            F.lag("listing_date").over(w).alias("prev_date"),
            F.lead("listing_date").over(w).alias("next_date"),
        )
    )


def listing_changes(listings: DataFrame) -> DataFrame:
    """Symbols added, removed, deactivated or reactivated between each venue's
    consecutive listing dates.  A venue's first date gives no rows."""
    dates = listing_dates(listings)
    rows = listings.join(dates, ["venue", "listing_date"])
    now = rows.where(F.col("prev_date").isNotNull()).select(
        "venue", "native_symbol", "listing_date", F.col("active").alias("active_now")
    )
    before = rows.where(F.col("next_date").isNotNull()).select(
        "venue",
        "native_symbol",
        F.col("next_date").alias("listing_date"),
        F.col("active").alias("active_before"),
        F.lit(True).alias("was_listed"),
    )
    both = now.withColumn("is_listed", F.lit(True)).join(
        before, ["venue", "native_symbol", "listing_date"], "full"
    )
    change = (
        F.when(F.col("was_listed").isNull(), "added")
        .when(F.col("is_listed").isNull(), "removed")
        .when(F.col("active_before") & ~F.col("active_now"), "deactivated")
        .when(~F.col("active_before") & F.col("active_now"), "reactivated")
    )
    return both.select(
        "venue", "listing_date", "native_symbol", change.alias("change")
    ).where(F.col("change").isNotNull())


def listing_history(listings: DataFrame) -> DataFrame:
    """Validity intervals: one row per maximal run of consecutive listing
    dates on which a symbol is listed with the same active flag.

    ``valid_to`` is the venue's next listing date after the run, or null
    while the run reaches the latest date (a slowly changing history)."""
    dates = listing_dates(listings)
    rows = listings.join(dates.select("venue", "listing_date", "date_index"), ["venue", "listing_date"])
    run_w = Window.partitionBy("venue", "native_symbol", "active").orderBy("date_index")
    runs = (
        rows.withColumn("run", F.col("date_index") - F.row_number().over(run_w))
        .groupBy("venue", "native_symbol", "active", "run")
        .agg(
            F.any_value("key").alias("key"),
            F.min("listing_date").alias("valid_from"),
            F.max("date_index").alias("last_index"),
        )
    )
    after = dates.select(
        "venue",
        (F.col("date_index") - 1).alias("last_index"),
        F.col("listing_date").alias("valid_to"),
    )
    return runs.join(after, ["venue", "last_index"], "left").select(
        "venue", "native_symbol", "key", "active", "valid_from", "valid_to"
    )


def merge_listing_history(history: DataFrame, new_listing: DataFrame) -> DataFrame:
    """Upsert one newly landed listing date into an existing history.

    ``new_listing`` holds listing_ingest rows of one date per venue, later than
    every date already in the history.  Open runs continue when the symbol is
    still listed with the same flag and close at the new date otherwise; new
    runs open for everything else.  The result equals a rebuild from all dates.
    """
    # The flag can be null; two nulls are the same state.
    state = F.coalesce(F.col("active").cast("int"), F.lit(-1)).alias("state")
    run = ["venue", "native_symbol", "state"]
    new = new_listing.select(
        "venue", "native_symbol", "key", "active", state, F.col("listing_date").alias("new_date")
    )
    new_dates = new.select("venue", "new_date").distinct()
    open_runs = history.where(F.col("valid_to").isNull()).select("*", state)
    closed = history.where(F.col("valid_to").isNotNull())
    # Open runs of venues without a new date stay as they are.
    untouched = open_runs.join(new_dates, "venue", "left_anti")
    touched = open_runs.join(new_dates, "venue")
    cont = touched.join(
        new.select(*run).withColumn("still", F.lit(True)),
        run,
        "left",
    )
    continued = cont.select(
        "venue",
        "native_symbol",
        "key",
        "active",
        "valid_from",
        F.when(F.col("still").isNull(), F.col("new_date")).cast("date").alias("valid_to"),
    )
    opened = new.join(
        open_runs.select(*run),
        run,
        "left_anti",
    ).select(
        "venue",
        "native_symbol",
        "key",
        "active",
        F.col("new_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    cols = ["venue", "native_symbol", "key", "active", "valid_from", "valid_to"]
    return (
        closed.select(*cols)
        .unionByName(untouched.select(*cols))
        .unionByName(continued.select(*cols))
        .unionByName(opened.select(*cols))
    )


def unlisted_data(
    listings: DataFrame,
    intraday_bars: DataFrame,
    daily_candles: DataFrame,
    venue_a_trades: DataFrame,
    venue_b_trades: DataFrame,
) -> DataFrame:
    """Keys with landed data but no listing, and listed keys without data."""
    data = (
        intraday_bars.select(F.lit("a").alias("venue"), F.replace("symbol", F.lit("/"), F.lit("")).alias("key"))
        .unionByName(venue_a_trades.select(F.lit("a").alias("venue"), F.col("symbol").alias("key")))
        .unionByName(daily_candles.select(F.lit("b").alias("venue"), F.replace("instrument_id", F.lit("-"), F.lit("")).alias("key")))
        .unionByName(venue_b_trades.select(F.lit("b").alias("venue"), F.replace("instrument_id", F.lit("-"), F.lit("")).alias("key")))
        .distinct()
        .withColumn("has_data", F.lit(True))
    )
    listed = listings.select("venue", "key").distinct().withColumn("listed", F.lit(True))
    both = data.join(listed, ["venue", "key"], "full")
    status = F.when(F.col("listed").isNull(), "unlisted").when(
        F.col("has_data").isNull(), "no_data"
    )
    return both.select("venue", "key", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def history_gate(pairs: DataFrame, merged: DataFrame, min_days: int = 367) -> DataFrame:
    """Aligned days per common pair and whether it has at least ``min_days``."""
    counts = merged.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("aligned_days"))
    gated = pairs.join(counts, list(PAIR), "left")
    days = F.coalesce("aligned_days", F.lit(0).cast("bigint"))
    return gated.select(
        "key",
        "symbol_a",
        "symbol_b",
        days.alias("aligned_days"),
        (days >= min_days).alias("eligible"),
    )


def draw_order(seed: int) -> list:
    """A draw order that depends only on the seed and the pair itself."""
    h = F.sha2(F.concat_ws("|", F.lit(str(seed)), "symbol_a", "symbol_b"), 256)
    return [h, F.col("symbol_a"), F.col("symbol_b")]


def draw_pairs(pairs: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Draw ``k`` distinct pairs reproducibly from ``seed``.

    Each pair's rank is a hash of the seed and its names, so the draw ignores
    row order and partitioning and every pair can be drawn.  Only the ``k``
    drawn rows reach the driver, to fail clearly when there are fewer than k.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    drawn = pairs.orderBy(*draw_order(seed)).limit(k)
    rows = drawn.collect()
    if len(rows) < k:
        raise ValueError(f"cannot draw {k} pairs: only {len(rows)} available")
    return pairs.sparkSession.createDataFrame(rows, drawn.schema)
