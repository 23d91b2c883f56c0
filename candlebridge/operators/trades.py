"""Trade analytics over the deduplicated trade table of both venues."""

from __future__ import annotations

import decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.functions import (
    DECIMAL_PATTERN,
    floor_to_hours,
    parse_decimal,
    relative_deviation,
    session_day,
)
from candlebridge.session import partitions_for

TRADE_KEY = ("venue", "symbol")
LATEST_COLS = ("venue", "symbol", "trade_id", "ts", "price", "size", "side", "rank")


def trade_number(trade_id: str = "trade_id"):
    """What orders trade ids as numbers of any length: how many digits, then the digits."""
    digits = F.regexp_replace(trade_id, "^0+(?=[0-9])", "")
    return F.when(F.col(trade_id).rlike(r"^[0-9]+\z"), F.struct(F.length(digits).alias("length"), digits.alias("digits")))


def latest_trades(trades: DataFrame, limit_a: int = 1000, limit_b: int = 100) -> DataFrame:
    """The most recent trades per (venue, symbol): ``limit_a`` on venue a and
    ``limit_b`` on venue b, newest first.

    Each venue's limit is a literal filter on ``row_number``, which Spark
    plans as a group limit applied before the shuffle too, so only the top
    rows of each task move, however hot a pair is.
    """
    w = Window.partitionBy("venue", "symbol").orderBy(
        F.col("ts").desc_nulls_last(), trade_number().desc_nulls_last()
    )

    def top(venue: str, n: int) -> DataFrame:
        ranked = trades.where(F.col("venue") == venue).withColumn(
            "rank", F.row_number().over(w)
        )
        return ranked.where(F.col("rank") <= n)

    out = top("a", limit_a).unionByName(top("b", limit_b))
    return out.select(*LATEST_COLS).withColumn("rank", F.col("rank").cast("int"))


def time_then_id(ts: str = "ts", trade_id: str = "trade_id"):
    """Trade order: time, then trade id as a number."""
    return F.struct(F.col(ts), trade_number(trade_id))


def trade_bars_hourly(trades: DataFrame) -> DataFrame:
    """Hourly candles per (venue, symbol) from distinct trades."""
    hour = floor_to_hours("ts", 1)
    first = time_then_id()
    return (
        trades.withColumn("hour", hour)
        .groupBy("venue", "symbol", "hour")
        .agg(
            F.min_by("price", first).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", first).alias("close"),
            F.sum("size").alias("volume"),
            F.sum("quote_size").alias("quote_volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def _hourly_vwap(trades: DataFrame) -> DataFrame:
    return (
        trades.withColumn("hour", floor_to_hours("ts", 1))
        .groupBy("venue", "symbol", "key", "hour")
        .agg(
            F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias(
                "vwap"
            )
        )
    )


def trade_vwap_daily(trades: DataFrame, offset_hours: int = 16) -> DataFrame:
    """VWAP, volume and trade count per venue, symbol and session day."""
    return (
        trades.withColumn("session_day", session_day("ts", offset_hours))
        .groupBy("venue", "symbol", "session_day")
        .agg(
            F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias(
                "vwap"
            ),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def trade_side_imbalance(trades: DataFrame) -> DataFrame:
    """Taker buy and sell volume per venue, symbol and hour, and their balance."""
    agg = (
        trades.withColumn("hour", floor_to_hours("ts", 1))
        .groupBy("venue", "symbol", "hour")
        .agg(
            F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("size"))), F.lit(0.0)).alias("buy_volume"),
            F.coalesce(F.sum(F.when(F.col("side") == "sell", F.col("size"))), F.lit(0.0)).alias("sell_volume"),
        )
    )
    return agg.withColumn(
        "imbalance",
        F.try_divide(
            F.col("buy_volume") - F.col("sell_volume"),
            F.col("buy_volume") + F.col("sell_volume"),
        ),
    )


def cross_venue_trade_gap_hourly(trades: DataFrame) -> DataFrame:
    """Hourly VWAP gap between the venues for symbols whose keys match."""
    hourly = _hourly_vwap(trades).where(F.col("vwap").isNotNull())
    a = hourly.where(F.col("venue") == "a").select(
        "key", "hour", F.col("symbol").alias("symbol_a"), F.col("vwap").alias("vwap_a")
    )
    b = hourly.where(F.col("venue") == "b").select(
        "key", "hour", F.col("symbol").alias("symbol_b"), F.col("vwap").alias("vwap_b")
    )
    return a.join(b, ["key", "hour"]).select(
        "symbol_a",
        "symbol_b",
        "hour",
        "vwap_a",
        "vwap_b",
        relative_deviation("vwap_a", "vwap_b").alias("gap"),
    )


def trade_snapshot_overlap(trade_rows: DataFrame, request_times: DataFrame) -> DataFrame:
    """Per (venue, symbol): snapshots, landed rows, distinct trades, their
    ratio, and how many snapshots share no trade with the previous one.

    ``trade_rows`` holds (venue, symbol, request_id, trade_id) per landed row.
    Snapshots are numbered in their order, so a trade whose copies have
    consecutive numbers is one that two successive snapshots share.
    """
    market = ["venue", "symbol"]
    order = Window.partitionBy(*market).orderBy(F.col("requested_at").asc_nulls_first(), "request_id")
    snaps = trade_rows.select(*market, "request_id").distinct().join(request_times, "request_id", "left")
    snaps = snaps.select(*market, "request_id", F.row_number().over(order).alias("number"))
    copies = trade_rows.join(snaps, [*market, "request_id"]).select(*market, "trade_id", "number")
    before = F.lag("number").over(Window.partitionBy(*market, "trade_id").orderBy("number"))
    seen = copies.repartition(partitions_for(trade_rows), *market, "trade_id").withColumn("before", before)
    per_snapshot = seen.groupBy(*market, "number").agg(
        F.count_if(F.col("before").isNull() | (F.col("before") < F.col("number"))).alias("rows"),
        F.count_if(F.col("before").isNull()).alias("new"),
        F.max(F.coalesce(F.col("before") == F.col("number") - 1, F.lit(False))).alias("shares"),
    )
    counts = per_snapshot.groupBy(*market).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("rows").alias("landed_rows"),
        F.sum("new").alias("distinct_trades"),
        F.count_if((F.col("number") > 1) & ~F.col("shares")).alias("disjoint"),
    )
    dup_ratio = F.try_divide(F.col("landed_rows").cast("double"), F.col("distinct_trades"))
    return counts.select(*market, "snapshots", "landed_rows", "distinct_trades", dup_ratio.alias("dup_ratio"), "disjoint")


def _long_notional(price: pd.Series, qty: pd.Series, quote: pd.Series, places: pd.Series) -> pd.DataFrame:
    """``price * qty`` to so many places, and whether ``quote`` is more than one unit off, for numbers of any length."""
    rows = []
    longest = sum(max(map(len, texts), default=0) for texts in (price, qty, quote))
    with decimal.localcontext(prec=longest + 20):
        for p, q, given, n in zip(price, qty, quote, places):
            unit = decimal.Decimal(1).scaleb(-n)
            expected = (decimal.Decimal(p) * decimal.Decimal(q)).quantize(unit, decimal.ROUND_HALF_EVEN)
            rows.append((float(expected), abs(decimal.Decimal(given) - expected) > unit))
    return pd.DataFrame(rows, columns=["expected", "differs"])


def quote_qty_check(venue_a_trades: DataFrame, request_times: DataFrame, places: int = 8) -> DataFrame:
    """Venue a trades whose quoted notional is not price x qty.

    The product is computed in exact decimal arithmetic from the texts and
    rounded half to even, so no binary rounding can fake a mismatch.  The few
    trades with numbers of more than 12 digits on either side of the point,
    which the decimal type cannot multiply, are settled in Python.  Only text
    that is not a decimal number counts as bad text.
    """
    dealt = venue_a_trades.join(request_times, "request_id", "left").repartition(partitions_for(venue_a_trades), "symbol", "trade_id")
    one = dealt.groupBy("symbol", "trade_id").agg(
        F.max_by(F.struct("price", "qty", "quote_qty"), F.struct("requested_at", "request_id")).alias("t"))

    def exact(c: str):
        # Null where the text has more digits than the type holds.
        text, value = F.col(f"t.{c}"), F.col(f"t.{c}").try_cast("decimal(24,12)")
        return F.when(text.rlike(DECIMAL_PATTERN) & ~text.rlike(r"\.[0-9]{12}[0-9]*[1-9]"), value)

    numbers = {c: parse_decimal(f"t.{c}") for c in ("price", "qty", "quote_qty")}
    # A whole and a fractional part keep both products within 38 digits.
    whole = F.floor(exact("qty")).cast("decimal(13,0)")
    rest = (exact("qty") - whole).cast("decimal(13,12)")
    product = (exact("price") * whole).try_cast("decimal(38,18)") + (exact("price") * rest).cast("decimal(38,18)")
    precise = F.bround(product, places)
    differs = F.abs(exact("quote_qty") - precise) > F.lit(1).cast("decimal(38,18)") / F.lit(10**places)
    readable = numbers["price"].isNotNull() & numbers["qty"].isNotNull() & numbers["quote_qty"].isNotNull()
    checked = one.select(
        "symbol", "trade_id", "t", *[v.alias(c) for c, v in numbers.items()], readable.alias("readable"), differs.alias("differs"),
        precise.cast("double").alias("expected"),
    ).where(~F.col("readable") | F.coalesce("differs", F.lit(True)))
    long_notional = F.pandas_udf(_long_notional, "expected double, differs boolean")
    text = [F.when(F.col(c).isNotNull(), F.col(f"t.{c}")).otherwise("0") for c in numbers]
    settled = checked.withColumn("long", long_notional(*text, F.lit(places)))
    known = F.col("price").isNotNull() & F.col("qty").isNotNull()
    return settled.where(~F.col("readable") | F.coalesce("differs", "long.differs")).select(
        "symbol", "trade_id", *numbers, F.when(known, F.coalesce("expected", "long.expected")).alias("expected"),
    )


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 100000) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)
    without gathering a group's values in one place.

    An approximate quantile sketch brackets the middle ranks; only distinct
    values in that narrow band are ranked, each with its number of rows, so ties
    cost nothing.  When the band misses the middle (it cannot for the sketch's
    error bound, but it is checked), all distinct values of the group are ranked.
    """
    rows = df.select(*keys, F.col(value).alias("v")).where(F.col("v").isNotNull())
    margin = 3.0 / accuracy
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("b"),
    ).select(
        *keys, F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"),
        # ranks (1-based) of the two middle values
        F.floor((F.col("n") + 1) / 2).alias("r1"), F.floor(F.col("n") / 2 + 1).alias("r2"),
    )
    # One row per group goes to the values, so those of a large group stay spread over the tasks.
    below = F.col("v") < F.col("lo")
    inside = ~below & (F.col("v") <= F.col("hi"))
    known = rows.join(F.broadcast(bounds), keys).groupBy(*keys, "lo", "hi", "r1", "r2").agg(
        F.count_if(below).alias("below"), F.count_if(inside).alias("inside"))
    band_ok = (F.col("below") < F.col("r1")) & (F.col("below") + F.col("inside") >= F.col("r2"))
    known = known.withColumn("band_ok", band_ok)
    banded = rows.join(F.broadcast(known), keys).where(~F.col("band_ok") | inside).groupBy(
        *keys, "r1", "r2", "below", "band_ok", "v").agg(F.count(F.lit(1)).alias("times"))
    up_to = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = banded.withColumn("last", F.sum("times").over(up_to) + F.when(F.col("band_ok"), F.col("below")).otherwise(0))

    def at(rank: str) -> Column:
        """The value that holds a rank: the first whose rows reach it."""
        return F.min(F.when(F.col("last") >= F.col(rank), F.col("v")))

    return ranked.groupBy(*keys).agg(((at("r1") + at("r2")) / 2).alias("median"))


def large_trades(trades: DataFrame, factor: float = 20.0) -> DataFrame:
    """Trades whose notional exceeds ``factor`` times their pair's median."""
    med = exact_median(trades, ["venue", "symbol"], "quote_size")
    return (
        trades.join(F.broadcast(med), ["venue", "symbol"])
        .where(F.col("quote_size") > F.lit(factor) * F.col("median"))
        .select(
            "venue",
            "symbol",
            "trade_id",
            "ts",
            "quote_size",
            F.col("median").alias("median_quote_size"),
        )
    )


def with_reference_price(trades: DataFrame) -> DataFrame:
    """Venue b's trades with the latest venue a trade of their key at or before
    their time, as ``ref_ts`` and ``ref_price``; those without one are left out.

    Trades meet within an hour of a key.  What an hour begins with comes from
    one row per earlier hour, so a busy pair spreads over many tasks.
    """
    hour = floor_to_hours("ts", 1).alias("hour")
    no_trade = F.lit(None).cast("struct<trade_id:string,price:double>")
    quotes = trades.where("venue = 'a' and price is not null").select(
        F.col("symbol").alias("key"), hour, "ts",
        F.struct("ts", trade_number().alias("number"), "price").alias("ref"),
        F.lit(None).cast("string").alias("symbol"), no_trade.alias("trade"),
    )
    asked = trades.where("venue = 'b' and ts is not null").select(
        "key", hour, "ts", F.lit(None).cast(quotes.schema["ref"].dataType).alias("ref"),
        "symbol", F.struct("trade_id", "price").alias("trade"),
    )
    rows = quotes.unionByName(asked)
    earlier = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("key", "hour").agg(F.max("ref").alias("ref")).select("key", "hour", F.max("ref").over(earlier).alias("before"))
    # The frame ends with all trades of the same time, and the largest struct is the latest.
    so_far = Window.partitionBy("key", "hour").orderBy("ts")
    found = rows.withColumn("ref", F.max("ref").over(so_far)).where("trade is not null").join(hours, ["key", "hour"])
    return found.withColumn("ref", F.coalesce("ref", "before")).where("ref is not null").select(
        "symbol", "trade.trade_id", "ts", "trade.price", F.col("ref.ts").alias("ref_ts"), F.col("ref.price").alias("ref_price")
    )


def abnormal_trade_prices(priced: DataFrame, threshold: float = 7.5) -> DataFrame:
    """Deviation of each trade from its reference price, standardised over the
    symbol's trades, and whether it is abnormal."""
    scored = priced.withColumn("dev", relative_deviation("price", "ref_price"))
    usual = scored.groupBy("symbol").agg(F.avg("dev").alias("mean"), F.stddev_samp("dev").alias("spread"))
    z = F.try_divide(F.col("dev") - F.col("mean"), F.col("spread"))
    return scored.join(usual, "symbol").withColumn("z", z).select(
        *priced.columns, "dev", "z", F.coalesce(F.abs("z") > threshold, F.lit(False)).alias("abnormal")
    )


def trades_in_bars(trades: DataFrame, bar_table: DataFrame, bar_hours: int = 4) -> DataFrame:
    """Venue a trades joined to the bar they fall in (key and bar start)."""
    t = trades.where(F.col("venue") == "a").select(
        "key", "trade_id", "ts", "price", "size", floor_to_hours("ts", bar_hours).alias("open_time")
    )
    bars = bar_table.select(
        "key", "open_time", "low", "high", "volume", "is_final"
    )
    return t.join(bars, ["key", "open_time"])


def trade_price_outside_candle(trades: DataFrame, bar_table: DataFrame) -> DataFrame:
    """Venue a trades priced outside the final bar's low..high range."""
    joined = trades_in_bars(trades, bar_table.where(
        F.col("is_final") & F.col("high").isNotNull() & F.col("low").isNotNull()
    ))
    return joined.where(
        (F.col("price") < F.col("low")) | (F.col("price") > F.col("high"))
    ).select(
        "key",
        "trade_id",
        "ts",
        "price",
        F.col("low").alias("bar_low"),
        F.col("high").alias("bar_high"),
    )


def trade_coverage_by_bar(trades: DataFrame, bar_table: DataFrame) -> DataFrame:
    """Share of each bar's volume that the collected venue a trades explain."""
    joined = trades_in_bars(trades, bar_table)
    agg = joined.groupBy("key", "open_time").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").alias("trade_volume"),
        F.any_value("volume").alias("bar_volume"),
    )
    return agg.withColumn(
        "coverage", F.try_divide(F.col("trade_volume"), F.col("bar_volume"))
    )


def trade_candle_reconciliation(hourly: DataFrame, bar_table: DataFrame) -> DataFrame:
    """Venue a's hourly trade candles, added up to 4-hour bars, beside the bars themselves.

    Trades without a bar keep a row with null bar columns; bars without trades
    have none.  Two markets with one key get a row each."""
    summed = (
        hourly.where(F.col("venue") == "a")
        .groupBy(F.col("symbol").alias("key"), floor_to_hours("hour", 4).alias("open_time"))
        .agg(
            F.count(F.lit(1)).alias("hours"), F.sum("trades").alias("trades"), F.sum("volume").alias("trade_volume"),
            F.max("high").alias("trade_high"), F.min("low").alias("trade_low"),
        )
    )
    bars = bar_table.select(
        "key", "open_time", "symbol", "is_final",
        F.col("volume").alias("bar_volume"), F.col("high").alias("bar_high"), F.col("low").alias("bar_low"),
    )
    return summed.join(bars, ["key", "open_time"], "left").select(
        "key", "symbol", "open_time", "is_final", "hours", "trades",
        "trade_volume", "bar_volume", (F.col("bar_volume") - F.col("trade_volume")).alias("volume_diff"),
        "trade_high", "bar_high", (F.col("bar_high") - F.col("trade_high")).alias("high_diff"),
        "trade_low", "bar_low", (F.col("trade_low") - F.col("bar_low")).alias("low_diff"),
    )


def approx_distinct_trades(trade_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trades per venue and landed symbol (HyperLogLog++,
    merged map-side, so no trade id is shuffled)."""
    return trade_rows.groupBy("venue", "symbol").agg(
        F.approx_count_distinct("trade_id", rsd).alias("approx_trades")
    )


def approx_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches, plus the count
    of non-null values."""
    vals = df.where(F.col(value).isNotNull())
    names = list(probs)
    agg = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [probs[k] for k in names], accuracy).alias("q"),
    )
    return agg.select(*keys, "n", *[F.col("q")[i].alias(k) for i, k in enumerate(names)])
