"""How the two venues' trade prices relate in time: which moves first, and when they part.

Both work on each venue's distinct trades and pair symbols whose keys are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.functions import floor_to_hours, relative_deviation
from candlebridge.operators.stats import safe_corr
from candlebridge.operators.trades import time_then_id, trade_number
from candlebridge.session import partitions_for


def _priced(trades: DataFrame) -> DataFrame:
    return trades.where("price > 0 and ts is not null")


def minute_returns(trades: DataFrame) -> DataFrame:
    """Log return per (venue, symbol, minute) from the minute's last price to that
    of the minute before; minutes that follow one without trades have none."""
    minute = F.date_trunc("minute", "ts").cast("timestamp_ntz")
    last = _priced(trades).groupBy("venue", "symbol", "key", minute.alias("minute")).agg(F.max_by("price", time_then_id()).alias("price"))
    w = Window.partitionBy("venue", "symbol").orderBy("minute")
    follows = F.lag("minute").over(w) == F.col("minute") - F.expr("interval 1 minute")
    moved = last.select("*", F.when(follows, F.log(F.col("price") / F.lag("price").over(w))).alias("ret"))
    return moved.where("ret is not null").select("venue", "symbol", "key", "minute", "ret")


def venue_lead_lag(trades: DataFrame, max_lag: int = 10, min_minutes: int = 30) -> DataFrame:
    """Correlation of venue a's return at a minute with venue b's ``lag`` minutes later.

    High values at positive lags mean that venue a moves first.  Each return of
    venue b is sent to the minutes it is compared with, so the join is an
    equality on (key, minute) and a busy pair spreads over all tasks.
    """
    returns = minute_returns(trades)
    a = returns.where("venue = 'a'").select("key", F.col("symbol").alias("symbol_a"), "minute", F.col("ret").alias("ret_a"))
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    b = returns.where("venue = 'b'").select("key", F.col("symbol").alias("symbol_b"), "minute", F.col("ret").alias("ret_b"), lags)
    b = b.withColumn("minute", F.timestamp_add("MINUTE", -F.col("lag"), F.col("minute")))
    vary = (F.min("ret_a") < F.max("ret_a")) & (F.min("ret_b") < F.max("ret_b"))
    found = a.join(b, ["key", "minute"]).groupBy("symbol_a", "symbol_b", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.when(vary, safe_corr("ret_a", "ret_b")).alias("corr"))
    return found.where(F.col("n") >= min_minutes)


def _prices_of_pairs(trades: DataFrame, tasks: int) -> DataFrame:
    """Each venue's price changes as rows of every pair they belong to."""
    # Of trades at one moment, that with the largest id sets the price.
    moment = ["venue", "symbol", "key", "ts"]
    prices = _priced(trades).repartition(tasks, *moment).groupBy(*moment).agg(F.max_by("price", trade_number()).alias("price"))
    names = _priced(trades).select("venue", "symbol", "key").distinct()
    a, b = (names.where(F.col("venue") == v).select("key", F.col("symbol").alias(f"symbol_{v}")) for v in "ab")
    pairs = a.join(b, "key")
    sides = []
    for v in "ab":
        own = prices.where(F.col("venue") == v).select("venue", F.col("symbol").alias(f"symbol_{v}"), "ts", "price")
        sides.append(own.join(F.broadcast(pairs), f"symbol_{v}").select("symbol_a", "symbol_b", "venue", "ts", "price"))
    return sides[0].unionByName(sides[1])


def price_gap_episodes(trades: DataFrame, max_age: int = 300, min_gap: float = 0.002) -> DataFrame:
    """Periods in which a pair's prices stay more than ``min_gap`` apart with the same venue dearer.

    A venue's price is that of its latest trade and lapses after ``max_age``
    seconds.  Every pair's time line is cut into hours, or longer slices for
    longer lives, that tasks work on apart: a slice needs only the trades that
    are still in force when it begins, and periods that meet where one ends are
    joined afterwards.
    """
    tasks, hours = partitions_for(trades), max(1, -(-max_age // 3600))
    pair, age = ["symbol_a", "symbol_b"], F.make_dt_interval(secs=F.lit(max_age))
    moves = _prices_of_pairs(trades, tasks).withColumn("until", F.col("ts") + age)
    length = F.make_dt_interval(hours=F.lit(hours))
    slices = F.explode(F.sequence(floor_to_hours("ts", hours), floor_to_hours("until", hours), length)).alias("slice")
    moves = moves.select(*pair, "venue", "ts", "price", "until", slices)

    def side(v: str) -> Column:
        return F.when(F.col("venue") == v, F.struct("price", "until"))

    # Moments at which something may change: a trade, its lapse, and the start
    # of a slice that begins with a price in force.
    trade = moves.select(*pair, "slice", F.col("ts").alias("at"), side("a").alias("a"), side("b").alias("b"))
    lapse = moves.where(floor_to_hours("until", hours) == F.col("slice")).select(*pair, "slice", F.col("until").alias("at"))
    begin = moves.where(F.col("ts") < F.col("slice")).select(*pair, "slice", F.col("slice").alias("at"))
    changes = trade.unionByName(lapse, True).unionByName(begin, True).repartition(2 * tasks, *pair, "slice")
    moments = changes.groupBy(*pair, "slice", "at").agg(
        F.max("a").alias("a"), F.max("b").alias("b"))

    w = Window.partitionBy(*pair, "slice").orderBy("at")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = moments.select(
        *pair, "slice", "at", F.last("a", True).over(so_far).alias("a"), F.last("b", True).over(so_far).alias("b"),
        F.coalesce(F.lead("at").over(w), F.col("slice") + length).alias("next"),
    ).where(F.col("at") >= F.col("slice"))
    valid = (F.col("a.until") > F.col("at")) & (F.col("b.until") > F.col("at"))
    gap = F.when(valid, relative_deviation("a.price", "b.price"))
    state = F.when(F.col("a.price") > F.col("b.price"), "a").otherwise("b")
    apart = now.withColumn("gap", gap).where(F.col("gap") > min_gap).select(
        *pair, F.col("at").alias("gap_start"), F.col("next").alias("gap_end"), state.alias("dearer"), "gap", "slice")

    def joined(rows: DataFrame, group: list[str]) -> DataFrame:
        """Rows that follow each other without a break, with the same venue dearer, become one."""
        order = Window.partitionBy(*group).orderBy("gap_start")
        goes_on = (F.lag("gap_end").over(order) == F.col("gap_start")) & (F.lag("dearer").over(order) == F.col("dearer"))
        begun = rows.withColumn("new", F.when(goes_on, 0).otherwise(1))
        begun = begun.withColumn("episode", F.sum("new").over(order))
        return begun.groupBy(*group, "episode").agg(
            F.min("gap_start").alias("gap_start"), F.max("gap_end").alias("gap_end"),
            F.first("dearer").alias("dearer"), F.max("gap").alias("gap")).drop("episode")

    episodes = joined(joined(apart, [*pair, "slice"]), pair)
    return episodes.select(*pair, "gap_start", "gap_end", "dearer", F.col("gap").alias("max_gap"))
