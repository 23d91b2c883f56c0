"""Mix sources to target weights by pivotal rounding.

Every document of a source should be taken the same, usually fractional,
number of times.  Pivotal rounding turns the fractions into whole copies: it
pairs two documents, moves probability from one to the other until one of them
is settled at 0 or 1, and goes on with what remains.  Here a window runs that
chain through blocks of documents of like size; each block leaves at most one
document open, and the open ones meet again in the next, much smaller level.
The number of words taken therefore stays within about one document of the
target for each source, however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.llm.common import WORD, saved

#: Probabilities are whole multiples of 1 / ONE, so their sums are exact.
ONE = 1 << 30
#: Documents that one block rounds in sequence.
BLOCK = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, most: float
) -> DataFrame:
    """``source_size`` and ``target`` per source, from ``source`` and ``size``.

    The sources in order of their names (null last) take the weights in turn.
    Together they get ``total_share`` of all sizes; a source never gets more
    than ``most`` times its own size, and the others share what it leaves.
    The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    # Sources reach their limits in order of limit / weight.  Filling them in
    # that order, the level at which the rest share alike is the highest one.
    filled = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", F.get(turns, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("reach", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * float(total_share)
                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.col("open_weight")).over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _unit(*parts: Column) -> Column:
    """A number from 0 up to 1, fixed by ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


def _round_blocks(units: DataFrame, level: int, seed: int) -> DataFrame:
    """One level of pivotal rounding over ``group``, ``class``, ``size``, ``id``, ``row`` and ``p``.

    Adds ``copy`` (0, 1 or null for the unit a block leaves open) and replaces
    ``p`` by what the open unit then holds.
    """
    counts = units.groupBy("source", "class").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    units = units.alias("u").join(
        counts.alias("c"),
        F.col("u.source").eqNullSafe(F.col("c.source")) & (F.col("u.class") == F.col("c.class")),
    ).select("u.*", F.pmod(F.xxhash64(F.lit(seed + level), "id"), "blocks").alias("block"))
    keys, order = ["source", "class", "block"], ["size", "chance", "id", "row"]
    forward = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    # The same order backwards, so that the frame of later rows is a running one.
    backward = Window.partitionBy(*keys).orderBy(*order)
    later = backward.rowsBetween(Window.unboundedPreceding, -1)
    both = F.col("held") + F.col("p")
    return (
        units.withColumn("chance", _unit(F.lit(seed), F.lit(level), F.col("id")))
        .withColumn("sum", F.sum("p").over(forward.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("held", (F.col("sum") - F.col("p")) % ONE)
        # Below 1 together, one of the two is settled at 0 and the other holds
        # the sum; else one is settled at 1 and the other holds the rest.
        .withColumn("value", (both >= ONE).cast("int"))
        .withColumn("goes_on", F.when(both < ONE, F.col("chance") * both < F.col("p"))
                    .otherwise(F.col("chance") * (2 * ONE - both) < ONE - F.col("p")))
        .withColumn("settled_by", F.last(F.when(F.col("goes_on"), F.col("value")), ignorenulls=True).over(later))
        .withColumn("copy", F.when(~F.col("goes_on"), F.col("value")).otherwise(F.col("settled_by")))
        .withColumn("p", F.when(F.col("copy").isNull(), F.max("sum").over(Window.partitionBy(*keys)) % ONE).otherwise(0))
        .select("source", "class", "size", "id", "row", "p", "copy")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often a mix with the given source weights takes each document.

    The size of a document is its number of words; null and empty texts have
    size 0 and are never taken.  Documents without a source form one of their
    own.  The draw depends on ``seed`` and the ids alone, so reruns agree; rows
    that repeat an id are drawn one by one.  Returns one row per input row: the
    id column, ``size``, ``source_size``, ``target`` and ``copies``.
    """
    sizes = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    targets = saved(source_targets(sizes, weights, total_share, most), "targets")
    rated = sizes.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    ).select("d.*", "source_size", "target").withColumn(
        "rate", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE)).otherwise(0).cast("long")
    )
    # Blocks hold documents of like size: classes are a quarter of a doubling wide.
    open_units = rated.filter((F.col("rate") % ONE > 0) & (F.col("size") > 0)).select(
        "source", F.floor(4 * F.log2("size")).cast("int").alias("class"), "size", "id", "row",
        (F.col("rate") % ONE).alias("p"),
    )
    levels, level = [], 0
    while True:
        rounded = saved(_round_blocks(open_units, level, seed), "rounded")
        levels.append(rounded.filter("copy is not null").select("row", "copy"))
        # What the blocks of a source leave open meets in one sequence by size.
        open_units = rounded.filter("copy is null").drop("copy").withColumn("class", F.lit(0))
        level += 1
        if open_units.groupBy("source").count().filter("count > 1").isEmpty():
            break
    levels.append(open_units.select("row", (_unit(F.lit(seed), F.lit(-1), F.col("id")) * ONE < F.col("p")).cast("int").alias("copy")))
    drawn = reduce(DataFrame.unionByName, levels)
    return rated.join(drawn, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor(F.col("rate") / ONE) + F.coalesce("copy", F.lit(0)))
        .otherwise(0).cast("int").alias("copies"),
    )
