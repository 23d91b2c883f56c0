"""Exact duplicates, with frequent texts settled before the shuffle.

A text that a large part of the corpus repeats would send all its copies to
one task.  A Misra-Gries summary of each partition finds such texts; their
exact counts and surviving rows fit in a small broadcast table, which settles
every copy where it is read.  Only the other digests are shuffled, and none of
those has more than ``share`` of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.llm.common import ascii_lower, saved


def _summary(counters: int):
    """Misra-Gries over one partition: at most ``counters`` digests with lower bounds of their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, int] = {}
        for batch in batches:
            for entry in batch.column(0).value_counts().to_pylist():
                kept[entry["values"]] = kept.get(entry["values"], 0) + entry["counts"]
            if len(kept) > counters:
                # Take the largest count that does not fit from all of them.
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {k: n - cut for k, n in kept.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())],
            ["digest", "at_least"],
        )

    return run


def frequent_digests(digests: DataFrame, share: float = 1 / 1024, counters: int = 4096) -> DataFrame:
    """Every digest that makes up more than ``share`` of the rows, and a few others.

    Adding up the partitions' lower bounds misses at most ``1 / counters`` of
    the rows for any digest, so what passes is complete and has at most
    ``1 / (share - 1 / counters)`` rows.
    """
    rows = digests.count()
    return (
        digests.select("digest")
        .mapInArrow(_summary(counters), "digest binary, at_least long")
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .filter(F.col("at_least") > rows * (share - 1 / counters))
        .select("digest")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text equals an empty one.  The row with the largest id stays; of rows that
    repeat that id, one stays.  Ids may be of any type with an order, nulls
    last in line.  Returns one row per input row: the id column, ``keep_id``,
    ``group_size``, ``kept`` and ``digest`` (SHA-256 of the lower-cased text).
    Other input columns are not read.  An empty table gives an empty result.
    """
    digests = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    best = F.max(F.struct("id", "row"))
    winners = saved(
        digests.join(F.broadcast(frequent_digests(digests)), "digest")
        .groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size")),
        "frequent",
    )
    marked = digests.join(F.broadcast(winners), "digest", "left")
    copies = Window.partitionBy("digest")
    settled = marked.filter("best is not null").unionByName(
        marked.filter("best is null")
        .drop("best", "group_size")
        .withColumns({"best": best.over(copies), "group_size": F.count("*").over(copies)})
    )
    return settled.select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "digest",
    )
