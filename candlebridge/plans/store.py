"""The nightly build: stored tables that later jobs read instead of the landed pages.

Every build writes a folder of its own below the store, so readers of the one
before it are never disturbed and a build that stops half-way is ignored.
Bars and candles are partitioned by month, and a build parses only the months
for which rows have landed since the one before; the others are taken over.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlebridge.functions import epoch_ms_to_ts, iso_to_ts, relative_deviation
from candlebridge.operators import align, anomalies, ingest, resample, symbols
from candlebridge.operators.trades import time_then_id
from candlebridge.plans.candles import CandleInputs
from candlebridge.session import fresh_dir, saved, small_reads, work_dir
from candlebridge.sources import LANDED_TABLES

#: The tables in the order they are written, with the column that dates their rows.
TABLES = {
    "listings": "listing_date", "listing_history": "valid_from", "bars": "open_time", "candles": "candle_ts",
    "trades": "ts", "pairs": None, "repaired_candles": "day",
}


def _folder(spark: SparkSession, path: str):
    """A path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def builds(spark: SparkSession, store_dir: str, finished: bool = True) -> list[int]:
    """The numbers of the store's builds, in order; a finished one has its last table."""
    path, files = _folder(spark, store_dir + ("/build-*/repaired_candles/_SUCCESS" if finished else "/build-*"))
    found = files.globStatus(path) or []
    return sorted(int(re.findall(r"/build-(\d+)", f.getPath().toString())[-1]) for f in found)


def stored(spark: SparkSession, store_dir: str, table: str, build: int | None = None) -> DataFrame:
    """A table of a build, by default the latest finished one."""
    rows = spark.read.parquet(f"{store_dir}/build-{builds(spark, store_dir)[-1] if build is None else build}/{table}")
    return rows.drop("month")


def _history(listings: DataFrame, before: DataFrame | None, history: DataFrame | None) -> DataFrame:
    """The listing history: new dates merged into the stored one, or all of it
    where there is none or listings that it covers have changed since."""
    if before is None:
        return symbols.listing_history(listings)
    last = before.groupBy("venue").agg(F.max("listing_date").alias("last"))
    dated = listings.join(last, "venue", "left")
    covered = dated.where(F.col("listing_date") <= F.col("last")).select(*before.columns)
    if not (covered.exceptAll(before).isEmpty() and before.exceptAll(covered).isEmpty()):
        return symbols.listing_history(listings)
    new = dated.where(F.col("last").isNull() | (F.col("listing_date") > F.col("last")))
    # One step per listing date since the last build.
    for row in new.select("listing_date").distinct().orderBy("listing_date").collect():
        history = symbols.merge_listing_history(history, new.where(F.col("listing_date") == row["listing_date"]))
    return history


def _month(ts: Column | str) -> Column:
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def _write_partitioned(rows: DataFrame, column: str, folder: str) -> None:
    """Write one Parquet table partitioned by a column.  An empty one keeps its columns, as a plain file."""
    rows.write.partitionBy(column).parquet(folder)
    partitions, files = _folder(rows.sparkSession, f"{folder}/{column}=*")
    if not files.globStatus(partitions):
        rows.limit(0).coalesce(1).write.mode("append").parquet(folder)


def _monthly(
    landed: DataFrame, time: Column, dated: str, times: DataFrame, parse: Callable[[DataFrame, DataFrame], DataFrame],
    folder: Callable[[int], str], build: int, before: int | None,
) -> DataFrame:
    """Write a table that ``parse`` makes of landed rows, with a month's rows depending on that month's alone.

    ``pages`` beside the table says which requests landed how many rows per
    month.  Where that is as it was, the month is copied from the build before.
    """
    spark = landed.sparkSession
    landed = landed.withColumn("month", _month(time))
    pages = landed.groupBy("month", "request_id").count().join(times, "request_id", "left")
    pages = saved(pages, "pages", f"{folder(build)}_pages")
    rows, kept = landed, None
    if before is not None:
        old = spark.read.parquet(f"{folder(before)}_pages").select(*pages.columns)
        changed = pages.exceptAll(old).unionByName(old.exceptAll(pages)).select("month").distinct()
        months = [r["month"] for r in changed.collect()]  # one per calendar month
        def touched(c: str) -> Column:
            return F.coalesce(F.col(c).isin(*[m for m in months if m]), F.lit(None in months))
        rows = landed.where(touched("month"))
        kept = spark.read.parquet(folder(before)).where(~touched("month"))
    table = parse(rows.drop("month"), times).withColumn("month", _month(dated))
    # Rebalancing splits large months over several files and keeps small ones in one.
    table = table if kept is None else table.unionByName(kept)
    _write_partitioned(table.hint("rebalance", "month"), "month", folder(build))
    return spark.read.schema(table.schema).parquet(folder(build)).drop("month")


def _build(spark: SparkSession, tables_dir: str, store_dir: str) -> dict[str, DataFrame]:
    """Write the next build and return its tables."""
    done, begun = builds(spark, store_dir), builds(spark, store_dir, finished=False)
    build, before = max(begun, default=0) + 1, done[-1] if done else None

    def folder(table: str) -> Callable[[int], str]:
        return lambda number: f"{store_dir}/build-{number}/{table}"

    def write(table: str, rows: DataFrame) -> DataFrame:
        return saved(rows, table, folder(table)(build))

    landed = CandleInputs(spark, tables_dir)
    pages, times = landed.landed, landed.landed.request_times()
    listings = write("listings", landed.listings())
    earlier = [stored(spark, store_dir, t, before) if done else None for t in ("listings", "listing_history")]
    history = write("listing_history", _history(listings, *earlier))
    bars = _monthly(pages.intraday_bars, epoch_ms_to_ts("open_time_ms"), "open_time", times, ingest.intraday_bar_ingest, folder("bars"), build, before)
    candles = _monthly(pages.daily_candles, iso_to_ts("candle_time"), "candle_ts", times, ingest.daily_candle_ingest, folder("candles"), build, before)
    with small_reads(spark):
        trades = write("trades", ingest.trade_ingest(pages.venue_a_trades, pages.venue_b_trades, times))
    pairs = write("pairs", symbols.common_symbols(listings))
    merged = align.merged_candles(pairs, resample.fill_calendar(resample.resample_ohlcv(bars)), candles)
    repaired = write("repaired_candles", anomalies.repaired_daily_candles(merged))
    return dict(zip(TABLES, (listings, history, bars, candles, trades, pairs, repaired)))


def market_store_build(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write listings, their history, bars, candles, trades, pairs and repaired
    candles as tables, and return each one's rows, distinct keys and dates.

    Landed rows are parsed and deduplicated once; everything derived reads the
    written tables.
    """
    lines = []
    for name, table in _build(spark, tables_dir, store_dir or fresh_dir(spark, "market_store")).items():
        day = F.col(TABLES[name]).cast("date") if TABLES[name] else F.lit(None).cast("date")
        lines.append(table.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.countDistinct("key").alias("keys"),
            F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        ))
    return reduce(DataFrame.unionByName, lines)


def store_of(spark: SparkSession, tables_dir: str) -> str:
    """Where the stored tables of a landing folder lie unless told otherwise.

    The place follows from the landed files, so rows that land later lead to a
    new store rather than to a stale one.
    """
    files_seen = []
    for table in LANDED_TABLES:
        path, files = _folder(spark, f"{tables_dir}/{table}.parquet")
        found = files.listStatus(path)
        files_seen += sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found)
    return f"{work_dir(spark)}/stores/{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(files_seen)).hex}"


class Store:
    """The latest stored tables of a landing folder; the build runs first where there are none."""

    def __init__(self, spark: SparkSession, tables_dir: str, store_dir: str | None = None):
        self.spark, self.folder = spark, store_dir or store_of(spark, tables_dir)
        if not builds(spark, self.folder):
            _build(spark, tables_dir, self.folder)
        self.build = builds(spark, self.folder)[-1]

    def __getitem__(self, table: str) -> DataFrame:
        return stored(self.spark, self.folder, table, self.build)


def market_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None, days: int = 30) -> DataFrame:
    """One line per eligible pair: whether it is still traded, its last close on
    both venues, volumes and widest gap of its last ``days`` days, and last trades.

    Reads the stored tables alone, and of the trades only each symbol's latest.
    """
    store = Store(spark, tables_dir, store_dir)
    w = Window.partitionBy("symbol_a", "symbol_b")
    recent = store["repaired_candles"].withColumn("last_day", F.max("day").over(w)).where(F.col("day") > F.date_sub("last_day", days))
    gap = relative_deviation("close_a", "close_b")
    lines = recent.groupBy(*align.PAIR_COLS, "last_day").agg(
        F.max_by("close_a", "day").alias("close_a"), F.max_by("close_b", "day").alias("close_b"), F.count(F.lit(1)).alias("days"),
        *[F.coalesce(F.sum(f"volume_{v}"), F.lit(0.0)).alias(f"volume_{v}") for v in "ab"], F.max(gap).alias("max_gap"),
    )
    listings = store["listings"]
    last_date = listings.groupBy("venue").agg(F.max("listing_date").alias("listing_date"))
    listed = listings.join(last_date, ["venue", "listing_date"])
    trades = store["trades"].groupBy("venue", "symbol").agg(F.max_by(F.struct("ts", "price"), time_then_id()).alias("t"))
    for v, traded_as in (("a", "key"), ("b", "symbol_b")):
        active = listed.where(F.col("venue") == v).select(F.col("native_symbol").alias(f"symbol_{v}"), F.col("active").alias(f"active_{v}"))
        last = trades.where(F.col("venue") == v).select(
            F.col("symbol").alias(traded_as), F.col("t.ts").alias(f"trade_time_{v}"), F.col("t.price").alias(f"trade_price_{v}"))
        lines = lines.join(active, f"symbol_{v}", "left").join(last, traded_as, "left")
    return lines.select(
        *align.PAIR_COLS, "active_a", "active_b", "last_day", "close_a", "close_b", "days", "volume_a", "volume_b", "max_gap",
        "trade_time_a", "trade_price_a", "trade_time_b", "trade_price_b",
    )


def exported_candles(spark: SparkSession, export_dir: str) -> DataFrame:
    """The table that ``repaired_candle_export`` wrote to a folder, with keys as text."""
    schema = ", ".join(f"{c} {'date' if c == 'day' else 'string' if c in align.PAIR_COLS else 'double'}" for c in align.ALIGNED_COLS)
    return spark.read.schema(schema).parquet(export_dir).select(*align.ALIGNED_COLS)


def repaired_candle_export(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Publish the repaired candles of all eligible pairs as one Parquet table
    partitioned by key, and return the table read back.

    The table is written beside the folder and takes its place when complete.
    A table that was there before is moved to ``FOLDER.replaced-ID``, for its
    readers to finish; remove it when none is left.
    """
    export_dir = (export_dir or fresh_dir(spark, "repaired_candles")).rstrip("/")
    mark = uuid.uuid4().hex[:12]
    rows = anomalies.repaired_daily_candles(CandleInputs(spark, tables_dir).merged())
    # A pair has a row per day, so one file for each key is small enough.
    _write_partitioned(rows.repartition("key"), "key", f"{export_dir}.new-{mark}")
    (new, files), (place, _) = _folder(spark, f"{export_dir}.new-{mark}"), _folder(spark, export_dir)
    if files.exists(place) and not files.rename(place, _folder(spark, f"{export_dir}.replaced-{mark}")[0]):
        raise OSError(f"cannot replace {export_dir}")
    if not files.rename(new, place):
        raise OSError(f"cannot write {export_dir}")
    return exported_candles(spark, export_dir)
