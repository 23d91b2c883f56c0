"""What streaming jobs read and write: landed tables, and tables of changed rows."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Files that the rows of one batch and part are spread over.
SPREAD = 4


class ChangingTable:
    """A Parquet table to which every batch appends the rows that it changed.

    The table's current rows are those of each key's latest batch.  A batch that
    runs again after a stop appends the same rows again, which changes nothing.
    ``part``, a number made of a row's own columns, names the folder it is
    stored in, so that a batch can read the few parts that it touches.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, key: list[str], part: Column | None = None):
        self.spark, self.path, self.key = spark, path, key
        self.part = F.lit(0) if part is None else part
        self.columns = StructType.fromDDL(columns)
        self.stored = StructType.fromDDL(f"{columns}, batch long, part long")
        # Makes the folder, so that the table can be read before its first batch.
        spark.createDataFrame([], self.stored).write.mode("append").partitionBy("batch", "part").parquet(path)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.stored).parquet(self.path)

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store a batch's rows and return them as read back, with their ``part``."""
        stored = rows.select(*self.columns.names, F.lit(batch).cast("long").alias("batch"), self.part.cast("long").alias("part"))
        spread = F.pmod(F.xxhash64(*self.key), F.lit(SPREAD))
        stored.repartition("part", spread).write.mode("append").partitionBy("batch", "part").parquet(self.path)
        return self._rows().where(F.col("batch") == batch).drop("batch")

    def current(self, like: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The current rows; only the parts that ``like`` has rows of, or as they were ``before`` a batch."""
        rows = self._rows()
        if like is not None:
            # Parts are months or a fixed number of buckets.
            rows = rows.where(F.col("part").isin([r.part for r in like.select("part").distinct().collect()]))
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        others = [c for c in self.columns.names if c not in self.key]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*others), "batch").alias("row"))
        return latest.select(*[c if c in self.key else F.col(f"row.{c}").alias(c) for c in self.columns.names])


def month_number(day: Column | str) -> Column:
    """Months since year 0, as the number of a part."""
    return F.year(day) * 12 + F.month(day)


def landed_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of a landed table: ``<tables_dir>/<name>.parquet`` as
    a folder of files, or as one file picked out of ``tables_dir``."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path) or "://" in path and not path.startswith("file:"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_batches(updates: DataFrame, state_dir: str, each: Callable[[DataFrame, int], object]) -> None:
    """Hand the rows that each batch changed to ``each``, up to the end of the landed input."""

    def handle(rows: DataFrame, batch: int) -> None:
        each(rows, batch)

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
