"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution for
# runtime join strategy, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None,
    app_name: str = "candlebridge",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: name a folder shared by "
                    "all executors"
                )
            folder = tempfile.mkdtemp(prefix="candlebridge-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder, for one job's output."""
    base = work_dir(spark)
    return os.path.join(base, "out", f"{name}-{uuid.uuid4().hex[:12]}")


def partitions_for(rows: DataFrame, share: int = 250_000) -> int:
    """How many partitions give each task about ``share`` of these rows.

    Adaptive execution sizes partitions by their compressed bytes.  Landed rows
    compress so well that it would give a task millions of them to sort.
    Counting rows as landed reads no column.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // share))


@contextmanager
def small_reads(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """Let the jobs that run meanwhile read files in pieces of about ``size`` bytes.

    A task that deals its rows out to hundreds of others holds them in memory
    first.  Landed rows compress so well that a piece of the usual 128 MB
    doesn't fit there and is spilled.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to ``folder``, by default a new one below the work folder,
    and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    path = folder or fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
