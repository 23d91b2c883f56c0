"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlebridge.session import fresh_dir

#: ASCII white space separates words; everything else belongs to them.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    # lower() changes A-Z alone where all characters are single bytes.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the ``text`` column of each holds about ``size`` bytes.

    A single longer text stays whole and forms a slice of its own.
    """
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column("text")).fill_null(0).to_pylist()
        begin = total = 0
        for i, n in enumerate(lengths):
            if i > begin and total + n > size:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += n
        if len(lengths) > begin:
            yield batch.slice(begin)
