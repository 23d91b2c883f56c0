"""The landed tables of the collection job, read lazily from one folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The five tables the collection job lands, one Parquet dataset each.
LANDED_TABLES = (
    "api_requests",
    "intraday_bars",
    "daily_candles",
    "venue_a_trades",
    "venue_b_trades",
)


@dataclass(frozen=True)
class Landed:
    """Handles on the landed tables.  Reading is lazy: only the schema is read
    here, and each job prunes columns and pushes filters into the scans."""

    requests: DataFrame
    intraday_bars: DataFrame
    daily_candles: DataFrame
    venue_a_trades: DataFrame
    venue_b_trades: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landed":
        def load(name: str) -> DataFrame:
            return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

        return cls(
            requests=load("api_requests"),
            intraday_bars=load("intraday_bars"),
            daily_candles=load("daily_candles"),
            venue_a_trades=load("venue_a_trades"),
            venue_b_trades=load("venue_b_trades"),
        )

    def request_times(self) -> DataFrame:
        """``request_id -> requested_at``: the lookup that orders fetches."""
        return self.requests.select("request_id", "requested_at")
