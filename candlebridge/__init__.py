"""candlebridge: cross-venue market data reconciliation on Spark.

The library turns the raw responses a market-data collection job lands
(listings, candles and trade snapshots from two trading venues) into clean,
aligned and repaired daily candles, plus the checks and reports a data team
needs to trust them.  Every step is a DataFrame transformation that handles
all instruments at once.

Sub-packages:

* ``functions``  column expressions (symbol keys, times, decimal text, rounding)
* ``sources``    scans of the landed tables and listing responses
* ``operators``  ingest, resampling, alignment, anomaly repair, trade analytics
* ``plans``      whole jobs, each a function of ``(spark, tables_dir)``
* ``sinks``      CSV exports
* ``streaming``  incremental and streaming maintenance of the tables
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
