"""Whole jobs.  Each is a function of ``(spark, tables_dir)`` that reads the
landed tables from ``tables_dir`` and returns its result as a DataFrame."""
