"""Tables kept current while landed rows keep arriving.

Each job is one Structured Streaming query.  An aggregation in Spark's state
store holds the current version of every candle, trade or request, so rows may
land in any order and more than once.  What a batch changed is appended to a
plain Parquet table, and the streaming checkpoint records which input is done.
"""
