"""Column expressions shared by every job."""

from candlebridge.functions.columns import (
    DECIMAL_PATTERN,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    symbol_key,
    parse_decimal,
    is_decimal_text,
    epoch_ms_to_ts,
    iso_to_ts,
    session_day,
    round_half_even,
    fixed_decimal,
    relative_deviation,
    nan_to_null,
    null_safe_changed,
    ts_to_epoch_ms,
    differs,
    floor_to_hours,
    fetch_order,
    fetch_time,
)

__all__ = [
    "DECIMAL_PATTERN",
    "NUMBER_PATTERN",
    "INTEGER_PATTERN",
    "symbol_key",
    "parse_decimal",
    "is_decimal_text",
    "epoch_ms_to_ts",
    "iso_to_ts",
    "session_day",
    "round_half_even",
    "fixed_decimal",
    "relative_deviation",
    "nan_to_null",
    "null_safe_changed",
    "ts_to_epoch_ms",
    "differs",
    "floor_to_hours",
    "fetch_order",
    "fetch_time",
]
