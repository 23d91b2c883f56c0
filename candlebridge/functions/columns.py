"""Column expressions: symbol keys, timestamps, decimal text and rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as the venues send it: optional minus sign, digits,
# optional fraction ("12", "-0.5", "3.").  No exponent, no white space: \z is
# the very end, where $ would let a final line break pass.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number that may also carry an exponent ("1.5e-7").
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_key(name: Column | str, separator: str) -> Column:
    """The venue-neutral key of a native symbol: the separator removed.

    Case and Unicode are kept and white space is not trimmed, so keys only
    match when the remaining characters are identical.
    """
    return F.replace(_col(name), F.lit(separator), F.lit(""))


def is_decimal_text(text: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """True when the text is a decimal number, null when the text is null."""
    return _col(text).rlike(pattern)


def parse_decimal(text: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """Decimal text to double; empty, ``NaN``, null or other text gives null."""
    t = _col(text)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def fixed_decimal(text: Column | str, places: int = 8) -> Column:
    """Decimal text with exactly ``places`` decimals, ties to even; other text gives null.

    Works on the digits themselves, so numbers of any length stay exact.
    """
    t = _col(text)
    parts = F.split(F.replace(t, F.lit("-"), F.lit("")), r"\.")
    fraction = F.coalesce(F.get(parts, F.lit(1)), F.lit(""))
    digits = F.concat(F.lit("0"), parts[0], F.rpad(F.substring(fraction, 1, places), places, "0"))
    rest = F.regexp_replace(F.substring(fraction, places + 1, 2**31 - 1), "0+$", "")

    def up(d: Column) -> Column:
        return (rest > "5") | ((rest == "5") & F.right(d, F.lit(1)).isin("1", "3", "5", "7", "9"))

    def with_point(d: Column) -> Column:
        whole = F.regexp_replace(F.left(d, F.length(d) - places), "^0+(?=[0-9])", "")
        sign = F.when(t.startswith("-") & d.rlike("[1-9]"), "-").otherwise("")
        return F.concat(sign, whole, F.lit("."), F.right(d, F.lit(places)))

    return F.when(t.rlike(DECIMAL_PATTERN), _let(_let(digits, lambda d: F.when(up(d), _plus_one(d)).otherwise(d)), with_point))


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _plus_one(digits: Column) -> Column:
    """The next number after a run of digits that begins with 0: nines at its end
    become zeros, and the digit before them rises."""
    return _let(F.regexp_replace(digits, "9+$", ""), lambda head: F.concat(
        F.left(head, F.length(head) - 1), (F.right(head, F.lit(1)).cast("int") + 1).cast("string"),
        F.repeat(F.lit("0"), F.length(digits) - F.length(head)),
    ))


def nan_to_null(x: Column | str) -> Column:
    """Turn a floating NaN into SQL null, so it neither flags nor averages."""
    c = _col(x)
    return F.when(~F.isnan(c), c)


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``timestamp_ntz``.

    Built with ``timestampadd`` on an NTZ epoch, so the result does not depend
    on the session time zone.
    """
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def iso_to_ts(text: Column | str) -> Column:
    """ISO-8601 text to a UTC wall-clock ``timestamp_ntz``.

    Text with ``Z`` or an explicit offset is converted to UTC; text without a
    zone is read as UTC.  Unparsable text gives null.
    """
    t = _col(text)
    zoned = F.timestamp_add(
        "MICROSECOND", F.unix_micros(t.try_cast("timestamp")), _epoch()
    )
    return F.when(t.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), zoned).otherwise(
        t.try_cast("timestamp_ntz")
    )


def session_day(ts: Column | str, offset_hours: int = 16) -> Column:
    """The trading day a timestamp belongs to when days start at ``offset_hours`` UTC."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(-offset_hours), _col(ts)))


def round_half_even(x: Column | str, places: int = 8) -> Column:
    """Round to ``places`` decimals, ties to even, like NumPy's ``round``.

    ``rint(x * 10^p) / 10^p`` matches NumPy bit for bit, where ``bround`` and
    ``round`` on doubles do not.  Adding 0.0 clears a negative zero.
    """
    scale = float(10**places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def relative_deviation(a: Column | str, b: Column | str) -> Column:
    """``2 |a - b| / (a + b)``; null when a value is null or the sum is zero."""
    ca, cb = _col(a), _col(b)
    return F.try_divide(F.lit(2.0) * F.abs(ca - cb), ca + cb)


def null_safe_changed(before: Column | str, after: Column | str) -> Column:
    """True when two values differ, treating null and a number as different."""
    return ~_col(before).eqNullSafe(_col(after))


def differs(before: Column | str, after: Column | str, relative: float = 1e-9) -> Column:
    """True when two numbers are further apart than ``relative`` of the larger
    one, or one of them is null."""
    a, b = _col(before), _col(after)
    return F.coalesce(F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * relative, a.isNull() != b.isNull())


def ts_to_epoch_ms(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` as epoch milliseconds, independent of the session zone."""
    return F.timestamp_diff("MILLISECOND", _epoch(), _col(ts))


def floor_to_hours(ts: Column | str, hours: int) -> Column:
    """Round a timestamp down to a multiple of ``hours`` since 1970-01-01."""
    step = hours * 3_600_000
    return epoch_ms_to_ts(F.floor(ts_to_epoch_ms(ts) / F.lit(step)) * F.lit(step))


_NO_TIME = -(2**62)
_ID_SPAN = 10**19


def fetch_order(requested_at: Column | str, request_id: Column | str) -> Column:
    """The order of fetches, ``(requested_at, request_id)``, as one
    ``decimal(38,0)``: request time in microseconds times 10^19 plus the
    request id (any non-negative bigint).  A request missing from
    the log orders before every known one.

    A fixed-width key keeps ``max``/``max_by`` in hash aggregation, where a
    struct key would force a sort-based aggregate.
    """
    micros = F.coalesce(F.timestamp_diff("MICROSECOND", _epoch(), _col(requested_at)), F.lit(_NO_TIME))
    dec = "decimal(38,0)"
    return micros.cast(dec) * F.lit(str(_ID_SPAN)).cast(dec) + _col(request_id).cast(dec)


def fetch_time(order: Column | str) -> Column:
    """The request time packed in a ``fetch_order`` value (null when unknown)."""
    micros = F.floor(_col(order) / F.lit(str(_ID_SPAN)).cast("decimal(38,0)")).cast("bigint")
    return F.when(micros > F.lit(_NO_TIME), F.timestamp_add("MICROSECOND", micros, _epoch()))
