"""Checks of single landed rows against their request and basic rules of value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlebridge.functions import epoch_ms_to_ts, iso_to_ts, parse_decimal
from candlebridge.session import partitions_for


@dataclass(frozen=True)
class LandedTable:
    """What the columns of a landed table mean."""

    venue: str
    endpoint: str
    symbol: str
    item: str
    time: str
    prices: tuple[str, ...]
    amounts: tuple[str, ...]

    @property
    def is_candles(self) -> bool:
        return self.endpoint == "candles"


CANDLE_PRICES = ("open", "high", "low", "close")
TABLES = {
    "intraday_bars": LandedTable("a", "candles", "symbol", "open_time_ms", "open_time_ms", CANDLE_PRICES, ("volume",)),
    "daily_candles": LandedTable("b", "candles", "instrument_id", "candle_time", "candle_time", CANDLE_PRICES, ("volume",)),
    "venue_a_trades": LandedTable("a", "trades", "symbol", "trade_id", "trade_time_ms", ("price",), ("qty", "quote_qty")),
    "venue_b_trades": LandedTable("b", "trades", "instrument_id", "trade_id", "trade_time", ("price",), ("size",)),
}


def with_reasons(rows: DataFrame, requests: DataFrame, table: LandedTable) -> DataFrame:
    """The distinct landed rows with ``reasons``, why each is not to be trusted; empty for a clean row."""
    is_text = dict(rows.dtypes)

    def number(c: str) -> Column:
        value = parse_decimal(c) if is_text[c] == "string" else F.col(c).cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)

    time = iso_to_ts(table.time) if is_text[table.time] == "string" else epoch_ms_to_ts(table.time)
    prices, amounts = [number(c) for c in table.prices], [number(c) for c in table.amounts]
    answered = F.coalesce(
        (F.col("r.venue") == table.venue) & (F.col("r.endpoint") == table.endpoint) & (F.col("r.http_status") == 200), F.lit(False))
    checks = {
        "no_request": ~answered,
        "wrong_symbol": F.col("r.symbol") != F.col(table.symbol),
        "future": time > F.col("r.requested_at"),
        "bad_value": _any([v.isNull() for v in (time, *prices, *amounts)]),
        "not_positive": _any([p <= 0 for p in prices] + [a < 0 for a in amounts]),
    }
    if table.is_candles:
        open_, high, low, close = prices
        checks["bad_range"] = _any([high < p for p in (open_, low, close)] + [low > p for p in (open_, close)])
    request = requests.select("request_id", F.struct("venue", "endpoint", "http_status", "symbol", "requested_at").alias("r"))
    found = F.filter(F.array(*[F.when(hit, F.lit(name)) for name, hit in checks.items()]), lambda x: x.isNotNull())
    # Copies of a row name the same request, so one shuffle serves both steps.
    dealt = rows.repartition(partitions_for(rows), "request_id")
    return dealt.distinct().join(request, "request_id", "left").select(*rows.columns, found.alias("reasons"))


def _any(hits: list[Column]) -> Column:
    """Whether one of the checks hits; those on missing values don't."""
    found = F.lit(False)
    for hit in hits:
        found = found | F.coalesce(hit, F.lit(False))
    return found
