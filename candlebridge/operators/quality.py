"""Data-quality reports over the landed tables and the request log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlebridge.functions import INTEGER_PATTERN, NUMBER_PATTERN, epoch_ms_to_ts, iso_to_ts, ts_to_epoch_ms

# Which landed table holds the rows of which venue and endpoint.
LANDED_BY_ENDPOINT = {
    "intraday_bars": ("a", "candles"),
    "daily_candles": ("b", "candles"),
    "venue_a_trades": ("a", "trades"),
    "venue_b_trades": ("b", "trades"),
}


def _runs_of_missing(slots: DataFrame, step_ms: int) -> DataFrame:
    """Maximal runs of missing slots between landed slots of each symbol.

    ``slots`` holds (venue, symbol, t_ms) of landed slots.  Each slot is
    compared with the next landed one, so no slot calendar is materialised.
    """
    w = Window.partitionBy("venue", "symbol").orderBy("t_ms")
    nxt = slots.distinct().withColumn("next_ms", F.lead("t_ms").over(w))
    gaps = nxt.where(F.col("next_ms") - F.col("t_ms") > step_ms)
    return gaps.select(
        "venue",
        "symbol",
        epoch_ms_to_ts(F.col("t_ms") + step_ms).alias("gap_start"),
        ((F.col("next_ms") - F.col("t_ms")) / step_ms - 1).cast("bigint").alias("slots"),
    )


def candle_gaps(intraday_bars: DataFrame, daily_candles: DataFrame, bar_hours: int = 4) -> DataFrame:
    """Runs of missing 4-hour bars (venue a) and daily candles (venue b)."""
    a = intraday_bars.select(F.lit("a").alias("venue"), "symbol", F.col("open_time_ms").alias("t_ms"))
    b_ts = iso_to_ts("candle_time")
    b = daily_candles.select(
        F.lit("b").alias("venue"),
        F.col("instrument_id").alias("symbol"),
        F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), b_ts).alias("t_ms"),
    ).where(F.col("t_ms").isNotNull())
    return _runs_of_missing(a, bar_hours * 3_600_000).unionByName(
        _runs_of_missing(b, 86_400_000)
    )


def _revisions(rows: DataFrame, venue: str, request_times: DataFrame) -> DataFrame:
    """rows: (symbol, bar_start, request_id, open, high, low, close, volume)."""
    vals = ["open", "high", "low", "close", "volume"]
    fetched = rows.join(request_times, "request_id", "left")
    order = F.struct("requested_at", "request_id")
    per_bar = fetched.groupBy("symbol", "bar_start").agg(
        F.count_distinct(F.struct(*vals)).alias("versions"),
        F.min("requested_at").alias("first_fetch"),
        F.max("requested_at").alias("last_fetch"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("last_close"),
    )
    return per_bar.where(F.col("versions") > 1).select(
        F.lit(venue).alias("venue"),
        "symbol",
        "bar_start",
        "versions",
        "first_fetch",
        "last_fetch",
        (~F.col("first_close").eqNullSafe(F.col("last_close"))).alias("close_changed"),
    )


def candle_revisions(intraday_bars: DataFrame, daily_candles: DataFrame, request_times: DataFrame) -> DataFrame:
    """Bars landed with more than one set of values (as landed: doubles on
    venue a, text on venue b), with first and last fetch times."""
    a = intraday_bars.select(
        "symbol",
        epoch_ms_to_ts("open_time_ms").alias("bar_start"),
        "request_id",
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
    b = daily_candles.select(
        F.col("instrument_id").alias("symbol"),
        iso_to_ts("candle_time").alias("bar_start"),
        "request_id",
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
    return _revisions(a, "a", request_times).unionByName(_revisions(b, "b", request_times))


def candle_quality_summary(bar_table: DataFrame, candle_table: DataFrame) -> DataFrame:
    """Per venue and market: missing values, zero prices, flat empty candles,
    inconsistent ranges and partial (still open) bars."""
    a = bar_table.select(F.lit("a").alias("venue"), "symbol", "open", "high", "low", "close", "volume", "is_final")
    b = candle_table.select(
        F.lit("b").alias("venue"),
        F.col("instrument_id").alias("symbol"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "is_final",
    )
    rows = a.unionByName(b)
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    nulls = sum((F.when(x.isNull(), 1).otherwise(0) for x in (o, h, l, c, v)), F.lit(0))
    zero = (o == 0) | (h == 0) | (l == 0) | (c == 0)
    flat = (o == h) & (h == l) & (l == c) & (v == 0)
    complete = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    broken = complete & ((l > h) | (l > F.least(o, c)) | (h < F.greatest(o, c)))
    return rows.groupBy("venue", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum(nulls).cast("bigint").alias("null_values"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("zero_price"),
        F.count_if(F.coalesce(flat, F.lit(False))).alias("flat_empty"),
        F.count_if(F.coalesce(broken, F.lit(False))).alias("range_violations"),
        F.count_if(~F.col("is_final")).alias("partial"),
    )


# Landed text columns whose numeric type is inferred.
TEXT_NUMBER_COLUMNS = {
    "daily_candles": ("open", "high", "low", "close", "volume"),
    "venue_a_trades": ("price", "qty", "quote_qty"),
    "venue_b_trades": ("trade_id", "price", "size"),
}


def coerce_numeric(tables: dict[str, DataFrame]) -> DataFrame:
    """For each landed text column: the narrowest numeric type all its values
    fit ('bigint', 'double' or 'string'), missing values and bad values.

    One aggregation per table computes every column's counts in a single scan.
    """
    parts = []
    for table, cols in TEXT_NUMBER_COLUMNS.items():
        df = tables[table]
        aggs = []
        for c in cols:
            x = F.col(c)
            missing = x.isNull() | (x == "") | (F.lower(x) == "nan")
            present = ~missing
            is_int = x.rlike(INTEGER_PATTERN) & x.try_cast("bigint").isNotNull()
            is_num = x.rlike(NUMBER_PATTERN)
            aggs += [
                F.count_if(missing).alias(f"{c}__missing"),
                F.count_if(present & ~is_num).alias(f"{c}__bad"),
                F.count_if(present & ~is_int).alias(f"{c}__notint"),
            ]
        wide = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__missing").alias("missing"),
                        F.col(f"{c}__bad").alias("bad_values"),
                        F.col(f"{c}__notint").alias("notint"),
                    )
                    for c in cols
                ]
            )
        ).alias("r")
        parts.append(wide.select(F.lit(table).alias("table_name"), rows))
    out = reduce(DataFrame.unionByName, parts).select("table_name", "r.*")
    inferred = (
        F.when(F.col("notint") == 0, "bigint")
        .when(F.col("bad_values") == 0, "double")
        .otherwise("string")
    )
    return out.select(
        "table_name", "column_name", inferred.alias("inferred_type"), "missing", "bad_values"
    )


# Within one request, landed rows equal in these columns are copies of one
# row, so distinct rows are counted on (request_id, copy key) alone and the
# shuffle carries two columns instead of whole rows.
COPY_KEYS = {
    "intraday_bars": "open_time_ms",
    "daily_candles": "candle_time",
    "venue_a_trades": "trade_id",
    "venue_b_trades": "trade_id",
}


def _copies(df: DataFrame, table: str) -> DataFrame:
    """(request_id, copy key, n): how often each distinct row was landed."""
    return df.groupBy("request_id", COPY_KEYS[table]).agg(F.count(F.lit(1)).alias("n"))


def landed_rows_per_request(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, venue, endpoint, request_id, landed): distinct landed rows
    per request, so a request landed twice counts its rows once."""
    parts = []
    for table, (venue, endpoint) in LANDED_BY_ENDPOINT.items():
        df = tables[table]
        parts.append(
            _copies(df, table)
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("landed"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(venue).alias("venue"),
                F.lit(endpoint).alias("endpoint"),
                "request_id",
                "landed",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def request_health(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Daily calls, failures by kind, and rows reported versus landed per venue
    and endpoint.  ``landed`` is landed_rows_per_request's output."""
    per_request = landed.groupBy("request_id").agg(F.sum("landed").alias("landed"))
    calls = requests.select(
        "request_id", "venue", "endpoint", F.to_date("requested_at").alias("day"), "http_status", "row_count"
    ).join(per_request, "request_id", "left")
    status = F.col("http_status")
    return calls.groupBy("venue", "endpoint", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if((status >= 500) & (status <= 599)).alias("server_errors"),
        F.coalesce(F.sum(F.when(status == 200, F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_reported"),
        F.coalesce(F.sum("landed"), F.lit(0)).cast("bigint").alias("rows_landed"),
    )


FETCH_IDENTITY = ("venue", "endpoint", "symbol", "range_start", "range_end", "row_limit")


def lost_fetches(requests: DataFrame, retry_seconds: int = 60) -> DataFrame:
    """Failed calls with no successful call of the same fetch within
    ``retry_seconds`` after them.

    Calls are bucketed by minute of request; a failure only meets successes of
    its own and the next bucket, so a symbol's many calls are never paired
    with each other wholesale.
    """
    bucket_ms = retry_seconds * 1000
    t_ms = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("requested_at"))
    failed = requests.where(F.col("http_status") != 200)
    ok = requests.where(F.col("http_status") == 200).select(
        *FETCH_IDENTITY,
        F.col("requested_at").alias("ok_at"),
        F.floor(t_ms / bucket_ms).alias("bucket"),
    )
    probes = failed.select(
        "request_id",
        *FETCH_IDENTITY,
        "requested_at",
        F.explode(F.array(F.floor(t_ms / bucket_ms), F.floor(t_ms / bucket_ms) + 1)).alias("bucket"),
    )
    cond = [probes[c].eqNullSafe(ok[c]) for c in FETCH_IDENTITY] + [
        probes["bucket"] == ok["bucket"],
        ok["ok_at"] > probes["requested_at"],
        ok["ok_at"] <= F.timestamp_add("SECOND", F.lit(retry_seconds), probes["requested_at"]),
    ]
    recovered = probes.join(ok, cond, "left_semi").select("request_id").distinct()
    return failed.join(recovered, "request_id", "left_anti").select(
        "request_id",
        "venue",
        "endpoint",
        "symbol",
        "requested_at",
        "range_start",
        "range_end",
        "http_status",
    )


def landing_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Requests whose rows were landed more than once, per landed table."""
    parts = []
    for table in LANDED_BY_ENDPOINT:
        copies = _copies(tables[table], table)
        per_request = copies.groupBy("request_id").agg(
            F.count(F.lit(1)).alias("distinct_rows"), F.max("n").alias("copies")
        )
        parts.append(
            per_request.where(F.col("copies") > 1).select(
                F.lit(table).alias("table_name"), "request_id", "distinct_rows", "copies"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def row_count_check(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Successful candle and trade calls whose distinct landed rows differ
    from the reported count, and landed rows of requests missing from the log."""
    ok = requests.where(
        F.col("endpoint").isin("candles", "trades") & (F.col("http_status") == 200)
    ).select("request_id", "venue", "endpoint", "row_count")
    checked = ok.join(landed.drop("table_name"), ["request_id", "venue", "endpoint"], "left").select(
        "request_id",
        "venue",
        "endpoint",
        "row_count",
        F.coalesce("landed", F.lit(0).cast("bigint")).alias("landed"),
    ).where(F.col("landed") != F.coalesce(F.col("row_count").cast("bigint"), F.lit(0).cast("bigint")))
    orphans = landed.join(requests.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        "venue",
        F.lit(None).cast("string").alias("endpoint"),
        F.lit(None).cast("int").alias("row_count"),
        "landed",
    )
    return checked.unionByName(orphans)


def _pages(due: Column, span: int) -> Column:
    """Cut ascending slot numbers into pages that begin at a due slot and span
    ``span`` slots, as structs of ``first``, ``last`` and ``slots``."""
    empty = F.array().cast("array<struct<first:bigint,last:bigint,slots:bigint>>")

    def add(pages: Column, slot: Column) -> Column:
        page, one = F.try_element_at(pages, F.lit(-1)), F.lit(1).cast("bigint")
        longer = F.struct(page["first"].alias("first"), slot.alias("last"), (page["slots"] + one).alias("slots"))
        begun = F.struct(slot.alias("first"), slot.alias("last"), one.alias("slots"))
        fits = F.coalesce(slot < page["first"] + span, F.lit(False))
        return F.when(fits, F.concat(F.slice(pages, 1, F.size(pages) - 1), F.array(longer))).otherwise(F.concat(pages, F.array(begun)))

    return F.aggregate(due, empty, add)


def refetch_plan(bars: DataFrame, candles: DataFrame, listings: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per candle call that would fill holes in the landed history.

    A slot is due if it ended by the latest request and has no finished bar.
    Symbols that are still active are due up to then, others up to their last
    bar.  Each symbol's slots form one array, bounded by the calendar.
    """
    latest = requests.agg(ts_to_epoch_ms(F.max("requested_at"))).scalar()
    newest = listings.groupBy("venue").agg(F.max("listing_date").alias("listing_date"))
    active = listings.join(newest, ["venue", "listing_date"], "left_semi").where("active").select("venue", F.col("native_symbol").alias("symbol"), "active")

    def of_venue(venue: str, rows: DataFrame, symbol: str, time: str, hours: int, offset: int, page: int) -> DataFrame:
        width, shift = hours * 3_600_000, offset * 3_600_000
        slot = F.floor((ts_to_epoch_ms(time) - shift) / width)

        def starts(number: Column) -> Column:
            return epoch_ms_to_ts(number * width + shift)

        known = rows.select(F.lit(venue).alias("venue"), F.col(symbol).alias("symbol"), slot.alias("slot"), "is_final")
        spans = known.groupBy("venue", "symbol").agg(
            F.min("slot").alias("first"), F.max("slot").alias("last"), F.collect_list(F.when(F.col("is_final"), F.col("slot"))).alias("done")
        ).join(active, ["venue", "symbol"], "left")
        ended = F.floor((latest - shift) / width) - 1
        until = F.when(F.col("active"), ended).otherwise(F.least("last", ended))
        due = F.array_except(F.sequence("first", "until"), "done")
        return spans.withColumn("until", until).where("first <= until").select("venue", "symbol", F.explode(_pages(due, page)).alias("p")).select(
            "venue", "symbol", starts(F.col("p.first")).alias("range_start"), starts(F.col("p.last") + 1).alias("range_end"),
            F.col("p.slots").alias("due_slots"),
        )

    return of_venue("a", bars, "symbol", "open_time", 4, 0, 500).unionByName(of_venue("b", candles, "instrument_id", "candle_ts", 24, 16, 200))


#: Per venue: the hours of a candle, and the UTC hour that the first of a day begins at.
CANDLE_SLOTS = {"a": (4, 0), "b": (24, 16)}


def slots_per_call(rows: DataFrame) -> DataFrame:
    """The slots that each call landed rows for, by number; ``rows`` has a call's
    ``request_id``, ``venue``, ``symbol`` and ``begin``.

    A call returns one page of candles, which bounds the list.
    """
    number = F.coalesce(*[
        F.when(F.col("venue") == v, F.floor((ts_to_epoch_ms("begin") - shift * 3_600_000) / (hours * 3_600_000)))
        for v, (hours, shift) in CANDLE_SLOTS.items()
    ])
    return rows.groupBy("venue", "symbol", "request_id").agg(F.collect_set(number).alias("slots"))


def overdue_bars(landed: DataFrame, requests: DataFrame, hours_allowed: int = 26) -> DataFrame:
    """Slots whose bar was not fetched within ``hours_allowed`` of their end, and when it came, if ever.

    ``landed`` is made by ``slots_per_call``.  A symbol's slots are expected if
    they ended between its first and its last successful candle call.  Only
    calls after a slot's end count, as earlier ones return an unfinished bar.
    The clock is the latest call in the log, so a slot becomes overdue even if
    nothing more lands for its symbol.
    """
    now = requests.agg(F.max("requested_at").cast("timestamp_ntz")).scalar()
    calls = requests.where("endpoint = 'candles' and http_status = 200 and symbol is not null").groupBy("venue", "symbol").agg(
        ts_to_epoch_ms(F.min("requested_at")).alias("first"), ts_to_epoch_ms(F.max("requested_at")).alias("last")
    )
    expected = []
    for venue, (hours, shift) in CANDLE_SLOTS.items():
        width, offset = hours * 3_600_000, shift * 3_600_000
        # The slot that holds the first call is the first to end after it.
        first, last = (F.floor((F.col(c) - offset) / width) for c in ("first", "last"))
        start = epoch_ms_to_ts(F.col("slot") * width + offset)
        expected.append(
            calls.where((F.col("venue") == venue) & (first < last))
            .select("venue", "symbol", F.explode(F.sequence(first, last - 1)).alias("slot"))
            .select("*", start.alias("slot_start"), F.timestamp_add("HOUR", F.lit(hours), start).alias("slot_end"))
        )
    due = expected[0].unionByName(expected[1]).withColumn("deadline", F.timestamp_add("HOUR", F.lit(hours_allowed), F.col("slot_end")))
    times = requests.select("request_id", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"))
    fetched = landed.join(times, "request_id").select("venue", "symbol", F.explode("slots").alias("slot"), "requested_at")
    key = ["venue", "symbol", "slot"]
    arrived = (
        due.where(F.col("deadline") <= now).join(fetched, key, "left")
        .groupBy(*key, "slot_start", "deadline")
        .agg(F.min(F.when(F.col("requested_at") >= F.col("slot_end"), F.col("requested_at"))).alias("arrived_at"))
    )
    return arrived.where("arrived_at is null or arrived_at > deadline").select("venue", "symbol", "slot_start", "deadline", "arrived_at")
