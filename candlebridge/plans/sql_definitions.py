"""SQL definitions (DuckDB dialect) stating what the main jobs return.

Each constant is a complete query over the landed tables, registered as
views under their own names.  They are written independently of the Spark
code, as row-by-row definitions, and the tests compare every job with its
statement.  Shared steps are spelled once as common table expressions.
"""

# Plain decimal text, as the venues send numbers.
_DECIMAL = r"'^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DECIMAL}) THEN CAST({c} AS DOUBLE) END"


def _r8(c: str) -> str:
    return f"(round_even({c} * 1e8, 0) / 1e8 + 0.0)"


LISTING_CTES = """
listing_rows AS (
  SELECT 'a' AS venue, request_id, requested_at, k AS native_symbol,
         body->k->>'base' AS base, body->k->>'quote' AS quote,
         CAST(body->k->'active' AS BOOLEAN) AS active
  FROM (SELECT request_id, requested_at, CAST(body AS JSON) AS body, unnest(json_keys(body)) AS k
        FROM api_requests WHERE venue = 'a' AND endpoint = 'markets' AND http_status = 200)
  UNION ALL
  SELECT 'b', request_id, requested_at, e.instrument_id, e.base_currency, e.quote_currency, e.state = 'live'
  FROM (SELECT request_id, requested_at,
               unnest(from_json(body, '[{"instrument_id":"VARCHAR","base_currency":"VARCHAR","quote_currency":"VARCHAR","state":"VARCHAR"}]')) AS e
        FROM api_requests WHERE venue = 'b' AND endpoint = 'instruments' AND http_status = 200)
  WHERE e.instrument_id IS NOT NULL
),
listings AS (
  SELECT venue, listing_date, native_symbol,
         replace(native_symbol, CASE venue WHEN 'a' THEN '/' ELSE '-' END, '') AS key,
         base, quote, active
  FROM (SELECT *, CAST(requested_at AS DATE) AS listing_date,
               row_number() OVER (PARTITION BY venue, CAST(requested_at AS DATE), native_symbol
                                  ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM listing_rows)
  WHERE rn = 1
),
latest_listings AS (
  SELECT l.* FROM listings l
  JOIN (SELECT venue, max(listing_date) AS d FROM listings GROUP BY venue) m
    ON l.venue = m.venue AND l.listing_date = m.d
),
pairs AS (
  SELECT DISTINCT a.key, a.native_symbol AS symbol_a, b.native_symbol AS symbol_b
  FROM latest_listings a JOIN latest_listings b ON a.key = b.key
  WHERE a.venue = 'a' AND b.venue = 'b'
)"""

BAR_CTES = """
req AS (SELECT request_id, requested_at FROM api_requests),
bar_rows AS (
  SELECT b.symbol, b.open_time_ms, b.request_id, r.requested_at,
         CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
         CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
         CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
         CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
         CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume
  FROM intraday_bars b LEFT JOIN req r USING (request_id)
),
bar_versions AS (
  SELECT symbol, open_time_ms, count(*) AS versions
  FROM (SELECT DISTINCT symbol, open_time_ms, open, high, low, close, volume FROM bar_rows)
  GROUP BY symbol, open_time_ms
),
bar_table AS (
  SELECT p.symbol, replace(p.symbol, '/', '') AS key, epoch_ms(p.open_time_ms) AS open_time,
         CAST(epoch_ms(p.open_time_ms) - INTERVAL 16 HOUR AS DATE) AS session_day,
         p.open, p.high, p.low, p.close, p.volume,
         coalesce(p.requested_at >= epoch_ms(p.open_time_ms) + INTERVAL 4 HOUR, false) AS is_final,
         v.versions
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time_ms
                                     ORDER BY requested_at DESC NULLS LAST, request_id DESC) AS rn
        FROM bar_rows) p
  JOIN bar_versions v USING (symbol, open_time_ms)
  WHERE p.rn = 1
),
daily_a AS (
  SELECT symbol, replace(symbol, '/', '') AS key, session_day,
         arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
         max(high) AS high, min(low) AS low,
         arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
         coalesce(sum(volume), 0.0) AS volume, count(*) AS bars
  FROM bar_table GROUP BY symbol, session_day
),
filled_a AS (
  SELECT c.symbol, replace(c.symbol, '/', '') AS key, c.session_day, d.open, d.high, d.low, d.close,
         coalesce(d.volume, 0.0) AS volume, coalesce(d.bars, 0) AS bars
  FROM (SELECT symbol, CAST(unnest(generate_series(min(session_day), max(session_day), INTERVAL 1 DAY)) AS DATE) AS session_day
        FROM daily_a GROUP BY symbol) c
  LEFT JOIN daily_a d USING (symbol, session_day)
)"""

CANDLE_CTES = f"""
candle_rows AS (
  SELECT c.*, r.requested_at, CAST(replace(c.candle_time, 'Z', '') AS TIMESTAMP) AS candle_ts
  FROM daily_candles c LEFT JOIN (SELECT request_id, requested_at FROM api_requests) r USING (request_id)
),
candle_table AS (
  SELECT instrument_id, replace(instrument_id, '-', '') AS key, candle_ts,
         CAST(candle_ts AS DATE) AS session_day,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('volume')} AS volume,
         coalesce(requested_at >= candle_ts + INTERVAL 24 HOUR, false) AS is_final,
         CAST((open IS NOT NULL AND {_num('open')} IS NULL)::INT + (high IS NOT NULL AND {_num('high')} IS NULL)::INT
            + (low IS NOT NULL AND {_num('low')} IS NULL)::INT + (close IS NOT NULL AND {_num('close')} IS NULL)::INT
            + (volume IS NOT NULL AND {_num('volume')} IS NULL)::INT AS INTEGER) AS bad_values
  FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, candle_ts
                                     ORDER BY requested_at DESC NULLS LAST, request_id DESC) AS rn
        FROM candle_rows)
  WHERE rn = 1
)"""

_VALS = ["open", "high", "low", "close", "volume"]

MERGED_CTES = f"""
merged AS (
  SELECT p.key, p.symbol_a, p.symbol_b, a.session_day AS day,
         {', '.join(_r8('a.' + v) + ' AS ' + v + '_a' for v in _VALS)},
         {', '.join(_r8('b.' + v) + ' AS ' + v + '_b' for v in _VALS)}
  FROM pairs p
  JOIN filled_a a ON a.symbol = p.symbol_a
  JOIN candle_table b ON b.instrument_id = p.symbol_b AND b.session_day = a.session_day
),
scored AS (
  SELECT *,
    {', '.join(f"(dev_{f} - avg(dev_{f}) OVER pw) / nullif(stddev_samp(dev_{f}) OVER pw, 0) AS z_{f}" for f in ['open','high','low','close'])}
  FROM (SELECT *, {', '.join(f"2 * abs({f}_a - {f}_b) / nullif({f}_a + {f}_b, 0) AS dev_{f}" for f in ['open','high','low','close'])}
        FROM merged)
  WINDOW pw AS (PARTITION BY symbol_a, symbol_b)
),
flagged AS (
  SELECT *,
    {', '.join(f"coalesce(abs(z_{f}) > 7.5, false) AS flag_{f}" for f in ['open','high','low','close'])},
    coalesce(abs(z_high) > 7.5 AND high_b > high_a, false) AS high_clamp,
    coalesce(abs(z_low) > 7.5 AND low_b < low_a, false) AS low_clamp
  FROM scored
),
repair_open AS (
  SELECT *, CASE WHEN flag_open THEN lag(close_b) OVER dw ELSE open_b END AS open_b_new,
         row_number() OVER dw AS day_index, count(*) OVER (PARTITION BY symbol_a, symbol_b) AS pair_days
  FROM flagged WINDOW dw AS (PARTITION BY symbol_a, symbol_b ORDER BY day)
),
repaired_rows AS (
  SELECT *, CASE WHEN flag_close THEN lead(open_b_new) OVER (PARTITION BY symbol_a, symbol_b ORDER BY day) ELSE close_b END AS close_b_new,
         CASE WHEN high_clamp THEN high_a ELSE high_b END AS high_b_new,
         CASE WHEN low_clamp THEN low_a ELSE low_b END AS low_b_new
  FROM repair_open
)"""

_REPAIRED_SELECT = f"""
SELECT key, symbol_a, symbol_b, day,
       {', '.join(_r8(v + '_a') + ' AS ' + v + '_a' for v in _VALS)},
       {_r8('open_b_new')} AS open_b, {_r8('high_b_new')} AS high_b, {_r8('low_b_new')} AS low_b,
       {_r8('close_b_new')} AS close_b, {_r8('volume_b')} AS volume_b
FROM repaired_rows"""

_ALL = "WITH " + ",".join([LISTING_CTES, BAR_CTES, CANDLE_CTES, MERGED_CTES])

INTRADAY_BAR_TABLE = "WITH " + BAR_CTES + "\nSELECT * FROM bar_table"
DAILY_CANDLE_TABLE = "WITH " + CANDLE_CTES + "\nSELECT * FROM candle_table"
DAILY_CANDLES_FROM_BARS = "WITH " + BAR_CTES + "\nSELECT * FROM daily_a"
GAP_FILLED_DAILY_CANDLES = "WITH " + BAR_CTES + "\nSELECT * FROM filled_a"
LISTINGS_BY_DATE = "WITH " + LISTING_CTES + "\nSELECT * FROM listings"
PAIRS_ON_BOTH_VENUES = "WITH " + LISTING_CTES + "\nSELECT * FROM pairs"
ALIGNED_DAILY_CANDLES = _ALL + "\nSELECT * FROM merged"
DEVIATION_SCORES = _ALL + """
SELECT key, symbol_a, symbol_b, day, dev_open, dev_high, dev_low, dev_close, z_open, z_high, z_low, z_close
FROM scored"""
ABNORMAL_DAYS = _ALL + """
SELECT key, symbol_a, symbol_b, day, flag_open, flag_high, flag_low, flag_close, high_clamp, low_clamp
FROM flagged WHERE flag_open OR flag_high OR flag_low OR flag_close"""
SMOOTHED_CANDLES = _ALL + _REPAIRED_SELECT + "\nWHERE day_index > 3"
REPAIRED_ELIGIBLE_CANDLES = _ALL + _REPAIRED_SELECT + "\nWHERE day_index > 3 AND pair_days > 366"
ELIGIBILITY_BY_PAIR = _ALL + """
SELECT p.key, p.symbol_a, p.symbol_b, coalesce(m.n, 0) AS aligned_days, coalesce(m.n, 0) > 366 AS eligible
FROM pairs p LEFT JOIN (SELECT symbol_a, symbol_b, count(*) AS n FROM merged GROUP BY ALL) m USING (symbol_a, symbol_b)"""
REPAIRED_CELLS = _ALL + f"""
SELECT key, symbol_a, symbol_b, day, field, {_r8('before')} AS before, {_r8('after')} AS after, z
FROM (
  SELECT key, symbol_a, symbol_b, day, 'open' AS field, open_b AS before, open_b_new AS after, z_open AS z FROM repaired_rows
  UNION ALL SELECT key, symbol_a, symbol_b, day, 'high', high_b, high_b_new, z_high FROM repaired_rows
  UNION ALL SELECT key, symbol_a, symbol_b, day, 'low', low_b, low_b_new, z_low FROM repaired_rows
  UNION ALL SELECT key, symbol_a, symbol_b, day, 'close', close_b, close_b_new, z_close FROM repaired_rows)
WHERE before IS DISTINCT FROM after"""

TRADE_CTES = f"""
trade_rows AS (
  SELECT 'a' AS venue, t.request_id, t.symbol, CAST(t.trade_id AS VARCHAR) AS trade_id,
         epoch_ms(t.trade_time_ms) AS ts, {_num('t.price')} AS price, {_num('t.qty')} AS size,
         {_num('t.quote_qty')} AS quote_size,
         CASE WHEN t.is_buyer_maker THEN 'sell' ELSE 'buy' END AS side
  FROM venue_a_trades t
  UNION ALL
  SELECT 'b', t.request_id, t.instrument_id, t.trade_id,
         CAST(replace(t.trade_time, 'Z', '') AS TIMESTAMP), {_num('t.price')}, {_num('t.size')},
         {_num('t.price')} * {_num('t.size')}, t.side
  FROM venue_b_trades t
),
trades AS (
  SELECT venue, symbol, replace(symbol, '-', '') AS key, trade_id, ts, price, size, quote_size, side,
         snapshots, first_request
  FROM (SELECT r.*, q.requested_at,
               row_number() OVER (PARTITION BY venue, symbol, trade_id ORDER BY q.requested_at DESC NULLS LAST, r.request_id DESC) AS rn,
               count(DISTINCT r.request_id) OVER (PARTITION BY venue, symbol, trade_id) AS snapshots,
               min(r.request_id) OVER (PARTITION BY venue, symbol, trade_id) AS first_request
        FROM trade_rows r LEFT JOIN (SELECT request_id, requested_at FROM api_requests) q USING (request_id))
  WHERE rn = 1
)"""

ONE_ROW_PER_TRADE = "WITH " + TRADE_CTES + "\nSELECT * FROM trades"
LATEST_TRADES_PER_PAIR = "WITH " + TRADE_CTES + """
SELECT venue, symbol, trade_id, ts, price, size, side, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY venue, symbol
                                   ORDER BY ts DESC NULLS LAST, CAST(trade_id AS DECIMAL(38,0)) DESC NULLS LAST) AS rank
      FROM trades)
WHERE rank <= CASE venue WHEN 'a' THEN 1000 ELSE 100 END"""
DAILY_TRADE_VWAP = "WITH " + TRADE_CTES + """
SELECT venue, symbol, CAST(ts - INTERVAL 16 HOUR AS DATE) AS session_day,
       sum(price * size) / nullif(sum(size), 0) AS vwap, sum(size) AS volume, count(*) AS trades
FROM trades GROUP BY ALL"""
HOURLY_SIDE_IMBALANCE = "WITH " + TRADE_CTES + """
SELECT venue, symbol, hour, buy_volume, sell_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM (SELECT venue, symbol, date_trunc('hour', ts) AS hour,
             coalesce(sum(size) FILTER (WHERE side = 'buy'), 0.0) AS buy_volume,
             coalesce(sum(size) FILTER (WHERE side = 'sell'), 0.0) AS sell_volume
      FROM trades GROUP BY ALL)"""
HOURLY_TRADE_BARS = "WITH " + TRADE_CTES + """
SELECT venue, symbol, date_trunc('hour', ts) AS hour,
       arg_min(price, (ts, CAST(trade_id AS DECIMAL(38,0)))) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, CAST(trade_id AS DECIMAL(38,0)))) AS close,
       sum(size) AS volume, sum(quote_size) AS quote_volume, count(*) AS trades
FROM trades GROUP BY ALL"""

LANDED_PER_REQUEST = """
landed AS (
  SELECT request_id, count(*) AS landed FROM (SELECT DISTINCT * FROM intraday_bars) GROUP BY request_id
  UNION ALL SELECT request_id, count(*) FROM (SELECT DISTINCT * FROM daily_candles) GROUP BY request_id
  UNION ALL SELECT request_id, count(*) FROM (SELECT DISTINCT * FROM venue_a_trades) GROUP BY request_id
  UNION ALL SELECT request_id, count(*) FROM (SELECT DISTINCT * FROM venue_b_trades) GROUP BY request_id
)"""

DAILY_REQUEST_HEALTH = "WITH " + LANDED_PER_REQUEST + """
SELECT r.venue, r.endpoint, CAST(r.requested_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status = 429) AS throttled,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
       CAST(coalesce(sum(row_count) FILTER (WHERE http_status = 200), 0) AS BIGINT) AS rows_reported,
       CAST(coalesce(sum(l.landed), 0) AS BIGINT) AS rows_landed
FROM api_requests r LEFT JOIN (SELECT request_id, sum(landed) AS landed FROM landed GROUP BY ALL) l USING (request_id)
GROUP BY ALL"""

UNRECOVERED_FAILED_CALLS = """
SELECT f.request_id, f.venue, f.endpoint, f.symbol, f.requested_at, f.range_start, f.range_end, f.http_status
FROM api_requests f
WHERE f.http_status <> 200 AND NOT EXISTS (
  SELECT 1 FROM api_requests s
  WHERE s.http_status = 200 AND s.venue IS NOT DISTINCT FROM f.venue AND s.endpoint IS NOT DISTINCT FROM f.endpoint
    AND s.symbol IS NOT DISTINCT FROM f.symbol AND s.range_start IS NOT DISTINCT FROM f.range_start
    AND s.range_end IS NOT DISTINCT FROM f.range_end AND s.row_limit IS NOT DISTINCT FROM f.row_limit
    AND s.requested_at > f.requested_at AND s.requested_at <= f.requested_at + INTERVAL 60 SECOND)"""

MONTHLY_VOLUME_SHARE = _ALL + """
SELECT key, symbol_a, symbol_b, date_trunc('month', day)::DATE AS month,
       coalesce(sum(volume_a), 0.0) AS volume_a, coalesce(sum(volume_b), 0.0) AS volume_b,
       coalesce(sum(volume_b), 0.0) / nullif(coalesce(sum(volume_a), 0.0) + coalesce(sum(volume_b), 0.0), 0) AS share_b
FROM merged GROUP BY ALL"""

MONTHLY_CLOSE_DEVIATION = _ALL + """
SELECT key, symbol_a, symbol_b, date_trunc('month', day)::DATE AS month, count(*) AS days,
       avg(dev_close) AS mean_dev, max(dev_close) AS max_dev, count(*) FILTER (WHERE flag_close) AS flagged_days
FROM flagged GROUP BY ALL"""

_NUMBER = r"'^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_INTEGER = r"'^-?[0-9]+$'"

RAW_INTRADAY_BARS = """
SELECT request_id, symbol, epoch_ms(open_time_ms) AS open_time,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM intraday_bars"""
RAW_DAILY_CANDLES = f"""
SELECT request_id, instrument_id, CAST(replace(candle_time, 'Z', '') AS TIMESTAMP) AS candle_ts,
       {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low, {_num('close')} AS close, {_num('volume')} AS volume
FROM daily_candles"""
RAW_TRADES_A = f"""
SELECT request_id, symbol, trade_id, {_r8(_num('price'))} AS price, {_r8(_num('qty'))} AS qty,
       {_r8(_num('quote_qty'))} AS quote_qty, trade_time_ms, is_buyer_maker, is_best_match
FROM venue_a_trades"""
RAW_TRADES_B = f"""
SELECT request_id, instrument_id, trade_time,
       CASE WHEN regexp_matches(trade_id, {_INTEGER}) THEN TRY_CAST(trade_id AS BIGINT) END AS trade_id,
       {_r8(_num('price'))} AS price, {_r8(_num('size'))} AS size, side
FROM venue_b_trades"""

KEY_COLLISIONS = "WITH " + LISTING_CTES + """
SELECT venue, key, native_symbol, names
FROM (SELECT DISTINCT venue, key, native_symbol FROM listings)
JOIN (SELECT venue, key, count(DISTINCT native_symbol) AS names FROM listings GROUP BY ALL HAVING names > 1) USING (venue, key)"""

LISTING_STATUS_CHANGES = "WITH " + LISTING_CTES + """,
dates AS (SELECT venue, listing_date, lag(listing_date) OVER (PARTITION BY venue ORDER BY listing_date) AS prev
          FROM (SELECT DISTINCT venue, listing_date FROM listings)),
now_rows AS (SELECT l.venue, l.listing_date, l.native_symbol, l.active, d.prev FROM listings l JOIN dates d USING (venue, listing_date)
             WHERE d.prev IS NOT NULL),
pairs_of_days AS (
  SELECT d.venue, d.listing_date, d.prev, x.native_symbol,
         n.active AS active_now, p.active AS active_before, n.native_symbol IS NOT NULL AS is_now, p.native_symbol IS NOT NULL AS was
  FROM dates d
  JOIN (SELECT DISTINCT venue, native_symbol FROM listings) x ON x.venue = d.venue
  LEFT JOIN listings n ON n.venue = d.venue AND n.listing_date = d.listing_date AND n.native_symbol = x.native_symbol
  LEFT JOIN listings p ON p.venue = d.venue AND p.listing_date = d.prev AND p.native_symbol = x.native_symbol
  WHERE d.prev IS NOT NULL)
SELECT venue, listing_date, native_symbol, change FROM (
  SELECT *, CASE WHEN is_now AND NOT was THEN 'added' WHEN was AND NOT is_now THEN 'removed'
                 WHEN was AND is_now AND active_before AND NOT active_now THEN 'deactivated'
                 WHEN was AND is_now AND NOT active_before AND active_now THEN 'reactivated' END AS change
  FROM pairs_of_days)
WHERE change IS NOT NULL"""

LISTING_VALIDITY = "WITH " + LISTING_CTES + """,
dates AS (SELECT venue, listing_date, row_number() OVER (PARTITION BY venue ORDER BY listing_date) AS i
          FROM (SELECT DISTINCT venue, listing_date FROM listings)),
marked AS (
  SELECT l.*, d.i,
         lag(d.i) OVER (PARTITION BY l.venue, l.native_symbol ORDER BY d.i) AS prev_i,
         lag(l.active) OVER (PARTITION BY l.venue, l.native_symbol ORDER BY d.i) AS prev_active
  FROM listings l JOIN dates d USING (venue, listing_date)),
runs AS (
  SELECT *, sum(CASE WHEN prev_i = i - 1 AND prev_active IS NOT DISTINCT FROM active THEN 0 ELSE 1 END)
            OVER (PARTITION BY venue, native_symbol ORDER BY i) AS run
  FROM marked)
SELECT r.venue, r.native_symbol, any_value(r.key) AS key, any_value(r.active) AS active,
       min(r.listing_date) AS valid_from, any_value(nd.listing_date) AS valid_to
FROM runs r
LEFT JOIN (SELECT venue, native_symbol, run, max(i) AS last_i FROM runs GROUP BY ALL) m USING (venue, native_symbol, run)
LEFT JOIN dates nd ON nd.venue = r.venue AND nd.i = m.last_i + 1
GROUP BY r.venue, r.native_symbol, r.run"""

KEYS_WITHOUT_LISTING_OR_DATA = "WITH " + LISTING_CTES + """,
data AS (
  SELECT DISTINCT 'a' AS venue, replace(symbol, '/', '') AS key FROM intraday_bars
  UNION SELECT DISTINCT 'a', symbol FROM venue_a_trades
  UNION SELECT DISTINCT 'b', replace(instrument_id, '-', '') FROM daily_candles
  UNION SELECT DISTINCT 'b', replace(instrument_id, '-', '') FROM venue_b_trades),
listed AS (SELECT DISTINCT venue, key FROM listings)
SELECT venue, key, 'unlisted' AS status FROM (SELECT * FROM data EXCEPT SELECT * FROM listed)
UNION ALL
SELECT venue, key, 'no_data' FROM (SELECT * FROM listed EXCEPT SELECT * FROM data)"""

MISSING_SLOT_RUNS = """
WITH slots AS (
  SELECT DISTINCT 'a' AS venue, symbol, open_time_ms AS t, 14400000 AS step FROM intraday_bars
  UNION ALL
  SELECT DISTINCT 'b', instrument_id, epoch_ms(CAST(replace(candle_time, 'Z', '') AS TIMESTAMP)), 86400000 FROM daily_candles),
nexts AS (SELECT *, lead(t) OVER (PARTITION BY venue, symbol ORDER BY t) AS nt FROM slots)
SELECT venue, symbol, epoch_ms(t + step) AS gap_start, CAST((nt - t) // step - 1 AS BIGINT) AS slots
FROM nexts WHERE nt - t > step"""

BAR_REVISIONS = """
WITH req AS (SELECT request_id, requested_at FROM api_requests),
rows AS (
  SELECT 'a' AS venue, symbol, epoch_ms(open_time_ms) AS bar_start, request_id,
         CAST(open AS VARCHAR) AS o, CAST(high AS VARCHAR) AS h, CAST(low AS VARCHAR) AS l,
         CAST(close AS VARCHAR) AS c, CAST(volume AS VARCHAR) AS v
  FROM intraday_bars
  UNION ALL
  SELECT 'b', instrument_id, CAST(replace(candle_time, 'Z', '') AS TIMESTAMP), request_id, open, high, low, close, volume
  FROM daily_candles),
fetched AS (SELECT r.*, q.requested_at FROM rows r LEFT JOIN req q USING (request_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY venue, symbol, bar_start ORDER BY requested_at, request_id) AS first_n,
            row_number() OVER (PARTITION BY venue, symbol, bar_start ORDER BY requested_at DESC, request_id DESC) AS last_n
  FROM fetched),
versions AS (SELECT venue, symbol, bar_start, count(*) AS versions
             FROM (SELECT DISTINCT venue, symbol, bar_start, o, h, l, c, v FROM rows) GROUP BY ALL)
SELECT venue, symbol, bar_start, versions, min(requested_at) AS first_fetch, max(requested_at) AS last_fetch,
       (any_value(c) FILTER (WHERE first_n = 1)) IS DISTINCT FROM (any_value(c) FILTER (WHERE last_n = 1)) AS close_changed
FROM ranked JOIN versions USING (venue, symbol, bar_start)
WHERE versions > 1
GROUP BY venue, symbol, bar_start, versions"""

CANDLE_QUALITY = "WITH " + BAR_CTES + "," + CANDLE_CTES + """,
both_venues AS (
  SELECT 'a' AS venue, symbol, open, high, low, close, volume, is_final FROM bar_table
  UNION ALL SELECT 'b', instrument_id, open, high, low, close, volume, is_final FROM candle_table)
SELECT venue, symbol, count(*) AS bars,
       CAST(sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT + (volume IS NULL)::INT) AS BIGINT) AS null_values,
       count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0) AS zero_price,
       count(*) FILTER (WHERE open = high AND high = low AND low = close AND volume = 0) AS flat_empty,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                        AND (low > high OR low > least(open, close) OR high < greatest(open, close))) AS range_violations,
       count(*) FILTER (WHERE NOT is_final) AS partial
FROM both_venues GROUP BY ALL"""


def _coerce(table: str, col: str) -> str:
    missing = f"({col} IS NULL OR {col} = '' OR lower({col}) = 'nan')"
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name,
       CASE WHEN count(*) FILTER (WHERE NOT {missing} AND NOT (regexp_matches({col}, {_INTEGER}) AND TRY_CAST({col} AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
            WHEN count(*) FILTER (WHERE NOT {missing} AND NOT regexp_matches({col}, {_NUMBER})) = 0 THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (WHERE {missing}) AS missing,
       count(*) FILTER (WHERE NOT {missing} AND NOT regexp_matches({col}, {_NUMBER})) AS bad_values
FROM {table}"""


NUMERIC_TYPES_OF_TEXT_COLUMNS = "\nUNION ALL".join(
    _coerce(t, c)
    for t, cols in [
        ("daily_candles", ["open", "high", "low", "close", "volume"]),
        ("venue_a_trades", ["price", "qty", "quote_qty"]),
        ("venue_b_trades", ["trade_id", "price", "size"]),
    ]
    for c in cols
)

REQUESTS_LANDED_TWICE = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, request_id, count(*) AS distinct_rows, max(n) AS copies
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY request_id HAVING max(n) > 1"""
    for t in ["intraday_bars", "daily_candles", "venue_a_trades", "venue_b_trades"]
)

LANDED_VERSUS_REPORTED = """
WITH landed AS (
  SELECT 'a' AS venue, 'candles' AS endpoint, request_id, count(*) AS landed FROM (SELECT DISTINCT * FROM intraday_bars) GROUP BY ALL
  UNION ALL SELECT 'b', 'candles', request_id, count(*) FROM (SELECT DISTINCT * FROM daily_candles) GROUP BY ALL
  UNION ALL SELECT 'a', 'trades', request_id, count(*) FROM (SELECT DISTINCT * FROM venue_a_trades) GROUP BY ALL
  UNION ALL SELECT 'b', 'trades', request_id, count(*) FROM (SELECT DISTINCT * FROM venue_b_trades) GROUP BY ALL)
SELECT r.request_id, r.venue, r.endpoint, r.row_count, coalesce(l.landed, 0) AS landed
FROM api_requests r LEFT JOIN landed l ON l.request_id = r.request_id AND l.venue = r.venue AND l.endpoint = r.endpoint
WHERE r.endpoint IN ('candles', 'trades') AND r.http_status = 200 AND coalesce(l.landed, 0) <> coalesce(r.row_count, 0)
UNION ALL
SELECT l.request_id, l.venue, NULL, NULL, l.landed FROM landed l
WHERE l.request_id NOT IN (SELECT request_id FROM api_requests)"""

SNAPSHOT_OVERLAP = """
WITH held AS (
  SELECT DISTINCT 'a' AS venue, symbol, request_id, CAST(trade_id AS VARCHAR) AS trade_id FROM venue_a_trades
  UNION ALL SELECT DISTINCT 'b', instrument_id, request_id, trade_id FROM venue_b_trades),
snaps AS (
  SELECT s.*, lag(request_id) OVER (PARTITION BY venue, symbol ORDER BY requested_at NULLS FIRST, request_id) AS prev
  FROM (SELECT DISTINCT h.venue, h.symbol, h.request_id, q.requested_at
        FROM held h LEFT JOIN api_requests q USING (request_id)) s),
shared AS (
  SELECT s.venue, s.symbol, s.request_id, count(p.trade_id) AS n
  FROM snaps s JOIN held c ON c.venue = s.venue AND c.symbol = s.symbol AND c.request_id = s.request_id
  LEFT JOIN held p ON p.venue = s.venue AND p.symbol = s.symbol AND p.request_id = s.prev AND p.trade_id = c.trade_id
  WHERE s.prev IS NOT NULL GROUP BY ALL)
SELECT h.venue, h.symbol, count(DISTINCT h.request_id) AS snapshots, count(*) AS landed_rows,
       count(DISTINCT h.trade_id) AS distinct_trades, count(*) / count(DISTINCT h.trade_id) AS dup_ratio,
       coalesce(any_value(d.disjoint), 0) AS disjoint
FROM held h LEFT JOIN (SELECT venue, symbol, count(*) AS disjoint FROM shared WHERE n = 0 GROUP BY ALL) d USING (venue, symbol)
GROUP BY h.venue, h.symbol"""

HOURLY_CROSS_VENUE_GAP = "WITH " + TRADE_CTES + """,
hourly AS (SELECT venue, symbol, key, date_trunc('hour', ts) AS hour, sum(price * size) / nullif(sum(size), 0) AS vwap
           FROM trades GROUP BY ALL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.hour, a.vwap AS vwap_a, b.vwap AS vwap_b,
       2 * abs(a.vwap - b.vwap) / nullif(a.vwap + b.vwap, 0) AS gap
FROM hourly a JOIN hourly b ON a.key = b.key AND a.hour = b.hour
WHERE a.venue = 'a' AND b.venue = 'b' AND a.vwap IS NOT NULL AND b.vwap IS NOT NULL"""

TRADES_OUTSIDE_FINAL_BAR = "WITH " + TRADE_CTES + "," + BAR_CTES + """
SELECT t.key, t.trade_id, t.ts, t.price, b.low AS bar_low, b.high AS bar_high
FROM trades t JOIN bar_table b
  ON b.key = t.key AND b.open_time = epoch_ms((epoch_ms(t.ts) // 14400000) * 14400000)
WHERE t.venue = 'a' AND b.is_final AND b.high IS NOT NULL AND b.low IS NOT NULL AND (t.price < b.low OR t.price > b.high)"""

BAR_VOLUME_COVERAGE = "WITH " + TRADE_CTES + "," + BAR_CTES + """
SELECT b.key, b.open_time, count(*) AS trades, sum(t.size) AS trade_volume, any_value(b.volume) AS bar_volume,
       sum(t.size) / nullif(any_value(b.volume), 0) AS coverage
FROM trades t JOIN bar_table b
  ON b.key = t.key AND b.open_time = epoch_ms((epoch_ms(t.ts) // 14400000) * 14400000)
WHERE t.venue = 'a'
GROUP BY b.key, b.open_time"""

INTRADAY_VOLATILITY = "WITH " + BAR_CTES + """
SELECT symbol, session_day, CAST(count(r) AS INTEGER) AS n_returns, CASE WHEN count(r) > 0 THEN sqrt(sum(r * r)) END AS vol
FROM (SELECT symbol, session_day,
             CASE WHEN lag(open_time) OVER w + INTERVAL 4 HOUR = open_time AND close > 0 AND lag(close) OVER w > 0
                  THEN ln(close / lag(close) OVER w) END AS r
      FROM bar_table WINDOW w AS (PARTITION BY symbol, session_day ORDER BY open_time))
GROUP BY ALL"""

TOP_QUOTE_VOLUME = "WITH " + BAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY quote_volume DESC, symbol) AS INTEGER) AS rank, symbol, quote_volume
FROM (SELECT symbol, coalesce(sum(close * volume) FILTER (WHERE close IS NOT NULL), 0.0) AS quote_volume
      FROM daily_a WHERE session_day > (SELECT max(session_day) FROM daily_a) - INTERVAL 30 DAY GROUP BY symbol)
ORDER BY rank LIMIT 10"""

VENUE_RETURN_CORRELATION = _ALL + """
SELECT key, symbol_a, symbol_b, count(r_a) AS n_returns,
       CASE WHEN count(r_a) >= 3 AND var_samp(r_a) > 0 AND var_samp(r_b) > 0 THEN corr(r_a, r_b) END AS corr
FROM (SELECT key, symbol_a, symbol_b,
             CASE WHEN close_a > 0 AND close_b > 0 AND lag(close_a) OVER w > 0 AND lag(close_b) OVER w > 0
                  THEN ln(close_a / lag(close_a) OVER w) END AS r_a,
             CASE WHEN close_a > 0 AND close_b > 0 AND lag(close_a) OVER w > 0 AND lag(close_b) OVER w > 0
                  THEN ln(close_b / lag(close_b) OVER w) END AS r_b
      FROM merged WINDOW w AS (PARTITION BY symbol_a, symbol_b ORDER BY day))
GROUP BY ALL"""

CLOSE_BASIS_FIT = _ALL + """
SELECT key, symbol_a, symbol_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(close_a) > 0 THEN regr_intercept(close_b, close_a) END AS alpha,
       CASE WHEN count(*) >= 2 AND var_samp(close_a) > 0 THEN regr_slope(close_b, close_a) END AS beta,
       CASE WHEN count(*) >= 2 AND var_samp(close_a) > 0 AND var_samp(close_b) > 0 THEN power(corr(close_a, close_b), 2) END AS r2
FROM merged WHERE close_a IS NOT NULL AND close_b IS NOT NULL GROUP BY ALL"""

PAIR_HISTORY_SPANS = "WITH " + ",".join([LISTING_CTES, BAR_CTES, CANDLE_CTES, MERGED_CTES]) + """
SELECT p.key, p.symbol_a, p.symbol_b,
       (SELECT min(session_day) FROM daily_a WHERE symbol = p.symbol_a) AS first_day_a,
       (SELECT max(session_day) FROM daily_a WHERE symbol = p.symbol_a) AS last_day_a,
       (SELECT min(session_day) FROM candle_table WHERE instrument_id = p.symbol_b) AS first_day_b,
       (SELECT max(session_day) FROM candle_table WHERE instrument_id = p.symbol_b) AS last_day_b,
       (SELECT count(*) FROM merged m WHERE m.symbol_a = p.symbol_a AND m.symbol_b = p.symbol_b) AS aligned_days,
       (SELECT count(*) FROM daily_a a WHERE a.symbol = p.symbol_a
          AND a.session_day NOT IN (SELECT session_day FROM candle_table WHERE instrument_id = p.symbol_b)) AS only_a,
       (SELECT count(*) FROM candle_table b WHERE b.instrument_id = p.symbol_b
          AND b.session_day NOT IN (SELECT session_day FROM daily_a WHERE symbol = p.symbol_a)) AS only_b
FROM pairs p"""

LEGACY_OUTER_CANDLES = "WITH " + ",".join([LISTING_CTES, BAR_CTES, CANDLE_CTES]) + f""",
spans AS (
  SELECT key, symbol_a, symbol_b, min(d) AS f, max(d) AS l FROM (
    SELECT p.*, a.session_day AS d FROM pairs p JOIN daily_a a ON a.symbol = p.symbol_a
    UNION ALL SELECT p.*, b.session_day FROM pairs p JOIN candle_table b ON b.instrument_id = p.symbol_b)
  GROUP BY ALL),
cal AS (SELECT key, symbol_a, symbol_b, CAST(unnest(generate_series(f, l - INTERVAL 2 DAY, INTERVAL 1 DAY)) AS DATE) AS day
        FROM spans WHERE l - f >= 2)
SELECT c.key, c.symbol_a, c.symbol_b, c.day,
       {_r8('a.open')} AS open_a, {_r8('a.high')} AS high_a, {_r8('a.low')} AS low_a, {_r8('a.close')} AS close_a,
       coalesce({_r8('a.volume')}, 0.0) AS volume_a,
       {_r8('b.open')} AS open_b, {_r8('b.high')} AS high_b, {_r8('b.low')} AS low_b, {_r8('b.close')} AS close_b,
       coalesce({_r8('b.volume')}, 0.0) AS volume_b
FROM cal c
LEFT JOIN daily_a a ON a.symbol = c.symbol_a AND a.session_day = c.day
LEFT JOIN candle_table b ON b.instrument_id = c.symbol_b AND b.session_day = c.day"""

BROKEN_RANGES_AFTER_REPAIR = _ALL + ", smoothed AS (" + _REPAIRED_SELECT + """ WHERE day_index > 3)
SELECT key, symbol_a, symbol_b, day, open_b, high_b, low_b, close_b FROM smoothed
WHERE open_b IS NOT NULL AND high_b IS NOT NULL AND low_b IS NOT NULL AND close_b IS NOT NULL
  AND (low_b > high_b OR low_b > least(open_b, close_b) OR high_b < greatest(open_b, close_b))"""

NOTIONAL_MISMATCHES = f"""
WITH one AS (
  SELECT t.* FROM (SELECT t.*, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY q.requested_at DESC NULLS LAST, t.request_id DESC) AS rn
                   FROM venue_a_trades t LEFT JOIN (SELECT request_id, requested_at FROM api_requests) q USING (request_id)) t
  WHERE rn = 1),
dec AS (
  SELECT symbol, trade_id,
         CASE WHEN regexp_matches(price, {_DECIMAL}) THEN CAST(price AS DECIMAL(19,9)) END AS p,
         CASE WHEN regexp_matches(qty, {_DECIMAL}) THEN CAST(qty AS DECIMAL(19,9)) END AS q,
         CASE WHEN regexp_matches(quote_qty, {_DECIMAL}) THEN CAST(quote_qty AS DECIMAL(19,9)) END AS qq
  FROM one)
SELECT symbol, trade_id, CAST(p AS DOUBLE) AS price, CAST(q AS DOUBLE) AS qty, CAST(qq AS DOUBLE) AS quote_qty,
       CAST(round_even(p * q, 8) AS DOUBLE) AS expected
FROM dec
WHERE p IS NULL OR q IS NULL OR qq IS NULL OR abs(qq - round_even(p * q, 8)) > 0.00000001"""

NOTIONAL_ABOVE_TWENTY_MEDIANS = "WITH " + TRADE_CTES + """
SELECT t.venue, t.symbol, t.trade_id, t.ts, t.quote_size, m.med AS median_quote_size
FROM trades t JOIN (SELECT venue, symbol, median(quote_size) AS med FROM trades GROUP BY ALL) m USING (venue, symbol)
WHERE t.quote_size > 20 * m.med"""

INSTRUMENT_ROWS = """
SELECT request_id, requested_at, e.instrument_id, e.base_currency, e.quote_currency, e.tick_size, e.state
FROM (SELECT request_id, requested_at,
             unnest(from_json(body, '[{"instrument_id":"VARCHAR","base_currency":"VARCHAR","quote_currency":"VARCHAR","tick_size":"VARCHAR","state":"VARCHAR"}]')) AS e
      FROM api_requests WHERE venue = 'b' AND endpoint = 'instruments' AND http_status = 200 AND json_type(body) = 'ARRAY')"""

MARKET_ROWS = """
SELECT request_id, requested_at, k AS market, body->k->>'base' AS base, body->k->>'quote' AS quote,
       CAST(body->k->'active' AS BOOLEAN) AS active
FROM (SELECT request_id, requested_at, CAST(body AS JSON) AS body, unnest(json_keys(body)) AS k
      FROM api_requests WHERE venue = 'a' AND endpoint = 'markets' AND http_status = 200 AND json_type(body) = 'OBJECT')"""

DEFAULT_PANEL = _ALL + ", smoothed AS (" + _REPAIRED_SELECT + """ WHERE day_index > 3 AND pair_days > 366),
chosen AS (SELECT symbol_a, symbol_b FROM (SELECT key, symbol_a, symbol_b, count(*) AS n FROM merged GROUP BY ALL)
           WHERE n > 366 QUALIFY row_number() OVER (PARTITION BY key ORDER BY symbol_a, symbol_b) = 1
           ORDER BY symbol_a, symbol_b LIMIT 3),
rows AS (SELECT s.* FROM smoothed s JOIN chosen USING (symbol_a, symbol_b)),
days AS (SELECT day FROM rows GROUP BY day HAVING count(*) = (SELECT count(*) FROM chosen))
SELECT day, key, symbol_a, symbol_b, open_a, high_a, low_a, close_a, volume_a, open_b, high_b, low_b, close_b, volume_b
FROM rows JOIN days USING (day)"""

RETURN_CORRELATION_MATRIX = "WITH " + BAR_CTES + """,
rets AS (SELECT d.symbol, d.session_day, ln(d.close / p.close) AS r
         FROM daily_a d JOIN daily_a p ON p.symbol = d.symbol AND p.session_day = d.session_day - INTERVAL 1 DAY
         WHERE d.close > 0 AND p.close > 0)
SELECT x.symbol AS symbol_1, y.symbol AS symbol_2, count(*) AS n,
       CASE WHEN var_samp(x.r) > 0 AND var_samp(y.r) > 0 THEN corr(x.r, y.r) END AS corr
FROM rets x JOIN rets y ON x.session_day = y.session_day AND x.symbol < y.symbol
GROUP BY ALL HAVING count(*) >= 30"""

DEDUPLICATED_TRADES = "WITH " + TRADE_CTES + """
SELECT venue, symbol, trade_id, ts, price, size, quote_size, side FROM trades"""

INSTRUMENTS_ALIKE_BY_PRICE = "WITH " + BAR_CTES + "," + CANDLE_CTES + """,
closes_b AS (SELECT instrument_id, session_day, arg_max(coalesce(close, -1), candle_ts) AS close FROM candle_table GROUP BY ALL),
alike AS (
  SELECT a.symbol AS symbol_a, b.instrument_id AS symbol_b, count(*) AS days,
         median(2 * abs(a.close - b.close) / (a.close + b.close)) AS median_dev
  FROM daily_a a JOIN closes_b b USING (session_day)
  WHERE a.close > 0 AND b.close > 0
  GROUP BY ALL HAVING days >= 30 AND median_dev <= 0.1
)
SELECT *, replace(symbol_a, '/', '') = replace(symbol_b, '-', '') AS same_key,
       median_dev = min(median_dev) OVER (PARTITION BY symbol_a) AND median_dev = min(median_dev) OVER (PARTITION BY symbol_b) AS mutual
FROM alike"""

LAGGED_RETURN_CORRELATION = "WITH " + TRADE_CTES + """,
minutes AS (
  SELECT venue, symbol, key, date_trunc('minute', ts) AS minute, arg_max(price, (ts, CAST(trade_id AS DECIMAL(38,0)))) AS price
  FROM trades WHERE price > 0 GROUP BY ALL
),
returns AS (
  SELECT m.venue, m.symbol, m.key, m.minute, ln(m.price / p.price) AS ret
  FROM minutes m JOIN minutes p ON m.venue = p.venue AND m.symbol = p.symbol AND p.minute = m.minute - INTERVAL 1 MINUTE
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(lag AS INTEGER) AS lag, count(*) AS n,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS corr
FROM returns a CROSS JOIN generate_series(-10, 10) AS g(lag)
JOIN returns b ON a.key = b.key AND b.minute = a.minute + to_minutes(lag)
WHERE a.venue = 'a' AND b.venue = 'b'
GROUP BY ALL HAVING n >= 30"""


def _broken_rules(table: str, venue: str, endpoint: str, symbol: str, item: str, time: str, prices: list[str], amounts: list[str]) -> str:
    """The rules that the distinct rows of one landed table break; the values are SQL expressions."""
    rules = {
        "no_request": f"q.request_id IS NULL OR q.venue != '{venue}' OR q.endpoint != '{endpoint}' OR q.http_status != 200",
        "wrong_symbol": f"q.symbol != {symbol}",
        "future": f"{time} > q.requested_at",
        "bad_value": " OR ".join(f"({v}) IS NULL" for v in [time, *prices, *amounts]),
        "not_positive": " OR ".join([f"coalesce({p} <= 0, false)" for p in prices] + [f"coalesce({a} < 0, false)" for a in amounts]),
    }
    if endpoint == "candles":
        o, h, l, c = prices
        rules["bad_range"] = " OR ".join(f"coalesce({x} < {y}, false)" for x, y in [(h, o), (h, l), (h, c), (o, l), (c, l)])
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, t.request_id, {symbol} AS symbol, CAST({item} AS VARCHAR) AS item, '{name}' AS reason "
        f"FROM (SELECT DISTINCT * FROM {table}) t LEFT JOIN api_requests q ON q.request_id = t.request_id WHERE {rule}"
        for name, rule in rules.items())


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


def _iso(c: str) -> str:
    return f"TRY_CAST(replace({c}, 'Z', '') AS TIMESTAMP)"


_OHLC = ["open", "high", "low", "close"]
RULES_BROKEN_BY_LANDED_ROWS = "\nUNION ALL ".join([
    _broken_rules("intraday_bars", "a", "candles", "t.symbol", "t.open_time_ms", "epoch_ms(t.open_time_ms)",
                  [_finite(f"t.{c}") for c in _OHLC], [_finite("t.volume")]),
    _broken_rules("daily_candles", "b", "candles", "t.instrument_id", "t.candle_time", _iso("t.candle_time"),
                  [_num(f"t.{c}") for c in _OHLC], [_num("t.volume")]),
    _broken_rules("venue_a_trades", "a", "trades", "t.symbol", "t.trade_id", "epoch_ms(t.trade_time_ms)",
                  [_num("t.price")], [_num("t.qty"), _num("t.quote_qty")]),
    _broken_rules("venue_b_trades", "b", "trades", "t.instrument_id", "t.trade_id", _iso("t.trade_time"),
                  [_num("t.price")], [_num("t.size")]),
])


def _mended(threshold: float) -> str:
    """Known errors in the eligible pairs' prices after a repair at one threshold."""
    scoring = MERGED_CTES[MERGED_CTES.index("scored AS"):].replace("FROM merged", "FROM falsified").replace("7.5", str(threshold))
    errors = {"open": (20, 2), "high": (40, 2), "low": (60, 0.5), "close": (80, 2)}
    prices = ", ".join(f"{f}_b * CASE WHEN n % 100 = {at} THEN {x} ELSE 1 END AS {f}_b" for f, (at, x) in errors.items())
    truths = ", ".join(f"CASE WHEN n % 100 = {at} AND {f}_b != 0 THEN {f}_b END AS true_{f}" for f, (at, _) in errors.items())
    fields = "\nUNION ALL ".join(
        f"SELECT {threshold} AS threshold, key, symbol_a, symbol_b, '{f}' AS field, count(true_{f}) AS planted, "
        f"count(*) FILTER (WHERE true_{f} IS NOT NULL AND flag_{f}) AS caught, "
        f"count(*) FILTER (WHERE true_{f} IS NULL AND flag_{f}) AS other_flags, "
        f"avg(abs({f}_b_new - true_{f}) / abs(true_{f})) AS mean_error FROM repaired_rows GROUP BY ALL" for f in errors)
    return f"""SELECT * FROM (WITH falsified AS (
  SELECT key, symbol_a, symbol_b, day, open_a, high_a, low_a, close_a, volume_a, volume_b, {prices}, {truths}
  FROM numbered WHERE days > 366
), {scoring} {fields})"""


REPAIR_OF_KNOWN_ERRORS = _ALL + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol_a, symbol_b ORDER BY day) AS n,
                    count(*) OVER (PARTITION BY symbol_a, symbol_b) AS days FROM merged)
""" + "\nUNION ALL ".join(map(_mended, (2.5, 5.0, 7.5, 10.0)))

LAST_MONTH_OF_ELIGIBLE_PAIRS = _ALL + "," + TRADE_CTES + ", repaired AS (" + _REPAIRED_SELECT + """ WHERE day_index > 3 AND pair_days > 366),
recent AS (
  SELECT * FROM (SELECT *, max(day) OVER (PARTITION BY symbol_a, symbol_b) AS last_day FROM repaired)
  WHERE day > last_day - 30
),
last_trades AS (
  SELECT venue, symbol, ts, price FROM trades
  QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY ts DESC, CAST(trade_id AS DECIMAL(38,0)) DESC) = 1
)
SELECT r.key, r.symbol_a, r.symbol_b, la.active AS active_a, lb.active AS active_b, r.last_day,
       max(r.close_a) FILTER (WHERE r.day = r.last_day) AS close_a, max(r.close_b) FILTER (WHERE r.day = r.last_day) AS close_b,
       count(*) AS days, coalesce(sum(r.volume_a), 0) AS volume_a, coalesce(sum(r.volume_b), 0) AS volume_b,
       max(2 * abs(r.close_a - r.close_b) / nullif(r.close_a + r.close_b, 0)) AS max_gap,
       ta.ts AS trade_time_a, ta.price AS trade_price_a, tb.ts AS trade_time_b, tb.price AS trade_price_b
FROM recent r
LEFT JOIN latest_listings la ON la.venue = 'a' AND la.native_symbol = r.symbol_a
LEFT JOIN latest_listings lb ON lb.venue = 'b' AND lb.native_symbol = r.symbol_b
LEFT JOIN last_trades ta ON ta.venue = 'a' AND ta.symbol = r.key
LEFT JOIN last_trades tb ON tb.venue = 'b' AND tb.symbol = r.symbol_b
GROUP BY ALL"""

BARS_OVERDUE_BY_26_HOURS = """WITH landed AS (
  SELECT 'a' AS venue, symbol, request_id, make_timestamp(open_time_ms * 1000) AS begin FROM intraday_bars
  UNION ALL
  SELECT 'b', instrument_id, request_id, strptime(candle_time, '%Y-%m-%dT%H:%M:%S.%fZ') FROM daily_candles
),
calls AS (
  SELECT venue, symbol, min(requested_at) AS first, max(requested_at) AS last
  FROM api_requests WHERE endpoint = 'candles' AND http_status = 200 AND symbol IS NOT NULL GROUP BY ALL
),
slots AS (
  SELECT 'a' AS venue, unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2030-01-01', INTERVAL 4 HOUR)) AS slot_start, INTERVAL 4 HOUR AS width
  UNION ALL
  SELECT 'b', unnest(generate_series(TIMESTAMP '2015-01-01 16:00:00', TIMESTAMP '2030-01-01', INTERVAL 24 HOUR)), INTERVAL 24 HOUR
),
due AS (
  SELECT venue, symbol, slot_start, slot_start + width AS slot_end, slot_start + width + INTERVAL 26 HOUR AS deadline
  FROM calls JOIN slots USING (venue) WHERE slot_start + width > first AND slot_start + width <= last
),
fetched AS (
  SELECT l.venue, l.symbol, requested_at, CASE l.venue
    WHEN 'a' THEN time_bucket(INTERVAL 4 HOUR, begin, TIMESTAMP '2015-01-01')
    ELSE time_bucket(INTERVAL 24 HOUR, begin, TIMESTAMP '2015-01-01 16:00:00') END AS slot_start
  FROM landed l JOIN api_requests USING (request_id)
)
SELECT d.venue, d.symbol, d.slot_start, d.deadline, min(requested_at) AS arrived_at
FROM due d LEFT JOIN fetched f ON f.venue = d.venue AND f.symbol = d.symbol AND f.slot_start = d.slot_start AND requested_at >= slot_end
WHERE d.deadline <= (SELECT max(requested_at) FROM api_requests)
GROUP BY d.venue, d.symbol, d.slot_start, d.deadline
HAVING min(requested_at) IS NULL OR min(requested_at) > d.deadline"""
