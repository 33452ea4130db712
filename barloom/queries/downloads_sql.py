"""DuckDB SQL reference queries for `queries.downloads`, preceded by their shared CTEs."""

REQUESTS = """
requests AS (
    SELECT request_id, symbol, count(*) AS attempts,
           coalesce(start_date, requested_at::DATE - 3650) AS start_date,
           coalesce(end_date, requested_at::DATE) AS end_date,
           coalesce(bar_interval, '1d') AS bar_interval
    FROM fetch_requests GROUP BY ALL
)"""

INTERVAL_UNITS = """
units(bar_interval, unit) AS (VALUES ('1h', 'hour'), ('1d', 'day'), ('1wk', 'week'))"""

_MERGED_BAR = """
    arg_min(open, b.ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, b.ts) AS close,
    arg_max_null(if(isnan(adj_close), NULL, adj_close), b.ts) AS adj_close,
    sum(volume)::BIGINT AS volume"""

FETCHED = f"""{REQUESTS}, {INTERVAL_UNITS},
fetched AS (
    SELECT request_id, symbol, date_trunc(unit, b.ts)::TIMESTAMP AS ts, {_MERGED_BAR}
    FROM requests JOIN units USING (bar_interval) JOIN price_bars b USING (symbol)
    WHERE b.ts >= start_date AND b.ts < end_date
    GROUP BY 1, 2, 3
)"""

TRADES = """
trades AS (
    SELECT DISTINCT trade_id, symbol, ts, price, coalesce(quantity, 0) AS quantity
    FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND NOT isnan(price)
)"""

TRADE_BARS = f"""{TRADES},
trade_bars AS (
    SELECT symbol, bar_interval, date_trunc(unit, t.ts)::TIMESTAMP AS ts,
           first(price ORDER BY t.ts, trade_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY t.ts, trade_id) AS close, sum(quantity)::BIGINT AS volume,
           count(*) AS trades
    FROM (SELECT *, unnest(['1h', '1d', '1wk']) AS bar_interval,
                 unnest(['hour', 'day', 'week']) AS unit FROM trades) t
    GROUP BY 1, 2, 3
)"""

FILE_ROWS = r"""
file_lines AS (
    SELECT file_id, symbol,
           [line FOR line IN regexp_split_to_array(ltrim(coalesce(body, ''), chr(65279)), '\r?\n')
            IF line <> ''] AS lines
    FROM raw_files
),
file_fields AS (
    SELECT file_id, symbol,
           [[CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^,"])*)', 1)]
            FOR line IN lines] AS records
    FROM file_lines
),
file_checks AS (
    SELECT *, coalesce(records[1], []) AS header,
           [name FOR name IN ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']
            IF NOT list_contains(coalesce(records[1], []), name)] AS absent
    FROM file_fields
),
file_records AS (
    SELECT file_id, symbol, header, unnest(records[2:]) AS fields,
           unnest(range(len(records) - 1)) AS row_no
    FROM file_checks WHERE len(absent) = 0
),
file_numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
               FOR f IN fields] AS numbers
    FROM file_records
),
file_rows AS (
    SELECT file_id, row_no, symbol, nullif(fields[list_position(header, 'Date')], '') AS date_text,
           numbers[list_position(header, 'Open')] AS open,
           numbers[list_position(header, 'High')] AS high,
           numbers[list_position(header, 'Low')] AS low,
           numbers[list_position(header, 'Close')] AS close,
           numbers[list_position(header, 'Adj Close')] AS adj_close,
           numbers[list_position(header, 'Volume')] AS volume
    FROM file_numbers
)"""

FETCH_HISTORY = f"WITH {FETCHED} SELECT * FROM fetched"

FETCH_OUTCOMES = f"""
WITH {REQUESTS}, counted AS (
    SELECT r.*, count(b.ts) AS stored,
           count(b.ts) FILTER (b.ts >= start_date AND b.ts < end_date) AS source_bars
    FROM requests r LEFT JOIN price_bars b ON b.symbol = r.symbol GROUP BY ALL
)
SELECT request_id, attempts, start_date, end_date, bar_interval,
       CASE WHEN bar_interval NOT IN ('1h', '1d', '1wk') THEN 'bad_interval'
            WHEN stored = 0 THEN 'unknown_symbol'
            WHEN source_bars = 0 THEN 'no_data' ELSE 'ok' END AS status,
       source_bars
FROM counted
"""

HISTORY_LOOKBACK = """
SELECT * FROM price_bars WHERE ts >= DATE '2025-01-01' - 3650 AND ts < DATE '2025-01-01'
"""

CSV_SCAN_RAW = f"WITH {FILE_ROWS} SELECT * FROM file_rows"

REQUIRE_COLUMNS = f"""
WITH {FILE_ROWS}
SELECT file_id, symbol, len(absent) = 0 AS accepted,
       coalesce(array_to_string(absent, ','), '') AS missing,
       coalesce(array_to_string(header, ','), '') AS found,
       greatest(len(records) - 1, 0) AS data_lines
FROM file_checks
"""

CSV_SINK = "SELECT * FROM price_bars"

BARS_FROM_TICKS = f"WITH {TRADE_BARS} SELECT * FROM trade_bars"

BARS_RESAMPLE = f"""
SELECT symbol, date_trunc('week', b.ts)::TIMESTAMP AS ts, {_MERGED_BAR}, count(*) AS bars
FROM price_bars b GROUP BY 1, 2
"""
