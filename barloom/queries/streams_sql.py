"""DuckDB SQL equivalents of the final results of `queries.streams`."""

from barloom.queries.downloads_sql import TRADE_BARS, TRADES
from barloom.queries.indicators_sql import RETURNS, WITH_STORED_FEATURES
from barloom.queries.quality_sql import CLEAN_FILE_BARS, CLEAN_TABLE_BARS
from barloom.queries.refresh_sql import MERGED_BARS, LATEST_UPDATES

STREAM_FILE_INGEST = f"""
WITH {CLEAN_FILE_BARS}
SELECT f.symbol, count(DISTINCT file_id) AS files,
       count(*) FILTER (len(absent) > 0) AS refused_files, count(row_no) AS raw_rows,
       count(row_no) - count(ts) AS bad_dates, min(ts) AS first_ts, max(ts) AS last_ts
FROM file_checks f LEFT JOIN parsed USING (file_id) GROUP BY f.symbol
"""

STREAM_CLEAN_BARS = f"WITH {CLEAN_TABLE_BARS} SELECT * EXCLUDE (adj_close) FROM bars"

STREAM_INDICATORS = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, ret, sma_50, ema_200, rsi_14, macd, macd_signal, atr_14, bb_upper, hist_vol_20,
       adx_14, supertrend
FROM features
"""

STREAM_TICK_BARS = f"""
WITH {TRADE_BARS} SELECT * EXCLUDE (bar_interval) FROM trade_bars WHERE bar_interval = '1h'
"""

STREAM_ROLLING_STATS = f"""
WITH {TRADES}
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
       count(*) AS trades, avg(price) AS mean_price, stddev_samp(price) AS std_price,
       max(price) AS high, min(price) AS low
FROM (SELECT *, unnest([0, 5, 10, 15]) AS back FROM trades) GROUP BY ALL
"""

STREAM_TRADING_SESSIONS = f"""
WITH {TRADES}, flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts, trade_id)
                   + INTERVAL 30 MINUTE AS opens
    FROM trades
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts, trade_id) AS stretch
    FROM flagged
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, first(price ORDER BY ts, trade_id) AS open,
       last(price ORDER BY ts, trade_id) AS close, count(*) AS trades,
       sum(quantity)::BIGINT AS volume
FROM numbered GROUP BY symbol, stretch
"""

STREAM_UPSERT_BARS = f"WITH {LATEST_UPDATES} SELECT * FROM winners"

STREAM_KPIS = f"""
WITH {MERGED_BARS}, {RETURNS}
SELECT symbol, count(*) AS bars, max(ts) AS last_ts, arg_max(close, ts) AS latest_price,
       max(close) AS highest_price, min(close) AS lowest_price, avg(ret) * 100 AS avg_return_pct,
       avg(high - low) AS avg_range
FROM returns GROUP BY symbol
"""
