"""DuckDB SQL equivalents of `queries.reporting`. The `*_METRICS` queries omit the report text."""

from barloom.queries.downloads_sql import FETCHED
from barloom.queries.indicators_sql import FEATURES, WITH_STORED_FEATURES
from barloom.queries.quality_sql import CLEAN_TABLE_BARS, CLEAN_VENDOR_BARS
from barloom.queries.statistics_sql import ANALYSIS, METRICS, WITH_STORED_RETURNS

_HEADLINES = f"""{FEATURES}, {METRICS},
headlines AS (
    SELECT f.symbol, f.bars, first_ts, last_ts, latest_close, change_pct, trend, mean_return,
           std_dev, annual_vol_pct, best_month, worst_month, ema_200, rsi_14, adx_14, supertrend
    FROM figures f JOIN features x ON x.symbol = f.symbol AND x.ts = f.last_ts
)"""

HEADLINE_KPIS = f"""{WITH_STORED_RETURNS}
SELECT symbol, arg_max(close, ts) AS latest_price, max(close) AS highest_price,
       min(close) AS lowest_price, avg(ret) * 100 AS avg_return_pct, avg(high - low) AS avg_range
FROM returns GROUP BY symbol
"""

KPI_CARDS = f"""{WITH_STORED_RETURNS}, cards AS (
    SELECT symbol, unnest([1, 2, 3, 4, 5]) AS position,
           unnest(['Latest Price', 'Highest Price', 'Lowest Price', 'Avg Daily Return',
                   'Avg Daily Range']) AS label,
           unnest([arg_max(close, ts), max(close), min(close), avg(ret) * 100,
                   avg(high - low)]) AS value
    FROM returns GROUP BY symbol
)
SELECT *, coalesce(CASE WHEN position = 4 THEN round(value::DECIMAL(30, 9), 3) || '%'
                        ELSE '$' || round(value::DECIMAL(30, 9), 2) END, 'n/a') AS shown
FROM cards
"""

RETURN_HISTOGRAM = f"""{WITH_STORED_RETURNS}, ranges AS (
    SELECT symbol, min(ret * 100) AS lo, max(ret * 100) AS hi
    FROM returns WHERE ret IS NOT NULL GROUP BY symbol
),
bins AS (SELECT *, unnest(generate_series(1, if(lo = hi, 1, 80)))::INT AS bin FROM ranges),
placed AS (
    SELECT symbol, ret,
           if(lo = hi, 1, least(80, 1 + floor(80 * (ret * 100 - lo) / (hi - lo))))::INT AS bin
    FROM returns JOIN ranges USING (symbol) WHERE ret IS NOT NULL
)
SELECT symbol, bin, lo + (bin - 1) * (hi - lo) / 80 AS bin_low,
       lo + bin * (hi - lo) / 80 AS bin_high, count(ret) AS n
FROM bins LEFT JOIN placed USING (symbol, bin) GROUP BY ALL
"""

CHART_DOWNSAMPLE = f"""{WITH_STORED_FEATURES}
SELECT symbol, bucket::INT AS bucket, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       arg_max(ema_20, ts) AS ema_20, arg_max(ema_50, ts) AS ema_50, arg_max(ema_200, ts) AS ema_200
FROM (SELECT *, (i - 1) * 500 // count(*) OVER (PARTITION BY symbol) AS bucket FROM derived)
GROUP BY symbol, bucket
"""

DASHBOARD_DATA = f"""{WITH_STORED_FEATURES}, panels(panel, names) AS (
    VALUES ('candlestick', ['open', 'high', 'low', 'close', 'ema_20', 'ema_50', 'ema_200']),
           ('averages', ['close', 'sma_20', 'sma_50']), ('rsi', ['rsi_14']),
           ('macd', ['macd', 'macd_signal', 'macd_hist']),
           ('bollinger', ['bb_upper', 'bb_lower', 'close']), ('volatility', ['hist_vol_pct'])
),
points AS (
    UNPIVOT (SELECT symbol, ts, open, high, low, close, ema_20, ema_50, ema_200, sma_20, sma_50,
                    rsi_14, macd, macd_signal, macd_hist, bb_upper, bb_lower,
                    hist_vol_20 * 100 AS hist_vol_pct
             FROM features)
    ON COLUMNS(* EXCLUDE (symbol, ts)) INTO NAME series VALUE value
)
SELECT symbol, ts, panel, series, value
FROM points JOIN (SELECT panel, unnest(names) AS series FROM panels) USING (series)
"""

MARKET_REPORT_METRICS = f"""{WITH_STORED_RETURNS}, {METRICS}
SELECT symbol, first_ts, last_ts, bars, latest_close, change_pct, trend, mean_return, median_return,
       std_dev, annual_vol_pct, skewness, kurtosis, highest_close, lowest_close, avg_range,
       largest_gain, largest_gain_ts, largest_loss, largest_loss_ts, best_month, best_mean,
       worst_month, worst_mean
FROM figures
"""

SUMMARY_EXPORT = f"""{WITH_STORED_FEATURES}, {ANALYSIS}
SELECT symbol, section AS sheet, position::INT AS position, item, value, value_ts FROM analysis
UNION ALL
SELECT symbol, 'data_sample', row_number() OVER (PARTITION BY symbol ORDER BY ts)::INT, 'ema_200',
       ema_200, ts
FROM (SELECT * FROM derived QUALIFY i > max(i) OVER (PARTITION BY symbol) - 250)
"""

END_TO_END_METRICS = f"""
WITH RECURSIVE {CLEAN_TABLE_BARS}, {_HEADLINES}
SELECT * REPLACE (coalesce(headlines.bars, 0) AS bars)
FROM (SELECT symbol, count(*) AS raw_rows FROM raw_bars GROUP BY symbol)
LEFT JOIN headlines USING (symbol)
"""

END_TO_END_FROM_REQUESTS_METRICS = f"""
WITH RECURSIVE {FETCHED},
bars AS (SELECT request_id AS symbol, * EXCLUDE (request_id, symbol) FROM fetched), {_HEADLINES}
SELECT request_id, r.symbol, h.* EXCLUDE (symbol)
FROM headlines h JOIN requests r ON h.symbol = request_id
"""

END_TO_END_VENDOR_FILES = f"""
WITH RECURSIVE {CLEAN_VENDOR_BARS}, {FEATURES}
SELECT b.* EXCLUDE (seq), note, dividends, ret, sma_50, ema_200, rsi_14, macd_signal, atr_14,
       hist_vol_20, adx_14, supertrend
FROM bars b JOIN features USING (symbol, ts) JOIN raw ON raw.seq = b.seq
"""
