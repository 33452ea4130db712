"""DuckDB SQL equivalents of `queries.statistics`, preceded by their shared CTEs."""

from barloom.queries.indicators_sql import (
    RETURNS,
    STORED_BARS,
    WITH_STORED_FEATURES,
    WITH_STORED_WINDOWS,
)

WITH_STORED_RETURNS = f"WITH RECURSIVE {STORED_BARS}, {RETURNS}"

DISTRIBUTIONS = """
distributions AS (
    SELECT symbol, count(ret) AS n, avg(ret) AS mean_return, median(ret) AS median_return,
           max(ret) AS max_return, min(ret) AS min_return, stddev_samp(ret) AS std_dev,
           var_samp(ret) AS variance, std_dev * sqrt(252) * 100 AS annual_vol_pct,
           CASE WHEN max_return > min_return THEN avg(d ** 3) / avg(d * d) ** 1.5 END AS skewness,
           CASE WHEN max_return > min_return THEN avg(d ** 4) / avg(d * d) ** 2 - 3 END AS kurtosis
    FROM (SELECT *, ret - avg(ret) OVER (PARTITION BY symbol) AS d FROM returns) GROUP BY symbol
)"""

EXTREMES = """
extremes AS (
    SELECT symbol, max(close) AS highest_close, min(close) AS lowest_close,
           avg(high - low) AS avg_range, max(ret) AS largest_gain,
           first(ts ORDER BY ret DESC, ts) FILTER (ret IS NOT NULL) AS largest_gain_ts,
           min(ret) AS largest_loss,
           first(ts ORDER BY ret, ts) FILTER (ret IS NOT NULL) AS largest_loss_ts
    FROM returns GROUP BY symbol
)"""

TRENDS = """
trends AS (
    SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars,
           arg_min(close, ts) AS first_close, arg_max(close, ts) AS latest_close,
           (latest_close - first_close) / nullif(first_close, 0) * 100 AS change_pct,
           CASE WHEN change_pct > 5 THEN 'Uptrend' WHEN change_pct < -5 THEN 'Downtrend'
                WHEN change_pct IS NOT NULL THEN 'Sideways / Range-bound' END AS trend
    FROM bars GROUP BY symbol
)"""

CALENDARS = """
calendars AS (
    SELECT symbol, calendar, ordinal::INT AS ordinal, label, count(ret) AS n,
           avg(ret) AS mean_return
    FROM (SELECT symbol, ret, unnest(['year', 'month', 'weekday', 'hour']) AS calendar,
                 unnest([year(ts), month(ts), isodow(ts), hour(ts)]) AS ordinal,
                 unnest([year(ts)::TEXT, monthname(ts), dayname(ts), strftime(ts, '%H')]) AS label
          FROM returns)
    GROUP BY ALL
),
outstanding_months AS (
    SELECT symbol, first(label ORDER BY mean_return DESC, ordinal) FILTER (n > 0) AS best_month,
           max(mean_return) AS best_mean,
           first(label ORDER BY mean_return, ordinal) FILTER (n > 0) AS worst_month,
           min(mean_return) AS worst_mean
    FROM calendars WHERE calendar = 'month' GROUP BY symbol
)"""

METRICS = f"""{DISTRIBUTIONS}, {EXTREMES}, {TRENDS}, {CALENDARS},
figures AS (
    SELECT * FROM trends JOIN distributions USING (symbol) JOIN extremes USING (symbol)
    JOIN outstanding_months USING (symbol)
)"""

ANALYSIS = f"""{METRICS},
analysis AS (
    SELECT symbol, 'return_stats' AS section, unnest(range(1, 9)) AS position,
           unnest(['mean_return', 'median_return', 'max_return', 'min_return', 'std_dev',
                   'variance', 'skewness', 'kurtosis']) AS item,
           unnest([mean_return, median_return, max_return, min_return, std_dev, variance, skewness,
                   kurtosis]) AS value,
           NULL::TIMESTAMP AS value_ts
    FROM figures
    UNION ALL
    SELECT symbol, 'market_stats', unnest(range(1, 8)),
           unnest(['highest_close', 'lowest_close', 'average_daily_range', 'largest_gain_pct',
                   'largest_gain_date', 'largest_loss_pct', 'largest_loss_date']),
           unnest([highest_close, lowest_close, avg_range, largest_gain, NULL, largest_loss, NULL]),
           unnest([NULL, NULL, NULL, NULL, largest_gain_ts, NULL, largest_loss_ts])
    FROM figures
    UNION ALL
    SELECT symbol, 'by_' || calendar, rank() OVER (PARTITION BY symbol, calendar ORDER BY ordinal),
           label, mean_return, NULL
    FROM calendars WHERE calendar <> 'hour'
)"""

FULL_ANALYSIS = (
    f"{WITH_STORED_RETURNS}, {ANALYSIS} SELECT * EXCLUDE (position) FROM analysis"
)

RETURN_STATS = f"{WITH_STORED_RETURNS}, {DISTRIBUTIONS} SELECT * FROM distributions"

MARKET_STATS = f"{WITH_STORED_RETURNS}, {EXTREMES} SELECT * FROM extremes"

OVERALL_TREND = f"WITH {STORED_BARS}, {TRENDS} SELECT * FROM trends"

CALENDAR_RETURNS = f"{WITH_STORED_RETURNS}, {CALENDARS} SELECT * FROM calendars"

BEST_WORST_MONTH = (
    f"{WITH_STORED_RETURNS}, {CALENDARS} SELECT * FROM outstanding_months"
)

ADJUSTED_RETURN_SUMMARY = """
WITH adjusted AS (
    SELECT *, if(isnan(adj_close), NULL, adj_close) AS x, x / nullif(lag(x) OVER w, 0) - 1 AS ret,
           lead(ts, 20) OVER w IS NULL AS recent
    FROM price_bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, count(ret) AS n, avg(ret) AS mean_return, max(ret) AS largest_gain,
       first(ts ORDER BY ret DESC, ts) FILTER (ret IS NOT NULL) AS largest_gain_ts,
       avg(high - low) AS avg_range,
       CASE WHEN count(ret) FILTER (recent) = 20
            THEN stddev_samp(ret) FILTER (recent) END AS roll_vol_20
FROM adjusted GROUP BY symbol
"""

CLIPPED_RETURN_STATS = f"""{WITH_STORED_RETURNS}, trimmed AS (
    SELECT symbol, count(*) AS n, 0 AS rounds, list(ret) AS kept
    FROM returns WHERE ret IS NOT NULL GROUP BY symbol
    UNION ALL
    SELECT symbol, n, rounds + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation] AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation
          FROM trimmed WHERE list_max(kept) > list_min(kept))
    WHERE len(fewer) < len(kept)
)
SELECT symbol, n, len(kept) AS kept, rounds, list_avg(kept) AS mean_return,
       list_stddev_samp(kept) AS std_dev
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)
"""

MONTHLY_COMPOUND_RETURN = f"""{WITH_STORED_RETURNS}, spine AS (
    SELECT symbol, last_day(unnest(generate_series(
               date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH))) AS month_end
    FROM bars GROUP BY symbol
),
compounded AS (
    SELECT s.symbol, month_end, count(ts) AS bars, (product(1 + ret) - 1) * 100 AS pct
    FROM spine s LEFT JOIN returns r ON r.symbol = s.symbol AND last_day(ts) = month_end
    GROUP BY ALL
)
SELECT symbol, month_end, bars, CASE WHEN abs(pct) > 1e-8 THEN pct ELSE 0 END AS return_pct,
       return_pct >= 0 AS is_up
FROM compounded
"""

SUPERTREND_SPELLS = f"""{WITH_STORED_FEATURES}, numbered AS (
    SELECT *, i - row_number() OVER (PARTITION BY symbol, supertrend ORDER BY ts) AS run,
           i = max(i) OVER (PARTITION BY symbol) AS is_last
    FROM features
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, supertrend, count(*) AS bars,
       (arg_max(close, ts) / nullif(arg_min(close, ts), 0) - 1) * 100 AS change_pct,
       avg(adx_14) AS mean_adx, bool_or(is_last) AS is_current
FROM numbered GROUP BY symbol, supertrend, run
"""

RSI_ZONE_EPISODES = f"""{WITH_STORED_FEATURES}, zoned AS (
    SELECT *, CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS zone,
           i = max(i) OVER (PARTITION BY symbol) AS is_last
    FROM derived
),
numbered AS (
    SELECT *, i - row_number() OVER (PARTITION BY symbol, zone ORDER BY ts) AS run
    FROM zoned WHERE zone IS NOT NULL
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, zone, count(*) AS bars,
       if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi,
       bool_or(is_last) AS is_current
FROM numbered GROUP BY symbol, zone, run
"""

BAND_BREACH_RATES = f"""{WITH_STORED_WINDOWS}
SELECT symbol, year(ts)::INT AS year, count(*) AS bars,
       count(*) FILTER (close > bb_upper + 1e-8) AS above,
       count(*) FILTER (close < bb_lower - 1e-8) AS below, (above + below) / count(*) AS breach_rate
FROM windowed WHERE i >= 20 GROUP BY 1, 2
"""

MAX_DRAWDOWN = """
WITH peaks AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY ts) AS peak FROM price_bars
),
troughs AS (
    SELECT symbol, ts AS trough_ts, peak AS peak_close, close / peak - 1 AS depth
    FROM peaks WHERE peak > 0 AND depth < 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth, ts) = 1
)
SELECT symbol, coalesce(depth, 0) AS max_drawdown, peak_close,
       max(ts) FILTER (ts < trough_ts AND close = peak_close) AS peak_ts, trough_ts,
       min(ts) FILTER (ts > trough_ts AND close >= peak_close) AS recovery_ts
FROM price_bars LEFT JOIN troughs USING (symbol) GROUP BY ALL
"""

UNUSUAL_MOVES = f"""{WITH_STORED_RETURNS}
SELECT symbol, ts, ret, avg(ret) OVER w AS prior_mean, stddev_samp(ret) OVER w AS prior_std,
       (ret - prior_mean) / prior_std AS z_score
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(ret) OVER w = 20 AND prior_std >= 1e-9 AND abs(z_score) > 4
"""
