"""DuckDB SQL equivalents of `queries.refresh`, preceded by their shared CTEs."""

from barloom.queries.indicators_sql import FEATURES, RETURNS
from barloom.queries.reporting_sql import MARKET_REPORT_METRICS
from barloom.queries.statistics_sql import METRICS, TRENDS

LATEST_UPDATES = """
valid AS (
    SELECT DISTINCT symbol, ts, open, high, low, close,
           if(isnan(adj_close), NULL, adj_close) AS adj_close, coalesce(volume, 0) AS volume,
           update_id, fetched_at
    FROM bar_updates
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND NOT isnan(open + high + low + close)
      AND high >= low
),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, update_id DESC) = 1
)"""

MERGED_BARS = f"""{LATEST_UPDATES},
stored AS (SELECT * REPLACE (if(isnan(adj_close), NULL, adj_close) AS adj_close) FROM price_bars),
changed AS (SELECT * EXCLUDE (update_id, fetched_at) FROM winners EXCEPT SELECT * FROM stored),
bars AS (
    SELECT *, 'unchanged' AS action FROM stored ANTI JOIN changed USING (symbol, ts)
    UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (symbol, ts)
    UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (symbol, ts)
)"""

REFRESH_HISTORY = f"WITH {MERGED_BARS} SELECT * FROM bars"

REFRESH_FEATURES = f"""
WITH RECURSIVE {MERGED_BARS}, {FEATURES}
SELECT symbol, ts, close, ret, sma_50, ema_200, rsi_14, macd_signal, atr_14, hist_vol_20, adx_14,
       supertrend
FROM features QUALIFY bool_or(action <> 'unchanged') OVER (PARTITION BY symbol ORDER BY ts)
"""

REFRESH_REPORTS_METRICS = f"""
WITH earlier AS ({MARKET_REPORT_METRICS}), {MERGED_BARS}, {RETURNS}, {METRICS}, actions AS (
    SELECT symbol, count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated
    FROM bars WHERE action <> 'unchanged' GROUP BY symbol
)
SELECT symbol, inserted, updated, f.bars, f.latest_close, f.change_pct, f.trend,
       e.trend AS old_trend, f.annual_vol_pct, e.annual_vol_pct AS old_annual_vol_pct
FROM actions JOIN figures f USING (symbol) LEFT JOIN earlier e USING (symbol)
"""

BAR_VERSIONS = f"""
WITH {LATEST_UPDATES}, entries AS (
    SELECT symbol, ts, open, high, low, close, volume, fetched_at AS valid_from
    FROM valid QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol, ts, fetched_at)
    UNION ALL
    SELECT symbol, ts, open, high, low, close, volume, NULL
    FROM price_bars SEMI JOIN valid USING (symbol, ts)
),
differing AS (
    SELECT * FROM entries
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume))
            OVER (PARTITION BY symbol, ts ORDER BY valid_from NULLS FIRST)
)
SELECT symbol, ts, (row_number() OVER w)::INT AS version, open, high, low, close, volume,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM differing WINDOW w AS (PARTITION BY symbol, ts ORDER BY valid_from NULLS FIRST)
"""

TREND_AS_OF = f"""
WITH {LATEST_UPDATES}, bars AS (
    SELECT * FROM (SELECT * FROM valid WHERE fetched_at <= '2025-01-15 12:00:00'
                   UNION ALL BY NAME SELECT * FROM price_bars)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts
                               ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1
), {TRENDS}
SELECT * FROM trends
"""

REPORT_AS_OF_METRICS = f"""
WITH versions AS ({BAR_VERSIONS}), moment AS (SELECT TIMESTAMP '2025-01-04 01:15:00' AS known_at),
bars AS (
    SELECT * FROM price_bars ANTI JOIN versions USING (symbol, ts)
    UNION ALL BY NAME
    SELECT versions.* FROM versions, moment
    WHERE coalesce(valid_from <= known_at, true) AND coalesce(valid_to > known_at, true)
), {RETURNS}, {METRICS}
SELECT symbol, first_ts, last_ts, figures.bars, revised_since, latest_close, change_pct, trend,
       mean_return, median_return, std_dev, annual_vol_pct, skewness, kurtosis, highest_close,
       lowest_close, avg_range, largest_gain, largest_gain_ts, largest_loss, largest_loss_ts,
       best_month, best_mean, worst_month, worst_mean
FROM figures
JOIN (SELECT symbol, count(valid_to) AS revised_since FROM bars GROUP BY symbol) USING (symbol)
"""

# Each (run, symbol) pair gets a composite key so its history is processed as a separate series.
SCHEDULED_REFRESH = f"""
WITH RECURSIVE {LATEST_UPDATES}, entries AS (
    SELECT *, date_trunc('week', fetched_at)::DATE AS week FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, week
                               ORDER BY fetched_at DESC, update_id DESC) = 1
    UNION ALL BY NAME
    SELECT * REPLACE (if(isnan(adj_close), NULL, adj_close) AS adj_close), DATE '0001-01-01' AS week
    FROM price_bars
),
compared AS (
    SELECT symbol, week, (open, high, low, close, adj_close, volume) AS sent,
           lag((open, high, low, close, adj_close, volume))
               OVER (PARTITION BY symbol, ts ORDER BY week) AS held
    FROM entries
),
runs AS (
    SELECT week AS period_start, symbol AS instrument, week || symbol AS run,
           count(*) FILTER (held IS NULL) AS inserted, count(held) AS updated
    FROM compared WHERE year(week) > 1 AND sent IS DISTINCT FROM held GROUP BY ALL
),
bars AS (
    SELECT run AS symbol, ts, open, high, low, close, adj_close, volume
    FROM runs JOIN entries e ON e.symbol = instrument AND week <= period_start
    QUALIFY week = max(week) OVER (PARTITION BY run, ts)
), {FEATURES}, {METRICS}
SELECT period_start, instrument AS symbol, inserted, updated, f.bars, latest_close, trend,
       mean_return, annual_vol_pct, ema_200, rsi_14, supertrend
FROM runs JOIN figures f ON f.symbol = run JOIN features x ON x.symbol = run AND x.ts = f.last_ts
"""
