"""DuckDB SQL reference queries for `queries.indicators`, preceded by their shared CTEs.

The shared CTEs read from a table named `bars`. Recursive CTEs advance one bar per iteration.
"""

from barloom.queries.downloads_sql import TRADE_BARS

STORED_BARS = "bars AS (SELECT * FROM price_bars)"

RETURNS = """
returns AS MATERIALIZED (
    SELECT *, row_number() OVER w AS i, lag(close) OVER w AS prev,
           close / nullif(prev, 0) AS ratio, ratio - 1 AS ret,
           CASE WHEN ratio > 0 THEN ln(ratio) END AS log_ret,
           CASE WHEN i > 1 THEN greatest(close - prev, 0) END AS gain,
           CASE WHEN i > 1 THEN greatest(prev - close, 0) END AS loss,
           greatest(high - low, abs(high - prev), abs(low - prev)) AS true_range,
           high - lag(high) OVER w AS up, lag(low) OVER w - low AS down,
           CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS plus_dm,
           CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS minus_dm,
           (high + low) / 2 AS midpoint
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)"""

WINDOWED = f"""{RETURNS},
windowed AS (
    SELECT *, high - low AS bar_range, abs(close - open) AS body_size,
           (close / nullif(lag(close, 10) OVER w20, 0) - 1) * 100 AS roc_10,
           CASE WHEN i >= 20 THEN avg(close) OVER w20 END AS sma_20,
           CASE WHEN i >= 50 THEN avg(close) OVER w50 END AS sma_50,
           CASE WHEN i >= 20 THEN stddev_samp(close) OVER w20 END AS roll_std_20,
           CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS roll_vol_20,
           CASE WHEN count(log_ret) OVER w20 = 20
                THEN stddev_samp(log_ret) OVER w20 * sqrt(252) END AS hist_vol_20,
           sma_20 AS roll_mean_20, sma_20 AS bb_mid,
           sma_20 + 2 * roll_std_20 AS bb_upper, sma_20 - 2 * roll_std_20 AS bb_lower
    FROM returns
    WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING),
           w50 AS (PARTITION BY symbol ORDER BY ts ROWS 49 PRECEDING)
)"""

FEATURES = f"""{WINDOWED},
smoothed AS (
    SELECT symbol, i, close AS e12, close AS e20, close AS e26, close AS e50, close AS e200,
           gain AS g, loss AS l, true_range AS tr10, true_range AS tr14,
           plus_dm AS pdm, minus_dm AS mdm
    FROM returns WHERE i = 1
    UNION ALL
    SELECT r.symbol, r.i, e12 + (close - e12) * 2 / 13, e20 + (close - e20) * 2 / 21,
           e26 + (close - e26) * 2 / 27, e50 + (close - e50) * 2 / 51,
           e200 + (close - e200) * 2 / 201,
           coalesce(g + (gain - g) / 14, gain), coalesce(l + (loss - l) / 14, loss),
           tr10 + (true_range - tr10) / 10, tr14 + (true_range - tr14) / 14,
           pdm + (plus_dm - pdm) / 14, mdm + (minus_dm - mdm) / 14
    FROM smoothed s JOIN returns r ON r.symbol = s.symbol AND r.i = s.i + 1
),
derived AS MATERIALIZED (
    SELECT w.*, e20 AS ema_20, e50 AS ema_50, e200 AS ema_200, e12 - e26 AS macd,
           CASE WHEN i > 14 THEN g END AS avg_gain, CASE WHEN i > 14 THEN l END AS avg_loss,
           100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_14,
           CASE WHEN i >= 14 THEN tr14 END AS atr_14,
           100 * pdm / nullif(atr_14, 0) AS plus_di, 100 * mdm / nullif(atr_14, 0) AS minus_di,
           100 * abs(plus_di - minus_di) / nullif(plus_di + minus_di, 0) AS dx,
           CASE WHEN i >= 10 THEN midpoint + 3 * tr10 END AS basic_upper,
           CASE WHEN i >= 10 THEN midpoint - 3 * tr10 END AS basic_lower
    FROM windowed w JOIN smoothed USING (symbol, i)
),
trailed AS (
    SELECT symbol, i, macd AS macd_signal, dx AS adx, 0 AS dx_seen,
           basic_upper AS upper_band, basic_lower AS lower_band, 'Bullish' AS supertrend
    FROM derived WHERE i = 1
    UNION ALL
    SELECT d.symbol, d.i, macd_signal + (macd - macd_signal) * 2 / 10,
           coalesce(adx + (dx - adx) / 14, adx, dx), dx_seen + (dx IS NOT NULL)::INT,
           CASE WHEN upper_band IS NULL OR basic_upper < upper_band OR prev > upper_band
                THEN basic_upper ELSE upper_band END,
           CASE WHEN lower_band IS NULL OR basic_lower > lower_band OR prev < lower_band
                THEN basic_lower ELSE lower_band END,
           CASE WHEN close > upper_band THEN 'Bullish' WHEN close < lower_band THEN 'Bearish'
                ELSE supertrend END
    FROM trailed t JOIN derived d ON d.symbol = t.symbol AND d.i = t.i + 1
),
features AS (
    SELECT *, macd - macd_signal AS macd_hist, CASE WHEN dx_seen >= 14 THEN adx END AS adx_14
    FROM derived JOIN trailed USING (symbol, i)
)"""

WITH_STORED_WINDOWS = f"WITH {STORED_BARS}, {WINDOWED}"
WITH_STORED_FEATURES = f"WITH RECURSIVE {STORED_BARS}, {FEATURES}"

ALL_FEATURES = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, open, high, low, close, adj_close, volume, ret, log_ret, bar_range, body_size,
       sma_20, sma_50, ema_20, ema_50, ema_200, rsi_14, macd, macd_signal, macd_hist, roc_10,
       atr_14, bb_mid, bb_upper, bb_lower, hist_vol_20, roll_mean_20, roll_std_20, roll_vol_20,
       adx_14, supertrend
FROM features
"""

PRICE_FEATURES = f"""{WITH_STORED_WINDOWS}
SELECT symbol, ts, ret, log_ret, roc_10, bar_range, body_size, midpoint FROM windowed
"""

MOVING_AVERAGES = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, sma_20, sma_50, ema_20, ema_50, ema_200 FROM derived
"""

RSI = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, gain, loss, avg_gain, avg_loss, rsi_14 FROM derived
"""

MACD = f"{WITH_STORED_FEATURES} SELECT symbol, ts, macd, macd_signal, macd_hist FROM features"

ATR = f"{WITH_STORED_FEATURES} SELECT symbol, ts, true_range, atr_14 FROM derived"

BOLLINGER_BANDS = f"""{WITH_STORED_WINDOWS}
SELECT symbol, ts, bb_mid, bb_upper, bb_lower FROM windowed
"""

ROLLING_FEATURES = f"""{WITH_STORED_WINDOWS}
SELECT symbol, ts, roll_mean_20, roll_std_20, roll_vol_20, hist_vol_20 FROM windowed
"""

ADX = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, plus_dm, minus_dm, plus_di, minus_di, dx, adx_14 FROM features
"""

SUPERTREND = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, upper_band, lower_band, supertrend FROM features
"""

MOMENTUM_FEATURES = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, rsi_14, macd, macd_signal, macd_hist, roc_10 FROM features
"""

VOLATILITY_FEATURES = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, atr_14, bb_mid, bb_upper, bb_lower, hist_vol_20 FROM derived
"""

TREND_FEATURES = (
    f"{WITH_STORED_FEATURES} SELECT symbol, ts, adx_14, supertrend FROM features"
)

WILDER_SMOOTH = """
WITH RECURSIVE numbered AS (
    SELECT symbol, ts, if(isnan(adj_close), NULL, adj_close) AS x, row_number() OVER w AS i,
           count(x) OVER w AS seen
    FROM price_bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
inputs AS MATERIALIZED (SELECT * FROM numbered WHERE x IS NOT NULL),
levels AS (
    SELECT symbol, seen, i, x AS y FROM inputs WHERE seen = 1
    UNION ALL
    SELECT n.symbol, n.seen, n.i,
           (pow(13 / 14, n.i - l.i) * y + x / 14) / (pow(13 / 14, n.i - l.i) + 1 / 14)
    FROM levels l JOIN inputs n ON n.symbol = l.symbol AND n.seen = l.seen + 1
)
SELECT symbol, ts, seen, CASE WHEN seen >= 14 THEN y END AS smoothed
FROM numbered LEFT JOIN levels USING (symbol, seen)
"""

INDICATOR_PERIOD_SWEEP = f"""
WITH RECURSIVE {STORED_BARS}, {RETURNS}, swept AS (
    SELECT symbol, ts, i, close, unnest([10, 50, 200]) AS n, close AS e, gain AS g, loss AS l,
           true_range AS tr
    FROM returns WHERE i = 1
    UNION ALL
    SELECT r.symbol, r.ts, r.i, r.close, n, e + (r.close - e) * 2 / (n + 1),
           coalesce(g + (gain - g) / n, gain), coalesce(l + (loss - l) / n, loss),
           tr + (true_range - tr) / n
    FROM swept s JOIN returns r ON r.symbol = s.symbol AND r.i = s.i + 1
)
SELECT symbol, ts, n AS period,
       CASE WHEN i >= n THEN avg(close) OVER (w ROWS n - 1 PRECEDING) END AS sma, e AS ema,
       CASE WHEN i > n THEN 100 * g / nullif(g + l, 0) END AS rsi,
       CASE WHEN i >= n THEN tr END AS atr,
       (close / nullif(lag(close, n) OVER w, 0) - 1) * 100 AS roc
FROM swept WINDOW w AS (PARTITION BY symbol, n ORDER BY ts)
"""

HISTORY_RANGE = f"""{WITH_STORED_FEATURES}
SELECT symbol, ts, open, high, low, close, volume, sma_50, ema_200
FROM derived WHERE ts >= '2024-07-01' AND ts < '2024-12-02'
"""

FEATURE_PREVIEW = f"""{WITH_STORED_FEATURES}, edges AS (
    SELECT 'head' AS edge, * FROM features WHERE i <= 5
    UNION ALL
    SELECT 'tail', * FROM features QUALIFY i > max(i) OVER (PARTITION BY symbol) - 10
)
SELECT symbol, edge, ts, i - 1 AS bar_no, close, sma_20, ema_20, rsi_14, macd, atr_14, adx_14,
       supertrend
FROM edges
"""

TICKS_TO_FEATURES = f"""
WITH RECURSIVE {TRADE_BARS},
bars AS (SELECT * FROM trade_bars WHERE bar_interval = '1h'), {FEATURES}
SELECT symbol, ts, close, volume, ret, sma_20, ema_20, rsi_14, macd, atr_14, hist_vol_20, supertrend
FROM features
"""

WEEKLY_CONTEXT = f"""
WITH RECURSIVE bars AS (
    SELECT symbol, date_trunc('week', p.ts)::TIMESTAMP AS ts, arg_min(open, p.ts) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, p.ts) AS close
    FROM price_bars p GROUP BY 1, 2
), {FEATURES}
SELECT p.symbol, p.ts, p.close, w.ts::DATE AS week_start, w.close AS week_close,
       ema_20 AS week_ema_20, rsi_14 AS week_rsi_14
FROM price_bars p
ASOF LEFT JOIN derived w ON p.symbol = w.symbol AND date_trunc('week', p.ts)::TIMESTAMP > w.ts
"""
