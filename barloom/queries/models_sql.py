"""DuckDB SQL reference queries for the models in `queries.models` with closed-form solutions."""

from barloom.queries.market_sql import MACRO_PAIRS

PRICE_TREND_FIT = """
WITH points AS (
    SELECT symbol, ln(close) AS y,
           (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY symbol)) / 86400e6 / 365 AS x
    FROM price_bars WHERE close > 0
)
SELECT symbol, count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       CASE WHEN max(y) > min(y) THEN regr_r2(y, x) END AS r_squared,
       arg_max(y, x) - intercept - slope * max(x) AS latest_gap
FROM points GROUP BY symbol HAVING n >= 20
"""

# Least squares via Gram-Schmidt orthogonalization of the three macro regressors a, b and c.
MACRO_FACTOR_MODEL = f"""
WITH {MACRO_PAIRS}, wide AS (
    SELECT symbol, trade_date, ret, max(move) FILTER (series = 'dollar_index') AS a,
           max(move) FILTER (series = 'real_yield') AS b,
           max(move) FILTER (series = 'equity_index') AS c
    FROM pairs GROUP BY ALL HAVING a + b + c IS NOT NULL
),
without_a AS (
    SELECT *, b - a * regr_slope(b, a) OVER w AS b1, c - a * regr_slope(c, a) OVER w AS c1
    FROM wide WINDOW w AS (PARTITION BY symbol) QUALIFY count(*) OVER w >= 60
),
without_b AS (
    SELECT *, c1 - b1 * regr_slope(c1, b1) OVER (PARTITION BY symbol) AS c2 FROM without_a
),
betas AS (
    SELECT symbol, regr_slope(ret, c2) AS beta_equity,
           regr_slope(ret, b1) - beta_equity * regr_slope(c1, b1) AS beta_yield,
           regr_slope(ret, a) - beta_yield * regr_slope(b, a)
                              - beta_equity * regr_slope(c, a) AS beta_dollar
    FROM without_b GROUP BY symbol
)
SELECT symbol, count(*) AS n, avg(rest) AS intercept, beta_dollar, beta_yield, beta_equity,
       CASE WHEN max(ret) > min(ret) THEN 1 - var_pop(rest) / var_pop(ret) END AS r_squared
FROM (SELECT *, ret - beta_dollar * a - beta_yield * b - beta_equity * c AS rest
      FROM wide JOIN betas USING (symbol))
GROUP BY ALL
"""
