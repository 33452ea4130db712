"""DuckDB SQL reference queries for `queries.market`, preceded by their shared CTEs."""

DAYS = """
days AS (
    SELECT *, lag(trade_date) OVER w AS date_before,
           close / nullif(lag(close) OVER w, 0) - 1 AS ret,
           CASE WHEN row_number() OVER w >= 50
                THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS average
    FROM (SELECT symbol, ts::DATE AS trade_date, arg_max(close, ts) AS close
          FROM price_bars GROUP BY ALL)
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)"""

_LISTED_DAYS = f"""{DAYS},
listed AS (
    SELECT days.*, title, peer_group,
           coalesce(nullif(lower(trim(asset_class, ' ')), ''), 'unknown') AS asset_class
    FROM days LEFT JOIN instruments USING (symbol)
)"""

_PEER_CORRELATIONS = f"""{_LISTED_DAYS},
peers AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, corr(a.ret, b.ret) AS correlation
    FROM listed a JOIN listed b USING (peer_group, trade_date)
    WHERE a.symbol <> b.symbol AND a.ret IS NOT NULL AND b.ret IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 60 AND max(a.ret) > min(a.ret) AND max(b.ret) > min(b.ret)
)"""

MACRO_PAIRS = f"""{DAYS},
levels AS (
    SELECT series, obs_date, arg_max(reading, published_at) AS level
    FROM macro_series WHERE NOT isnan(reading) GROUP BY ALL
),
pairs AS (
    SELECT symbol, d.series, trade_date, ret,
           if(d.series = 'real_yield', b.level - a.level, b.level / nullif(a.level, 0) - 1) AS move
    FROM (SELECT *, unnest((SELECT list(DISTINCT series) FROM levels)) AS series FROM days) d
    ASOF JOIN levels a ON a.series = d.series AND d.date_before >= a.obs_date
    ASOF JOIN levels b ON b.series = d.series AND d.trade_date >= b.obs_date
    WHERE ret IS NOT NULL AND move IS NOT NULL
)"""

MARKET_BREADTH = f"""
WITH {_LISTED_DAYS}
SELECT trade_date, asset_class, count(*) AS symbols, count(*) FILTER (ret > 0) AS advancing,
       count(*) FILTER (ret < 0) AS declining, median(ret) AS median_return,
       count(average) AS with_average, count(*) FILTER (close > average + 1e-8) AS above_average
FROM listed GROUP BY ALL
"""

TOP_MOVERS = f"""
WITH {_LISTED_DAYS}
SELECT trade_date, if(ret > 0, 'gain', 'loss') AS side,
       row_number() OVER (PARTITION BY trade_date, ret > 0
                          ORDER BY abs(ret) DESC, symbol)::INT AS rank,
       symbol, title, ret
FROM listed WHERE ret <> 0 QUALIFY rank <= 10
"""

SEASONALITY_ROLLUP = f"""
WITH {_LISTED_DAYS}
SELECT if(grouping(asset_class) = 1, 'market', 'class') AS scope,
       coalesce(asset_class, 'all') AS asset_class, coalesce(m, 0)::INT AS month,
       count(DISTINCT symbol) AS symbols, count(*) AS n, avg(ret) AS mean_return,
       avg((ret > 0)::INT) AS up_share
FROM (SELECT *, month(trade_date) AS m FROM listed WHERE ret IS NOT NULL)
GROUP BY CUBE (asset_class, m) HAVING n > 0
"""

VOLATILITY_RANKING = f"""
WITH {_LISTED_DAYS}, yearly AS (
    SELECT symbol, year(trade_date)::INT AS year, asset_class, count(ret) AS n,
           stddev_samp(ret ORDER BY trade_date) * sqrt(252) * 100 AS annual_vol_pct
    FROM listed GROUP BY ALL HAVING n >= 20
)
SELECT *, rank() OVER (w ORDER BY annual_vol_pct DESC) AS rank, count(*) OVER w AS ranked
FROM yearly WINDOW w AS (PARTITION BY year, asset_class)
"""

TOP_CORRELATED_PEERS = f"""
WITH {_PEER_CORRELATIONS}
SELECT symbol, peer,
       row_number() OVER (PARTITION BY symbol
                          ORDER BY round(correlation, 12) DESC, peer)::INT AS rank,
       common_days, correlation
FROM peers QUALIFY rank <= 5
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {_PEER_CORRELATIONS},
strong AS MATERIALIZED (SELECT symbol, peer FROM peers WHERE correlation >= 0.7),
reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM price_bars
    UNION
    SELECT r.symbol, s.peer FROM reached r JOIN strong s ON s.symbol = r.other
)
SELECT symbol, min(other) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM strong s WHERE s.symbol = r.symbol) AS links
FROM reached r GROUP BY symbol
"""

STITCH_RENAMED_HISTORY = """
WITH RECURSIVE renames AS (SELECT symbol, renamed_to FROM instruments WHERE renamed_to IS NOT NULL),
ancestors AS (
    SELECT symbol, renamed_to AS newest, 1 AS steps
    FROM renames WHERE renamed_to NOT IN (SELECT symbol FROM renames)
    UNION ALL
    SELECT r.symbol, newest, steps + 1 FROM ancestors a JOIN renames r ON r.renamed_to = a.symbol
),
chosen AS (
    SELECT coalesce(newest, symbol) AS current_symbol, ts, symbol AS source_symbol,
           coalesce(steps, 0) AS hops, close
    FROM price_bars LEFT JOIN ancestors USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY current_symbol, ts ORDER BY hops, symbol) = 1
)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY current_symbol ORDER BY ts), 0) - 1 AS ret
FROM chosen
"""

MACRO_CORRELATION = f"""
WITH {MACRO_PAIRS}
SELECT symbol, series, count(*) AS n,
       CASE WHEN max(ret) > min(ret) AND max(move) > min(move)
            THEN corr(ret, move) END AS correlation
FROM pairs GROUP BY ALL HAVING n >= 20
"""

ROLLING_MACRO_CORRELATION = f"""
WITH {MACRO_PAIRS}
SELECT symbol, series, trade_date,
       CASE WHEN max(ret) OVER w > min(ret) OVER w AND max(move) OVER w > min(move) OVER w
            THEN corr(ret, move) OVER w END AS correlation,
       CASE WHEN max(move) OVER w > min(move) OVER w THEN regr_slope(ret, move) OVER w END AS beta
FROM pairs WINDOW w AS (PARTITION BY symbol, series ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w = 60
"""

VALUE_AT_RISK = f"""
WITH {DAYS}, tails AS (
    SELECT symbol, trade_date, ret,
           list_sort(list(ret) OVER (w ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING))[:13] AS tail
    FROM days WHERE ret IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY row_number() OVER w > 252
)
SELECT symbol, trade_date, ret, -tail[13] AS value_at_risk, -list_avg(tail) AS expected_shortfall,
       ret < tail[13] AS breach
FROM tails
"""
