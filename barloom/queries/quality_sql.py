"""DuckDB SQL equivalents of `queries.quality`, preceded by their shared CTEs."""

from barloom.queries.downloads_sql import FILE_ROWS

# CTEs that clean the `raw` table to produce `bars`.
_CLEANING = r"""
parsed AS (
    SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
                      if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
                      if(isnan(adj_close), NULL, adj_close) AS adj_close,
                      if(isnan(volume), NULL, volume) AS volume),
           CASE WHEN regexp_full_match(date_text,
                    ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?)? *')
                THEN try_cast(left(trim(date_text), 19) AS TIMESTAMP) END AS ts
    FROM raw
),
firsts AS (
    SELECT * FROM parsed WHERE ts IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY symbol, ts)
),
filled AS (
    SELECT *, last_value(open IGNORE NULLS) OVER w AS o, last_value(high IGNORE NULLS) OVER w AS h,
           last_value(low IGNORE NULLS) OVER w AS l, last_value(close IGNORE NULLS) OVER w AS c
    FROM firsts WINDOW w AS (PARTITION BY symbol ORDER BY seq)
),
judged AS (
    SELECT *, CASE WHEN o + h + l + c IS NULL THEN 'incomplete'
                   WHEN h < l THEN 'inverted' END AS verdict
    FROM filled
),
bars AS (
    SELECT symbol, ts, seq, o AS open, h AS high, l AS low, c AS close, adj_close,
           coalesce(volume, 0) AS volume
    FROM judged WHERE verdict IS NULL
)"""

CLEAN_TABLE_BARS = f"raw AS (SELECT * FROM raw_bars), {_CLEANING}"

CLEAN_FILE_BARS = f"""{FILE_ROWS},
raw AS (SELECT *, row_number() OVER (ORDER BY file_id, row_no) AS seq FROM file_rows),
{_CLEANING}"""

CLEAN_VENDOR_BARS = rf"""{FILE_ROWS},
raw AS (
    SELECT r.* REPLACE (if(regexp_full_match(date_text, ' *\d\d/\d\d/\d{{4}} *'),
                           try_strptime(trim(date_text), '%d/%m/%Y')::VARCHAR,
                           date_text) AS date_text),
           row_number() OVER (ORDER BY file_id, row_no) AS seq,
           nullif(fields[list_position(header, 'Note')], '') AS note,
           nullif(fields[list_position(header, 'Dividends')], '') AS dividends
    FROM file_rows r JOIN file_records USING (file_id, row_no)
),
{_CLEANING}"""

RAW_CELLS = """
cells AS (
    SELECT symbol, column_name, if(isnan(x), NULL, x) AS x
    FROM raw_bars UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (open, high, low, close, adj_close, volume))
)"""

CLEAN_BARS = f"""
WITH {CLEAN_TABLE_BARS}
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_no,
       open, high, low, close, adj_close, volume
FROM bars
"""

CLEAN_CSV_FILES = f"""
WITH {CLEAN_FILE_BARS} SELECT bars.* EXCLUDE (seq), file_id FROM bars JOIN raw USING (seq)
"""

CLEAN_BARS_TIME_FILL = f"""
WITH {CLEAN_TABLE_BARS}, by_time AS (
    SELECT symbol, ts, last_value(COLUMNS(['open', 'high', 'low', 'close']) IGNORE NULLS)
                       OVER (PARTITION BY symbol ORDER BY ts),
           coalesce(volume, 0) AS volume,
           (4 - list_count([open, high, low, close]))::INT AS filled_prices
    FROM firsts
)
SELECT * FROM by_time WHERE open + close IS NOT NULL AND high >= low
"""

REJECTED_ROWS = f"""
WITH {CLEAN_TABLE_BARS}
SELECT p.seq, p.symbol, p.date_text,
       CASE WHEN p.ts IS NULL THEN 'bad_date' WHEN p.seq > j.seq THEN 'duplicate'
            ELSE verdict END AS reason,
       CASE WHEN p.seq > j.seq THEN j.seq END AS first_seq,
       CASE WHEN p.seq > j.seq THEN [p.open, p.high, p.low, p.close, p.volume]
            IS DISTINCT FROM [j.open, j.high, j.low, j.close, j.volume] END AS conflicting
FROM parsed p LEFT JOIN judged j ON p.symbol = j.symbol AND p.ts = j.ts
WHERE reason IS NOT NULL
"""

CLEANING_AUDIT = f"""
WITH {CLEAN_TABLE_BARS}, marked AS (
    SELECT p.symbol, p.ts, j.seq AS kept, verdict,
           list_count([j.open, j.high, j.low, j.close, j.volume]) AS cells_before,
           list_count([o, h, l, c]) + 1 AS cells_after
    FROM parsed p LEFT JOIN judged j ON p.seq = j.seq
)
SELECT symbol, count(*) AS rows_in, count(*) - count(ts) AS bad_dates,
       count(ts) - count(kept) AS duplicates,
       sum(if(kept IS NULL, 0, 5 - cells_before))::BIGINT AS missing_cells,
       sum(if(kept IS NULL, 0, cells_after - cells_before))::BIGINT AS filled_cells,
       count(*) FILTER (verdict = 'incomplete') AS incomplete,
       count(*) FILTER (verdict = 'inverted') AS inverted, count(kept) - count(verdict) AS rows_out
FROM marked GROUP BY symbol
"""

CLEANING_SUMMARY = f"""
WITH {CLEAN_TABLE_BARS}
SELECT r.symbol, count(*) AS rows_before, count(ts) AS rows_after,
       count(b.adj_close) < count(ts) AS any_null, min(ts) AS first_ts, max(ts) AS last_ts
FROM raw r LEFT JOIN bars b USING (seq) GROUP BY r.symbol
"""

FILL_PROVENANCE = f"""
WITH {CLEAN_TABLE_BARS}, cells AS (
    SELECT * FROM judged UNPIVOT INCLUDE NULLS (x FOR column_name IN (open, high, low, close))
)
SELECT gap.symbol, gap.ts, gap.column_name, donor.x AS filled_value, donor.seq AS donor_seq,
       donor.ts AS donor_ts, donor.ts > gap.ts AS from_future,
       donor.verdict IS NOT NULL AS donor_dropped
FROM (SELECT * FROM cells WHERE x IS NULL AND verdict IS NULL) gap
ASOF JOIN (SELECT * FROM cells WHERE x IS NOT NULL) donor
  ON gap.symbol = donor.symbol AND gap.column_name = donor.column_name AND gap.seq > donor.seq
"""

PROFILE_COLUMNS = f"""
WITH {RAW_CELLS}
SELECT symbol, column_name, 'double' AS data_type, count(*) AS row_count, count(x) AS non_null
FROM cells GROUP BY symbol, column_name
UNION ALL
SELECT symbol, 'date_text', 'string', count(*), count(date_text) FROM raw_bars GROUP BY symbol
"""

PROFILE_NUMERIC = f"""
WITH {RAW_CELLS}
SELECT symbol, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells GROUP BY symbol, column_name
"""

VALIDATE_BAR_VALUES = f"""
WITH {CLEAN_TABLE_BARS}, checked AS (
    SELECT seq, symbol, open + high + low + close + volume IS NULL AS missing_value,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS non_positive_price,
           volume < 0 AS negative_volume, high < low AS high_below_low,
           high >= low AND (open > high OR open < low) AS open_outside_range,
           high >= low AND (close > high OR close < low) AS close_outside_range
    FROM parsed
)
SELECT seq, symbol, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (seq, symbol)) INTO NAME rule VALUE broken) WHERE broken
"""

MISSING_TRADING_DAYS = """
WITH days AS (SELECT DISTINCT symbol, ts::DATE AS trade_date FROM price_bars),
spans AS (
    SELECT symbol, min(trade_date) AS since, max(trade_date) AS till FROM days GROUP BY symbol
),
expected AS (
    SELECT DISTINCT symbol, trade_date
    FROM spans JOIN instruments USING (symbol) JOIN trading_days USING (venue)
    WHERE trade_date BETWEEN since AND till
),
marked AS (
    SELECT e.*, d.symbol IS NULL AS missing,
           count(d.symbol) OVER (PARTITION BY e.symbol ORDER BY e.trade_date) AS run
    FROM expected e LEFT JOIN days d ON e.symbol = d.symbol AND e.trade_date = d.trade_date
)
SELECT symbol, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
       count(*) AS missing_days
FROM marked WHERE missing GROUP BY symbol, run
"""

STALE_PRICE_RUNS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY ts) AS run
    FROM price_bars
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bars, close,
       count(*) FILTER (volume = 0) AS zero_volume_bars
FROM numbered GROUP BY symbol, close, run HAVING count(*) >= 5
"""

INFER_DATE_LAYOUTS = rf"""
WITH {CLEAN_TABLE_BARS}, layouts(preference, layout, form, code) AS (VALUES
    (1, 'MM/dd/yyyy', '\d\d/\d\d/\d{{4}}', '%m/%d/%Y'),
    (2, 'dd/MM/yyyy', '\d\d/\d\d/\d{{4}}', '%d/%m/%Y'),
    (3, 'MM.dd.yyyy', '\d\d\.\d\d\.\d{{4}}', '%m.%d.%Y'),
    (4, 'dd.MM.yyyy', '\d\d\.\d\d\.\d{{4}}', '%d.%m.%Y'),
    (5, 'yyyy/MM/dd', '\d{{4}}/\d\d/\d\d', '%Y/%m/%d')
),
candidates AS (
    SELECT seq, symbol, preference, layout, code, regexp_extract_all(date_text, '\d+') AS n,
           trim(date_text)[11:] AS clock
    FROM raw_bars, layouts
    WHERE regexp_full_match(date_text, ' *' || form || '( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
),
readings AS (
    SELECT seq, symbol, 0 AS preference, 'iso' AS layout, ts FROM parsed
    UNION ALL
    SELECT seq, symbol, preference, layout,
           try_cast(concat_ws('-', n[instr(code, 'Y') // 3 + 1], n[instr(code, 'm') // 3 + 1],
                              n[instr(code, 'd') // 3 + 1]) || clock AS TIMESTAMP)
    FROM candidates
),
chosen AS (
    SELECT symbol, arg_min(layout, preference) AS layout, min(ts) <> max(ts) AS ambiguous
    FROM (SELECT * FROM readings WHERE ts IS NOT NULL
          QUALIFY seq = min(seq) OVER (PARTITION BY symbol))
    GROUP BY symbol
)
SELECT seq, symbol, layout, coalesce(ambiguous, false) AS ambiguous, ts
FROM raw_bars LEFT JOIN chosen USING (symbol) LEFT JOIN readings USING (seq, symbol, layout)
"""
