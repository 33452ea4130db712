"""DuckDB reference implementations of the text queries expressible in SQL, used by the tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Text is hex-encoded, so each pair of digits represents one byte.
EARLIER_MATCHES_REMOVED = """
WITH
coded AS (SELECT doc_id, hex(coalesce(text, '')) AS digits FROM documents),
split AS (SELECT doc_id, regexp_extract_all(digits, '..') AS octets FROM coded),
placed AS (
  SELECT doc_id, len(octets) AS n, unnest(octets) AS octet, generate_subscripts(octets, 1) AS place
  FROM split
),
strings AS (
  SELECT *, string_agg(octet, '') OVER fifty AS string FROM placed
  WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
repeats AS (
  SELECT *, place <= n - 49 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeated
  FROM strings
),
marked AS (
  SELECT *, bool_or(repeated) OVER (own ROWS 49 PRECEDING) AS removed,
         count_if(repeated) OVER (own ROWS 50 PRECEDING) = 1 AND repeated AS opens_span
  FROM repeats WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(octet) AS n_bytes, count(octet) FILTER (removed) AS n_removed,
       count(octet) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), '')))
         AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS words FROM documents),
placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM split
),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
  WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
  SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reach AS (
  SELECT doc_id, doc_id AS reached FROM sizes
  UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES_REMOVED = f"""
WITH
split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM split
),
passages AS (
  SELECT *, string_agg(word, ' ') OVER twenty AS passage FROM placed
  WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
  SELECT *, place <= n - 19 AND row_number() OVER equal > 1 AS repeated FROM passages
  WINDOW equal AS (PARTITION BY passage ORDER BY doc_id, place)
),
marked AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
