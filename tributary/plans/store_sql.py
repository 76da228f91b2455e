"""Reference SQL (DuckDB) for the store, loader, typed-table and log-replay jobs."""

KEYED_RANGE_SCAN_SQL = """
SELECT row_key, qualifier, arg_max(value, version) AS value, timezone('UTC', max(version)) AS version
FROM store_cells WHERE family = 'info' AND row_key >= '100' AND row_key < '107'
GROUP BY row_key, qualifier
"""

KEYED_ROW_CONCAT_SQL = """
WITH scan AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM store_cells WHERE family = 'info' AND row_key >= '100' AND row_key < '107'
  GROUP BY row_key, qualifier
)
SELECT row_key, string_agg(value, '_' ORDER BY qualifier) AS joined FROM scan GROUP BY row_key
"""

_CSV = """
WITH lines AS (
  SELECT line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM roster_csv
), judged AS (
  SELECT line_no, f, CASE WHEN len(f) < 3 THEN 'short_line' WHEN f[1] = '' THEN 'missing_key' END AS reason
  FROM lines
)
"""

KEYED_LOAD_CSV_SQL = _CSV + """
, cells AS (
  SELECT f[1] AS row_key, 'name' AS qualifier, f[2] AS value, line_no FROM judged WHERE reason IS NULL
  UNION ALL
  SELECT f[1], 'age', f[3], line_no FROM judged WHERE reason IS NULL
)
SELECT row_key, 'cf1' AS family, qualifier, arg_max(value, line_no) AS value FROM cells GROUP BY row_key, qualifier
"""

_JSON = """
WITH judged AS (
  SELECT line_no, value,
    CASE WHEN NOT json_valid(value) THEN 'malformed'
         WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(value, '$.sid') IS NULL OR json_extract_string(value, '$.sid') = ''
           THEN 'missing_key' END AS reason
  FROM roster_json
)
"""

KEYED_LOAD_MAPPED_SQL = _JSON + """
, cells AS (
  SELECT json_extract_string(value, '$.sid') AS row_key, 'name' AS qualifier,
         json_extract_string(value, '$.name') AS value, line_no FROM judged WHERE reason IS NULL
  UNION ALL
  SELECT json_extract_string(value, '$.sid'), 'age',
         CASE WHEN regexp_full_match(json_extract_string(value, '$.age'), '-?[0-9]+')
              THEN CAST(TRY_CAST(json_extract_string(value, '$.age') AS BIGINT) AS VARCHAR) END,
         line_no FROM judged WHERE reason IS NULL
  UNION ALL
  SELECT json_extract_string(value, '$.sid'), 'sex', json_extract_string(value, '$.sex'), line_no
  FROM judged WHERE reason IS NULL
)
SELECT row_key, 'info' AS family, qualifier, arg_max(value, line_no) AS value
FROM cells WHERE value IS NOT NULL GROUP BY row_key, qualifier
"""

ROSTER_REJECTS_SQL = """
WITH csv AS (
  SELECT line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM roster_csv
), csv_judged AS (
  SELECT 'csv' AS source, line_no,
    CASE WHEN len(f) < 3 THEN 'short_line' WHEN f[1] = '' THEN 'missing_key' END AS reason
  FROM csv
), json_judged AS (
  SELECT 'json' AS source, line_no,
    CASE WHEN NOT json_valid(value) THEN 'malformed'
         WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(value, '$.sid') IS NULL OR json_extract_string(value, '$.sid') = ''
           THEN 'missing_key' END AS reason
  FROM roster_json
)
SELECT * FROM csv_judged WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM json_judged WHERE reason IS NOT NULL
"""

ORC_SCAN_SQL = """
SELECT row_id, boolean1, byte1, long1, decimal1, date1, timezone('UTC', timestamp1) AS timestamp1,
       bytes1, string1, a, m, st
FROM typed_rows
"""

_TOPIC = """
WITH t AS (
  SELECT key, value, topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
         row_number() OVER (PARTITION BY partition, "offset" ORDER BY "timestamp") AS copy_no
  FROM change_log WHERE topic = 'test'
), records AS (SELECT * EXCLUDE (copy_no) FROM t WHERE copy_no = 1)
"""

LOG_SCAN_FROM_OFFSETS_SQL = _TOPIC + """
, starts AS (
  SELECT * FROM (VALUES (0, 0), (1, 5), (2, 50), (3, 500)) s(partition, start)
  UNION ALL
  SELECT 4, COALESCE(max("offset") + 1, 0) FROM records WHERE partition = 4
)
SELECT r.* FROM records r LEFT JOIN starts s USING (partition)
WHERE s.start IS NULL OR r."offset" >= s.start
"""

LOG_SCAN_FROM_COMMITTED_SQL = _TOPIC + """
, commits AS (
  SELECT partition, arg_max(committed_offset, (epoch_us(commit_time), committed_offset)) AS start
  FROM consumer_offsets WHERE group_id = 'replay-audit' AND topic = 'test' GROUP BY partition
)
SELECT r.* FROM records r LEFT JOIN commits c USING (partition)
WHERE c.start IS NULL OR r."offset" >= c.start
"""

LOG_SCAN_FROM_TIME_SQL = _TOPIC + """
, starts AS (
  SELECT partition, min("offset") AS start FROM records
  WHERE "timestamp" >= TIMESTAMP '2026-03-05 00:00:00' GROUP BY partition
)
SELECT r.* FROM records r JOIN starts s USING (partition) WHERE r."offset" >= s.start
"""

LOG_SCAN_SQL = _TOPIC + "SELECT * FROM records"
