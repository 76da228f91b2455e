"""Reference SQL (DuckDB) for the metric and flight jobs, over tables registered by name.

Each constant states what one job returns; the tests compare the Spark job with it.
"""

# Decoded metric rows: each position once, JSON objects only, strict longs.
_METRICS = """
WITH raw AS (
  SELECT partition, "offset", "timestamp", value,
         row_number() OVER (PARTITION BY partition, "offset" ORDER BY "timestamp") AS copy_no
  FROM metric_log
), rec AS (
  SELECT partition, "offset", timezone('UTC', "timestamp") AS log_time, try(decode(value)) AS txt
  FROM raw WHERE copy_no = 1 AND value IS NOT NULL
), objects AS (
  SELECT * FROM rec
  WHERE txt IS NOT NULL AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT'
), metrics AS (
  SELECT partition, "offset", log_time,
    json_extract_string(txt, '$.id') AS id,
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.num'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(txt, '$.num') AS BIGINT) END AS num,
    json_extract_string(txt, '$.ts') AS ts,
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.timestampOp'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(txt, '$.timestampOp') AS BIGINT) END AS timestampOp
  FROM objects
), incremented AS (
  SELECT partition, "offset", log_time, id,
    CASE WHEN num = 9223372036854775807 THEN CAST(-9223372036854775808 AS BIGINT) ELSE num + 1 END AS num,
    ts, timestampOp
  FROM metrics
)
"""

METRIC_DECODE_SQL = _METRICS + """
SELECT partition, "offset", log_time AS "timestamp", id, num, ts, timestampOp FROM metrics
"""

METRIC_REJECTS_SQL = """
WITH raw AS (
  SELECT partition, "offset", value, try(decode(value)) AS txt,
         row_number() OVER (PARTITION BY partition, "offset" ORDER BY "timestamp") AS copy_no
  FROM metric_log
), judged AS (
  SELECT partition, "offset",
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN txt IS NULL THEN 'malformed'
         WHEN NOT json_valid(txt) THEN 'malformed'
         WHEN json_type(txt) <> 'OBJECT' THEN 'malformed' END AS reason
  FROM raw WHERE copy_no = 1
)
SELECT partition, "offset", reason FROM judged WHERE reason IS NOT NULL
"""

JOB_METRIC_SQL_SQL = _METRICS + """
SELECT partition, "offset", id, num, ts, timestampOp FROM incremented
"""

SQL_OVER_STREAM_SQL = _METRICS + """
SELECT partition, "offset", id, num FROM metrics WHERE num > 1000
"""

# Per id, the last non-null value of each column in (offset, partition) order.
METRIC_UPSERT_SQL = _METRICS + """
SELECT id,
  arg_max(num, "offset" * 1000 + partition) FILTER (WHERE num IS NOT NULL) AS num,
  arg_max(ts, "offset" * 1000 + partition) FILTER (WHERE ts IS NOT NULL) AS ts,
  arg_max(timestampOp, "offset" * 1000 + partition) FILTER (WHERE timestampOp IS NOT NULL) AS timestampOp
FROM incremented WHERE id IS NOT NULL GROUP BY id
"""

TIME_FORMAT_SQL = _METRICS + """
SELECT partition, "offset",
  strftime(epoch_ms(timestampOp) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS formatted
FROM metrics
"""

_STANDARD = r"""CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END"""

TIME_VALIDATE_SQL = _METRICS + f"""
SELECT partition, "offset", ts, COALESCE(({_STANDARD}) IS NOT NULL, false) AS valid FROM metrics
"""

DAY_BOUNDS_SQL = _METRICS + f"""
SELECT partition, "offset",
  strftime(date_trunc('day', {_STANDARD}), '%Y%m%d%H%M%S') AS day_start,
  strftime(date_trunc('day', {_STANDARD}) + INTERVAL 86399 SECOND, '%Y%m%d%H%M%S') AS day_end
FROM metrics
"""

_PARSES = [
    ("yyyy-MM-dd", r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    ("yyyyMMdd", r"\d{8}", "%Y%m%d"),
    ("yyyyMMddHHmmss", r"\d{14}", "%Y%m%d%H%M%S"),
    ("yyyy-MM-dd HH:mm:ss", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    ("yyyy-MM-dd HH:mm:ss.0", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.0", "%Y-%m-%d %H:%M:%S.0"),
    ("yyyy-MM-dd HH:mm", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", "%Y-%m-%d %H:%M"),
    ("yyyy/MM/dd HH:mm:ss", r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}", "%Y/%m/%d %H:%M:%S"),
]
_PARSED = "COALESCE(" + ", ".join(
    f"CASE WHEN regexp_full_match(ts, '{rx}') THEN try_strptime(ts, '{fmt}') END" for _, rx, fmt in _PARSES) + ")"
_PATTERN = "CASE " + " ".join(
    f"WHEN regexp_full_match(ts, '{rx}') AND try_strptime(ts, '{fmt}') IS NOT NULL THEN '{name}'"
    for name, rx, fmt in _PARSES) + " END"

TIME_PARSE_SQL = _METRICS + f"""
SELECT partition, "offset", ts, epoch_ms({_PARSED}) AS epoch_ms, {_PATTERN} AS pattern FROM metrics
"""

MONOTONIC_EVENT_TIME_SQL = _METRICS + """
SELECT partition, "offset",
  max(timestampOp) OVER (PARTITION BY partition ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_ms
FROM metrics
"""

WATERMARK_BOUNDED_SQL = _METRICS + """
SELECT partition, "offset",
  max(timestampOp) OVER (PARTITION BY partition ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5000 AS watermark_ms
FROM metrics
"""

METRIC_LATE_RECORDS_SQL = _METRICS + """
, marked AS (
  SELECT partition, "offset", id, timestampOp,
    max(timestampOp) OVER (PARTITION BY partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
  FROM metrics
)
SELECT partition, "offset", id, timestampOp, watermark_ms, watermark_ms - timestampOp AS lateness_ms
FROM marked WHERE timestampOp IS NOT NULL AND timestampOp < watermark_ms
"""

METRIC_WINDOW_COUNTS_MONOTONIC_SQL = _METRICS + """
, stamped AS (
  SELECT i.*, max(timestampOp) OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_ms
  FROM incremented i
)
SELECT make_timestamp(CAST(floor(event_ms / 10000) AS BIGINT) * 10000 * 1000) AS window_start,
  count(*) AS n, sum(CAST(num AS DECIMAL(38, 0))) AS total
FROM stamped WHERE event_ms IS NOT NULL GROUP BY 1
"""

# Flight messages as the declared twelve-field table.
_FLIGHTS = r"""
WITH raw AS (
  SELECT partition, "offset", value,
         row_number() OVER (PARTITION BY partition, "offset" ORDER BY "timestamp") AS copy_no
  FROM flight_log
), rec AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM raw WHERE copy_no = 1 AND value IS NOT NULL
), objects AS (
  SELECT * FROM rec WHERE txt IS NOT NULL AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT'
), flights AS (
  SELECT partition, "offset",
    CASE WHEN json_type(txt, '$.flight') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(txt, '$.flight') AS INTEGER) END AS flight,
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.timestamp_verbose'),
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
         THEN try_strptime(json_extract_string(txt, '$.timestamp_verbose'), '%Y-%m-%d %H:%M:%S.%g') END
      AS timestamp_verbose,
    json_extract_string(txt, '$.msg_type') AS msg_type,
    json_extract_string(txt, '$.track') AS track,
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.timestamp'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(json_extract_string(txt, '$.timestamp'), '%Y-%m-%d %H:%M:%S') END AS "timestamp",
    json_extract_string(txt, '$.altitude') AS altitude,
    json_extract_string(txt, '$.counter') AS counter,
    json_extract_string(txt, '$.lon') AS lon,
    json_extract_string(txt, '$.icao') AS icao,
    json_extract_string(txt, '$.vr') AS vr,
    json_extract_string(txt, '$.lat') AS lat,
    json_extract_string(txt, '$.speed') AS speed
  FROM objects
)
"""

JSON_TABLE_SOURCE_SQL = _FLIGHTS + "SELECT * FROM flights"

JOB_DAILY_MAX_SQL = _FLIGHTS + """
SELECT flight, date_trunc('day', timestamp_verbose) AS window_start, max(altitude) AS max_altitude
FROM flights
WHERE flight IS NOT NULL AND timestamp_verbose IS NOT NULL AND altitude IS NOT NULL AND altitude <> ''
GROUP BY 1, 2
"""

NONEMPTY_FILTER_SQL = _FLIGHTS + "SELECT * FROM flights WHERE altitude <> ''"
