"""Reference SQL by job name, for jobs whose result plain SQL can state."""

from tributary.plans import metrics_sql as ms
from tributary.plans import store_sql as ss

ORACLES: dict[str, str] = {
    "metric_decode": ms.METRIC_DECODE_SQL,
    "metric_rejects": ms.METRIC_REJECTS_SQL,
    "job_metric_sql": ms.JOB_METRIC_SQL_SQL,
    "sql_over_stream": ms.SQL_OVER_STREAM_SQL,
    "job_metric_fanout": ms.METRIC_UPSERT_SQL,
    "job_metric_fanout_restart": ms.METRIC_UPSERT_SQL,
    "job_metric_windowed": ms.METRIC_UPSERT_SQL,
    "time_format": ms.TIME_FORMAT_SQL,
    "time_parse": ms.TIME_PARSE_SQL,
    "time_validate": ms.TIME_VALIDATE_SQL,
    "day_bounds": ms.DAY_BOUNDS_SQL,
    "monotonic_event_time": ms.MONOTONIC_EVENT_TIME_SQL,
    "watermark_bounded": ms.WATERMARK_BOUNDED_SQL,
    "metric_late_records": ms.METRIC_LATE_RECORDS_SQL,
    "metric_window_counts_monotonic": ms.METRIC_WINDOW_COUNTS_MONOTONIC_SQL,
    "json_table_source": ms.JSON_TABLE_SOURCE_SQL,
    "job_daily_max": ms.JOB_DAILY_MAX_SQL,
    "daily_max": ms.JOB_DAILY_MAX_SQL,
    "nonempty_filter": ms.NONEMPTY_FILTER_SQL,
    "metric_increment": ms.JOB_METRIC_SQL_SQL,
    "keyed_upsert": ms.METRIC_UPSERT_SQL,
    "keyed_range_scan": ss.KEYED_RANGE_SCAN_SQL,
    "keyed_row_concat": ss.KEYED_ROW_CONCAT_SQL,
    "keyed_load_csv": ss.KEYED_LOAD_CSV_SQL,
    "keyed_load_mapped": ss.KEYED_LOAD_MAPPED_SQL,
    "roster_rejects": ss.ROSTER_REJECTS_SQL,
    "orc_scan": ss.ORC_SCAN_SQL,
    "log_scan": ss.LOG_SCAN_SQL,
    "log_scan_from_offsets": ss.LOG_SCAN_FROM_OFFSETS_SQL,
    "log_scan_from_committed": ss.LOG_SCAN_FROM_COMMITTED_SQL,
    "log_scan_from_time": ss.LOG_SCAN_FROM_TIME_SQL,
}
