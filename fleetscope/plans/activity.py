"""Reports on what runs, waits and fills up on the hosts, from their monitor records and log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import activity as ops
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_records")


def tablespace_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tablespace history in its stored shape."""
    return ops.tablespace_metrics(_records(spark, data_dir))


def lock_wait_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lock-wait history in its stored shape."""
    return ops.lock_wait_metrics(_records(spark, data_dir))


def activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of running activities in its stored shape."""
    return ops.activity_metrics(_records(spark, data_dir))


def activity_history_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of running activities for readers who must not see statement texts."""
    return ops.activity_history_without_text(_records(spark, data_dir))


def concurrent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that run many times at once, per host snapshot."""
    return ops.concurrent_statements(_records(spark, data_dir))


def latch_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications behind the threads that hold latches and wait for them."""
    return ops.latch_owners(_records(spark, data_dir))


def lock_wait_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications at the head of lock-wait chains: the ones to look at first when work stands still."""
    return ops.lock_wait_heads(_records(spark, data_dir), run_folder(spark, "lock-wait-heads"))


def tablespace_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of every tablespace and the days left until it is full."""
    return ops.tablespace_growth(_records(spark, data_dir))


def maintenance_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress and estimated end of running reorganizations."""
    return ops.maintenance_progress(_records(spark, data_dir))


def backup_worker_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the workers of each backup shared its work."""
    return ops.backup_worker_skew(read_table(spark, data_dir, "log_entries"))


# DuckDB SQL stating what each report returns, over the input tables as views.

TABLESPACE_METRICS_SQL = """
SELECT hostname, ts, member, tbsp_id, substr(tbsp_name, 1, 30) AS tbsp_name, tbsp_cur_pool_id, tbsp_used_pages, tbsp_free_pages,
  tbsp_usable_pages, tbsp_total_pages, tbsp_page_top, tbsp_max_page_top, tbsp_last_resize_time
FROM (SELECT DISTINCT * FROM monitor_records WHERE kind = 'tablespace')
"""

LOCK_WAIT_METRICS_SQL = """
SELECT hostname, ts, member, req_application_handle, hld_application_handle, lock_wait_start_time, lock_name, lock_object_type,
  lock_mode, lock_current_mode, lock_mode_requested, lock_status, lock_escalation
FROM (SELECT DISTINCT * FROM monitor_records WHERE kind = 'lock_wait')
"""

CONCURRENT_STATEMENTS_SQL = """
SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY running DESC, anchor_id NULLS FIRST, stmt_uid NULLS FIRST) AS rnk
FROM (SELECT hostname, ts, anchor_id, stmt_uid, count(*) AS running, count(DISTINCT application_handle) AS applications
  FROM (SELECT DISTINCT hostname, ts, member, application_handle, uow_id, activity_id, anchor_id, stmt_uid, landed_at
    FROM monitor_records WHERE kind = 'activity') GROUP BY ALL)
"""

LOCK_WAIT_HEADS_SQL = """
WITH RECURSIVE w AS (
  SELECT hostname, ts, req_application_handle AS req, hld_application_handle AS hld, lock_wait_start_time AS since
  FROM monitor_records WHERE kind = 'lock_wait'),
behind AS (
  SELECT hostname, ts, hld AS head, req AS app FROM w
  WHERE hld <> req AND NOT EXISTS (FROM w AS x WHERE x.hostname = w.hostname AND x.ts = w.ts AND x.req = w.hld)
  UNION
  SELECT b.hostname, b.ts, b.head, w.req FROM behind b JOIN w ON w.hostname = b.hostname AND w.ts = b.ts AND w.hld = b.app AND w.req <> w.hld)
SELECT b.hostname, b.ts, b.head AS head_application_handle, count(DISTINCT w.req) FILTER (w.hld = b.head) AS direct_waiters,
  count(DISTINCT b.app) AS all_waiters, (epoch_us(b.ts) - epoch_us(min(w.since))) // 1000000 AS longest_wait_seconds
FROM behind b JOIN w ON w.hostname = b.hostname AND w.ts = b.ts AND w.req = b.app
GROUP BY b.hostname, b.ts, b.head
"""

TABLESPACE_GROWTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM monitor_records WHERE kind = 'tablespace'),
l AS (SELECT *, max(ts) OVER (PARTITION BY hostname, member, tbsp_id) AS last_ts,
  min(tbsp_used_pages) OVER (PARTITION BY hostname, member, tbsp_id) AS least FROM r),
g AS (SELECT hostname, member, tbsp_id, max(tbsp_name) FILTER (ts = last_ts) AS tbsp_name, last_ts,
    max(tbsp_used_pages) FILTER (ts = last_ts) AS used_pages, max(tbsp_free_pages) FILTER (ts = last_ts) AS free_pages,
    CASE WHEN count(DISTINCT ts) FILTER (tbsp_used_pages IS NOT NULL) > 1
      THEN round(regr_slope((tbsp_used_pages - least)::DOUBLE, (epoch_us(ts) - epoch_us(TIMESTAMP '2026-02-01')) / 86400e6), 2) END AS pages_per_day
  FROM l GROUP BY hostname, member, tbsp_id, last_ts)
SELECT *, CASE WHEN pages_per_day >= 1 THEN free_pages / pages_per_day END AS days_left FROM g
"""

BACKUP_WORKER_SKEW_SQL = r"""
WITH l AS (
  SELECT entry_id, hostname, db_name, logged_at, unnest(regexp_extract_all(regexp_extract(message, '(?s)BM#(.*?)TOT', 1), '\n(\d+ [^\n]*)', 1)) AS line
  FROM log_entries WHERE kind = 'backup'),
c AS (SELECT * EXCLUDE line, regexp_split_to_array(trim(line), ' +') AS c FROM l),
w AS (SELECT entry_id, hostname, db_name, logged_at, count(*) OVER (PARTITION BY entry_id) AS workers, c[1]::INT AS worker,
    c[2]::DECIMAL(18,2) AS total_seconds, c[3]::DECIMAL(18,2) AS io_seconds, c[4]::DECIMAL(18,2) AS compression_seconds,
    c[5]::DECIMAL(18,2) AS message_wait_seconds, c[6]::DECIMAL(18,2) AS queue_wait_seconds, c[7]::BIGINT AS buffers FROM c)
SELECT *, (message_wait_seconds + queue_wait_seconds)::DOUBLE / nullif(total_seconds, 0)::DOUBLE AS idle_share,
  (io_seconds + compression_seconds)::DOUBLE / nullif(sum(io_seconds + compression_seconds) OVER (PARTITION BY entry_id), 0)::DOUBLE AS work_share
FROM w
"""

ACTIVITY_HISTORY_WITHOUT_TEXT_SQL = """
SELECT hostname, ts, CAST(ts AS DATE) AS dt, member, application_handle, uow_id, activity_id, total_sorts, sort_overflows,
  sort_shrheap_top, sort_shrheap_allocated, sort_heap_top, sort_heap_allocated, sort_consumer_heap_top, sort_consumer_shrheap_top,
  active_sorts, active_sorts_top, active_sort_consumers_top, active_sort_consumers, rows_read, rows_returned, total_act_time,
  total_act_wait_time, pool_read_time, pool_write_time, direct_read_time, direct_write_time, lock_wait_time, total_section_sort_time,
  total_section_sort_proc_time, total_section_sorts, rows_deleted, rows_inserted, rows_updated, total_hash_joins,
  CASE WHEN rows_read > 0 THEN rows_returned // rows_read ELSE 0 END AS rows_returned_per_read,
  CASE WHEN rows_read > 0 THEN (rows_returned::HUGEINT * 100000 // rows_read)::DECIMAL(38, 0) / 100000 ELSE 0 END AS rows_returned_per_read_exact
FROM (SELECT DISTINCT * FROM monitor_records WHERE kind = 'activity')
"""
