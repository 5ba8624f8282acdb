"""Monitoring jobs: stored history shapes, health indicators and counter deltas.

Each job takes ``(spark, data_dir)`` and returns the report DataFrame with its
documented columns. Time parameters are explicit arguments with the defaults the
reports are run with; nothing reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import deltas, kpis, monitoring
from fleetscope.sources.tables import read_table

BASELINE_TIME = "2026-02-15 00:00:00"
CURRENT_TIME = "2026-03-01 00:00:00"


def _db(spark, data_dir):
    return read_table(spark, data_dir, "db_snapshots")


def _tab(spark, data_dir):
    return read_table(spark, data_dir, "table_snapshots")


def transaction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and rollbacks per database member and interval, per second and as a rollback share."""
    return deltas.transaction_rate(_db(spark, data_dir))


def compile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each member's processing time spent compiling statements, to see whether compilation holds up work."""
    return kpis.compile_share(_db(spark, data_dir))


def page_cleaner_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buffer pool and interval, the page-cleaner triggers and the share of dirty-page steals."""
    return deltas.page_cleaner_triggers(read_table(spark, data_dir, "bufferpool_snapshots"))


def bufferpool_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer-pool history shape per snapshot: reads, hit ratio, block efficiency, sync reads."""
    bp = monitoring.bufferpool_metrics(read_table(spark, data_dir, "bufferpool_snapshots"))
    return bp.select("hostname", "ts", "member", "bp_name", "logical_reads", "physical_reads",
                     "hit_ratio", "block_efficiency", "sync_read_perc")


def txlog_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction-log history per database member and snapshot."""
    return monitoring.txlog_metrics(_db(spark, data_dir))


def replication_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication history of databases with a standby."""
    return monitoring.replication_metrics(_db(spark, data_dir))


def table_metrics(spark: SparkSession, data_dir: str, schema: str = "APP") -> DataFrame:
    """Table-activity history of one schema with names cut to 20 characters."""
    t = monitoring.table_metrics(_tab(spark, data_dir), schema=schema)
    return t.select("hostname", "ts", "member", "tabschema", "tabname", "data_partition_id",
                    "rows_read", "table_scans", "overflow_accesses", "lock_waits")


def statement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement-cache history of dynamic statements with collected metrics."""
    s = monitoring.statement_metrics(read_table(spark, data_dir, "stmt_snapshots"))
    return s.select("hostname", "ts", "member", "executable_id", "num_executions",
                    "num_exec_with_metrics", "total_cpu_time", "avg_cpu_time", "stmt_text")


def statement_history_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement history for readers who must not see statement text."""
    s = monitoring.statement_metrics(read_table(spark, data_dir, "stmt_snapshots"), with_text=False)
    return s.select("hostname", "ts", "member", "executable_id", "num_executions", "avg_cpu_time",
                    "rows_read")


def database_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database history with the package-cache hit ratio in stored and exact form."""
    d = monitoring.database_metrics(_db(spark, data_dir))
    return d.select("hostname", "ts", "member", "pkg_cache_inserts", "pkg_cache_lookups",
                    "pkg_cache_hitratio", "pkg_cache_hitratio_exact", "deadlocks", "sort_overflows")


def index_read_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read per row returned per member and snapshot, with its band."""
    return kpis.index_read_efficiency(_db(spark, data_dir))


def sync_read_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronous read percentage with OLTP and warehouse bands."""
    return kpis.sync_read_percentage(_db(spark, data_dir))


def table_reads_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the 15 tables with most rows read and reads per transaction."""
    return kpis.table_reads_per_transaction(_tab(spark, data_dir), _db(spark, data_dir))


def overflow_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the 20 tables with the highest overflow-access share."""
    return kpis.overflow_candidates(_tab(spark, data_dir))


def wait_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request and activity wait shares per member and snapshot."""
    return kpis.wait_ratio(_db(spark, data_dir))


def wait_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait time split over pool reads, log disk and locks."""
    return kpis.wait_breakdown(_db(spark, data_dir))


def log_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average log write time per log write I/O."""
    return kpis.log_write_latency(_db(spark, data_dir))


def sort_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort heap use, overflow percentage and sort I/O time."""
    return kpis.sort_health(_db(spark, data_dir))


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package-cache hit fraction."""
    return kpis.cache_hit_ratio(_db(spark, data_dir))


def spill_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sort and hash operations that spilled."""
    return kpis.spill_ratio(_db(spark, data_dir))


def sort_overflow_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort overflow percentage, divide-first and exact."""
    return kpis.sort_overflow_percent(_db(spark, data_dir))


def baseline_at(spark: SparkSession, data_dir: str, as_of: str = BASELINE_TIME) -> DataFrame:
    """Baseline of eight table counters per table and partition as of a time."""
    return deltas.baseline_at(_tab(spark, data_dir), as_of)


def table_activity_delta(spark: SparkSession, data_dir: str, baseline_time: str = BASELINE_TIME,
                         current_time: str = CURRENT_TIME) -> DataFrame:
    """Counter growth per table between a baseline and a current snapshot (wrap rule)."""
    return deltas.table_delta(_tab(spark, data_dir), baseline_time, current_time)


def interval_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table counter deltas and rates for every consecutive pair of snapshots."""
    return deltas.interval_deltas(_tab(spark, data_dir))


def client_idle_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexplained client idle wait relative to request time, per member and interval."""
    return deltas.client_idle_ratio(_db(spark, data_dir))


def host_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health per host from interval deltas of database counters."""
    return deltas.host_health_daily(_db(spark, data_dir))


def fleet_top_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten tables of the fleet with most rows read."""
    return deltas.fleet_top_tables(_tab(spark, data_dir))


# DuckDB SQL stating what each report returns, over the input tables as views.

BUFFERPOOL_METRICS_SQL = """
WITH b AS (
  SELECT DISTINCT *,
    pool_data_l_reads::HUGEINT + pool_temp_data_l_reads + pool_index_l_reads + pool_temp_index_l_reads AS l,
    pool_data_p_reads::HUGEINT + pool_temp_data_p_reads + pool_index_p_reads + pool_temp_index_p_reads AS p
  FROM bufferpool_snapshots)
SELECT hostname, ts, member, bp_name, l::BIGINT AS logical_reads, p::BIGINT AS physical_reads,
  CAST(CASE WHEN l > 0 THEN (((l - p) * 10000) // l)::DECIMAL(38,0) * 0.01 END AS DECIMAL(5,2)) AS hit_ratio,
  pages_from_block_ios // (block_ios + 1) AS block_efficiency,
  CAST(100 - ((pool_async_data_reads::HUGEINT + pool_async_index_reads) * 100
              // (pool_data_p_reads::HUGEINT + pool_index_p_reads + 1)) AS DECIMAL(5,2)) AS sync_read_perc
FROM b
"""

TXLOG_METRICS_SQL = """
SELECT DISTINCT hostname, ts, member, cur_commit_disk_log_reads, cur_commit_total_log_reads,
  cur_commit_log_buff_log_reads, log_hadr_wait_time, log_hadr_waits_total,
  log_write_time // (num_log_write_io + 1) AS avg_log_write_time
FROM db_snapshots
"""

REPLICATION_METRICS_SQL = """
SELECT DISTINCT hostname, ts, member, hadr_connect_status, hadr_log_gap, primary_log_pos, standby_log_pos,
  heartbeat_missed, log_hadr_wait_time, log_hadr_waits_total
FROM db_snapshots WHERE hadr_connect_status IS NOT NULL
"""

TABLE_METRICS_SQL = """
SELECT hostname, ts, member, rtrim(tabschema) AS tabschema, substr(tabname, 1, 20) AS tabname,
  data_partition_id, rows_read, table_scans, overflow_accesses, lock_waits
FROM (SELECT DISTINCT * FROM table_snapshots) WHERE rtrim(tabschema) = 'APP'
"""

STATEMENT_METRICS_SQL = """
SELECT hostname, ts, member, executable_id, num_executions, num_exec_with_metrics, total_cpu_time,
  total_cpu_time // num_exec_with_metrics AS avg_cpu_time, substr(stmt_text, 1, 2000) AS stmt_text
FROM (SELECT DISTINCT * FROM stmt_snapshots) WHERE section_type = 'D' AND num_exec_with_metrics <> 0
"""

STATEMENT_HISTORY_WITHOUT_TEXT_SQL = """
SELECT hostname, ts, member, executable_id, num_executions,
  total_cpu_time // num_exec_with_metrics AS avg_cpu_time, rows_read
FROM (SELECT DISTINCT * FROM stmt_snapshots) WHERE section_type = 'D' AND num_exec_with_metrics <> 0
"""

DATABASE_METRICS_SQL = """
SELECT hostname, ts, member, pkg_cache_inserts, pkg_cache_lookups,
  CASE WHEN pkg_cache_lookups <> 0 THEN (1 - pkg_cache_inserts // pkg_cache_lookups) * 100 END
    AS pkg_cache_hitratio,
  CAST(CASE WHEN pkg_cache_lookups <> 0
       THEN (((pkg_cache_lookups::HUGEINT - pkg_cache_inserts) * 10000) // pkg_cache_lookups)::DECIMAL(38,0) * 0.01
       END AS DECIMAL(10,2)) AS pkg_cache_hitratio_exact,
  deadlocks, sort_overflows
FROM (SELECT DISTINCT * FROM db_snapshots)
"""

INDEX_READ_EFFICIENCY_SQL = """
WITH b AS (
  SELECT DISTINCT hostname, ts, member, rows_read, rows_returned,
    CAST(CASE WHEN rows_returned = 0 THEN -1
         ELSE ((rows_read::HUGEINT * 100000) // rows_returned)::DECIMAL(38,0) * 0.00001 END AS DECIMAL(25,5)) AS iref
  FROM db_snapshots)
SELECT *, CASE WHEN iref >= 0 AND iref <= 10 THEN 'very good' WHEN iref >= 0 AND iref <= 100
               THEN 'potentially acceptable' WHEN iref >= 0 AND iref <= 1000 THEN 'poor'
               WHEN iref > 1000 THEN 'very bad' END AS band
FROM b
"""

SYNC_READ_PERCENTAGE_SQL = """
WITH b AS (
  SELECT DISTINCT hostname, ts, member,
    (100 - ((pool_async_data_reads::HUGEINT + pool_async_index_reads + pool_async_col_reads) * 100
            // (pool_data_p_reads::HUGEINT + pool_index_p_reads + pool_col_p_reads + 1)))::BIGINT AS srp
  FROM db_snapshots)
SELECT *, CASE WHEN srp > 90 THEN 'excellent' WHEN srp > 80 THEN 'good' WHEN srp > 50 THEN 'marginal'
               ELSE 'work to do' END AS oltp_band,
          CASE WHEN srp > 50 THEN 'excellent' WHEN srp > 25 THEN 'good' ELSE 'work to do' END AS dwh_band
FROM b
"""

TABLE_READS_PER_TRANSACTION_SQL = """
WITH t AS (SELECT DISTINCT * FROM table_snapshots),
d AS (SELECT DISTINCT hostname, ts, member, total_app_commits + total_app_rollbacks AS transactions
      FROM db_snapshots),
j AS (
  SELECT t.hostname, t.ts, t.member, t.tabschema, t.tabname, t.data_partition_id, t.rows_read, d.transactions,
    t.rows_read // (d.transactions + 1) AS reads_per_tx,
    row_number() OVER (PARTITION BY t.hostname, t.ts ORDER BY t.rows_read DESC NULLS LAST, t.member,
                       t.tabschema, t.tabname, t.data_partition_id NULLS FIRST) AS rnk
  FROM t JOIN d ON t.hostname = d.hostname AND t.ts = d.ts AND t.member = d.member)
SELECT hostname, ts, member, tabschema, tabname, data_partition_id, rows_read, transactions, reads_per_tx,
  rnk::INTEGER AS rnk
FROM j WHERE rnk <= 15
"""

OVERFLOW_CANDIDATES_SQL = """
WITH t AS (
  SELECT *, (overflow_accesses::HUGEINT * 100 // (rows_read::HUGEINT + 1))::BIGINT AS ovf_pct
  FROM (SELECT DISTINCT * FROM table_snapshots)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY ovf_pct DESC NULLS LAST, member, tabschema,
                               tabname, data_partition_id NULLS FIRST) AS rnk
  FROM t)
SELECT hostname, ts, rnk::INTEGER AS rnk, member, substr(tabschema, 1, 20) AS tabschema,
  substr(tabname, 1, 30) AS tabname, data_partition_id, ovf_pct, ovf_pct > 3 AS reorg
FROM r WHERE rnk <= 20
"""

WAIT_RATIO_SQL = """
WITH b AS (
  SELECT DISTINCT hostname, ts, member,
    CASE WHEN total_rqst_time <> 0 THEN (total_wait_time::HUGEINT * 100 // total_rqst_time)::BIGINT END
      AS rqst_wait_pct,
    CASE WHEN total_act_time <> 0 THEN (total_act_wait_time::HUGEINT * 100 // total_act_time)::BIGINT END
      AS act_wait_pct
  FROM db_snapshots)
SELECT *, rqst_wait_pct < 25 AS fine, rqst_wait_pct > 40 AS problem FROM b
"""

WAIT_BREAKDOWN_SQL = """
WITH b AS (SELECT DISTINCT hostname, ts, member, total_wait_time, pool_read_time, log_disk_wait_time,
                  lock_wait_time FROM db_snapshots),
u AS (SELECT hostname, ts, member, total_wait_time, 'pool_read_time' AS component, pool_read_time AS wait_time FROM b
      UNION ALL SELECT hostname, ts, member, total_wait_time, 'log_disk_wait_time', log_disk_wait_time FROM b
      UNION ALL SELECT hostname, ts, member, total_wait_time, 'lock_wait_time', lock_wait_time FROM b)
SELECT hostname, ts, member, component, wait_time,
  CASE WHEN total_wait_time <> 0 THEN (wait_time::HUGEINT * 100 // total_wait_time)::BIGINT END AS pct
FROM u
"""

LOG_WRITE_LATENCY_SQL = """
SELECT DISTINCT hostname, ts, member,
  CASE WHEN num_log_write_io <> 0 THEN log_write_time::DOUBLE / num_log_write_io END AS latency_ms
FROM db_snapshots
"""

SORT_HEALTH_SQL = """
SELECT DISTINCT hostname, ts, member, sort_heap_allocated, sort_heap_top, sort_shrheap_top, total_sorts,
  sort_overflows,
  CASE WHEN total_sorts <> 0 THEN (sort_overflows::HUGEINT * 100 // total_sorts)::BIGINT END AS overflow_pct,
  total_section_sort_time - total_section_sort_proc_time AS sort_io_time
FROM db_snapshots
"""

CACHE_HIT_RATIO_SQL = """
SELECT DISTINCT hostname, ts, member,
  CAST(CASE WHEN pkg_cache_lookups <> 0
       THEN (((pkg_cache_lookups::HUGEINT - pkg_cache_inserts) * 1000) // pkg_cache_lookups)::DECIMAL(38,0) * 0.001
       END AS DECIMAL(10,3)) AS hit
FROM db_snapshots
"""

SPILL_RATIO_SQL = """
WITH b AS (
  SELECT DISTINCT hostname, ts, member,
    total_sorts::HUGEINT + total_hash_joins + total_hash_grpbys AS operations,
    sort_overflows::HUGEINT + hash_join_overflows + hash_grpby_overflows AS overflows
  FROM db_snapshots)
SELECT hostname, ts, member, operations::BIGINT AS operations, overflows::BIGINT AS overflows,
  CASE WHEN operations <> 0 THEN (overflows * 100 // operations)::BIGINT END AS spill_pct
FROM b
"""

SORT_OVERFLOW_PERCENT_SQL = """
SELECT DISTINCT hostname, ts, member,
  CASE WHEN total_sorts = 0 THEN 0 ELSE (sort_overflows // total_sorts) * 100 END AS overflow_pct,
  CAST(CASE WHEN total_sorts = 0 THEN 0
       ELSE ((sort_overflows::HUGEINT * 10000) // total_sorts)::DECIMAL(38,0) * 0.01 END AS DECIMAL(7,2))
    AS overflow_pct_exact
FROM db_snapshots
"""

BASELINE_AT_SQL = """
SELECT hostname, member, tabschema, tabname, data_partition_id, ts AS baseline_timestamp,
  table_scans, rows_read, rows_inserted, rows_updated, rows_deleted, overflow_accesses, overflow_creates,
  page_reorgs
FROM table_snapshots WHERE ts <= TIMESTAMP '2026-02-15 00:00:00'
QUALIFY row_number() OVER (PARTITION BY hostname, member, tabschema, tabname, data_partition_id
                           ORDER BY ts DESC) = 1
"""

TABLE_ACTIVITY_DELTA_SQL = """
WITH t AS (SELECT DISTINCT * FROM table_snapshots WHERE ts <= TIMESTAMP '2026-03-01 00:00:00'),
tm AS (SELECT hostname, member, max(ts) FILTER (WHERE ts <= TIMESTAMP '2026-02-15 00:00:00') AS b_ts,
              max(ts) AS c_ts FROM t GROUP BY hostname, member),
c AS (SELECT t.* FROM t JOIN tm USING (hostname, member) WHERE t.ts = tm.c_ts),
b AS (SELECT t.* FROM t JOIN tm USING (hostname, member) WHERE t.ts = tm.b_ts)
SELECT c.hostname, c.member, c.tabschema, c.tabname, c.data_partition_id, b.ts AS baseline_ts,
  c.ts AS current_ts,
  CASE WHEN b.ts IS NULL THEN c.table_scans WHEN b.table_scans <= c.table_scans THEN c.table_scans - b.table_scans
       ELSE c.table_scans + (9223372036854775807 - b.table_scans) END AS table_scans,
  CASE WHEN b.ts IS NULL THEN c.rows_read WHEN b.rows_read <= c.rows_read THEN c.rows_read - b.rows_read
       ELSE c.rows_read + (9223372036854775807 - b.rows_read) END AS rows_read,
  CASE WHEN b.ts IS NULL THEN c.rows_inserted WHEN b.rows_inserted <= c.rows_inserted
       THEN c.rows_inserted - b.rows_inserted
       ELSE c.rows_inserted + (9223372036854775807 - b.rows_inserted) END AS rows_inserted,
  CASE WHEN b.ts IS NULL THEN c.rows_updated WHEN b.rows_updated <= c.rows_updated
       THEN c.rows_updated - b.rows_updated
       ELSE c.rows_updated + (9223372036854775807 - b.rows_updated) END AS rows_updated,
  CASE WHEN b.ts IS NULL THEN c.rows_deleted WHEN b.rows_deleted <= c.rows_deleted
       THEN c.rows_deleted - b.rows_deleted
       ELSE c.rows_deleted + (9223372036854775807 - b.rows_deleted) END AS rows_deleted,
  CASE WHEN b.ts IS NULL THEN c.overflow_accesses WHEN b.overflow_accesses <= c.overflow_accesses
       THEN c.overflow_accesses - b.overflow_accesses
       ELSE c.overflow_accesses + (9223372036854775807 - b.overflow_accesses) END AS overflow_accesses,
  CASE WHEN b.ts IS NULL THEN c.overflow_creates WHEN b.overflow_creates <= c.overflow_creates
       THEN c.overflow_creates - b.overflow_creates
       ELSE c.overflow_creates + (9223372036854775807 - b.overflow_creates) END AS overflow_creates,
  CASE WHEN b.ts IS NULL THEN c.page_reorgs WHEN b.page_reorgs <= c.page_reorgs THEN c.page_reorgs - b.page_reorgs
       ELSE c.page_reorgs + (9223372036854775807 - b.page_reorgs) END AS page_reorgs
FROM c LEFT JOIN b ON c.hostname = b.hostname AND c.member = b.member AND c.tabschema = b.tabschema
  AND c.tabname = b.tabname AND c.data_partition_id IS NOT DISTINCT FROM b.data_partition_id
"""

INTERVAL_DELTAS_SQL = """
WITH t AS (SELECT DISTINCT * FROM table_snapshots),
s AS (
  SELECT hostname, member, tabschema, tabname, data_partition_id, ts, lag(ts) OVER w AS prev_ts,
    rows_read, lag(rows_read) OVER w AS p1, rows_inserted, lag(rows_inserted) OVER w AS p2,
    rows_updated, lag(rows_updated) OVER w AS p3, rows_deleted, lag(rows_deleted) OVER w AS p4,
    table_scans, lag(table_scans) OVER w AS p5
  FROM t WINDOW w AS (PARTITION BY hostname, member, tabschema, tabname, data_partition_id
                      ORDER BY ts, rows_read NULLS FIRST, rows_inserted NULLS FIRST, rows_updated NULLS FIRST,
                               rows_deleted NULLS FIRST, table_scans NULLS FIRST)),
d AS (
  SELECT hostname, member, tabschema, tabname, data_partition_id, prev_ts, ts,
    ((epoch_us(ts) - epoch_us(prev_ts)) // 1000000)::BIGINT AS interval_seconds,
    CASE WHEN rows_read < p1 THEN rows_read ELSE rows_read - p1 END AS rows_read,
    CASE WHEN rows_inserted < p2 THEN rows_inserted ELSE rows_inserted - p2 END AS rows_inserted,
    CASE WHEN rows_updated < p3 THEN rows_updated ELSE rows_updated - p3 END AS rows_updated,
    CASE WHEN rows_deleted < p4 THEN rows_deleted ELSE rows_deleted - p4 END AS rows_deleted,
    CASE WHEN table_scans < p5 THEN table_scans ELSE table_scans - p5 END AS table_scans
  FROM s WHERE prev_ts IS NOT NULL)
SELECT *, CASE WHEN interval_seconds <> 0 THEN rows_read // interval_seconds END AS rows_read_per_sec FROM d
"""

CLIENT_IDLE_RATIO_SQL = """
WITH t AS (SELECT DISTINCT * FROM db_snapshots),
s AS (
  SELECT hostname, member, ts, lag(ts) OVER w AS prev_ts, idle_connections,
    client_idle_wait_time AS i, lag(client_idle_wait_time) OVER w AS pi,
    total_rqst_time AS r, lag(total_rqst_time) OVER w AS pr
  FROM t WINDOW w AS (PARTITION BY hostname, member ORDER BY ts)),
d AS (
  SELECT hostname, member, ts, idle_connections, epoch_us(ts) - epoch_us(prev_ts) AS us,
    CASE WHEN i < pi THEN i ELSE i - pi END AS di, CASE WHEN r < pr THEN r ELSE r - pr END AS dr
  FROM s WHERE prev_ts IS NOT NULL)
SELECT hostname, member, ts,
  CASE WHEN dr <> 0 THEN (di::DOUBLE - idle_connections::DOUBLE * (us::DOUBLE / 1e6) * 1000.0) / dr::DOUBLE END
    AS ratio
FROM d
"""

HOST_HEALTH_DAILY_SQL = """
WITH t AS (SELECT DISTINCT * FROM db_snapshots),
s AS (
  SELECT hostname, member, ts, lag(ts) OVER w AS prev_ts,
    rows_read a1, lag(rows_read) OVER w b1, rows_returned a2, lag(rows_returned) OVER w b2,
    pool_async_data_reads a3, lag(pool_async_data_reads) OVER w b3,
    pool_async_index_reads a4, lag(pool_async_index_reads) OVER w b4,
    pool_async_col_reads a5, lag(pool_async_col_reads) OVER w b5,
    pool_data_p_reads a6, lag(pool_data_p_reads) OVER w b6, pool_index_p_reads a7, lag(pool_index_p_reads) OVER w b7,
    pool_col_p_reads a8, lag(pool_col_p_reads) OVER w b8, total_wait_time a9, lag(total_wait_time) OVER w b9,
    total_rqst_time a10, lag(total_rqst_time) OVER w b10, pkg_cache_inserts a11, lag(pkg_cache_inserts) OVER w b11,
    pkg_cache_lookups a12, lag(pkg_cache_lookups) OVER w b12
  FROM t WINDOW w AS (PARTITION BY hostname, member ORDER BY ts)),
g AS (
  SELECT hostname, CAST(ts AS DATE) AS day,
    sum(CASE WHEN a1 < b1 THEN a1 ELSE a1 - b1 END::HUGEINT) rr, sum(CASE WHEN a2 < b2 THEN a2 ELSE a2 - b2 END::HUGEINT) rt,
    sum(CASE WHEN a3 < b3 THEN a3 ELSE a3 - b3 END::HUGEINT) + sum(CASE WHEN a4 < b4 THEN a4 ELSE a4 - b4 END::HUGEINT)
      + sum(CASE WHEN a5 < b5 THEN a5 ELSE a5 - b5 END::HUGEINT) asy,
    sum(CASE WHEN a6 < b6 THEN a6 ELSE a6 - b6 END::HUGEINT) + sum(CASE WHEN a7 < b7 THEN a7 ELSE a7 - b7 END::HUGEINT)
      + sum(CASE WHEN a8 < b8 THEN a8 ELSE a8 - b8 END::HUGEINT) phy,
    sum(CASE WHEN a9 < b9 THEN a9 ELSE a9 - b9 END::HUGEINT) wt,
    sum(CASE WHEN a10 < b10 THEN a10 ELSE a10 - b10 END::HUGEINT) rq,
    sum(CASE WHEN a11 < b11 THEN a11 ELSE a11 - b11 END::HUGEINT) ins,
    sum(CASE WHEN a12 < b12 THEN a12 ELSE a12 - b12 END::HUGEINT) lk
  FROM s WHERE prev_ts IS NOT NULL GROUP BY hostname, CAST(ts AS DATE))
SELECT hostname, day,
  CAST(CASE WHEN rt = 0 THEN -1 ELSE ((rr * 100000) // rt)::DECIMAL(38,0) * 0.00001 END AS DECIMAL(25,5)) AS iref,
  (100 - (asy * 100 // (phy + 1)))::BIGINT AS srp,
  CASE WHEN rq <> 0 THEN (wt * 100 // rq)::BIGINT END AS wait_pct,
  CAST(CASE WHEN lk <> 0 THEN (((lk - ins) * 10000) // lk)::DECIMAL(38,0) * 0.01 END AS DECIMAL(10,2)) AS pkg_hit
FROM g
"""

FLEET_TOP_TABLES_SQL = """
WITH t AS (SELECT DISTINCT * FROM table_snapshots),
s AS (
  SELECT *, lag(rows_read) OVER w AS p, lag(ts) OVER w AS prev_ts
  FROM t WINDOW w AS (PARTITION BY hostname, member, tabschema, tabname, data_partition_id ORDER BY ts)),
g AS (
  SELECT CAST(ts AS DATE) AS day, hostname, rtrim(tabschema) AS tabschema, tabname,
    sum(CASE WHEN rows_read < p THEN rows_read ELSE rows_read - p END::HUGEINT)::BIGINT AS rows_read
  FROM s WHERE prev_ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rows_read DESC NULLS LAST, hostname, tabschema,
                                   tabname) AS rnk FROM g)
SELECT day, rnk::INTEGER AS rnk, hostname, tabschema, tabname, rows_read FROM r WHERE rnk <= 10
"""

TRANSACTION_RATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM db_snapshots),
s AS (
  SELECT hostname, member, ts, lag(ts) OVER w AS prev_ts,
    total_app_commits AS c, lag(total_app_commits) OVER w AS pc,
    total_app_rollbacks AS r, lag(total_app_rollbacks) OVER w AS pr
  FROM t WINDOW w AS (PARTITION BY hostname, member
                      ORDER BY ts, total_app_commits NULLS FIRST, total_app_rollbacks NULLS FIRST)),
d AS (
  SELECT hostname, member, prev_ts, ts, ((epoch_us(ts) - epoch_us(prev_ts)) // 1000000)::BIGINT AS interval_seconds,
    CASE WHEN c < pc THEN c ELSE c - pc END AS commits,
    CASE WHEN r < pr THEN r ELSE r - pr END AS rollbacks
  FROM s WHERE prev_ts IS NOT NULL)
SELECT *, CASE WHEN interval_seconds <> 0 THEN commits // interval_seconds END AS commits_per_sec,
  CASE WHEN interval_seconds <> 0 THEN rollbacks // interval_seconds END AS rollbacks_per_sec,
  CASE WHEN commits::HUGEINT + rollbacks <> 0 THEN (rollbacks::HUGEINT * 100 // (commits::HUGEINT + rollbacks))::BIGINT
  END AS rollback_pct
FROM d
"""

PAGE_CLEANER_TRIGGERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bufferpool_snapshots),
s AS (
  SELECT hostname, member, bp_name, ts, lag(ts) OVER w AS prev_ts,
    pool_lsn_gap_clns AS a, lag(pool_lsn_gap_clns) OVER w AS pa,
    pool_drty_pg_steal_clns AS b, lag(pool_drty_pg_steal_clns) OVER w AS pb,
    pool_drty_pg_thrsh_clns AS c, lag(pool_drty_pg_thrsh_clns) OVER w AS pc
  FROM t WINDOW w AS (PARTITION BY hostname, member, bp_name
                      ORDER BY ts, pool_lsn_gap_clns NULLS FIRST, pool_drty_pg_steal_clns NULLS FIRST,
                               pool_drty_pg_thrsh_clns NULLS FIRST)),
d AS (
  SELECT hostname, member, bp_name, prev_ts, ts,
    ((epoch_us(ts) - epoch_us(prev_ts)) // 1000000)::BIGINT AS interval_seconds,
    CASE WHEN a < pa THEN a ELSE a - pa END AS lsn_gap_triggers,
    CASE WHEN b < pb THEN b ELSE b - pb END AS steal_triggers,
    CASE WHEN c < pc THEN c ELSE c - pc END AS threshold_triggers
  FROM s WHERE prev_ts IS NOT NULL)
SELECT *,
  CASE WHEN lsn_gap_triggers::HUGEINT + steal_triggers + threshold_triggers <> 0
       THEN (steal_triggers::HUGEINT * 100 // (lsn_gap_triggers::HUGEINT + steal_triggers + threshold_triggers))::BIGINT
  END AS steal_pct
FROM d
"""

COMPILE_SHARE_SQL = """
SELECT hostname, ts, member, total_rqst_time - total_wait_time AS processing_time, total_compile_proc_time,
  CASE WHEN total_rqst_time - total_wait_time > 0
    THEN (total_compile_proc_time::HUGEINT * 100 // (total_rqst_time - total_wait_time))::BIGINT END AS compile_pct
FROM (SELECT DISTINCT * FROM db_snapshots)
"""
