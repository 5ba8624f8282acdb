"""Statement workload jobs over the statement-cache snapshots of a data folder.

Each job takes ``(spark, data_dir)``, reads ``stmt_snapshots`` with its declared
schema and returns the report DataFrame. Only the columns a report uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import statements as ops
from fleetscope.sources.tables import read_table


def _stmts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stmt_snapshots")


def key_resource_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, dynamic statements taking over 10% of rows read, CPU, time, sorts or executions."""
    return ops.key_resource_consumers(_stmts(spark, data_dir))


def temp_space_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the 20 dynamic statements reading most temporary pages."""
    return ops.temp_space_consumers(_stmts(spark, data_dir))


def execution_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, DML statements by execution-count bucket."""
    return ops.execution_histogram(_stmts(spark, data_dir))


def execution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, statements whose slowest run exceeds five times their mean."""
    return ops.execution_outliers(_stmts(spark, data_dir))


def top_cpu_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the five statements with most CPU time."""
    return ops.top_cpu_statements(_stmts(spark, data_dir))


def top_io_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the five statements with most I/O time."""
    return ops.top_io_statements(_stmts(spark, data_dir))


def statement_read_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, ten statements by rows read per row returned, best first."""
    return ops.statement_read_efficiency(_stmts(spark, data_dir))


def relative_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the ten statements with the smallest executing share."""
    return ops.relative_velocity(_stmts(spark, data_dir))


def slowest_select_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the two select statements with the slowest single execution."""
    return ops.slowest_select_statements(read_table(spark, data_dir, "stmt_snapshots"))


def tuning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host snapshot, the ten select statements with the highest mean time."""
    return ops.tuning_candidates(_stmts(spark, data_dir))


def sort_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and hash operations and overflows of every statement snapshot."""
    return ops.sort_consumers(_stmts(spark, data_dir))


def sort_overflow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement snapshots whose sorts overflowed."""
    return ops.sort_overflow_rows(_stmts(spark, data_dir))


def statement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-execution profile of every dynamic statement snapshot."""
    return ops.statement_profile(_stmts(spark, data_dir))


def statement_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait fractions and executing time of every statement snapshot."""
    return ops.statement_time_profile(_stmts(spark, data_dir))


def columnar_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columnar share of section time of every statement snapshot."""
    return ops.columnar_time_share(_stmts(spark, data_dir))


def recent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that entered the cache within 60 minutes before each snapshot."""
    return ops.recent_statements(_stmts(spark, data_dir), minutes=60)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, statements with mean execution time at or above 10, 100, 1000 and 10000 ms."""
    return ops.threshold_sweep(_stmts(spark, data_dir), thresholds=(10, 100, 1000, 10000))


def slowest_execution_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded arguments of each statement's slowest execution, one row per argument."""
    return ops.slowest_execution_args(_stmts(spark, data_dir))


def slow_statement_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements whose slowest execution took at least 100,000 ms, with its argument values."""
    return ops.slow_statement_args(_stmts(spark, data_dir), min_ms=100_000)


def time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the time metrics of the statement with most execution time, largest first."""
    return ops.time_breakdown(_stmts(spark, data_dir))


def statement_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that take at least twice as long per execution as in the week before."""
    return ops.statement_regressions(_stmts(spark, data_dir))


# DuckDB SQL stating what each report returns, over the input tables as views.
# ``(x * 10^s) // d`` then ``* 10^-s`` is exact truncation to ``s`` decimals.

KEY_RESOURCE_CONSUMERS_SQL = """
WITH d AS (
  SELECT DISTINCT hostname, member, executable_id, ts, stmt_text, rows_read, total_cpu_time,
         stmt_exec_time, total_section_sort_time, num_executions
  FROM stmt_snapshots WHERE section_type = 'D'),
s AS (
  SELECT *, row_number() OVER w AS rn,
         lag(rows_read) OVER w AS p1, lag(total_cpu_time) OVER w AS p2, lag(stmt_exec_time) OVER w AS p3,
         lag(total_section_sort_time) OVER w AS p4, lag(num_executions) OVER w AS p5
  FROM d WINDOW w AS (PARTITION BY hostname, member, executable_id ORDER BY ts)),
e AS (
  SELECT hostname, executable_id, ts, stmt_text,
    CASE WHEN rn = 1 OR rows_read < p1 THEN rows_read ELSE rows_read - p1 END AS c1,
    CASE WHEN rn = 1 OR total_cpu_time < p2 THEN total_cpu_time ELSE total_cpu_time - p2 END AS c2,
    CASE WHEN rn = 1 OR stmt_exec_time < p3 THEN stmt_exec_time ELSE stmt_exec_time - p3 END AS c3,
    CASE WHEN rn = 1 OR total_section_sort_time < p4 THEN total_section_sort_time
         ELSE total_section_sort_time - p4 END AS c4,
    CASE WHEN rn = 1 OR num_executions < p5 THEN num_executions ELSE num_executions - p5 END AS c5
  FROM s),
u AS (
  SELECT hostname, executable_id, sum(c1::HUGEINT) u1, sum(c2::HUGEINT) u2, sum(c3::HUGEINT) u3,
         sum(c4::HUGEINT) u4, sum(c5::HUGEINT) u5, arg_max_null(stmt_text, ts) AS stmt_text
  FROM e GROUP BY hostname, executable_id),
t AS (
  SELECT *, sum(u1) OVER h t1, sum(u2) OVER h t2, sum(u3) OVER h t3, sum(u4) OVER h t4, sum(u5) OVER h t5
  FROM u WINDOW h AS (PARTITION BY hostname)),
p AS (
  SELECT hostname, executable_id, u1, u3, u5, stmt_text,
    CAST(CASE WHEN t1 <> 0 THEN ((u1 * 10000) // t1)::DECIMAL(38,0) * 0.01 END AS DECIMAL(5,2)) AS pct_rows_read,
    CAST(CASE WHEN t2 <> 0 THEN ((u2 * 10000) // t2)::DECIMAL(38,0) * 0.01 END AS DECIMAL(5,2)) AS pct_cpu_time,
    CAST(CASE WHEN t3 <> 0 THEN ((u3 * 10000) // t3)::DECIMAL(38,0) * 0.01 END AS DECIMAL(5,2)) AS pct_exec_time,
    CAST(CASE WHEN t4 <> 0 THEN ((u4 * 10000) // t4)::DECIMAL(38,0) * 0.01 END AS DECIMAL(5,2)) AS pct_sort_time,
    CAST(CASE WHEN t5 <> 0 THEN ((u5 * 10000) // t5)::DECIMAL(38,0) * 0.01 END AS DECIMAL(5,2)) AS pct_tot_exec
  FROM t),
k AS (
  SELECT *, row_number() OVER (PARTITION BY hostname ORDER BY u1 DESC, executable_id) AS rnk
  FROM p
  WHERE pct_rows_read > 10 OR pct_cpu_time > 10 OR pct_exec_time > 10 OR pct_sort_time > 10
     OR pct_tot_exec > 10)
SELECT hostname, executable_id, u1::BIGINT AS rows_read, pct_rows_read, pct_cpu_time, pct_exec_time,
       pct_sort_time, pct_tot_exec,
       CAST(CASE WHEN u5 <> 0 THEN ((u3 * 100) // u5)::DECIMAL(38,0) * 0.01 END AS DECIMAL(10,2)) AS avg_exec_time,
       substr(stmt_text, 1, 300) AS stmt_text, rnk::INTEGER AS rnk
FROM k WHERE rnk <= 20
"""

TEMP_SPACE_CONSUMERS_SQL = """
WITH b AS (
  SELECT DISTINCT hostname, ts, member, executable_id, rows_read, total_cpu_time, stmt_exec_time,
         total_section_sort_time, num_executions,
         pool_temp_data_l_reads + pool_temp_xda_l_reads + pool_temp_index_l_reads AS temp_reads
  FROM stmt_snapshots WHERE section_type = 'D'),
t AS (
  SELECT *, sum(rows_read) OVER g s1, sum(total_cpu_time) OVER g s2, sum(stmt_exec_time) OVER g s3,
         sum(total_section_sort_time) OVER g s4, sum(num_executions) OVER g s5, sum(temp_reads) OVER g s6,
         row_number() OVER (PARTITION BY hostname, ts ORDER BY temp_reads DESC NULLS LAST, member,
                            executable_id) AS rnk
  FROM b WINDOW g AS (PARTITION BY hostname, ts))
SELECT hostname, ts, rnk::INTEGER AS rnk, member, executable_id, temp_reads,
  CAST(((rows_read::HUGEINT * 10000) // (s1 + 1))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS pct_rows_read,
  CAST(((total_cpu_time::HUGEINT * 10000) // (s2 + 1))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS pct_cpu_time,
  CAST(((stmt_exec_time::HUGEINT * 10000) // (s3 + 1))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS pct_exec_time,
  CAST(((total_section_sort_time::HUGEINT * 10000) // (s4 + 1))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2))
    AS pct_sort_time,
  CAST(((num_executions::HUGEINT * 10000) // (s5 + 1))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS pct_tot_num_exec,
  CAST(((temp_reads::HUGEINT * 10000) // (s6 + 1))::DECIMAL(38,0) * 0.01 AS DECIMAL(5,2)) AS pct_temp_reads
FROM t WHERE rnk <= 20
"""

EXECUTION_HISTOGRAM_SQL = """
WITH b AS (
  SELECT DISTINCT hostname, ts, member, executable_id, num_exec_with_metrics AS n
  FROM stmt_snapshots WHERE stmt_type_id LIKE 'DML%'),
c AS (
  SELECT hostname, ts,
    CASE WHEN n BETWEEN 0 AND 1 THEN 'max. 1 Execution' WHEN n BETWEEN 2 AND 5 THEN 'max. 5 Executions'
         WHEN n BETWEEN 201 AND 500 THEN 'max. 500 Executions' WHEN n > 500 THEN 'over 500 Executions'
    END AS bucket, count(*) AS num_stmt
  FROM b GROUP BY ALL),
t AS (SELECT *, sum(num_stmt) OVER (PARTITION BY hostname, ts) AS total FROM c)
SELECT hostname, ts, bucket, num_stmt::BIGINT AS num_stmt, (num_stmt * 100 // total)::BIGINT AS pct FROM t
UNION ALL
SELECT DISTINCT hostname, ts, '# Statements in PCKCACHE', total::BIGINT, NULL::BIGINT FROM t
"""

EXECUTION_OUTLIERS_SQL = """
WITH b AS (
  SELECT DISTINCT hostname, ts, member, executable_id, total_act_time // num_executions AS avg_time,
         max_coord_stmt_exec_time AS max_time
  FROM stmt_snapshots WHERE total_act_time > 0 AND num_executions > 0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY avg_time DESC, member, executable_id) rnk
  FROM b WHERE max_time // (1 + avg_time) > 5)
SELECT hostname, ts, rnk::INTEGER AS rnk, member, executable_id, avg_time, max_time FROM r WHERE rnk <= 10
"""

TOP_CPU_STATEMENTS_SQL = """
WITH b AS (SELECT DISTINCT hostname, ts, member, executable_id, total_cpu_time, num_executions, stmt_text
           FROM stmt_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY total_cpu_time DESC NULLS LAST, member,
                                   executable_id) rnk FROM b)
SELECT hostname, ts, rnk::INTEGER AS rnk, member, executable_id, total_cpu_time // 1000 AS cpu_ms,
       num_executions, stmt_text
FROM r WHERE rnk <= 5
"""

TOP_IO_STATEMENTS_SQL = """
WITH b AS (SELECT DISTINCT hostname, ts, member, executable_id,
                  pool_read_time + pool_write_time + direct_read_time + direct_write_time AS io_time
           FROM stmt_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY io_time DESC NULLS LAST, member,
                                   executable_id) rnk FROM b)
SELECT hostname, ts, rnk::INTEGER AS rnk, member, executable_id, io_time FROM r WHERE rnk <= 5
"""

STATEMENT_READ_EFFICIENCY_SQL = """
WITH b AS (SELECT DISTINCT hostname, ts, member, executable_id, rows_read, rows_returned,
                  CASE WHEN rows_returned = 0 THEN 0 ELSE rows_read // rows_returned END AS ratio
           FROM stmt_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY ratio ASC NULLS LAST, member,
                                   executable_id) rnk FROM b)
SELECT hostname, ts, rnk::INTEGER AS rnk, member, executable_id, rows_read, rows_returned, ratio::BIGINT AS ratio
FROM r WHERE rnk <= 10
"""

RELATIVE_VELOCITY_SQL = """
WITH b AS (SELECT DISTINCT hostname, ts, member, executable_id,
                  CASE WHEN total_act_time > 0
                       THEN ((total_act_time::HUGEINT - total_act_wait_time) * 100) // total_act_time
                       ELSE 100 END AS velocity
           FROM stmt_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY velocity ASC NULLS LAST, member,
                                   executable_id) rnk FROM b)
SELECT hostname, ts, rnk::INTEGER AS rnk, member, executable_id, velocity::BIGINT AS velocity
FROM r WHERE rnk <= 10
"""

TUNING_CANDIDATES_SQL = """
WITH b AS (SELECT DISTINCT hostname, ts, member, executable_id, stmt_exec_time // num_executions AS mean_time,
                  num_executions
           FROM stmt_snapshots WHERE stmt_type_id LIKE 'DML, Select%' AND num_executions > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY hostname, ts ORDER BY mean_time DESC NULLS LAST, member,
                                   executable_id) rnk FROM b)
SELECT hostname, ts, rnk::INTEGER AS rnk, member, executable_id, mean_time, num_executions
FROM r WHERE rnk <= 10
"""

SORT_CONSUMERS_SQL = """
SELECT DISTINCT hostname, ts, member, executable_id,
       total_sorts + total_hash_joins + total_hash_grpbys AS sort_ops,
       sort_overflows + hash_join_overflows + hash_grpby_overflows AS overflows,
       total_section_sorts AS section_sorts
FROM stmt_snapshots
"""

SORT_OVERFLOW_ROWS_SQL = """
SELECT DISTINCT hostname, ts, member, executable_id, total_sorts, sort_overflows, total_section_sort_time,
       substr(stmt_text, 1, 200) AS stmt_text
FROM stmt_snapshots WHERE sort_overflows > 0
"""

STATEMENT_PROFILE_SQL = """
SELECT DISTINCT hostname, ts, member, executable_id,
  CASE WHEN rows_returned <> 0 THEN rows_read // rows_returned END AS read_per_returned,
  CASE WHEN num_executions <> 0 THEN rows_read // num_executions END AS rows_per_exec,
  CASE WHEN num_executions <> 0 THEN total_sorts // num_executions END AS sorts_per_exec,
  CASE WHEN total_act_time <> 0 THEN (total_act_wait_time::HUGEINT * 100 // total_act_time)::BIGINT END AS wait_pct,
  CASE WHEN total_sorts <> 0 THEN (sort_overflows::HUGEINT * 100 // total_sorts)::BIGINT END AS overflow_pct,
  CASE WHEN num_executions <> 0 THEN stmt_exec_time // num_executions END AS mean_time,
  deadlocks, lock_timeouts
FROM stmt_snapshots WHERE section_type = 'D'
"""

STATEMENT_TIME_PROFILE_SQL = """
SELECT DISTINCT hostname, ts, member, executable_id,
  CAST(CASE WHEN total_act_time <> 0
       THEN ((total_act_wait_time::HUGEINT * 10000) // total_act_time)::DECIMAL(38,0) * 0.0001 END
       AS DECIMAL(9,4)) AS wait_frac,
  CAST(CASE WHEN total_act_time <> 0
       THEN ((lock_wait_time::HUGEINT * 10000) // total_act_time)::DECIMAL(38,0) * 0.0001 END
       AS DECIMAL(9,4)) AS lock_frac,
  CAST(CASE WHEN total_act_time <> 0
       THEN ((log_disk_wait_time::HUGEINT * 10000) // total_act_time)::DECIMAL(38,0) * 0.0001 END
       AS DECIMAL(9,4)) AS log_frac,
  total_act_time - total_act_wait_time AS exec_time,
  pool_read_time, pool_write_time, direct_read_time, direct_write_time, total_section_sort_proc_time
FROM stmt_snapshots
"""

COLUMNAR_TIME_SHARE_SQL = """
SELECT DISTINCT hostname, ts, member, executable_id, total_col_time, total_section_time,
  CAST(CASE WHEN total_section_time <> 0
       THEN ((total_col_time::HUGEINT * 10000) // total_section_time)::DECIMAL(38,0) * 0.01 END
       AS DECIMAL(20,2)) AS col_pct
FROM stmt_snapshots
"""

RECENT_STATEMENTS_SQL = """
SELECT DISTINCT hostname, ts, member, executable_id, insert_timestamp, stmt_text
FROM stmt_snapshots
WHERE insert_timestamp > ts - INTERVAL 60 MINUTE AND insert_timestamp <= ts
"""

THRESHOLD_SWEEP_SQL = """
WITH l AS (
  SELECT hostname, member, executable_id, arg_max_null(stmt_exec_time, ts) AS x, arg_max_null(num_executions, ts) AS n
  FROM stmt_snapshots GROUP BY ALL),
th AS (SELECT unnest([10, 100, 1000, 10000])::BIGINT AS threshold)
SELECT hostname, threshold,
       count(*) FILTER (WHERE n <> 0 AND (CASE WHEN n <> 0 THEN x // n END) >= threshold)::BIGINT AS statements
FROM l CROSS JOIN th GROUP BY hostname, threshold
"""

SLOWEST_SELECT_STATEMENTS_SQL = """
SELECT hostname, ts, row_number() OVER (PARTITION BY hostname, ts
    ORDER BY max_coord_stmt_exec_time DESC NULLS LAST, member, executable_id)::INTEGER AS rnk,
  member, executable_id, max_coord_stmt_exec_time AS max_time, stmt_text
FROM (SELECT DISTINCT * FROM stmt_snapshots WHERE starts_with(stmt_type_id, 'DML, Select'))
QUALIFY rnk <= 2
"""

STATEMENT_REGRESSIONS_SQL = """
WITH s AS (
  SELECT DISTINCT hostname, member, executable_id, ts, num_executions AS n, stmt_exec_time AS t FROM stmt_snapshots),
p AS (
  SELECT *, lag(ts) OVER w AS pts, lag(n) OVER w AS pn, lag(t) OVER w AS pt FROM s
  WINDOW w AS (PARTITION BY hostname, member, executable_id ORDER BY ts)),
k AS (
  SELECT hostname, executable_id, date_trunc('week', ts)::DATE AS week, sum(CASE WHEN n < pn THEN n ELSE n - pn END) AS n,
    sum(CASE WHEN t < pt THEN t ELSE t - pt END) AS t
  FROM p WHERE pts IS NOT NULL GROUP BY ALL)
SELECT k.hostname, k.executable_id, k.week, k.n::BIGINT AS executions, k.t / k.n AS mean_ms, b.t / b.n AS prev_mean_ms
FROM k JOIN k b ON b.hostname = k.hostname AND b.executable_id = k.executable_id AND b.week + 7 = k.week
WHERE k.n > 0 AND b.n > 0 AND b.t > 0 AND k.t * b.n >= 2 * b.t * k.n
"""
