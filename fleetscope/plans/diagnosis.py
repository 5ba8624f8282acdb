"""Jobs that say where to look first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import diagnosis as ops
from fleetscope.operators.history import FAMILY_SOURCES
from fleetscope.sources.tables import read_table


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, late and repeated snapshots per member, day and family, so that nobody trusts rates across gaps."""
    return ops.snapshot_completeness({family: read_table(spark, data_dir, table) for family, table in FAMILY_SOURCES.items()})


def wait_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time that database members spent mostly waiting, with the main cause."""
    return ops.wait_incidents(read_table(spark, data_dir, "db_snapshots"))


def estimate_error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan operators where row estimates go wrong, so that tuning starts at the cause."""
    return ops.estimate_error_origins(read_table(spark, data_dir, "plan_streams"))


def table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements that name each monitored table and their share of the rows read, to find what loads a busy table."""
    return ops.table_statements(read_table(spark, data_dir, "table_snapshots"), read_table(spark, data_dir, "stmt_snapshots"))


# DuckDB SQL stating what each report returns, over the input tables as views.

_FAMILY = """
  SELECT '{family}' AS family, hostname, member, ts, sum(n) AS n, count(*) AS d, count(*) FILTER (WHERE landed_at > ts + INTERVAL 1 HOUR) AS late
  FROM (SELECT hostname, member, ts, landed_at, count(*) AS n FROM {table} t GROUP BY hostname, member, ts, landed_at, t) GROUP BY hostname, member, ts
"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH f AS ({" UNION ALL ".join(_FAMILY.format(family=family, table=table) for family, table in FAMILY_SOURCES.items())}),
g AS (SELECT *, lag(ts) OVER (PARTITION BY family, hostname, member ORDER BY ts) AS prev FROM f),
e AS (SELECT DISTINCT hostname, member, ts FROM f),
k AS (SELECT DISTINCT family FROM f)
SELECT e.hostname, e.member, CAST(e.ts AS DATE) AS day, k.family, count(*) AS expected, count(*) FILTER (WHERE g.ts IS NULL) AS missing,
  coalesce(sum(g.n - g.d), 0)::BIGINT AS repeated_rows, coalesce(sum(g.late), 0)::BIGINT AS late_rows,
  max(epoch_us(g.ts - g.prev) // 1000000)::BIGINT AS longest_gap_seconds
FROM e CROSS JOIN k LEFT JOIN g ON g.family = k.family AND g.hostname = e.hostname AND g.member = e.member AND g.ts = e.ts
GROUP BY ALL
"""

_DELTAS = ", ".join(f"CASE WHEN {c} < lag({c}) OVER w THEN {c} ELSE {c} - lag({c}) OVER w END AS {c}"
                    for c in ["total_rqst_time", "total_wait_time", *ops.CAUSES])

WAIT_INCIDENTS_SQL = f"""
WITH i AS (
  SELECT hostname, member, ts, lag(ts) OVER w AS prev, {_DELTAS} FROM (SELECT DISTINCT * FROM db_snapshots)
  WINDOW w AS (PARTITION BY hostname, member ORDER BY ts)),
b AS (SELECT *, coalesce(total_rqst_time > 0 AND total_wait_time::HUGEINT * 100 > total_rqst_time::HUGEINT * 40, false) AS bad FROM i WHERE prev IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY hostname, member ORDER BY ts)
        - row_number() OVER (PARTITION BY hostname, member, bad ORDER BY ts) AS run FROM b),
s AS (
  SELECT hostname, member, min(prev) AS start_ts, max(ts) AS end_ts, count(*) AS intervals, 100.0::DOUBLE * sum(total_wait_time) / sum(total_rqst_time) AS wait_pct,
    coalesce(sum(pool_read_time), 0) AS p, coalesce(sum(log_disk_wait_time), 0) AS g, coalesce(sum(lock_wait_time), 0) AS l
  FROM r WHERE bad GROUP BY hostname, member, run)
SELECT hostname, member, start_ts, end_ts, intervals, wait_pct,
  CASE WHEN greatest(p, g, l) <= 0 THEN NULL WHEN p >= greatest(g, l) THEN 'pool_read_time' WHEN g >= l THEN 'log_disk_wait_time' ELSE 'lock_wait_time' END AS main_cause
FROM s
"""

ESTIMATE_ERROR_ORIGINS_SQL = """
WITH o AS (
  SELECT databasename AS d, explain_requester AS r, explain_time AS t, operator_id AS id, max(operator_type) AS operator_type,
    max(stream_count) FILTER (WHERE NOT isnan(stream_count)) AS est, max(actual_rows) FILTER (WHERE NOT isnan(actual_rows)) AS act
  FROM plan_streams WHERE operator_id IS NOT NULL GROUP BY ALL),
f AS (SELECT *, CASE WHEN est IS NOT NULL AND act IS NOT NULL THEN greatest(greatest(est, 1) / greatest(act, 1), greatest(act, 1) / greatest(est, 1)) END AS factor FROM o),
x AS (SELECT * FROM f WHERE factor >= 10)
SELECT d AS databasename, r AS explain_requester, t AS explain_time, id AS operator_id, operator_type, est AS estimated_rows, act AS actual_rows, factor
FROM x WHERE NOT EXISTS (
  SELECT 1 FROM plan_streams p JOIN x a ON a.d = p.databasename AND a.r = p.explain_requester AND a.t = p.explain_time AND a.id = p.operator_id
  WHERE p.databasename = x.d AND p.explain_requester = x.r AND p.explain_time = x.t AND p.target_id = x.id AND p.operator_id <> x.id)
"""

TABLE_STATEMENTS_SQL = r"""
WITH t AS (SELECT DISTINCT hostname, rtrim(tabschema, ' ') AS tabschema, tabname FROM table_snapshots WHERE rtrim(tabschema, ' ') <> '' AND tabname <> ''),
x AS (SELECT DISTINCT hostname, executable_id, lower(stmt_text) AS txt FROM stmt_snapshots),
n AS (
  SELECT DISTINCT hostname, tabschema, tabname, executable_id FROM t JOIN x USING (hostname)
  WHERE contains(txt, lower(tabschema || '.' || tabname))
    AND regexp_matches(txt, '(^|[^\p{L}\p{Nd}_])' || regexp_escape(lower(tabschema || '.' || tabname)) || '($|[^\p{L}\p{Nd}_])')),
d AS (SELECT DISTINCT hostname, member, executable_id, ts, rows_read FROM stmt_snapshots WHERE rows_read IS NOT NULL),
g AS (
  SELECT hostname, executable_id, CASE WHEN rows_read < lag(rows_read) OVER w THEN rows_read ELSE rows_read - coalesce(lag(rows_read) OVER w, 0) END AS r
  FROM d WINDOW w AS (PARTITION BY hostname, member, executable_id ORDER BY ts)),
s AS (SELECT hostname, executable_id, sum(r)::BIGINT AS rows_read FROM g GROUP BY ALL),
a AS (SELECT n.*, coalesce(s.rows_read, 0) AS rows_read FROM n LEFT JOIN s USING (hostname, executable_id))
SELECT *, 100.0::DOUBLE * rows_read / nullif(sum(rows_read) OVER (PARTITION BY hostname, tabschema, tabname), 0) AS share_pct FROM a
"""
