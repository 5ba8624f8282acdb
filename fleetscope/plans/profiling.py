"""Profiling jobs over the audit lines, table snapshots, statement snapshots and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import profiling as ops
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the audit lines' server, instance, file and line columns."""
    lines = read_table(spark, data_dir, "audit_lines")
    return ops.profile_columns(lines, ["server_name", "instance_name", "file_name", "line"])


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent schemas, table names and hosts of the table snapshots."""
    tab = read_table(spark, data_dir, "table_snapshots")
    return ops.frequent_values(tab, ["tabschema", "tabname", "hostname"], 10)


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty quantile boundaries of statement execution counts."""
    return ops.quantile_profile(read_table(spark, data_dir, "stmt_snapshots"), "num_executions", 20)


def column_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation check of (hostname, member) and (tabschema, tabname) in the table snapshots."""
    tab = read_table(spark, data_dir, "table_snapshots")
    return ops.column_group_profile(tab, [["hostname", "member"], ["tabschema", "tabname"]])


def adaptive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share and mean length of audit-line columns, sampled from a million rows up."""
    lines = read_table(spark, data_dir, "audit_lines")
    return ops.adaptive_profile(lines, ["server_name", "file_name", "line"])


def distinct_statement_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct statement texts per host over the whole history."""
    est = ops.distinct_estimate(read_table(spark, data_dir, "stmt_snapshots"), ["hostname"], "stmt_text")
    return est.select("hostname", F.col("estimate").alias("texts"))


def join_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of parts, suppliers and orders as weighted by the order lines that reach them."""
    part, supplier, orders = (read_table(spark, data_dir, t) for t in ("part", "supplier", "orders"))
    dims = [(part, "l_partkey", "p_partkey"), (supplier, "l_suppkey", "s_suppkey"), (orders, "l_orderkey", "o_orderkey")]
    return ops.join_profile(read_table(spark, data_dir, "lineitem"), dims, run_folder(spark, "join-profile"), [["s_nationkey", "p_type"]])


# DuckDB SQL stating what each report returns, over the input tables as views.

PROFILE_COLUMNS_SQL = """
WITH l AS (
  SELECT 'server_name' AS column_name, server_name AS value FROM audit_lines
  UNION ALL SELECT 'instance_name', instance_name FROM audit_lines
  UNION ALL SELECT 'file_name', file_name FROM audit_lines
  UNION ALL SELECT 'line', line FROM audit_lines),
d AS (SELECT DISTINCT column_name, value FROM l WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C" DESC) AS hi,
             row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") AS lo FROM d),
e AS (SELECT column_name, count(*)::BIGINT AS distinct_values, max(value) FILTER (WHERE hi = 1) AS high,
        max(value) FILTER (WHERE hi = 2) AS high2, max(value) FILTER (WHERE lo = 1) AS low,
        max(value) FILTER (WHERE lo = 2) AS low2 FROM r GROUP BY column_name),
s AS (SELECT column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
        avg(length(value)) AS mean_len FROM l GROUP BY column_name)
SELECT s.column_name, s.row_count, coalesce(e.distinct_values, 0)::BIGINT AS distinct_values, s.nulls,
  e.high, e.high2, e.low, e.low2, s.mean_len
FROM s LEFT JOIN e USING (column_name)
"""

FREQUENT_VALUES_SQL = """
WITH l AS (
  SELECT 'tabschema' AS column_name, tabschema AS value FROM table_snapshots
  UNION ALL SELECT 'tabname', tabname FROM table_snapshots
  UNION ALL SELECT 'hostname', hostname FROM table_snapshots),
c AS (SELECT column_name, value, count(*)::BIGINT AS cnt FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value COLLATE "C") AS rnk FROM c)
SELECT column_name, rnk::INTEGER AS rnk, value, cnt FROM r WHERE rnk <= 10
"""

COLUMN_GROUP_PROFILE_SQL = """
WITH g AS (
  SELECT 'hostname,member' AS group_name,
    (SELECT count(*) FROM (SELECT DISTINCT hostname, member FROM table_snapshots))::BIGINT AS combos,
    ((SELECT count(*) FROM (SELECT DISTINCT hostname FROM table_snapshots))
     * (SELECT count(*) FROM (SELECT DISTINCT member FROM table_snapshots)))::BIGINT AS product
  UNION ALL
  SELECT 'tabschema,tabname',
    (SELECT count(*) FROM (SELECT DISTINCT tabschema, tabname FROM table_snapshots))::BIGINT,
    ((SELECT count(*) FROM (SELECT DISTINCT tabschema FROM table_snapshots))
     * (SELECT count(*) FROM (SELECT DISTINCT tabname FROM table_snapshots)))::BIGINT)
SELECT group_name, combos, product, combos < product AS correlated FROM g
"""

ADAPTIVE_PROFILE_SQL = """
WITH l AS (
  SELECT 'server_name' AS column_name, server_name AS value FROM audit_lines
  UNION ALL SELECT 'file_name', file_name FROM audit_lines
  UNION ALL SELECT 'line', line FROM audit_lines)
SELECT column_name, (SELECT count(*) FROM audit_lines)::BIGINT AS row_count, false AS sampled,
  count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) AS null_frac, avg(length(value)) AS mean_len
FROM l GROUP BY column_name
"""
