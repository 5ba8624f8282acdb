"""Reports over activity traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import traces as ops
from fleetscope.sources.tables import read_table


def trace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the traced activities of each statement cost, to find the statements worth tuning."""
    return ops.trace_rollup(read_table(spark, data_dir, "trace_records"))


def activity_lookup(spark: SparkSession, data_dir: str, pattern: str = "%select%") -> DataFrame:
    """Activities with section actuals that ran a statement like ``pattern``, to explain them with actual row counts."""
    return ops.activity_lookup(read_table(spark, data_dir, "trace_records"), pattern)


# DuckDB SQL stating what each report returns, over the input tables as views.

TRACED_SQL = """
  SELECT * FROM (SELECT DISTINCT hostname, appl_id, uow_id, activity_id, executable_id, stmt_text
    FROM trace_records WHERE kind = 'statement') s
  LEFT JOIN (
    SELECT DISTINCT hostname, appl_id, uow_id, activity_id, appl_name, time_completed, act_exec_time, system_cpu_time, user_cpu_time,
      pool_data_l_reads, pool_data_p_reads, pool_index_l_reads, pool_index_p_reads, section_actuals
    FROM trace_records WHERE kind = 'activity') a USING (hostname, appl_id, uow_id, activity_id)
"""

TRACE_ROLLUP_SQL = f"""
SELECT hostname, executable_id, min(stmt_text) AS stmt_text, count(*)::BIGINT AS activities,
  sum(act_exec_time)::BIGINT AS act_exec_time, sum(system_cpu_time)::BIGINT AS system_cpu_time, sum(user_cpu_time)::BIGINT AS user_cpu_time,
  sum(pool_data_l_reads)::BIGINT AS pool_data_l_reads, sum(pool_data_p_reads)::BIGINT AS pool_data_p_reads,
  sum(pool_index_l_reads)::BIGINT AS pool_index_l_reads, sum(pool_index_p_reads)::BIGINT AS pool_index_p_reads
FROM ({TRACED_SQL}) t GROUP BY hostname, executable_id
"""

ACTIVITY_LOOKUP_SQL = f"""
SELECT hostname, appl_id, uow_id, activity_id, appl_name, time_completed, executable_id, stmt_text, section_actuals
FROM ({TRACED_SQL}) t WHERE lower(stmt_text) LIKE '%select%' AND octet_length(section_actuals) > 0
"""
