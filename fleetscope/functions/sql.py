"""The delta rules as functions of SQL, for reports that are written as queries.

``register`` makes them known to a session. ``metric_delta`` and ``restart_delta`` give a value; ``table_delta`` gives the table of growth
per monitored table between two times, over the view ``table_snapshots``:

    SELECT tabname, rows_read FROM table_delta(TIMESTAMP_NTZ '2026-02-15 00:00', TIMESTAMP_NTZ '2026-03-01 00:00')
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.functions.deltas import MAX_COUNTER
from fleetscope.operators.deltas import BASELINE_COUNTERS, TABLE_ENTITY

SCALARS = {
    "metric_delta(curr BIGINT, base BIGINT, has_baseline BOOLEAN)":
        f"CASE WHEN NOT has_baseline THEN curr WHEN base <= curr THEN curr - base ELSE curr + ({MAX_COUNTER} - base) END",
    "restart_delta(curr BIGINT, prev BIGINT)": "CASE WHEN curr < prev THEN curr ELSE curr - prev END",
}


def _table_delta(entity: dict[str, str]) -> str:
    """The statement that makes ``table_delta``; ``entity`` has the type of each column that names a monitored table."""
    returns = [f"{c} {kind}" for c, kind in entity.items()] + ["baseline_ts TIMESTAMP_NTZ", "current_ts TIMESTAMP_NTZ"] + [f"{c} BIGINT" for c in BASELINE_COUNTERS]
    same = " AND ".join(f"c.{c} <=> b.{c}" for c in entity)
    growth = ", ".join(f"metric_delta(c.{c}, b.{c}, b.ts IS NOT NULL)" for c in BASELINE_COUNTERS)
    rows = f"SELECT DISTINCT {', '.join(entity)}, ts, {', '.join(BASELINE_COUNTERS)}, landed_at FROM table_snapshots"

    def at(time: str) -> str:
        inner = f"SELECT *, max(ts) OVER (PARTITION BY hostname, member) AS newest FROM ({rows} WHERE ts <= {time})"
        return f"(SELECT * FROM ({inner}) WHERE ts = newest)"

    return (f"CREATE OR REPLACE TEMPORARY FUNCTION table_delta(baseline_time TIMESTAMP_NTZ, at_time TIMESTAMP_NTZ) RETURNS TABLE ({', '.join(returns)}) "
            f"RETURN SELECT {', '.join(f'c.{c}' for c in entity)}, b.ts, c.ts, {growth} "
            f"FROM {at('table_delta.at_time')} c LEFT JOIN {at('table_delta.baseline_time')} b ON {same}")


def register(spark: SparkSession, table_snapshots: DataFrame) -> None:
    """Make the functions, and the view that ``table_delta`` reads, known to the session."""
    table_snapshots.createOrReplaceTempView("table_snapshots")
    for signature, body in SCALARS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS BIGINT RETURN {body}")
    kinds = dict(table_snapshots.dtypes)
    spark.sql(_table_delta({c: kinds[c] for c in TABLE_ENTITY}))
