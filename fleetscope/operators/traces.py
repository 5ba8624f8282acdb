"""Activity traces: finished activities joined with the statements they ran."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What names an activity; rows of one kind that are equal in it are copies.
ACTIVITY_KEY = ["hostname", "appl_id", "uow_id", "activity_id"]
TIMES = ["act_exec_time", "system_cpu_time", "user_cpu_time"]
READS = ["pool_data_l_reads", "pool_data_p_reads", "pool_index_l_reads", "pool_index_p_reads"]


def traced_statements(records: DataFrame, finished: bool = True) -> DataFrame:
    """Each traced statement once, with the activity that ran it: only ``finished`` ones, or all, then with null costs for the others.

    Activities whose statement wasn't captured drop out.
    """
    done = records.where("kind = 'activity'").select(
        *ACTIVITY_KEY, "appl_name", "time_completed", *TIMES, *READS, "section_actuals").dropDuplicates(ACTIVITY_KEY)
    ran = records.where("kind = 'statement'").select(*ACTIVITY_KEY, "executable_id", "stmt_text").dropDuplicates(ACTIVITY_KEY)
    return ran.join(done, ACTIVITY_KEY, "inner" if finished else "left")


def trace_rollup(records: DataFrame) -> DataFrame:
    """Cost of all traced activities per executable id and host: count, times and buffer-pool reads, with one text.

    Activities that haven't finished count, but have no cost yet; the sums of a statement with no other are null.
    """
    sums = [F.sum(c).cast("bigint").alias(c) for c in [*TIMES, *READS]]
    return traced_statements(records, finished=False).groupBy("hostname", "executable_id").agg(
        F.min("stmt_text").alias("stmt_text"), F.count(F.lit(1)).cast("bigint").alias("activities"), *sums)


def activity_lookup(records: DataFrame, pattern: str | None = None, executable_id: bytes | None = None) -> DataFrame:
    """Activities with captured section actuals whose text is like ``pattern`` (case ignored) or that ran ``executable_id``."""
    wanted = F.lit(False)
    if pattern is not None:
        wanted = wanted | F.col("stmt_text").ilike(pattern)
    if executable_id is not None:
        wanted = wanted | (F.col("executable_id") == F.lit(executable_id))
    return traced_statements(records).where(wanted & (F.octet_length("section_actuals") > 0)).select(
        *ACTIVITY_KEY, "appl_name", "time_completed", "executable_id", "stmt_text", "section_actuals")
