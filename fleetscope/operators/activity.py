"""What runs, waits and fills up on the hosts: locks, latches, activities, tablespaces, reorganizations and backups.

Monitor records of all kinds share one table; each operator reads only the columns of its kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.numeric import idiv, real_div, trunc_div, wide
from fleetscope.operators.closure import reachable
from fleetscope.operators.series import distinct_rows, timestamp_seconds

SNAPSHOT = ["hostname", "ts"]
LOCK_WAIT = ["lock_wait_start_time", "lock_name", "lock_object_type", "lock_mode", "lock_current_mode", "lock_mode_requested",
             "lock_status", "lock_escalation"]
TABLESPACE = ["tbsp_cur_pool_id", "tbsp_used_pages", "tbsp_free_pages", "tbsp_usable_pages", "tbsp_total_pages",
              "tbsp_page_top", "tbsp_max_page_top", "tbsp_last_resize_time"]
ACTIVITY = ["total_sorts", "sort_overflows", "sort_shrheap_top", "sort_shrheap_allocated", "sort_heap_top", "sort_heap_allocated",
            "sort_consumer_heap_top", "sort_consumer_shrheap_top", "active_sorts", "active_sorts_top",
            "active_sort_consumers_top", "active_sort_consumers", "rows_read", "rows_returned", "total_act_time",
            "total_act_wait_time", "pool_read_time", "pool_write_time", "direct_read_time", "direct_write_time",
            "lock_wait_time", "total_section_sort_time", "total_section_sort_proc_time", "total_section_sorts",
            "rows_deleted", "rows_inserted", "rows_updated", "total_hash_joins"]
#: What names an activity while it runs.
ACTIVITY_KEY = ["member", "application_handle", "uow_id", "activity_id"]
#: Finish times further away than this many minutes (ten years) say only that a phase has hardly begun.
FARTHEST_FINISH = 5_256_000


def _kind(records: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Records of one kind, repeated rows once. ``landed_at`` tells rows apart that are equal otherwise."""
    return records.where(F.col("kind") == kind).select(*SNAPSHOT, *columns, "landed_at").distinct()


def tablespace_metrics(records: DataFrame, name_chars: int = 30) -> DataFrame:
    """Tablespace history: names cut as the collector stores them, page counts, high-water marks and last resize."""
    return _kind(records, "tablespace", "member", "tbsp_id", "tbsp_name", *TABLESPACE).select(
        *SNAPSHOT, "member", "tbsp_id", F.substring("tbsp_name", 1, name_chars).alias("tbsp_name"), *TABLESPACE)


def lock_wait_metrics(records: DataFrame) -> DataFrame:
    """Lock-wait history: who waits for whom since when, for which lock and in which modes."""
    handles = ["member", "req_application_handle", "hld_application_handle"]
    return _kind(records, "lock_wait", *handles, *LOCK_WAIT).drop("landed_at")


def activity_history_without_text(records: DataFrame) -> DataFrame:
    """History of running activities for readers who must not see statement texts, by day ``dt``.

    Rows that differ only in their text all stay. Rows returned per row read are whole and exact to five decimals, and 0 unless rows
    were read.
    """
    kept = ["hostname", "ts", *ACTIVITY_KEY, *ACTIVITY]
    read, returned = F.col("rows_read"), F.col("rows_returned")
    return distinct_rows(records.where("kind = 'activity'"), columns=kept).select(
        *SNAPSHOT, F.to_date("ts").alias("dt"), *ACTIVITY_KEY, *ACTIVITY,
        F.when(read > 0, idiv(returned, read)).otherwise(0).cast("bigint").alias("rows_returned_per_read"),
        F.when(read > 0, trunc_div(returned, read, 5, 25)).otherwise(0).cast("decimal(25,5)").alias("rows_returned_per_read_exact"))


def activity_metrics(records: DataFrame, text_chars: int = 60) -> DataFrame:
    """History of running activities, with rows returned per row read as the collector stores it (whole) and exact.

    Both ratios are 0 unless rows were read.
    """
    read, returned = F.col("rows_read"), F.col("rows_returned")
    return _kind(records, "activity", *ACTIVITY_KEY, "stmt_text", *ACTIVITY).select(
        *SNAPSHOT, *ACTIVITY_KEY, F.substring("stmt_text", 1, text_chars).alias("stmt_text"), *ACTIVITY,
        F.when(read > 0, idiv(returned, read)).otherwise(0).cast("bigint").alias("rows_returned_per_read"),
        F.when(read > 0, real_div(returned, read)).otherwise(0.0).alias("rows_returned_per_read_exact"))


def concurrent_statements(records: DataFrame) -> DataFrame:
    """How often each statement runs at the same time in a host snapshot and for how many applications; ``rnk`` 1 runs most."""
    running = _kind(records, "activity", *ACTIVITY_KEY, "anchor_id", "stmt_uid").groupBy(*SNAPSHOT, "anchor_id", "stmt_uid").agg(
        F.count(F.lit(1)).alias("running"), F.count_distinct("application_handle").alias("applications"))
    most = Window.partitionBy(*SNAPSHOT).orderBy(F.desc("running"), "anchor_id", "stmt_uid")
    return running.withColumn("rnk", F.row_number().over(most))


def latch_owners(records: DataFrame) -> DataFrame:
    """Every latch with the applications whose threads hold it and wait for it; null for system and unseen threads."""
    latches = _kind(records, "latch", "latch_address", "latch_type", "source_file", "source_line", "hold_count",
                    "holder_edu_id", "waiter_edu_id").drop("landed_at")
    agents = records.where("kind = 'agent'").groupBy(*SNAPSHOT, "edu_id").agg(F.max("application_handle").alias("application"))
    for side in ("holder", "waiter"):
        named = agents.select(*SNAPSHOT, F.col("edu_id").alias(f"{side}_edu_id"),
                              F.col("application").alias(f"{side}_application_handle"))
        latches = latches.join(named, [*SNAPSHOT, f"{side}_edu_id"], "left")
    return latches


def lock_wait_heads(records: DataFrame, folder: str) -> DataFrame:
    """Applications that others wait for and that wait for nobody, with all who wait behind them and for how long.

    ``folder`` takes the steps of the walk along the chains. Circles that lead to no such application give no row.
    """
    waits = records.where("kind = 'lock_wait'").select(
        *SNAPSHOT, F.col("req_application_handle").alias("dst"), F.col("hld_application_handle").alias("src"), "lock_wait_start_time")
    edges = waits.where("src <> dst").select(*SNAPSHOT, "src", "dst").distinct()
    since = waits.groupBy(*SNAPSHOT, F.col("dst").alias("node")).agg(F.min("lock_wait_start_time").alias("since"))
    requesters = since.select(*SNAPSHOT, F.col("node").alias("src"))
    direct = edges.join(requesters, [*SNAPSHOT, "src"], "left_anti").select(
        *SNAPSHOT, F.col("src").alias("head_application_handle"), F.col("dst").alias("node"))
    head = [*SNAPSHOT, "head_application_handle"]
    behind = reachable(direct, edges, SNAPSHOT, folder).join(since, [*SNAPSHOT, "node"]).groupBy(*head).agg(
        F.count(F.lit(1)).alias("all_waiters"), F.min("since").alias("since"))
    return direct.groupBy(*head).agg(F.count(F.lit(1)).alias("direct_waiters")).join(behind, head).select(
        *head, "direct_waiters", "all_waiters", timestamp_seconds("since", "ts").alias("longest_wait_seconds"))


def tablespace_growth(records: DataFrame) -> DataFrame:
    """Pages that each tablespace gains per day by a least-squares line, and the days until its free pages run out.

    Times and pages are taken relative to the first and least of the tablespace, so large values cost no precision.
    """
    key = ["hostname", "member", "tbsp_id"]
    rows = _kind(records, "tablespace", "member", "tbsp_id", "tbsp_name", "tbsp_page_size", *TABLESPACE)
    bounds = rows.groupBy(*key).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min("tbsp_used_pages").alias("least"))
    r, b = rows.alias("r"), bounds.alias("b")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key]
    both = r.join(b, same).select("r.*", "first_ts", "last_ts", "least")
    used = F.col("tbsp_used_pages")
    days = F.when(used.isNotNull(), F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("ts")) / 86_400e6)
    latest = [F.max(F.when(F.col("ts") == F.col("last_ts"), F.col(c))).alias(name) for c, name in (
        ("tbsp_name", "tbsp_name"), ("tbsp_used_pages", "used_pages"), ("tbsp_free_pages", "free_pages"))]
    slope = F.regr_slope((used - F.col("least")).cast("double"), days)
    # The first rounding takes away noise of the sums, which depends on their order, before ties are rounded up.
    per_day = F.when(F.min(days) < F.max(days), F.round(F.round(slope, 8), 2))
    grown = both.groupBy(*key, "last_ts").agg(*latest, per_day.alias("pages_per_day"))
    return grown.select(*key, "tbsp_name", "last_ts", "used_pages", "free_pages", "pages_per_day",
                        F.when(F.col("pages_per_day") >= 1, F.col("free_pages") / F.col("pages_per_day")).alias("days_left"))


def maintenance_progress(records: DataFrame) -> DataFrame:
    """How far running reorganizations are in their phase, and when it should end if it goes on at the same speed.

    Phases without a count, and estimates more than ten years ahead, have no finish time.
    """
    table = ["member", "tabschema", "tabname", "data_partition_id", "reorg_type", "reorg_phase", "reorg_max_phase",
             "reorg_status", "reorg_phase_start"]
    running = _kind(records.where("reorg_status IN ('STARTED', 'PAUSED') AND reorg_completion IS NULL"), "reorg", *table,
                    "reorg_current_counter", "reorg_max_counter")
    current, most = wide("reorg_current_counter"), F.col("reorg_max_counter")
    elapsed = F.timestamp_diff("MINUTE", F.col("reorg_phase_start"), F.col("ts"))
    minutes = idiv(wide(elapsed) * 100_000, idiv(current * 100_000, most))
    return running.select(
        *SNAPSHOT, *table, trunc_div(current * 100, most, 2, 12).alias("percent_complete"),
        F.when(minutes <= FARTHEST_FINISH, F.timestamp_add("MINUTE", minutes.cast("int"), F.col("reorg_phase_start")))
        .alias("estimated_phase_end"))


def backup_worker_skew(entries: DataFrame) -> DataFrame:
    """Times and buffers of each backup worker, the share of its time it waited and its share of the backup's work.

    One worker with most of the work among idle ones points to a tablespace too large for the others to help with.
    """
    table = F.regexp_extract("message", r"(?s)BM#(.*?)(?:TOT|\z)", 1)
    lines = F.regexp_extract_all(table, F.lit(r"(?m)^[ \t]*(\d+(?:[ \t]+[\d.]+){8})"), 1)
    names = ["total", "io", "compression", "message_wait", "queue_wait"]

    def worker(line):
        cells = F.split(line, "[ \t]+")
        seconds = [cells[i + 1].try_cast("decimal(18,2)").alias(f"{name}_seconds") for i, name in enumerate(names)]
        return F.struct(cells[0].try_cast("int").alias("worker"), *seconds, cells[6].try_cast("bigint").alias("buffers"))

    def busy(of):
        return (of["io_seconds"] + of["compression_seconds"]).cast("double")

    backups = entries.where("kind = 'backup'").select("entry_id", "hostname", "db_name", "logged_at", F.transform(lines, worker).alias("workers"))
    work = F.aggregate("workers", F.lit(0.0), lambda total, of: total + F.coalesce(busy(of), F.lit(0.0)))
    each = backups.select("entry_id", "hostname", "db_name", "logged_at", F.size("workers").alias("workers"), work.alias("work"),
                          F.explode("workers").alias("of"))
    return each.select("entry_id", "hostname", "db_name", "logged_at", "workers", "of.*",
                       real_div(F.col("of.message_wait_seconds") + F.col("of.queue_wait_seconds"), "of.total_seconds").alias("idle_share"),
                       real_div(busy(F.col("of")), "work").alias("work_share"))
