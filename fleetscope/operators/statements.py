"""Statement workload analysis over statement-cache snapshots.

Two kinds of report:

* window reports (``key_resource_consumers``) difference the cumulative counters of
  each statement's series and sum the deltas, so they measure the work done in the
  covered period on every member of a host;
* snapshot reports (``top_cpu_statements`` and the like) rank the statements of one
  host snapshot ``(hostname, ts)`` on their cumulative values.

Rankings break ties on the member and the statement's binary id, so results are
deterministic. Per-group top-k uses ``row_number`` so that Spark limits each group
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.numeric import idiv, trunc_div, wide, wide_sum
from fleetscope.operators.series import clustered_distinct, distinct_rows, top_k, with_interval_deltas

STMT_KEY = ["hostname", "ts", "member", "executable_id"]
SNAPSHOT_GROUP = ["hostname", "ts"]


def _ties():
    """Tie-breakers of snapshot rankings: member, then the statement's binary id."""
    return [F.col("member").asc(), F.col("executable_id").asc()]

#: The five resources whose shares select key consumers.
KEY_RESOURCES = ["rows_read", "total_cpu_time", "stmt_exec_time", "total_section_sort_time",
                 "num_executions"]


def statement_usage(stmts: DataFrame, counters=KEY_RESOURCES) -> DataFrame:
    """Work done per statement ``(hostname, executable_id)`` over the whole history.

    Dynamic statements only. Each member's series is differenced (a fall is a
    restart; the first snapshot counts in full) and the deltas are summed over
    members and snapshots.
    """
    dyn = stmts.filter(F.col("section_type") == "D").select("hostname", "member", "executable_id", "ts", *counters)
    series = clustered_distinct(dyn, "stmt_snapshots")
    deltas = with_interval_deltas(series, ["hostname", "member", "executable_id"], counters,
                                  first_full=True, prev_col=None)
    return deltas.groupBy("hostname", "executable_id").agg(*[F.sum(wide(c)).alias(c) for c in counters])


def with_latest_text(ranked: DataFrame, stmts: DataFrame) -> DataFrame:
    """Add ``stmt_text``, the text at each statement's latest snapshot as a dynamic statement.

    Only the texts of the few statements in ``ranked`` are aggregated.
    """
    keys = ranked.select(F.col("hostname").alias("_host"), F.col("executable_id").alias("_id"))
    same = F.col("hostname").eqNullSafe(F.col("_host")) & F.col("executable_id").eqNullSafe(F.col("_id"))
    texts = (stmts.filter(F.col("section_type") == "D").select("hostname", "executable_id", "ts", "stmt_text")
             .join(keys, same, "left_semi")
             .groupBy(F.col("hostname").alias("_host"), F.col("executable_id").alias("_id"))
             .agg(F.max_by("stmt_text", "ts").alias("stmt_text")))
    return ranked.join(texts, same).drop("_host", "_id")


def key_resource_consumers(stmts: DataFrame, threshold: float = 10.0, k: int = 20,
                           text_chars: int = 300) -> DataFrame:
    """Dynamic statements taking more than ``threshold`` percent of a host's work.

    Shares of rows read, CPU, execution time, sort time and executions are truncated
    to two decimals before the threshold is applied; a statement is kept when any
    share exceeds it. The kept statements of a host are ranked by rows read.
    """
    usage = statement_usage(stmts)
    # Totals are partial sums joined back: a window would gather all statements of a host in one task.
    totals = usage.groupBy(F.col("hostname").alias("_host")).agg(*[F.sum(c).alias(f"tot_{c}") for c in KEY_RESOURCES])
    names = {"rows_read": "pct_rows_read", "total_cpu_time": "pct_cpu_time",
             "stmt_exec_time": "pct_exec_time", "total_section_sort_time": "pct_sort_time",
             "num_executions": "pct_tot_exec"}
    joined = usage.join(totals, F.col("hostname").eqNullSafe(F.col("_host")))
    shares = joined.select(
        "hostname", "executable_id", *KEY_RESOURCES,
        *[trunc_div(F.col(c) * 100, F.col(f"tot_{c}"), 2, 5).alias(names[c]) for c in KEY_RESOURCES])
    keep = None
    for c in KEY_RESOURCES:
        cond = F.col(names[c]) > F.lit(threshold).cast("decimal(5,2)")
        keep = cond if keep is None else (keep | cond)
    kept = shares.filter(F.coalesce(keep, F.lit(False)))
    ranked = top_k(kept, ["hostname"],
                   [F.col("rows_read").desc(), F.col("executable_id").asc()], k)
    return with_latest_text(ranked, stmts).select(
        "hostname", "executable_id",
        F.col("rows_read").cast("bigint").alias("rows_read"),
        *[names[c] for c in KEY_RESOURCES],
        trunc_div("stmt_exec_time", "num_executions", 2, 10).alias("avg_exec_time"),
        F.substring("stmt_text", 1, text_chars).alias("stmt_text"),
        "rnk")


def _snapshot_statements(stmts: DataFrame, columns) -> DataFrame:
    """Statements of each host snapshot, identical repeats once."""
    cols = list(dict.fromkeys(STMT_KEY + list(columns)))
    return distinct_rows(stmts.select(*cols), "stmt_snapshots")


def temp_space_consumers(stmts: DataFrame, k: int = 20) -> DataFrame:
    """Per host snapshot, the dynamic statements reading most temporary pages.

    Every share has ``+1`` in its denominator (never a division by zero) and there is
    no threshold.
    """
    base = _snapshot_statements(
        stmts.filter(F.col("section_type") == "D"),
        ["rows_read", "total_cpu_time", "stmt_exec_time", "total_section_sort_time", "num_executions",
         "pool_temp_data_l_reads", "pool_temp_xda_l_reads", "pool_temp_index_l_reads"])
    base = base.withColumn("temp_reads", F.col("pool_temp_data_l_reads") + F.col("pool_temp_xda_l_reads")
                           + F.col("pool_temp_index_l_reads"))
    g = Window.partitionBy(*SNAPSHOT_GROUP)
    spec = [("rows_read", "pct_rows_read"), ("total_cpu_time", "pct_cpu_time"),
            ("stmt_exec_time", "pct_exec_time"), ("total_section_sort_time", "pct_sort_time"),
            ("num_executions", "pct_tot_num_exec"), ("temp_reads", "pct_temp_reads")]
    shares = base.select(
        *SNAPSHOT_GROUP, "member", "executable_id", "temp_reads",
        *[trunc_div(wide(c) * 100, F.sum(wide(c)).over(g) + 1, 2, 5).alias(name) for c, name in spec])
    ranked = top_k(shares, SNAPSHOT_GROUP,
                   [F.col("temp_reads").desc_nulls_last(), *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id", "temp_reads",
                         *[name for _, name in spec])


#: Execution-count buckets of the statement-cache histogram: (label, low, high).
EXECUTION_BUCKETS = [
    ("max. 1 Execution", 0, 1),
    ("max. 5 Executions", 2, 5),
    ("max. 500 Executions", 201, 500),
]
OVER_BUCKET = ("over 500 Executions", 500)
TOTAL_LABEL = "# Statements in PCKCACHE"


def execution_histogram(stmts: DataFrame, buckets=EXECUTION_BUCKETS, over=OVER_BUCKET) -> DataFrame:
    """Per host snapshot, DML statements by execution-count bucket, plus a total row.

    Counts outside every bucket (6-200 by default, or null) fall in a null bucket,
    which is reported like the others. ``pct`` is an integer percentage of the total.
    """
    dml = _snapshot_statements(stmts.filter(F.col("stmt_type_id").startswith("DML")),
                               ["num_exec_with_metrics"])
    n = F.col("num_exec_with_metrics")
    bucket = None
    for label, lo, hi in buckets:
        cond = n.between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = bucket.when(n > over[1], over[0])
    counts = (dml.withColumn("bucket", bucket)
              .groupBy(*SNAPSHOT_GROUP, "bucket").agg(F.count(F.lit(1)).alias("num_stmt")))
    g = Window.partitionBy(*SNAPSHOT_GROUP)
    with_total = counts.withColumn("total", F.sum("num_stmt").over(g))
    rows = with_total.select(*SNAPSHOT_GROUP, "bucket", "num_stmt",
                             idiv(F.col("num_stmt") * 100, "total").alias("pct"))
    totals = (with_total.select(*SNAPSHOT_GROUP, "total").dropDuplicates(SNAPSHOT_GROUP)
              .select(*SNAPSHOT_GROUP, F.lit(TOTAL_LABEL).alias("bucket"),
                      F.col("total").alias("num_stmt"), F.lit(None).cast("bigint").alias("pct")))
    return rows.unionByName(totals)


def execution_outliers(stmts: DataFrame, factor: int = 5, k: int = 10) -> DataFrame:
    """Statements whose slowest execution exceeds ``factor`` times their mean time."""
    base = _snapshot_statements(stmts, ["total_act_time", "num_executions", "max_coord_stmt_exec_time"])
    base = base.filter((F.col("total_act_time") > 0) & (F.col("num_executions") > 0))
    base = base.withColumn("avg_time", idiv("total_act_time", "num_executions"))
    kept = base.filter(idiv("max_coord_stmt_exec_time", F.col("avg_time") + 1) > factor)
    ranked = top_k(kept, SNAPSHOT_GROUP, [F.col("avg_time").desc(), *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id", "avg_time",
                         F.col("max_coord_stmt_exec_time").alias("max_time"))


def top_cpu_statements(stmts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` statements of each host snapshot with most CPU time (null last)."""
    base = _snapshot_statements(stmts, ["total_cpu_time", "num_executions", "stmt_text"])
    ranked = top_k(base, SNAPSHOT_GROUP, [F.col("total_cpu_time").desc_nulls_last(), *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id",
                         idiv("total_cpu_time", F.lit(1000)).alias("cpu_ms"),
                         "num_executions", "stmt_text")


def top_io_statements(stmts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` statements of each host snapshot with most pool and direct I/O time."""
    parts = ["pool_read_time", "pool_write_time", "direct_read_time", "direct_write_time"]
    base = _snapshot_statements(stmts, parts)
    base = base.withColumn("io_time", wide_sum(*parts).cast("bigint"))
    ranked = top_k(base, SNAPSHOT_GROUP, [F.col("io_time").desc_nulls_last(), *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id", "io_time")


def statement_read_efficiency(stmts: DataFrame, k: int = 10, worst_first: bool = False) -> DataFrame:
    """Statements ranked by rows read per row returned (0 when nothing was returned).

    The default lists the most efficient first; ``worst_first`` reverses the ranking.
    """
    base = _snapshot_statements(stmts, ["rows_read", "rows_returned"])
    ratio = F.when(F.col("rows_returned") == 0, F.lit(0).cast("bigint")) \
        .otherwise(idiv("rows_read", "rows_returned"))
    base = base.withColumn("ratio", ratio)
    order = F.col("ratio").desc_nulls_last() if worst_first else F.col("ratio").asc_nulls_last()
    ranked = top_k(base, SNAPSHOT_GROUP, [order, *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id", "rows_read",
                         "rows_returned", "ratio")


def relative_velocity(stmts: DataFrame, k: int = 10) -> DataFrame:
    """Statements spending the smallest share of activity time executing rather than waiting."""
    base = _snapshot_statements(stmts, ["total_act_time", "total_act_wait_time"])
    act = F.col("total_act_time")
    velocity = F.when(act > 0, idiv((wide(act) - wide("total_act_wait_time")) * 100, act)) \
        .otherwise(F.lit(100).cast("bigint"))
    base = base.withColumn("velocity", velocity)
    ranked = top_k(base, SNAPSHOT_GROUP, [F.col("velocity").asc_nulls_last(), *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id", "velocity")


def tuning_candidates(stmts: DataFrame, k: int = 10, prefix: str = "DML, Select") -> DataFrame:
    """Select statements with the highest mean execution time among those executed."""
    base = _snapshot_statements(stmts.filter(F.col("stmt_type_id").startswith(prefix)),
                                ["stmt_exec_time", "num_executions"])
    base = base.filter(F.col("num_executions") > 0) \
        .withColumn("mean_time", idiv("stmt_exec_time", "num_executions"))
    ranked = top_k(base, SNAPSHOT_GROUP, [F.col("mean_time").desc_nulls_last(), *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id", "mean_time",
                         "num_executions")


def slowest_select_statements(stmts: DataFrame, k: int = 2, prefix: str = "DML, Select") -> DataFrame:
    """Select statements with the slowest single execution, per host snapshot."""
    base = _snapshot_statements(stmts.filter(F.col("stmt_type_id").startswith(prefix)), ["max_coord_stmt_exec_time", "stmt_text"])
    ranked = top_k(base, SNAPSHOT_GROUP, [F.col("max_coord_stmt_exec_time").desc_nulls_last(), *_ties()], k)
    return ranked.select("hostname", "ts", "rnk", "member", "executable_id", F.col("max_coord_stmt_exec_time").alias("max_time"), "stmt_text")


def sort_consumers(stmts: DataFrame) -> DataFrame:
    """Sort and hash operations and their overflows for every statement snapshot."""
    base = _snapshot_statements(stmts, ["total_sorts", "total_hash_joins", "total_hash_grpbys",
                                        "sort_overflows", "hash_join_overflows",
                                        "hash_grpby_overflows", "total_section_sorts"])
    return base.select(*STMT_KEY,
                       wide_sum("total_sorts", "total_hash_joins", "total_hash_grpbys")
                       .cast("bigint").alias("sort_ops"),
                       wide_sum("sort_overflows", "hash_join_overflows", "hash_grpby_overflows")
                       .cast("bigint").alias("overflows"),
                       F.col("total_section_sorts").alias("section_sorts"))


def sort_overflow_rows(stmts: DataFrame, text_chars: int = 200) -> DataFrame:
    """Statement snapshots whose sorts overflowed, with their sort counters."""
    base = _snapshot_statements(stmts.filter(F.col("sort_overflows") > 0),
                                ["total_sorts", "sort_overflows", "total_section_sort_time", "stmt_text"])
    return base.select(*STMT_KEY, "total_sorts", "sort_overflows", "total_section_sort_time",
                       F.substring("stmt_text", 1, text_chars).alias("stmt_text"))


def statement_profile(stmts: DataFrame) -> DataFrame:
    """Per-execution profile of every dynamic statement snapshot (integer division)."""
    base = _snapshot_statements(
        stmts.filter(F.col("section_type") == "D"),
        ["rows_read", "rows_returned", "num_executions", "total_sorts", "total_act_wait_time",
         "total_act_time", "sort_overflows", "stmt_exec_time", "deadlocks", "lock_timeouts"])
    return base.select(
        *STMT_KEY,
        idiv("rows_read", "rows_returned").alias("read_per_returned"),
        idiv("rows_read", "num_executions").alias("rows_per_exec"),
        idiv("total_sorts", "num_executions").alias("sorts_per_exec"),
        idiv(wide("total_act_wait_time") * 100, "total_act_time").alias("wait_pct"),
        idiv(wide("sort_overflows") * 100, "total_sorts").alias("overflow_pct"),
        idiv("stmt_exec_time", "num_executions").alias("mean_time"),
        "deadlocks", "lock_timeouts")


def statement_time_profile(stmts: DataFrame) -> DataFrame:
    """Where each statement's activity time goes: wait fractions and executing time."""
    comps = ["pool_read_time", "pool_write_time", "direct_read_time", "direct_write_time",
             "total_section_sort_proc_time"]
    base = _snapshot_statements(stmts, ["total_act_time", "total_act_wait_time", "lock_wait_time",
                                        "log_disk_wait_time", *comps])
    return base.select(
        *STMT_KEY,
        trunc_div("total_act_wait_time", "total_act_time", 4, 9).alias("wait_frac"),
        trunc_div("lock_wait_time", "total_act_time", 4, 9).alias("lock_frac"),
        trunc_div("log_disk_wait_time", "total_act_time", 4, 9).alias("log_frac"),
        (F.col("total_act_time") - F.col("total_act_wait_time")).alias("exec_time"),
        *comps)


def columnar_time_share(stmts: DataFrame) -> DataFrame:
    """Share of each statement's section time spent in columnar processing."""
    base = _snapshot_statements(stmts, ["total_col_time", "total_section_time"])
    return base.select(*STMT_KEY, "total_col_time", "total_section_time",
                       trunc_div(wide("total_col_time") * 100, "total_section_time", 2, 20)
                       .alias("col_pct"))


def recent_statements(stmts: DataFrame, minutes: int = 60) -> DataFrame:
    """Statements that entered the cache within ``minutes`` before each snapshot."""
    base = stmts.filter(
        (F.col("insert_timestamp") > F.col("ts") - F.make_dt_interval(mins=F.lit(minutes)))
        & (F.col("insert_timestamp") <= F.col("ts")))
    base = _snapshot_statements(base, ["insert_timestamp", "stmt_text"])
    return base.select(*STMT_KEY, "insert_timestamp", "stmt_text")


def latest_statements(stmts: DataFrame, columns) -> DataFrame:
    """Each statement ``(hostname, member, executable_id)`` at its latest snapshot."""
    base = stmts.select("hostname", "member", "executable_id", "ts", *columns)
    latest = (base.groupBy("hostname", "member", "executable_id")
              .agg(F.max_by(F.struct("ts", *columns), "ts").alias("s")))
    return latest.select("hostname", "member", "executable_id", "s.*")


def threshold_sweep(stmts: DataFrame, thresholds=(10, 100, 1000, 10000)) -> DataFrame:
    """Per host and threshold, statements whose mean execution time reaches the threshold.

    Each statement ``(hostname, member, executable_id)`` is taken at its latest
    snapshot; statements never executed are not counted. The thresholds are a short
    parameter list, so one aggregate computes a conditional count per threshold and
    the result is unpivoted: the rows are scanned once whatever the list, and hosts
    with statements but none at a threshold get a zero count.
    """
    latest = latest_statements(stmts, ["stmt_exec_time", "num_executions"])
    mean = F.when(F.col("num_executions") != 0, idiv("stmt_exec_time", "num_executions"))
    counts = latest.groupBy("hostname").agg(
        *[F.count_if(F.coalesce(mean >= F.lit(t), F.lit(False))).alias(f"t{i}")
          for i, t in enumerate(thresholds)])
    stacked = F.explode(F.array(*[F.struct(F.lit(int(t)).cast("bigint").alias("threshold"),
                                           F.col(f"t{i}").cast("bigint").alias("statements"))
                                  for i, t in enumerate(thresholds)]))
    return counts.select("hostname", stacked.alias("s")).select("hostname", "s.threshold", "s.statements")


#: Shape of the recorded arguments of a statement's slowest execution (children of the root element).
EXEC_ARGS_SCHEMA = ("max_coord_stmt_exec_time_arg ARRAY<STRUCT<stmt_value_index: INT, "
                    "stmt_value_type: STRING, stmt_value_data: STRING>>")
#: Text is kept exactly as decoded: no trimming, no value read as null.
EXEC_ARGS_OPTIONS = {"ignoreSurroundingSpaces": "false", "nullValue": "\u0000"}


def slowest_execution_args(stmts: DataFrame) -> DataFrame:
    """One row per recorded argument of each statement's slowest execution, in argument order.

    The XML is parsed JVM-side with a declared schema; entity references are decoded.
    """
    base = _snapshot_statements(stmts.filter(F.col("max_coord_stmt_exec_time_args").isNotNull()),
                                ["max_coord_stmt_exec_time_args"])
    parsed = base.select(*STMT_KEY, F.from_xml("max_coord_stmt_exec_time_args", EXEC_ARGS_SCHEMA,
                                               EXEC_ARGS_OPTIONS).alias("x"))
    args = parsed.select(*STMT_KEY, F.explode("x.max_coord_stmt_exec_time_arg").alias("a"))
    return args.select(*STMT_KEY, "a.stmt_value_index", "a.stmt_value_type", "a.stmt_value_data")


def slow_statement_args(stmts: DataFrame, min_ms: int = 100_000) -> DataFrame:
    """Statements whose slowest execution took at least ``min_ms``, with that run's argument values.

    Values are joined with ', ' in argument order.
    """
    slow = stmts.filter((F.col("max_coord_stmt_exec_time") >= min_ms)
                        & F.col("max_coord_stmt_exec_time_args").isNotNull())
    base = _snapshot_statements(slow, ["max_coord_stmt_exec_time", "max_coord_stmt_exec_time_args", "stmt_text"])
    parsed = base.withColumn("x", F.from_xml("max_coord_stmt_exec_time_args", EXEC_ARGS_SCHEMA, EXEC_ARGS_OPTIONS))
    ordered = F.array_sort(F.transform("x.max_coord_stmt_exec_time_arg", lambda a: F.struct(
        a.getField("stmt_value_index").alias("i"), a.getField("stmt_value_data").alias("d"))))
    args = F.array_join(F.transform(ordered, lambda a: a.getField("d")), ", ")
    return parsed.select(*STMT_KEY, F.col("max_coord_stmt_exec_time").alias("max_time"), args.alias("args"),
                         "stmt_text")


#: Time metrics of a statement with their parent metric and the count that goes with them.
TIME_METRICS = [
    ("stmt_exec_time", None, "num_executions"),
    ("total_act_time", "stmt_exec_time", None),
    ("total_act_wait_time", "total_act_time", None),
    ("lock_wait_time", "total_act_wait_time", "lock_waits"),
    ("log_disk_wait_time", "total_act_wait_time", None),
    ("pool_read_time", "total_act_wait_time", None),
    ("pool_write_time", "total_act_wait_time", None),
    ("direct_read_time", "total_act_wait_time", "direct_reads"),
    ("direct_write_time", "total_act_wait_time", "direct_writes"),
    ("total_section_time", "total_act_time", None),
    ("total_section_proc_time", "total_section_time", None),
    ("total_section_sort_time", "total_section_time", "total_section_sorts"),
    ("total_section_sort_proc_time", "total_section_sort_time", None),
    ("prep_time", None, None),
]


def time_breakdown(stmts: DataFrame, metrics=TIME_METRICS) -> DataFrame:
    """Per host, for the statement with most execution time at the host's latest snapshot:
    one row per time metric with its parent, time, count and member, largest first.
    """
    cols = sorted({m for m, _, _ in metrics} | {c for _, _, c in metrics if c})
    latest = stmts.groupBy(F.col("hostname").alias("_host")).agg(F.max("ts").alias("_latest"))
    newest = F.col("hostname").eqNullSafe(F.col("_host")) & (F.col("ts") == F.col("_latest"))
    at_latest = _snapshot_statements(stmts.join(latest, newest, "left_semi"), cols)
    top = top_k(at_latest, ["hostname"], [F.col("stmt_exec_time").desc_nulls_last(), *_ties()], 1, "pick")
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(p).cast("string").alias("parent_metric"),
                              F.col(m).cast("bigint").alias("time_value"),
                              (F.col(c) if c else F.lit(None)).cast("bigint").alias("count_value"))
                     for m, p, c in metrics])
    long = top.select("hostname", "ts", "member", "executable_id", F.explode(rows).alias("r")).select(
        "hostname", "ts", "member", "executable_id", "r.*")
    w = Window.partitionBy("hostname").orderBy(F.col("time_value").desc_nulls_last(), F.col("metric").asc())
    return long.withColumn("rnk", F.row_number().over(w).cast("int"))


def statement_regressions(stmts: DataFrame, factor: int = 2) -> DataFrame:
    """Statements whose mean execution time is at least ``factor`` times that of the week before.

    Executions and times come from the deltas between snapshots and count for the week of the later one. One shuffle
    by host and statement serves de-duplication, deltas and weekly sums.
    """
    key, counters = ["hostname", "executable_id"], ["num_executions", "stmt_exec_time"]
    series = clustered_distinct(stmts, "stmt_snapshots", key, [*key, "member", "ts", *counters])
    deltas = with_interval_deltas(series, [*key, "member"], counters)
    weeks = deltas.groupBy(*key, F.date_trunc("WEEK", "ts").cast("date").alias("week")).agg(
        F.sum("num_executions").alias("executions"), F.sum("stmt_exec_time").alias("time")).where("executions > 0")
    before = Window.partitionBy(*key).orderBy("week")
    pairs = weeks.select("*", *[F.lag(c).over(before).alias(f"prev_{c}") for c in ("week", "executions", "time")])
    slower = wide("time") * wide("prev_executions") >= wide("prev_time") * wide("executions") * factor
    return pairs.where((F.date_add("prev_week", 7) == F.col("week")) & (F.col("prev_time") > 0) & slower).select(
        *key, "week", "executions", (F.col("time") / F.col("executions")).alias("mean_ms"),
        (F.col("prev_time") / F.col("prev_executions")).alias("prev_mean_ms"))
