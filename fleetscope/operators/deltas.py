"""Counter deltas: baselines, baseline-to-current deltas and interval deltas.

* ``baseline_at`` captures each entity's counters as of a time;
* ``table_delta`` compares the current snapshot with a baseline, using the wrap rule
  of ``functions.deltas.metric_delta`` (entities new since the baseline keep their
  full value; vanished ones drop out);
* ``interval_deltas`` differences every consecutive pair of snapshots of a series,
  with the restart rule, and adds per-second rates.

Daily and fleet reports aggregate interval deltas; their aggregates combine partially
before the shuffle, so a host with a large share of the rows does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.deltas import metric_delta
from fleetscope.functions.numeric import idiv, trunc_div, wide
from fleetscope.operators.kpis import ASYNC_READS, PHYSICAL_READS, read_efficiency, sync_read_pct
from fleetscope.operators.series import (
    SERIES_KEYS,
    clustered_distinct,
    distinct_rows,
    elapsed_seconds,
    timestamp_seconds,
    top_k,
    with_interval_deltas,
)

TABLE_ENTITY = SERIES_KEYS["table_snapshots"]
#: The eight table counters a baseline keeps.
BASELINE_COUNTERS = ["table_scans", "rows_read", "rows_inserted", "rows_updated", "rows_deleted",
                     "overflow_accesses", "overflow_creates", "page_reorgs"]


def baseline_at(tab: DataFrame, as_of, keys=TABLE_ENTITY, counters=BASELINE_COUNTERS) -> DataFrame:
    """Each entity's counters at its latest snapshot not after ``as_of``.

    Entities without such a snapshot are absent; an empty result is a valid (reset)
    baseline. Null partition ids group together.
    """
    cols = list(counters)
    picked = (tab.filter(F.col("ts") <= F.lit(as_of).cast("timestamp_ntz"))
              .groupBy(*keys)
              .agg(F.max_by(F.struct(F.col("ts").alias("baseline_timestamp"), *cols), "ts").alias("b")))
    return picked.select(*keys, "b.baseline_timestamp", *[f"b.{c}" for c in cols])


def _snapshot_at(tab: DataFrame, times: DataFrame, ts_col: str) -> DataFrame:
    return tab.join(times, ["hostname", "member"]).filter(F.col("ts") == F.col(ts_col)).drop(
        *[c for c in times.columns if c not in ("hostname", "member")])


def table_delta(tab: DataFrame, baseline_time, current_time, keys=TABLE_ENTITY,
                counters=BASELINE_COUNTERS) -> DataFrame:
    """Counter growth per entity between a baseline snapshot and a current snapshot.

    Per host and member, the baseline snapshot is the latest not after
    ``baseline_time`` and the current one the latest not after ``current_time``.
    Entities of the current snapshot are left-joined to the baseline on their key
    (null partition ids equal). The per-member snapshot times are one row per member,
    so the join back to the rows is broadcast at run time.
    """
    cols = ["hostname", "member", *[k for k in keys if k not in ("hostname", "member")], "ts", *counters]
    rows = distinct_rows(tab.filter(F.col("ts") <= F.lit(current_time).cast("timestamp_ntz")),
                         "table_snapshots", cols)
    b_time = F.lit(baseline_time).cast("timestamp_ntz")
    times = rows.groupBy("hostname", "member").agg(
        F.max(F.when(F.col("ts") <= b_time, F.col("ts"))).alias("b_ts"), F.max("ts").alias("c_ts"))
    cur = _snapshot_at(rows, times, "c_ts")
    base = _snapshot_at(rows, times, "b_ts").select(
        *[F.col(k).alias(f"b_{k}") for k in keys], F.col("ts").alias("baseline_ts"),
        *[F.col(c).alias(f"b_{c}") for c in counters])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"b_{k}"))
        cond = c if cond is None else cond & c
    joined = cur.join(base, cond, "left")
    return joined.select(*keys, "baseline_ts", F.col("ts").alias("current_ts"),
                         *[metric_delta(c, f"b_{c}", F.col("baseline_ts").isNotNull()).alias(c) for c in counters])


INTERVAL_COUNTERS = ["rows_read", "rows_inserted", "rows_updated", "rows_deleted", "table_scans"]


def interval_deltas(tab: DataFrame, counters=INTERVAL_COUNTERS, rate_of: str = "rows_read") -> DataFrame:
    """Deltas of every consecutive pair of table snapshots, with the per-second rate of one counter.

    A fall of a counter is a restart (delta = current value); first rows of a series
    give no delta. ``interval_seconds`` is truncated to whole seconds and the rate is
    an integer division, null for a zero interval.
    """
    cols = [*TABLE_ENTITY, "ts", *counters]
    series = clustered_distinct(tab, "table_snapshots", columns=cols)
    deltas = with_interval_deltas(series, TABLE_ENTITY, counters)
    out = deltas.filter(F.col("prev_ts").isNotNull())
    out = out.withColumn("interval_seconds", timestamp_seconds("prev_ts", "ts"))
    return out.select(*TABLE_ENTITY, "prev_ts", "ts", "interval_seconds", *counters,
                      idiv(rate_of, "interval_seconds").alias(f"{rate_of}_per_sec"))


def client_idle_ratio(db: DataFrame) -> DataFrame:
    """Client idle wait not explained by idle connections, relative to request time, per interval.

    ``(delta idle wait - idle_connections * seconds * 1000) / delta request time``,
    with the idle connections of the later snapshot; null when no request time passed.
    """
    cols = ["hostname", "member", "ts", "client_idle_wait_time", "total_rqst_time", "idle_connections"]
    series = clustered_distinct(db, "db_snapshots", columns=cols)
    deltas = with_interval_deltas(series, ["hostname", "member"],
                                  ["client_idle_wait_time", "total_rqst_time"])
    out = deltas.filter(F.col("prev_ts").isNotNull())
    secs = elapsed_seconds("prev_ts", "ts")
    ratio = F.when(F.col("total_rqst_time") != 0,
                   (F.col("client_idle_wait_time").cast("double")
                    - F.col("idle_connections").cast("double") * secs * 1000.0)
                   / F.col("total_rqst_time").cast("double"))
    return out.select("hostname", "member", "ts", ratio.alias("ratio"))


HEALTH_COUNTERS = ["rows_read", "rows_returned", *ASYNC_READS, *PHYSICAL_READS, "total_wait_time",
                   "total_rqst_time", "pkg_cache_inserts", "pkg_cache_lookups"]


def host_health_daily(db: DataFrame) -> DataFrame:
    """Daily health per host from interval deltas summed over its members.

    Read efficiency, synchronous read percentage, request wait share and package
    cache hit ratio, each computed on the day's summed deltas. A delta belongs to the
    day of its later snapshot; days without deltas are absent.
    """
    cols = ["hostname", "member", "ts", *HEALTH_COUNTERS]
    series = clustered_distinct(db, "db_snapshots", columns=cols)
    deltas = with_interval_deltas(series, ["hostname", "member"], HEALTH_COUNTERS)
    daily = (deltas.filter(F.col("prev_ts").isNotNull())
             .groupBy("hostname", F.to_date("ts").alias("day"))
             .agg(*[F.sum(wide(c)).alias(c) for c in HEALTH_COUNTERS]))
    look = F.col("pkg_cache_lookups")
    return daily.select(
        "hostname", "day",
        read_efficiency("rows_read", "rows_returned").alias("iref"),
        sync_read_pct(ASYNC_READS, PHYSICAL_READS).alias("srp"),
        idiv(F.col("total_wait_time") * 100, "total_rqst_time").alias("wait_pct"),
        F.when(look != 0, trunc_div((look - F.col("pkg_cache_inserts")) * 100, look, 2, 10)).alias("pkg_hit"))


def fleet_top_tables(tab: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` tables of the fleet with most rows read (summed interval deltas).

    Deltas are summed per day, host, right-trimmed schema and table over members and
    partitions; the per-day ranking keeps at most ``k`` rows per day and task before
    its shuffle.
    """
    cols = [*TABLE_ENTITY, "ts", "rows_read"]
    series = clustered_distinct(tab, "table_snapshots", columns=cols)
    deltas = with_interval_deltas(series, TABLE_ENTITY, ["rows_read"])
    daily = (deltas.filter(F.col("prev_ts").isNotNull())
             .groupBy(F.to_date("ts").alias("day"), "hostname", F.rtrim("tabschema").alias("tabschema"),
                      "tabname")
             .agg(F.sum(wide("rows_read")).cast("bigint").alias("rows_read")))
    ranked = top_k(daily, ["day"], [F.col("rows_read").desc_nulls_last(), F.col("hostname").asc(),
                                    F.col("tabschema").asc(), F.col("tabname").asc()], k)
    return ranked.select("day", "rnk", "hostname", "tabschema", "tabname", "rows_read")


def _interval_rows(df: DataFrame, family: str, counters) -> DataFrame:
    """Interval deltas of ``counters`` for every consecutive pair of a family's snapshots."""
    series_key = SERIES_KEYS[family]
    cols = [*series_key, "ts", *counters]
    series = clustered_distinct(df, family, columns=cols)
    out = with_interval_deltas(series, series_key, counters).filter(F.col("prev_ts").isNotNull())
    return out.withColumn("interval_seconds", timestamp_seconds("prev_ts", "ts"))


def transaction_rate(db: DataFrame) -> DataFrame:
    """Commits and rollbacks per member and interval, per second and as a rollback share.

    Rates are integer divisions by the whole seconds of the interval (null for a zero
    interval); ``rollback_pct`` is rollbacks * 100 div all transactions, null when none.
    """
    out = _interval_rows(db, "db_snapshots", ["total_app_commits", "total_app_rollbacks"])
    both = wide("total_app_commits") + wide("total_app_rollbacks")
    return out.select(
        "hostname", "member", "prev_ts", "ts", "interval_seconds",
        F.col("total_app_commits").alias("commits"), F.col("total_app_rollbacks").alias("rollbacks"),
        idiv("total_app_commits", "interval_seconds").alias("commits_per_sec"),
        idiv("total_app_rollbacks", "interval_seconds").alias("rollbacks_per_sec"),
        idiv(wide("total_app_rollbacks") * 100, both).alias("rollback_pct"))


PAGE_CLEANER_COUNTERS = ["pool_lsn_gap_clns", "pool_drty_pg_steal_clns", "pool_drty_pg_thrsh_clns"]


def page_cleaner_triggers(bp: DataFrame) -> DataFrame:
    """Per buffer pool and interval, what triggered the page cleaners, and the share of dirty-page steals.

    Steals (an agent needing a clean page and finding none) mean the cleaners fall
    behind; ``steal_pct`` is steals * 100 div all triggers, null when there were none.
    """
    out = _interval_rows(bp, "bufferpool_snapshots", PAGE_CLEANER_COUNTERS)
    total = wide("pool_lsn_gap_clns") + wide("pool_drty_pg_steal_clns") + wide("pool_drty_pg_thrsh_clns")
    return out.select(
        "hostname", "member", "bp_name", "prev_ts", "ts", "interval_seconds",
        F.col("pool_lsn_gap_clns").alias("lsn_gap_triggers"),
        F.col("pool_drty_pg_steal_clns").alias("steal_triggers"),
        F.col("pool_drty_pg_thrsh_clns").alias("threshold_triggers"),
        idiv(wide("pool_drty_pg_steal_clns") * 100, total).alias("steal_pct"))
