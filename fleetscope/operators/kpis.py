"""Health indicators of database members, from database and table snapshots.

Indicators are computed per snapshot row on cumulative counters, or on interval
deltas when fed the output of ``operators.deltas``. Quality bands follow the usual
rules of thumb; an edge value belongs to the lower-numbered range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.numeric import idiv, real_div, trunc_div, wide, wide_sum
from fleetscope.operators.series import distinct_rows, top_k

DB_KEY = ["hostname", "ts", "member"]

#: Read-efficiency bands: (upper bound inclusive, label); above the last, 'very bad'.
READ_EFFICIENCY_BANDS = [(10, "very good"), (100, "potentially acceptable"), (1000, "poor")]
#: Synchronous-read bands: (lower bound exclusive, label), else 'work to do'.
SRP_OLTP_BANDS = [(90, "excellent"), (80, "good"), (50, "marginal")]
SRP_DWH_BANDS = [(50, "excellent"), (25, "good")]


def read_efficiency(rows_read, rows_returned):
    """Rows read per row returned, truncated to 5 decimals; -1 when nothing was returned."""
    ret = F.col(rows_returned) if isinstance(rows_returned, str) else rows_returned
    return F.when(ret == 0, F.lit(-1).cast("decimal(25,5)")) \
        .otherwise(trunc_div(rows_read, ret, 5, 25))


def read_efficiency_band(iref):
    c = F.col(iref) if isinstance(iref, str) else iref
    band = F.when((c >= 0) & (c <= READ_EFFICIENCY_BANDS[0][0]), READ_EFFICIENCY_BANDS[0][1])
    for edge, label in READ_EFFICIENCY_BANDS[1:]:
        band = band.when((c >= 0) & (c <= edge), label)
    return band.when(c > READ_EFFICIENCY_BANDS[-1][0], "very bad")


def sync_read_pct(async_cols, physical_cols):
    """``100 - async * 100 div (physical + 1)`` with widened integers."""
    return (F.lit(100) - idiv(wide_sum(*async_cols) * 100, wide_sum(*physical_cols) + 1)).cast("bigint")


def _band_above(c, bands, default="work to do"):
    expr = None
    for edge, label in bands:
        expr = F.when(c > edge, label) if expr is None else expr.when(c > edge, label)
    return expr.otherwise(default)


def _db(raw_db: DataFrame, columns) -> DataFrame:
    return distinct_rows(raw_db.select(*DB_KEY, *columns), "db_snapshots")


def index_read_efficiency(raw_db: DataFrame) -> DataFrame:
    """Rows read per row returned per member and snapshot, with its quality band."""
    db = _db(raw_db, ["rows_read", "rows_returned"])
    out = db.withColumn("iref", read_efficiency("rows_read", "rows_returned"))
    return out.withColumn("band", read_efficiency_band("iref"))


ASYNC_READS = ["pool_async_data_reads", "pool_async_index_reads", "pool_async_col_reads"]
PHYSICAL_READS = ["pool_data_p_reads", "pool_index_p_reads", "pool_col_p_reads"]


def sync_read_percentage(raw_db: DataFrame) -> DataFrame:
    """Synchronous read percentage over data, index and column pages, with both bands."""
    db = _db(raw_db, ASYNC_READS + PHYSICAL_READS)
    srp = sync_read_pct(ASYNC_READS, PHYSICAL_READS)
    return db.select(*DB_KEY, srp.alias("srp")) \
        .withColumn("oltp_band", _band_above(F.col("srp"), SRP_OLTP_BANDS)) \
        .withColumn("dwh_band", _band_above(F.col("srp"), SRP_DWH_BANDS))


def table_reads_per_transaction(raw_tab: DataFrame, raw_db: DataFrame, k: int = 15) -> DataFrame:
    """Per host snapshot, the ``k`` tables with most rows read, with reads per transaction."""
    tab = distinct_rows(raw_tab, "table_snapshots",
                        ["hostname", "ts", "member", "tabschema", "tabname", "data_partition_id",
                         "rows_read"])
    db = _db(raw_db, ["total_app_commits", "total_app_rollbacks"])
    db = db.select(*DB_KEY, (F.col("total_app_commits") + F.col("total_app_rollbacks")).alias("transactions"))
    joined = tab.join(db, DB_KEY)
    joined = joined.withColumn("reads_per_tx", idiv("rows_read", F.col("transactions") + 1))
    ranked = top_k(joined, ["hostname", "ts"],
                   [F.col("rows_read").desc_nulls_last(), F.col("member").asc(), F.col("tabschema").asc(),
                    F.col("tabname").asc(), F.col("data_partition_id").asc_nulls_first()], k)
    return ranked.select("hostname", "ts", "member", "tabschema", "tabname", "data_partition_id",
                         "rows_read", "transactions", "reads_per_tx", "rnk")


def overflow_candidates(raw_tab: DataFrame, k: int = 20, threshold: int = 3) -> DataFrame:
    """Per host snapshot, the tables with the highest share of overflow accesses."""
    tab = distinct_rows(raw_tab, "table_snapshots",
                        ["hostname", "ts", "member", "tabschema", "tabname", "data_partition_id",
                         "overflow_accesses", "rows_read"])
    tab = tab.withColumn("ovf_pct", idiv(wide("overflow_accesses") * 100, wide("rows_read") + 1))
    ranked = top_k(tab, ["hostname", "ts"],
                   [F.col("ovf_pct").desc_nulls_last(), F.col("member").asc(), F.col("tabschema").asc(),
                    F.col("tabname").asc(), F.col("data_partition_id").asc_nulls_first()], k)
    return ranked.select("hostname", "ts", "rnk", "member",
                         F.substring("tabschema", 1, 20).alias("tabschema"),
                         F.substring("tabname", 1, 30).alias("tabname"),
                         "data_partition_id", "ovf_pct", (F.col("ovf_pct") > threshold).alias("reorg"))


def wait_ratio(raw_db: DataFrame, fine_below: int = 25, problem_above: int = 40) -> DataFrame:
    """Share of request and activity time spent waiting (integer percentages)."""
    db = _db(raw_db, ["total_wait_time", "total_rqst_time", "total_act_wait_time", "total_act_time"])
    out = db.select(*DB_KEY,
                    idiv(wide("total_wait_time") * 100, "total_rqst_time").alias("rqst_wait_pct"),
                    idiv(wide("total_act_wait_time") * 100, "total_act_time").alias("act_wait_pct"))
    return out.withColumn("fine", F.col("rqst_wait_pct") < fine_below) \
              .withColumn("problem", F.col("rqst_wait_pct") > problem_above)


WAIT_COMPONENTS = ["pool_read_time", "log_disk_wait_time", "lock_wait_time"]


def wait_breakdown(raw_db: DataFrame, components=WAIT_COMPONENTS) -> DataFrame:
    """One row per member, snapshot and wait component, with its share of all wait time."""
    db = _db(raw_db, ["total_wait_time", *components])
    long = db.unpivot(DB_KEY + ["total_wait_time"], list(components), "component", "wait_time")
    return long.select(*DB_KEY, "component", "wait_time",
                       idiv(wide("wait_time") * 100, "total_wait_time").alias("pct"))


def log_write_latency(raw_db: DataFrame) -> DataFrame:
    """Average log write time per log write I/O, as a real number."""
    db = _db(raw_db, ["log_write_time", "num_log_write_io"])
    return db.select(*DB_KEY, real_div("log_write_time", "num_log_write_io").alias("latency_ms"))


def sort_health(raw_db: DataFrame) -> DataFrame:
    """Sort heap use, overflow percentage and sort I/O time."""
    cols = ["sort_heap_allocated", "sort_heap_top", "sort_shrheap_top", "total_sorts", "sort_overflows"]
    db = _db(raw_db, cols + ["total_section_sort_time", "total_section_sort_proc_time"])
    return db.select(*DB_KEY, *cols,
                     idiv(wide("sort_overflows") * 100, "total_sorts").alias("overflow_pct"),
                     (F.col("total_section_sort_time") - F.col("total_section_sort_proc_time"))
                     .alias("sort_io_time"))


def cache_hit_ratio(raw_db: DataFrame) -> DataFrame:
    """Package-cache hit fraction ``1 - inserts/lookups``, truncated to 3 decimals."""
    db = _db(raw_db, ["pkg_cache_inserts", "pkg_cache_lookups"])
    return db.select(*DB_KEY, trunc_div(wide("pkg_cache_lookups") - wide("pkg_cache_inserts"),
                                        "pkg_cache_lookups", 3, 10).alias("hit"))


def spill_ratio(raw_db: DataFrame) -> DataFrame:
    """Share of sorts, hash joins and hash group-bys that overflowed."""
    ops = ["total_sorts", "total_hash_joins", "total_hash_grpbys"]
    ovf = ["sort_overflows", "hash_join_overflows", "hash_grpby_overflows"]
    db = _db(raw_db, ops + ovf)
    out = db.select(*DB_KEY, wide_sum(*ops).alias("operations"), wide_sum(*ovf).alias("overflows"))
    return out.select(*DB_KEY, F.col("operations").cast("bigint").alias("operations"),
                      F.col("overflows").cast("bigint").alias("overflows"),
                      idiv(F.col("overflows") * 100, "operations").alias("spill_pct"))


def sort_overflow_percent(raw_db: DataFrame) -> DataFrame:
    """Sort overflow percentage, divide-first (a multiple of 100) and exact."""
    db = _db(raw_db, ["sort_overflows", "total_sorts"])
    sorts = F.col("total_sorts")
    return db.select(
        *DB_KEY,
        F.when(sorts == 0, F.lit(0).cast("bigint"))
        .otherwise(idiv("sort_overflows", sorts) * 100).cast("bigint").alias("overflow_pct"),
        F.when(sorts == 0, F.lit(0).cast("decimal(7,2)"))
        .otherwise(trunc_div(wide("sort_overflows") * 100, sorts, 2, 7)).alias("overflow_pct_exact"))


def compile_share(raw_db: DataFrame) -> DataFrame:
    """Percentage of each member's processing time (request time without waits) that went into compiling."""
    db = _db(raw_db, ["total_rqst_time", "total_wait_time", "total_compile_proc_time"])
    busy = db.withColumn("processing_time", F.col("total_rqst_time") - F.col("total_wait_time"))
    share = F.when(F.col("processing_time") > 0, idiv(wide("total_compile_proc_time") * 100, "processing_time"))
    return busy.select(*DB_KEY, "processing_time", "total_compile_proc_time", share.cast("bigint").alias("compile_pct"))
