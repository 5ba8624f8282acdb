"""Where to look first: gaps in the history, stretches of waiting, and the origins of wrong row estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.numeric import wide
from fleetscope.operators.series import clustered_distinct, timestamp_seconds, with_interval_deltas
from fleetscope.operators.trees import PLAN_KEY

MEMBER = ["hostname", "member"]


def _per_snapshot(rows: DataFrame, family: str) -> DataFrame:
    """Per member and time: the family's rows, its different rows, and those of them that landed over an hour late."""
    everything = [*rows.columns, F.array(*[F.col(c).isNull() for c in rows.columns])]
    each = rows.groupBy(*MEMBER, "ts", "landed_at", F.xxhash64(*everything).alias("a"), F.hash(*everything).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    late = F.col("landed_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    return each.groupBy(*MEMBER, "ts").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("different"), F.count_if(late).alias("late")).withColumn(
        "family", F.lit(family))


def snapshot_completeness(families: dict[str, DataFrame]) -> DataFrame:
    """Per member, day and family: snapshots expected and missing, repeated and late rows, and the longest gap that ends on the day.

    A snapshot is expected of every family at each time at which any of them has one.
    """
    found = reduce(DataFrame.union, [_per_snapshot(rows, name) for name, rows in families.items()])
    one = F.struct("rows", "different", "late")
    snapshots = found.groupBy(*MEMBER, "ts").agg(*[F.first(F.when(F.col("family") == name, one), ignorenulls=True).alias(f"of_{name}") for name in families])
    each = snapshots.select(*MEMBER, "ts", F.explode(F.array(*[
        F.struct(F.lit(name).alias("family"), F.col(f"of_{name}").alias("own")) for name in families])).alias("x")).select(*MEMBER, "ts", "x.*")
    present = F.col("own").isNotNull()
    before = Window.partitionBy(*MEMBER, "family").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("previous", F.last(F.when(present, F.col("ts")), ignorenulls=True).over(before))
    return each.groupBy(*MEMBER, F.to_date("ts").alias("day"), "family").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(~present).alias("missing"),
        F.coalesce(F.sum(F.col("own.rows") - F.col("own.different")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum("own.late"), F.lit(0)).cast("bigint").alias("late_rows"),
        F.max(F.when(present, timestamp_seconds("previous", "ts"))).alias("longest_gap_seconds"))


#: What a member can wait for, the first of equal ones first.
CAUSES = ["pool_read_time", "log_disk_wait_time", "lock_wait_time"]


def wait_incidents(db: DataFrame, percent: int = 40) -> DataFrame:
    """Unbroken stretches in which a member spent over ``percent`` of its request time waiting, with what it mostly waited for."""
    counters = ["total_rqst_time", "total_wait_time", *CAUSES]
    series = clustered_distinct(db, "db_snapshots", columns=[*MEMBER, "ts", *counters])
    intervals = with_interval_deltas(series, MEMBER, counters).where("prev_ts IS NOT NULL")
    bad = F.coalesce((F.col("total_rqst_time") > 0) & (wide("total_wait_time") * 100 > wide("total_rqst_time") * percent), F.lit(False))
    so_far = Window.partitionBy(*MEMBER).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    # Bad intervals with equally many good ones before them follow each other.
    runs = intervals.withColumn("bad", bad).withColumn("good_before", F.sum((~F.col("bad")).cast("int")).over(so_far)).where("bad")
    sums = {c: F.coalesce(F.sum(wide(c)), F.lit(0)) for c in CAUSES}
    found = runs.groupBy(*MEMBER, "good_before").agg(
        F.min("prev_ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("intervals"),
        (F.sum(wide("total_wait_time")).cast("double") * 100 / F.sum(wide("total_rqst_time")).cast("double")).alias("wait_pct"),
        *[total.alias(c) for c, total in sums.items()])
    most = F.greatest(*CAUSES)
    cause = F.coalesce(*[F.when((F.col(c) > 0) & (F.col(c) == most), c) for c in CAUSES])
    return found.select(*MEMBER, "start_ts", "end_ts", "intervals", "wait_pct", cause.alias("main_cause"))


def estimate_error_origins(plans: DataFrame, factor: float = 10) -> DataFrame:
    """Plan operators whose row estimate is at least ``factor`` times off, while no operator that feeds them is."""
    def known(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    rows = plans.where("operator_id IS NOT NULL")
    nodes = rows.groupBy(*PLAN_KEY, "operator_id").agg(
        F.max("operator_type").alias("operator_type"), F.max(known("stream_count")).alias("estimated_rows"), F.max(known("actual_rows")).alias("actual_rows"))
    estimated, actual = (F.when(F.col(c) < 1, 1.0).otherwise(F.col(c)) for c in ("estimated_rows", "actual_rows"))
    off = nodes.withColumn("factor", F.when(estimated >= actual, estimated / actual).otherwise(actual / estimated)).where(F.col("factor") >= factor)
    feeds = rows.where("target_id != operator_id").select(*PLAN_KEY, "operator_id", "target_id").distinct()
    explained = feeds.join(off.select(*PLAN_KEY, "operator_id"), [*PLAN_KEY, "operator_id"], "left_semi").select(*PLAN_KEY, F.col("target_id").alias("operator_id"))
    return off.join(explained, [*PLAN_KEY, "operator_id"], "left_anti")


#: Characters of a word, as a regular expression's character class has them.
WORD = r"\p{L}\p{Nd}_"


def table_statements(tables: DataFrame, statements: DataFrame) -> DataFrame:
    """For every monitored table, the statements of its host that name it, with their rows read and share of those of all that do.

    A name is schema.table in any case, with no letter, digit or underscore next to it. Its words then are whole words of the text, so
    texts and names meet on the longest word of a name, and only these pairs are compared in full.
    """
    known = tables.select("hostname", F.rtrim("tabschema").alias("tabschema"), "tabname").where("tabschema != '' AND tabname != ''").distinct()
    name = F.lower(F.concat_ws(".", "tabschema", "tabname"))
    words = F.array_sort(F.split(name, f"[^{WORD}]+"), lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).when(a < b, -1).when(a > b, 1).otherwise(0))
    known = known.select("*", name.alias("name"), words[0].alias("word"))

    texts = statements.where("stmt_text IS NOT NULL").groupBy("hostname", "executable_id", F.xxhash64("stmt_text").alias("version")).agg(
        F.lower(F.first("stmt_text")).alias("text"))
    # The empty word stands for names without any.
    found = F.array_distinct(F.concat(F.split("text", f"[^{WORD}]+"), F.array(F.lit(""))))
    spelled = F.concat(F.lit(f"(?<![{WORD}])\\Q"), F.replace("name", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit(f"\\E(?![{WORD}])"))
    named = (texts.select("*", F.explode(found).alias("word")).join(known, ["hostname", "word"]).where(F.regexp_like("text", spelled))
             .select("hostname", "tabschema", "tabname", "executable_id").distinct())

    series = ["hostname", "member", "executable_id"]
    rows = clustered_distinct(statements.where("rows_read IS NOT NULL"), "stmt_snapshots", columns=[*series, "ts", "rows_read"])
    read = with_interval_deltas(rows, series, ["rows_read"], first_full=True).groupBy("hostname", "executable_id").agg(F.sum("rows_read").alias("rows_read"))
    each = named.join(read, ["hostname", "executable_id"], "left").withColumn("rows_read", F.coalesce("rows_read", F.lit(0)))
    table = ["hostname", "tabschema", "tabname"]
    totals = each.groupBy(*table).agg(F.sum(wide("rows_read")).cast("double").alias("total"))
    share = F.when(F.col("total") != 0, F.col("rows_read").cast("double") * 100 / F.col("total"))
    return each.join(totals, table).select(*table, "executable_id", "rows_read", share.alias("share_pct"))
