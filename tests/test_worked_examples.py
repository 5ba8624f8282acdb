"""Reports over small made-up rows, against results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.functions.sql import register
from fleetscope.operators.deltas import table_delta
from fleetscope.operators.diagnosis import table_statements
from fleetscope.operators.profiling import join_profile
from fleetscope.operators.traces import READS, TIMES, trace_rollup
from fleetscope.sources.tables import read_table


def test_rollup_counts_activities_that_have_not_finished(spark):
    costs = [*TIMES, *READS]
    # Two statements: one ran twice and finished once, the other has only just begun. One activity lacks its statement.
    rows = [("statement", 1, b"a", "select 1", None), ("statement", 2, b"a", "select 1", None), ("statement", 3, b"b", "select 2", None),
            ("statement", 3, b"b", "select 2", None), ("activity", 1, None, None, 7), ("activity", 1, None, None, 7), ("activity", 9, None, None, 99)]
    records = spark.createDataFrame(rows, "kind string, activity_id long, executable_id binary, stmt_text string, cost long").select(
        "*", F.lit("host").alias("hostname"), F.lit("app").alias("appl_id"), F.lit(1).alias("uow_id"), F.lit("x").alias("appl_name"),
        F.lit(None).cast("timestamp_ntz").alias("time_completed"), F.lit(None).cast("binary").alias("section_actuals"),
        *[F.col("cost").alias(c) for c in costs])
    got = {bytes(r.executable_id): (r.stmt_text, r.activities, *[r[c] for c in costs]) for r in trace_rollup(records).collect()}
    assert got == {b"a": ("select 1", 2, *[7] * len(costs)), b"b": ("select 2", 1, *[None] * len(costs))}


def test_growth_since_a_baseline_without_some_counters(spark):
    top = 2**63 - 1
    # table: (baseline, current); a table without a baseline has none at all.
    tables = {"grown": (10, 25), "wrapped": (top - 5, 3), "no counter then": (None, 25), "no counter now": (10, None), "new": ((), 25)}
    rows = [(name, day, value) for name, values in tables.items() for day, value in zip((1, 20), values) if value != ()]
    snapshots = spark.createDataFrame(rows, "tabname string, day int, n long").select(
        F.lit("host").alias("hostname"), F.lit(0).alias("member"), F.lit("S").alias("tabschema"), "tabname", F.lit(None).cast("int").alias("data_partition_id"),
        F.make_timestamp_ntz(F.lit(2026), F.lit(2), "day", F.lit(0), F.lit(0), F.lit(0)).alias("ts"), F.col("n").alias("rows_read"))
    got = table_delta(snapshots, "2026-02-10", "2026-02-28", counters=["rows_read"]).collect()
    assert {r.tabname: r.rows_read for r in got} == {"grown": 15, "wrapped": 8, "no counter then": None, "no counter now": None, "new": 25}


def test_join_profile_of_dimensions_with_repeated_and_missing_keys(spark, tmp_path):
    colours = spark.createDataFrame([(1, "red"), (1, None), (2, "red"), (3, "blue")], "c int, colour string")
    sizes = spark.createDataFrame([(1, 0.0), (2, -0.0), (2, None)], "s int, size double")
    fact = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 9), (None, 1)], "fc int, fs int")
    # Joined: red 0, null 0, red -0, red null, null -0, null null, red -0, red null.
    got = {r[0]: tuple(r)[1:] for r in join_profile(
        fact, [(colours, "fc", "c"), (sizes, "fs", "s")], str(tmp_path), [["size", "colour"]]).collect()}
    assert got == {"c": (8, 0, 2, 6), "colour": (8, 3, 1, 5), "s": (8, 0, 2, 6), "size": (8, 3, 1, 5), "size,colour": (8, 1, 3, 3)}


def test_delta_rules_in_sql(spark, odd_dir):
    snapshots = read_table(spark, odd_dir, "table_snapshots")
    register(spark, snapshots)
    times = ("2026-02-15 00:00:00", "2026-03-01 00:00:00")
    got = spark.sql("SELECT * FROM table_delta(TIMESTAMP_NTZ '{}', TIMESTAMP_NTZ '{}')".format(*times))
    assert sorted(map(str, got.distinct().collect())) == sorted(map(str, table_delta(snapshots, *times).distinct().collect()))
    values = spark.sql("SELECT metric_delta(5, 9, false), metric_delta(5, 9223372036854775800, true), metric_delta(5, null, true), restart_delta(5, 9), restart_delta(9, 5)")
    assert tuple(values.first()) == (5, 12, None, 5, 4)


def test_statements_name_tables_as_whole_words(spark):
    # name of a made-up table: texts that name it, and texts that don't
    cases = {("APP", "Orders"): (["select * from app.orders", "(APP.ORDERS)", "'app.orders'", "x.app.orders"], ["app.orders_2", "myapp.orders", "app . orders", "orders"]),
             ("A B", "$x\\\\E"): (["from a b.$X\\\\e,"], ["a b.$xe"]), ("$", "#"): (["select $.# "], ["$#"])}
    tables = spark.createDataFrame([("host", f"{schema}  ", name) for schema, name in cases], "hostname string, tabschema string, tabname string")
    texts = [text for hits, misses in cases.values() for text in [*hits, *misses]]
    rows = [("host", 0, text.encode(), text, 5) for text in texts]
    statements = spark.createDataFrame(rows, "hostname string, member int, executable_id binary, stmt_text string, rows_read long").selectExpr(
        "*", "timestamp_ntz'2026-02-01' AS ts")
    got = table_statements(tables, statements).collect()
    assert {(r.tabschema, r.tabname, bytes(r.executable_id).decode()) for r in got} == {
        (*table, text) for table, (hits, _) in cases.items() for text in hits}
    assert {r.share_pct for r in got} == {25.0, 100.0}
