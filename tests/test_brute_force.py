"""Jobs without a SQL statement of their result, checked against plain pandas computations."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetscope.operators.audit import RUN_KEY
from fleetscope.plans import audit, profiling, statements


def _table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def test_quantile_counts_are_exact(spark, odd_dir):
    values = _table(odd_dir, "stmt_snapshots")["num_executions"].dropna()
    rows = profiling.quantile_profile(spark, odd_dir).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, len(rows) + 1))
    assert [r.boundary for r in rows] == sorted(r.boundary for r in rows)
    for r in rows:
        assert r.at_or_below == int((values <= r.boundary).sum())
    assert rows[-1].at_or_below == len(values)


def test_distinct_estimate_is_close_to_exact(spark, sf_dir):
    stmts = _table(sf_dir, "stmt_snapshots")
    exact = stmts.dropna(subset=["stmt_text"]).groupby("hostname")["stmt_text"].nunique()
    got = {r.hostname: r.texts for r in profiling.distinct_statement_estimate(spark, sf_dir).collect()}
    for host, n in exact.items():
        assert abs(got[host] - n) <= max(2, 0.05 * n), (host, got[host], n)


def test_time_breakdown_picks_the_busiest_statement_at_the_latest_snapshot(spark, sf_dir):
    stmts = _table(sf_dir, "stmt_snapshots").drop_duplicates(["hostname", "member", "ts", "executable_id"])
    latest = stmts[stmts["ts"] == stmts.groupby("hostname")["ts"].transform("max")]
    busiest = latest.groupby("hostname")["stmt_exec_time"].max()
    rows = statements.time_breakdown(spark, sf_dir).collect()
    picked = {}
    for r in rows:
        picked.setdefault(r.hostname, set()).add((r.ts, r.executable_id))
    assert set(picked) == set(busiest.index)
    for host, choice in picked.items():
        assert len(choice) == 1
        ts, exe = next(iter(choice))
        row = latest[(latest["hostname"] == host) & (latest["executable_id"] == exe)]
        assert row["stmt_exec_time"].max() == busiest[host]


def test_line_numbers_are_consecutive_per_file(spark, odd_dir):
    got = audit.audit_line_numbers(spark, odd_dir).toPandas()
    assert len(got)
    for _, grp in got.groupby(["server_name", "instance_name", "audit_runtime", "file_name"]):
        ordered = grp.sort_values("line_no")
        assert ordered["number"].tolist() == list(range(1, len(ordered) + 1))


def test_run_ledger_balances_and_counts_lines(spark, odd_dir):
    ledger = audit.audit_run_ledger(spark, odd_dir).toPandas()
    assert ledger["balanced"].all()
    lines = _table(odd_dir, "audit_lines").drop_duplicates(
        ["server_name", "instance_name", "audit_runtime", "file_name", "line_no"])
    cats = set(_table(odd_dir, "audit_categories")["delfilenaam"])
    per_file = lines[lines["file_name"].isin(cats)].groupby(
        ["server_name", "instance_name", "audit_runtime", "file_name"]).size()
    got = ledger.set_index(["server_name", "instance_name", "audit_runtime", "file_name"])["lines_read"]
    assert got.sort_index().tolist() == per_file.sort_index().tolist()


def test_replay_gives_the_records_of_a_single_load(spark, sf_dir):
    replay = sorted(map(tuple, audit.audit_run_replay(spark, sf_dir).collect()))
    once = sorted(map(tuple, audit.audit_records(spark, sf_dir).groupBy(*RUN_KEY)
                      .agg(F.count(F.lit(1)).cast("bigint")).collect()))
    assert replay == once


def test_argument_shredding_matches_python_xml_parser(spark, odd_dir):
    import xml.etree.ElementTree as ET

    stmts = _table(odd_dir, "stmt_snapshots").dropna(subset=["max_coord_stmt_exec_time_args"])
    want = set()
    for r in stmts.drop_duplicates(["hostname", "member", "ts", "executable_id"]).itertuples(index=False):
        root = ET.fromstring(r.max_coord_stmt_exec_time_args)
        for arg in root:
            fields = {child.tag.split("}")[-1]: child.text for child in arg}
            want.add((r.hostname, r.member, r.ts.to_pydatetime(), r.executable_id,
                      int(fields["stmt_value_index"]), fields.get("stmt_value_type"),
                      fields.get("stmt_value_data") or ""))
    got = {(r.hostname, r.member, r.ts, r.executable_id, r.stmt_value_index, r.stmt_value_type,
            r.stmt_value_data or "")
           for r in statements.slowest_execution_args(spark, odd_dir).collect()}
    assert want and got == want


def test_landed_minus_removed_equals_promoted(spark, odd_dir):
    landed = {tuple(r[:3]): r[3] for r in audit.audit_category_load(spark, odd_dir)
              .groupBy(*RUN_KEY).agg(F.sum("records")).collect()}
    removed = {tuple(r[:3]): r[3] for r in audit.audit_row_filter_counts(spark, odd_dir)
               .groupBy(*RUN_KEY).agg(F.sum("removed")).collect()}
    promoted = {tuple(r[:3]): r[3] for r in audit.audit_records(spark, odd_dir)
                .groupBy(*RUN_KEY).agg(F.count(F.lit(1))).collect()}
    assert landed
    for run, n in landed.items():
        assert n - removed.get(run, 0) == promoted.get(run, 0), run


def test_join_profile_counts_values_over_joined_rows(spark, small_dir):
    from fleetscope.plans.profiling import join_profile

    line, part, supplier, orders = (_table(small_dir, t) for t in ("lineitem", "part", "supplier", "orders"))
    joined = (line.merge(part, left_on="l_partkey", right_on="p_partkey").merge(supplier, left_on="l_suppkey", right_on="s_suppkey")
              .merge(orders, left_on="l_orderkey", right_on="o_orderkey"))
    got = {r.column_name: tuple(r)[1:] for r in join_profile(spark, small_dir).collect()}
    columns = [*part.columns, *supplier.columns, *orders.columns]
    assert set(got) == {*columns, "s_nationkey,p_type"} and len(joined)
    for c in columns:
        counts = joined[c].value_counts()
        assert got[c] == (len(joined), int(joined[c].isna().sum()), len(counts), int(counts.iloc[0])), c
    assert got["s_nationkey,p_type"][2] == len(joined[["s_nationkey", "p_type"]].drop_duplicates())


def test_archive_round_trips_every_run_in_line_order(spark, odd_dir):
    import glob
    import gzip

    from fleetscope.session import run_folder
    from fleetscope.sources.tables import read_table

    batch = audit.archive_lines(read_table(spark, odd_dir, "audit_lines"))
    path = f"{run_folder(spark, 'archive-test')}/archive"
    audit.write_archive(spark, batch, path)
    want = {}
    for r in batch.orderBy("file_name", "line_no").collect():
        want.setdefault((r.server_name, r.instance_name, r.audit_runtime), []).append(r.text)
    folders = sorted(glob.glob(f"{path}/run_day=*/server_name=*/instance_name=*/run_id=*"))
    assert len(folders) == len(want)
    got = []
    for folder in folders:
        text = ""
        for part in sorted(glob.glob(f"{folder}/part-*")):
            with gzip.open(part, "rt", encoding="utf-8", newline="") as fh:
                text += fh.read()
        got.append(text.split("\n")[:-1])
    assert sorted(got) == sorted(want.values())


def test_archive_of_many_small_runs_starts_no_process_per_file(spark, tmp_path):
    """The files are those that Spark's own writer makes, but Hadoop's file system isn't asked to make each of them."""
    import gzip

    # Made-up runs, with names that need escaping in folders, a missing text and an empty server name.
    rows = spark.range(400).selectExpr(
        "CASE id % 4 WHEN 0 THEN 'a:b/c=1%' WHEN 1 THEN '' ELSE 'host [é]' END AS server_name", "'db 1' AS instance_name",
        "timestamp_ntz'2026-02-01 00:00:00' + make_dt_interval(0, 0, 0, id % 40) AS audit_runtime", "'x.del' AS file_name", "id AS line_no",
        "IF(id = 7, NULL, concat('line ', id)) AS text")

    def files(path):
        return {str(f.parent.relative_to(path)): gzip.decompress(f.read_bytes()) for f in path.glob("*/*/*/*/part-*.gz")}

    made = tmp_path / "archive"
    audit.write_archive(spark, rows, str(made))
    assert not list(made.rglob("*.crc"))  # Hadoop's file system puts one beside each file
    first = files(made)
    audit.write_archive(spark, rows, str(made))  # an archive that exists is replaced by Spark's writer
    assert files(made) == first and len(first) == 40


def test_slow_statement_arguments_joined_in_index_order(spark, odd_dir):
    import xml.etree.ElementTree as ET

    stmts = _table(odd_dir, "stmt_snapshots").dropna(subset=["max_coord_stmt_exec_time_args"])
    slow = stmts[stmts["max_coord_stmt_exec_time"] >= 100_000]
    want = set()
    for r in slow.drop_duplicates(["hostname", "member", "ts", "executable_id"]).itertuples(index=False):
        args = []
        for arg in ET.fromstring(r.max_coord_stmt_exec_time_args):
            fields = {child.tag.split("}")[-1]: child.text or "" for child in arg}
            args.append((int(fields["stmt_value_index"]), fields.get("stmt_value_data", "")))
        want.add((r.hostname, r.executable_id, r.ts.to_pydatetime(), int(r.max_coord_stmt_exec_time),
                  ", ".join(d for _, d in sorted(args))))
    got = {(r.hostname, r.executable_id, r.ts, r.max_time, r.args or "")
           for r in statements.slow_statement_args(spark, odd_dir).collect()}
    assert want and got == want


def test_category_load_routes_by_catalog(spark, odd_dir):
    cats = _table(odd_dir, "audit_categories").set_index("dsi_tabnaam")
    rows = audit.audit_category_load(spark, odd_dir).collect()
    assert rows
    for r in rows:
        lobs = int(cats.loc[r.landing_table, "contains_lobs"]) == 1
        assert r.mode == ("upsert" if lobs else "append")
        assert r.records > 0


def test_field_count_of_a_record_cut_off_behind_a_comma(spark):
    from fleetscope.operators import audit

    # Made-up audit lines: open quotes that end in a comma, and closed ones.
    texts = {'a,"x,': 2, 'a,"x': 2, 'a,"x,"': 2, 'a,"x",': 3, "a,b,": 3, ",": 2}
    rows = [("s", "i", "v", f"f{k}", 1, t) for k, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "server_name string, instance_name string, instance_version string, file_name string, line_no long, line string")
    got = audit.assemble_records(lines.selectExpr("*", "timestamp_ntz'2026-02-01' AS audit_runtime"))
    assert {r.text: r.field_count for r in got.collect()} == texts
