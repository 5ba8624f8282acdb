"""Reports without SQL of their own, against plain Python over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pandas as pd
import pytest

from fleetscope.operators import activity as ops
from fleetscope.operators.side_files import resolve_values
from fleetscope.plans import activity, audit


def _table(folder: str, name: str, kind: str) -> pd.DataFrame:
    table = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return table[table.kind == kind]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_side_file_values_are_put_back(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    files = {(f.hostname, f.instance_name, f.audit_runtime, f.file_name): f.content
             for f in _table(folder, "log_entries", "lob_file").dropna(subset=["instance_name", "audit_runtime"]).itertuples()}
    expected = {}
    for r in _table(folder, "log_entries", "audit").itertuples():
        fields = next(csv.reader([(r.line or "").rstrip("\r")]), [])
        text = fields[13] if len(fields) == 15 else None
        if text:
            name, start, length = text.rstrip("/").rsplit(".", 2)
            content = files.get((r.hostname, r.instance_name, r.audit_runtime, name)) or b""
            value = content[int(start):int(start) + int(length)]
            text = value.decode() if len(value) == int(length) else None
        expected[r.entry_id] = text
    rows = audit.resolve_lobs(spark, folder).select("entry_id", "stmt_text", "value_state").collect()
    assert len(rows) == len(expected)
    assert {r.entry_id: r.stmt_text for r in rows} == expected
    assert any(r.value_state == "resolved" for r in rows)


def test_side_file_values_over_block_borders(spark):
    content = bytes(range(97, 123)) * 30_000
    files = spark.createDataFrame([("h", "i", 1, "big.del", bytearray(content))], "hostname string, instance_name string, audit_runtime int, file_name string, content binary")
    locators = {1: "big.del.0.780000/", 2: "big.del.262140.10/", 3: "big.del.779999.2/", 4: "big.del.5.0/", 5: "big.del.0.-1/", 6: "", 7: None,
                8: "gone.del.0.3/", 9: "big.del.9000000000000000000.9000000000000000000/", 10: "big.del.99999999999999999999.1/"}
    records = spark.createDataFrame([(k, "h", "i", 1, v) for k, v in locators.items()], "entry_id int, hostname string, instance_name string, audit_runtime int, v string")
    found = {r.entry_id: (r.v, r.value_state) for r in resolve_values(records, "v", files).collect()}
    text = content.decode()
    assert found == {1: (text, "resolved"), 2: (text[262140:262150], "resolved"), 3: (None, "missing"), 4: ("", "resolved"), 5: (None, "null"),
                     6: ("", "plain"), 7: (None, "plain"), 8: (None, "missing"), 9: (None, "missing"), 10: (None, "missing")}


def test_latches_name_the_applications_of_their_threads(spark, sf_dir):
    agents = {(a.hostname, a.ts, a.edu_id): a.application_handle for a in _table(sf_dir, "monitor_records", "agent").itertuples()}
    rows = activity.latch_owners(spark, sf_dir).collect()
    latches = _table(sf_dir, "monitor_records", "latch").drop_duplicates()
    assert len(rows) == len(latches) > 0
    for r in rows:
        for edu, found in ((r.holder_edu_id, r.holder_application_handle), (r.waiter_edu_id, r.waiter_application_handle)):
            expected = agents.get((r.hostname, pd.Timestamp(r.ts), edu))
            assert found == (None if pd.isna(expected) else expected)


def test_progress_and_finish_of_a_reorganization(spark):
    schema = ("kind string, hostname string, ts timestamp_ntz, landed_at timestamp_ntz, member smallint, tabschema string, tabname string, data_partition_id int, "
              "reorg_type string, reorg_phase string, reorg_max_phase int, reorg_status string, reorg_completion string, "
              "reorg_phase_start timestamp_ntz, reorg_current_counter bigint, reorg_max_counter bigint")
    start, now = dt.datetime(2026, 2, 1, 10), dt.datetime(2026, 2, 1, 10, 30)

    def row(table, status, current, most):
        return ("reorg", "h", now, now, 0, "APP", table, None, "RECLAIM", "BUILD", 4, status, None, start, current, most)

    rows = [row("A", "STARTED", 1, 3), row("A", "STARTED", 1, 3), row("B", "STARTED", 0, 9), row("C", "PAUSED", 5, 0), row("D", "COMPLETED", 9, 9),
            row("E", "STARTED", 1, 90_000)]
    found = {r.tabname: (r.percent_complete, r.estimated_phase_end) for r in ops.maintenance_progress(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (None if p is None else float(p), end) for k, (p, end) in found.items()} == {
        "A": (33.33, start + dt.timedelta(minutes=90)), "B": (0.0, None), "C": (None, None),
        "E": (0.0, start + dt.timedelta(minutes=3_000_000))}


def test_activities_keep_both_read_ratios(spark, sf_dir):
    rows = activity.activity_metrics(spark, sf_dir).collect()
    assert len(rows) == len(_table(sf_dir, "monitor_records", "activity").drop_duplicates())
    for r in rows:
        read, returned = r.rows_read or 0, r.rows_returned
        assert r.rows_returned_per_read == (returned // read if read else 0)
        assert r.rows_returned_per_read_exact == pytest.approx(returned / read if read else 0)
        assert len(r.stmt_text or "") <= 60
