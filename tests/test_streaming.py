"""Streaming jobs over inputs split into landing files: multi-batch state, copies and restarts.

Each test lands a table of the sample folder as several Parquet files in arrival
order, runs the stream one file per micro-batch, stops it, lands the rest (including
a second delivery of already seen rows) and restarts it from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetscope.operators.audit import RUN_KEY
from fleetscope.plans import audit
from fleetscope.plans.audit import _inputs
from fleetscope.sources.tables import stream_table
from fleetscope.streaming import audit as audit_stream


def _land(folder: str, name: str, parts: list[pa.Table], start: int = 0) -> None:
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(part, os.path.join(folder, f"{name}.parquet", f"part-{i:04d}.parquet"))


def _chunks(table: pa.Table, n: int) -> list[pa.Table]:
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


@pytest.fixture()
def work(spark):
    from fleetscope.session import run_folder
    return run_folder(spark, "stream-test")


def test_audit_ingest_split_runs_redelivery_and_restart(spark, sf_dir, landing, work):
    lines = pq.read_table(os.path.join(sf_dir, "audit_lines.parquet"))
    runs = lines.group_by(["server_name", "instance_name", "audit_runtime"]).aggregate([]).sort_by("audit_runtime")
    assert runs.num_rows >= 4
    first_run = runs.slice(0, 1).to_pylist()[0]
    in_first = pc.and_(pc.and_(pc.equal(lines["server_name"], first_run["server_name"]),
                               pc.equal(lines["instance_name"], first_run["instance_name"])),
                       pc.equal(lines["audit_runtime"], first_run["audit_runtime"]))
    run_lines, others = lines.filter(in_first), lines.filter(pc.invert(in_first))
    # The first run's files arrive over two landing files; the other runs in four more.
    names = sorted(set(run_lines["file_name"].to_pylist()))
    split = pc.is_in(run_lines["file_name"], pa.array(names[: len(names) // 2 or 1]))
    others = others.sort_by("audit_runtime")
    files = [run_lines.filter(split), run_lines.filter(pc.invert(split)), *_chunks(others, 4)]
    half = len(files) // 2
    _land(landing, "audit_lines", files[:half])
    _, book = _inputs(spark, sf_dir)
    root, ck = f"{work}/tables", f"{work}/checkpoint"
    audit_stream.start_audit_ingest(stream_table(spark, landing, "audit_lines", 1), book, root, ck).awaitTermination()
    # The rest lands, plus a second delivery of the first run's files.
    _land(landing, "audit_lines", [*files[half:], files[0], files[1]], start=half)
    audit_stream.start_audit_ingest(stream_table(spark, landing, "audit_lines", 1), book, root, ck).awaitTermination()
    got = sorted(tuple(r) for r in audit_stream.warehouse_records_per_run(spark, root).collect())
    want = sorted(tuple(r) for r in audit.audit_etl_run(spark, sf_dir).groupBy(*RUN_KEY)
                  .agg(F.count(F.lit(1)).cast("bigint").alias("records")).collect())
    assert got == want
