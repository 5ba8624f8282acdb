"""Audit jobs without a SQL statement: checked against each other and a sequential parser."""

from __future__ import annotations

import logging
import os
import random
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import audit as ops
from fleetscope.operators.audit import FILE_KEY, RECORD_FIELDS, RUN_KEY
from fleetscope.plans import audit
from fleetscope.sources.batches import BatchStore
from tests.sequential_parser import split_records


def _per_run(df, col=None):
    agg = F.sum(col) if col else F.count(F.lit(1))
    return sorted(tuple(r) for r in df.groupBy(*RUN_KEY).agg(agg.cast("bigint")).collect())


def test_staging_holds_every_record_that_passes_the_rules(spark, sf_dir):
    staged = audit.audit_stage_records(spark, sf_dir)
    assert _per_run(staged, "rows") == _per_run(audit.audit_records(spark, sf_dir))


def test_staging_query_override_per_category_and_version(spark, sf_dir):
    plain = audit.audit_stage_records(spark, sf_dir)
    version = plain.filter(F.col("category") == "EXECUTE").first()["version"]
    mapping = {("EXECUTE", version): ["server_name", "instance_name", "version", "audit_runtime",
                                      "upper(userid) AS userid"]}
    custom = audit.audit_stage_records(spark, sf_dir, mapping)
    assert sorted(map(tuple, custom.collect())) == sorted(map(tuple, plain.collect()))


def test_etl_warehouse_equals_records_computed_without_tables(spark, sf_dir):
    assert _per_run(audit.audit_etl_run(spark, sf_dir)) == _per_run(audit.audit_records(spark, sf_dir))


def test_record_parse_matches_sequential_parser(spark, odd_dir):
    table = pq.read_table(os.path.join(odd_dir, "audit_lines.parquet")).to_pandas()
    table = table.drop_duplicates(["server_name", "instance_name", "audit_runtime", "file_name", "line_no"])
    want = set()
    for key, grp in table.groupby(["server_name", "instance_name", "audit_runtime", "file_name"]):
        lines = list(grp.sort_values("line_no")[["line_no", "line"]].itertuples(index=False, name=None))
        for start, text, fields in split_records(lines):
            ok = len(fields) == len(RECORD_FIELDS) and text != ""
            want.add((key[3], int(start), len(fields), None if ok else text))
    got = {(r.file_name, r.record_start, r.field_count, r.corrupt)
           for r in audit.audit_record_parse(spark, odd_dir).collect()}
    assert got == want


def test_activity_by_user_counts_warehouse_records(spark, odd_dir):
    recs = audit.audit_records(spark, odd_dir)
    day = F.to_date(F.substring("event_time", 1, 10))
    want = (recs.groupBy(day.alias("day"), F.col("category_field").alias("category"), "authid")
            .agg(F.count(F.lit(1)).cast("bigint"), F.count_if(F.col("status") != 0).cast("bigint"),
                 F.count_distinct("server_name").cast("bigint")))
    got = audit.audit_activity_by_user(spark, odd_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _landed(store, book):
    rows = audit.landing_records(store, book).select("landing_table", *audit.RECORD_KEY, "event", "stmt_text")
    return sorted(map(str, rows.collect()))


def test_object_access_counts_warehouse_records(spark, odd_dir):
    names, want = {"CHECKING": 0, "OBJMAINT": 1, "SECMAINT": 2}, {}
    for r in audit.audit_records(spark, odd_dir).filter("stmt_text != ''").collect():
        if r.category in names:
            row = want.setdefault((r.server_name, r.instance_name, r.database, r.stmt_text, r.authid), [0, 0, 0, 0, []])
            row[names[r.category]] += 1
            row[3] += r.status is not None and r.status != 0
            row[4].append(r.event_time)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in audit.audit_object_access(spark, odd_dir).collect()}
    assert got and got == {key: (*row[:4], min(row[4]), max(row[4])) for key, row in want.items()}


def test_landing_tables_keep_earlier_loads(spark, odd_dir, tmp_path):
    _, book, parsed = audit._parsed(spark, odd_dir)
    good = parsed.filter(~F.col("quarantined")).drop("fields").cache()
    early = F.pmod(F.xxhash64("audit_runtime"), F.lit(2)) == 0
    once, twice = (BatchStore(spark, f"{tmp_path}/{name}") for name in ("once", "twice"))
    audit.load_categories(once, good, book)
    assert audit.load_categories(twice, good.filter(early), book).count() == len(_landed(twice, book)) > 0
    for part in (~early, early, good.file_name == "execute.del"):  # the last two bring nothing new
        audit.load_categories(twice, good.filter(part), book)
    assert _landed(twice, book) == _landed(once, book)
    names = {c["rubriekid"]: c["dsi_tabnaam"] for c in book.categories}
    want = {names[r[0]]: r[1] for r in good.groupBy("rubriekid").count().collect()}
    told = twice.read("statistics", batches=twice.batches()[-1:]).collect()
    assert {r["landing_table"]: r["records"] for r in told} == want


def test_large_object_categories_merge_by_record_and_others_take_whole_files(spark, odd_dir, tmp_path):
    _, book, parsed = audit._parsed(spark, odd_dir)
    good = parsed.filter(~F.col("quarantined")).drop("fields").cache()
    store, merged = BatchStore(spark, str(tmp_path)), {c["dsi_tabnaam"] for c in book.categories if c["contains_lobs"] == 1}
    audit.load_categories(store, good, book)
    before = audit.landing_records(store, book).groupBy("landing_table").count().collect()
    # A made-up second load: the first record of every file, with another event.
    first = good.join(good.groupBy(*FILE_KEY).agg(F.min("record_start").alias("record_start")), audit.RECORD_KEY, "left_semi")
    audit.load_categories(store, first.withColumn("event", F.lit("CHANGED")), book)
    after = {r.landing_table: r for r in audit.landing_records(store, book).groupBy("landing_table").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event") == "CHANGED").alias("changed"), F.count_distinct(*FILE_KEY).alias("files")).collect()}
    for table, n in before:
        assert after[table].changed == after[table].files
        assert after[table].n == (n if table in merged else after[table].files)


def test_the_etl_replaces_what_was_landed_of_its_files(spark, odd_dir, tmp_path):
    lines, book = audit._inputs(spark, odd_dir)
    good = audit.ops.landed_records(lines, book).filter(~F.col("quarantined")).drop("fields")
    store, want = BatchStore(spark, str(tmp_path)), BatchStore(spark, f"{tmp_path}/want")
    audit.load_categories(store, good.withColumn("record_start", F.col("record_start") + 1_000_000), book)
    audit.run_audit_etl(store, lines, book)
    audit.load_categories(want, good, book)
    assert _landed(store, book) == _landed(want, book)


def test_a_load_that_fails_leaves_the_tables_as_they_were(spark, odd_dir, tmp_path, monkeypatch):
    lines, book = audit._inputs(spark, odd_dir)
    store = BatchStore(spark, str(tmp_path))
    runs = lines.select(*RUN_KEY).distinct().sort(*RUN_KEY).limit(2)
    first = audit.run_audit_etl(store, lines.join(runs, RUN_KEY, "left_semi"), book)
    before = _per_run(first)
    with monkeypatch.context() as patch:
        patch.setattr(ops, "file_ledger", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            audit.run_audit_etl(store, lines, book)
    assert _per_run(audit.current_rows(store, "warehouse")) == before
    # The phases that it finished are in the log nevertheless.
    phases = {r.phase: r.n for r in audit.phase_log(store).groupBy("phase").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert phases["stage_audit_data"] == lines.select(*RUN_KEY).distinct().count() and phases["ready"] == runs.count()


def test_a_run_processed_again_has_its_newest_files_only(spark, odd_dir, tmp_path):
    lines, book = audit._inputs(spark, odd_dir)
    store, whole = BatchStore(spark, str(tmp_path)), _per_run(audit.audit_records(spark, odd_dir))
    assert _per_run(audit.run_audit_etl(store, lines, book)) == whole
    some = lines.filter("file_name = 'execute.del'")
    left = audit.run_audit_etl(store, some, book)
    runs = some.select(*RUN_KEY).distinct()
    assert {r[0] for r in left.join(runs, RUN_KEY, "left_semi").select("category").distinct().collect()} == {"EXECUTE"}
    untouched = sorted(tuple(r) for r in left.join(runs, RUN_KEY, "left_anti").groupBy(*RUN_KEY).count().collect())
    assert set(untouched) <= set(whole)
    assert _per_run(audit.run_audit_etl(store, lines, book)) == whole


def test_each_row_rule_with_hits_is_logged_once(spark, sf_dir, caplog):
    with caplog.at_level(logging.INFO, logger=audit.log.name):
        rows = audit.audit_row_filter_counts(spark, sf_dir).collect()
    removed = {}
    for r in rows:
        removed[r.rubriekid, r.filtersubid] = removed.get((r.rubriekid, r.filtersubid), 0) + r.removed
    assert removed
    assert [r.getMessage() for r in caplog.records if r.name == audit.log.name] == [
        f"row rule {rule} of category {category} removed {n} records" for (category, rule), n in sorted(removed.items())]


def test_run_log_keeps_earlier_entries(spark, odd_dir, tmp_path):
    lines, book, parsed = audit._parsed(spark, odd_dir)
    ledger = audit.ops.file_ledger(lines, parsed, book)
    first = audit.append_to_run_log(ledger, str(tmp_path / "log"))
    audit.append_to_run_log(ledger.limit(1), str(tmp_path / "log"))
    assert first.count() == ledger.count()
    assert spark.read.parquet(str(tmp_path / "log")).count() == ledger.count() + 1


def test_records_that_cross_blocks_of_lines(spark, monkeypatch):
    # Made-up lines: pieces with and without quotes, so that many records span several blocks of three lines.
    rng = random.Random(3)
    texts = {name: ["".join(rng.choices(['"', ",", "a", '"x"', '""'], k=rng.randrange(6))) for _ in range(n)] for name, n in [("f", 200), ("g", 3), ("h", 40)]}
    rows = [("s", "i", "v", name, at, text) for name, own in texts.items() for at, text in enumerate(own)]
    lines = spark.createDataFrame(rows + rows[:50], "server_name string, instance_name string, instance_version string, file_name string, line_no long, line string")
    monkeypatch.setattr(ops, "BLOCK_LINES", 3)
    got = ops.assemble_records(ops.unique_lines(lines.selectExpr("*", "timestamp_ntz'2026-02-01' AS audit_runtime"))).collect()
    want = {(name, start, text, tuple(fields)) for name, own in texts.items() for start, text, fields in split_records(list(enumerate(own)))}
    assert {(r.file_name, r.record_start, r.text, tuple(r.fields)) for r in got} == want and len(got) == len(want)


def test_filters_on_fields_do_not_split_the_text_again(spark, sf_dir):
    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(")

    lines = audit.read_table(spark, sf_dir, "audit_lines")
    assert splits(audit.audit_activity_by_user(spark, sf_dir)) == splits(ops.assemble_records(ops.unique_lines(lines)).select("fields")) > 0


def test_only_files_of_several_blocks_have_block_numbers(spark, monkeypatch):
    monkeypatch.setattr(ops, "BLOCK_LINES", 3)
    rows = [("s", "i", datetime(2026, 1, 1), name, n, "a") for name, last in (("short", 2), ("long", 7)) for n in range(1, last + 1)]
    lines = spark.createDataFrame(rows + rows[:1], "server_name string, instance_name string, audit_runtime timestamp_ntz, file_name string, line_no long, line string")
    got = sorted((r.file_name, r.line_no, r.blk) for r in ops.unique_lines(lines).collect())
    assert got == [("long", n, n // 3) for n in range(1, 8)] + [("short", 1, None), ("short", 2, None)]


def test_lines_that_end_a_quoted_field_are_told_as_by_the_pattern(spark):
    # Made-up lines: every text of up to six of the characters that matter.
    texts = ["".join(chars) for n in range(7) for chars in product('",a\n', repeat=n)]
    lines = spark.createDataFrame([(t,) for t in texts], "text string")
    for pattern in (ops.OUT_ENDS_IN, ops.IN_STAYS_IN):
        assert lines.where(~ops.ends_inside("text", pattern).eqNullSafe(F.col("text").rlike(pattern))).count() == 0


def test_records_of_short_files_need_no_shuffle_of_their_own(spark, sf_dir):
    lines = audit.read_table(spark, sf_dir, "audit_lines").withColumn("blk", F.lit(None).cast("long"))
    plan = ops.assemble_records(lines)._jdf.queryExecution().executedPlan().toString()
    shuffles = [row for row in plan.splitlines() if "hashpartitioning" in row]
    assert shuffles and not any("record_start" in row for row in shuffles)


def test_a_first_load_is_not_merged_with_itself(spark, odd_dir, tmp_path):
    _, book, parsed = audit._parsed(spark, odd_dir)
    store = BatchStore(spark, str(tmp_path))
    loaded = audit.load_categories(store, parsed.filter(~F.col("quarantined")).drop("fields"), book)
    landed = audit.landing_records(store, book)
    assert "Join" not in landed._jdf.queryExecution().optimizedPlan().toString()
    assert landed.count() == loaded.count() > 0


def test_plain_quoted_fields_are_found_without_their_quotes(spark):
    """So they need no work of their own; only fields with further quotes are unquoted one by one."""
    # Made-up records: the fields as the pattern finds them, and their values.
    want = {'"a","b,c",5,,""': (["a", "b,c", "5", "", ""], ["a", "b,c", "5", "", ""]),
            '"a""b","c"d,e"f",""""': (['"a""b"', '"c"d', 'e"f"', '""""'], ['a"b', "cd", 'e"f"', '"']),
            '"x\ny","open, to the end': (["x\ny", '"open, to the end'], ["x\ny", "open, to the end"])}
    records = spark.createDataFrame([(text,) for text in want], "text string")
    got = ops.with_fields(records).withColumn("found", F.regexp_extract_all("text", F.lit(ops.FIELD_TOKEN), 1))
    assert {r.text: (r.found, r.fields) for r in got.collect()} == want
