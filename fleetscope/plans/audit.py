"""Audit jobs: pruning counts, record parsing, loading, row rules, promotion and run accounting.

Jobs take ``(spark, data_dir)``. Jobs that land, stage or promote records keep their tables as
batches (``sources.batches``) under a fresh run folder of the session's shared checkpoint folder. A file that
is processed again has its rows of the newest batch only, so running a job again for a run replaces that
run's rows instead of adding to them.
"""

from __future__ import annotations

import gzip
import logging
import os
import re
import uuid
from datetime import date, datetime, timedelta
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import audit as ops
from fleetscope.operators.side_files import resolve_values
from fleetscope.session import run_folder
from fleetscope.sources import storage
from fleetscope.sources.batches import BatchStore, newest
from fleetscope.sources.tables import read_table

log = logging.getLogger(__name__)

RUN_KEY = ops.RUN_KEY
FILE_KEY = ops.FILE_KEY
#: Phases of an audit run, in order.
PHASES = ["process_audit_data", "load_extracted_data", "filter_staging_tabel", "stage_audit_data", "ready"]
PURGE_AS_OF = "2026-03-14 00:00:00"
PURGE_DAYS = 30
ARCHIVE_DAYS = 365


def _inputs(spark: SparkSession, data_dir: str):
    lines = read_table(spark, data_dir, "audit_lines")
    book = ops.load_rule_book(read_table(spark, data_dir, "audit_categories"),
                              read_table(spark, data_dir, "audit_rules"))
    return lines, book


def _run_id() -> F.Column:
    return F.date_format("audit_runtime", "yyyyMMdd'T'HHmmssSSSSSS")


def audit_line_prune_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and line rule, the lines the rule would remove on its own, and all lines."""
    lines, book = _inputs(spark, data_dir)
    return ops.line_prune_counts(ops.unique_lines(lines), book)


def audit_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of the kept physical lines of execute and context files after line pruning."""
    lines, book = _inputs(spark, data_dir)
    numbered_files = [c["delfilenaam"] for c in book.categories
                      if c["rubrieknaam"] in ops.NUMBERED_CATEGORIES]
    kept = ops.prune_lines(ops.unique_lines(lines.filter(F.col("file_name").isin(numbered_files))), book)
    numbered = ops.number_within(kept.select(*FILE_KEY, "line_no"), FILE_KEY, "line_no", "number")
    return numbered.select(*FILE_KEY, "line_no", "number")


def audit_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's lines parsed into records, with unparsable text in ``corrupt``."""
    lines = read_table(spark, data_dir, "audit_lines")
    recs = ops.assemble_records(ops.unique_lines(lines))
    ok = (F.col("field_count") == len(ops.RECORD_FIELDS)) & (F.col("text") != "")
    return recs.select(*FILE_KEY, "record_start", "field_count",
                       F.try_element_at("fields", F.lit(14)).alias("f14"),
                       F.when(ok, F.lit(None).cast("string")).otherwise(F.col("text")).alias("corrupt"))


def _parsed(spark, data_dir):
    lines, book = _inputs(spark, data_dir)
    return lines, book, ops.landed_records(lines, book)


#: The landing table of records that can't be parsed.
QUARANTINE = "QUARANTINE"
#: What a record is merged by in the landing tables of categories with large objects.
RECORD_KEY = [*FILE_KEY, "record_start"]


def load_categories(store: BatchStore, landed: DataFrame, book: ops.RuleBook) -> DataFrame:
    """Add ``landed`` records to the landing table of their category and refresh the tables' statistics.

    Earlier loads stay. In categories with large objects a record replaces an earlier one with its key (file and first
    line). The others append whole files; a file that is loaded again takes the place of its earlier rows. Returns the records of this
    load as read back; ``landing_records`` returns those of all loads.
    """
    batch = store.begin()
    loaded = store.write(batch, "landing", landed.withColumn("landing_table", _category_attr(book, "dsi_tabnaam")), by=["landing_table"])
    tables = landing_records(store, book, loaded.schema, [*store.batches(), batch])
    per_run = tables.groupBy("landing_table", *RUN_KEY).agg(F.count(F.lit(1)).alias("records"))
    store.write(batch, "statistics", per_run.groupBy("landing_table").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("runs"), F.max("audit_runtime").alias("newest_run")))
    store.commit(batch)
    return loaded


def landing_records(store: BatchStore, book: ops.RuleBook, schema=None, batches: list[str] | None = None) -> DataFrame:
    """The records in all landing tables (column ``landing_table``) after every load so far.

    Where ``run_audit_etl`` fills the same store, its calls replace whatever was landed of their files before.
    """
    batches = store.batches() if batches is None else batches
    merged = [c["dsi_tabnaam"] for c in book.categories if c["contains_lobs"] == 1]
    rows = store.read("landing", schema, batches).where(F.col("landing_table") != QUARANTINE)
    if len(batches) == 1:  # nothing earlier that could have been replaced
        return rows.drop("batch")
    if storage.child_folders(store.spark, f"{store.root}/files"):
        replaced = store.read("files", batches=batches).groupBy(*FILE_KEY).agg(F.max("batch").alias("since"))
        rows = rows.join(replaced, FILE_KEY, "left").where(F.coalesce(F.col("batch") >= F.col("since"), F.lit(True))).drop("since")
    rows = rows.withColumn("entry", F.when(F.col("landing_table").isin(merged), F.col("record_start")))
    return newest(rows, [*FILE_KEY, "entry"]).drop("entry", "batch")


def audit_category_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the records of every run by category; per run and category: landing table, load mode and records."""
    _, book, parsed = _parsed(spark, data_dir)
    store = BatchStore(spark, run_folder(spark, "audit-load"))
    landed = load_categories(store, parsed.filter(~F.col("quarantined")).drop("fields"), book)
    counts = landed.groupBy(*RUN_KEY, "rubriekid").agg(F.count(F.lit(1)).alias("records"))
    return counts.select(*RUN_KEY, _category_attr(book, "dsi_tabnaam").alias("landing_table"),
                         F.when(_category_attr(book, "contains_lobs") == 1, "upsert").otherwise("append")
                         .alias("mode"),
                         F.col("records").cast("bigint").alias("records"))


def _category_attr(book: ops.RuleBook, attr: str) -> F.Column:
    expr = None
    for c in book.categories:
        cond = F.col("rubriekid") == c["rubriekid"]
        expr = F.when(cond, F.lit(c[attr])) if expr is None else expr.when(cond, F.lit(c[attr]))
    return expr


def audit_row_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and row rule, the landed records the rule removes (first matching rule only).

    Logs a message for each rule that removed any.
    """
    _, book, parsed = _parsed(spark, data_dir)
    judged = ops.apply_row_rules(parsed.filter(~F.col("quarantined")), book)
    counts = (judged.filter(F.col("rule_index").isNotNull())
              .groupBy(*RUN_KEY, "rule_index").agg(F.count(F.lit(1)).alias("removed")))
    ids = counts.select(*RUN_KEY, ops.rule_ids(book).alias("r"), "removed")
    report = ids.select(*RUN_KEY, "r.rubriekid", "r.filtersubid", F.col("removed").cast("bigint").alias("removed"))
    path = f"{run_folder(spark, 'audit-row-rules')}/removed"
    report.write.parquet(path)
    report = spark.read.schema(report.schema).parquet(path)
    for rule in report.groupBy("rubriekid", "filtersubid").agg(F.sum("removed").alias("removed")).sort(
            "rubriekid", "filtersubid").collect():  # one row per rule of the rule book
        log.info("row rule %s of category %s removed %s records", rule["filtersubid"], rule["rubriekid"], rule["removed"])
    return report


def audit_stage_records(spark: SparkSession, data_dir: str, mappings: dict | None = None) -> DataFrame:
    """Move each run's filtered landing records to staging; staged rows per run, category and version.

    Landing records that pass the active row rules are projected by their category's
    stored staging query (``mappings`` overrides it per category and table version)
    and written to the staging table; the staged records are then cleared from landing, as the move deletes what it moved.
    """
    _, book, parsed = _parsed(spark, data_dir)
    store = BatchStore(spark, run_folder(spark, "audit-stage"))
    batch = store.begin()
    landing = store.write(batch, "landing", parsed.drop("fields"))
    judged = ops.apply_row_rules(landing.filter(~F.col("quarantined")), book)
    staging = store.write(batch, "staging", ops.stage_records(judged.filter(F.col("rule_index").isNull()), book, mappings))
    store.remove(batch, "landing")
    store.commit(batch)
    return (staging.groupBy(*RUN_KEY, "category", "staging_table", "version")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def audit_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting per run and file with a balance check, appended to a run log."""
    lines, book, parsed = _parsed(spark, data_dir)
    return append_to_run_log(ops.file_ledger(lines, parsed, book), f"{run_folder(spark, 'audit-ledger')}/run_log")


def append_to_run_log(ledger: DataFrame, path: str) -> DataFrame:
    """Append ``ledger`` to the run log at ``path`` as one entry; returns the entry's rows."""
    entry = uuid.uuid4().hex
    (ledger.withColumns({"entry": F.lit(entry), "logged_at": F.current_timestamp()})
     .write.mode("append").partitionBy("entry").parquet(path))
    return ledger.sparkSession.read.schema(ledger.schema).parquet(f"{path}/entry={entry}")


WAREHOUSE_COLUMNS = ["server_name", "instance_name", "version", "audit_runtime", "category", "record_no",
                     *ops.RECORD_FIELDS]


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse records of every run, computed without writing any table."""
    _, book, parsed = _parsed(spark, data_dir)
    return ops.warehouse_records(parsed, book)


def audit_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily audited activity per category field and authorization id, with failures."""
    _, book, parsed = _parsed(spark, data_dir)
    # Only counts are needed, so the records are not numbered within their files.
    recs = ops.apply_row_rules(parsed.filter(~F.col("quarantined")), book).filter(F.col("rule_index").isNull())
    day = F.substring("event_time", 1, 10).try_cast("date")
    return (recs.groupBy(day.alias("day"), F.col("category_field").alias("category"), "authid")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("status") != 0).alias("failures"),
                 F.count_distinct("server_name").alias("servers"))
            .select("day", "category", "authid", *[F.col(c).cast("bigint").alias(c)
                                                    for c in ["records", "failures", "servers"]]))


#: How an audited object was used, by category.
OBJECT_USES = {"CHECKING": "checks", "OBJMAINT": "changes", "SECMAINT": "grants"}


def audit_object_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who used, changed or granted rights on which database object: how often, how often in vain, and when first and last."""
    lines, book = _inputs(spark, data_dir)
    files = [c["delfilenaam"] for c in book.categories if c["rubrieknaam"] in OBJECT_USES]
    parsed = ops.landed_records(lines.filter(F.col("file_name").isin(files)), book).filter(~F.col("quarantined"))
    # The category's statement field holds the object's name.
    used = ops.apply_row_rules(parsed, book).filter(F.col("rule_index").isNull() & (F.col("stmt_text") != ""))
    return used.groupBy("server_name", "instance_name", "database", F.col("stmt_text").alias("object_name"), "authid").agg(
        *[F.count_if(F.col("rubrieknaam") == category).alias(use) for category, use in OBJECT_USES.items()],
        F.count_if(F.col("status") != 0).alias("failures"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def audit_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and instance: latest run, its furthest phase, last finished run, unfinished runs."""
    phases = read_table(spark, data_dir, "audit_phases")
    rank = None
    for i, p in enumerate(PHASES):
        rank = F.when(F.col("phase") == p, i) if rank is None else rank.when(F.col("phase") == p, i)
    runs = (phases.withColumn("host", F.lower("host"))
            .groupBy("host", "instance", "auditrun_ts")
            .agg(F.max(rank).alias("furthest"), F.max(F.col("phase") == "ready").alias("ready")))
    per = runs.groupBy("host", "instance").agg(
        F.max("auditrun_ts").alias("latest_run"),
        F.max_by("furthest", "auditrun_ts").alias("furthest"),
        F.max(F.when(F.col("ready"), F.col("auditrun_ts"))).alias("last_ready_run"),
        F.count_if(~F.col("ready")).alias("unfinished_runs"))
    name = None
    for i, p in enumerate(PHASES):
        name = F.when(F.col("furthest") == i, p) if name is None else name.when(F.col("furthest") == i, p)
    return per.select("host", "instance", "latest_run", name.alias("latest_phase"), "last_ready_run",
                      F.col("unfinished_runs").cast("bigint").alias("unfinished_runs"))


def archive_lines(lines: DataFrame) -> DataFrame:
    """Every line of every file (delivered once) prefixed with its run as the enriched batch."""
    prefix = F.concat(
        F.lit('"'), F.col("server_name"), F.lit('","'), F.col("instance_name"), F.lit('","","'),
        ops.version_of(), F.lit('","'), F.date_format("audit_runtime", "yyyy-MM-dd-HH.mm.ss.SSSSSS"),
        F.lit('",'))
    return ops.unique_lines(lines).select(*FILE_KEY, "line_no", F.concat(prefix, F.col("line")).alias("text"))


#: The folders of a run in the archive, outermost first.
ARCHIVE_FOLDERS = ["run_day", "server_name", "instance_name", "run_id"]


def _write_run_files(root: str):
    """For ``mapInArrow``: write sorted lines to a gzip file per run below ``root``; gives the number of lines."""
    def folder_of(name: str, value: str | None) -> str:  # named as Spark names the folder of a partition value
        escaped = re.sub("[\x01-\x1f\x7f\"#%'*/:=?\\\\{\\[\\]^]", lambda c: f"%{ord(c[0]):02X}", value or "__HIVE_DEFAULT_PARTITION__")
        return f"{name}={escaped}"

    def write(batches):
        task = TaskContext.get()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for run, lines in groupby(rows, key=lambda row: row[:-1]):
            folder = os.path.join(root, *map(folder_of, ARCHIVE_FOLDERS, run))
            os.makedirs(folder, exist_ok=True)
            draft, written = f"{folder}/.{task.taskAttemptId()}.draft", 0
            with gzip.open(draft, "wb", compresslevel=6) as file:
                for *_, text in lines:
                    file.write(f"{text or ''}\n".encode())
                    written += 1
            os.replace(draft, f"{folder}/part-{task.partitionId():05d}.txt.gz")  # a repeated task replaces its file
            yield pa.record_batch({"lines": pa.array([written], pa.int64())})
    return write


def write_archive(spark: SparkSession, batch: DataFrame, path: str, as_of=None,
                  keep_days: int = ARCHIVE_DAYS) -> None:
    """Write gzip text per run under its run time, then drop run days older than ``keep_days``.

    Lines are range-partitioned on run, file and line number, so a large run spreads
    over several tasks while its part files, read in name order, keep the line order.

    Runs are small and many. On a mounted file system Hadoop may start a process for every file and folder that it makes, which takes
    far longer than the writing, so there the tasks make a new archive's files themselves. It appears once it is whole.
    """
    order = [*ARCHIVE_FOLDERS, "file_name", "line_no"]
    rows = (batch.withColumn("run_day", F.to_date("audit_runtime")).withColumn("run_id", _run_id())
            .repartitionByRange(*order).sortWithinPartitions(*order).select(*ARCHIVE_FOLDERS, "text"))
    root = storage.mounted_path(spark, path)
    if root is None or os.path.exists(root):
        rows.write.mode("overwrite").option("compression", "gzip").partitionBy(*ARCHIVE_FOLDERS).text(path)
    else:
        draft = f"{root}-{uuid.uuid4().hex}.draft"
        os.makedirs(draft)
        rows.withColumn("run_day", F.col("run_day").cast("string")).mapInArrow(_write_run_files(draft), "lines bigint").agg(F.sum("lines")).collect()
        os.rename(draft, root)
    if as_of is not None:
        limit = date.fromisoformat(str(as_of)[:10]) - timedelta(days=keep_days)
        for folder in storage.child_folders(spark, path):
            if folder.startswith("run_day=") and folder[len("run_day="):] < limit.isoformat():
                storage.remove_owned(spark, f"{path}/{folder}", path)


def audit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every enriched batch as gzip text per run; returns the archived lines."""
    lines = read_table(spark, data_dir, "audit_lines")
    batch = archive_lines(lines)
    latest = lines.agg(F.max("audit_runtime")).first()[0]
    write_archive(spark, batch, f"{run_folder(spark, 'audit-archive')}/archive", as_of=latest)
    return batch


def purge_runs_before(spark: SparkSession, table_path: str, cutoff: str) -> None:
    """Delete lines of runs before ``cutoff`` from a table partitioned by ``run_day``.

    Only touched day partitions are rewritten (dynamic overwrite); days left empty are
    removed. A null predicate keeps the row.
    """
    table = spark.read.parquet(table_path)
    doomed = F.coalesce(F.col("audit_runtime") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    touched = [r[0] for r in table.filter(doomed).select("run_day").distinct().collect()]
    if not touched:
        return
    survivors = table.filter(F.col("run_day").isin(touched) & ~doomed)
    kept_days = {r[0] for r in survivors.select("run_day").distinct().collect()}
    if kept_days:
        staged = f"{table_path}__rewrite"
        survivors.write.mode("overwrite").partitionBy("run_day").parquet(staged)
        (spark.read.parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(table_path))
        storage.remove_owned(spark, staged, table_path.rsplit("/", 1)[0])
    for day in touched:
        if day not in kept_days:
            storage.remove_owned(spark, f"{table_path}/run_day={day}", table_path)


def purge_old_audit_lines(spark: SparkSession, data_dir: str, as_of: str = PURGE_AS_OF,
                          days: int = PURGE_DAYS) -> DataFrame:
    """Delete audit lines of runs older than ``days`` before ``as_of``; remaining lines per run."""
    cutoff = (datetime.fromisoformat(as_of) - timedelta(days=days)).isoformat(sep=" ")
    path = f"{run_folder(spark, 'audit-purge')}/audit_lines"
    (read_table(spark, data_dir, "audit_lines").withColumn("run_day", F.to_date("audit_runtime"))
     .write.mode("overwrite").partitionBy("run_day").parquet(path))
    purge_runs_before(spark, path, cutoff)
    remaining = spark.read.parquet(path)
    return (remaining.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("lines")))


def resolve_lobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records whose statement texts lie in side files, with the texts put back.

    ``value_state`` tells records whose side file is missing or too short from those without a text.
    """
    entries = read_table(spark, data_dir, "log_entries")
    records = entries.where("kind = 'audit'").select(
        "entry_id", "hostname", "instance_name", "audit_runtime", "file_name", "line_no", F.coalesce(ops.strip_cr("line"), F.lit("")).alias("text"))
    parsed = ops.parsed_records(ops.with_fields(records)).drop("text", "fields", "field_count")
    return resolve_values(parsed, "stmt_text", entries.where("kind = 'lob_file'"))


# DuckDB SQL stating what each report returns, over the input tables as views.

AUDIT_RUN_STATUS_SQL = """
WITH p AS (
  SELECT lower(host) AS host, instance, auditrun_ts,
    max(CASE phase WHEN 'process_audit_data' THEN 0 WHEN 'load_extracted_data' THEN 1
        WHEN 'filter_staging_tabel' THEN 2 WHEN 'stage_audit_data' THEN 3 WHEN 'ready' THEN 4 END) AS furthest,
    bool_or(phase = 'ready') AS ready
  FROM audit_phases GROUP BY ALL)
SELECT host, instance, max(auditrun_ts) AS latest_run,
  CASE arg_max(furthest, auditrun_ts) WHEN 0 THEN 'process_audit_data' WHEN 1 THEN 'load_extracted_data'
    WHEN 2 THEN 'filter_staging_tabel' WHEN 3 THEN 'stage_audit_data' WHEN 4 THEN 'ready' END AS latest_phase,
  max(auditrun_ts) FILTER (WHERE ready) AS last_ready_run,
  count(*) FILTER (WHERE NOT ready)::BIGINT AS unfinished_runs
FROM p GROUP BY host, instance
"""

PURGE_OLD_AUDIT_LINES_SQL = """
SELECT server_name, instance_name, audit_runtime, count(*)::BIGINT AS lines
FROM audit_lines WHERE NOT coalesce(audit_runtime < TIMESTAMP '2026-02-12 00:00:00', false)
GROUP BY ALL
"""

AUDIT_LINE_PRUNE_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT server_name, instance_name, audit_runtime, file_name, line_no, line FROM audit_lines),
c AS (SELECT f.*, k.rubriekid FROM f JOIN audit_categories k ON k.delfilenaam = f.file_name),
t AS (SELECT server_name, instance_name, audit_runtime, file_name, count(*) AS total_lines FROM c GROUP BY ALL),
h AS (
  SELECT c.server_name, c.instance_name, c.audit_runtime, c.file_name, r.description AS rule,
    count(*) FILTER (WHERE regexp_matches(c.line, r.rule_text)) AS hits
  FROM c JOIN audit_rules r ON r.rubriekid = c.rubriekid AND r.rule_kind = 'line'
  GROUP BY ALL)
SELECT h.server_name, h.instance_name, h.audit_runtime, h.file_name, h.rule, h.hits::BIGINT AS hits,
  t.total_lines::BIGINT AS total_lines
FROM h JOIN t USING (server_name, instance_name, audit_runtime, file_name)
"""


def current_rows(store: BatchStore, table: str) -> DataFrame:
    """An ETL table with each file's rows from the last call that processed it."""
    if len(store.batches()) == 1:
        return store.read(table).drop("batch")
    return newest(store.read(table), FILE_KEY, store.read("files")).drop("batch")


def phase_log(store: BatchStore) -> DataFrame:
    """When each run last finished each phase: host, instance, auditrun_ts, phase, logged_at. Calls that failed count too."""
    calls = [folder.removeprefix("batch=") for folder in storage.child_folders(store.spark, f"{store.root}/phases")]
    runs = store.read("files", batches=calls).select(*RUN_KEY, "batch").distinct()
    return (runs.join(store.read("phases", batches=calls), "batch")
            .groupBy(F.col("server_name").alias("host"), F.col("instance_name").alias("instance"), F.col("audit_runtime").alias("auditrun_ts"), "phase")
            .agg(F.max("logged_at").alias("logged_at")))


def run_audit_etl(store: BatchStore, lines: DataFrame, book: ops.RuleBook, whole_runs: bool = True) -> DataFrame:
    """Process the audit files of ``lines`` end to end; returns the warehouse table.

    0. keep each file's lines once, categorised and flagged by the line rules, for parsing and the ledger;
    1. land: parse pruned lines once; records go to their category's landing table, unparsable ones to
       ``QUARANTINE``, each with the first active row rule that it meets;
    2. stage the records that meet none;
    3. promote: number the staged records, write them to the warehouse and clear the staging table;
    4. account: one row per file in ``ledger``.

    Each phase is logged as it finishes. The call's rows count from its end on, in place of earlier rows of the same files. With
    ``whole_runs`` they replace the files' runs, so an earlier file that ``lines`` lacks has no rows any more.
    """
    spark, batch = store.spark, store.begin()

    def finished(phase: str) -> None:
        row = spark.range(1).select(F.lit(phase).alias("phase"), F.current_timestamp().alias("logged_at"))
        row.coalesce(1).write.mode("append").parquet(store.folder("phases", batch))

    kept = store.write(batch, "lines", ops.categorised_lines(lines, book))
    files = kept.select(*FILE_KEY).distinct()
    if whole_runs and store.batches():
        earlier = store.read("files", files.schema).select(*FILE_KEY).join(files.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")
        files = files.union(earlier).distinct()
    store.write(batch, "files", files)
    finished("process_audit_data")

    parsed = ops.records_of(kept.filter(~F.col("pruned"))).drop("fields")
    table = F.when(F.col("quarantined"), F.lit(QUARANTINE)).otherwise(_category_attr(book, "dsi_tabnaam"))
    landing = store.write(batch, "landing", ops.apply_row_rules(parsed, book).withColumn("landing_table", table), by=["landing_table"])
    finished("load_extracted_data")
    staging = store.write(batch, "staging", ops.stage_records(landing.filter(~F.col("quarantined") & F.col("rule_index").isNull()), book))
    finished("filter_staging_tabel")
    store.write(batch, "warehouse", ops.numbered_records(staging))
    store.remove(batch, "staging")
    finished("stage_audit_data")
    store.write(batch, "ledger", ops.file_ledger(kept, landing, book).withColumn("logged_at", F.current_timestamp()))
    store.commit(batch)
    finished("ready")
    return current_rows(store, "warehouse")


def audit_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit ETL for every run and return the warehouse records."""
    lines, book = _inputs(spark, data_dir)
    return run_audit_etl(BatchStore(spark, run_folder(spark, "audit-etl")), lines, book).select(*WAREHOUSE_COLUMNS)


def redelivered_runs(lines: DataFrame) -> DataFrame:
    """Runs with at least one file delivered twice (a line number present more than once)."""
    return (lines.groupBy(*FILE_KEY, "line_no").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1).select(*RUN_KEY).distinct())


def replay_runs(store: BatchStore, lines: DataFrame, book: ops.RuleBook, runs: DataFrame) -> DataFrame:
    """Restart ``runs``: their rows in all tables give way to those of a new load; other runs are untouched."""
    return run_audit_etl(store, lines.join(runs.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi"), book)


def audit_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run, restart the runs whose files arrived twice; warehouse rows per run."""
    lines, book = _inputs(spark, data_dir)
    store = BatchStore(spark, run_folder(spark, "audit-replay"))
    run_audit_etl(store, lines, book)
    warehouse = replay_runs(store, lines, book, redelivered_runs(lines))
    return warehouse.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("records"))
