"""Continuous audit ingest: process audit files as they land, once each, resuming after failure.

Each micro-batch of newly landed audit lines goes through the batch ETL. Where lines of a file arrived before, they are
taken from the store and the file is processed again as a whole, so a file that arrives over several batches is complete after
its last line, and a second delivery changes nothing (lines are taken once per file and line number). Other files
of the run stay as they are. A batch retried after a failure gives the same tables. The file source's checkpoint records which
landed files each batch took, so a restarted job continues with the next unread one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.operators import audit as ops
from fleetscope.operators.audit import FILE_KEY, RUN_KEY
from fleetscope.plans import audit as etl
from fleetscope.sources.batches import BatchStore


def _with_earlier_lines(store: BatchStore, batch: DataFrame) -> DataFrame:
    """The lines of ``batch`` and those that its files had before."""
    first, last = batch.agg(F.min("audit_runtime"), F.max("audit_runtime")).first()
    if first is None or not store.batches():
        return batch
    # The range of run times reaches the scan, which skips files and row groups of other times.
    first, last = (F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz") for time in (first, last))
    stored = etl.current_rows(store, "lines").where(F.col("audit_runtime").between(first, last))
    return batch.unionByName(stored.join(batch.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi").select(*batch.columns))


def start_audit_ingest(stream: DataFrame, book: ops.RuleBook, root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Run the audit ETL on landing audit lines; tables go under ``root`` as in the batch job."""
    def process(batch: DataFrame, _: int) -> None:
        store = BatchStore(batch.sparkSession, root)
        etl.run_audit_etl(store, _with_earlier_lines(store, batch), book, whole_runs=False)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def warehouse_records_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows per run of an ingest root."""
    return (etl.current_rows(BatchStore(spark, root), "warehouse").groupBy(*RUN_KEY)
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))
