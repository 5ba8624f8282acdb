"""Token-id files: a corpus as one long run of ids in document order, Simple-8b coded.

A file set is a Parquet folder. Each row holds a run of whole documents: their ids in
coded words, the first word of each block, escapes, and the documents' ids and lengths.
Rows carry their range partition and the ids before them in it, so the position of every
document in the whole run follows from one total per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm import simple8b
from fleetscope.llm.spans import slices
from fleetscope.llm.tokens import encoded

FILE_SCHEMA = ("part int, part_start long, doc_ids array<long>, doc_lengths array<long>, "
               "words binary, block_words binary, escapes binary")
#: Text coded into one row of a file; a longer document has a row for itself.
ROW_BYTES = 1 << 20


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text) and write all ids in ascending doc_id order.

    Every document ends with ``end_id``. A null or empty text has only that id; a null
    doc_id comes first; rows that share a doc_id are all written, ordered by text. A text of any length is
    one document in a row of its own; an empty table gives files without rows. Other columns are ignored.
    """

    def code(batches) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", ROW_BYTES):
            ids = list(encoded(batch["text"].to_pylist(), vocabulary, end_id))
            lengths = [len(x) for x in ids]
            words, blocks, escapes = simple8b.encode(np.concatenate(ids))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "part_start": [before],
                "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "doc_lengths": pa.array([lengths], pa.list_(pa.int64())),
                "words": [words.astype("<u8").tobytes()], "block_words": [blocks.astype("<u4").tobytes()],
                "escapes": [escapes.astype("<u8").tobytes()]})
            before += sum(lengths)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(code, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids before it in the whole run) and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """

    def documents(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                escapes = np.frombuffer(row["escapes"], "<u8").reshape(-1, 2)
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), escapes).astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "in_part": row["part_start"] + ends - row["doc_lengths"],
                    "ids": [x.tobytes() for x in np.split(ids, ends[:-1])]})

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    ids = files.mapInArrow(documents, "doc_id long, part int, in_part long, ids binary")
    # One row per partition of the writing job; their number bounds this window and the broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum(F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    return ids.join(F.broadcast(parts), "part").select("doc_id", (F.col("part_start") + F.col("in_part")).alias("start"), "ids")
