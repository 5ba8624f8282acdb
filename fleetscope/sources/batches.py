"""Tables that grow by batches, of which readers see finished ones only.

A store is a folder of Parquet tables. A call writes its rows to folders of its own, ``<table>/batch=<name>``, however
many tables it fills, and then names its batch in a new manifest, a small file that lists the batches that count. Until then
readers see the tables as they were, so a call that fails half-way changes nothing, and no stored row is rewritten.
A store has one writer at a time; a second one is told so when it commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.sources import storage

BATCH = "batch"


class BatchStore:
    """The tables below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _manifests(self) -> list[str]:
        return sorted(name for name in storage.child_files(self.spark, f"{self.root}/manifests") if name.endswith(".txt"))

    def batches(self) -> list[str]:
        """The batches that count, oldest first."""
        names = self._manifests()
        return storage.read_text(self.spark, f"{self.root}/manifests/{names[-1]}").split() if names else []

    def begin(self) -> str:
        """The name of a new batch; it sorts behind those of all committed ones."""
        return f"b{len(self._manifests()):09d}-{uuid.uuid4().hex[:8]}"

    def folder(self, table: str, batch: str) -> str:
        return f"{self.root}/{table}/{BATCH}={batch}"

    def write(self, batch: str, table: str, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write the batch's rows of a table, with a folder for each value of ``by``, and return them as read back."""
        writer = rows.write.partitionBy(*by) if by else rows.write
        writer.parquet(self.folder(table, batch))
        return self.spark.read.schema(rows.schema).parquet(self.folder(table, batch))

    def remove(self, batch: str, table: str) -> None:
        """Remove what this call wrote to a table that it no longer needs."""
        if batch in self.batches():
            raise ValueError(f"batch {batch} is committed")
        storage.remove_owned(self.spark, self.folder(table, batch), self.root)

    def commit(self, batch: str, instead_of: Sequence[str] = ()) -> None:
        """Make the batch count, and those that it replaces as a whole count no longer."""
        names = self._manifests()
        if int(batch[1:10]) != len(names):
            raise RuntimeError(f"another writer committed to {self.root} since batch {batch} began")
        live = [b for b in self.batches() if b not in instead_of] + [batch]
        storage.write_text(self.spark, f"{self.root}/manifests/{len(names):09d}.txt", "\n".join(live))

    def read(self, table: str, schema: StructType | None = None, batches: Sequence[str] | None = None) -> DataFrame:
        """A table's rows in the batches that count (or in the given ones), with their ``batch``.

        Without a ``schema`` the table must have a batch.
        """
        stored = set(storage.child_folders(self.spark, f"{self.root}/{table}"))
        paths = [self.folder(table, b) for b in (self.batches() if batches is None else batches) if f"{BATCH}={b}" in stored]
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema is None and not paths:
            raise ValueError(f"{self.root}/{table} has no batch to take its schema from")
        if schema is not None:
            schema = StructType([*schema.fields]).add(BATCH, "string")
            if not paths:
                return self.spark.createDataFrame([], schema)
            reader = reader.schema(schema)
        return reader.parquet(*paths)


def newest(rows: DataFrame, unit: Sequence[str], told: DataFrame | None = None) -> DataFrame:
    """Keep the rows of each ``unit`` (columns; null is a value) from the newest batch that has it.

    ``told`` may list the units of each batch where these can be without rows; it must have all units.
    """
    last = (rows if told is None else told).groupBy(*[F.col(c).alias(f"unit_{c}") for c in unit]).agg(F.max(BATCH).alias("last_batch"))
    same = F.col(BATCH) == F.col("last_batch")
    for c in unit:
        same = same & F.col(c).eqNullSafe(F.col(f"unit_{c}"))
    return rows.join(last, same, "left_semi")
