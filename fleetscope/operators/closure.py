"""Everything that can be reached over the edges of many small graphs at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reachable(start: DataFrame, edges: DataFrame, scope: Sequence[str], folder: str) -> DataFrame:
    """``start`` and all rows that follow from it by replacing ``node`` along an edge of the same ``scope``, each once.

    ``start`` has the columns of ``scope``, ``node`` and any that tell where a walk began; ``edges`` has those of ``scope``,
    ``src`` and ``dst``. Each step joins only the rows found by the step before and is written below ``folder``,
    so plans stay short, a lost executor repeats one step and circles end.
    """
    spark, found = start.sparkSession, []
    latest = start.distinct()
    schema, columns = latest.schema, latest.columns
    while True:
        found.append(f"{folder}/{len(found)}")
        latest.write.parquet(found[-1])
        latest, known = (spark.read.schema(schema).parquet(*paths) for paths in (found[-1:], found))
        if latest.isEmpty():
            return known
        along = latest.withColumnRenamed("node", "src").join(edges, [*scope, "src"])
        following = along.withColumn("node", F.col("dst")).select(*columns).distinct()
        same = [following[c].eqNullSafe(known[c]) for c in columns]
        latest = following.join(known, same, "left_anti")
