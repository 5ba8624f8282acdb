"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name``: ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Projections and filters applied later are pushed into the Parquet scan by the
    optimizer, so callers select only the columns they use.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source watches folders; a table stored as one Parquet file is watched
    through a glob that matches exactly that file.
    """
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files landing in its folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(data_dir, name)))
