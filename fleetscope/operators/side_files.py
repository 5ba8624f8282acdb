"""Large values that audit records keep in side files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILES = ["hostname", "instance_name", "audit_runtime"]
#: ``file.offset.length/``, in bytes; a length of -1 stands for null.
LOCATOR = r"^(.+)\.(\d+)\.(-?\d+)/$"
#: Side files are cut into blocks of this size, so that a record meets only the blocks that hold its value.
BLOCK_BYTES = 1 << 18
#: No binary value is longer, so a locator beyond it points past the end of its file.
LARGEST_FILE = (1 << 31) - 1


def resolve_values(records: DataFrame, column: str, files: DataFrame, key: str = "entry_id") -> DataFrame:
    """``records`` with the locators in ``column`` replaced by the texts they point to.

    ``value_state`` says what became of each: ``plain`` (no locator, kept as it is), ``null``, ``resolved`` or
    ``missing`` (no such file, or past its end; the value is null). Files and records of an unknown run don't match.
    ``key`` names a record.
    """
    part = [F.regexp_extract(column, LOCATOR, i) for i in (1, 2, 3)]
    located = records.withColumns({"_file": part[0], "_start": part[1].try_cast("bigint"), "_length": part[2].try_cast("bigint")})
    start, length = F.col("_start"), F.col("_length")
    wanted = located.where((length > 0) & (start <= LARGEST_FILE) & (length <= LARGEST_FILE)).select(
        key, *FILES, "_file", "_start", "_length",
        F.explode(F.sequence(F.floor(start / BLOCK_BYTES), F.floor((start + length - 1) / BLOCK_BYTES))).alias("_block"))
    content = files.where(F.octet_length("content") > 0)
    blocks = content.select(*FILES, F.col("file_name").alias("_file"), "content", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.octet_length("content") - 1) / BLOCK_BYTES))).alias("_block")).select(
        *FILES, "_file", "_block", F.substring("content", (F.col("_block") * BLOCK_BYTES + 1).cast("int"), F.lit(BLOCK_BYTES)).alias("_bytes"))
    first = F.greatest(start - F.col("_block") * BLOCK_BYTES, F.lit(0))
    end = F.least(start + length - F.col("_block") * BLOCK_BYTES, F.lit(BLOCK_BYTES))
    piece = F.substring("_bytes", (first + 1).cast("int"), (end - first).cast("int"))
    pieces = wanted.join(blocks, [*FILES, "_file", "_block"]).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_block", piece.alias("piece")))).alias("_pieces"))
    value = F.aggregate("_pieces", F.lit(b""), lambda whole, of: F.concat(whole, of["piece"]))
    found = pieces.select(key, value.alias("_value"))
    whole = F.octet_length("_value") == length
    state = (F.when(F.coalesce(F.col("_file"), F.lit("")) == "", "plain").when(length == -1, "null")
             .when((length == 0) | whole, "resolved").otherwise("missing"))
    text = (F.when(F.col("value_state") == "plain", F.col(column)).when(length == 0, "")
            .when(F.col("value_state") == "resolved", F.col("_value").cast("string")))
    return located.join(found, key, "left").withColumn("value_state", state).withColumn(column, text).drop("_file", "_start", "_length", "_value")
