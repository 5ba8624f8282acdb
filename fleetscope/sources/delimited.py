"""Delimited text files with any separator and quote, written and read without changing a value.

Text is quoted and a quote inside it is doubled; null is written as nothing and empty text as two quotes, so they stay apart.
Quotes outrank separators and line ends: a quoted field may hold both. Large files are read in splits of whole lines all the
same. Whether a line starts inside a quoted field depends on the number of quotes before it in the file, which adds up from
one count per split; only records that span several lines are put together again by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType


def _check(separator: str, quote: str, schema: StructType) -> None:
    if len(separator) != 1 or len(quote) != 1 or separator == quote or "\n" in separator + quote:
        raise ValueError("separator and quote must be two different characters, and no line feed")
    nested = [field.name for field in schema if not isinstance(field.dataType, AtomicType)]
    if nested:
        raise ValueError(f"columns {nested} have no form as text")


def write_delimited(df: DataFrame, path: str, separator: str = ",", quote: str = '"') -> None:
    """Write all rows of ``df`` as text files to the new folder ``path``; binary values are written in hexadecimal."""
    _check(separator, quote, df.schema)

    def shown(field) -> Column:
        value = F.hex(field.name) if isinstance(field.dataType, BinaryType) else F.col(f"`{field.name}`").cast("string")
        quoted = F.concat(F.lit(quote), F.replace(value, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
        if isinstance(field.dataType, (StringType, BinaryType)):
            return quoted
        return F.when(value.contains(separator) | value.contains(quote), quoted).otherwise(value)

    df.select(F.array_join(F.array(*[shown(field) for field in df.schema]), separator, "").alias("value")).write.option("lineSep", "\n").text(path)


def _records(spark: SparkSession, path: str, quote: str) -> DataFrame:
    """The text of each record: one line, or several where a quoted field holds line feeds."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"))  # ascends within a split
    quotes = F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))
    split = Window.partitionBy("file", "split").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("odd", quotes % 2)
    lines = lines.withColumn("before", (F.sum("odd").over(split) - F.col("odd")) % 2)
    # Lines that start a record, counted for a split that starts outside of a quoted field and for one that starts inside.
    lines = lines.withColumns({"outside": F.sum(1 - F.col("before")).over(split), "inside": F.sum("before").over(split)})
    ends = lines.groupBy("file", "split").agg(F.sum("odd").alias("odd"), F.max("outside").alias("outside"), F.max("inside").alias("inside"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    entry = ends.withColumn("entry", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    started = F.when(F.col("entry") == 0, F.col("outside")).otherwise(F.col("inside"))
    entry = entry.select("file", "split", "entry", F.coalesce(F.sum(started).over(earlier), F.lit(0)).alias("records"))

    placed = lines.join(entry, ["file", "split"]).select(
        "file", "split", "id", "value", ((F.col("before") + F.col("entry")) % 2 == 0).alias("starts"), "odd",
        (F.col("records") + started).alias("record"))
    one_line = F.col("starts") & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("split", "id", "value")))
    return placed.where(one_line).select("value").union(
        placed.where(~one_line).groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value")).select("value"))


def read_delimited(spark: SparkSession, path: str, schema: StructType, separator: str = ",", quote: str = '"') -> DataFrame:
    """Read files as ``write_delimited`` writes them; a record with another number of fields than ``schema`` is an error."""
    _check(separator, quote, schema)
    s, q = (f"\\x{{{ord(c):x}}}" for c in (separator, quote))
    field = f"(?:^|(?<={s}))({q}(?:[^{q}]++|{q}{q})*+{q}|[^{s}]*+)(?:{s}|\\z)"
    fields = _records(spark, path, quote).select(F.regexp_extract_all("value", F.lit(field), 1).alias("fields"))
    whole = F.when(F.size("fields") == len(schema), F.col("fields")).otherwise(
        F.raise_error(F.concat(F.lit("unexpected number of fields: "), F.size("fields").cast("string"))))

    def value(k: int, kind) -> Column:
        raw = F.col("fields")[k]
        text = F.when(F.startswith(raw, F.lit(quote)), F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit(quote * 2), F.lit(quote)))
        text = text.otherwise(F.nullif(raw, F.lit("")))
        return F.unhex(text) if isinstance(kind, BinaryType) else text.cast(kind)

    return fields.select(whole.alias("fields")).select(*[value(k, f.dataType).alias(f.name) for k, f in enumerate(schema)])
