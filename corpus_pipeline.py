"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents that the one before kept, written as
Parquet in between, and returns documents with the same columns; the last returns sequences.
Documents without doc_id go through like others, but no stage can tell them apart by it: they stay where
a decision is made by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import decontamination, packing, quality, repeats, simhash, tokens
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

END_ID = 2


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality rules keep."""
    judged = quality.judge(docs, read_table(spark, data_dir, "labels"), run_folder(spark, "quality"))
    rejected = judged.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, once."""
    groups = simhash.near_duplicates(docs, run_folder(spark, "simhash"))
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = repeats.remove_repeats(docs, run_folder(spark, "repeats"), carried=others).where("n_removed < n_words OR n_removed = 0")
    columns = {c: F.col("carried")[c].alias(c) for c in others}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return left.select(*[columns[c] for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), run_folder(spark, "benchmark"))
    return docs.join(found.where(F.size("hits") > 0).select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into training sequences."""
    return packing.pack(docs, tokens.read_vocabulary(), END_ID)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, data_dir)
        made.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{number}")
    return docs
