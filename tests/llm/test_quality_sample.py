"""The labelled documents that the isolation forest is made from."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.llm import quality
from fleetscope.session import run_folder


def test_forest_is_the_same_however_rows_arrive_and_takes_a_bounded_sample(spark):
    """What is kept is bounded, the counts at the trees' nodes; they are made from every labelled document."""
    # Made-up statistics of documents, all labelled good.
    stats = spark.range(4000).select(F.col("id").alias("doc_id"), *[
        (100 + F.pmod(F.xxhash64("id", F.lit(name)), F.lit(50))).alias(name) for name in quality.STATISTICS]).withColumn("n_repeat_words", F.lit(0))
    labels = stats.select("doc_id", F.lit(1).alias("quality"))
    found = [quality.fit(rows, labels, run_folder(spark, "quality-test")) for rows in (stats, stats.repartition(5, "n_words"))]
    grown_from = stats.where("pmod(xxhash64(doc_id), 2) = 0").count()
    assert found[0][1] == found[1][1] < 1
    assert found[0][0].rows == found[1][0].rows == grown_from and 1900 < grown_from < 2100
    assert (found[0][0].split == found[1][0].split).all()


def test_forest_and_threshold_count_all_of_many_labelled_documents(spark):
    # Made-up statistics of 60,000 documents, all labelled good.
    stats = spark.range(60_000).select(F.col("id").alias("doc_id"), *[
        (100 + F.pmod(F.xxhash64("id", F.lit(name)), F.lit(50))).alias(name) for name in quality.STATISTICS]).withColumn("n_repeat_words", F.lit(0))
    forest, _ = quality.fit(stats, stats.select("doc_id", F.lit(1).alias("quality")), run_folder(spark, "quality-test"))
    assert forest.rows == stats.where("pmod(xxhash64(doc_id), 2) = 0").count() > 29_000


def test_quantiles_count_every_value(spark):
    values = spark.range(100_000).select(F.col("id").cast("double").alias("a"), F.lit(0.0).alias("b"))
    low, high = quality.quantiles(values, 0.01, 0.999)
    assert abs(low[0] / 1_000 - 1) < 0.002 and abs(high[0] / 99_900 - 1) < 0.0002 and low[1] == high[1] < 0.001
