"""Quality rules: statistics of every text, two fixed rules, and an isolation forest for the rest.

The forest learns what the statistics of good labelled documents look like. Its threshold is the
score that other good labelled documents exceed only rarely, so that clean text stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm import spans
from fleetscope.llm.forest import IsolationForest

#: Share of good labelled documents that the threshold may reject.
REJECTED_GOOD = 0.001
#: The fixed rules: fewer words, or a larger percentage of repeated ones, fail.
LEAST_WORDS, REPEATED_PERCENT = 50, 50

SYMBOLS = spans.class_table(b"#*$%&|<>")
CAPITALS = spans.class_table(range(0x41, 0x5B))
MARKS = spans.class_table(b"!?.,;:")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct")
FEATURES = ("word_length", "symbols", "capitals", "marks", "distinct")


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its text has it earlier, and whether its text has it elsewhere."""
    keys = spans.mix(hashes + owner.astype(np.uint64) * np.uint64(spans.BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    elsewhere[order[1:]] = same
    elsewhere[order[:-1]] |= same
    return earlier, elsewhere


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of each text. Words are split at ASCII white space, lines at line feeds.

    word_chars counts the code points of words, n_dup_lines the lines with a word that equal an earlier line,
    n_repeat_words the words in runs of three that the text has more than once, n_distinct its different words.
    """
    data, offsets = spans.text_bytes(texts)
    words, lines = spans.split(data, offsets, spans.NOT_WHITE), spans.split(data, offsets, spans.NOT_LINE_FEED)
    hashes, owner, n = words.hashes(), words.owner, len(words.starts)

    def bytes_in(chosen: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(chosen, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    spoken = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    again, _ = _repeats(lines.owner, lines.hashes())
    runs = np.flatnonzero(spans.whole(words, 3))
    _, twice = _repeats(owner[runs], spans.windows(hashes, 3)[runs])
    known, _ = _repeats(owner, hashes)
    return {
        "n_words": words.counts,
        "word_chars": bytes_in(spans.NOT_WHITE[data] & (data & 0xC0 != 0x80)),
        "n_symbols": bytes_in(SYMBOLS[data]),
        "n_dup_lines": spans.per_text(lines, again & spoken),
        "n_repeat_words": spans.per_text(words, spans.covered(runs[twice], 3, n)),
        "n_capitals": bytes_in(CAPITALS[data]),
        "n_marks": bytes_in(MARKS[data]),
        "n_distinct": spans.per_text(words, ~known),
    }


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """``FEATURES``, which the forest splits on: the statistics in proportion to the words or characters of a text.

    Different words grow more slowly than words, about with their 0.85th power.
    """
    words, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    return np.stack([
        stats["word_chars"] / words, stats["n_symbols"] / words, stats["n_capitals"] / chars, stats["n_marks"] / words,
        stats["n_distinct"] / words ** 0.85], axis=1)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[name].to_numpy(zero_copy_only=False) for name in FEATURES], axis=1)


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy(zero_copy_only=False) for name in STATISTICS}


def quantiles(values: DataFrame, low: float, high: float) -> np.ndarray:
    """The ``low`` and ``high`` quantiles of each column of ``values`` (doubles of 0 or more), as two rows.

    Every value counts. They are counted by steps of a ten-thousandth, of the value or of 1, and a quantile is the end of its step.
    """
    step = lambda c: F.floor(F.log1p(c) * 10_000) + 1
    steps = values.select(F.posexplode(F.array(*[step(c) for c in values.columns])).alias("column", "step")).groupBy("column", "step").count()
    upto, every = Window.partitionBy("column").orderBy("step"), Window.partitionBy("column")
    reached = steps.select("column", "step", (F.sum("count").over(upto) / F.sum("count").over(every)).alias("share"))
    found = reached.groupBy("column").agg(*[F.min(F.when(F.col("share") >= share, F.col("step"))) for share in (low, high)]).sort("column").collect()
    return np.expm1(np.array([row[1:] for row in found], float).T / 10_000)


def fit(stats: DataFrame, labels: DataFrame, folder: str) -> tuple[IsolationForest | None, float]:
    """A forest from half of the good labelled documents and a threshold from the other half.

    All labelled documents count, but for those that the fixed rules fail. Good and bad ones together give the range that
    splits are drawn from; a hash of doc_id tells the halves. With fewer than 50 good ones there is no forest.
    ``folder`` gets the labelled documents' features.
    """
    def featured(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["good"], batch["held_out"], *map(pa.array, features(_columns(batch)).T)], ["good", "held_out", *FEATURES])

    marked = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    schema = "good boolean, held_out boolean, " + ", ".join(f"{name} double" for name in FEATURES)
    (stats.where(~base_failed()).join(marked, "doc_id")
     .select(F.col("quality").eqNullSafe(1).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1).alias("held_out"), *STATISTICS)
     .mapInArrow(featured, schema).write.parquet(f"{folder}/labelled"))
    labelled = stats.sparkSession.read.schema(schema).parquet(f"{folder}/labelled")
    halves = {row["held_out"]: row["count"] for row in labelled.where("good").groupBy("held_out").count().collect()}
    if sum(halves.values()) < 50 or len(halves) < 2:
        return None, 1.0
    grown = IsolationForest.grow(*quantiles(labelled.select(*FEATURES), 0.01, 0.99))

    def count(batches) -> Iterator[pa.RecordBatch]:
        counts = sum(grown.counts(_values(batch)) for batch in batches)
        if np.any(counts):
            node = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(counts.flat[node])], ["node", "n"])

    counts = np.zeros(grown.feature.shape, int)
    for row in labelled.where("good AND NOT held_out").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).collect():
        counts.flat[row["node"]] = row["n"]
    forest = grown.settled(counts)

    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(forest.scores(_values(batch)))], ["score"])

    scores = labelled.where("good AND held_out").mapInArrow(score, "score double")
    return forest, float(quantiles(scores, 0, 1 - REJECTED_GOOD)[1, 0])


def base_failed():
    """The fixed rules, as a condition on the statistics."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (doc_id, text), given ``labels`` (doc_id, quality).

    Returns doc_id, ``STATISTICS``, base_failed, ``anomaly`` (the forest's score) and kept. Null and empty texts
    have no words and fail. Without enough labelled documents only the fixed rules decide. ``folder`` gets
    intermediate tables and must be new and shared by all executors. A text of any length is read as a whole, and an
    empty table gives an empty one. Other columns are ignored.
    """
    def measure(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            stats = statistics(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(stats[s]) for s in STATISTICS]], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema).write.parquet(f"{folder}/statistics")
    stats = docs.sparkSession.read.schema(schema).parquet(f"{folder}/statistics")
    forest, threshold = fit(stats, labels, folder)

    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.scores(features(_columns(batch))) if forest else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "anomaly"])

    return (stats.mapInArrow(score, schema + ", anomaly double").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)))
