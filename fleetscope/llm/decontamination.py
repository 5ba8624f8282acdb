"""Benchmark decontamination: find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of consecutive words. A document can hold a window only
if it holds every shingle of the window, so it's enough to join on the one that is rarest in
the corpus (for exact containment the necessary prefix is a single shingle). A match tells where in
the document the window would have to lie; if there is room for it, its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import spans
from fleetscope.llm.filters import hash_filter, held

#: The filter that lets document shingles through to the join takes 4 MB.
FILTER_BITS = 25
SHINGLE_WORDS = 5
WINDOWS = "item_id long, words array<string>, shingles array<long>"
SCANNED = ("row long, doc_id long, n_words long, "
           "found array<struct<shingle: long, at: long, lead: int, around: array<string>>>")
FOUND = pa.list_(pa.struct([
    ("shingle", pa.int64()), ("at", pa.int64()), ("lead", pa.int32()), ("around", pa.list_(pa.string()))]))


def words_of(texts: pa.Array) -> spans.Spans:
    """Lower-cased words of ASCII letters and digits and all characters beyond ASCII."""
    data, offsets = spans.text_bytes(texts)
    return spans.split(spans.ASCII_LOWER[data], offsets, spans.WORD_BYTES)


def _strings(words: spans.Spans, a: int, b: int) -> list[str]:
    return [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b], words.ends[a:b])]


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Every window of ``items`` (item_id, text) with the hashes of its shingles in order.

    An item of fewer words is one window, and a window shorter than a shingle is one shingle.
    """
    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            words, rows = words_of(batch["text"]), []
            hashes = words.hashes()
            for item, a, b in zip(batch["item_id"].to_pylist(), words.first[:-1], words.first[1:]):
                length = min(window_words, b - a)
                for at in range(a, b - length + 1 if length else a):
                    shingles = spans.windows(hashes[at:at + length], min(SHINGLE_WORDS, length))
                    rows.append((item, _strings(words, at, at + length), shingles.view(np.int64).tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())))], ["item_id", "words", "shingles"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(cut, WINDOWS)


def _held_shingles(words: spans.Spans, bitmap: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle size: the first words and hashes of the shingles that the filter lets through."""
    hashes = words.hashes()
    for size in sizes:
        shingles = spans.windows(hashes, size)
        at = np.flatnonzero(held(bitmap, shingles) & spans.whole(words, size))
        yield size, at, shingles[at]


def contamination(docs: DataFrame, items: DataFrame, folder: str, window_words: int = 10) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold windows of ``window_words`` words of ``items`` (item_id, text).

    Returns per row of docs: doc_id, n_words, ``hits`` (the numbers of the words, from 0, that lie in an occurrence
    of a window) and ``items`` (ids of the items with such windows, in order). Null and empty texts have no
    words and no hits; so do all documents where there are no items. Repeated items count once, and an item
    without id leaves hits but no item. ``folder`` gets intermediate tables and must be new and shared
    by all executors. A text of any length is read as a whole, and an empty table gives an empty one. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    item_windows(items, window_words).write.parquet(f"{folder}/windows")
    windows = (spark.read.schema(WINDOWS).parquet(f"{folder}/windows")
               .groupBy("words", "shingles").agg(F.collect_set("item_id").alias("items")))
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    known = hash_filter(shingles, "shingle", FILTER_BITS)

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            found = [shingle for _, _, shingle in _held_shingles(words_of(batch["text"]), known, sizes)]
            values, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], ["shingle", "n"])

    frequency = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    place = windows.select("words", "items", F.posexplode("shingles").alias("offset", "shingle"))
    rarity = F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset")
    prefixes = (place.join(frequency, "shingle", "left").groupBy("words", "items").agg(F.min_by(F.struct("shingle", "offset"), rarity).alias("p"))
                .select("words", "items", "p.shingle", "p.offset"))
    prefixes.write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.schema("words array<string>, items array<long>, shingle long, offset int").parquet(f"{folder}/prefixes")
    rare = hash_filter(prefixes, "shingle", FILTER_BITS)

    def scan(batches) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in spans.slices(batches, "text"):
            words = words_of(batch["text"])
            owner, found = words.owner, [[] for _ in range(batch.num_rows)]
            for size, at, hashes in _held_shingles(words, rare, sizes):
                for k, shingle in zip(at.tolist(), hashes.view(np.int64).tolist()):
                    first, end = words.first[owner[k]], words.first[owner[k] + 1]
                    a, b = max(first, k - window_words + size), min(end, k + window_words)
                    found[owner[k]].append({"shingle": shingle, "at": k - first, "lead": k - a, "around": _strings(words, a, b)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch["doc_id"], pa.array(words.counts), pa.array(found, FOUND)],
                ["row", "doc_id", "n_words", "found"])
            row += batch.num_rows

    texts.mapInArrow(scan, SCANNED).write.parquet(f"{folder}/scanned")
    scanned = spark.read.schema(SCANNED).parquet(f"{folder}/scanned")
    length, start = F.size("words"), F.col("lead") - F.col("offset") + 1
    fits = (start >= 1) & (start + length - 1 <= F.size("around"))
    matches = (scanned.select("row", F.inline("found")).join(prefixes, "shingle")
               .where(F.when(fits, F.slice("around", start, length) == F.col("words"))))
    first = F.col("at") - F.col("offset")
    hits = matches.groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence(first, first + length - 1))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    none = F.array().cast("array<long>")
    return scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("hits", none).alias("hits"), F.coalesce("items", none).alias("items"))
