"""Removal of passages that an earlier document has already.

Suffix automata find the passages: an automaton of reference passages reads a text once and tells, at each
word, how long a passage ending there the references hold. One automaton for all earlier documents
would grow with the corpus, so the references are sharded by content. Every passage of the least length
has an anchor, the shingle in it with the smallest hash; equal passages have equal anchors, so only texts
around the same anchor have to meet. Anchors of a single document, most of them, drop out first. Where all
texts around an anchor are the same, their hashes settle which is first; the others go to the automata.

An anchor that very many documents have could bring an unbounded number of different texts together.
Its passages are keyed by their own hash instead, so that only equal ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm import spans
from fleetscope.llm.automaton import SuffixAutomaton
from fleetscope.llm.filters import hash_filter, held

SHINGLE_WORDS = 5
#: Documents from which on the passages of an anchor are keyed by their own hash.
COMMON = 1000
#: Sizes of the filters of anchors that several and very many documents have: 16 MB and 0.5 MB.
SHARED_BITS, COMMON_BITS = 27, 22
#: Size of the filter of documents that lose words: 2 MB.
TOUCHED_BITS = 24
#: A piece with more than this share of all places is frequent (at most 1,000 are); its places are dealt over that many tasks.
FREQUENT, DEALT = 0.001, 256
CLEANED = ["doc_id", "text", "n_words", "n_removed", "carried"]
PLACES = "key long, piece long, owner long, version long, first long, passages long"


def anchors(words: spans.Spans, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages of ``length`` words with one anchor: first passage, number of passages, anchor's hash."""
    shingles = spans.windows(words.hashes(), SHINGLE_WORDS)
    inside = np.flatnonzero(spans.whole(words, length))
    span = length - SHINGLE_WORDS + 1
    least = shingles[inside]
    for k in range(1, span):
        least = np.minimum(least, shingles[inside + k])
    place = inside.copy()
    for k in reversed(range(span)):  # of equal shingles the first is the anchor
        place = np.where(shingles[inside + k] == least, inside + k, place)
    new = np.ones(len(inside), bool)
    new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)
    runs = np.flatnonzero(new)
    return inside[runs], np.diff(np.append(runs, len(inside))), least[runs]


def _pieces(words: spans.Spans, length: int, shared: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """What has to be compared: first passage, number of passages, key of those to meet, and hash of the piece."""
    first, count, key = anchors(words, length)
    some = held(shared, key)
    first, count, key = first[some], count[some], key[some]
    passages = spans.windows(words.hashes(), length)
    often = held(common, key)
    alone = np.repeat(first[often] - np.cumsum(count[often]) + count[often], count[often]) + np.arange(count[often].sum())
    first = np.concatenate([first[~often], alone])
    count = np.concatenate([count[~often], np.ones(len(alone), np.int64)])
    key = np.concatenate([key[~often], passages[alone]])
    piece = spans.mix(passages[first] * np.uint64(3) + passages[first + count - 1]) if len(first) else key
    return first, count, key, piece


def _known(batches, length: int) -> Iterator[pa.RecordBatch]:
    """Add to each piece which of its passages a smaller owner has, as bits; pieces come sorted by key and owner."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("key", "piece", "owner", "text"))))
    out = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        automaton, waiting = SuffixAutomaton(), None
        for key, piece, owner, text in group:
            if waiting:
                automaton.add(*waiting)
            words = text.split(" ")
            owners = automaton.first_owners(words, length) if waiting else ()
            out.append((key, piece, sum(1 << k for k, x in enumerate(owners) if x is not None and x < owner)))
            waiting = words, owner
            if len(out) >= 50_000:
                yield _batch(out)
                out = []
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["key", "piece", "known"])


def _without(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Take the passages listed in ``found`` (first passage, bits of the removed ones) out of the texts of a batch."""
    words = spans.split(*spans.text_bytes(batch["text"]), spans.NOT_WHITE)
    found = batch["found"].to_pylist()
    starts = [first + x["first"] + k for first, own in zip(words.first.tolist(), found) for x in own or ()
              for k in range(x["known"].bit_length()) if x["known"] >> k & 1]
    gone = spans.covered(np.array(starts, np.int64), length, len(words.starts))
    # A removed word goes with the white space up to the next word of its text.
    ends = np.append(words.starts[1:], len(words.data))[:len(words.starts)]
    ends = np.minimum(ends, words.offsets[1:][words.owner])
    steps = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(steps, words.starts[gone], 1)
    np.subtract.at(steps, ends[gone], 1)
    keep = np.cumsum(steps[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep]))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], text.cast(pa.string()), pa.array(words.counts), pa.array(spans.per_text(words, gone)), batch["carried"]],
        CLEANED)


def _untouched(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = spans.split(*spans.text_bytes(batch["text"]), spans.NOT_WHITE)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], batch["text"].fill_null(""), pa.array(words.counts), pa.array(np.zeros(batch.num_rows, np.int64)), batch["carried"]],
        CLEANED)


def find_repeats(owned: DataFrame, folder: str, length: int) -> DataFrame:
    """Where rows of ``owned`` (owner, version, text) hold passages that one with a smaller owner has.

    Returns per (owner, version) the list ``found`` of (first passage, bits of the repeated ones from there).
    """
    spark = owned.sparkSession

    def anchored(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            words = spans.split(*spans.text_bytes(batch["text"]), spans.NOT_WHITE)
            first, _, key = anchors(words, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch["owner"].take(pa.array(words.owner[first]))], ["key", "owner"])

    met = (owned.select("owner", "text").mapInArrow(anchored, "key long, owner long").groupBy("key")
           .agg(F.min("owner").alias("low"), F.max("owner").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high"))
    met.select("key", "n").write.parquet(f"{folder}/anchors")
    met = spark.read.schema("key long, n long").parquet(f"{folder}/anchors")
    shared = hash_filter(met, "key", SHARED_BITS)
    common = hash_filter(met.where(F.col("n") >= COMMON), "key", COMMON_BITS)

    def place(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            words = spans.split(*spans.text_bytes(batch["text"]), spans.NOT_WHITE)
            first, count, key, piece = _pieces(words, length, shared, common)
            owner = words.owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(piece.view(np.int64)), batch["owner"].take(pa.array(owner)),
                 batch["version"].take(pa.array(owner)), pa.array(first - words.first[owner]), pa.array(count)],
                ["key", "piece", "owner", "version", "first", "passages"])

    places = owned.mapInArrow(place, PLACES)
    places.groupBy("key", "piece").agg(F.min("owner").alias("least"), F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema("key long, piece long, least long, n long").parquet(f"{folder}/pieces")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("piece").isin([r["piece"] for r in pieces.where(F.col("n") > FREQUENT * total).select("piece").collect()])
    several = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unlike = hash_filter(several, "key", SHARED_BITS)

    def tell(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            words = spans.split(*spans.text_bytes(batch["text"]), spans.NOT_WHITE)
            first, count, key, piece = (x[held(unlike, y[2])] for y in [_pieces(words, length, shared, common)] for x in y)
            text, starts, ends = spans.joined(words)
            said = [text[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first + count + length - 2].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(piece.view(np.int64)), batch["owner"].take(pa.array(words.owner[first])),
                 pa.array(said, pa.string())], ["key", "piece", "owner", "text"])

    told = (owned.mapInArrow(tell, "key long, piece long, owner long, text string")
            .groupBy("key", "piece", "text").agg(F.min("owner").alias("owner")))
    known = (told.repartition("key").sortWithinPartitions("key", "owner", "piece")
             .mapInArrow(lambda batches: _known(batches, length), "key long, piece long, known long").where("known != 0"))
    every = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("passages").cast("int")) - 1
    repeated = F.when(F.col("owner") > F.col("least"), every).otherwise(F.coalesce("known", F.lit(0)))
    places = places.withColumn("part", F.when(frequent, F.pmod(F.xxhash64("owner"), F.lit(DEALT)).cast("int")).otherwise(0))
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(DEALT - 1))).otherwise(F.array(F.lit(0)))
    # A piece that is at one place only and not known from other texts repeats nothing.
    judged = pieces.join(known, ["key", "piece"], "left").where("n > 1 OR known IS NOT NULL").withColumn("part", F.explode(parts))
    return (places.join(judged, ["key", "piece", "part"])
            .select("owner", "version", "first", repeated.alias("known")).where("known != 0")
            .groupBy("owner", "version").agg(F.collect_list(F.struct("first", "known")).alias("found")))


def remove_repeats(docs: DataFrame, folder: str, length: int = 13, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) the words of passages that a document with a smaller doc_id has.

    A passage is ``length`` consecutive words, split at ASCII white space and compared as they are; all are judged
    on the texts as given. Returns per row doc_id, the text that is left, n_words and n_removed, and as struct
    ``carried`` the given columns of docs. Null and empty texts give an empty text. A null doc_id is smaller than
    any other; rows with one doc_id don't affect each other. ``folder`` gets intermediate tables and must be new
    and shared by all executors. A text of any length is read as a whole, and an empty table gives an empty one.
    """
    if not SHINGLE_WORDS < length < SHINGLE_WORDS + 63:
        raise ValueError(f"passages of {length} words are not supported")
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.struct(*carried).alias("carried"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("owner"), F.xxhash64("text").alias("version"))
    find_repeats(texts.select("owner", "version", "text"), folder, length).write.parquet(f"{folder}/found")
    found = texts.sparkSession.read.schema(
        "owner long, version long, found array<struct<first: long, known: long>>").parquet(f"{folder}/found")
    # Only documents that may lose words are shuffled to the list of these words.
    texts = texts.withColumn("row", F.xxhash64("owner", "version"))
    touched = hash_filter(found.select(F.xxhash64("owner", "version").alias("row")), "row", TOUCHED_BITS)

    def part(losing: bool):
        def choose(batches) -> Iterator[pa.RecordBatch]:
            for batch in spans.slices(batches, "text"):
                rows = batch["row"].to_numpy().view(np.uint64)
                chosen = batch.filter(pa.array(held(touched, rows) == losing))
                if chosen.num_rows:
                    yield chosen if losing else _untouched(chosen)
        return choose

    def clean(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            yield _without(batch, length)

    cleaned = (T.StructType().add("doc_id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
               .add(texts.schema["carried"]))
    losing = (texts.mapInArrow(part(True), texts.schema).join(found, ["owner", "version"], "left")
              .select("doc_id", "text", "found", "carried").mapInArrow(clean, cleaned))
    return texts.mapInArrow(part(False), cleaned).union(losing)
