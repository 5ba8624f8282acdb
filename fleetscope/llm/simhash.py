"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingle hashes have it,
so similar documents differ in few bits. Fingerprints are cut into d + 4 blocks: two that differ in at
most d bits have at least four blocks in common (pigeonhole). They are joined on every choice of four blocks,
and the distance of those that meet is checked. Where very many meet, the bits left open are cut into blocks in the
same way. With d = 2 at most 8 bits then stay open, so that a fingerprint meets at most 255 others at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import spans
from fleetscope.llm.components import connected_components

SEED = 42
#: Shingles whose bits are counted at a time (counts fit 16 bits); bounds the scratch arrays.
PART = 1 << 14
#: Blocks that two close fingerprints have in common.
SHARED_BLOCKS = 4
#: Fingerprints with four blocks in common from which on the other blocks are cut again.
CROWDED = 256


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text over its shingles of ``shingle_words`` lower-cased words.

    A text of fewer words has one shingle of all of them; one without words has fingerprint 0.
    """
    data, offsets = spans.text_bytes(texts)
    words = spans.split(spans.ASCII_LOWER[data], offsets, spans.NOT_WHITE)
    counts, (text, starts, ends) = words.counts, spans.joined(words)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.cumsum(shingles) - shingles
    opening = np.arange(shingles.sum()) + np.repeat(words.first[:-1] - first, shingles)
    closing = np.minimum(opening + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    some = np.flatnonzero(shingles)
    begin, ones = first[some], np.zeros((len(some), 64), np.int64)
    for at in range(0, len(opening), PART):
        borders = zip(starts[opening[at:at + PART]].tolist(), ends[closing[at:at + PART]].tolist())
        hashes = np.array([digest(text[a:b], SEED) for a, b in borders], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        own = slice(np.searchsorted(begin, at, "right") - 1, np.searchsorted(begin, at + len(hashes)))
        ones[own] += np.add.reduceat(bits, np.maximum(begin[own] - at, 0), axis=0, dtype=np.uint16)

    out = np.zeros(len(counts), np.uint64)
    out[some] = np.packbits(2 * ones > shingles[some, None], axis=1).view(">u8")[:, 0]
    return out


def _cuts(positions: list[int], distance: int) -> list[list[int]]:
    """Choices of ``distance`` out of ``distance`` + 4 blocks of bit positions; any ``distance`` bits lie within one of them."""
    blocks = [x.tolist() for x in np.array_split(np.array(positions, int), distance + SHARED_BLOCKS)]
    return [sum(chosen, []) for chosen in combinations(blocks, distance)]


def _rest(positions: list[int]) -> int:
    """All other bits, as the mask of a signed long."""
    return ~sum(1 << x if x < 63 else -1 << 63 for x in positions)


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """All pairs (a, b), a > b, of the distinct fingerprints ``f`` that differ in 1 to ``distance`` (up to 3) bits."""
    if distance not in range(4):
        raise ValueError(f"a distance of 0 to 3 bits is supported, not {distance}")
    cuts = _cuts(list(range(64)), distance)
    masks = F.array(*[F.lit(_rest(cut)).cast("long") for cut in cuts])
    finer = F.array(*[F.array(*[F.lit(_rest(part)).cast("long") for part in _cuts(cut, distance)]) for cut in cuts])

    def buckets(masks):
        return F.posexplode(F.transform(masks, lambda mask: F.col("f").bitwiseAND(mask)))

    blocks = distinct.select("f", buckets(masks).alias("cut", "shared"))
    sizes = blocks.groupBy("cut", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = blocks.join(sizes, ["cut", "shared"])
    crowded = (met.where(F.col("n") > CROWDED).select("f", "cut", buckets(F.get(finer, F.col("cut"))).alias("part", "shared"))
               .select("f", (F.col("cut") * len(cuts) + F.col("part") + len(cuts)).alias("cut"), "shared"))
    met = met.where(F.col("n") <= CROWDED).select("f", "cut", "shared").union(crowded)
    pairs = met.withColumnRenamed("f", "a").join(met.withColumnRenamed("f", "b"), ["cut", "shared"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return pairs.where((F.col("a") > F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked by steps of up to ``distance`` bits.

    Returns per row doc_id, ``fingerprint`` (as a signed long) and ``component_id``, the smallest doc_id
    of its group. Null and empty texts have fingerprint 0 and are linked like others. Repeated rows stay;
    a null doc_id is never a group's smallest unless it has no other. ``folder`` gets intermediate
    tables and must be new and shared by all executors. A text of any length is read as a whole, which takes about 150 bytes per
    shingle; an empty table gives an empty one. Other columns are ignored.
    """
    def sign(batches) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text"):
            signed = fingerprints(batch["text"], shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(signed)], ["doc_id", "f"])

    schema = "doc_id long, f long"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema).write.parquet(f"{folder}/fingerprints")
    signed = docs.sparkSession.read.schema(schema).parquet(f"{folder}/fingerprints")
    distinct = signed.groupBy("f").agg(F.min("doc_id").alias("least"))
    parts = connected_components(link_fingerprints(distinct.select("f"), distance), folder)
    named = distinct.join(parts, distinct["f"] == parts["node"], "left").select(
        "f", "least", F.coalesce("component", "f").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(smallest, "component").select("f", "component_id")
    return signed.join(groups, "f").select("doc_id", F.col("f").alias("fingerprint"), "component_id")
