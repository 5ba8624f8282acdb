"""Packing by power-of-two pieces: fixed-length training sequences without padding.

Each document's ids are cut into pieces of the full sequence length and then of the
powers of two that make up the rest, longest first. Every piece is a sequence of its
own, so no sequence crosses documents and none is padded; sequences of one length form a
bucket from which rectangular batches can be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.spans import slices
from fleetscope.llm.tokens import encoded

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
#: Leaves 59 bits below the bucket for Spark's numbering of rows within partitions.
BUCKET_SHIFT = 59


def piece_lengths(total: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``total`` ids: full ones, then the binary digits of the rest."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), each document ending with ``end_id``, and cut it into sequences.

    ``longest`` is a power of two. Returns per piece its document, first id (``start``), length,
    document's number of ids, little-endian 32-bit ``ids``, sequence and ``offset`` there (0).
    Sequence ids sort by length. A null or empty text gives one sequence of one id; repeated rows
    are packed each; a text of any length is packed as a whole; an empty table gives no sequences; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(batch["text"].to_pylist(), vocabulary, end_id)):
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, len(ids), ids[start:start + length].tobytes()))
                    start += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    bucket = F.log2("length").cast("long")
    return pieces.withColumns({
        "sequence_id": F.shiftleft(bucket, BUCKET_SHIFT).bitwiseOR(F.monotonically_increasing_id()),
        "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences so that each length has a folder of its own."""
    sequences.write.partitionBy("length").parquet(path)
