"""Words of whole Arrow batches as byte spans with 64-bit hashes.

Text operators that look at every word of a corpus work on the UTF-8 bytes of a batch
at once: word borders come from a 256-entry class table, and all word hashes from one
running sum over the bytes. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time (a longer single text is handled alone).
SLICE_BYTES = 4 << 20
#: Bytes summed at a time; bounds the 8-byte-per-byte scratch arrays.
BLOCK = 1 << 18

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
MASK = (1 << 64) - 1

#: ASCII white space (blank, tab, line feed, vertical tab, form feed, carriage return).
WHITE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def class_table(inside: Iterable[int]) -> np.ndarray:
    """A lookup table that is true for the byte values of ``inside``."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    return table


#: Words split at ASCII white space only.
NOT_WHITE = ~class_table(WHITE)
#: Words of ASCII digits and lower-case letters and of everything beyond ASCII.
WORD_BYTES = class_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Lines, which may hold anything but a line feed.
NOT_LINE_FEED = ~class_table([0x0A])

_lower = np.arange(256, dtype=np.uint8)
_lower[0x41:0x5B] += 0x20
#: Maps ASCII capitals to small letters and leaves all other bytes alone.
ASCII_LOWER = _lower


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each part take at most about ``size`` bytes."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Spans:
    """Words (or lines) of a batch: byte spans, text numbers and hashes, in text order."""

    data: np.ndarray
    offsets: np.ndarray  # of the texts in data
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # number of the first word of each text, and of all words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def split(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """Find the maximal runs of ``inside`` bytes of every text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Spans(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    within = inside[data]
    opens, closes = within.copy(), within.copy()
    opens[1:] &= ~within[:-1]
    closes[:-1] &= ~within[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = within[edges]
    closes[edges - 1] = within[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Spans(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def joined(words: Spans) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words with one blank behind each that another follows, and their starts and ends there.

    Runs of words are slices of the result, whatever white space stood between them.
    """
    counts = words.counts
    last = np.zeros(len(words.starts), bool)
    last[words.first[1:][counts > 0] - 1] = True
    keep = np.zeros(len(words.data) + 1, np.int8)
    keep[words.starts], keep[-1] = 1, 0
    keep[words.ends] -= 1  # a word never starts where another ends, except at the border of two texts
    inside = np.cumsum(keep[:-1]).astype(bool)
    data, blanks = words.data.copy(), words.ends[~last]
    inside[blanks], data[blanks] = True, 0x20
    place = np.concatenate([[0], np.cumsum(inside)])
    return data[inside].tobytes(), place[words.starts], place[words.ends]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``; equal spans have equal hashes.

    With S the running sum of (byte + 1) * BASE**position, a span's polynomial hash is
    (S[end] - S[start]) * BASE**-start, all modulo 2**64.
    """
    left, right = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    carry = np.zeros(1, np.uint64)
    inverse = pow(BASE, -1, 1 << 64)
    for base in range(0, len(data), BLOCK):
        part = data[base:base + BLOCK]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS[:len(part)], out=sums[1:])
        sums = sums * np.uint64(pow(BASE, base, 1 << 64)) + carry
        a, b = np.searchsorted(starts, (base, base + len(part)))
        at = starts[a:b] - base
        left[a:b] = sums[at]
        right[a:b] = INVERSES[at] * np.uint64(pow(inverse, base, 1 << 64))
        a, b = np.searchsorted(ends, (base + 1, base + len(part) + 1))
        carry = sums[-1:]
        if a < b:
            left[a:b] = sums[ends[a:b] - base] - left[a:b]
    return mix(left * right)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words, by their first word.

    Runs may cross from one text to the next; ``whole`` tells which do not.
    """
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(BASE) + hashes[k:k + n]
    return mix(out)


def whole(spans: Spans, length: int) -> np.ndarray:
    """For each run of ``length`` words, whether it lies in one text."""
    owner = spans.owner
    n = max(0, len(owner) - length + 1)
    return owner[:n] == owner[length - 1:length - 1 + n] if n else np.zeros(0, bool)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each of ``total`` words, whether a run of ``length`` words from ``starts`` covers it."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, np.minimum(starts + length, total), 1)
    return np.cumsum(steps[:total]) > 0


def per_text(spans: Spans, values: np.ndarray) -> np.ndarray:
    """Sum a value per word over each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[spans.first[1:]] - sums[spans.first[:-1]]
