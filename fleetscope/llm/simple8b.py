"""Simple-8b: 64-bit words that each hold as many small numbers as fit.

The upper 4 bits of a word select how many numbers the other 60 bits hold, all of one
width. Numbers are coded in blocks of ``BLOCK_IDS`` whose first words are listed, so that a
block can be decoded alone and all blocks can be coded side by side. Numbers over 60 bits
are escapes: the words hold 0 in their place, and (position, number) pairs hold their value.
"""

from __future__ import annotations

import numpy as np

#: Numbers per word, by selector from 0; each takes 60 // count bits.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60
BLOCK_IDS = 4096


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each number takes, at least 1."""
    bits = np.ones(values.shape, np.uint8)
    for shift in range(1, PAYLOAD_BITS):
        more = values >> np.uint64(shift) > 0
        if not more.any():
            break
        bits += more
    return bits


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code unsigned numbers; returns the words, each block's first word, and the escapes."""
    ids = ids.astype(np.uint64)
    wide = np.flatnonzero(ids >> np.uint64(PAYLOAD_BITS))
    escapes = np.stack([wide.astype(np.uint64), ids[wide]], axis=1)
    ids[wide] = 0
    blocks = -(-len(ids) // BLOCK_IDS)
    need = np.full((blocks, BLOCK_IDS), 255, np.uint8)  # behind the last number nothing fits
    need.reshape(-1)[:len(ids)] = _bits(ids)
    selector = np.zeros((blocks, BLOCK_IDS), np.uint8)
    widest, reach = need, 1
    for k, count in enumerate(COUNTS[1:], 1):
        later = np.full_like(widest, 255)
        later[:, :BLOCK_IDS - (count - reach)] = widest[:, count - reach:]
        widest, reach = np.maximum(widest, later), count
        fits = widest <= PAYLOAD_BITS // count
        if not fits.any():  # nor will longer runs in fewer bits
            break
        selector[fits] = k
    # Every block is walked from its start, one word of each block at a time.
    selector, steps = selector.reshape(-1), np.array(COUNTS)
    at = np.arange(blocks) * BLOCK_IDS
    ends = np.minimum(at + BLOCK_IDS, len(ids))
    opens = np.zeros(len(ids), bool)
    while len(at):
        opens[at] = True
        at = at + steps[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.flatnonzero(opens)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    for k in np.unique(chosen):
        rows, count = np.flatnonzero(chosen == k), COUNTS[k]
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(PAYLOAD_BITS // count)
        words[rows] |= np.bitwise_or.reduce(ids[starts[rows, None] + np.arange(count)] << shifts, axis=1)
    return words, np.searchsorted(starts, np.arange(blocks) * BLOCK_IDS), escapes


def decode(words: np.ndarray, escapes: np.ndarray | None = None) -> np.ndarray:
    """The numbers held by ``words``: by all, or by those of some blocks."""
    selector = (words >> np.uint64(PAYLOAD_BITS)).astype(np.int64)
    ends = np.cumsum(np.array(COUNTS)[selector])
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    for k in np.unique(selector):
        rows, count = np.flatnonzero(selector == k), COUNTS[k]
        width = PAYLOAD_BITS // count
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
        out[(ends[rows] - count)[:, None] + np.arange(count)] = (
            words[rows, None] >> shifts) & np.uint64((1 << width) - 1)
    if escapes is not None and len(escapes):
        out[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return out
