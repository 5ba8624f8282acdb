"""Fixed-size filters of 64-bit hashes: may hold more than was put in, never less."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that Spark's bitmap functions hold in one row.
ROW_BITS = 4096 * 8


def hash_filter(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of 2**``bits`` bits with the bit of every hash set, from the hash's upper bits.

    Its size doesn't depend on the number of hashes (``bits`` = 27 takes 16 MB). Spark builds it row
    by row of 4 KB, and only these rows reach the driver.
    """
    value = F.shiftrightunsigned(column, 64 - bits) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(value).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bitmap")))
    out = np.zeros(((1 << bits) // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        out[row["row"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    return out.reshape(-1)


def held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` the filter may hold."""
    at = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
