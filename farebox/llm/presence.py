"""A bitmap of fixed size that says which hashes a table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def presence(frame: DataFrame, column: str) -> np.ndarray:
    """Mark the 64-bit hashes in `column`; the result takes 2 MB whatever the size of `frame`."""
    slot = F.shiftrightunsigned(column, 64 - BITS) + 1
    found = frame.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros(1 << BITS - 3, np.uint8)
    for bucket, bits in found.where("bucket is not null").collect():
        bitmap[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def maybe_held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the marked table."""
    slots = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
