"""Fixed-size bitmaps of keys, small enough to send to every worker.

A bitmap answers "may this key be in the set?". It has no false "no"; a false "yes" only lets a row
through that a later exact step drops. Its size is set beforehand and does not grow with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

BLOCK_BITS = 32768


def collect_bitmap(keys: DataFrame, hashed: Column, bits: int) -> np.ndarray:
    """The bitmap of ``hashed`` (a column of 64-bit hashes) as ``bits / 8`` bytes."""
    position = F.pmod(hashed, F.lit(bits))
    rows = (keys.select(position.alias("p")).groupBy(F.floor(F.col("p") / BLOCK_BITS).alias("block"))
            .agg(F.bitmap_construct_agg((F.col("p") % BLOCK_BITS).cast("long")).alias("bytes")).collect())
    bitmap = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in rows:
        bitmap[row["block"]] = np.frombuffer(row["bytes"], np.uint8)
    return bitmap.reshape(-1)


def may_contain(bitmap: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """For each hash (signed or unsigned 64-bit), whether its bit is set."""
    position = hashed.astype(np.int64, copy=False) % (len(bitmap) * 8)
    return (bitmap[position >> 3] >> (position & 7).astype(np.uint8)) & 1 == 1


def filter_batch(batch: pa.RecordBatch, bitmap: np.ndarray, column: str) -> pa.RecordBatch:
    """The rows of a batch whose hash column may be in the set."""
    return batch.filter(pa.array(may_contain(bitmap, batch.column(column).to_numpy(zero_copy_only=False))))
