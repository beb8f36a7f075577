"""A set of keys as a bit array of fixed size, for filtering before a shuffle.

The array has the same size for any number of keys, so it can always be sent
to every task. It never misses a key of the set; it may let others through, so
an exact join follows. The more keys, the more rows pass to that join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB


def build(keys: DataFrame, key: Column) -> np.ndarray:
    """The bit array of the 64-bit values of ``key``, made on the executors."""
    at = F.shiftrightunsigned(key, 38)  # the upper 26 bits
    words = (
        keys.select(F.shiftright(at, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int")).alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    out = np.zeros(BITS // 64, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` may be in the set."""
    at = keys >> np.uint64(38)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
