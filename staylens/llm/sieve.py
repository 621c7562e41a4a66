"""A bitmap of keys, of fixed size, to drop most non-matching rows before a join.

A key that was put in always passes; others pass now and then, more often the
more keys there are.  A join must therefore still follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB, however many keys there are


def build_sieve(keys: DataFrame, column: str) -> np.ndarray:
    """Mark the values of a bigint column; at most 2**20 partial words reach the driver."""
    slot = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    words = (keys.where(F.col(column).isNotNull())
             .select(F.shiftright(slot, 6).alias("word"),
                     slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
             .toArrow())
    sieve = np.zeros(1 << (BITS - 6), np.int64)
    sieve[words["word"].to_numpy()] = words["bits"].to_numpy()
    return sieve


def passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.astype(np.int64) & ((1 << BITS) - 1)
    return (sieve[slot >> 6] >> (slot & 63)) & 1 == 1
