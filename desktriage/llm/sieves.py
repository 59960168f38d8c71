"""Size-bounded Bloom filters for testing membership in a table of hashes.

Lookups may return a few false positives, but never false negatives.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_HASH = 2048
_MAX_BITS = 2**27


def build_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 16 MB, indexed by the low bits of each hash in ``column``."""
    n_bits = min(_MAX_BITS, _BITS_PER_HASH << df.count().bit_length())
    nonzero_words = (
        df.select(F.col(column).bitwiseAND(n_bits - 1).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom_filter)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the 64-bit hashes that may be in the Bloom filter."""
    hashes = hashes.view(np.int64)
    return (
        (bloom_filter[(hashes >> 6) & (len(bloom_filter) - 1)] >> (hashes & 63)) & 1
    ).astype(bool)
