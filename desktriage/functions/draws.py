"""Deterministic pseudo-random values derived by hashing a seed, a salt and a row key.

Results do not depend on storage layout or partitioning, and are stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_digest(seed: int, salt: str, key: Column) -> Column:
    """Return the MD5 digest of ``seed|salt|key``, a pseudo-random sort key that other SQL engines can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}|{salt}|"), key.cast("string")))


def random_long(seed: int, salt: str, *keys: Column) -> Column:
    """Return a pseudo-random bigint."""
    return F.xxhash64(F.lit(f"{seed}|{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_long(seed, salt, *keys), 11) / 2.0**53


def random_int_below(
    bound: Column | int, seed: int, salt: str, *keys: Column
) -> Column:
    """Return a pseudo-random integer from 0 to ``bound - 1``."""
    return F.pmod(random_long(seed, salt, *keys), F.lit(bound))
