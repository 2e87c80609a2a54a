"""Deterministic pseudo-random values computed by hashing a row's key.

Unlike ``rand``, they do not depend on partitioning or row order, so reruns and task retries give the same values.
``salt`` keeps the values used by different steps independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_long(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(random_long(seed, salt, *keys), 11) / float(2**53)


def random_index(size: Column, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return pmod(random_long(seed, salt, *keys), size)
