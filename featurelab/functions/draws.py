"""Deterministic pseudorandom values that depend only on a seed and the row key.

Unlike `rand`, they are stable across task retries and repartitioning.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log1p, shiftrightunsigned, sqrt, xxhash64

from featurelab.functions import ColumnOrName

_MANTISSA_BITS = 53
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def random_bits(seed: int | str, *key_cols: ColumnOrName) -> Column:
    """Hash the seed and key columns to a bigint that is uniformly distributed over its full range."""
    return xxhash64(lit(str(seed)), *key_cols)


def extend_random_bits(base_hash: int, keys: np.ndarray) -> np.ndarray:
    """Extend a `random_bits` result with one more bigint key inside a task, using XXH64 seeded with `base_hash`."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    hashes = keys.astype(np.uint64) * prime2
    hashes = ((hashes << 31 | hashes >> 33) * prime1) ^ (
        (base_hash + prime5 + 8) % 2**64
    )
    hashes = (hashes << 27 | hashes >> 37) * prime1 + prime4
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return (hashes ^ hashes >> 32).view(np.int64)


def uniform(seed: int | str, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(
        random_bits(seed, *key_cols), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def gaussian(seed: int | str, *key_cols: ColumnOrName) -> Column:
    """Return a standard normal sample, using the Box-Muller transform."""
    radius = sqrt(log1p(-uniform(f"{seed}/radius", *key_cols)) * -2)
    return radius * cos(uniform(f"{seed}/angle", *key_cols) * math.tau)
