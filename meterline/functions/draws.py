"""Deterministic pseudorandom values derived by hashing a row's key.

``rand(seed)`` depends on how rows are partitioned. These values are reproducible across clusters,
row orderings and task retries.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform sample from [0, 1), independent across keys, seeds and salts."""
    digest = hashlib.blake2b(f"{seed}:{salt}".encode(), digest_size=8).digest()
    key_hash = xxhash64(lit(int.from_bytes(digest, "big", signed=True)), key)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
