"""Seeded randomness that is deterministic regardless of row order, file layout or task retries."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def derived_seed(*parts: int | str) -> int:
    """Derive a 31-bit seed from ``parts`` that is stable across processes."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:4]) >> 1


def ticket(seed: int, *key_cols: Column) -> Column:
    """Return a uniform, non-negative sampling hash that depends only on the seed and the key columns."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *key_cols), 1)
