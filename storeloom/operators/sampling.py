"""Deterministic sampling by key hash.

Whether a row is kept depends only on the seed and the row's key, so the same
input and seed give the same sample whatever the partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESOLUTION = 1_000_000


def keep_with_probability(key: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of keys, decided by a hash of ``(seed, key)``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(RESOLUTION))
    return bucket < F.lit(int(round(fraction * RESOLUTION)))


def stratified_keep(stratum: Column, key: Column, fractions: dict[str, float], seed: int) -> Column:
    """Keep each row with its stratum's probability; strata not listed are kept whole."""
    expr = None
    for value, fraction in fractions.items():
        decision = keep_with_probability(key, fraction, seed)
        expr = F.when(stratum == value, decision) if expr is None else expr.when(stratum == value, decision)
    return F.lit(True) if expr is None else expr.otherwise(F.lit(True))
