"""Deterministic sampling based on a hash of a seed and the row key.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# P(X <= n) for X ~ Poisson(1), truncated where the tail probability falls below 1e-12.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(15)))


def uniform(salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform sample in [0, 1) per key. Different salts give independent samples."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def uniform_to_poisson(uniform_col: str) -> Column:
    """Convert uniform samples to Poisson(1) counts using the inverse CDF."""
    cases = " ".join(
        f"WHEN `{uniform_col}` < {p!r}D THEN {n}" for n, p in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {cases} ELSE {len(_POISSON_CDF)} END")


def hash_bucket(key_col: str, n_buckets: int) -> Column:
    """Hash keys uniformly into buckets 0 to ``n_buckets - 1``."""
    return F.expr(f"int(pmod(xxhash64(bigint(`{key_col}`)), {n_buckets}))")
