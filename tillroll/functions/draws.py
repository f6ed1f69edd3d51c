"""Hash-based random sampling that is deterministic regardless of retries, row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.exact import as_fraction

SEED = 42


def uniform(key: str, seed: int = SEED) -> Column:
    """Return a uniform pseudorandom value in [0, 1), independent across keys and seeds."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def is_in_sample(key: Column | str, fraction: float, seed: int = SEED) -> Column:
    """Check whether a key falls in a pseudorandom sample of ``fraction`` of all keys.

    Uses the first 32 bits of the MD5 digest of ``seed:key``, so other tools can reproduce the sample.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    threshold = math.ceil(as_fraction(fraction) * 2**32)
    return (
        F.lit(True)
        if threshold >= 2**32
        else F.substring(digest, 1, 8) < f"{threshold:08x}"
    )
