"""Deterministic pseudo-random sampling based on a hash of each row's key.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log1p, shiftrightunsigned, size, xxhash64

from forecourt.functions.columns import ColumnOrName

_MANTISSA_BITS = 53
_NEGLIGIBLE_TAIL = 1e-14


def hash_draw(key: ColumnOrName, salt: str, seed: int) -> Column:
    """Hash the key to a pseudo-random 64-bit value. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def hash_uniform(key: ColumnOrName, salt: str, seed: int) -> Column:
    """Hash the key to a uniform sample on [0, 1)."""
    bits = shiftrightunsigned(hash_draw(key, salt, seed), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def exponential(uniform: Column, mean: float) -> Column:
    """Map a uniform sample to an exponential sample with the given mean."""
    return -mean * log1p(-uniform)


def integer_between(uniform: Column, low: int, high: int) -> Column:
    """Map a uniform sample to an integer from ``low`` (inclusive) to ``high`` (exclusive)."""
    return (low + floor(uniform * (high - low))).cast("int")


def one_of(uniform: Column, choices: Sequence[object]) -> Column:
    """Map a uniform sample to one of ``choices``, each with equal probability."""
    return lit(list(choices))[integer_between(uniform, 0, len(choices))]


def poisson(uniform: Column, mean: float) -> Column:
    """Map a uniform sample to a Poisson count using the inverse CDF. Requires a small mean."""
    if not 0 < mean <= 100:
        raise ValueError("mean must be above 0 and at most 100")
    cdf = [math.exp(-mean)]
    pmf = cdf[0]
    while len(cdf) <= mean or pmf > _NEGLIGIBLE_TAIL:
        pmf *= mean / len(cdf)
        cdf.append(cdf[-1] + pmf)
    return size(F.filter(lit(cdf), lambda p: p <= uniform))
