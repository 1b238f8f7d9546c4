"""Deterministic pseudorandom values.

Values are derived from a hash of the row key, so unlike ``rand()`` they are unaffected by row order,
partitioning and task retries. Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.rules import SEED


def random_uniform(salt: str, key: Column, seed: int = SEED) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return F.shiftrightunsigned(_random_bits(salt, key, seed), 11) / float(2**53)


def random_integer(
    upper_bound: Column | int, salt: str, key: Column, seed: int = SEED
) -> Column:
    """Sample a long uniformly from 0 to ``upper_bound - 1``."""
    return F.pmod(_random_bits(salt, key, seed), F.lit(upper_bound))


def choice(options: Column, salt: str, key: Column, seed: int = SEED) -> Column:
    """Sample an element uniformly from a non-empty array, or return null if the array is null."""
    return F.get(
        options, random_integer(F.array_size(options), salt, key, seed).cast("int")
    )


def _random_bits(salt: str, key: Column, seed: int) -> Column:
    return F.xxhash64(key, F.lit(f"{seed}/{salt}"))
