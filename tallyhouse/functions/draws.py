"""Deterministic pseudorandom values derived from a seed and a row number.

Unlike ``F.rand(seed)``, these values do not depend on partitioning, so generated tables are
reproducible across clusters and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_uint32(row_no: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform integer in [0, 2^32 - 1]. Different salts give independent values."""
    return F.shiftrightunsigned(_hash_bits(row_no, seed, salt), 32)


def normal(
    row_no: Column | str, seed: int, salt: str, mean: float, stddev: float
) -> Column:
    """Return a normally distributed double using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(_uniform_double(row_no, seed, f"{salt}.radius")))
    angle = 2 * math.pi * _uniform_double(row_no, seed, f"{salt}.angle")
    return mean + stddev * radius * F.cos(angle)


def uuid_v4(row_no: Column | str, seed: int, salt: str) -> Column:
    """Return a lowercase UUIDv4: 122 pseudorandom bits plus the version and variant bits."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), row_no))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def _hash_bits(row_no: Column | str, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), row_no)


def _uniform_double(row_no: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform double in (0, 1]."""
    return (F.shiftrightunsigned(_hash_bits(row_no, seed, salt), 11) + 1) / float(2**53)
