"""Fixed-size sketches for approximate distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: about 8 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, to be merged with ``hll_union_agg``.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), REGISTER_BITS
    )
