"""Summaries of the event table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import start_of_day
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.joins import sums

# Duplicate rows contribute to the row count and the total, but not to the distinct event count.
MEASURES = {
    "row_count": "count(*)",
    "unique_uuids": "count(DISTINCT uuid_col)",
    "total_int": "sum(int_col)",
    "first_dt": "min(dt_col)",
    "last_dt": "max(dt_col)",
}


def get_measure_exprs(*names: str) -> list[Column]:
    """Return the aggregate expressions for the given names in :data:`MEASURES`."""
    return [F.expr(f"{MEASURES[name]} AS {name}") for name in names]


def bucket_summary(events: DataFrame) -> DataFrame:
    """Compute the exact distinct event count and the sum of values for each bucket.

    Spark shuffles the distinct count on both bucket and UUID, so large buckets do not cause skew.
    """
    return events.groupBy("str_col").agg(
        *get_measure_exprs("unique_uuids", "total_int")
    )


def daily_totals(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, sum of values and any ``extra_aggs`` by event day and bucket."""
    grouped = events.groupBy(start_of_day("dt_col").alias("day_start"), "str_col")
    return grouped.agg(*get_measure_exprs("row_count", "total_int"), *extra_aggs)


def daily_sketches(events: DataFrame) -> DataFrame:
    """Return :func:`daily_totals` plus ``uuid_sketch``, a fixed-size sketch of each day's UUIDs."""
    return daily_totals(events, distinct_sketch("uuid_col").alias("uuid_sketch"))


def estimate_bucket_summary(sketches: DataFrame) -> DataFrame:
    """Merge any subset of :func:`daily_sketches` by bucket, without rescanning the events."""
    approx_uuids = F.hll_sketch_estimate(F.hll_union_agg("uuid_sketch")).alias(
        "approx_uuids"
    )
    return sketches.groupBy("str_col").agg(
        *sums("row_count", "total_int"), approx_uuids
    )
