"""Tests for distributed ranking and running totals against pure Python reference results."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.operators.ranking import (
    quantile_bucket,
    with_row_index,
    prefix_sums,
    rank_all,
    top_n_per_group,
)
from tests.support.checks import assert_same_rows
from tests.support.rows import frame


def test_rank_all_handles_ties_negatives_nulls_and_large_values(spark):
    rng = random.Random(1)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in (1, 3, 6)
        for _ in range(200)
    ]
    # The last two values are indistinguishable at double precision.
    amounts = [Decimal(value).scaleb(-2) for value in (*cents, 10**25, 10**25 + 1)]
    df = frame(spark, "value decimal(38,2)", zip([*amounts, None, None]))
    ranked_df = rank_all(df, "value").select(
        "value", "rank", "running_total", "grand_total"
    )

    expected = [
        (
            amount,
            1 + sum(v > amount for v in amounts),
            sum(v for v in amounts if v >= amount),
            sum(amounts),
        )
        for amount in amounts
    ]
    assert_same_rows(
        ranked_df, expected + [(None, len(amounts) + 1, None, sum(amounts))] * 2
    )


def test_prefix_sums_accumulate_across_buckets_and_reset_per_group(spark):
    df = frame(
        spark, "kind string, n bigint", [(kind, n) for kind in "ab" for n in range(50)]
    )
    actual = prefix_sums(df, ["n"], within=["kind"], band=F.expr("n DIV 7"), order="n")
    assert_same_rows(
        actual, [(k, n, sum(range(n)), 1225) for k in "ab" for n in range(50)]
    )


def test_top_n_per_group_keeps_ties_and_null_group(spark):
    rows = [("a", 9), ("a", 5), ("a", 5), ("a", 1), (None, 2)]
    df = frame(spark, "kind string, n bigint", rows)
    expected = [("a", 9, 1, 20), ("a", 5, 2, 20), ("a", 5, 2, 20), (None, 2, 1, 2)]
    assert_same_rows(top_n_per_group(df, "kind", "n", top=2), expected)


def test_with_row_index_is_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = [(n % 3, str(n)) for n in range(2000)]
    indexed_df = with_row_index(
        frame(spark, "major int, minor string", keys), "major", "minor"
    )
    assert_same_rows(
        indexed_df, [(*key, index) for index, key in enumerate(sorted(keys))]
    )


def test_quantile_bucket_is_exact_for_distinct_values(spark):
    for row_count, bucket_count in ((20_001, 2), (3, 10), (0, 2)):
        df = spark.range(0, 7 * row_count, 7)
        actual = df.select("id", quantile_bucket(df, "id", bucket_count)).collect()
        assert sorted(actual) == [
            (7 * i, bucket_count * i // row_count) for i in range(row_count)
        ]
