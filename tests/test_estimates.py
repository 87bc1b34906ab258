"""Tests that approximate reports stay within their error bounds of the exact results."""

import pytest

from tallyhouse.operators import words
from tallyhouse.plans import load_expected_sql
from tallyhouse.plans.events.summaries import event_bucket_summary_approx
from tallyhouse.plans.query_log.reports import query_duration_quantiles_approx
from tallyhouse.plans.shop.reports import (
    delivery_days_quantiles_approx,
    state_customers_approx,
)
from tallyhouse.plans.text.words import frequent_words_approx
from tests.support.checks import query_duckdb

DELIVERED_ORDERS_SQL = (
    "shop_orders JOIN customers USING (customer_id) WHERE order_status = 'delivered'"
)


@pytest.fixture(params=["large", "messy_dir", "empty_dir"])
def data_dir(request, sample_root) -> str:
    """Override ``data_dir`` to use the largest sample, since sketches are exact on small inputs."""
    if request.param == "large":
        return str(sample_root / "sf0.1")
    return request.getfixturevalue(request.param)


def pair_rows_by_key(actual_df, expected, key_length: int):
    """Pair each actual row with its expected values, keyed on the first ``key_length`` columns."""
    expected_by_key = {row[:key_length]: row[key_length:] for row in expected}
    rows = actual_df.collect()
    assert len(rows) == len(expected_by_key)
    return [(row, expected_by_key[row[:key_length]]) for row in rows]


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.04, abs=2)


def is_quantile(value: int, values: list[int], quantile: float, slack: float) -> bool:
    ranks = [
        rank for rank, other in enumerate(sorted(values), start=1) if other == value
    ]
    return any(
        abs(rank - quantile * len(values)) <= slack * len(values) + 1 for rank in ranks
    )


def test_monthly_and_cumulative_distinct_customers(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""
        SELECT DISTINCT customer_state, strftime(order_purchase_timestamp, '%Y-%m') AS month,
               count(*) OVER (PARTITION BY customer_state, month),
               count(DISTINCT customer_unique_id) OVER (PARTITION BY customer_state, month),
               count(DISTINCT customer_unique_id) OVER (PARTITION BY customer_state ORDER BY month)
        FROM {DELIVERED_ORDERS_SQL} AND month IS NOT NULL AND customer_unique_id IS NOT NULL
        """,
    )
    for row, (monthly, cumulative) in pair_rows_by_key(
        state_customers_approx(spark, data_dir), exact, 3
    ):
        assert row.approx_customers == approx_estimate(monthly)
        assert row.approx_customers_to_date == approx_estimate(cumulative)


def test_query_duration_quantiles(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT query_name, layout, count(*), max(query_duration_ms), list(query_duration_ms)
        FROM query_log WHERE entry_type = 'QueryFinish' GROUP BY ALL
        """,
    )
    for row, (durations,) in pair_rows_by_key(
        query_duration_quantiles_approx(spark, data_dir), exact, 4
    ):
        for value, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert is_quantile(value, durations, quantile, slack=0.002)


def test_delivery_day_quantiles(spark, data_dir):
    days_sql = "order_delivered_customer_date::DATE - order_purchase_timestamp::DATE"
    exact = query_duckdb(
        data_dir,
        f"""
        SELECT customer_state, count(*), list({days_sql})
        FROM {DELIVERED_ORDERS_SQL} AND {days_sql} IS NOT NULL GROUP BY ALL HAVING count(*) > 10
        """,
    )
    for row, (delivery_days,) in pair_rows_by_key(
        delivery_days_quantiles_approx(spark, data_dir), exact, 2
    ):
        assert is_quantile(row.p50_days, delivery_days, 0.5, slack=0)
        assert is_quantile(row.p90_days, delivery_days, 0.9, slack=0)


def test_frequent_words(spark, data_dir):
    counts = dict(query_duckdb(data_dir, load_expected_sql("word_count")))
    total = sum(counts.values())
    rows = frequent_words_approx(spark, data_dir).collect()

    assert {row.word for row in rows} >= {
        word for word in counts if counts[word] >= total / 1000
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert total / 2000 <= counts[word] <= estimate <= counts[word] + total / 2000


def test_finds_word_at_exact_frequency_threshold_in_large_vocabulary(spark):
    text_df = spark.range(400_000, numPartitions=6).selectExpr(
        "if(id % 1000 = 0, 'needle', string(id)) AS text"
    )
    assert [
        row.word for row in words.find_frequent_words(text_df, "text").collect()
    ] == ["needle"]
