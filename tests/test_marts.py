"""Tests for the business rules of the five data marts, using hand-computed expected values."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.shop import marts as mart_plans
from tallyhouse.reports.shop import marts, sales
from tests.support.checks import collect_tuples
from tests.support.rows import item, order, table

APRIL_START = datetime(2025, 4, 1)
ESTIMATED_DELIVERY_DATE = datetime(2025, 3, 10)


def run_monthly_sales_mart(spark, orders, items, **options):
    tables = table(spark, "shop_orders", orders), table(spark, "order_items", items)
    return marts.monthly_sales(*tables, **options).collect()


def run_delivery_mart(spark, delivery_dates, **options):
    orders = [
        order(
            "o",
            order_delivered_customer_date=delivered_at,
            order_estimated_delivery_date=ESTIMATED_DELIVERY_DATE,
        )
        for delivered_at in delivery_dates
    ]
    customers = table(spark, "customers", [{"customer_id": "c"}])
    mart = marts.delivery_times(
        table(spark, "shop_orders", orders), customers, 0, **options
    )
    return mart.first()


def run_category_mart(spark, scores_by_category, **options):
    """Run the category mart with one single-item order per category and one review per score."""
    categories = list(scores_by_category)
    products = [
        {"product_id": name, "product_category_name": name} for name in categories
    ]
    reviews = [
        {"review_id": "r", "order_id": name, "review_score": score}
        for name, scores in scores_by_category.items()
        for score in scores
    ]
    mart = marts.category_performance(
        table(spark, "products", products),
        table(spark, "product_category_translation", []),
        table(
            spark, "order_items", [item(name, product_id=name) for name in categories]
        ),
        table(spark, "order_reviews", reviews),
        table(spark, "shop_orders", [order(name) for name in categories]),
        threshold=0,
        **options,
    )
    return {row.category_name: row for row in mart.collect()}


def test_monthly_mart_counts_items_and_excludes_filtered_months_from_revenue_share(
    spark,
):
    actual = run_monthly_sales_mart(
        spark,
        [order("a"), order("b", APRIL_START)],
        [item("a")] * 11 + [item("b")] * 10,
    )
    assert collect_tuples(actual) == [("2025-03", 11, 121, 11, 11, 100, 121)]


def test_duplicate_orders_fan_out_items(spark):
    (month,) = run_monthly_sales_mart(spark, [order("a")] * 3, [item("a")] * 4)
    assert (month.total_orders, month.total_revenue) == (12, 132)


def test_mean_rounds_half_up_and_revenue_share_is_null_for_zero_total(spark):
    items = [item("a", "1.00", "0"), item("a", "1.01", "0"), item("b", "-2.01", "0")]
    march, april = run_monthly_sales_mart(
        spark, [order("a"), order("b", APRIL_START)], items, threshold=0
    )
    assert march.avg_order_value == Decimal("1.01")
    assert (march.revenue_percentage, april.cumulative_revenue) == (None, 0)


def test_state_and_seller_thresholds_count_distinct_orders(spark):
    order_counts = {"a": 5, "b": 6, "c": 50, "d": 51}
    order_keys = [
        (name, f"{name}{n}")
        for name, count in order_counts.items()
        for n in range(count)
    ]
    orders = table(
        spark, "shop_orders", [order(key, customer_id=name) for name, key in order_keys]
    )
    items = table(
        spark,
        "order_items",
        [item(key, seller_id=name) for name, key in order_keys] * 2,
    )
    customers = table(
        spark,
        "customers",
        [{"customer_id": n, "customer_state": n} for n in order_counts],
    )
    sellers = table(spark, "sellers", [{"seller_id": name} for name in order_counts])

    assert [
        row.state for row in marts.state_ranking(orders, customers, items).collect()
    ] == ["d"]
    ranked_df = marts.seller_performance(sellers, items, orders).select(
        "seller_id", "sales_rank"
    )
    assert collect_tuples(ranked_df) == [("d", 1), ("c", 2), ("b", 3)]


@pytest.mark.parametrize(
    ("correct_sign", "expected"), [(False, (3, 0, "Delayed")), (True, (-3, 0, "Early"))]
)
def test_early_deliveries_are_labeled_delayed_unless_sign_is_corrected(
    spark, correct_sign, expected
):
    row = run_delivery_mart(
        spark, [ESTIMATED_DELIVERY_DATE - timedelta(days=3)], correct_sign=correct_sign
    )
    assert (
        row.avg_delivery_delay_days,
        row.delayed_orders_count,
        row.delivery_status,
    ) == expected


def test_delivery_later_on_estimated_date_counts_as_delayed_but_is_labeled_on_time(
    spark,
):
    row = run_delivery_mart(spark, [ESTIMATED_DELIVERY_DATE + timedelta(hours=10)])
    assert (row.delay_percentage, row.delivery_status) == (100, "On Time")


def test_delivery_status_uses_unrounded_mean(spark):
    row = run_delivery_mart(
        spark,
        [ESTIMATED_DELIVERY_DATE - timedelta(days=1)] + [ESTIMATED_DELIVERY_DATE] * 24,
    )
    assert (row.avg_delivery_delay_days, row.delivery_status) == (0, "Delayed")


def test_two_reviews_double_order_revenue(spark):
    assert tuple(run_category_mart(spark, {"toys": [1, 5]})["toys"]) == (
        "toys",
        2,
        20,
        10,
        3,
        50,
        1,
        1,
    )


@pytest.mark.parametrize(
    ("unreviewed_first", "ranks"), [(False, [1, 1, 3]), (True, [2, 2, 1])]
)
def test_satisfaction_rank_of_unreviewed_category(spark, unreviewed_first, ranks):
    actual = run_category_mart(
        spark, {"a": [4], "b": [3, 5], "c": []}, unreviewed_first=unreviewed_first
    )
    assert [actual[name].satisfaction_rank for name in "abc"] == ranks
    assert (actual["c"].avg_review_score, actual["c"].low_score_percentage) == (None, 0)


def test_order_is_counted_once_for_buyer_with_multiple_customer_ids(spark):
    orders = [
        order("a", customer_id="x"),
        order("a", customer_id="y"),
        order("b", customer_id="x"),
    ]
    customers = [{"customer_id": key, "customer_unique_id": "person"} for key in "xy"]
    buyers = sales.buyer_concentration(
        table(spark, "shop_orders", orders),
        table(spark, "customers", customers),
        table(spark, "order_items", [item("a"), item("b")]),
    )
    assert collect_tuples(buyers) == [("person", 2, 33, 1, 33, 100)]


@pytest.mark.parametrize(
    ("name", "sort_key"),
    [
        ("sales_monthly_analysis", lambda row: row.year_month),
        ("state_sales_ranking", lambda row: -row.total_revenue),
        ("seller_performance_analysis", lambda row: -row.total_sales_value),
        (
            "delivery_performance",
            lambda row: (row.purchase_month, -row.delay_percentage),
        ),
        ("product_category_analysis", lambda row: -row.category_revenue),
    ],
)
def test_publishing_replaces_view_and_preserves_sort_order(
    spark, sample_dir, name, sort_key
):
    spark.range(0).createOrReplaceTempView(name)
    getattr(mart_plans, name)(spark, sample_dir)
    keys = [sort_key(row) for row in spark.sql(f"SELECT * FROM {name}").collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)
