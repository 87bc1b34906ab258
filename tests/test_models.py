"""Tests for fitted models against NumPy reference implementations and on held-out data."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import adjusted_scores, late_delivery
from tallyhouse.models.segments import segment_sellers
from tallyhouse.plans.shop import models as plans
from tallyhouse.reports.shop.facts import DELIVERED_AT
from tallyhouse.sources.tables import read_tables
from tests.support.checks import assert_same_rows, query_duckdb
from tests.support.rows import item, table

RECENT_ORDERS_SQL = """
    SELECT order_id, max(order_delivered_customer_date > order_estimated_delivery_date)::INT AS late
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_id IS NOT NULL
      AND COLUMNS('purchase|customer_date|estimated') IS NOT NULL
    GROUP BY order_id HAVING min(order_purchase_timestamp) >= '2025-05-01'
"""
RECENT_COMMENTS_SQL = """
    SELECT review_id, order_id, (review_score = 1)::INT FROM order_reviews
    WHERE review_score BETWEEN 1 AND 5 AND review_comment_message != ''
      AND review_creation_date >= '2025-05-01'
"""
CLASSIFIERS = [
    pytest.param(plans.late_delivery_model, RECENT_ORDERS_SQL, id="late_delivery"),
    pytest.param(plans.low_review_model, RECENT_COMMENTS_SQL, id="low_review"),
]


def expected_segments(data_dir: str) -> list[tuple]:
    sellers = query_duckdb(
        data_dir,
        """
        SELECT seller_id, count(*) AS items, avg(price) FROM order_items
        WHERE seller_id IS NOT NULL AND price > 0 GROUP BY ALL ORDER BY items, seller_id
        """,
    )
    if not sellers:
        return []
    points = np.log1p([seller[1:] for seller in sellers])
    centroids = points[[decile * len(points) // 10 for decile in (1, 3, 5, 7, 9)]]
    for _ in range(10):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for segment in set(labels):
            centroids[segment] = points[labels == segment].mean(axis=0)
    return [
        (*seller[:2], n + 1, *centroids[n])
        for seller, n in zip(sellers, labels, strict=True)
    ]


def expected_scores(data_dir: str, iterations: int) -> list[tuple]:
    rows = query_duckdb(
        data_dir,
        """
        SELECT DISTINCT order_id, seller_id, product_category_name, review_score
        FROM order_items JOIN products USING (product_id) JOIN order_reviews USING (order_id)
        WHERE review_score BETWEEN 1 AND 5
        """,
    )
    reviews = pd.DataFrame(
        rows, columns=["order", "seller", "category", "score"]
    ).dropna()
    global_mean = reviews.score.mean()
    effects = defaultdict(float)
    scores = []
    for _ in range(iterations):
        for factor, other_factor in (("seller", "category"), ("category", "seller")):
            residuals = (reviews.score - global_mean - effects[other_factor]).groupby(
                reviews[factor]
            )
            effects[factor] = residuals.transform("sum") / (
                residuals.transform("size") + 5
            )
    for factor in ("seller", "category"):
        for name, group in reviews.assign(effect=effects[factor]).groupby(factor):
            scores.append(
                (
                    factor,
                    name,
                    len(group),
                    group.score.mean(),
                    global_mean + group.effect.iloc[0],
                )
            )
    return scores


def area_under_curve(rows) -> float:
    labels = pd.Series([row[-2] for row in rows])
    scores = pd.Series([row[-1] for row in rows])
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_segments_match_reference_k_means(spark, data_dir):
    assert_same_rows(
        plans.seller_segments(spark, data_dir), expected_segments(data_dir)
    )


def test_identical_sellers_are_assigned_to_first_segment(spark):
    items = table(
        spark, "order_items", [item("o", "0.07", seller_id=str(n)) for n in range(7)]
    )
    assert {row.segment for row in segment_sellers(items, iterations=2).collect()} == {
        1
    }


def test_adjusted_scores_match_reference_backfitting(spark, data_dir):
    assert_same_rows(
        plans.seller_adjusted_scores(spark, data_dir), expected_scores(data_dir, 10)
    )


def test_adjusted_scores_respect_iteration_count(spark, messy_dir):
    tables = read_tables(spark, messy_dir, "order_items", "products", "order_reviews")
    actual = adjusted_scores.adjust_scores(*tables, iterations=3)
    assert_same_rows(actual, expected_scores(messy_dir, 3))


@pytest.mark.parametrize(
    ("plan", "floor"),
    [(plans.late_delivery_model, 0.70), (plans.low_review_model, 0.83)],
)
def test_classifier_meets_minimum_auc_on_held_out_rows(spark, sample_root, plan, floor):
    assert area_under_curve(plan(spark, str(sample_root / "sf0.1")).collect()) >= floor


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(("plan", "held_out"), CLASSIFIERS)
def test_classifier_scores_every_held_out_row(spark, request, folder, plan, held_out):
    data_dir = request.getfixturevalue(folder)
    rows = plan(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], query_duckdb(data_dir, held_out))
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_order_features_do_not_leak_post_purchase_data(spark, messy_dir):
    table_names = "shop_orders", "order_items", "customers", "sellers"
    orders, *other_tables = read_tables(spark, messy_dir, *table_names)
    post_purchase_cols = (
        "order_approved_at",
        "order_delivered_carrier_date",
        DELIVERED_AT,
    )
    delayed_orders = orders.withColumns(
        {name: F.col(name) + timedelta(days=40) for name in post_purchase_cols}
    )
    features = [
        late_delivery.order_features(df, *other_tables)
        for df in (orders, delayed_orders)
    ]
    assert_same_rows(*(df.drop("is_late") for df in features))
