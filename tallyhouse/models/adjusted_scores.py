"""Seller and category review scores, each adjusted for the other's effect.

A score is modelled as the global mean plus a seller effect plus a category effect. The effects
are fitted by alternating least squares and shrunk towards 0, so that a small number of reviews
cannot produce an extreme score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join, union_by_name, sums
from tallyhouse.reports.shop.facts import filter_not_null
from tallyhouse.reports.shop.satisfaction import filter_valid_scores
from tallyhouse.storage.scratch import cached, materialize


def adjust_scores(
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    shrinkage: float = 5,
) -> DataFrame:
    """Return the raw and adjusted mean score for each seller and each category.

    ``shrinkage`` is the number of average pseudo-reviews added to each seller and category.
    The aggregated scores are shuffled by seller once; each iteration then shuffles only category
    totals.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    score_totals = materialize(
        _aggregate_seller_category_scores(items, products, reviews), "score_cells"
    )
    (global_mean,) = score_totals.selectExpr(
        "coalesce(sum(score_sum) / sum(observations), 0D)"
    ).first()
    # Spark does not resize cached partitions, so use the materialized file count.
    by_seller = (
        score_totals.withColumn(
            "excess", F.col("score_sum") - global_mean * F.col("observations")
        )
        .repartition(len(score_totals.inputFiles()), "seller")
        .sortWithinPartitions("seller")
    )
    seller_effect = _shrunken_effect(
        "category_effect", shrinkage, window="OVER (PARTITION BY seller)"
    )
    category_effect = _shrunken_effect("seller_effect", shrinkage)

    fitted = by_seller.withColumn("category_effect", F.lit(0.0))
    fitted = fitted.withColumn("seller_effect", seller_effect)
    with cached(by_seller):
        for _ in range(iterations - 1):
            effects = fitted.groupBy("category").agg(
                category_effect.alias("category_effect")
            )
            effects = materialize(effects, "category_effects")
            fitted = by_seller.join(effects, "category").withColumn(
                "seller_effect", seller_effect
            )

    final_effects = {"seller": F.max("seller_effect"), "category": category_effect}
    return union_by_name(
        fitted.groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("name")).agg(
            *sums("observations"),
            F.expr("sum(score_sum) / sum(observations) AS raw_score"),
            (global_mean + effect).alias("adjusted_score"),
        )
        for kind, effect in final_effects.items()
    )


def _shrunken_effect(other_effect: str, shrinkage: float, window: str = "") -> Column:
    """Return the shrunken mean residual after subtracting the global mean and ``other_effect``."""
    residual_sum = f"sum(excess - observations * {other_effect}) {window}"
    return F.expr(f"{residual_sum} / (sum(observations) {window} + {shrinkage}D)")


def _aggregate_seller_category_scores(
    items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count and sum each order's distinct review scores, grouped by seller and category."""
    categories = filter_not_null(products, "product_category_name").selectExpr(
        "product_id", "product_category_name AS category"
    )
    sales = (
        skew_join(
            filter_not_null(items, "seller_id"), categories.distinct(), "product_id"
        )
        .selectExpr("order_id", "seller_id AS seller", "category")
        .distinct()
    )
    scores = (
        filter_valid_scores(reviews)
        .select("order_id", "review_score")
        .distinct()
        .selectExpr("order_id", "1 AS observations", "review_score AS score_sum")
    )
    reviewed_sales = skew_join(sales, scores, "order_id")
    return reviewed_sales.groupBy("seller", "category").agg(
        *sums("observations", "score_sum")
    )
