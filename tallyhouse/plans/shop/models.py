"""Models trained on the shop tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    adjusted_scores,
    late_delivery,
    low_review,
    segments,
    trend,
)
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.scratch import scratch_folder

# The classifiers are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 5, 1)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by items sold and mean price."""
    return segments.segment_sellers(read_table(spark, data_dir, "order_items"))


def seller_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and category review scores, each controlling for the other."""
    tables = read_tables(spark, data_dir, "order_items", "products", "order_reviews")
    return adjusted_scores.adjust_scores(*tables)


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout order's probability of late delivery as of purchase time."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "order_items", "customers", "sellers"
    )
    return late_delivery.backtest(
        *tables, TRAINING_CUTOFF, scratch_folder(spark, "late_model")
    )


def low_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each holdout comment the probability that its review has the lowest score."""
    reviews_df = read_table(spark, data_dir, "order_reviews")
    return low_review.backtest(
        reviews_df, TRAINING_CUTOFF, scratch_folder(spark, "review_model")
    )


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each category's monthly revenue and forecast the next month."""
    tables = read_tables(spark, data_dir, "shop_orders", "order_items", "products")
    return trend.category_trends(*tables)
