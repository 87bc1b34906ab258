"""Sales, delivery, review and data-quality reports on the shop tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.shop import audits, delivery, marts, sales, satisfaction
from tallyhouse.sources.tables import read_table, read_tables

# Word stem that identifies complaints about delays in customer reviews.
DELAY_TERM = "tardun"


def monthly_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average order value with month-over-month and year-over-year growth."""
    return sales.order_value_by_month(
        *read_tables(spark, data_dir, "shop_orders", "order_items")
    )


def top_sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers in each state, with their share of its sales."""
    tables = read_tables(spark, data_dir, "sellers", "order_items", "shop_orders")
    return sales.leading_sellers(*tables, top=3)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with the cumulative total and share."""
    tables = read_tables(spark, data_dir, "shop_orders", "customers", "order_items")
    return sales.buyer_concentration(*tables)


def state_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers for each state."""
    return sales.estimate_state_buyers(
        *read_tables(spark, data_dir, "shop_orders", "customers")
    )


def delivery_performance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery mart so that a positive delay and the ``Delayed`` label mean late."""
    tables = read_tables(spark, data_dir, "shop_orders", "customers")
    return marts.delivery_times(*tables, correct_sign=True)


def delivery_route_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes from seller state to customer state by late shipment rate."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "order_items", "sellers", "customers"
    )
    return delivery.route_lateness(*tables)


def delivery_days_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile delivery time for each customer state."""
    tables = read_tables(spark, data_dir, "shop_orders", "customers")
    return delivery.delivery_day_quantiles(*tables)


def category_satisfaction_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by review score, counting each order once."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "order_items", "products", "order_reviews"
    )
    return satisfaction.scores_by_category(*tables)


def lateness_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    return satisfaction.scores_by_days_late(
        *read_tables(spark, data_dir, "shop_orders", "order_reviews")
    )


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent comment words for each review score."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return satisfaction.frequent_words_by_score(reviews, top=50)


def review_term_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often reviews in each category mention a delay."""
    tables = read_tables(spark, data_dir, "order_reviews", "order_items", "products")
    return satisfaction.term_mentions_by_category(*tables, term=DELAY_TERM)


def shop_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows without nulls in each typed shop table."""
    return audits.row_counts(_read_related_tables(spark, data_dir))


def shop_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each join between shop tables would drop or duplicate."""
    return audits.audit_join_keys(_read_related_tables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total differs from their item total."""
    return audits.find_payment_mismatches(
        *read_tables(spark, data_dir, "order_items", "order_payments")
    )


def _read_related_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_names = {
        name for child, parent, _ in audits.SHOP_RELATIONS for name in (child, parent)
    }
    return {name: read_table(spark, data_dir, name) for name in sorted(table_names)}
