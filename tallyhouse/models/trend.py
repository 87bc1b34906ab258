"""Linear trends in monthly revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_number
from tallyhouse.functions.exact import to_money
from tallyhouse.operators.joins import deduplicate_with_counts, skew_join, weighted_sums
from tallyhouse.reports.shop.facts import delivered_order_months, filter_not_null


def category_trends(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit a least-squares line to each category's delivered revenue and forecast the next month.

    All categories are fitted over the same range of months, treating months without sales as 0.
    Those months contribute nothing to the two sums that determine the fit, so no rows are
    generated for them.
    """
    per_product = (
        skew_join(
            filter_not_null(items, "price"), delivered_order_months(orders), "order_id"
        )
        .withColumn("moment", F.col("price") * month_number("month"))
        .groupBy("product_id")
        .agg(
            *weighted_sums("copies", "price", "moment"),
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
        )
    )
    category = F.col("product_category_name").alias("category_name")
    categories = deduplicate_with_counts(
        filter_not_null(products, "product_category_name"), "product_id", category
    )
    totals = (
        per_product.join(categories, "product_id")
        .groupBy("category_name")
        .agg(
            *weighted_sums("copies", "price", "moment"),
            F.expr("min(min(first_month)) OVER () AS first_month"),
            F.expr("max(max(last_month)) OVER () AS last_month"),
        )
    )
    first_month = month_number("first_month")
    last_month = month_number("last_month")
    num_months = (last_month - first_month + 1).cast("double")
    revenue = F.col("price")
    # Twice the covariance sum, kept as a decimal because its two terms nearly cancel.
    scaled_covariance = 2 * F.col("moment") - (first_month + last_month) * revenue
    slope = F.zeroifnull(
        F.try_divide(6 * scaled_covariance.cast("double"), num_months**3 - num_months)
    )
    return totals.select(
        "category_name",
        num_months.cast("int").alias("months"),
        to_money("price").alias("total_revenue"),
        slope.alias("monthly_slope"),
        month_label(F.add_months("last_month", 1)).alias("forecast_month"),
        (revenue / num_months + slope * (num_months + 1) / 2).alias("forecast_revenue"),
    )
