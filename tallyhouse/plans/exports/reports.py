"""Reports computed directly from the raw lines of the CSV export."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.shop import exports
from tallyhouse.sources.tables import read_table


def csv_items_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order item line into a typed row, replacing invalid values with null."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return exports.parse_shop_table(
        lines_df, "order_items", keep=["file_id", "line_no"]
    )


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in every column of the nine tables."""
    return exports.profile_columns(read_table(spark, data_dir, "csv_lines"))


def csv_dialect_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed records per table, with and without quote-aware parsing."""
    return exports.compare_dialects(read_table(spark, data_dir, "csv_lines"))


def csv_geolocation_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each zip prefix."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return exports.compute_zip_centroids(
        exports.parse_shop_table(lines_df, "geolocation")
    )
