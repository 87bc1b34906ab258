"""Storage layout and synthetic data generation for the event table."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.functions.dates import utc_now
from tallyhouse.sources import generators
from tallyhouse.storage import catalog
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.table import validate_row_count

EVENT_LAYOUT = Layout(("int_col",))


def populate_event_table(
    spark: SparkSession,
    table_name: str,
    num_rows: int,
    seed: int,
    as_of: datetime | None = None,
) -> None:
    """Fill a sorted table with synthetic events up to ``num_rows`` rows, creating it if needed."""
    catalog.create_sorted_table(
        spark, table_name, generators.GENERATED_EVENTS_SCHEMA, EVENT_LAYOUT.sort_keys
    )
    existing_count = spark.table(table_name).count()
    if existing_count < num_rows:
        new_ids_df = generators.generate_row_numbers(
            spark, num_rows - existing_count, start=existing_count
        )
        catalog.insert(
            generators.generate_events(new_ids_df, seed, as_of or utc_now()), table_name
        )
    validate_row_count(spark.table(table_name), num_rows, table_name)
