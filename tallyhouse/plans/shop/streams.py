"""Shop aggregates updated incrementally while the shop tables are replayed as streams."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_together
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.scratch import scratch_folder
from tallyhouse.streaming.replay import Replay, assign_replay_batch, play
from tallyhouse.streaming.summaries import MonthlySales, StateSales


def stream_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered revenue by customer state as order items arrive."""
    static_tables = read_tables(spark, data_dir, "shop_orders", "customers")
    output_dir = scratch_folder(spark, "state_sales")
    job, items = run_together(
        spark,
        [
            lambda: StateSales(output_dir, *static_tables),
            lambda: _create_replay(spark, data_dir, "order_items"),
        ],
    )
    play([job], items)
    return job.read()


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered sales by month as orders and items arrive on separate streams."""
    orders, items = run_together(
        spark,
        [
            lambda: _create_replay(spark, data_dir, "shop_orders"),
            lambda: _create_replay(spark, data_dir, "order_items"),
        ],
    )
    job = MonthlySales(spark, scratch_folder(spark, "monthly_sales"))
    play([job], orders, items)
    return job.totals.read().select(
        "year_month", "total_orders", "total_revenue", "total_freight"
    )


def _create_replay(spark: SparkSession, data_dir: str, table_name: str) -> Replay:
    df = read_table(spark, data_dir, table_name)
    return Replay(df, assign_replay_batch(*df.columns))
