"""Monthly sales totals, maintained incrementally by merging the delta from each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.exact import MONEY_TYPE
from tallyhouse.operators.joins import sums
from tallyhouse.operators.ranking import summary_running_total
from tallyhouse.reports.shop.facts import (
    delivered_order_months,
    monthly_item_totals,
    order_item_totals,
)
from tallyhouse.session import run_together
from tallyhouse.sources.schemas import DATE, LONG, TEXT, schema_of
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.table import CompactingWriter, StoredTable

AMOUNT = DecimalType(21, 2)
ORDER_MONTHS_SCHEMA = schema_of(order_id=TEXT, month=DATE, copies=LONG)
ITEM_TOTALS_SCHEMA = schema_of(
    order_id=TEXT, item_rows=LONG, gross=AMOUNT, freight=AMOUNT
)
MONTH_TOTALS_SCHEMA = f"month date, item_rows bigint, added_rows bigint, gross {MONEY_TYPE}, freight {MONEY_TYPE}"

# Number of same-tier summaries (each covering the same number of batches) compacted into one.
MERGE_FACTOR = 4


class MonthlyTotals:
    """Persisted monthly totals over the join of delivered orders and their items.

    New orders can match earlier items and vice versa, so a per-order summary of each batch is
    retained. A batch's delta is its orders joined to all items, plus earlier orders joined to its
    items. The batch's summaries are written first; when they are small, Spark broadcasts them and
    scans the history without shuffling it. Tiered compaction of older summaries keeps both their
    number and the write amplification logarithmic in the number of batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark
        self._orders = CompactingWriter(
            StoredTable(spark, f"{folder}/order_months", ORDER_MONTHS_SCHEMA)
        )
        self._items = CompactingWriter(
            StoredTable(spark, f"{folder}/item_totals", ITEM_TOTALS_SCHEMA)
        )
        self._months = KeyedTable(
            spark, f"{folder}/months", MONTH_TOTALS_SCHEMA, ["month"]
        )

    def next_step(self) -> int:
        """Return the batch ID that follows the last merged batch."""
        return self._months.next_step()

    def merge(self, orders: DataFrame, items: DataFrame, step: int) -> bool:
        """Merge a batch, or return False if already merged. Batch IDs are sequential from 0."""
        if self._months.holds(step):
            return False
        run_together(
            self._spark,
            [
                lambda: _compact_and_append(
                    self._orders, delivered_order_months(orders), step
                ),
                lambda: _compact_and_append(
                    self._items, order_item_totals(items), step
                ),
            ],
        )
        old_orders, new_orders = _read_previous_and_current(self._orders, step)
        old_items, new_items = _read_previous_and_current(self._items, step)
        delta_df = monthly_item_totals(new_orders, old_items.union(new_items)).union(
            monthly_item_totals(old_orders, new_items)
        )
        added_rows = F.col("item_rows") if step > 0 else F.lit(0)
        return self._months.merge(delta_df.withColumn("added_rows", added_rows), step)

    def read(self, threshold: int = 10) -> DataFrame:
        """Return months with over ``threshold`` joined rows, using the monthly mart's column names.

        ``added_orders`` counts the joined rows added after the first batch.
        """
        months = self._months.read().filter(F.col("item_rows") > threshold)
        return months.select(
            month_label("month").alias("year_month"),
            F.col("item_rows").alias("total_orders"),
            F.col("added_rows").alias("added_orders"),
            F.col("gross").alias("total_revenue"),
            F.col("freight").alias("total_freight"),
            summary_running_total("gross", "month").alias("cumulative_revenue"),
        )


def _compact_and_append(
    writer: CompactingWriter, summary_df: DataFrame, step: int
) -> None:
    """Compact the summaries of earlier batches if needed, then append the new summary."""
    if writer.holds(step):
        return
    schema = writer.table.schema
    keys = [name for name in schema.names if name in ("order_id", "month")]
    sum_exprs = sums(*(name for name in schema.names if name not in keys))
    writer.condense_in_tiers(
        MERGE_FACTOR, lambda df: df.groupBy(keys).agg(*sum_exprs).to(schema)
    )
    writer.append(summary_df, step)


def _read_previous_and_current(
    writer: CompactingWriter, step: int
) -> tuple[DataFrame, DataFrame]:
    previous_segments = [segment for segment in writer.live if segment.last < step]
    current_segments = [segment for segment in writer.live if segment.first == step]
    return writer.table.read(previous_segments), writer.table.read(current_segments)
