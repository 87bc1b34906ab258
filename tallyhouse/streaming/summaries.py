"""Summary tables maintained incrementally by streaming jobs.

No watermarks are used, so late data always updates its group. Every summary converges to the batch
report over the same rows, regardless of arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.exact import MONEY_TYPE, ratio
from tallyhouse.operators import words
from tallyhouse.operators.joins import (
    deduplicate_with_counts,
    skew_join,
    union_by_name,
    sums,
    weighted_sums,
)
from tallyhouse.operators.ranking import latest_n_per_group, summary_rank
from tallyhouse.reports import events, query_log
from tallyhouse.reports.shop.facts import PURCHASED_AT, delivered
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.scratch import cached, materialize
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.monthly_totals import MonthlyTotals


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task, whereas an aggregation
    combines them map-side. A key is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    seen_keys = timestamped_df.groupBy(*keys).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return seen_keys.filter("is_new").select(*keys)


class SummaryJob(StreamJob):
    """A job that upserts the changed keys of each micro-batch into a keyed table."""

    columns: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, folder, self.columns, self.keys)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.table.read()

    def apply(self, batch_df: DataFrame, step: int) -> None:
        """Upsert a new micro-batch, which by default contains updated totals for changed keys."""
        self.table.upsert(batch_df, step)

    def next_step(self) -> int:
        return self.table.next_step()

    def store(self, batch_df: DataFrame, step: int) -> None:
        if not self.table.holds(step):
            self.apply(batch_df, step)
        else:
            # This batch is already written, but it must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()


class DailyEventTotals(SummaryJob):
    """Row count and sum of values by event day and bucket."""

    columns = (
        "day_start timestamp_ntz, str_col string, row_count bigint, total_int bigint"
    )
    keys = ("day_start", "str_col")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return events.daily_totals(stream)


class WordCounts(SummaryJob):
    """Word counts over the ``line`` column of a stream."""

    columns = "word string, cnt bigint"
    keys = ("word",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return words.count_words(stream, "line")


class BucketSummary(SummaryJob):
    """Row count, exact distinct event count and sum of values per bucket."""

    columns = "str_col string, row_count bigint, unique_uuids bigint, total_int bigint"
    keys = ("str_col",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        new_uuids = deduplicate_stream(stream, "str_col", "uuid_col")
        return union_by_name([stream.select("str_col", "int_col"), new_uuids])

    def apply(self, batch_df: DataFrame, step: int) -> None:
        delta_df = batch_df.groupBy("str_col").agg(
            F.expr("count(int_col) AS row_count"),
            F.expr("count(uuid_col) AS unique_uuids"),
            F.expr("sum(int_col) AS total_int"),
        )
        self.table.merge(delta_df, step)


class StateSales(SummaryJob):
    """Delivered revenue by state, from an item stream joined to static orders and customers."""

    columns = f"state string, item_rows bigint, total_orders bigint, total_revenue {MONEY_TYPE}"
    keys = ("state",)

    def __init__(self, folder: str, orders: DataFrame, customers: DataFrame):
        super().__init__(orders.sparkSession, folder)
        customer_states = deduplicate_with_counts(
            customers, "customer_id", F.col("customer_state").alias("state")
        )
        order_states = (
            skew_join(delivered(orders, "order_id"), customer_states, "customer_id")
            .groupBy("order_id", "state")
            .agg(*sums("copies"))
        )
        self._order_states = materialize(order_states, "order_states")

    def prepare(self, stream: DataFrame) -> DataFrame:
        items = stream.selectExpr(
            "order_id", "1 AS item_rows", "price + freight_value AS total_revenue"
        )
        return union_by_name(
            [
                items,
                deduplicate_stream(stream, "order_id").withColumn("is_new", F.lit(1)),
            ]
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        order_totals = batch_df.groupBy("order_id").agg(
            *sums("item_rows", "total_revenue", "is_new")
        )
        with cached(order_totals):
            # Materialize first, so that an empty join cannot skip the state update, and so that
            # Spark knows when it can broadcast the batch instead of shuffling the order table.
            order_totals.count()
            grouped_by_state = self._order_states.join(
                order_totals, "order_id"
            ).groupBy("state")
            delta_df = grouped_by_state.agg(
                F.expr("count(is_new) AS total_orders"),
                *weighted_sums("copies", "item_rows", "total_revenue"),
            )
            self.table.merge(delta_df, step)

    def read(self) -> DataFrame:
        """Return state totals, ranked on read because any new row can change every rank."""
        return self.table.read().withColumn(
            "revenue_rank", summary_rank("total_revenue")
        )


class LatestRunTimes(SummaryJob):
    """Mean duration of the most recent runs per query and layout, from a query log stream."""

    columns = """query_name string, layout string, total_runs bigint, latest array<
        struct<event_time: timestamp_ntz, query_id: bigint, query_duration_ms: bigint>>"""
    keys = query_log.RUN_TAGS

    def __init__(self, spark: SparkSession, folder: str, last_runs: int = 5):
        super().__init__(spark, folder)
        self.last_runs = last_runs

    def prepare(self, stream: DataFrame) -> DataFrame:
        return query_log.filter_tagged_runs(stream).select(
            *self.keys, *query_log.RECENCY_COLUMNS
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        run_counts = deduplicate_with_counts(batch_df, *self.keys, name="total_runs")
        candidate_runs = latest_n_per_group(
            batch_df, self.keys, query_log.RECENCY_COLUMNS, self.last_runs
        ).select(
            *self.keys, F.array(F.struct(*query_log.RECENCY_COLUMNS)).alias("latest")
        )
        # collect_list is bounded: each key has up to last_runs stored runs and as many candidates.
        sorted_runs = F.sort_array(F.flatten(F.collect_list("latest")), asc=False)
        latest_runs = F.slice(sorted_runs, 1, self.last_runs)
        self.table.merge(
            union_by_name([run_counts, candidate_runs]), step, latest=latest_runs
        )

    def read(self) -> DataFrame:
        total_ms = f"aggregate(latest.query_duration_ms, 0::{MONEY_TYPE}, (total, ms) -> total + ms)"
        return self.table.read().select(
            *self.keys,
            "total_runs",
            F.size("latest").alias("recent_runs"),
            F.expr("latest[0].event_time AS last_finished"),
            ratio(total_ms, "size(latest)").alias("mean_ms"),
        )


class MonthlySales(StreamJob):
    """Monthly delivered sales from order and item streams whose rows may arrive out of order.

    A stream-stream join without a watermark would keep every row in state and emit every match.
    :class:`MonthlyTotals` stores one summary per order and batch instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = MonthlyTotals(spark, folder)

    def prepare(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        return union_by_name(
            [
                delivered(orders).select("order_id", "order_status", PURCHASED_AT),
                items.selectExpr(
                    "order_id", "price", "freight_value", "true AS is_item"
                ),
            ]
        )

    def next_step(self) -> int:
        return self.totals.next_step()

    def store(self, batch_df: DataFrame, step: int) -> None:
        self.totals.merge(
            batch_df.filter("is_item IS NULL"), batch_df.filter("is_item"), step
        )
