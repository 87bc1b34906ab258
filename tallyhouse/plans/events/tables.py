"""Data generation, compaction, cleanup and storage metrics for event tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.event_table import EVENT_LAYOUT, populate_event_table
from tallyhouse.operators.ranking import quantile_bucket, with_row_index
from tallyhouse.plans import AS_OF, SEED
from tallyhouse.reports import table_files
from tallyhouse.session import run_together
from tallyhouse.sources.footers import read_footers
from tallyhouse.sources.schemas import EVENT_FEED_SCHEMA, LONG, TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df, read_table
from tallyhouse.storage.catalog import create_scratch_database
from tallyhouse.storage.cleanup import SelfCleaningTable
from tallyhouse.storage.scratch import materialize, scratch_folder
from tallyhouse.storage.table import StoredTable

# Direct ingestion writes one file per batch; buffered ingestion one for about this many batches.
BATCHES_PER_FLUSH = 20

CLEANUP_METRICS_SCHEMA = schema_of(
    stage=TEXT,
    live_rows=LONG,
    total_int=LONG,
    superseded_rows=LONG,
    superseded_bytes=LONG,
)


def event_table_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a sorted table with synthetic events, matching the feed's row count."""
    table_name = f"{create_scratch_database(spark)}.events"
    populate_event_table(
        spark,
        table_name,
        read_table(spark, data_dir, "event_feed").count(),
        SEED,
        AS_OF,
    )
    return spark.table(table_name)


def event_files_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact two tables of small files, and count their live and superseded files and rows."""
    events_df = read_table(spark, data_dir, "event_feed")

    def write_and_compact(df: DataFrame, file_id_expr: str) -> StoredTable:
        table = StoredTable(
            spark, scratch_folder(spark, "events"), EVENT_FEED_SCHEMA, EVENT_LAYOUT
        )
        table.append_files(df, F.expr(file_id_expr))
        table.compact()
        return table

    def build_buffered_table() -> StoredTable:
        batches_df = with_row_index(events_df.select("batch_id").distinct(), "batch_id")
        indexed_df = events_df.join(materialize(batches_df, "batches"), "batch_id")
        return write_and_compact(indexed_df, f"position DIV {BATCHES_PER_FLUSH}")

    direct, buffered = run_together(
        spark, [partial(write_and_compact, events_df, "batch_id"), build_buffered_table]
    )
    return table_files.count_files_by_state(
        {"merge_small": direct, "merge_large": buffered}
    )


def event_superseded_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and compact twice, then delete superseded files in stages and report what remains."""
    events_df = read_table(spark, data_dir, "event_feed")
    batch_group = quantile_bucket(
        events_df.select("batch_id").distinct(), "batch_id", 2
    )
    table = SelfCleaningTable(
        spark, scratch_folder(spark, "events"), EVENT_FEED_SCHEMA, EVENT_LAYOUT
    )

    def append_and_compact(group_index: int) -> float:
        table.append(events_df.filter(batch_group == group_index))
        table.compact()
        return table.committed_at(table.live_segments()[0])

    def collect_metrics(stage: str) -> tuple:
        live_totals = (
            table.read().selectExpr("count(*)", "coalesce(sum(int_col), 0)").first()
        )
        superseded = table.superseded_segments()
        return (
            stage,
            *live_totals,
            table.read(superseded).count(),
            table.stored_bytes(superseded),
        )

    first_commit_ts = append_and_compact(0)
    second_commit_ts = append_and_compact(1)
    metrics = [collect_metrics("before")]
    for stage, cutoff in (
        ("partial", (first_commit_ts + second_commit_ts) / 2),
        ("full", second_commit_ts + 1),
    ):
        table.remove_superseded(before=cutoff)
        metrics.append(collect_metrics(stage))
    return create_literal_df(spark, metrics, CLEANUP_METRICS_SCHEMA)


def column_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compressed and uncompressed bytes for each column of the stored event table."""
    events_df = read_table(spark, data_dir, "event_feed").drop("batch_id")
    table = StoredTable.of(events_df, scratch_folder(spark, "events"), EVENT_LAYOUT)
    return table_files.column_sizes(read_footers({"events": table})).drop("table_name")
