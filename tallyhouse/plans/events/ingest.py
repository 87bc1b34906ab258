"""Direct and buffered streaming ingestion of the event feed into sorted tables."""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.event_table import EVENT_LAYOUT
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ranking import quantile_bucket
from tallyhouse.reports.events import get_measure_exprs
from tallyhouse.reports.table_files import summarize_writes
from tallyhouse.session import run_together
from tallyhouse.sources.schemas import EVENT_FEED_SCHEMA, INT, LONG, schema_of
from tallyhouse.sources.tables import create_literal_df, read_table
from tallyhouse.storage.catalog import create_scratch_database
from tallyhouse.storage.layout import with_file_position
from tallyhouse.storage.scratch import scratch_folder
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.drill import stop_before_recording
from tallyhouse.streaming.ingest import BufferedIngest, DirectIngest, FlushLimits
from tallyhouse.streaming.job import run_concurrently, run
from tallyhouse.streaming.replay import (
    REPLAY_BATCH_COUNT,
    Replay,
    assign_replay_batch,
    play,
)

# Approximate maximum number of rows per replay batch, a quarter of the buffer's capacity.
ARRIVAL_ROWS = 250_000

SQL_DELIVERIES = 10
BUFFER_SNAPSHOT_SCHEMA = schema_of(
    step=INT, flushed_rows=LONG, visible_rows=LONG, unique_uuids=LONG, total_int=LONG
)


def event_ingest_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each replay batch immediately and return all stored rows with their file positions."""
    ingest = DirectIngest(_create_event_table(spark))
    play([ingest], _arrivals(spark, data_dir))
    return with_file_position(ingest.target.read())


def event_ingest_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer incoming batches and return every stored row with the flush that wrote it."""
    ingest = BufferedIngest(_create_event_table(spark))
    play([ingest], _arrivals(spark, data_dir))
    return ingest.read_flushes()


def event_ingest_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run direct and buffered ingestion concurrently and compare their rows, writes and files."""
    direct = DirectIngest(_create_event_table(spark))
    buffered = BufferedIngest(_create_event_table(spark))
    play([direct, buffered], _arrivals(spark, data_dir))
    tables = {"merge_small": direct.target, "merge_large": buffered.target}
    return summarize_writes(tables, total_int="int_col")


def event_buffered_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flushed, pending and visible rows while the last three batches are still buffered."""
    events_df = _read_event_feed(spark, data_dir)
    last_batches = (
        events_df.select("batch_id").distinct().orderBy(F.desc("batch_id")).take(3)
    )
    in_last_batches = F.col("batch_id").isin([batch.batch_id for batch in last_batches])
    replay = Replay(events_df, in_last_batches.cast("int"))
    ingest = BufferedIngest(_create_event_table(spark), FlushLimits.out_of_reach())
    replay.deliver(0)
    run([ingest], replay.stream)
    replay.deliver(1)
    run_concurrently([ingest], replay.stream)
    replay.close()

    state_dfs = [
        ingest.target.read().selectExpr("str_col", "true AS flushed"),
        ingest.read_waiting().selectExpr("str_col", "true AS pending"),
        ingest.read().selectExpr("str_col", "true AS visible", "int_col"),
    ]
    count_exprs = [
        F.count(state).alias(f"{state}_rows")
        for state in ("flushed", "pending", "visible")
    ]
    return (
        union_by_name(state_dfs)
        .groupBy("str_col")
        .agg(*count_exprs, *get_measure_exprs("total_int"))
    )


def event_buffer_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a buffered table with SQL before, during and after ingesting ten replay batches."""
    events_df = _read_event_feed(spark, data_dir)
    database = create_scratch_database(spark)
    limits = replace(
        FlushLimits.out_of_reach(), max_rows=math.ceil(events_df.count() / 4)
    )
    ingest = BufferedIngest(_create_event_table(spark), limits)
    ingest.publish(f"{database}.merge_large", f"{database}.buffer_large")
    snapshots = []

    def record_snapshot() -> None:
        query = f"""
            SELECT (SELECT count(*) FROM {database}.merge_large),
                   count(*), count(DISTINCT uuid_col), coalesce(sum(int_col), 0)
            FROM {database}.buffer_large"""
        snapshots.append((len(snapshots), *spark.sql(query).first()))

    record_snapshot()
    replay = Replay(events_df, _assign_batch_groups(events_df, SQL_DELIVERIES))
    for batch_index in range(SQL_DELIVERIES):
        replay.deliver(batch_index)
        run_concurrently([ingest], replay.stream)
        record_snapshot()
    ingest.finish()
    replay.close()
    record_snapshot()
    return create_literal_df(spark, snapshots, BUFFER_SNAPSHOT_SCHEMA)


def event_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt both ingestion modes halfway, restart them, and aggregate each stored batch."""
    events_df = _read_event_feed(spark, data_dir)
    replay = Replay(events_df, _assign_batch_groups(events_df, 2))
    tables = {
        "direct": _create_event_table(spark),
        "buffered": _create_event_table(spark),
    }

    def create_ingest_jobs() -> list[DirectIngest | BufferedIngest]:
        limits = FlushLimits.out_of_reach()
        return [
            DirectIngest(tables["direct"]),
            BufferedIngest(tables["buffered"], limits),
        ]

    replay.deliver(0)
    interrupted_runs = [
        partial(stop_before_recording, ingest, replay.stream)
        for ingest in create_ingest_jobs()
    ]
    run_together(spark, interrupted_runs)
    play(create_ingest_jobs(), replay)

    stored_df = union_by_name(
        table.read().withColumn("ingest_mode", F.lit(mode))
        for mode, table in tables.items()
    )
    by_batch = stored_df.groupBy("ingest_mode", "batch_id")
    return by_batch.agg(*get_measure_exprs("row_count", "unique_uuids", "total_int"))


def event_compact_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table during streaming appends and aggregate the live rows by ``int_col``."""
    events_df = _read_event_feed(spark, data_dir)
    initial_batch_index = assign_replay_batch("batch_id", deliveries=2)
    in_first_half = _assign_batch_groups(events_df, 2) == 0
    replay = Replay(events_df, F.when(in_first_half, initial_batch_index).otherwise(2))
    ingest = DirectIngest(_create_event_table(spark))
    for batch_index in (0, 1):
        replay.deliver(batch_index)
        run_concurrently([ingest], replay.stream)
    run_together(spark, [ingest.target.compact, partial(play, [ingest], replay)])
    ingest.target.compact()

    by_value = ingest.target.read().groupBy("int_col")
    return by_value.agg(
        *get_measure_exprs("row_count", "unique_uuids", "first_dt", "last_dt")
    )


def _read_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_feed")


def _arrivals(spark: SparkSession, data_dir: str) -> Replay:
    events_df = _read_event_feed(spark, data_dir)
    num_batches = max(REPLAY_BATCH_COUNT, math.ceil(events_df.count() / ARRIVAL_ROWS))
    return Replay(events_df, assign_replay_batch("batch_id", deliveries=num_batches))


def _create_event_table(spark: SparkSession) -> StoredTable:
    return StoredTable(
        spark, scratch_folder(spark, "events"), EVENT_FEED_SCHEMA, EVENT_LAYOUT
    )


def _assign_batch_groups(events_df: DataFrame, num_groups: int) -> Column:
    return quantile_bucket(
        events_df.select("batch_id").distinct(), "batch_id", num_groups
    )
