"""Tests that direct and buffered ingest store rows exactly once, in as few writes as limits allow."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.events import ingest as plans
from tallyhouse.sources.schemas import EVENT_FEED_SCHEMA, LONG, schema_of
from tallyhouse.storage.catalog import create_scratch_database
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.ingest import BufferedIngest, DirectIngest, FlushLimits
from tallyhouse.streaming.job import (
    STATE_STORE_SETTINGS,
    CheckpointMismatch,
    run_concurrently,
    read_file_stream,
)
from tests.support.checks import assert_same_rows, assert_sorted_files, query_duckdb

ID_SCHEMA = schema_of(id=LONG)
NO_FLUSH_LIMITS = FlushLimits.out_of_reach()


@pytest.fixture
def target(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "target"), ID_SCHEMA, Layout(("id",)))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(pa.table({"id": [3, 1, 2]}), tmp_path / "landing" / "first.parquet")
    return tmp_path / "landing"


def run_ingest_plan(plan, spark, data_dir):
    rows = plan(spark, data_dir).collect()
    assert_same_rows(
        [row[: len(EVENT_FEED_SCHEMA)] for row in rows],
        query_duckdb(data_dir, "FROM event_feed"),
    )
    return rows


def test_direct_ingest_writes_sorted_files(spark, data_dir):
    rows = run_ingest_plan(plans.event_ingest_direct, spark, data_dir)
    assert_sorted_files(rows, "int_col", one_run=False)


def test_buffered_ingest_writes_each_batch_in_one_flush(spark, data_dir):
    rows = run_ingest_plan(plans.event_ingest_buffered, spark, data_dir)
    flush_numbers = {row.flush_no for row in rows}
    batch_ids = {row.batch_id for row in rows}
    assert flush_numbers == set(range(1, len(flush_numbers) + 1))
    assert len({(row.batch_id, row.flush_no) for row in rows}) == len(batch_ids)


def test_concurrent_direct_and_buffered_ingest_write_same_rows(spark, data_dir):
    buffered, direct = sorted(
        plans.event_ingest_side_by_side(spark, data_dir).collect()
    )
    (totals,) = query_duckdb(
        data_dir, "SELECT count(*), coalesce(sum(int_col), 0) FROM event_feed"
    )
    assert (buffered[:3], direct[:3]) == (
        ("merge_large", *totals),
        ("merge_small", *totals),
    )
    assert (
        bool(buffered.row_count)
        <= buffered.write_count
        <= direct.write_count
        <= direct.file_count
    )


@pytest.mark.parametrize(
    ("seconds", "rows", "size", "is_due"),
    [
        (10, 10_000, 10**7, True),
        (9, 999_999, 10**8 - 1, False),
        (99, 9_999, 10**8 - 1, False),
        (99, 999_999, 10**7 - 1, False),
        (100, 1, 1, True),
        (0, 10**6, 1, True),
        (0, 1, 10**8, True),
    ],
)
def test_flush_requires_all_min_thresholds_or_any_max_threshold(
    seconds, rows, size, is_due
):
    assert FlushLimits().reached(seconds, rows, size) == is_due


def test_buffer_flushes_at_row_limit_and_reads_include_buffered_rows(spark, target):
    limits = replace(NO_FLUSH_LIMITS, max_rows=250)
    for step in (0, 1, 2, 2, 3, 4, 4):
        BufferedIngest(target, limits).store(spark.range(100), step)

    ingest = BufferedIngest(target, limits)
    row_counts = [
        df.count() for df in (ingest.read(), target.read(), ingest.read_waiting())
    ]
    assert row_counts == [500, 300, 200]

    ingest.finish()
    target.compact()
    assert (ingest.read().count(), ingest.read_waiting().count()) == (500, 0)
    assert_same_rows(
        ingest.read_flushes().groupBy("flush_no").count(), [(1, 300), (2, 200)]
    )


def test_reads_are_consistent_during_concurrent_flushes_and_compactions(spark, target):
    ingest = BufferedIngest(target, replace(NO_FLUSH_LIMITS, max_rows=20))
    num_batches = 8
    snapshots = []

    def write_batches():
        for step in range(num_batches):
            ingest.store(spark.range(10 * step, 10 * step + 10), step)

    def repeat_until_writer_done(action):
        while not writer_future.done():
            action()
        action()

    def capture_snapshot():
        snapshots.append(sorted(row.id for row in ingest.read().collect()))

    with ThreadPoolExecutor() as pool:
        writer_future = pool.submit(write_batches)
        other_futures = [
            pool.submit(repeat_until_writer_done, action)
            for action in (target.compact, capture_snapshot)
        ]
    for future in (writer_future, *other_futures):
        future.result()

    assert all(ids == list(range(len(ids) // 10 * 10)) for ids in snapshots)
    assert len(snapshots[-1]) == 10 * num_batches


def test_small_batches_flush_at_row_limit_without_listing_commits(
    spark, target, landing, monkeypatch
):
    for file_no in range(13):
        pq.write_table(pa.table({"id": [file_no] * 3}), landing / f"{file_no}.parquet")
    direct = DirectIngest(replace(target, path=f"{target.path}-direct"))
    buffered = BufferedIngest(target, replace(NO_FLUSH_LIMITS, max_rows=12))
    original_segments = StoredTable.segments
    listed_segments = []

    def spy_segments(table):
        listed_segments.extend(segments := original_segments(table))
        return segments

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "segments", spy_segments)
        stream = read_file_stream(spark, str(landing), ID_SCHEMA, maxFilesPerTrigger=1)
        run_concurrently([direct, buffered], stream)
    assert listed_segments == []
    assert len(direct.target.segments()) == 14
    flush_counts_df = buffered.read_flushes().groupBy("flush_no").count()
    assert_same_rows(flush_counts_df, [(1, 12), (2, 12), (3, 12)])
    assert buffered.read_waiting().count() == 6


def test_published_tables_stay_current_across_restarts(spark, target):
    database = create_scratch_database(spark)
    limits = replace(NO_FLUSH_LIMITS, max_rows=20)
    table_names = (f"{database}.flushed", f"{database}.buffered")
    row_counts = []
    for steps in ((0,), (0, 1, 2)):
        ingest = BufferedIngest(target, limits)
        ingest.publish(*table_names)
        for step in steps:
            ingest.store(spark.range(10), step)
            row_counts.append([spark.table(name).count() for name in table_names])
    assert row_counts == [[0, 10], [0, 10], [20, 20], [20, 30]]


def test_empty_batch_does_not_trigger_flush(spark, target):
    ingest = BufferedIngest(target, replace(NO_FLUSH_LIMITS, max_seconds=-math.inf))
    ingest.store(spark.range(0), step=0)
    ingest.store(spark.range(1), step=1)
    assert ingest.read_flushes().collect() == [(0, 1)]


def test_age_limit_triggers_flush_while_stream_is_idle(spark, target, landing):
    class StopAfterFlushIngest(BufferedIngest):
        checks = 0

        def on_idle(self):
            super().on_idle()
            self.checks += 1
            if target.segments() or self.checks > 60:
                for query in spark.streams.active:
                    query.stop()

    ingest = StopAfterFlushIngest(target, replace(NO_FLUSH_LIMITS, max_seconds=3))
    run_concurrently(
        [ingest], read_file_stream(spark, str(landing), ID_SCHEMA), interval="1 second"
    )
    assert target.read().collect() == [(1,), (2,), (3,)]


def test_files_are_ingested_regardless_of_modification_time(spark, target, landing):
    stream = read_file_stream(spark, str(landing), ID_SCHEMA)
    run_concurrently([DirectIngest(target)], stream)
    pq.write_table(pa.table({"id": [4]}), landing / "restored.parquet")
    os.utime(landing / "restored.parquet", (10**9, 10**9))
    run_concurrently([DirectIngest(target)], stream)
    assert target.read().count() == 4


@pytest.mark.parametrize("ingest", [DirectIngest, BufferedIngest])
def test_stream_rejects_table_modified_by_another_writer(
    spark, target, landing, ingest
):
    target.append(spark.range(5))
    with pytest.raises(CheckpointMismatch):
        ingest(target).start(read_file_stream(spark, str(landing), ID_SCHEMA))


def test_switching_to_direct_ingest_requires_empty_buffer(spark, target, landing):
    stream = read_file_stream(spark, str(landing), ID_SCHEMA)
    buffered = BufferedIngest(target, NO_FLUSH_LIMITS)
    run_concurrently([buffered], stream)
    with pytest.raises(CheckpointMismatch):
        run_concurrently([DirectIngest(target)], stream)

    buffered.finish()
    run_concurrently([DirectIngest(target)], stream)
    assert target.read().count() == 3


def test_job_failure_stops_other_streams_and_restores_session_config(
    spark, target, landing
):
    class FailingIngest(DirectIngest):
        def store(self, batch, step):
            raise OSError("disk full")

    jobs = [
        DirectIngest(target),
        FailingIngest(replace(target, path=f"{target.path}-other")),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_concurrently(
            jobs, read_file_stream(spark, str(landing), ID_SCHEMA), interval="1 second"
        )
    assert spark.streams.active == []
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)
