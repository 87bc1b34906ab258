"""Restart tests for streaming summaries stopped between a batch write and its checkpoint commit."""

import pytest

from tallyhouse.plans import load_expected_sql
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage import files
from tallyhouse.streaming import summaries
from tallyhouse.streaming.drill import stop_before_recording
from tallyhouse.streaming.job import run_concurrently
from tallyhouse.streaming.replay import Replay, assign_replay_batch, play
from tests.support.checks import assert_same_rows, query_duckdb


@pytest.fixture
def scattered(spark, messy_dir):
    """Return a factory for table replays that spread rows, including duplicates, across batches."""

    def make_replay(table_name: str) -> Replay:
        df = read_table(spark, messy_dir, table_name)
        return Replay(df, assign_replay_batch("_metadata.row_index"))

    return make_replay


def run_batches_with_restart(job_factory, *replays):
    """Run three batches, each on a new job instance, interrupting the second before its commit."""
    for batch_id, run_once in enumerate(
        [lambda job, *streams: run_concurrently([job], *streams), stop_before_recording]
    ):
        for replay in replays:
            replay.deliver(batch_id)
        run_once(job_factory(), *(replay.stream for replay in replays))
    play([job_factory()], *replays)
    return job_factory()


def test_word_counts(spark, messy_dir, tmp_path):
    replay = Replay.of_texts(read_table(spark, messy_dir, "documents"), "text")
    job = run_batches_with_restart(
        lambda: summaries.WordCounts(spark, str(tmp_path)), replay
    )
    assert_same_rows(
        job.read(), query_duckdb(messy_dir, load_expected_sql("word_count"))
    )


def test_state_sales(spark, messy_dir, tmp_path, scattered):
    static_tables = read_tables(spark, messy_dir, "shop_orders", "customers")
    job = run_batches_with_restart(
        lambda: summaries.StateSales(str(tmp_path), *static_tables),
        scattered("order_items"),
    )
    assert_same_rows(
        job.read(), query_duckdb(messy_dir, load_expected_sql("stream_state_sales"))
    )


def test_monthly_sales_from_two_streams(spark, messy_dir, tmp_path, scattered):
    replays = scattered("shop_orders"), scattered("order_items")
    job = run_batches_with_restart(
        lambda: summaries.MonthlySales(spark, str(tmp_path)), *replays
    )
    monthly_totals = job.totals.read().drop("added_orders", "cumulative_revenue")
    assert_same_rows(
        monthly_totals,
        query_duckdb(messy_dir, load_expected_sql("stream_monthly_sales")),
    )


def test_state_sales_handles_no_delivered_orders(spark, empty_dir, tmp_path, scattered):
    static_tables = read_tables(spark, empty_dir, "shop_orders", "customers")
    job = summaries.StateSales(str(tmp_path), *static_tables)
    play([job], scattered("order_items"))
    assert job.read().isEmpty()
