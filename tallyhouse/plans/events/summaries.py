"""Exact, approximate and streaming aggregations of the event feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import events
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import scratch_folder
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.replay import Replay, assign_replay_batch, play
from tallyhouse.streaming.summaries import BucketSummary, DailyEventTotals


def event_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct event count and the sum of values for each bucket."""
    return events.bucket_summary(read_table(spark, data_dir, "event_feed"))


def event_bucket_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and bucket, then estimate each bucket's distinct event count."""
    sketches_df = events.daily_sketches(read_table(spark, data_dir, "event_feed"))
    sketch_table = StoredTable.of(sketches_df, scratch_folder(spark, "daily_sketches"))
    return events.estimate_bucket_summary(sketch_table.read())


def stream_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the exact bucket summary incrementally as batches arrive."""
    job = BucketSummary(spark, scratch_folder(spark, "bucket_summary"))
    play(
        [job],
        Replay(
            read_table(spark, data_dir, "event_feed"), assign_replay_batch("batch_id")
        ),
    )
    return job.read()


def stream_daily_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals by event date and bucket, including events that arrive weeks late."""
    job = DailyEventTotals(spark, scratch_folder(spark, "daily_totals"))
    play(
        [job],
        Replay(
            read_table(spark, data_dir, "event_feed"), assign_replay_batch("batch_id")
        ),
    )
    return job.read()
