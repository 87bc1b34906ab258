"""Reports on the query log."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.register import BY_BIRTH_TABLE, LAYOUTS
from tallyhouse.reports import query_log
from tallyhouse.sources import event_log
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.scratch import scratch_folder
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.replay import Replay, assign_replay_batch, play
from tallyhouse.streaming.summaries import LatestRunTimes


def query_log_from_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cluster's event logs into a query log table sorted by event time."""
    query_log_df = event_log.query_log(read_table(spark, data_dir, "run_log_lines"))
    output_dir = scratch_folder(spark, "query_log")
    return StoredTable.of(query_log_df, output_dir, Layout(("event_time",))).read()


def recent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently finished queries."""
    return query_log.get_latest_finished(_read_query_log(spark, data_dir), top=5)


def recent_table_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest finished queries that reference each person table layout."""
    return query_log.get_latest_by_table(
        _read_query_log(spark, data_dir), list(LAYOUTS), top=5
    )


def layout_timing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean duration of each query's last five runs per layout against the baseline."""
    return query_log.compare_layouts(
        _read_query_log(spark, data_dir), baseline=BY_BIRTH_TABLE, last_runs=5
    )


def query_log_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished, failed and unfinished runs by day, with time spent and bytes read."""
    return query_log.summarize_daily_load(_read_query_log(spark, data_dir))


def query_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each query on each layout."""
    return query_log.estimate_duration_quantiles(_read_query_log(spark, data_dir))


def stream_latest_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log to maintain the mean duration of each query's last five runs per layout."""
    job = LatestRunTimes(spark, scratch_folder(spark, "latest_runs"), last_runs=5)
    play(
        [job], Replay(_read_query_log(spark, data_dir), assign_replay_batch("query_id"))
    )
    return job.read()


def _read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_log")
