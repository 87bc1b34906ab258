"""Tests for building the query log from Spark event logs."""

import json
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tallyhouse.functions.dates import utc_now
from tallyhouse.plans import load_expected_sql
from tallyhouse.plans.query_log.reports import query_log_from_event_logs
from tallyhouse.reports.query_log import get_latest_by_table
from tallyhouse.sources import event_log
from tallyhouse.sources.schemas import QUERY_LOG_SCHEMA
from tallyhouse.storage.catalog import create_scratch_database
from tests.support.checks import assert_same_rows, query_duckdb, collect_tuples


def test_query_log_records_status_tags_and_metrics(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "numbers"))
    numbers_df = spark.read.parquet(str(tmp_path / "numbers"))
    start_time = utc_now()
    with event_log.recording(spark, str(tmp_path / "log")):
        with event_log.tagged(
            spark, "count by digit", "digits", "a table, 100% + more"
        ):
            numbers_df.groupBy(numbers_df.id % 10).count().collect()
        with event_log.tagged(spark, "divide by zero"), pytest.raises(PySparkException):
            numbers_df.selectExpr("1 / (id - id)").collect()
    numbers_df.count()

    log_df = event_log.read_query_log(spark, str(tmp_path / "log"))
    assert log_df.schema.simpleString() == QUERY_LOG_SCHEMA.simpleString()
    assert_same_rows(
        log_df.select("query_text", "entry_type", "query_name", "layout"),
        [
            ("count by digit", "QueryStart", "digits", "a table, 100% + more"),
            ("count by digit", "QueryFinish", "digits", "a table, 100% + more"),
            ("divide by zero", "QueryStart", "", ""),
            ("divide by zero", "ExceptionWhileProcessing", "", ""),
        ],
    )
    finish_row = log_df.filter("entry_type = 'QueryFinish'").first()
    assert finish_row.read_rows == 1000
    assert (
        min(
            finish_row.read_bytes, finish_row.memory_usage, finish_row.query_duration_ms
        )
        > 0
    )
    assert start_time <= finish_row.event_time <= utc_now()


def test_rolling_and_compressed_logs_are_grouped_by_application(spark, tmp_path):
    def write_events(name: str, *events: dict, compression: str | None = None) -> None:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        with pa.output_stream(tmp_path / name, compression=compression) as file:
            file.write("".join(json.dumps(event) + "\n" for event in events).encode())

    # These events are synthetic.
    start = {"Event": event_log.STATEMENT_START, "executionId": 0, "time": 1000}
    end = {"Event": event_log.STATEMENT_END, "executionId": 0, "time": 3500}
    stage = {
        "Event": event_log.STAGE_START,
        "Stage Info": {"Stage ID": 4},
        "Properties": {"spark.sql.execution.id": "0"},
    }
    metrics = {
        "Peak Execution Memory": 64,
        "Input Metrics": {"Records Read": 5, "Bytes Read": 50},
    }
    task = {"Event": event_log.TASK_END, "Stage ID": 4, "Task Metrics": metrics}
    write_events(
        "eventlog_v2_app-1/events_1_app-1.zstd", start, stage, task, compression="zstd"
    )
    write_events("eventlog_v2_app-1/events_2_app-1.zstd", task, end, compression="zstd")
    write_events("app-2.inprogress", start, stage, task)

    log_df = event_log.read_query_log(spark, str(tmp_path))
    start_row = ("QueryStart", datetime(1970, 1, 1, 0, 0, 1), 0, 0, 0, 0)
    finish_row = ("QueryFinish", datetime(1970, 1, 1, 0, 0, 3), 2500, 64, 10, 100)
    assert_same_rows(
        log_df.select(QUERY_LOG_SCHEMA.names[2:8]), [start_row, start_row, finish_row]
    )
    assert log_df.select("query_id").distinct().count() == 2


def test_query_log_handles_nested_untagged_and_invalid_statements(spark, tmp_path):
    database = create_scratch_database(spark)
    spark.range(1000).write.saveAsTable(f"{database}.numbers")
    with event_log.recording(spark, str(tmp_path)):
        with event_log.tagged(spark, "copy"):
            spark.sql(
                f"CREATE TABLE {database}.copy USING parquet AS TABLE {database}.numbers"
            )
        with event_log.tagged(spark, "misspelt"), pytest.raises(PySparkException):
            spark.sql(f"SELECT di FROM {database}.numbers")
        spark.sql(f"SELECT sum(id) FROM {database}.copy").collect()

    log_df = event_log.read_query_log(spark, str(tmp_path))
    assert_same_rows(
        log_df.selectExpr(
            "substring_index(query_text, ' ', 1)", "entry_type", "read_rows"
        ),
        [
            ("copy", "QueryStart", 0),
            ("copy", "QueryFinish", 1000),
            ("misspelt", "ExceptionBeforeStart", 0),
            ("collect", "QueryStart", 0),
            ("collect", "QueryFinish", 1000),
        ],
    )
    latest_df = get_latest_by_table(log_df, ["copy", "numbers"], database)
    assert collect_tuples(latest_df.select("table_name", "read_rows")) == [
        ("copy", 1000)
    ]


def test_log_validation_detects_missing_task_event(spark, tmp_path):
    with event_log.recording(spark, str(tmp_path / "whole")), event_log.tagged(
        spark, "numbers"
    ):
        spark.range(10, numPartitions=2).collect()
    event_log.validate_log_complete(spark, str(tmp_path / "whole"))

    lines = next(tmp_path.rglob("events_*")).read_text().splitlines()
    lines.remove(next(line for line in lines if event_log.TASK_END in line))
    (tmp_path / "lossy").write_text("\n".join(lines))
    with pytest.raises(event_log.IncompleteLogError):
        event_log.validate_log_complete(spark, str(tmp_path / "lossy"))


def test_sample_log_entries_match_reference_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    log_df = query_log_from_event_logs(spark, data_dir).drop("query_id")
    assert_same_rows(
        log_df, query_duckdb(data_dir, load_expected_sql("logged_statements"))
    )
