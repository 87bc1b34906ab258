"""Reports on a query log, which has a start row and an end row for each statement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import to_money, percent, ratio
from tallyhouse.operators.ranking import latest_n_per_group, summary_running_total

RUN_TAGS = ("query_name", "layout")
# Timestamps have one-second precision, so tie-breakers are needed to identify the latest run.
RECENCY_COLUMNS = ("event_time", "query_id", "query_duration_ms")


def filter_finished(query_log: DataFrame) -> DataFrame:
    """Return the log entries for statements that finished successfully."""
    return query_log.filter("entry_type = 'QueryFinish'")


def filter_tagged_runs(query_log: DataFrame) -> DataFrame:
    """Return finished statements tagged with both a query name and a layout."""
    return filter_finished(query_log).filter("query_name != '' AND layout != ''")


def get_latest_finished(query_log: DataFrame, top: int = 5) -> DataFrame:
    """Return the most recently finished statements, with their duration and memory usage."""
    sort_order = [
        F.desc(column) for column in (*RECENCY_COLUMNS, "memory_usage", "query_text")
    ]
    entries = filter_finished(query_log).select(
        "query_id", "event_time", "query_text", "query_duration_ms", "memory_usage"
    )
    position = F.row_number().over(Window.orderBy(sort_order))
    return (
        entries.orderBy(sort_order).limit(top).select(position.alias("position"), "*")
    )


def get_latest_by_table(
    query_log: DataFrame, tables: Sequence[str], database: str = "default", top: int = 5
) -> DataFrame:
    """Return the latest finished statements containing ``FROM <database>.<table>``, per table.

    Matching uses a plain ``LIKE`` on the query text, so an underscore matches any character and a
    table name also matches as a prefix of longer names. :func:`compare_layouts` uses exact tags.
    """
    query_text = F.col("query_text")
    match_exprs = [
        F.when(query_text.like(f"%FROM {database}.{table}%"), table) for table in tables
    ]
    output_columns = (
        "query_id",
        "event_time",
        "query_duration_ms",
        "read_rows",
        "read_bytes",
    )
    table_refs = (
        filter_finished(query_log)
        .select(F.explode(F.array(match_exprs)).alias("table_name"), *output_columns)
        .filter("table_name IS NOT NULL")
    )
    latest = latest_n_per_group(
        table_refs, ["table_name"], (*RECENCY_COLUMNS, "read_rows", "read_bytes"), top
    )
    return latest.select("table_name", "position", *output_columns)


def compare_layouts(
    query_log: DataFrame, baseline: str, last_runs: int = 5
) -> DataFrame:
    """Compare the mean duration of each query's latest runs on each layout against ``baseline``.

    A negative ``change_percent`` means faster than the baseline layout.
    """
    timings = (
        latest_n_per_group(
            filter_tagged_runs(query_log), RUN_TAGS, RECENCY_COLUMNS, last_runs
        )
        .groupBy(*RUN_TAGS)
        .agg(
            F.expr("int(count(*)) AS runs"),
            F.sum(to_money("query_duration_ms")).alias("total_ms"),
        )
    )
    baselines = timings.filter(F.col("layout") == baseline).selectExpr(
        "query_name", "runs AS base_runs", "total_ms AS base_ms"
    )
    change_percent = percent("total_ms * base_runs - base_ms * runs", "base_ms * runs")
    return timings.join(baselines, "query_name", "left").select(
        *RUN_TAGS,
        "runs",
        ratio("total_ms", "runs").alias("mean_ms"),
        ratio("base_ms", "base_runs").alias("baseline_ms"),
        change_percent.alias("change_percent"),
    )


def summarize_daily_load(query_log: DataFrame) -> DataFrame:
    """Count finished, failed and unfinished runs by start date, with duration and bytes read."""
    runs = query_log.groupBy("query_id").agg(
        F.expr("date(min(event_time)) AS log_date"),
        F.expr("any(entry_type = 'QueryFinish') AS finished"),
        F.expr(
            "any(entry_type IN ('ExceptionWhileProcessing', 'ExceptionBeforeStart')) AS raised"
        ),
        F.expr("max(query_duration_ms) AS duration_ms"),
        F.expr("max(read_bytes) AS read_bytes"),
    )
    daily_totals = runs.groupBy("log_date").agg(
        F.expr("count_if(finished) AS finished_runs"),
        F.expr("count_if(raised AND NOT finished) AS failed_runs"),
        F.expr("count_if(NOT raised AND NOT finished) AS unfinished_runs"),
        F.expr("sum(duration_ms) AS total_duration_ms"),
        F.expr("sum(read_bytes) AS total_read_bytes"),
    )
    cumulative_bytes = summary_running_total("total_read_bytes", "log_date")
    return daily_totals.withColumn("cumulative_read_bytes", cumulative_bytes)


def estimate_duration_quantiles(
    query_log: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p95 and p99 durations by query and layout, using mergeable sketches.

    Each estimate is an observed duration with a relative rank error of about ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("query_duration_ms", [0.5, 0.95, 0.99], accuracy)
    grouped = filter_finished(query_log).groupBy(*RUN_TAGS)
    return grouped.agg(
        F.expr("count(*) AS runs"),
        F.expr("max(query_duration_ms) AS max_ms"),
        quantiles.alias("q"),
    ).selectExpr(
        *RUN_TAGS,
        "runs",
        "max_ms",
        "q[0] AS p50_ms",
        "q[1] AS p95_ms",
        "q[2] AS p99_ms",
    )
