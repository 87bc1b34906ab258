"""Convert Spark event logs into a query log table for the reports in ``reports.query_log``."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import sums
from tallyhouse.sources.schemas import QUERY_LOG_SCHEMA
from tallyhouse.storage import files

# The JSON event fields needed for the query log; the parser ignores all others.
EVENT_FIELDS = """
    Event string,
    executionId bigint,
    rootExecutionId bigint,
    time bigint,
    description string,
    physicalPlanDescription string,
    sparkPlanInfo struct<nodeName: string>,
    jobTags array<string>,
    errorMessage string,
    Properties struct<`spark.sql.execution.id`: string, `spark.job.tags`: string>,
    `Job ID` int,
    `Stage IDs` array<int>,
    `Stage Info` struct<`Stage ID`: int, `Number of Tasks`: int>,
    `Stage ID` int,
    `Task Info` struct<`Task ID`: bigint>,
    `Task Metrics` struct<
        `Peak Execution Memory`: bigint,
        `Input Metrics`: struct<`Records Read`: bigint, `Bytes Read`: bigint>
    >
"""
STATEMENT_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
STATEMENT_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
JOB_START = "SparkListenerJobStart"
STAGE_START = "SparkListenerStageSubmitted"
TASK_END = "SparkListenerTaskEnd"

STAGE_ID_EXPR = "coalesce(`Stage ID`, `Stage Info`.`Stage ID`)"

# Match the call site that Spark logs instead of the query text, and table scans in a physical plan.
CALL_SITE_PATTERN = r"\A\S+ at \S+:\d+\z"
SCANNED_TABLE_PATTERN = r"Scan \w+ spark_catalog\.(\w+\.\w+)"

EVENT_DELIVERY_MILLIS = 120_000


class IncompleteLogError(RuntimeError):
    """Raised when a log is missing events, for example because Spark dropped them under load."""


def read_query_log(spark: SparkSession, event_log_dir: str) -> DataFrame:
    """Run :func:`query_log` on a directory of single or rolling event logs, plain or Zstandard."""
    return query_log(_read_log_lines(spark, event_log_dir))


def query_log(lines: DataFrame) -> DataFrame:
    """Build a start row and an end row per statement from ``log_id`` and ``line_text`` rows.

    Nested executions, such as the write in a ``CREATE TABLE AS SELECT``, are attributed to their
    root statement. A running statement has only a start row, and one that failed before it had a
    plan has a single ``ExceptionBeforeStart`` row. Rows and bytes are summed over all task
    attempts, ``memory_usage`` is the highest peak memory of any task, and timestamps are in UTC.

    Spark logs a statement's text only if the client sets it, as :func:`tagged` does. Otherwise the
    text falls back to the call site, followed by ``FROM <database>.<table>`` for each catalog table
    scanned. Malformed and duplicate lines are ignored.
    """
    entries = _aggregate_statements(_parse_events(lines)).selectExpr(
        # Execution IDs restart in every application, so offset them by a hash of the log ID.
        "shiftrightunsigned(xxhash64(log_id), 2) + statement AS query_id",
        "query_text",
        f"{_extract_tag_sql('query_name')} AS query_name",
        f"{_extract_tag_sql('layout')} AS layout",
        """stack(3,
            'ExceptionBeforeStart', if(refused, started, NULL), 0L, 0L, 0L, 0L,
            'QueryStart', if(refused, NULL, started), 0L, 0L, 0L, 0L,
            if(error != '', 'ExceptionWhileProcessing', 'QueryFinish'),
            if(refused, NULL, ended), ended - started, memory, records, bytes
        ) AS (entry_type, millis, query_duration_ms, memory_usage, read_rows, read_bytes)""",
    )
    event_time = F.expr(
        "timestampadd(SECOND, millis DIV 1000, TIMESTAMP_NTZ '1970-01-01')"
    )
    log_df = entries.filter("millis IS NOT NULL").withColumn("event_time", event_time)
    return log_df.select(QUERY_LOG_SCHEMA.names).fillna(0)


def validate_log_complete(spark: SparkSession, event_log_dir: str) -> None:
    """Raise :class:`IncompleteLogError` if any :func:`tagged` stage is missing task events."""
    events = _parse_events(_read_log_lines(spark, event_log_dir))
    stage_events = events.filter(F.col("Event").isin(STAGE_START, TASK_END))
    stage_status = stage_events.groupBy("log_id", F.expr(STAGE_ID_EXPR)).agg(
        F.expr(
            "max(`Stage Info`.`Number of Tasks`) <= count(`Stage ID`) AS is_complete"
        ),
        F.expr(
            "any(contains(Properties.`spark.job.tags`, 'query_name=')) AS is_tagged"
        ),
    )
    if incomplete_count := stage_status.filter("is_tagged AND NOT is_complete").count():
        raise IncompleteLogError(
            f"{incomplete_count} stages lack records in {event_log_dir}"
        )


def _read_log_lines(spark: SparkSession, event_log_dir: str) -> DataFrame:
    return spark.read.text(event_log_dir, recursiveFileLookup=True).selectExpr(
        r"regexp_replace(_metadata.file_name, r'^events_\d+_|\..*$', '') AS log_id",
        "value AS line_text",
    )


def _parse_events(lines: DataFrame) -> DataFrame:
    # inline() makes Spark parse each line once instead of parsing it again for the filter.
    events = lines.select(
        "log_id", F.inline(F.array(F.from_json("line_text", EVENT_FIELDS)))
    )
    event_types = (STATEMENT_START, STATEMENT_END, JOB_START, STAGE_START, TASK_END)
    return events.filter(F.col("Event").isin(*event_types))


def _aggregate_statements(events: DataFrame) -> DataFrame:
    """Roll up task metrics by stage, execution and statement in a single scan, without joins."""
    owner_sql = "struct(`Job ID`, try_cast(Properties.`spark.sql.execution.id` AS bigint) AS id)"
    tables_sql = (
        f"regexp_extract_all(physicalPlanDescription, r'{SCANNED_TABLE_PATTERN}')"
    )
    flat_events = events.selectExpr(
        "log_id",
        "`Task Info`.`Task ID` AS task",
        f"explode(coalesce(`Stage IDs`, array({STAGE_ID_EXPR}))) AS stage",
        "executionId AS execution",
        # Attribute a stage to the job that submitted it, or else to the first job that lists it.
        f"if(Event IN ('{JOB_START}', '{STAGE_START}'), {owner_sql}, NULL) AS owner",
        "rootExecutionId AS statement",
        "description",
        f"array_distinct({tables_sql}) AS tables",
        "sparkPlanInfo.nodeName = '' AS refused",
        "array_join(jobTags, ',') AS tags",
        f"if(Event = '{STATEMENT_START}', time, NULL) AS started",
        f"if(Event = '{STATEMENT_END}', time, NULL) AS ended",
        "errorMessage AS error",
        "`Task Metrics`.`Peak Execution Memory` AS memory",
        "`Task Metrics`.`Input Metrics`.`Records Read` AS records",
        "`Task Metrics`.`Input Metrics`.`Bytes Read` AS bytes",
    )
    root_cols = ("description", "refused", "tags", "started", "ended", "error")
    max_aggs = [
        F.max(c).alias(c) for c in (*root_cols, "statement", "tables", "memory")
    ]
    first_owner = F.min("owner").alias("owner")
    input_cols = ("records", "bytes")
    dedup_aggs = [
        F.expr(f"if(task IS NULL, sum({c}), max({c})) AS {c}") for c in input_cols
    ]
    root_aggs = [
        F.expr(f"max({c}) FILTER (WHERE execution = statement) {c}") for c in root_cols
    ]
    statements = (
        flat_events.groupBy("log_id", "execution", "stage", "task")
        .agg(first_owner, *max_aggs, *dedup_aggs)
        .groupBy("log_id", "execution", "stage")
        .agg(first_owner, *max_aggs, *sums(*input_cols))
        .groupBy("log_id", F.expr("coalesce(execution, owner.id) AS execution"))
        .agg(*max_aggs, *sums(*input_cols))
        .withColumn("statement", F.coalesce("statement", "execution"))
        .groupBy("log_id", "statement")
        .agg(
            *root_aggs,
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(tables)))) AS tables"
            ),
            F.expr("max(memory) AS memory"),
            *sums(*input_cols),
        )
    )
    sources = F.expr("transform(tables, name -> 'FROM ' || name)")
    text = F.concat_ws(
        " ",
        "description",
        F.when(F.col("description").rlike(CALL_SITE_PATTERN), sources),
    )
    return statements.filter("started IS NOT NULL").withColumn("query_text", text)


def _extract_tag_sql(name: str) -> str:
    return (
        f"coalesce(try_url_decode(regexp_extract(tags, '(?:^|,){name}=([^,]*)')), '')"
    )


@contextmanager
def tagged(
    spark: SparkSession, text: str, query_name: str = "", layout: str = ""
) -> Iterator[None]:
    """Set the text and job tags that identify this thread's statements in the query log."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    # Spark does not allow commas in job tags, so the values are percent-encoded.
    tags = (f"query_name={quote(query_name)}", f"layout={quote(layout)}")
    sc.setJobDescription(text)
    for tag in tags:
        sc.addJobTag(tag)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)
        for tag in tags:
            sc.removeJobTag(tag)


@contextmanager
def recording(spark: SparkSession, event_log_dir: str) -> Iterator[None]:
    """Write Spark's event log to a new directory for the duration of the ``with`` block.

    ``spark.eventLog.enabled`` can only be set before an application starts, and its log is only
    complete once the application ends. To let a job collect its own metrics, this temporarily
    registers an ``EventLoggingListener``. That class has no Python API, so this depends on its
    Spark 4 constructor signature.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    files.make_folder(spark, event_log_dir)
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        jvm_sc.applicationId(),
        jvm_sc.applicationAttemptId(),
        spark._jvm.org.apache.hadoop.fs.Path(
            files.qualify_path(spark, event_log_dir)
        ).toUri(),
        jvm_sc.getConf().set("spark.eventLog.compress", "false"),
        jvm_sc.hadoopConfiguration(),
    )
    listener.start()
    # Delivery is asynchronous; drain the listener bus so only this block's statements are logged.
    jvm_sc.listenerBus().waitUntilEmpty(EVENT_DELIVERY_MILLIS)
    # Use a dedicated queue so that another listener's backlog cannot cause dropped events.
    jvm_sc.listenerBus().addToQueue(listener, "recording")
    try:
        yield
        jvm_sc.listenerBus().waitUntilEmpty(EVENT_DELIVERY_MILLIS)
    finally:
        jvm_sc.removeSparkListener(listener)
        listener.stop()
