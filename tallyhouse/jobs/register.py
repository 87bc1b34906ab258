"""Populate the person register, store it in three layouts and benchmark queries on each."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_sql, utc_now
from tallyhouse.reports import query_log
from tallyhouse.reports.cohorts import (
    COHORTS,
    COHORT_QUERIES,
    Selection,
    cohorts_by_region,
)
from tallyhouse.sources import event_log, generators
from tallyhouse.sources.schemas import LONG, PERSONS_SCHEMA, TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.storage import catalog
from tallyhouse.storage.layout import Layout, build_parquet_options
from tallyhouse.storage.multi_write import write_tables
from tallyhouse.storage.scratch import materialize, scratch_folder
from tallyhouse.storage.table import StoredTable, validate_row_count

BY_BIRTH_TABLE = "person_data"
BY_REGION_TABLE = "person_data_opt"
COMPRESSED_TABLE = "person_data_codec"


def build_optimized_layout(codec: str) -> Layout:
    """Build a layout sorted by birth date, with delta-encoded dates and dictionary-encoded regions."""
    parquet_options = build_parquet_options(
        codec,
        zstd_level=3,
        delta_columns=["date_birth", "dt_create"],
        dictionary_columns=["region"],
    )
    return Layout(("date_birth",), parquet_options)


LAYOUTS = {
    BY_BIRTH_TABLE: Layout(("date_birth",)),
    BY_REGION_TABLE: Layout(("region", "date_birth")),
    COMPRESSED_TABLE: build_optimized_layout("zstd"),
}

CURRENT_UTC_SECOND = (
    "timestampadd(SECOND, unix_timestamp(), TIMESTAMP_NTZ '1970-01-01')"
)


def create_register(
    spark: SparkSession, table_name: str, load_time: datetime | None = None
) -> None:
    """Create a register table sorted by birth date, if it does not exist.

    ``dt_create`` defaults to ``load_time`` if given, otherwise to the time of each insert.
    """
    default_sql = timestamp_sql(load_time) if load_time else CURRENT_UTC_SECOND
    sort_keys = LAYOUTS[BY_BIRTH_TABLE].sort_keys
    catalog.create_sorted_table(
        spark, table_name, PERSONS_SCHEMA, sort_keys, {"dt_create": default_sql}
    )


def with_load_time(persons_df: DataFrame, load_time: datetime) -> DataFrame:
    """Add ``dt_create`` for writes to a table that has no default for that column."""
    return persons_df.withColumn("dt_create", F.expr(timestamp_sql(load_time)))


def populate_register(
    spark: SparkSession,
    table_name: str,
    num_rows: int,
    seed: int,
    load_time: datetime | None = None,
) -> None:
    """Idempotently fill a register table with synthetic persons up to ``num_rows`` rows."""
    create_register(spark, table_name, load_time)
    existing_count = spark.table(table_name).count()
    if existing_count < num_rows:
        new_ids_df = generators.generate_row_numbers(
            spark, num_rows - existing_count, start=existing_count
        )
        persons_df = generators.generate_persons(
            new_ids_df, seed, load_time or utc_now()
        )
        catalog.insert(persons_df, table_name, persons_df.columns)
    validate_row_count(spark.table(table_name), num_rows, table_name)


def write_layouts(
    persons_df: DataFrame, output_dir: str, layouts: Mapping[str, Layout] = LAYOUTS
) -> dict[str, StoredTable]:
    """Write one copy of the register per layout, in a subdirectory named after the layout."""
    outputs = {name: (persons_df, layout) for name, layout in layouts.items()}
    return write_tables(persons_df.sparkSession, output_dir, outputs)


def benchmark_layouts(
    spark: SparkSession,
    tables: Mapping[str, StoredTable],
    queries: Mapping[str, Selection] = COHORT_QUERIES,
    runs: int = 5,
    as_of: date | None = None,
) -> DataFrame:
    """Run each cohort query on each table and report its result, mean duration and mean rows read.

    Each query gets one untimed warm-up run so that compilation time is not attributed to any
    layout. Timed runs are then interleaved and measured from Spark's event log. Raises an error if
    results differ, or if a run or any of its tasks is missing from the log.
    """
    as_of = as_of or utc_now()
    log_dir = scratch_folder(spark, "event_log")
    plans = {
        (name, layout): cohorts_by_region(table.read(), cohort_filter, as_of)
        for name, cohort_filter in queries.items()
        for layout, table in tables.items()
    }
    first_layout = next(iter(tables))
    expected = {
        name: _collect_with_fresh_plan(plans[name, first_layout]) for name in queries
    }
    with event_log.recording(spark, log_dir):
        for _ in range(runs):
            for (name, layout), plan in plans.items():
                with event_log.tagged(spark, f"{name} on {layout}", name, layout):
                    result = _collect_with_fresh_plan(plan)
                if result != expected[name]:
                    raise RuntimeError(
                        f"{name} gives another answer on {layout}: {result}"
                    )

    totals_df = create_literal_df(
        spark,
        [
            (name, *(sum(row[cohort] for row in result) for cohort in COHORTS))
            for name, result in expected.items()
        ],
        schema_of(query_name=TEXT, **dict.fromkeys(COHORTS, LONG)),
    )
    event_log.validate_log_complete(spark, log_dir)
    query_log_df = event_log.read_query_log(spark, log_dir)
    runs_df = materialize(query_log.filter_tagged_runs(query_log_df), "runs")
    if (run_count := runs_df.count()) != runs * len(plans):
        raise event_log.IncompleteLogError(
            f"{run_count} of {runs * len(plans)} runs were recorded"
        )
    return (
        runs_df.join(totals_df, "query_name")
        .groupBy(*query_log.RUN_TAGS, *COHORTS)
        .agg(
            F.expr("int(count(*)) AS runs"),
            F.expr("avg(query_duration_ms) AS mean_ms"),
            F.expr("avg(read_rows) AS mean_read_rows"),
        )
    )


def _collect_with_fresh_plan(df: DataFrame) -> list[Row]:
    """Collect sorted rows from a new plan to avoid reusing the previous run's shuffle output."""
    return sorted(df.select("*").collect())
