"""Data generation, storage layout changes and layout benchmarks for the person table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import register
from tallyhouse.jobs.event_table import EVENT_LAYOUT
from tallyhouse.jobs.register import (
    BY_BIRTH_TABLE,
    BY_REGION_TABLE,
    COMPRESSED_TABLE,
    LAYOUTS,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import AS_OF, SEED
from tallyhouse.reports import skipping, table_files
from tallyhouse.reports.cohorts import COHORT_QUERIES
from tallyhouse.sources.footers import read_footers
from tallyhouse.sources.tables import read_table, repartition_small_table
from tallyhouse.storage.catalog import create_scratch_database
from tallyhouse.storage.layout import Layout, with_file_position
from tallyhouse.storage.multi_write import write_tables
from tallyhouse.storage.scratch import TemporaryFolder, materialize, scratch_folder
from tallyhouse.storage.table import StoredTable

# Minimum file count and maximum rows per file when simulating a table with many small files.
SMALL_FILE_COUNT = 50
SMALL_FILE_ROWS = 1_000_000

APPEND_COUNT = 3


def person_table_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a sorted table with synthetic person records, matching the input's row count."""
    table_name = f"{create_scratch_database(spark)}.{BY_BIRTH_TABLE}"
    register.populate_register(
        spark, table_name, _read_persons(spark, data_dir).count(), SEED, AS_OF
    )
    return spark.table(table_name)


def person_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a person table of many small files into one sorted run and return its rows."""
    persons_df = _read_persons(spark, data_dir)
    rows_per_file = max(1, min(persons_df.count() // SMALL_FILE_COUNT, SMALL_FILE_ROWS))
    small_file_layout = Layout(options={"maxRecordsPerFile": str(rows_per_file)})
    source_table = StoredTable.of(
        repartition_small_table(persons_df),
        scratch_folder(spark, BY_BIRTH_TABLE),
        small_file_layout,
    )

    table = StoredTable(
        spark, source_table.path, source_table.schema, LAYOUTS[BY_BIRTH_TABLE]
    )
    files_before = table.file_count(table.live_segments())
    table.compact()
    stored_df = with_file_position(table.read())
    return stored_df.withColumn("files_before", F.lit(files_before).cast("long"))


def person_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the person table sorted by region and birth date, and return the copy's rows."""
    return with_file_position(
        _copy_with_layout(spark, data_dir, BY_REGION_TABLE).read()
    )


def person_recompress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the person table with Zstandard and delta encoding, and return the copy's rows."""
    table = _copy_with_layout(spark, data_dir, COMPRESSED_TABLE)
    codecs_df = table_files.file_codecs(read_footers({COMPRESSED_TABLE: table}), "id")
    stored_df = with_file_position(table.read())
    return stored_df.join(materialize(codecs_df, "codecs"), "data_file").select(
        *stored_df.columns, "codec"
    )


def person_layout_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables in two layouts, reopen by path to append and compact, and return their rows."""
    persons_df = _read_persons(spark, data_dir)
    base_dir = scratch_folder(spark, "register")
    append_batch = F.pmod(F.xxhash64(*persons_df.columns), F.lit(APPEND_COUNT))
    tables = {}
    for name in (BY_REGION_TABLE, COMPRESSED_TABLE):
        path = f"{base_dir}/{name}"
        tables[name] = StoredTable.create(spark, path, persons_df.schema, LAYOUTS[name])
        for batch_index in range(APPEND_COUNT):
            StoredTable.open(spark, path).append(
                persons_df.filter(append_batch == batch_index)
            )
        StoredTable.open(spark, path).compact()

    stored_df = union_by_name(
        with_file_position(table.read()).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    footers_df = read_footers({COMPRESSED_TABLE: tables[COMPRESSED_TABLE]})
    codecs_df = table_files.file_codecs(
        footers_df, "id", delta_columns=["date_birth", "dt_create"]
    )
    joined_df = stored_df.join(materialize(codecs_df, "codecs"), "data_file", "left")
    return joined_df.selectExpr(*stored_df.columns, "codec", "is_delta AS delta_dates")


def cohort_layout_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark both cohort queries on three layouts, reporting timings, results and rows read."""
    with TemporaryFolder(spark, "register") as base_dir:
        tables = register.write_layouts(_read_persons(spark, data_dir), base_dir)
        return register.benchmark_layouts(spark, tables, runs=5, as_of=AS_OF)


def sort_key_skipping_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many 1,000-row blocks each cohort query would scan with each sort key."""
    return skipping.estimate_blocks_scanned(
        _read_persons(spark, data_dir), COHORT_QUERIES, block_rows=1000
    )


def table_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of the event table and person table layouts, with savings per layout."""
    events_df = read_table(spark, data_dir, "event_feed").drop("batch_id")
    persons_df = _read_persons(spark, data_dir)
    table_specs = {name: (persons_df, layout) for name, layout in LAYOUTS.items()}
    table_specs["event_table"] = (events_df, EVENT_LAYOUT)
    tables = write_tables(spark, scratch_folder(spark, "tables"), table_specs)
    sizes_df = table_files.table_sizes(read_footers(tables))
    return table_files.with_savings(
        sizes_df, baseline=BY_BIRTH_TABLE, copies=[BY_REGION_TABLE, COMPRESSED_TABLE]
    )


def index_footprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the footprint of the person table's data-skipping metadata for each sort key."""
    footers_df = read_footers(
        _write_person_layouts(spark, data_dir, BY_BIRTH_TABLE, BY_REGION_TABLE)
    )
    footprint_df = table_files.index_footprint(footers_df, "date_birth", "date")
    return footprint_df.withColumnsRenamed(
        {"lowest": "min_birth", "highest": "max_birth"}
    )


def person_codec_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare person table column sizes with default settings, tuned LZ4 and tuned Zstandard."""
    tuned_layouts = {
        codec: register.build_optimized_layout(codec) for codec in ("lz4_raw", "zstd")
    }
    layouts = {"default": LAYOUTS[BY_BIRTH_TABLE], **tuned_layouts}
    base_dir = scratch_folder(spark, "register")
    footers_df = read_footers(
        register.write_layouts(_read_persons(spark, data_dir), base_dir, layouts)
    )
    return table_files.column_sizes(footers_df).withColumnRenamed(
        "table_name", "encoding"
    )


def _read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_data")


def _write_person_layouts(
    spark: SparkSession, data_dir: str, *layout_names: str
) -> dict[str, StoredTable]:
    layouts = {name: LAYOUTS[name] for name in layout_names or LAYOUTS}
    base_dir = scratch_folder(spark, "register")
    return register.write_layouts(_read_persons(spark, data_dir), base_dir, layouts)


def _copy_with_layout(
    spark: SparkSession, data_dir: str, layout_name: str
) -> StoredTable:
    source_table = _write_person_layouts(spark, data_dir, BY_BIRTH_TABLE)[
        BY_BIRTH_TABLE
    ]
    return source_table.copy_to(
        scratch_folder(spark, layout_name), LAYOUTS[layout_name]
    )
