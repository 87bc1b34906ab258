"""Tests for table rewrite and size report plans: row preservation, file layout and metrics."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import register
from tallyhouse.jobs.register import BY_BIRTH_TABLE, BY_REGION_TABLE, COMPRESSED_TABLE
from tallyhouse.plans import AS_OF, load_expected_sql
from tallyhouse.plans.events import tables as event_plans
from tallyhouse.plans.persons import tables as person_plans
from tallyhouse.reports import table_files
from tallyhouse.sources import generators
from tallyhouse.sources.footers import read_footers
from tallyhouse.sources.schemas import EVENTS_SCHEMA, PERSONS_SCHEMA
from tallyhouse.storage import multi_write
from tallyhouse.storage.table import StoredTable
from tests.support.checks import assert_same_rows, assert_sorted_files, query_duckdb


def count(data_dir: str, relation: str) -> int:
    return query_duckdb(data_dir, f"SELECT count(*) FROM {relation}")[0][0]


def run_layout_plan(plan, spark, data_dir):
    rows = plan(spark, data_dir).collect()
    assert_same_rows(
        [row[: len(PERSONS_SCHEMA)] for row in rows],
        query_duckdb(data_dir, "FROM person_data"),
    )
    return rows


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory) -> dict[str, StoredTable]:
    persons = generators.generate_persons(
        generators.generate_row_numbers(spark, 300_000), 1, AS_OF
    )
    output_dir = str(tmp_path_factory.mktemp("register") / "a folder, 100%")
    return register.write_layouts(register.with_load_time(persons, AS_OF), output_dir)


def test_compaction_writes_fewer_globally_sorted_files(spark, data_dir):
    rows = run_layout_plan(person_plans.person_compact, spark, data_dir)
    files_after = len({row.data_file for row in rows})
    assert_sorted_files(rows, "date_birth", one_run=True)
    assert all(files_after < 50 <= row.files_before for row in rows)


def test_reclustering_sorts_by_region_then_birth_date(spark, data_dir):
    rows = run_layout_plan(person_plans.person_recluster, spark, data_dir)
    assert_sorted_files(rows, "region", "date_birth", one_run=True)


def test_recompression_changes_codec_and_preserves_data(spark, data_dir):
    rows = run_layout_plan(person_plans.person_recompress, spark, data_dir)
    assert_sorted_files(rows, "date_birth", one_run=True)
    assert all(row.codec == "ZSTD" for row in rows)


def test_appends_and_compaction_preserve_declared_layouts(spark, data_dir):
    rows = person_plans.person_layout_maintenance(spark, data_dir).collect()
    for name, expected_encoding in (
        (BY_REGION_TABLE, (None, None)),
        (COMPRESSED_TABLE, ("ZSTD", True)),
    ):
        table_rows = [row for row in rows if row.table_name == name]
        assert_same_rows(
            [row[1:7] for row in table_rows], query_duckdb(data_dir, "FROM person_data")
        )
        assert_sorted_files(table_rows, *register.LAYOUTS[name].sort_keys, one_run=True)
        assert all(
            (row.codec, row.delta_dates) == expected_encoding for row in table_rows
        )


def test_tuned_encodings_apply_only_to_compressed_table(layouts):
    def read_column_chunks(name: str) -> dict:
        row_group = pq.read_metadata(
            next(Path(layouts[name].path).rglob("*.parquet"))
        ).row_group(0)
        return {
            column: row_group.column(index)
            for index, column in enumerate(PERSONS_SCHEMA.names)
        }

    tuned = read_column_chunks(COMPRESSED_TABLE)
    default = read_column_chunks(BY_BIRTH_TABLE)
    assert (tuned["id"].compression, default["id"].compression) == ("ZSTD", "SNAPPY")
    assert "RLE_DICTIONARY" in tuned["region"].encodings
    for column in ("date_birth", "dt_create"):
        assert "DELTA_BINARY_PACKED" in tuned[column].encodings
        assert "DELTA_BINARY_PACKED" not in default[column].encodings


def test_writes_with_different_encodings_do_not_run_concurrently(spark, monkeypatch):
    write_batches = []

    def record_write_batch(spark, writes):
        write_batches.append([write.args[1] for write in writes])
        return write_batches[-1]

    monkeypatch.setattr(multi_write, "run_together", record_write_batch)
    register.write_layouts(spark.range(0), "in")
    assert write_batches == [
        [f"in/{BY_BIRTH_TABLE}", f"in/{BY_REGION_TABLE}"],
        [f"in/{COMPRESSED_TABLE}"],
    ]


def test_reported_table_sizes_match_parquet_files(layouts):
    expected = []
    for name, table in layouts.items():
        paths = list(Path(table.path).rglob("*.parquet"))
        footers = [pq.read_metadata(path).to_dict() for path in paths]
        row_groups = [
            row_group for footer in footers for row_group in footer["row_groups"]
        ]
        bytes_on_disk = sum(path.stat().st_size for path in paths)
        uncompressed_bytes = sum(
            row_group["total_byte_size"] for row_group in row_groups
        )
        expected.append((name, 300_000, len(paths), bytes_on_disk, uncompressed_bytes))
    assert_same_rows(table_files.table_sizes(read_footers(layouts)), expected)


def test_sort_keys_enable_data_skipping_for_matching_queries(spark, layouts):
    timings = register.benchmark_layouts(spark, layouts, runs=1, as_of=AS_OF).collect()
    rows_read = {(row.query_name, row.layout): row.mean_read_rows for row in timings}
    assert (
        rows_read["married_cohort", BY_REGION_TABLE]
        < rows_read["married_cohort", BY_BIRTH_TABLE] / 4
    )
    assert rows_read["birth_cohort", BY_BIRTH_TABLE] < 300_000 / 4


def test_benchmark_raises_when_results_differ_across_layouts(spark, layouts, tmp_path):
    men_table = StoredTable.of(
        layouts[BY_BIRTH_TABLE].read().filter("gender = 1"), str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="another answer on men"):
        register.benchmark_layouts(
            spark, {"all": layouts[BY_BIRTH_TABLE], "men": men_table}, as_of=AS_OF
        )


def test_benchmark_plan_matches_reference_sql(spark, messy_dir):
    sql_names = {
        "birth_cohort": "birth_cohort_by_region",
        "married_cohort": "married_cohort",
    }
    rows = person_plans.cohort_layout_benchmark(spark, messy_dir).collect()
    assert len({(row.query_name, row.layout) for row in rows}) == len(rows) == 6
    for row in rows:
        region_sql = load_expected_sql(sql_names[row.query_name])
        (expected,) = query_duckdb(
            messy_dir, f"SELECT sum(cnt_male), sum(cnt_female), 5 FROM ({region_sql})"
        )
        assert (row.cnt_male, row.cnt_female, row.runs) == expected
        assert row.mean_ms > 0
        assert row.cnt_male <= row.mean_read_rows <= count(messy_dir, "person_data")


def test_superseded_and_live_files_have_equal_row_counts(spark, data_dir):
    row_count = count(data_dir, "event_feed")
    batch_count = count(data_dir, "(SELECT DISTINCT batch_id FROM event_feed)")
    assert event_plans.event_files_by_state(spark, data_dir).collect() == [
        ("merge_large", 1, 1, row_count),
        ("merge_large", 0, math.ceil(batch_count / 20), row_count),
        ("merge_small", 1, 1, row_count),
        ("merge_small", 0, batch_count, row_count),
    ]


def test_storage_savings_use_first_layout_as_baseline(spark, sample_dir):
    report = person_plans.table_size_report(spark, sample_dir)
    sizes = {row.table_name: row for row in report.collect()}
    event_stats = sizes.pop("event_table")
    assert (event_stats.row_count, event_stats.saving_percent) == (
        count(sample_dir, "event_feed"),
        None,
    )
    assert sizes[COMPRESSED_TABLE].saving_percent > 0
    for name in register.LAYOUTS:
        expected_percent = (
            100 - 100 * sizes[name].bytes_on_disk / sizes[BY_BIRTH_TABLE].bytes_on_disk
        )
        assert float(sizes[name].saving_percent) == pytest.approx(
            expected_percent, abs=0.005
        )
        assert sizes[name].row_count == count(sample_dir, "person_data")


def test_column_sizes_sum_to_less_than_table_size(spark, messy_dir):
    column_stats = event_plans.column_size_report(spark, messy_dir).collect()
    value_count = count(messy_dir, "event_feed")
    assert_same_rows(
        [row[:2] for row in column_stats],
        [(name, value_count) for name in EVENTS_SCHEMA.names],
    )
    assert (
        0
        < sum(row.compressed_bytes for row in column_stats)
        < column_stats[0].table_bytes
    )


def test_empty_tables_are_reported_with_zeros(spark, empty_dir):
    column_stats = event_plans.column_size_report(spark, empty_dir).drop("table_bytes")
    assert_same_rows(column_stats, [(name, 0, 0, 0) for name in EVENTS_SCHEMA.names])
    footprints = person_plans.index_footprint_report(spark, empty_dir).collect()
    assert [row[1:4] for row in footprints] == [(0, None, None)] * 2
    sizes = person_plans.table_size_report(spark, empty_dir).collect()
    assert [row.row_count for row in sizes] == [0] * 4


def test_codec_comparison_reports_three_encodings_per_column(spark, sample_dir):
    rows = person_plans.person_codec_comparison(spark, sample_dir).collect()
    sizes = {(row.encoding, row.column_name): row.compressed_bytes for row in rows}
    assert len(sizes) == 3 * len(PERSONS_SCHEMA)
    assert {row.value_count for row in rows} == {count(sample_dir, "person_data")}
    assert sizes["lz4_raw", "date_birth"] < sizes["default", "date_birth"]
    assert sizes["zstd", "id"] < sizes["default", "id"]


def test_row_group_stats_match_birth_date_range(spark, messy_dir):
    stats_sql = "SELECT count(*), min(date_birth), max(date_birth) FROM person_data"
    (expected,) = query_duckdb(messy_dir, stats_sql)
    rows = person_plans.index_footprint_report(spark, messy_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(BY_BIRTH_TABLE, *expected), (BY_REGION_TABLE, *expected)],
    )
    assert all(0 < row.file_count <= row.block_count < row.index_bytes for row in rows)
