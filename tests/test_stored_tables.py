"""Tests for stored and keyed tables: idempotency, write failures and appends during compaction."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import LONG, schema_of
from tallyhouse.storage import keyed
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.layout import (
    MEBIBYTE,
    Layout,
    build_parquet_options,
    with_file_position,
)
from tallyhouse.storage.scratch import (
    TemporaryFolder,
    materialize,
    materialize_in,
    scratch_folder,
)
from tallyhouse.storage.table import (
    RowCountMismatchError,
    Segment,
    StoredTable,
    filter_live_segments,
)
from tests.support.checks import assert_same_rows, assert_sorted_files
from tests.support.rows import frame


@pytest.fixture
def numbers(spark, tmp_path) -> StoredTable:
    """Return a table with IDs 0 through 9 appended twice."""
    table = StoredTable(
        spark, str(tmp_path / "a table, 100%"), schema_of(id=LONG), Layout(("id",))
    )
    table.append(spark.range(10))
    table.append(spark.range(10))
    return table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


DUPLICATED_IDS = sorted([*range(10), *range(10)])


def test_append_is_idempotent_per_step_even_after_compaction(spark, numbers):
    assert not numbers.append(spark.range(10), step=1)
    numbers.compact()
    assert not numbers.append(spark.range(10), step=1)
    assert numbers.append(spark.range(99, 100), step=5)
    assert ids(numbers.read()) == [*DUPLICATED_IDS, 99]


def test_single_file_compaction_sorts_rows_and_preserves_duplicates(numbers):
    numbers.compact(file_count=1)
    assert len(numbers.read().inputFiles()) == 1
    assert [row.id for row in numbers.read().collect()] == DUPLICATED_IDS


def test_multi_file_compaction_sorts_globally_and_splits_hot_key(spark, numbers):
    numbers.append(
        spark.range(6000, numPartitions=12).selectExpr("if(id % 2 = 0, 3000, id) id")
    )
    numbers.compact(file_count=6)
    rows = with_file_position(numbers.read()).collect()
    assert_sorted_files(rows, "id", one_run=True)
    assert len({row.data_file for row in rows if row.id == 3000}) > 1


def test_partial_compaction_preserves_earlier_segments(spark, numbers):
    first_segment = numbers.live_segments()[0]
    numbers.append(spark.range(99, 100))
    numbers.compact(from_step=1)
    assert [(segment.first, segment.last) for segment in numbers.live_segments()] == [
        (0, 0),
        (1, 2),
    ]
    assert numbers.live_segments()[0] == first_segment
    assert ids(numbers.read()) == [*DUPLICATED_IDS, 99]


def test_compaction_preserves_concurrent_appends(spark, numbers):
    def append_during_compaction(df):
        numbers.append(spark.range(99, 100))
        return df

    numbers.condense(numbers.live_segments(), append_during_compaction)
    assert ids(numbers.read()) == [*DUPLICATED_IDS, 99]


def test_reader_keeps_snapshot_when_table_is_replaced(numbers):
    snapshot_df = numbers.read()
    numbers.replace(snapshot_df.filter("id = 3"))
    assert (ids(snapshot_df), ids(numbers.read())) == (DUPLICATED_IDS, [3, 3])


def test_failed_write_leaves_table_unchanged(spark, numbers):
    failing_df = spark.range(10).select(
        F.expr("if(id < 9, id, raise_error('disk full')) AS id")
    )
    with pytest.raises(Exception, match="disk full"):
        numbers.replace(failing_df)
    assert ids(numbers.read()) == DUPLICATED_IDS


def test_rewrite_with_row_count_mismatch_is_not_committed(numbers, monkeypatch):
    monkeypatch.setattr(
        Layout, "sort_as_one_run", lambda self, df, files: df.distinct()
    )
    with pytest.raises(RowCountMismatchError):
        numbers.compact()
    assert ids(numbers.read()) == DUPLICATED_IDS


def test_copy_to_is_idempotent(spark, numbers, tmp_path):
    source_segments = numbers.segments()
    for _ in range(2):
        numbers.copy_to(
            str(tmp_path / "copy"), Layout(("id",), {"compression": "zstd"})
        )
    assert ids(StoredTable.open(spark, str(tmp_path / "copy")).read()) == DUPLICATED_IDS
    assert numbers.segments() == source_segments


def test_copy_to_compacts_and_globally_sorts_uneven_files(spark, numbers, tmp_path):
    numbers.append(spark.range(40_000).selectExpr("id DIV (1 + id DIV 1000 % 7) AS id"))
    numbers.compact(file_count=32)
    assert numbers.file_count(numbers.live_segments()) >= 30
    layout = Layout(("id",), {"compression": "zstd"}, file_bytes=30_000)
    rows = with_file_position(
        numbers.copy_to(str(tmp_path / "copy"), layout).read()
    ).collect()
    assert_sorted_files(rows, "id", one_run=True)
    assert 1 < len({row.data_file for row in rows}) < 10


def test_table_persists_declared_layout(spark, tmp_path):
    layout = Layout(("id",), build_parquet_options(delta_columns=["id"]))
    created_table = StoredTable.create(spark, str(tmp_path), schema_of(id=LONG), layout)
    StoredTable.open(spark, str(tmp_path)).append(spark.range(10))
    for _ in range(2):
        StoredTable.open(spark, str(tmp_path)).compact()
    assert StoredTable.open(spark, str(tmp_path)) == created_table
    with pytest.raises(FileExistsError):
        StoredTable.create(spark, str(tmp_path), schema_of(id=LONG), Layout())


def test_opening_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, str(tmp_path))


def test_live_segments_cover_each_step_once_despite_overlapping_commits():
    appends = [Segment(step, step) for step in (0, 1, 2, 3, 3, 4)]
    rewrites = [Segment(0, 2, 1), Segment(0, 2, 1), Segment(0, 1, 2), Segment(2, 4, 1)]
    live_segments = filter_live_segments(rewrites + appends)
    assert [
        step
        for segment in live_segments
        for step in range(segment.first, segment.last + 1)
    ] == [0, 1, 2, 3, 4]


def test_file_count_scales_with_data_size():
    sizes = [0, 9 * MEBIBYTE, 500 * MEBIBYTE, 1_280_000 * MEBIBYTE]
    assert [Layout().files_for(size) for size in sizes] == [1, 3, 8, 10_000]


def test_upserts_keep_latest_row_across_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_SEGMENTS", 2)
    schema = "key string, total bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])

    assert table.upsert(frame(spark, schema, [("a", 1), ("b", 2), (None, 3)]), step=0)
    assert table.upsert(frame(spark, schema, [("b", None)]), step=1)
    assert table.merge(frame(spark, schema, [(None, 10), (None, 20), ("c", 4)]), step=2)
    assert not table.merge(frame(spark, schema, [("c", 4)]), step=2)
    assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 4), (None, 33)])


def test_consecutive_merges_do_not_list_commit_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_SEGMENTS", 2)
    schema = "key string, total bigint"
    table, other_writer = (
        KeyedTable(spark, str(tmp_path), schema, ["key"]) for _ in range(2)
    )
    increment_df = frame(spark, schema, [("a", 1)])
    table.merge(increment_df, step=0)
    with monkeypatch.context() as patch:
        patch.setattr(
            StoredTable, "segments", lambda self: pytest.fail("the commits were listed")
        )
        assert all(table.merge(increment_df, step) for step in (1, 2, 3))

    # A resuming writer picks up the steps that another writer committed in the meantime.
    assert other_writer.merge(increment_df, step=4) and table.merge(
        increment_df, step=5
    )
    assert_same_rows(table.read(), [("a", 6)])


def test_scratch_folders_are_under_checkpoint_dir(spark):
    scratch_dirs = {Path(scratch_folder(spark, "work")) for _ in range(2)}
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert [path.parent for path in scratch_dirs] == [checkpoint_dir, checkpoint_dir]


def test_temporary_folder_cleans_up_only_its_own_files_on_failure(spark):
    materialized_df = materialize(spark.range(3), "kept")
    with pytest.raises(OSError, match="disk full"), TemporaryFolder(
        spark, "work"
    ) as temp_dir:
        materialize_in(materialized_df, temp_dir)
        raise OSError("disk full")
    assert not Path(temp_dir).exists()
    assert ids(materialized_df) == [0, 1, 2]


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(scratch_folder(make_fake_session("local[2]"), "work")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_session("yarn"), "work")
