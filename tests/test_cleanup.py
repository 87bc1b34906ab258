"""Tests for superseded file cleanup: retention cutoff, file ownership and failure recovery."""

import math
from pathlib import Path

import pytest

from tallyhouse.plans import load_expected_sql
from tallyhouse.plans.events.tables import event_superseded_cleanup
from tallyhouse.sources.schemas import LONG, schema_of
from tallyhouse.storage import files
from tallyhouse.storage.cleanup import SelfCleaningTable
from tallyhouse.storage.table import Segment, StoredTable
from tests.support.checks import assert_same_rows, query_duckdb


@pytest.fixture
def table(spark, tmp_path) -> SelfCleaningTable:
    return SelfCleaningTable(spark, str(tmp_path / "numbers"), schema_of(id=LONG))


def list_segments_on_disk(table: StoredTable) -> set[Segment]:
    return {Segment.from_name(folder.name) for folder in Path(table.path).glob("0*")}


def test_each_cleanup_preserves_live_rows_and_frees_space(spark, data_dir):
    rows = event_superseded_cleanup(spark, data_dir).collect()
    expected = query_duckdb(data_dir, load_expected_sql("rows_by_cleanup_stage"))
    assert_same_rows([row[:-1] for row in rows], expected)
    bytes_by_stage = {row.stage: row.superseded_bytes for row in rows}
    assert (
        bytes_by_stage["before"]
        > bytes_by_stage["partial"]
        > bytes_by_stage["full"]
        == 0
    )


def test_retention_cutoff_applies_to_superseded_time(spark, table):
    table.append(spark.range(10))
    (appended,) = table.live_segments()
    table.compact()
    (compacted,) = table.live_segments()
    assert table.remove_superseded(0) == []
    assert table.remove_superseded(table.committed_at(compacted)) == []
    assert table.remove_superseded(math.inf) == [appended]
    assert list_segments_on_disk(table) == set(table.segments()) == {compacted}
    assert not table.append(spark.range(10), step=0)


def test_cleanup_skips_uncommitted_files_and_files_from_other_writers(spark, table):
    StoredTable(spark, table.path, table.schema).append(spark.range(10))
    table.compact()
    spark.range(10).write.parquet(table.folder(Segment(0, 0, rewrites=2)))
    segments_before = list_segments_on_disk(table)
    assert table.remove_superseded(math.inf) == []
    assert list_segments_on_disk(table) == segments_before and len(segments_before) == 3


def test_interrupted_cleanup_completes_on_retry(spark, table, monkeypatch):
    for _ in range(2):
        table.append(spark.range(10))
    table.compact()
    failing_path = table.folder(table.superseded_segments()[0])
    original_resolve = files.resolve

    def failing_resolve(spark, path):
        if path == failing_path:
            raise OSError("storage is down")
        return original_resolve(spark, path)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(files, "resolve", failing_resolve)
        table.remove_superseded(math.inf)
    assert table.read().count() == 20
    table.remove_superseded(math.inf)
    assert list_segments_on_disk(table) == set(table.live_segments())
    assert table.read().count() == 20
