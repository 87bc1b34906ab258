"""Tests for text file I/O, word counts and term totals."""

from pathlib import Path

import pytest

from tallyhouse.jobs.term_totals import write_term_totals
from tallyhouse.operators import words
from tallyhouse.sources import text
from tests.support.checks import assert_same_rows, collect_tuples
from tests.support.rows import frame


def lines(spark, *texts):
    return frame(spark, "line string", zip(texts))


def test_term_totals_ignore_repeated_matches_within_a_word(spark):
    counts = words.count_words(
        lines(spark, "Cat cat. concatenate catcat dog", None), "line"
    )
    assert counts.count() == 5
    assert collect_tuples(words.term_totals(counts, ["CAT", "c.t"])) == [
        ("CAT", 4),
        ("c.t", 0),
    ]


def test_lines_round_trip_without_quoting(spark, tmp_path):
    input_lines = ["\ufeffmarked", ' "a", b\\ ', "", "\ufeffmarked", "tab\there"]
    text.write_lines(lines(spark, *input_lines, None), str(tmp_path / "out"))
    assert_same_rows(text.read_lines(spark, str(tmp_path / "out")), zip(input_lines))


def test_write_lines_rejects_existing_directory_unless_replace_is_set(spark, tmp_path):
    path = str(tmp_path / "out")
    text.write_lines(lines(spark, "old"), path)
    with pytest.raises(FileExistsError):
        text.write_lines(lines(spark, "new"), path)
    assert collect_tuples(text.read_lines(spark, path)) == [("old",)]

    text.write_lines(lines(spark, "new"), path, replace=True)
    assert collect_tuples(text.read_lines(spark, path)) == [("new",)]


def test_readers_see_only_latest_output_after_overwrite(spark, tmp_path):
    path = str(tmp_path / "out")
    counts = frame(spark, "word string, cnt long", [("cat", 3)])
    for _ in range(3):
        text.write_counts(counts, path, replace=True)
        assert collect_tuples(spark.read.text(path)) == [("cat\t3",)]
        assert collect_tuples(text.read_counts(spark, f"{path}/*")) == [("cat", 3)]


def test_overwrite_can_read_existing_data_and_preserves_it_on_failure(spark, tmp_path):
    path = str(tmp_path / "out")
    text.write_lines(lines(spark, "old"), path)
    with pytest.raises(Exception, match="disk full"):
        text.write_lines(
            spark.range(1).selectExpr("string(raise_error('disk full'))"), path, True
        )
    text.write_lines(
        text.read_lines(spark, path).selectExpr("upper(line)"), path, replace=True
    )
    assert collect_tuples(spark.read.text(path)) == [("OLD",)]


def test_overwrite_rejects_paths_with_files_from_other_writers(spark, tmp_path):
    text.write_lines(lines(spark, "old"), str(tmp_path / "shared"))
    (tmp_path / "shared" / "notes.txt").write_text("mine")
    lines(spark, "theirs").write.text(str(tmp_path / "foreign"))
    paths_before = sorted(tmp_path.rglob("*"))
    for name in ("shared", "foreign", "shared/notes.txt"):
        with pytest.raises(FileExistsError):
            text.write_lines(lines(spark, "new"), str(tmp_path / name), replace=True)
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert (tmp_path / "shared" / "notes.txt").read_text() == "mine"


def test_write_term_totals_sums_count_files_and_rejects_existing_output(
    spark, tmp_path
):
    (tmp_path / "part-0").write_text("Harbour\t2\nship\t5\n")
    (tmp_path / "part-1").write_text("harbours,\t40\n")
    counts_glob = str(tmp_path / "part-*")
    output_paths = {"harbour": str(tmp_path / "total")}

    assert collect_tuples(write_term_totals(spark, counts_glob, output_paths)) == [
        ("harbour", 42)
    ]
    assert [
        file.read_text() for file in Path(output_paths["harbour"]).rglob("part-*")
    ] == ["42\n"]
    with pytest.raises(FileExistsError):
        write_term_totals(spark, counts_glob, output_paths)
