"""Tests for benchmark leak detection, validated against brute-force edit distances."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import decontamination, plans
from tallyhouse.llm.decontamination import LeakSearchConfig
from tests.llm.support import (
    documents,
    frame,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support.checks import query_duckdb, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item, text) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, item, num_edits):
    item = list(item)
    for word in words(rng, num_edits):
        pos = rng.randrange(len(item))
        item[pos : pos + 1] = rng.choice([[], [word], [word, item[pos]]])
    return item


def test_substring_edit_distance_matches_reference():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, text = (rng.integers(3, size=rng.integers(0, 12)) for _ in range(2))
        assert decontamination.substring_edit_distance(
            item, text
        ) == reference_edit_distance(item, text)


def test_meets_target_recall_at_max_edit_distance(spark):
    rng = random.Random(10)
    items = [words(rng, size) for size in (5, 10, 15, 25, 40, 64, 65, 150)]
    rows, distances = [], {}
    for item_id, item in [*enumerate(items)] * 60:
        num_edits = len(item) // 5 + (len(rows) % 7 == 0) * len(item) // 4
        text = words(rng, rng.randrange(12)) + apply_random_edits(rng, item, num_edits)
        text += words(rng, rng.randrange(3))
        distances[len(rows), item_id] = reference_edit_distance(item, text)
        rows.append((len(rows), " ".join(text)))
    benchmark = frame(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    actual = set(
        collect_tuples(decontamination.find_leaks(documents(spark, rows), benchmark))
    )
    expected = {
        (doc_id, item_id, distance, len(items[item_id]))
        for (doc_id, item_id), distance in distances.items()
        if distance <= len(items[item_id]) // 5
    }
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 400


@pytest.mark.parametrize("part_bytes", [10**6, 300])
def test_handles_edge_cases_in_both_inputs_for_any_partition_size(spark, part_bytes):
    rng = random.Random(11)
    config = LeakSearchConfig(part_bytes=part_bytes)
    first_text = random_text(rng, 30)
    second_text = random_text(rng, 20)
    cjk_text = "这是为测试编造的一句话"
    items = [
        (1, first_text),
        (1, first_text),
        (None, second_text),
        (3, None),
        (4, " ?! "),
        (5, cjk_text),
    ]
    contaminated_rows = [
        (1, first_text.upper().replace(" ", ",\n“"), 1),
        (2, f"{random_text(rng, 50_000)} {first_text}", 1),
        (None, second_text, None),
        (9005, second_text, None),
        (9005, second_text, None),
        (3, f"前{cjk_text}后", 5),
    ]
    partial_matches = [
        (4, " ".join(first_text.split()[:15])),
        (5, " ".join(first_text.split()[15:])),
    ]
    clean_rows = partial_matches + edge_case_documents()
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in contaminated_rows] + clean_rows)
    )
    benchmark = with_conflicting_columns(frame(spark, items, ITEMS_SCHEMA))
    leaks_df = decontamination.find_leaks(docs, benchmark, config).drop("item_words")
    assert Counter(collect_tuples(leaks_df)) == Counter(
        (doc_id, item_id, 0) for doc_id, _, item_id in contaminated_rows
    )
    decontaminated_df = decontamination.drop_leaks(docs, benchmark, config)
    assert decontaminated_df.columns == docs.columns
    assert Counter(row[:2] for row in decontaminated_df.collect()) == Counter(
        clean_rows
    )


def test_benchmark_partitions_respect_size_limit(spark):
    rng = random.Random(18)
    items = [
        (item_id, random_text(rng, rng.choice([1, 5, 40]))) for item_id in range(60)
    ]
    items.append((60, random_text(rng, 2000)))
    partitions = decontamination.partition_benchmark(
        frame(spark, items + items[:1] * 500, ITEMS_SCHEMA), 2000
    )
    partitions = [collect_tuples(partition) for partition in partitions]
    assert sorted(item for partition in partitions for item in partition) == items
    for partition in partitions:
        assert sum(sorted(len(text.encode()) for _, text in partition)[:-1]) <= 2000


def test_empty_benchmark_returns_no_leaks(spark):
    docs = documents(spark, edge_case_documents())
    assert decontamination.find_leaks(docs, frame(spark, [], ITEMS_SCHEMA)).isEmpty()


def test_long_item_lines_match_as_separate_items(spark):
    lines = [random_text(random.Random(size), size) for size in (12, 3, 30)]
    benchmark = decontamination.add_lines_as_items(
        frame(spark, [(7, "\n".join(lines))], ITEMS_SCHEMA)
    )
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(lines[:2])), benchmark
    )
    assert collect_tuples(leaks_df) == [(0, 7, 0, 12)]


def test_finds_all_verbatim_leaks_in_sample_corpus(spark, sample_dir):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_leaks = set(collect_tuples(query_duckdb(sample_dir, sql)))
    detected_leaks = {
        row[:2] for row in plans.benchmark_leaks(spark, sample_dir).collect()
    }
    assert verbatim_leaks and verbatim_leaks <= detected_leaks
    assert len(detected_leaks) <= 1.2 * len(verbatim_leaks)
