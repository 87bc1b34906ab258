"""Tests that line deduplication removes injected boilerplate and preserves all other text."""

import random
from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.llm import line_dedup, plans
from tallyhouse.llm.line_dedup import TemplateTreeConfig
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support.checks import query_duckdb, collect_tuples


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Return input rows containing boilerplate and the expected rows after its removal."""
    rng, rows, expected = random.Random(9), [], []
    notice = words(rng, 70)
    for doc_id in range(12):
        author, forum = words(rng, 2)
        boilerplate = [
            rng.choice(["All rights reserved.", " All  rights\treserved.\r"]),
            f"Page {doc_id} of {doc_id * 7}",
            f"Posted by {author} on 2024-01-{doc_id:02} in the {forum} forum of this site",
            " ".join([*notice[:30], author, *notice[30:]]),
            *(["only nine documents have this line"] * 3 if doc_id < 9 else []),
        ]
        content = [
            random_text(rng, 20),
            "",
            "  ",
            f"Posted by {random_text(rng, 10)}",
            f"It was {random_text(rng, 2)}",
            f"{doc_id} {doc_id + 1}.5 {doc_id * 3}",
            *(["nine have this one"] * 3 if doc_id < 9 else []),
        ]
        lines = rng.sample(boilerplate + content, len(boilerplate + content))
        rows.append((doc_id, "\n".join(lines)))
        expected_lines = [line for line in lines if line in content]
        expected.append((doc_id, "\n".join(expected_lines), len(boilerplate)))

    unchanged_rows = [
        *edge_case_documents(),
        *((100 + i, "a text\nthat is copied") for i in range(30)),
    ]
    long_doc_lines = [random_text(rng, 5) for _ in range(5000)]
    rows += [
        *unchanged_rows,
        (None, "Page 1 of 2"),
        (50, "\nPage 3 of 4\n".join(long_doc_lines)),
    ]
    expected += [
        *((*row, 0) for row in unchanged_rows),
        (None, "", 1),
        (50, "\n".join(long_doc_lines), 4999),
    ]
    return rows + rows[:1], expected + expected[:1]


@pytest.mark.parametrize(
    ("sieve_bits", "copy_share"), [(20, None), (1, None), (20, 0.8)]
)
def test_drops_lines_matching_recurring_templates(spark, sieve_bits, copy_share):
    rows, expected = corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    config = TemplateTreeConfig(sieve_bits=sieve_bits)
    cleaned_df = line_dedup.drop_recurring_lines(docs, config, copy_share=copy_share)
    assert cleaned_df.columns == [*docs.columns, "lines_dropped"]
    assert Counter(
        collect_tuples(cleaned_df.select("doc_id", "text", "lines_dropped"))
    ) == Counter(expected)


def cleaned_texts(spark, texts: list[str], **options) -> list[str]:
    cleaned_df = line_dedup.drop_recurring_lines(
        documents(spark, enumerate(texts)), **options
    )
    return [
        text for _, text in sorted(collect_tuples(cleaned_df.select("doc_id", "text")))
    ]


def test_longer_lines_have_lower_frequency_threshold_and_near_duplicates_count_once(
    spark,
):
    rng, texts, expected = random.Random(5), [], []
    for num_tokens, min_docs in [(4, 10), (5, 3), (19, 3), (20, 2), (55, 2)]:
        for num_docs in (min_docs - 1, min_docs):
            line = random_text(rng, num_tokens)
            bodies = [random_text(rng, 80) for _ in range(num_docs)]
            bodies += [
                f"{random_text(rng, prefix_length)} {bodies[0]}"
                for prefix_length in (1, 2)
            ]
            full_texts = [f"{body}\n{line}" for body in bodies]
            texts += full_texts
            expected += bodies if num_docs == min_docs else full_texts
    assert cleaned_texts(spark, texts) == expected


@pytest.mark.parametrize(("copy_share", "whole_copies"), [(None, 0), (0.5, 1)])
def test_copy_share_preserves_shared_text_in_one_partial_duplicate(
    spark, copy_share, whole_copies
):
    rng = random.Random(6)
    shared_text = "\n".join(random_text(rng, 20) for _ in range(6))
    unique_texts = [random_text(rng, 70) for _ in range(30)]
    actual = cleaned_texts(
        spark,
        [f"{shared_text}\n{unique_text}" for unique_text in unique_texts],
        copy_share=copy_share,
    )
    assert sum(shared_text in text for text in actual) == whole_copies
    assert [text.removeprefix(f"{shared_text}\n") for text in actual] == unique_texts


@pytest.mark.parametrize("copy_share", [None, 0.5])
def test_removes_only_boilerplate_from_near_duplicates(spark, copy_share):
    rng = random.Random(4)
    footer = "All rights reserved."
    base_lines = [words(rng, 20) for _ in range(6)]
    bodies = {doc_id: random_text(rng, 30) for doc_id in range(100, 140)}
    for doc_id in range(30):
        edited_lines = [line.copy() for line in base_lines]
        edited_lines[doc_id % 6][rng.randrange(20)] = random_text(rng, 1)
        bodies[doc_id] = "\n".join(map(" ".join, edited_lines))
    docs = documents(
        spark, [(doc_id, f"{body}\n{footer}") for doc_id, body in bodies.items()]
    )

    cleaned_df = line_dedup.drop_recurring_lines(docs, copy_share=copy_share)
    actual = dict(collect_tuples(cleaned_df.select("doc_id", "text")))
    assert actual == bodies


def test_templates_allow_variable_tokens_throughout_long_lines(spark):
    rng, texts, expected = random.Random(7), [], []
    # At most 23 of the 58 tokens after the two-token prefix may vary; 24 exceeds the threshold.
    evenly_spaced = [2 + i * 58 // 24 for i in range(24)]
    for variable_positions, should_drop in [
        ([8, 23, 38, 53], True),
        (evenly_spaced[1:], True),
        (evenly_spaced, False),
    ]:
        notice = words(rng, 60)
        for i in range(12):
            variable_token, body = "x" * (i + 1), random_text(rng, 40)
            line = " ".join(
                variable_token if pos in variable_positions else word
                for pos, word in enumerate(notice)
            )
            texts.append(f"{body}\n{line}")
            expected.append(body if should_drop else texts[-1])
    assert cleaned_texts(spark, texts) == expected


def test_detects_template_despite_larger_cluster_of_unrelated_lines(spark):
    rng = random.Random(8)
    passage = random_text(rng, 24)
    prefixes = ["It was one fine day here", "It was a dark night there"]
    unrelated_lines = [f"{prefix} {random_text(rng, 24)}" for prefix in prefixes * 5]
    bodies = [random_text(rng, 40) for _ in prefixes]
    texts = [
        f"{body}\n{prefix} {passage}"
        for body, prefix in zip(bodies, prefixes, strict=True)
    ]
    assert cleaned_texts(spark, texts + unrelated_lines) == bodies + unrelated_lines


@pytest.mark.parametrize("copy_share", [None, 0.8])
def test_cleans_up_intermediate_data_except_dropped_line_numbers(spark, copy_share):
    rows, expected = corpus()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    cleaned_df = line_dedup.drop_recurring_lines(
        documents(spark, rows), copy_share=copy_share
    )
    after = set(checkpoint_dir.iterdir())
    assert before <= after
    assert [folder.name.rpartition("_")[0] for folder in after - before] == [
        "dropped_lines"
    ]
    assert Counter(collect_tuples(cleaned_df)) == Counter(expected)


def test_templates_replace_variable_fields_with_wildcards(spark):
    templates = dict(
        collect_tuples(line_dedup.recurring_templates(documents(spark, corpus()[0])))
    )
    assert len(templates) == 5
    assert templates["only nine documents have this line"] == 9
    assert templates["All rights reserved."] == 12
    assert templates["Page <*> of <*>"] == 14
    assert templates["Posted by <*> on <*> in the <*> forum of this site"] == 12


def test_drops_frequent_lines_and_few_others_from_sample_corpus(spark, sample_dir):
    before = dict(query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"))
    after = dict(
        collect_tuples(
            plans.texts_without_boilerplate(spark, sample_dir).drop("lines_dropped")
        )
    )
    doc_frequency = Counter(
        line for text in set(before.values()) for line in set(text.split("\n"))
    )
    frequent_lines = {line for line, count in doc_frequency.items() if count >= 10}
    dropped_lines = set(doc_frequency) - {
        line for text in after.values() for line in text.split("\n")
    }
    assert frequent_lines and frequent_lines <= dropped_lines
    assert len(dropped_lines - frequent_lines) < 0.005 * len(doc_frequency)
    for doc_id, text in before.items():
        assert after[doc_id] == "\n".join(
            line for line in text.split("\n") if line not in dropped_lines
        )
