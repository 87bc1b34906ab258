"""Tests for multi-index hashing, validated against a brute-force search."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import hamming_search, plans
from tests.llm.support import frame, with_conflicting_columns
from tests.support.checks import query_duckdb, collect_tuples

CODES_SCHEMA = "id long, code array<long>"


def brute_force_search(queries, rows, k):
    def hamming_distance(left, right):
        return sum(
            ((a ^ b) % 2**64).bit_count() for a, b in zip(left, right, strict=True)
        )

    for query_id, code in (query for query in queries if query[1] is not None):
        ranked = sorted(
            (hamming_distance(code, c), i is None, i or 0, i)
            for i, c in rows
            if c is not None
        )
        yield from (
            (query_id, rank, row[3], row[0]) for rank, row in enumerate(ranked[:k], 1)
        )


def clustered_codes(num_words: int) -> list[tuple]:
    rng = random.Random(num_words)
    centroids = [[rng.getrandbits(64) for _ in range(num_words)] for _ in range(5)]

    def flip_random_bits(word):
        return (
            word ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        ) - 2**63

    return [
        (row_id, list(map(flip_random_bits, rng.choice(centroids))))
        for row_id in range(600)
    ]


@pytest.mark.parametrize(
    ("words", "segment_bits", "block_rows"), [(1, 16, 40), (2, 8, 1000), (1, 32, 200)]
)
def test_nearest_neighbors_match_brute_force_including_ties(
    spark, words, segment_bits, block_rows
):
    rows = clustered_codes(words)
    rows += [(None, rows[0][1]), (700, None), rows[20], rows[20]]
    queries = rows[::20] + rows[-3:]
    input_dfs = (
        with_conflicting_columns(frame(spark, data, CODES_SCHEMA))
        for data in (queries, rows)
    )
    neighbors_df = hamming_search.find_nearest_codes(
        *input_dfs, 7, segment_bits, block_rows
    )
    assert Counter(collect_tuples(neighbors_df)) == Counter(
        brute_force_search(queries, rows, 7)
    )


def test_search_radius_expands_to_max_distance(spark):
    queries_df = frame(spark, [(1, [0])], CODES_SCHEMA)
    codes_df = frame(spark, [(2, [-1]), (3, [1])], CODES_SCHEMA)
    neighbors_df = hamming_search.find_nearest_codes(
        queries_df, codes_df, 5, segment_bits=8
    )
    assert sorted(collect_tuples(neighbors_df)) == [(1, 1, 3, 1), (1, 2, 2, 64)]


def test_segment_width_increases_with_row_count():
    widths = map(
        hamming_search.segment_bits_for, [0, 1000, 10**4, 10**7, 10**8, 10**12]
    )
    assert list(widths) == [8, 8, 16, 16, 32, 32]


def test_empty_input_returns_no_rows_and_mismatched_code_lengths_raise(spark):
    single_row_df = frame(spark, [(1, [0])], CODES_SCHEMA)
    empty_df = frame(spark, [], CODES_SCHEMA)
    assert hamming_search.find_nearest_codes(single_row_df, empty_df, 3).isEmpty()
    assert hamming_search.find_nearest_codes(empty_df, single_row_df, 3).isEmpty()
    with pytest.raises(ValueError, match="same positive number"):
        hamming_search.find_nearest_codes(
            single_row_df, frame(spark, [(2, [0, 0])], CODES_SCHEMA), 3
        )


def test_binarize_vector_handles_edge_cases(spark):
    vectors = [[1.0, -1.0, 0.0, float("nan"), None, float("inf")], [], None, [0.5] * 65]
    codes_df = frame(spark, zip(vectors), "v array<float>").select(
        hamming_search.binarize_vector("v", 65)
    )
    assert collect_tuples(codes_df) == [
        ([0b100001, 0],),
        ([0, 0],),
        (None,),
        ([-1, 1],),
    ]


def test_sample_embedding_neighbors_match_brute_force(spark, sample_dir):
    vectors = query_duckdb(sample_dir, "SELECT vec_id, embedding FROM embeddings")
    rows = [
        (i, [sum((x > 0) << bit for bit, x in enumerate(vector))])
        for i, vector in vectors
    ]
    expected = brute_force_search([row for row in rows if row[0] % 20 == 0], rows, 10)
    assert sorted(
        collect_tuples(plans.nearest_embeddings(spark, sample_dir))
    ) == sorted(expected)
