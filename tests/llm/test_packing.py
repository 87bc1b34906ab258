"""Tests for tokenization and sequence packing against a reference tokenizer and best-fit packer."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import packing, plans, tokenizing
from tests.llm.support import (
    documents,
    frame,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.checks import query_duckdb, collect_tuples


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizing.resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = [*encoding.ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_contiguous_sequences(rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def reference_best_fit(lengths, capacity) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rows = [
        *edge_case_documents(),
        (1, "It's  <|endoftext|>WE'LL\n\n12,5!? a\x1cb c"),
        (2, "a " * 63),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = tokenizing.tokenize_into_pieces(
        docs, tokenizing.resolve_tokenizer_path(name), 64, end_id=0
    )
    assert Counter(collect_tuples(pieces)) == Counter(expected_pieces(rows, name, 64))


def test_encoder_cache_eviction_does_not_change_token_ids():
    tokenizer = Tokenizer.from_file(
        tokenizing.resolve_tokenizer_path(plans.TOKENIZER_FILENAME)
    )
    encoder = tokenizing.CachingEncoder(tokenizer.to_str(), remembered_bytes=15_000)
    rng = random.Random(1)
    for text in [
        *(random_text(rng, 300) for _ in range(6)),
        f"a{tokenizing.SEPARATOR} ^^ ^ b",
    ]:
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text).ids
        )


def test_single_partition_packing_matches_reference_best_fit(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(600)]
    rows = packing.pack_pieces(frame(spark, zip(lengths), "length long"), 100).collect()
    assert count_contiguous_sequences(rows, 100) == reference_best_fit(lengths, 100)


def test_merges_underfilled_bins_hierarchically_across_partitions(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 8) for _ in range(3000)]
    packed_df = packing.pack_pieces(
        frame(spark, zip(lengths), "length long"), 4096, partition_items=12
    )
    rows = packed_df.collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_contiguous_sequences(rows, 4096) <= sum(lengths) // 4096 + 2


def test_stops_merging_when_pieces_cannot_share_a_bin(spark):
    pieces = frame(spark, [(60,)] * 200, "length long")
    packed_df = packing.pack_pieces(pieces, 100, partition_items=10)
    assert count_contiguous_sequences(packed_df.collect(), 100) == 200


def test_packs_edge_case_pieces_and_preserves_columns(spark):
    rows = [(None, 5, "x"), (1, None, "x"), (2, 0, None), (3, 10, "x"), (3, 10, "x")]
    pieces = with_conflicting_columns(
        frame(spark, rows, "doc_id long, length int, offset string")
    )
    packed_df = packing.pack_pieces(pieces, 10)
    assert count_contiguous_sequences(packed_df.collect(), 10) == 3
    passthrough_df = packed_df.drop("sequence_id", "offset")
    assert Counter(collect_tuples(passthrough_df)) == Counter(
        collect_tuples(pieces.drop("offset"))
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces, 9)


def test_sequences_contain_piece_token_ids_in_order(spark):
    packed_df = packing.pack_pieces(
        plans.tokenize_with_checksums(documents(spark, edge_case_documents())), 2048
    )
    sequences = {
        row.sequence_id: row for row in packing.build_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packs_sample_corpus_with_near_full_utilization(spark, sample_dir):
    rows = plans.packed_pieces(spark, sample_dir).collect()
    texts = query_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    pieces = expected_pieces(texts, plans.TOKENIZER_FILENAME, 2048)
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_contiguous_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )
