"""Detect exact and near-duplicate matches of benchmark items in training documents.

Texts are tokenized into lowercase words, so case, punctuation and whitespace are ignored. Sliding
windows of an item's size are hashed the same way as the items (see ``cgk.py``), with enough
repetitions to reach a target recall. Every collision is verified with the exact edit distance.

A window within ``k`` edits of an item retains all but at most ``2 * k`` of the item's bigrams.
Windows below this threshold cannot match and are pruned before hashing. The corpus is never
shuffled: the benchmark is broadcast in partitions of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    WorkerSingleton,
    Ragged,
    map_texts,
    concat_ranges,
    sanitized_text,
    split_words,
)
from tallyhouse.llm.cgk import CGKHash, random_symbols, estimate_repetitions
from tallyhouse.operators.joins import union_by_name
from tallyhouse.storage.scratch import TemporaryFolder

# Longer items are hashed in equal sections. At least one section has no more than its share of the
# edits, so recall is preserved. Verification still uses the whole item.
MAX_WINDOW_WORDS = 64

ITEM_OVERHEAD_BYTES = 16
PAIR_TABLE_BITS = 22
WINDOW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and search settings for leak detection.

    A passage leaks an item of ``n`` words if their word-level edit distance is at most
    ``max_edit_rate * n``. ``recall`` is the target recall at that maximum distance, assuming edits
    at random positions; closer matches have higher recall, and exact matches are always found. The
    corpus is scanned once per benchmark partition, each holding at most ``part_bytes`` of text
    excluding its longest item.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    part_bytes: int = 8 * 1024 * 1024
    seed: int = 42

    def __post_init__(self):
        if not (0 <= self.max_edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "the edit rate must be below 0.5, and the recall between 0 and 1"
            )

    def max_edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for ``num_words`` words."""
        return math.floor(round(self.max_edit_rate * num_words, 9))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``edit_distance`` and ``item_words`` for each leak.

    ``benchmark`` must have ``item_id`` and ``text``. On either side, texts that are null or contain
    no words never match. Duplicate documents are each reported, duplicate benchmark rows are
    deduplicated, and null ids are preserved. Other columns are ignored.
    """
    leak_columns = _iter_leak_columns(benchmark, search)
    return union_by_name(
        docs.select("doc_id", F.inline(leaks)) for leaks in leak_columns
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose own text leaks a benchmark item, leaving all other rows unchanged."""
    folders = []
    for partition_id, leaks in enumerate(_iter_leak_columns(benchmark, search)):
        if partition_id:
            # Materialize the remaining rows so a task holds only one benchmark partition.
            folders.append(TemporaryFolder(docs.sparkSession, "clean_so_far"))
            docs = folders[-1].store(docs)
        if len(folders) > 1:
            folders.pop(0).remove()
        docs = docs.filter(F.size(leaks) == 0)
    return docs


def add_lines_as_items(benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Add each line with at least ``min_words`` words as an extra item with the same id.

    This detects partial leaks in documents that have had some lines removed.
    """
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.filter(
        F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= min_words
    )
    return benchmark.select("item_id", "text").union(long_lines)


def partition_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate and hash-partition the benchmark items.

    The partition count grows until each partition measures at most ``part_bytes``, excluding its
    longest item. An empty benchmark produces one empty partition.
    """
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    size = F.octet_length("text") + ITEM_OVERHEAD_BYTES
    num_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))
        partition_sizes = dict(
            items.groupBy(partition_id).agg(F.sum(size) - F.max(size)).collect()
        ) or {0: 0}
        if (max_size := max(partition_sizes.values())) <= part_bytes:
            return [items.filter(partition_id == i) for i in sorted(partition_sizes)]
        num_partitions = math.ceil(num_partitions * max_size / part_bytes)


def substring_edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance between ``item`` and any substring of ``text``."""
    positions = np.arange(len(text) + 1)
    row = np.zeros_like(positions)
    for word in item:
        previous_row, row = row, row + 1
        np.minimum(row[1:], previous_row[:-1] + (text != word), out=row[1:])
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def _iter_leak_columns(
    benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one array column per benchmark partition, listing its items found in ``text``."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id: {id_type}, edit_distance: long, item_words: long>>"
    )
    repetitions = estimate_repetitions(
        search.recall, MAX_WINDOW_WORDS, search.max_edit_rate, search.seed
    )
    build_index = partial(_ItemIndex, search=search, repetitions=repetitions)
    for partition in partition_benchmark(benchmark, search.part_bytes):
        table = partition.toArrow().sort_by("text")
        index = WorkerSingleton(benchmark.sparkSession, build_index, table)
        yield map_texts(
            lambda texts, index=index: index.get().leaks(texts), return_type
        )


class _ItemIndex:
    """An LSH index over one benchmark partition."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig, repetitions: int):
        self._search = search
        self._ids = items["item_id"].combine_chunks()
        self._hash = CGKHash(range(repetitions), MAX_WINDOW_WORDS, search.seed)
        self._vocabulary, codes = split_words(items["text"].combine_chunks())
        # The last symbol represents all out-of-vocabulary words.
        self._alphabet = random_symbols(len(self._vocabulary) + 1, search.seed)
        self._items = Ragged(self._alphabet[codes.values], codes.offsets)

        lengths = codes.lengths()
        counts = -(-lengths // MAX_WINDOW_WORDS)
        self._owner = np.repeat(np.arange(len(lengths)), counts)
        section_offsets = (
            concat_ranges(np.zeros_like(counts), counts)
            * lengths[self._owner]
            // counts[self._owner]
        )
        starts = codes.offsets[self._owner] + section_offsets
        sizes = np.diff(starts, append=len(codes.values))

        # Each bigram maps to a bitmask of the section sizes it occurs in.
        self._pair_sizes = np.zeros(2**PAIR_TABLE_BITS, np.uint64)
        self._tables = {}
        for size in np.unique(sizes).tolist():
            sections = np.flatnonzero(sizes == size)
            strings = self._items.values[starts[sections, None] + np.arange(size)]
            self._pair_sizes[_bigram_slots(strings)] |= np.uint64(1 << size - 1)
            keys = self._hash.keys(strings)
            keys, key_sections = keys[keys != 0], sections[np.nonzero(keys)[1]]
            order = np.argsort(keys)
            self._tables[size] = keys[order], self._owner[key_sections[order]].astype(
                np.int32
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        words, codes = split_words(texts)
        vocab_idx = (
            pc.index_in(words, value_set=self._vocabulary).fill_null(-1).to_numpy()
        )
        docs = Ragged(self._alphabet[vocab_idx][codes.values], codes.offsets)

        matches = []
        for doc, item, first, last in self._candidates(docs):
            pattern = self._items.values[
                self._items.offsets[item] : self._items.offsets[item + 1]
            ]
            max_edits = self._search.max_edits(len(pattern))
            margin = 2 * (len(pattern) + max_edits)
            start, end = np.clip(
                [first - margin, last + margin], *docs.offsets[doc : doc + 2]
            )
            if (
                distance := substring_edit_distance(pattern, docs.values[start:end])
            ) <= max_edits:
                matches.append((doc, item, distance, len(pattern)))

        doc, item, distance, size = np.array(matches, np.int64).reshape(-1, 4).T
        names = ["item_id", "edit_distance", "item_words"]
        entries = pa.StructArray.from_arrays(
            [self._ids.take(item), distance, size], names
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc, np.arange(len(texts) + 1)), entries
        )

    def _candidates(self, docs: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Return sorted (document, item) pairs with their first and last colliding window starts."""
        spans = {}
        for starts, items in self._collisions(docs):
            pairs = docs.owners(starts) * len(self._ids) + items
            order = np.lexsort((starts, pairs))
            pairs, starts = pairs[order], starts[order]
            for begin, end in pairwise(
                np.flatnonzero(np.diff(pairs, prepend=-1, append=-1))
            ):
                first, last = spans.get(pairs[begin], (starts[begin], starts[end - 1]))
                spans[pairs[begin]] = min(first, starts[begin]), max(
                    last, starts[end - 1]
                )
        return ((*divmod(pair, len(self._ids)), *spans[pair]) for pair in sorted(spans))

    def _collisions(self, docs: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of window starts and the items they share a hash key with."""
        size_masks = self._pair_sizes[_bigram_slots(docs.values)]
        bigram_positions = np.flatnonzero(size_masks)
        size_masks = size_masks[bigram_positions]
        for size, (keys, items) in self._tables.items():
            hits = bigram_positions[size_masks & np.uint64(1 << size - 1) != 0]
            starts = _find_candidate_starts(
                docs, hits, size, self._search.max_edits(size)
            )
            for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
                batch = starts[offset : offset + WINDOW_BATCH_SIZE]
                positions = batch[:, None] + np.arange(size)
                in_bounds = positions < docs.offsets[docs.owners(batch) + 1, None]
                probes = self._hash.keys(
                    docs.values.take(positions, mode="clip") * in_bounds
                ).ravel()
                low = np.searchsorted(keys, probes)
                counts = np.searchsorted(keys, probes, side="right") - low
                yield np.repeat(np.resize(batch, len(probes)), counts), items[
                    concat_ranges(low, counts)
                ]


def _bigram_slots(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols to a slot in the bigram table."""
    hashes = symbols[..., :-1] * 3 + symbols[..., 1:]
    return (hashes >> 64 - PAIR_TABLE_BITS) + 2 ** (PAIR_TABLE_BITS - 1)


def _find_candidate_starts(
    docs: Ragged, hits: np.ndarray, size: int, max_edits: int
) -> np.ndarray:
    """Return the window starts with enough bigram ``hits`` for a match of ``size`` words."""
    min_hits = size - 1 - 2 * max_edits
    if min_hits <= 0:
        return np.arange(len(docs.values))
    last_hits = hits[min_hits - 1 :]
    earliest = last_hits + 2 - size - max_edits
    latest = hits[: len(last_hits)]
    feasible = earliest <= latest
    earliest = earliest[feasible]
    latest = latest[feasible]
    # Ranges can overlap, so clip each to start within its document and after the previous range.
    earliest = np.maximum(earliest, docs.offsets[docs.owners(last_hits[feasible] + 1)])
    earliest = np.maximum(earliest, np.append(0, latest[:-1] + 1)[: len(latest)])
    return concat_ranges(earliest, np.maximum(latest + 1 - earliest, 0))
