"""Detect near-duplicates using SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
byte positions. The index maps each (position, byte) to a posting list of fingerprints. Pairs that
co-occur in enough posting lists become candidates and are verified by exact Hamming distance.

Global posting lists would each hold 1/256 of all fingerprints, so the index is partitioned by
*anchors*: small sets of positions, chosen so that any ``8 - d`` positions contain at least one. A
*cell* is a bucket of fingerprints that match on an anchor; matches at the remaining positions are
counted within it. Oversized cells, such as those from large near-duplicate clusters, are split
recursively. No pair is missed, and tasks emit one edge per fingerprint instead of every pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import chunks, concat_ranges
from tallyhouse.llm.components import connected_components, merge_roots
from tallyhouse.llm.corpus import text_or_empty, unique_column_name
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.storage.scratch import materialize

POSITIONS = 8
ANCHOR_BYTES = 3
SHINGLE_SEED = 42

# Bound task memory by limiting the shingle hashes unpacked and candidate pairs counted at once.
SHINGLE_BATCH_SIZE = 2**15
PAIR_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria. ``cell_rows`` limits cell size and never affects the result."""

    shingle_words: int = 3
    max_distance: int = 3
    cell_rows: int = 512

    def __post_init__(self):
        if not 0 <= self.max_distance < POSITIONS:
            raise ValueError(
                "beyond 7 differing bits, fingerprints need not share a byte"
            )

    @property
    def min_matches(self) -> int:
        """The minimum number of byte positions at which near-duplicate fingerprints match."""
        return POSITIONS - self.max_distance

    def anchor_masks(self) -> list[int]:
        """Select anchors by greedy set cover and return them as signed fingerprint bitmasks."""
        # A pair must also share a byte outside the anchor to co-occur in a posting list.
        size = min(ANCHOR_BYTES, self.min_matches - 1)
        candidates = [set(anchor) for anchor in combinations(range(POSITIONS), size)]
        uncovered = [
            set(shared) for shared in combinations(range(POSITIONS), self.min_matches)
        ]
        masks = []
        while uncovered:
            best = max(
                candidates,
                key=lambda anchor: sum(anchor <= shared for shared in uncovered),
            )
            uncovered = [shared for shared in uncovered if not best <= shared]
            mask = bytes(255 * (position in best) for position in range(POSITIONS))
            masks.append(int.from_bytes(mask, "little", signed=True))
        return masks


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and is null only if
    all of its ids are null. Null, empty and blank texts have fingerprint 0 and are matched like any
    other text. Duplicate rows are preserved. Other columns are ignored.
    """
    grouped = _with_component(
        docs.select("doc_id", fingerprint(config.shingle_words)), config
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_join(grouped, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    key = unique_column_name(docs, "key")
    content = F.concat(F.expr("concat_ws('', doc_id, ':')"), text_or_empty())
    keyed = docs.withColumn(key, F.unhex(F.md5(content)))
    fingerprints = keyed.select("doc_id", key, fingerprint(config.shingle_words))
    first_key = F.expr(f"min(struct(doc_id IS NULL, doc_id, {key})).{key} AS {key}")
    canonical_keys = (
        _with_component(fingerprints, config).groupBy("group").agg(first_key)
    )
    # Exact duplicates are combined map-side, and the join reuses the deduplication shuffle.
    return keyed.dropDuplicates([key]).join(canonical_keys, key, "left_semi").drop(key)


def fingerprint(shingle_words: int) -> Column:
    """Compute the SimHash of ``text``: the strict bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    is counted. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(simhash_batch, "long")(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )


def link_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return ``fingerprint`` edges with the same components as the full near-duplicate graph."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_cells(batch, config) for batch in _rebatch_by_cell(batches))

    cells = union_by_name(
        _iter_bounded_cells(fingerprints.select("fingerprint").distinct(), config)
    )
    ordered = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return ordered.select("cell", "anchor", "fingerprint").mapInArrow(
        build_edges, "one long, other long"
    )


def _iter_bounded_cells(
    fingerprints: DataFrame, config: SimHashConfig
) -> Iterator[DataFrame]:
    """Yield index entries for each split level. Entries in a ``cell`` match on ``mask`` bits."""
    anchors = F.lit(config.anchor_masks()).cast("array<long>")
    entries = fingerprints.withColumn("anchor", F.explode(anchors)).withColumn(
        "mask", F.col("anchor")
    )
    while True:
        entries = entries.withColumn(
            "cell", F.expr("xxhash64(anchor, mask, fingerprint & mask)")
        )
        oversized = materialize(_find_oversized_cells(entries, config), "crowded_cells")
        if oversized.isEmpty():
            yield entries
            return
        flagged = materialize(
            skew_join(entries, oversized, "cell", "left"), "cell_entries"
        )
        yield flagged.filter("parts IS NULL").drop("parts")
        exploded = flagged.withColumn("part", F.explode("parts"))
        entries = exploded.selectExpr(
            "fingerprint", "anchor", "mask | part AS mask"
        ).distinct()


def _find_oversized_cells(entries: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return oversized cells, with their varying bits assigned round-robin to ``parts`` masks.

    With ``max_distance + 1`` masks, a near-duplicate pair must match on at least one of them.
    """
    num_parts = config.max_distance + 1
    cells = entries.groupBy("cell").agg(
        F.expr("count(*) AS size"),
        F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    )
    varying_bits = "filter(sequence(0, 63), place -> bit_get(varying, place) = 1)"
    part_bits = f"filter({varying_bits}, (place, turn) -> turn % {num_parts} = part)"
    mask = f"aggregate({part_bits}, 0L, (bits, place) -> bits | shiftleft(1L, place))"
    # With more than 2 ** max_distance values in a cell, enough bits vary that no mask is empty.
    oversized = cells.filter(
        F.col("size") > max(config.cell_rows, 2**config.max_distance)
    )
    return oversized.selectExpr(
        "cell", f"transform(sequence(0, {num_parts - 1}), part -> {mask}) parts"
    )


def _with_component(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Add ``group``, the smallest fingerprint in each row's connected component."""
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = connected_components(link_fingerprints(fingerprints, config)).toDF(
        "fingerprint", "group"
    )
    joined = skew_join(fingerprints, roots, "fingerprint", "left")
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by cell so that no cell spans a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = pc.index(rows["cell"], rows["cell"][-1]).as_py()
        pending = [rows[last_cell_start:]]
        if last_cell_start:
            yield rows[:last_cell_start]
    yield from pending


def _link_cells(batch: pa.RecordBatch, config: SimHashConfig) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within the cell."""
    cells, anchors, fingerprints = (column.to_numpy() for column in batch.columns)
    roots = np.arange(len(fingerprints))
    for left, right, shared_bytes in _count_shared_bytes(cells, anchors, fingerprints):
        is_candidate = shared_bytes >= config.min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        is_match = distances <= config.max_distance
        merge_roots(roots, left[is_match], right[is_match])
    has_edge = fingerprints[roots] != fingerprints
    return pa.record_batch(
        {"fingerprint": fingerprints[has_edge], "linked": fingerprints[roots[has_edge]]}
    )


def _count_shared_bytes(
    cells: np.ndarray, anchors: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that co-occur in a posting list, with their number of matching bytes."""
    num_rows = len(fingerprints)
    rows, positions = np.nonzero(
        anchors.view(np.uint8).reshape(num_rows, POSITIONS) == 0
    )
    terms_per_row = len(rows) // num_rows
    byte_values = fingerprints.view(np.uint8).reshape(num_rows, POSITIONS)[
        rows, positions
    ]
    terms = (
        np.searchsorted(cells, cells)[rows] * POSITIONS + positions
    ) * 256 + byte_values

    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    next_posting = np.argsort(order) + 1
    pair_counts = np.searchsorted(terms[order], terms, side="right") - next_posting
    for chunk in chunks(
        pair_counts.reshape(num_rows, terms_per_row).sum(axis=1), PAIR_BATCH_SIZE
    ):
        term_slice = slice(chunk.start * terms_per_row, chunk.stop * terms_per_row)
        left = np.repeat(rows[term_slice], pair_counts[term_slice])
        right = postings[
            concat_ranges(next_posting[term_slice], pair_counts[term_slice])
        ]
        pairs, match_counts = np.unique(left * num_rows + right, return_counts=True)
        yield pairs // num_rows, pairs % num_rows, match_counts + POSITIONS - terms_per_row
