"""Pack document pieces into as few training sequences as possible, without splitting any piece.

Bin packing is hierarchical. Partitions of bounded size are packed with best-fit decreasing, and
their nearly full bins are finalized. Underfilled bins from all partitions become the items of the
next level, and the process repeats until the remainder fits in one partition. Packing uses only
each piece's id and length; token ids stay in the materialized input until placements are known.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.storage.scratch import materialize

# Stop once a level's ratio of underfilled bins to input items exceeds this value.
STALL_RATIO = 0.99


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.995,
    partition_items: int = 100_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``capacity``.

    Pieces in a sequence are contiguous, starting at offset 0. A bin is finalized once its fill
    ratio reaches ``fill_threshold``. Each task packs about ``partition_items`` items.

    Every row is assigned, including duplicates, and a null length counts as 0. A length outside 0
    to ``capacity`` raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; all other columns are preserved.
    """
    item_col = unique_column_name(pieces, "item")
    placement_col = unique_column_name(pieces, "place")
    indexed_pieces = materialize(
        pieces.withColumn(item_col, F.monotonically_increasing_id()), "pieces"
    )
    items = indexed_pieces.selectExpr(
        f"{item_col} AS item", "bigint(coalesce(length, 0)) AS length"
    )
    item_count, invalid_count = items.selectExpr(
        "count(*)", f"count_if(length NOT BETWEEN 0 AND {capacity})"
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have a length outside 0 to {capacity}"
        )

    levels = []
    while True:
        num_partitions = max(1, math.ceil(item_count / partition_items))
        levels.append(
            materialize(_pack_partitions(items, num_partitions, capacity), "bins")
        )
        if num_partitions == 1:
            break
        underfilled_bins = levels[-1].filter(
            f"item = bin AND fill < {fill_threshold * capacity}"
        )
        items = underfilled_bins.selectExpr("item", "fill AS length")
        item_count, previous_count = items.count(), item_count
        if item_count > STALL_RATIO * previous_count:
            break

    placements = reduce(_compose_placements, reversed(levels)).select(
        F.col("item").alias(item_col), F.struct("bin", "offset").alias(placement_col)
    )
    packed = indexed_pieces.join(placements, item_col)
    columns = {
        "sequence_id": F.col(f"{placement_col}.bin"),
        "offset": F.col(f"{placement_col}.offset"),
    }
    return packed.withColumns(columns).drop(item_col, placement_col)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(items: pa.Table, capacity: int) -> pa.Table:
    """Assign each item, longest first, to the fullest bin with enough free space.

    Returns each ``item`` with its ``bin`` (identified by the bin's first item), its ``offset``
    within the bin, and the bin's final ``fill``.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    bins = np.empty_like(ids)
    offsets = np.empty_like(ids)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for item_index, length in enumerate(lengths.tolist()):
        best_fit_index = bisect_left(free_sizes, length)
        free_size, bin_index = capacity, item_index
        if best_fit_index < len(free_sizes):
            free_size = free_sizes[best_fit_index]
            bin_index = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bins[item_index], offsets[item_index] = bin_index, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_index)
    fills = np.bincount(bins, weights=lengths).astype(np.int64)
    return pa.table(
        {"item": ids, "bin": ids[bins], "offset": offsets, "fill": fills[bins]}
    )


def _pack_partitions(items: DataFrame, num_partitions: int, capacity: int) -> DataFrame:
    def pack_partition(partition: pa.Table) -> pa.Table:
        return best_fit_decreasing(partition, capacity)

    partitioned = items.withColumn(
        "partition", F.expr(f"pmod(xxhash64(item, length), {num_partitions})")
    )
    output_schema = "item long, bin long, offset long, fill long"
    return partitioned.groupBy("partition").applyInArrow(pack_partition, output_schema)


def _compose_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Resolve the bin and offset of each ``lower`` item from its bin's placement in ``upper``."""
    bin_placements = upper.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS shift"
    )
    return lower.join(bin_placements, "bin", "left").selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )
