"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Implements Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"
(2012). Codes are split into ``m`` segments, and each segment keys a hash table. Once all tables
have been probed up to radius ``r``, any unseen code differs by more than ``r`` bits in every
segment, so all codes at a distance below ``m * (r + 1)`` have been found. A query is complete when
its k-th verified distance is below that bound; the remaining queries continue at the next radius.

Tables are partitioned into cells by key prefix, and a query is routed only to the cells within its
search radius. Skewed cells are split into blocks on both sides of the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import concat_ranges
from tallyhouse.operators.joins import deduplicate_with_counts, skew_join, union_by_name
from tallyhouse.storage.scratch import materialize

WORD_BITS = 64
SEGMENT_WIDTHS = (8, 16, 32)
MAX_PREFIX_BITS = 16

# Queries are probed in batches sized to produce at most this many candidates.
CANDIDATE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class _HashTableSpec:
    """Layout of the hash tables."""

    words: int
    segment_bits: int
    prefix_bits: int

    @property
    def segments(self) -> int:
        return self.words * WORD_BITS // self.segment_bits

    @property
    def suffix_bits(self) -> int:
        return self.segment_bits - self.prefix_bits

    def cells(self) -> Column:
        """Return the cell id of ``code`` in each table: segment index followed by prefix bits."""
        cells = []
        for segment in range(self.segments):
            word, shift = divmod(segment * self.segment_bits, WORD_BITS)
            prefix = f"shiftright(code[{word}], {shift + self.suffix_bits})"
            cells.append(
                f"{segment << self.prefix_bits} + pmod({prefix}, {2**self.prefix_bits})"
            )
        return F.array(*map(F.expr, cells))


def binarize_vector(vector_col: str, dimensions: int) -> Column:
    """Encode a vector as an array of 64-bit words, setting a bit for each positive element.

    Null, NaN and missing elements map to 0 bits. A null vector returns null.
    """
    element = f"nanvl(get({vector_col}, word * {WORD_BITS} + place), 0)"
    word = (
        f"aggregate(sequence(0, {WORD_BITS - 1}), 0L, "
        f"(bits, place) -> if({element} > 0, bits | shiftleft(1L, place), bits))"
    )
    words = (
        f"transform(sequence(0, {max(dimensions - 1, 0) // WORD_BITS}), word -> {word})"
    )
    return F.expr(f"if({vector_col} IS NULL, NULL, {words})")


def segment_bits_for(rows: int) -> int:
    """Return the segment width that comes closest to one row per bucket.

    With a fixed width, bucket sizes and per-query cost would grow with the table.
    """
    return min(SEGMENT_WIDTHS, key=lambda bits: abs(bits - rows.bit_length()))


def find_nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    segment_bits: int | None = None,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find each query's ``k`` nearest ``rows`` by Hamming distance, breaking ties by smallest id.

    Both inputs have an integer ``id`` and a ``code``, a fixed-length array of 64-bit words. Returns
    ``query_id``, a 1-based ``rank``, ``neighbor_id`` and ``distance``. A query that also appears in
    ``rows`` matches itself. ``segment_bits`` is 8, 16 or 32, chosen by :func:`segment_bits_for` by
    default; neither it nor ``block_rows`` affects the result.

    Null codes are dropped from both inputs. Duplicate rows count separately, and null ids sort last
    in ties. If there are fewer than ``k`` rows, all are returned. Other columns are ignored.
    """
    if k < 1 or segment_bits not in (None, *SEGMENT_WIDTHS):
        raise ValueError("k must be positive, and segment_bits 8, 16 or 32")
    queries, rows = (
        df.filter("code IS NOT NULL").selectExpr("bigint(id) AS id", "code")
        for df in (queries, rows)
    )
    # Among rows with the same code, only the first k can appear in any query's top k.
    row_num = F.row_number().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("id"))
    )
    rows = materialize(
        rows.withColumn("turn", row_num).filter(f"turn <= {k}").drop("turn"), "codes"
    )
    queries, row_count = materialize(queries, "queries"), rows.count()

    segment_bits = segment_bits or segment_bits_for(row_count)
    prefix_bits = math.ceil(math.log2(max(row_count / block_rows, 1)))
    prefix_bits = min(prefix_bits, segment_bits, MAX_PREFIX_BITS)
    tables = _HashTableSpec(
        _max_code_words(queries.union(rows)), segment_bits, prefix_bits
    )
    entries = rows.withColumn("cell", F.explode(tables.cells()))
    index = materialize(_group_into_blocks(entries, "rows", block_rows), "code_index")

    neighbours = _search(
        queries if row_count else rows, index, tables, min(k, row_count), block_rows
    )
    results = skew_join(queries.withColumnRenamed("id", "query_id"), neighbours, "code")
    return results.selectExpr("query_id", "rank", "id AS neighbor_id", "distance")


def _max_code_words(df: DataFrame) -> int:
    min_words, max_words = df.selectExpr(
        "min(size(array_compact(code)))", "max(size(code))"
    ).first()
    if min_words != max_words or max_words == 0:
        raise ValueError(
            "all codes must have the same positive number of words, none of them null"
        )
    return max_words or 1


def _search(
    queries: DataFrame,
    index: DataFrame,
    tables: _HashTableSpec,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Increase the search radius until the top ``k`` of every distinct query ``code`` is final."""
    query_window = Window.partitionBy("code")
    rank = F.row_number().over(query_window.orderBy("distance", F.asc_nulls_last("id")))
    # A sentinel row beyond the maximum distance keeps a query pending until k rows displace it.
    sentinel = tables.words * WORD_BITS + 1
    top_k = queries.selectExpr(
        "code", "bigint(NULL) AS id", f"{sentinel} AS distance"
    ).distinct()
    pending = top_k.selectExpr("code", "distance AS bound")
    completed = []
    for radius in range(tables.segment_bits + 1):
        candidates = _probe(pending, index, tables, radius, k, block_rows)
        nearest = (
            top_k.union(candidates).withColumn("rank", rank).filter(f"rank <= {k}")
        )
        nearest = materialize(
            nearest.withColumn("bound", F.max("distance").over(query_window)), "best"
        )
        is_complete = F.col("bound") < tables.segments * (radius + 1)
        completed.append(nearest.filter(is_complete))
        top_k = nearest.filter(~is_complete).select("code", "id", "distance")
        pending = (
            nearest.filter(~is_complete).filter("rank = 1").select("code", "bound")
        )
        if pending.isEmpty():
            break
    return union_by_name(completed)


def _probe(
    queries: DataFrame,
    index: DataFrame,
    tables: _HashTableSpec,
    radius: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top candidates whose minimum segment distance is exactly ``radius``."""
    prefix_radii = range(max(0, radius - tables.suffix_bits), radius + 1)
    masks = np.concatenate(
        [_masks_at_radius(tables.prefix_bits, bits) for bits in prefix_radii]
    )
    probes = (
        queries.withColumn("home", F.explode(tables.cells()))
        .withColumn("flip", F.explode(F.lit(masks)))
        .selectExpr(
            "home ^ flip AS cell",
            "code",
            "bound",
            f"{radius} - bit_count(flip) AS radius",
        )
    )
    block_pairs = skew_join(
        index, _group_into_blocks(probes, "queries", block_rows), "cell"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, rows, block_queries in zip(*batch.columns, strict=True):
                block = _HashTableBlock(
                    rows.values, cell.as_py() >> tables.prefix_bits, tables
                )
                yield from block.search(block_queries.values, k)

    repartitioned = block_pairs.repartition("cell", "rows_block", "queries_block")
    schema = "code array<long>, id long, distance int"
    return repartitioned.select("cell", "rows", "queries").mapInArrow(
        search_partition, schema
    )


def _group_into_blocks(
    entries: DataFrame, output_col: str, block_rows: int
) -> DataFrame:
    """Group the entries of each ``cell`` into arrays of up to roughly ``block_rows`` elements."""
    fields = [column for column in entries.columns if column != "cell"]
    with_sizes = skew_join(
        entries, deduplicate_with_counts(entries, "cell", name="size"), "cell"
    )
    block = F.expr(
        f"pmod(xxhash64(code), ceil(size / {block_rows})) AS {output_col}_block"
    )
    return with_sizes.groupBy("cell", block).agg(
        F.collect_list(F.struct(*fields)).alias(output_col)
    )


def _masks_at_radius(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with exactly ``radius`` bits set."""
    single_bits = [1 << position for position in range(num_bits)]
    return np.fromiter(map(sum, combinations(single_bits, radius)), np.int64)


class _HashTableBlock:
    """One block of a segment's hash table, held in memory by a task."""

    def __init__(self, rows: pa.StructArray, segment: int, tables: _HashTableSpec):
        rows = rows.sort(by="id")
        self._segment, self._tables = segment, tables
        self._ids, self._segments = rows.field("id"), self._cut(rows)
        keys = self._keys(self._segments)
        self._members = np.argsort(keys, kind="stable")
        self._buckets, self._starts, self._sizes = np.unique(
            keys[self._members], return_index=True, return_counts=True
        )

    def search(self, queries: pa.StructArray, k: int) -> Iterator[pa.RecordBatch]:
        """Probe the buckets at each query's ``radius`` and yield its top ``k`` verified rows."""
        radii = queries.field("radius").to_numpy()
        batch_size = max(1, CANDIDATE_BATCH_SIZE // len(self._ids))
        for radius in np.unique(radii).tolist():
            radius_queries = queries.filter(radii == radius)
            is_sparse = math.comb(self._tables.suffix_bits, radius) > len(self._buckets)
            masks = (
                None
                if is_sparse
                else _masks_at_radius(self._tables.suffix_bits, radius)
            )
            for offset in range(0, len(radius_queries), batch_size):
                batch = radius_queries.slice(offset, batch_size)
                yield self._verify(batch, *self._look_up(batch, radius, masks), k)

    def _look_up(
        self, queries: pa.StructArray, radius: int, masks: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, row) indices, scanning bucket keys if most probes would miss."""
        keys = self._keys(self._cut(queries))[:, None]
        if masks is None:
            query_idx, bucket_idx = np.nonzero(
                np.bitwise_count(keys ^ self._buckets) == radius
            )
        else:
            probes = keys ^ masks
            query_idx, probe_idx = np.nonzero(np.isin(probes, self._buckets))
            bucket_idx = np.searchsorted(self._buckets, probes[query_idx, probe_idx])
        sizes = self._sizes[bucket_idx]
        return (
            np.repeat(query_idx, sizes),
            self._members[concat_ranges(self._starts[bucket_idx], sizes)],
        )

    def _verify(
        self,
        queries: pa.StructArray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        segment_distances = np.bitwise_count(
            self._cut(queries)[query_idx] ^ self._segments[row_idx]
        )
        distance = segment_distances.sum(axis=1, dtype=np.int32)
        hits = np.flatnonzero(distance <= queries.field("bound").to_numpy()[query_idx])
        # To avoid duplicates, emit a row only from its first segment with the minimum distance.
        hits = hits[segment_distances[hits].argmin(axis=1) == self._segment]
        hits = hits[np.lexsort((row_idx[hits], distance[hits], query_idx[hits]))]
        top_k = hits[
            np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits]) < k
        ]
        return pa.record_batch(
            {
                "code": queries.field("code").take(query_idx[top_k]),
                "id": self._ids.take(row_idx[top_k]),
                "distance": distance[top_k],
            }
        )

    def _cut(self, records: pa.StructArray) -> np.ndarray:
        words = records.field("code").flatten().to_numpy()
        return words.view(f"<u{self._tables.segment_bits // 8}").reshape(
            len(records), -1
        )

    def _keys(self, segments: np.ndarray) -> np.ndarray:
        return segments[:, self._segment].astype(np.int64) % 2**self._tables.suffix_bits
