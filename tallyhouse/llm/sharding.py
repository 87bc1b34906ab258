"""Deterministically shuffle a table into evenly sized shards.

Each row gets a global index, which a seeded Feistel permutation maps to a position in the shuffled
table. Dividing that position by the shard count gives the shard (remainder) and slot (quotient), so
both can be computed from the row index alone, without sorting by a random key. No UDFs are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.storage.scratch import materialize

FEISTEL_ROUNDS = 6

# Number of low bits that ``monotonically_increasing_id`` uses for the index within a partition.
ROW_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, seed: int, order_by: Sequence[Column | str] | None
) -> DataFrame:
    """Add ``shard`` and ``slot``. Shard sizes differ by at most one, and slots are contiguous.

    If ``order_by`` is given, rows are indexed in that order (nulls first), and the result is
    independent of file layout and partitioning except for the order of ties. If it is ``None``,
    ``df`` must be an unfiltered Parquet scan, and rows are indexed in storage order, which avoids
    a shuffle.

    Every row, including duplicates, gets a unique (shard, slot) pair. Existing ``shard`` and
    ``slot`` columns are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    part_col, row_col, offset_col = (
        unique_column_name(df, name) for name in ("part", "row", "before")
    )
    if order_by is None:
        file_cols = {
            part_col: F.col("_metadata.file_path"),
            row_col: F.col("_metadata.row_index"),
        }
        indexed = df.withColumns(file_cols)
    else:
        indexed = _sort_into_partitions(df, order_by, part_col, row_col)

    # One row per file, so this is no larger than the file listing Spark holds for the scan.
    sizes = materialize(
        indexed.groupBy(part_col).agg(F.count("*").alias("size")), "part_sizes"
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    offsets = sizes.selectExpr(
        part_col, f"sum(size) OVER (ORDER BY {part_col}) - size AS {offset_col}"
    )

    joined = indexed.join(F.broadcast(offsets), part_col)
    shuffled = joined.withColumn(
        row_col, permute(F.col(offset_col) + F.col(row_col), total, seed)
    )
    shard_cols = {
        "shard": F.expr(f"int({row_col} % {num_shards})"),
        "slot": F.expr(f"{row_col} div {num_shards}"),
    }
    return shuffled.withColumns(shard_cols).drop(part_col, row_col, offset_col)


def write_shards(sharded: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write each shard to a new ``shard=<n>`` directory as Parquet files sorted by slot.

    Ranges of ``file_rows`` slots are distributed across tasks, so shards can be arbitrarily large.
    """
    partitioned = sharded.repartition("shard", F.expr(f"slot div {file_rows}"))
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def permute(index: Column, total: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``total - 1``.

    The Feistel network permutes a grid that exceeds ``total`` by less than one grid row.
    Out-of-range results are cycle-walked back into range. The number of padding cells bounds both
    the length of a walk and the number of inputs that need one.
    """
    height = math.isqrt(max(total, 1) - 1) + 1
    width = -(-max(total, 1) // height)

    def apply_round(cell: Column, round_number: Column) -> Column:
        left = F.call_function("div", cell, F.lit(width))
        right = cell % width
        round_hash = F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(height))
        return right * height + (left + round_hash) % height

    def apply_feistel(cell: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), cell, apply_round
        )

    def cycle_walk(cell: Column, _: Column) -> Column:
        return F.when(cell < total, cell).otherwise(apply_feistel(cell))

    initial = apply_feistel(index.cast("long"))
    steps = F.array_repeat(initial, height * width - total)
    return F.when(initial < total, initial).otherwise(
        F.aggregate(steps, initial, cycle_walk)
    )


def _sort_into_partitions(
    df: DataFrame, order_by: Sequence[Column | str], part_col: str, row_col: str
) -> DataFrame:
    """Sort the rows and add each row's partition id and index within that partition."""
    # Include the source partition id in the range key to spread skewed keys across partitions.
    ranged = df.withColumn(part_col, F.spark_partition_id()).repartitionByRange(
        *order_by, part_col
    )
    ordered = ranged.sortWithinPartitions(*order_by)
    indexed = ordered.withColumn(part_col, F.monotonically_increasing_id())
    # Range boundaries are sampled, so materialize the result to keep the partitioning stable.
    return materialize(indexed, "sorted_rows").withColumns(
        {
            part_col: F.shiftright(part_col, ROW_BITS),
            row_col: F.col(part_col) % 2**ROW_BITS,
        }
    )
