"""Ranks, percentages of total and running totals.

The column functions use a plain window, which runs in a single task. Use them for aggregates
whose size does not grow with the input, such as one row per month, state or category. For
high-cardinality results (a row per seller, buyer or word), use the distributed DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import percent
from tallyhouse.operators.joins import deduplicate_with_counts, null_safe_join
from tallyhouse.storage.scratch import materialize

# Bands are log-scale buckets of values within about 0.2% of each other. This maps any decimal to
# one of fewer than 100,000 bands, each holding a small fraction of the distinct values.
BANDS_PER_LOG_UNIT = 512

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def summary_rank(value_col: str, *within: str, nulls_first: bool = False) -> Column:
    """Return the 1-based rank by descending value. Ties share a rank and leave a gap after it."""
    return F.expr(rank_sql(value_col, *within, nulls_first=nulls_first))


def rank_sql(value_col: str, *within: str, nulls_first: bool = False) -> str:
    """Return the SQL expression for :func:`summary_rank`."""
    order_by = f"ORDER BY {value_col} DESC NULLS {'FIRST' if nulls_first else 'LAST'}"
    return f"bigint(rank() OVER ({_partition_by_sql(within)} {order_by}))"


def band_sql(value_col: str) -> str:
    """Return SQL for a value's log-scale band. Bands sort by descending value, nulls last."""
    band = f"bigint(-signum({value_col}) * floor(log1p(abs({value_col})) * {BANDS_PER_LOG_UNIT}))"
    return f"coalesce({band}, {2**63 - 1})"


def summary_share(value_col: str, *within: str) -> Column:
    """Return the value as a percentage of its total, or null if the total is 0."""
    return percent(value_col, f"sum({value_col}) OVER ({_partition_by_sql(within)})")


def summary_running_total(value_col: str, order: str) -> Column:
    """Return the cumulative sum of ``value_col`` ordered by ``order``, including tied rows."""
    return F.expr(f"sum({value_col}) OVER (ORDER BY {order})")


def _partition_by_sql(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def prefix_sums(
    rows: DataFrame,
    measures: Sequence[str],
    *,
    band: Column,
    order: str,
    within: Sequence[str] = (),
    maxima: bool = False,
) -> DataFrame:
    """Add ``<measure>_before``, the sum over all preceding rows, and ``<measure>_total``.

    In each ``within`` group, rows are ordered by ``band``, then by the SQL sort list ``order``.
    Bands are summed in parallel, and only one subtotal per band is combined across them. ``band``
    must never be null and must split the rows into reasonably small partitions.
    With ``maxima``, compute the maximum instead of the sum; measures must be non-negative.
    """
    agg_fn, combine_sql = (
        ("max", "greatest({}, {})") if maxima else ("sum", "{} + coalesce({}, 0)")
    )
    keys = [*within, "_band"]
    banded_df = rows.withColumn("_band", band)
    band_window = f"{_partition_by_sql(within)} ORDER BY _band {PRECEDING_ROWS_FRAME}"
    row_window = f"{_partition_by_sql(keys)} ORDER BY {order} {PRECEDING_ROWS_FRAME}"

    band_columns, row_columns = {}, {}
    for measure in measures:
        agg_sql = f"{agg_fn}({measure})"
        prefix_col = f"{measure}_before"
        band_columns[prefix_col] = F.expr(
            f"coalesce({agg_sql} OVER ({band_window}), 0)"
        )
        band_columns[f"{measure}_total"] = F.expr(
            f"{agg_sql} OVER ({_partition_by_sql(within)})"
        )
        row_columns[prefix_col] = F.expr(
            combine_sql.format(prefix_col, f"{agg_sql} OVER ({row_window})")
        )

    subtotals = [F.expr(f"{agg_fn}({measure}) AS {measure}") for measure in measures]
    offsets_df = (
        banded_df.groupBy(keys)
        .agg(*subtotals)
        .withColumns(band_columns)
        .drop(*measures)
    )
    return banded_df.join(offsets_df, keys).withColumns(row_columns).drop("_band")


def rank_all(rows: DataFrame, value_col: str) -> DataFrame:
    """Rank any number of rows by descending ``value_col``, nulls last, without a global window.

    Adds ``rank``; ``running_total``, the sum of all values greater than or equal to the row's;
    ``grand_total``; and ``running_percent``, their ratio as a percentage to four decimal places.
    Ranks are computed on distinct values, so heavily repeated values do not skew the window.
    ``rows`` is read twice; pass it through ``shared`` if it is expensive to compute.
    """
    value_counts_df = deduplicate_with_counts(rows, value_col, name="ties").withColumn(
        "mass", F.expr(f"ties * {value_col}")
    )
    band = F.expr(band_sql(value_col))
    ranked_df = prefix_sums(
        value_counts_df, ["ties", "mass"], band=band, order=f"{value_col} DESC"
    ).selectExpr(
        value_col,
        "ties_before + 1 AS rank",
        "mass_before + mass AS running_total",
        "mass_total AS grand_total",
    )
    running_percent = percent("running_total", "grand_total", places=4)
    return null_safe_join(
        rows, ranked_df.withColumn("running_percent", running_percent), value_col
    )


def top_n_per_group(
    rows: DataFrame, group_col: str, value_col: str, top: int
) -> DataFrame:
    """Return the rows with a rank of at most ``top`` in their group, including ties.

    Adds ``rank`` and ``group_total``, the sum of ``value_col`` over the whole group. Spark applies
    the rank limit in each task before the shuffle, so only a large group's top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(group_col).orderBy(F.desc(value_col)))
    top_df = rows.withColumn("rank", rank).filter(F.col("rank") <= top)
    totals_df = rows.groupBy(group_col).agg(F.sum(value_col).alias("group_total"))
    return null_safe_join(top_df, totals_df, group_col).withColumn(
        "rank", F.expr("bigint(rank)")
    )


def latest_n_per_group(
    rows: DataFrame, within: Sequence[str], order: Sequence[str], top: int
) -> DataFrame:
    """Return the ``top`` rows of each group by descending ``order``, with a 1-based ``position``.

    As in :func:`top_n_per_group`, each task applies the limit before the shuffle.
    """
    window = Window.partitionBy(*within).orderBy([F.desc(column) for column in order])
    return rows.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= top
    )


def with_row_index(rows: DataFrame, *order: str) -> DataFrame:
    """Add a 0-based row index, ``position``. The ``order`` columns must form a unique sort key."""
    partitioned_df = rows.repartitionByRange(*order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to keep partition IDs stable.
    partitioned_df = materialize(partitioned_df, "slices").withColumn("_rows", F.lit(1))
    indexed_df = prefix_sums(
        partitioned_df, ["_rows"], band=F.col("_slice"), order=", ".join(order)
    )
    return indexed_df.select(*rows.columns, F.col("_rows_before").alias("position"))


def quantile_bucket(distinct_df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return the 0-based quantile bucket of ``column``, for a small number of buckets.

    The ``i``-th smallest of ``n`` distinct values is in exactly ``floor(num_buckets * i / n)``.
    """
    indexed_df = with_row_index(distinct_df, column).select("position", column)
    count = distinct_df.count()
    start_positions = [
        -(-bucket * count // num_buckets) for bucket in range(1, num_buckets)
    ]
    bounds = dict(indexed_df.filter(F.col("position").isin(start_positions)).collect())
    bound_flags = [
        (F.col(column) >= bounds[pos]).cast("int")
        for pos in start_positions
        if pos in bounds
    ]
    return sum(bound_flags, F.lit(0))
