"""Estimate data skipping for candidate sort keys without rewriting the persons table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import deduplicate_with_counts, union_by_name
from tallyhouse.operators.ranking import prefix_sums
from tallyhouse.reports.cohorts import Selection
from tallyhouse.sources.schemas import TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df

KEY_COLUMNS = ("region", "date_birth")
# Maps each candidate sort key to its leading column. The other column is the tiebreaker.
CANDIDATE_SORT_KEYS = {"date_birth": "date_birth", "region,date_birth": "region"}


def estimate_blocks_scanned(
    persons: DataFrame, queries: Mapping[str, Selection], block_rows: int = 1000
) -> DataFrame:
    """Estimate the blocks scanned after min/max pruning for each candidate sort key and query.

    The table is never sorted. Rows are counted per cell (a region and birth date pair), and each
    cell's offset in the sorted table is derived from the running total of those counts.
    """
    blocks = _compute_block_ranges(_compute_cell_offsets(persons), block_rows)
    scan_flags = [
        F.struct(
            F.lit(name).alias("query_name"),
            _block_may_match(cohort_filter).alias("is_read"),
        )
        for name, cohort_filter in queries.items()
    ]
    key_query_pairs = create_literal_df(
        persons.sparkSession,
        [(sort_key, name) for sort_key in CANDIDATE_SORT_KEYS for name in queries],
        schema_of(sort_key=TEXT, query_name=TEXT),
    )
    return (
        union_by_name(
            [key_query_pairs, blocks.select("*", F.inline(F.array(scan_flags)))]
        )
        .groupBy("sort_key", "query_name")
        .agg(
            F.expr("sum(blocks) AS total_blocks"),
            F.expr("sum(blocks) FILTER (WHERE is_read) AS blocks_read"),
            F.expr("sum(persons) FILTER (WHERE is_read) AS rows_read"),
        )
        .fillna(0)
    )


def _compute_cell_offsets(persons: DataFrame) -> DataFrame:
    """Return each cell's row count (``persons``) and offset (``persons_before``) per sort key."""
    cells = deduplicate_with_counts(persons, *KEY_COLUMNS, name="persons")
    cells = cells.withColumn("sort_key", F.explode(F.lit(list(CANDIDATE_SORT_KEYS))))
    leading_value = [
        F.when(F.col("sort_key") == sort_key, F.col(column))
        for sort_key, column in CANDIDATE_SORT_KEYS.items()
    ]
    return prefix_sums(
        cells,
        ["persons"],
        within=["sort_key"],
        band=F.struct(leading_value),
        order=", ".join(KEY_COLUMNS),
    )


def _compute_block_ranges(cells: DataFrame, block_rows: int) -> DataFrame:
    """Compute per-block min/max statistics for each candidate sort key.

    Each cell is split into at most three slices: its rows in its first block, its rows in its last
    block, and the full blocks in between, which have identical statistics and so share one row.
    """
    cell_spans = cells.selectExpr(
        "sort_key",
        *KEY_COLUMNS,
        "persons_before AS start",
        "start + persons AS stop",
        f"start DIV {block_rows} AS first_block",
        f"(stop - 1) DIV {block_rows} AS last_block",
        "last_block - first_block - 1 AS inner_blocks",
    )
    cell_slices = cell_spans.selectExpr(
        "sort_key",
        *KEY_COLUMNS,
        f"""stack(3,
            first_block, 1L, least(stop, (first_block + 1) * {block_rows}) - start,
            first_block + 1, inner_blocks, inner_blocks * {block_rows},
            last_block, 1L, if(last_block > first_block, stop - last_block * {block_rows}, 0L)
        ) AS (block, blocks, persons)""",
    ).filter("persons > 0")
    return cell_slices.groupBy("sort_key", "block").agg(
        F.expr("max(blocks) AS blocks"),
        F.expr("sum(persons) AS persons"),
        F.expr("min(region) AS min_region"),
        F.expr("max(region) AS max_region"),
        F.expr("min(date_birth) AS min_birth"),
        F.expr("max(date_birth) AS max_birth"),
    )


def _block_may_match(cohort_filter: Selection) -> Column:
    """Return a predicate that is true when a block's min/max ranges overlap the cohort filter."""
    min_region = F.col("min_region")
    max_region = F.col("max_region")
    condition = F.exists(
        F.lit(list(cohort_filter.regions)),
        lambda region: region.between(min_region, max_region),
    )
    if cohort_filter.born:
        start_date, end_date = cohort_filter.born
        condition &= (F.col("min_birth") <= end_date) & (
            F.col("max_birth") >= start_date
        )
    return condition
