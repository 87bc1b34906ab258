"""Join helpers for tables with duplicate or heavily skewed join keys.

A many-to-many join emits every pair of rows that share a key. Reports only need sums over those
pairs, so they apply :func:`deduplicate_with_counts` to each side, join, and aggregate with
:func:`weighted_sums`. The result is the same, but duplicates are combined before any shuffle.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_with_counts(
    df: DataFrame, *columns: Column | str, name: str = "copies"
) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts in column ``name``."""
    return df.groupBy(*columns).agg(F.expr(f"count(*) AS {name}"))


def sums(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.expr(f"sum({measure}) AS {measure}") for measure in measures]


def weighted_sums(weight: str, *measures: str) -> list[Column]:
    """Like :func:`sums`, but multiply each row's value by ``weight``."""
    return [F.expr(f"sum({measure} * ({weight})) AS {measure}") for measure in measures]


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on a skewed key whose rows are distinct and cannot be deduplicated.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if the
    join does not share its shuffle with an upstream or downstream aggregation. A null-safe
    comparison uses different partitioning expressions, which prevents that sharing. Null keys
    still never match. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how in ("inner", "left_semi"):
        left = left.filter(f"{key} IS NOT NULL")
    return null_safe_join(left, right.filter(f"{key} IS NOT NULL"), key, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``, treating null keys as equal."""
    right_key = f"_right_{key}"
    condition = F.expr(f"{key} <=> {right_key}")
    return left.join(right.withColumnRenamed(key, right_key), condition, how).drop(
        right_key
    )


def shared(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimization barrier so plan branches reuse their shuffles.

    Column pruning and predicate pushdown would otherwise give each branch a different subplan,
    preventing exchange reuse. Neither is pushed through the generator.
    """
    return df.selectExpr("inline(array(struct(*)))")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
