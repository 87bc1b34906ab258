"""Word counts, frequency ranking and term search over a corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.words import contains_term, split_lines, tokenize_words
from tallyhouse.operators.joins import deduplicate_with_counts
from tallyhouse.operators.ranking import rank_all

# Pre-merge sketches in this many groups so that no single task merges one from every partition.
SKETCH_MERGE_GROUPS = 1024


def explode_words(
    df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Tokenize ``text_col`` into one row per ``word``, retaining ``keep_cols``."""
    return df.select(*keep_cols, F.explode(tokenize_words(text_col)).alias("word"))


def count_words(df: DataFrame, text_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Count each ``word`` as ``cnt``, overall or per group. Supports streaming DataFrames."""
    return deduplicate_with_counts(
        explode_words(df, text_col, within), *within, "word", name="cnt"
    )


def term_totals(counts_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the ``total`` count of the words that contain each ``term``, ignoring case.

    A word contributes its count once, even if it repeats the term. All terms share a single pass.
    """
    total_exprs = [
        F.struct(
            F.lit(term).alias("term"),
            F.zeroifnull(
                F.sum(F.when(contains_term("word", term), F.col("cnt")))
            ).alias("total"),
        )
        for term in terms
    ]
    return counts_df.agg(F.array(total_exprs).alias("totals")).select(
        F.inline("totals")
    )


def matching_lines(df: DataFrame, text_col: str, term: str) -> DataFrame:
    """Return each ``line`` that contains ``term``, unchanged. Matching is case-insensitive."""
    lines_df = df.select(F.explode(split_lines(text_col)).alias("line"))
    return lines_df.filter(contains_term("line", term))


def rank_vocabulary(counts_df: DataFrame) -> DataFrame:
    """Rank all words by frequency and add the cumulative corpus coverage at each rank."""
    return rank_all(counts_df, "cnt").select(
        "word",
        "cnt",
        F.col("rank").alias("frequency_rank"),
        F.col("running_total").alias("cumulative_cnt"),
        F.col("running_percent").alias("coverage_percent"),
    )


def find_frequent_words(df: DataFrame, text_col: str, one_in: int = 1000) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / one_in``, using bounded memory.

    Each task builds a frequent-items sketch instead of shuffling its vocabulary. A sketch of
    capacity M never undercounts, and overcounts by at most 3.5 / M of all words. A capacity of
    ``10 * one_in`` therefore finds every frequent word and none below half the threshold.
    """
    capacity = 10 * one_in
    num_candidates = math.ceil(one_in / (1 - 3.5 / 10))
    sketches_df = (
        explode_words(df, text_col)
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {capacity}) AS sketch"),
            F.expr("count(*) AS words"),
        )
    )
    # Group by a constant so that a corpus without words, which has no sketch, yields no row.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.expr("sum(words) AS total_words"),
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (word, approx_cnt)",
        "total_words",
    ).filter(f"approx_cnt * {one_in} >= total_words")
