"""Compute search term totals from stored word counts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.words import term_totals
from tallyhouse.session import run_together
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.sources.text import read_counts, write_value


def write_term_totals(
    spark: SparkSession, counts_path: str, output_paths: Mapping[str, str]
) -> DataFrame:
    """Write each term's total as a one-line text file, and return ``term`` and ``total``.

    ``output_paths`` maps each term to its output path. Fails if a path already exists.
    """
    totals_df = term_totals(read_counts(spark, counts_path), list(output_paths))
    rows = totals_df.collect()
    writes = [
        partial(write_value, spark, total, output_paths[term]) for term, total in rows
    ]
    run_together(spark, writes)
    return create_literal_df(spark, rows, totals_df.schema)
