"""Cohort counts for the person table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import AS_OF
from tallyhouse.reports.cohorts import (
    COHORT_QUERIES,
    cohort_overview,
    cohorts_by_region,
)
from tallyhouse.sources.tables import read_table


def birth_cohort_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count young men and women born in January 2000 in four regions."""
    persons_df = read_table(spark, data_dir, "person_data")
    return cohorts_by_region(persons_df, COHORT_QUERIES["birth_cohort"], AS_OF)


def married_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count young married men and women in one region; return no row if nobody there is married."""
    persons_df = read_table(spark, data_dir, "person_data")
    return cohorts_by_region(persons_df, COHORT_QUERIES["married_cohort"], AS_OF).drop(
        "region"
    )


def cohorts_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort counts for every region and marital status, with ranks and shares."""
    return cohort_overview(read_table(spark, data_dir, "person_data"), AS_OF)
