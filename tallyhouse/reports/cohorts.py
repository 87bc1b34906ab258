"""Counts of young men and women in the person registry."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import age_in_years, utc_now
from tallyhouse.operators.ranking import summary_rank, summary_share

# Maps each cohort to its (gender code, minimum age, maximum age).
COHORTS = {"cnt_male": (1, 20, 40), "cnt_female": (0, 18, 30)}


@dataclass(frozen=True)
class Selection:
    """Filter criteria for a cohort query. ``born`` is an inclusive birth date range."""

    regions: Sequence[str]
    born: tuple[date, date] | None = None
    married_only: bool = False

    def condition(self) -> Column:
        """Build a filter on untransformed columns to allow full predicate pushdown.

        The region is checked last because decoding strings costs more than the other checks.
        """
        condition = F.lit(True)
        if self.born:
            condition &= F.col("date_birth").between(*self.born)
        if self.married_only:
            condition &= F.col("is_marital") == 1
        return condition & F.col("region").isin(*self.regions)


# The two recurring queries that the registry's storage layouts are tuned for.
COHORT_QUERIES = {
    "birth_cohort": Selection(
        ("20", "25", "43", "59"), born=(date(2000, 1, 1), date(2000, 1, 31))
    ),
    "married_cohort": Selection(("80",), married_only=True),
}


def cohorts_by_region(
    persons: DataFrame, cohort_filter: Selection, as_of: date | None = None
) -> DataFrame:
    """Compute ``cnt_male`` and ``cnt_female`` for each region with rows matching the filter.

    Ages are calculated at ``as_of``, which defaults to today. Rows are not deduplicated.
    """
    return (
        persons.filter(cohort_filter.condition())
        .groupBy("region")
        .agg(*_cohort_count_exprs(as_of))
    )


def cohort_overview(persons: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute cohort counts by region and marital status, ranked within each status."""
    counts = persons.groupBy("region", "is_marital").agg(
        F.count("*").alias("persons"), *_cohort_count_exprs(as_of)
    )
    return counts.withColumn("cohort", F.expr("cnt_male + cnt_female")).select(
        *counts.columns,
        summary_rank("cohort", "is_marital").alias("cohort_rank"),
        summary_share("cohort", "is_marital").alias("cohort_share_percent"),
    )


def _cohort_count_exprs(as_of: date | None) -> list[Column]:
    age = age_in_years("date_birth", as_of or utc_now())
    return [
        F.count_if((F.col("gender") == gender) & age.between(min_age, max_age)).alias(
            name
        )
        for name, (gender, min_age, max_age) in COHORTS.items()
    ]
