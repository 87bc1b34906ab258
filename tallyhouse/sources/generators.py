"""Generate reproducible synthetic events and persons for load tests of any size."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import draws
from tallyhouse.functions.dates import age_in_years, timestamp_sql
from tallyhouse.sources.schemas import EVENTS_SCHEMA, LONG, schema_of

ROWS_PER_TASK = 4_000_000

GENERATED_EVENTS_SCHEMA = StructType(
    [*schema_of(row_no=LONG, draw=LONG), *EVENTS_SCHEMA]
)

# Each event is assigned to the first bucket for which draw <= limit * BUCKET_UNIT.
BUCKET_UNIT = 500_000
BUCKET_LIMITS = {"A": 1500, "B": 3000, "C": 4500, "D": 6000, "E": 7300}
LAST_BUCKET = "F"
EVENT_VALUES = 999

# Regions range from 20 to 89. Birth dates are normally distributed, in days since the Unix epoch.
FIRST_REGION = 20
REGION_COUNT = 70
BIRTH_DAY_MEAN = 10_000
BIRTH_DAY_STDDEV = 1_700
ADULT_AGE = 18


def generate_row_numbers(
    spark: SparkSession, num_rows: int, start: int = 0
) -> DataFrame:
    """Generate ``num_rows`` consecutive ``row_no`` values in partitions of bounded size."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    return spark.range(start, start + num_rows, numPartitions=num_partitions).toDF(
        "row_no"
    )


def generate_events(numbered: DataFrame, seed: int, as_of: datetime) -> DataFrame:
    """Generate one event per ``row_no``, timestamped within the 50 days before ``as_of``.

    The value, timestamp and bucket are derived from one random 32-bit integer, output as ``draw``.
    """
    draw = F.col("draw")
    bucket_cases = [
        F.when(draw <= limit * BUCKET_UNIT, bucket)
        for bucket, limit in BUCKET_LIMITS.items()
    ]
    return numbered.withColumn(
        "draw", draws.uniform_uint32("row_no", seed, "event")
    ).select(
        "row_no",
        "draw",
        (draw % EVENT_VALUES + 1).alias("int_col"),
        draws.uuid_v4("row_no", seed, "uuid").alias("uuid_col"),
        F.expr(f"timestampadd(SECOND, -(draw DIV 1000), {timestamp_sql(as_of)})").alias(
            "dt_col"
        ),
        F.coalesce(*bucket_cases, F.lit(LAST_BUCKET)).alias("str_col"),
    )


def generate_persons(numbered: DataFrame, seed: int, as_of: date) -> DataFrame:
    """Generate one person per ``row_no``. A third are male, and a third of adults are married.

    ``id`` is a random 32-bit integer, not a unique key: large datasets contain many duplicate IDs.
    """
    birth_day = draws.normal("row_no", seed, "birth", BIRTH_DAY_MEAN, BIRTH_DAY_STDDEV)
    random_df = numbered.select(
        draws.uniform_uint32("row_no", seed, "person").alias("id"),
        F.greatest(F.floor(birth_day), F.lit(0)).cast("int").alias("birth_day"),
    )
    region = F.col("id") % REGION_COUNT + FIRST_REGION
    dob = F.date_from_unix_date("birth_day")
    is_married = ((region + F.col("birth_day")) % 3 == 0) & (
        age_in_years(dob, as_of) > ADULT_AGE
    )
    return random_df.select(
        "id",
        region.cast("string").alias("region"),
        dob.alias("date_birth"),
        (F.col("id") % 3 == 1).cast("smallint").alias("gender"),
        is_married.cast("smallint").alias("is_marital"),
    )
