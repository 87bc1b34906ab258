"""Tests for catalog tables: positional inserts, column defaults and synthetic data generation."""

import statistics
import uuid
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.functions.dates import utc_now
from tallyhouse.jobs.event_table import populate_event_table
from tallyhouse.jobs.register import create_register
from tallyhouse.plans import AS_OF
from tallyhouse.plans.events.tables import event_table_generate
from tallyhouse.plans.persons.tables import person_table_generate
from tallyhouse.sources import generators
from tallyhouse.sources.schemas import LONG, TEXT, schema_of
from tallyhouse.storage import catalog
from tallyhouse.storage.layout import with_file_position
from tallyhouse.storage.scratch import unique_name
from tallyhouse.storage.table import RowCountMismatchError
from tests.support.checks import assert_sorted_files, query_duckdb, collect_tuples
from tests.support.rows import frame

PERSON_COLUMNS = (
    "id int, region int, date_birth timestamp_ntz, gender bigint, is_marital bigint"
)


@pytest.fixture
def name(spark) -> str:
    return f"{catalog.create_scratch_database(spark)}.things"


def assert_evenly_distributed(counts: Counter, groups: int) -> None:
    expected = counts.total() / groups
    assert len(counts) == groups
    assert all(abs(count - expected) <= 5 * expected**0.5 for count in counts.values())


def test_insert_matches_columns_by_position_and_sorts_after_casting(spark, name):
    catalog.create_sorted_table(spark, name, schema_of(size=LONG, label=TEXT), ["size"])
    df = frame(
        spark, "label string, size string", [("10", "a"), ("9", "b"), ("10", "a")]
    )
    catalog.insert(df, name)
    assert collect_tuples(spark.table(name)) == [(9, "b"), (10, "a"), (10, "a")]

    with pytest.raises(ValueError, match="expects 2 columns"):
        catalog.insert(df.select("label"), name)


def test_large_insert_into_new_database_is_sorted_across_files(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table_name = f"{unique_name('new')}.events"
    populate_event_table(spark, table_name, 3000, seed=1)
    rows = with_file_position(spark.table(table_name)).collect()
    assert_sorted_files(rows, "int_col", one_run=True)
    assert len({row.data_file for row in rows}) > 1


def test_missing_load_time_uses_configured_default(spark, name):
    create_register(spark, name, load_time=AS_OF)
    person_df = frame(spark, PERSON_COLUMNS, [(1, 80, datetime(2024, 9, 8), 1, 0)])
    catalog.insert(person_df, name, person_df.columns)
    assert collect_tuples(spark.table(name)) == [
        (1, "80", date(2024, 9, 8), 1, 0, AS_OF)
    ]


def test_missing_load_time_falls_back_to_utc_insert_time(spark, name):
    create_register(spark, name)
    person_df = frame(spark, PERSON_COLUMNS, [(1, 80, datetime(2000, 1, 1), 1, 0)])
    start_time = utc_now()
    catalog.insert(person_df, name, person_df.columns)
    assert start_time <= spark.table(name).first().dt_create <= utc_now()


def test_generated_event_columns_derive_from_random_draws(spark, sample_dir):
    events = with_file_position(event_table_generate(spark, sample_dir)).collect()
    ((count,),) = query_duckdb(sample_dir, "SELECT count(*) FROM event_feed")

    assert sorted(event.row_no for event in events) == list(range(count))
    assert len({event.uuid_col for event in events}) == count
    assert_sorted_files(events, "int_col", one_run=True)
    assert_evenly_distributed(Counter(event.draw >> 28 for event in events), groups=16)
    for event in events:
        bucket_index = sum(
            event.draw / 500_000 > bound for bound in (1500, 3000, 4500, 6000, 7300)
        )
        assert event.str_col == "ABCDEF"[bucket_index]
        assert event.int_col == event.draw % 999 + 1
        assert event.dt_col == AS_OF - timedelta(seconds=event.draw // 1000)
        assert event.uuid_col == str(uuid.UUID(event.uuid_col, version=4))


def test_generated_person_columns_derive_from_random_draws(spark, sample_dir):
    persons = with_file_position(person_table_generate(spark, sample_dir)).collect()
    epoch_days = [(person.date_birth - date(1970, 1, 1)).days for person in persons]
    tolerance = 5 * 1700 / len(persons) ** 0.5

    assert [(len(persons),)] == query_duckdb(
        sample_dir, "SELECT count(*) FROM person_data"
    )
    assert statistics.mean(epoch_days) == pytest.approx(10_000, abs=tolerance)
    assert statistics.stdev(epoch_days) == pytest.approx(1700, abs=tolerance)
    assert_sorted_files(persons, "date_birth", one_run=True)
    assert_evenly_distributed(Counter(person.region for person in persons), groups=70)
    for person, epoch_day in zip(persons, epoch_days, strict=True):
        region = person.id % 70 + 20
        is_adult = 2025 - person.date_birth.year > 18
        assert 0 <= person.id < 2**32
        assert (person.region, person.dt_create) == (str(region), AS_OF)
        assert person.gender == (person.id % 3 == 1)
        assert person.is_marital == (is_adult and (region + epoch_day) % 3 == 0)


@pytest.mark.parametrize(
    "generate", [generators.generate_events, generators.generate_persons]
)
def test_generated_rows_depend_on_seed_but_not_on_partitioning(spark, generate):
    def generate_rows(seed: int, partitions: int) -> set[tuple]:
        row_numbers_df = spark.range(300, numPartitions=partitions).toDF("row_no")
        return set(collect_tuples(generate(row_numbers_df, seed, AS_OF)))

    assert generate_rows(seed=1, partitions=1) == generate_rows(seed=1, partitions=7)
    assert generate_rows(seed=1, partitions=1).isdisjoint(
        generate_rows(seed=2, partitions=1)
    )


def test_repopulating_table_inserts_only_missing_rows(spark, name):
    for row_count in (0, 20, 20, 30):
        populate_event_table(spark, name, row_count, seed=1)
    assert sorted(event.row_no for event in spark.table(name).collect()) == list(
        range(30)
    )
    with pytest.raises(RowCountMismatchError):
        populate_event_table(spark, name, 10, seed=1)
