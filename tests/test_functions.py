"""Tests for column expressions: exact division, date arithmetic, field parsing and tokenization."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyhouse.functions import dates, words
from tallyhouse.functions.exact import percent, ratio
from tallyhouse.functions.fields import is_invalid_field_sql, parse_field_sql
from tallyhouse.sources.schemas import DATE, DOUBLE, INT, PRICE, TEXT, TIME
from tests.support.checks import collect_tuples
from tests.support.rows import frame


def round_half_up(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


@pytest.mark.parametrize("places", [0, 1, 2, 4, 5])
def test_division_matches_rational_arithmetic(spark, places):
    rng = random.Random(places)

    def random_amount() -> Decimal:
        return (
            Decimal(
                rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.choice([1, 3, 22]))
            )
            / 100
        )

    amounts = [(random_amount(), random_amount()) for _ in range(500)]
    operands_df = frame(spark, "a decimal(30,2), b decimal(30,2)", amounts)
    actual_df = operands_df.select(
        "a", "b", ratio("a", "b", places), percent("a", "b", places)
    )
    for a, b, quotient, percentage in actual_df.collect():
        assert quotient == round_half_up(Fraction(a) / Fraction(b), places)
        assert percentage == round_half_up(100 * Fraction(a) / Fraction(b), places)


def test_division_rounds_once_and_returns_null_for_zero_divisor(spark):
    operands_df = frame(
        spark,
        "a bigint, b bigint",
        [(49_999_999, 10**10), (-1, 200), (1, 0), (None, 1)],
    )
    assert collect_tuples(operands_df.select(ratio("a", "b"))) == [
        (0,),
        (Decimal("-0.01"),),
        (None,),
        (None,),
    ]


def test_division_rejects_too_many_decimal_places():
    with pytest.raises(ValueError, match="places"):
        ratio("a", "b", places=6)


def test_age_counts_year_boundaries(spark):
    birth_dates_df = frame(
        spark, "born date", [(date(2000, 12, 31),), (date(2000, 1, 1),)]
    )
    assert collect_tuples(
        birth_dates_df.select(dates.age_in_years("born", date(2021, 1, 1)))
    ) == [(21,), (21,)]


def test_date_expressions_ignore_midnight_dst_transition(spark):
    timestamps_df = frame(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [(datetime(2024, 9, 7, 23, 59), datetime(2024, 9, 8, 0, 30))],
    )
    actual_df = timestamps_df.select(
        dates.start_of_day("end"),
        dates.days_between("end", "start"),
        dates.month_label(dates.month_start("end")),
        F.expr(dates.timestamp_sql(datetime(2024, 9, 8))),
    )
    assert collect_tuples(actual_df) == [
        (datetime(2024, 9, 8), 1, "2024-09", datetime(2024, 9, 8))
    ]


# The malformed fields are synthetic.
@pytest.mark.parametrize(
    ("data_type", "valid", "malformed"),
    [
        (TEXT, {"": "", ' "a" ': ' "a" ', "\\n": "\\n"}, []),
        (
            INT,
            {"007": 7, "-0": 0, "-2147483648": -(2**31), "0" * 50 + "1": 1},
            ["2147483648", "+1", " 1", "1\n", "1.0", "1e2", "٣", "-"],
        ),
        (
            PRICE,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.004" + "9" * 60: Decimal("1.00"),
                "0" * 60 + "2": Decimal("2.00"),
                "99999999.994": Decimal("99999999.99"),
            },
            ["99999999.995", "1.", ".5", "1,5", "NaN", "9" * 60],
        ),
        (DOUBLE, {"-23.50": -23.5, "3": 3.0}, ["1e3", "Infinity", "9" * 400, "1d"]),
        (DATE, {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024-2-9", "2024"]),
        (
            TIME,
            {"2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30)},
            [
                "2024-09-08",
                "2024-09-08T00:30:00",
                "2024-09-08 24:00:00",
                "2024-09-08 23:59:60",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, valid, malformed):
    expected = {"": None, "\\N": None, **valid, **dict.fromkeys(malformed)}
    fields_df = frame(spark, "field string", zip(expected))
    actual_df = fields_df.selectExpr(
        "field",
        parse_field_sql("field", data_type),
        is_invalid_field_sql("field", data_type),
    )
    assert collect_tuples(actual_df) == [
        (text, value, text in malformed) for text, value in expected.items()
    ]


def test_unsupported_field_type_is_rejected():
    with pytest.raises(TypeError, match="boolean"):
        parse_field_sql("field", BooleanType())


def test_words_and_lines_split_only_on_their_own_delimiters(spark):
    text_df = frame(spark, "text string", [(" a\vb\fc\xa0d\r\n\r\te.\n\rF",)])
    assert collect_tuples(
        text_df.select(words.tokenize_words("text"), words.split_lines("text"))
    ) == [(["a\vb", "c\xa0d", "e.", "F"], [" a\vb\fc\xa0d", "", "\te.", "", "F"])]
