"""Tests for the ordinal regression quality model, using synthetic grades and held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import plans, quality
from tests.llm.support import (
    documents,
    frame,
    edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support.checks import query_duckdb, collect_tuples

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = [1, 2, 3, 5]


def generate_graded_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, grade) pairs where lower grades have more uppercase words ending in ``!!``."""
    rng, samples = random.Random(seed), []
    for level in rng.choices(range(4), k=count):
        uppercase_count = 45 - 15 * level
        tokens = [f"{word.upper()}!!" for word in words(rng, uppercase_count)] + words(
            rng, 50 - uppercase_count
        )
        samples.append((" ".join(tokens), GRADES[level]))
    return samples


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*generate_graded_texts(1, 800), strict=True)
    ratings = [*enumerate(grades), (0, grades[0]), (None, 1), (9003, None), (12345, 9)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_documents()])
    )
    ratings_df = with_conflicting_columns(frame(spark, ratings, RATINGS_SCHEMA))
    return quality.fit_quality_model(docs, ratings_df, penalty=0.05)


def test_predicts_grades_for_unseen_texts(spark, model):
    texts, grades = zip(*generate_graded_texts(2, 200), strict=True)
    rows = sorted(
        model.apply(documents(spark, enumerate(texts)), min_grade=3).collect()
    )
    assert model.grades == GRADES and (np.diff(model.thresholds) > 0).all()
    assert np.abs(np.array([row.expected_grade for row in rows]) - grades).mean() < 0.2
    assert [row.keep for row in rows] == [grade >= 3 for grade in grades]


def test_tail_probabilities_are_non_increasing_and_sum_to_expected_grade(spark, model):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    results = [model.apply(docs, min_grade=grade).collect() for grade in range(1, 7)]
    tail_probs = np.array([[row.tail_probability for row in rows] for rows in results])
    assert (
        (tail_probs[0] == 1).all()
        and (tail_probs[-1] == 0).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
    )
    assert np.allclose(
        tail_probs.sum(axis=0), [row.expected_grade for row in results[0]]
    )
    assert Counter(row[:-3] for row in results[0]) == Counter(collect_tuples(docs))


def test_uninformative_texts_fall_back_to_prior_distribution(spark):
    docs = documents(spark, [(doc_id, None) for doc_id in range(100)])
    ratings_df = frame(spark, enumerate([0] * 20 + [1] * 30 + [2] * 50), RATINGS_SCHEMA)
    row = quality.fit_quality_model(docs, ratings_df).apply(docs, min_grade=1).first()
    assert (row.tail_probability, row.expected_grade) == pytest.approx(
        (0.8, 1.3), abs=1e-3
    )


@pytest.mark.parametrize(("ratings", "grade"), [([], 0), ([(9000, 4), (9001, 4)], 4)])
def test_prediction_is_constant_with_fewer_than_two_distinct_grades(
    spark, ratings, grade
):
    docs = documents(spark, edge_case_documents())
    fitted_model = quality.fit_quality_model(
        docs, frame(spark, ratings, RATINGS_SCHEMA)
    )
    graded_df = fitted_model.apply(docs, min_grade=1)
    assert set(collect_tuples(graded_df.select("expected_grade", "keep"))) == {
        (grade, grade >= 1)
    }


def test_error_rates_on_held_out_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    predictions = dict(
        collect_tuples(plans.quality_grades(spark, data_dir).select("doc_id", "keep"))
    )
    labels = query_duckdb(data_dir, "SELECT doc_id, quality FROM labels")
    held_out = [row for row in labels if zlib.crc32(str(row.doc_id).encode()) % 4 == 2]
    confusion_matrix = Counter(
        (label, predictions[doc_id]) for doc_id, label in held_out
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
