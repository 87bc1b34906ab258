"""Text quality scoring with ordinal regression trained on labelled examples.

This is a cumulative logit model (McCullagh, "Regression Models for Ordinal Data", 1980). A single
weight vector over hashed text features produces a score, and ordered thresholds convert it into
grade probabilities: ``P(grade > j) = sigmoid(score - threshold[j])``.
"""

import math
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    map_texts,
    sanitized_text,
    split_tokens,
    iter_text_slices,
)
from tallyhouse.llm.corpus import sample_labelled_documents, unique_column_name
from tallyhouse.storage.scratch import TemporaryFolder, materialize_in

HASH_BITS = 17
NUM_FEATURES = 2**HASH_BITS

# Token shapes: collapse each run of uppercase letters, other letters or digits to one character.
SHAPE_PATTERNS = {r"\p{Lu}+": "X", r"[\p{Ll}\p{Lo}\pM]+": "x", r"\pN+": "9"}

# Odd multiplier for Fibonacci hashing (2**64 divided by the golden ratio).
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

EXAMPLES_PER_TASK = 4000
LBFGS_HISTORY_SIZE = 10
RELATIVE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with shared weights and increasing thresholds between ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[int]

    def apply(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        ``tail_probability`` is ``P(grade >= min_grade)``, and ``keep`` is true if it reaches
        ``min_probability``. Null text is scored as an empty string. Every row is returned, and
        existing columns with these names are overwritten.
        """
        weights = self.weights
        score_col = unique_column_name(docs, "score")

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(_extract_features(texts).times(weights, len(texts)))

        # P(grade >= g) for each grade g; this is always 1 for the lowest grade.
        threshold_probs = [
            1 / (1 + F.exp(threshold - F.col(score_col)))
            for threshold in self.thresholds.tolist()
        ]
        tail_probs = [F.lit(1.0), *threshold_probs]
        expectation_terms = zip(
            np.diff(self.grades, prepend=0).tolist(), tail_probs, strict=True
        )
        tail_probability = [*tail_probs, F.lit(0.0)][
            np.searchsorted(self.grades, min_grade)
        ]
        columns = {
            "expected_grade": sum(
                increment * prob for increment, prob in expectation_terms
            ),
            "tail_probability": tail_probability,
            "keep": tail_probability >= min_probability,
        }
        return (
            docs.withColumn(score_col, map_texts(score_texts, "double"))
            .withColumns(columns)
            .drop(score_col)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 24_000,
    penalty: float = 1.0,
    max_iter: int = 40,
) -> QualityModel:
    """Fit the integer ``grade`` in ``labels`` by maximum likelihood with an L2 ``penalty``.

    Trains on the full text of at most ``max_examples`` labelled documents. Features are
    materialized once; each L-BFGS iteration is then one Spark job that returns a gradient per
    task. Null grades are skipped. With only one grade, or none (treated as 0), the model predicts
    that grade for every text.
    """
    sample = sample_labelled_documents(docs, labels, "grade", max_examples)
    examples = sample.select("label", sanitized_text().alias("text"))
    with TemporaryFolder(docs.sparkSession, "rated_features") as temp_dir:
        block_schema = "grades array<int>, rows binary, columns binary, values binary"
        blocks = materialize_in(
            examples.mapInArrow(_build_feature_blocks, block_schema), temp_dir
        )
        grade_counts = dict(
            sorted(blocks.select(F.explode("grades")).groupBy("col").count().collect())
        )
        grades = list(grade_counts) or [0]
        num_examples = sum(grade_counts.values())
        if len(grades) == 1:
            return QualityModel(np.zeros(NUM_FEATURES), np.zeros(0), grades)

        blocks = blocks.coalesce(math.ceil(num_examples / EXAMPLES_PER_TASK))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _total_loss(blocks, grades, parameters)
            weights = parameters[:NUM_FEATURES]
            gradient[:NUM_FEATURES] += penalty * weights
            return loss + penalty / 2 * weights @ weights, gradient

        # Initialize with zero weights and thresholds that reproduce the label distribution.
        cumulative_counts = np.cumsum(list(grade_counts.values()))[:-1]
        thresholds = np.log(cumulative_counts / (num_examples - cumulative_counts))
        initial_parameters = np.concatenate(
            [np.zeros(NUM_FEATURES), thresholds[:1], np.log(np.diff(thresholds))]
        )
        fitted_parameters = _minimise_lbfgs(objective, initial_parameters, max_iter)
    return QualityModel(
        fitted_parameters[:NUM_FEATURES], _decode_thresholds(fitted_parameters), grades
    )


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], NUM_FEATURES)


def _extract_features(texts: pa.Array) -> _SparseMatrix:
    """Build the hashed feature matrix for a batch of texts.

    Words, token shapes and consecutive repeats are weighted by the square root of their relative
    frequency. Text length and feature diversity are bucketed and one-hot encoded.
    """
    tokens, token_ids = split_tokens(texts)
    shapes = tokens
    for pattern, replacement in SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    lengths = token_ids.lengths()
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    text_token_keys = text_indices * len(tokens) + token_ids.values
    feature_groups = [
        _hash_feature_indices(1, _crc32_hashes(pc.utf8_lower(tokens)))[
            token_ids.values
        ],
        _hash_feature_indices(2, _crc32_hashes(shapes))[token_ids.values],
        _hash_feature_indices(3, np.diff(text_token_keys, prepend=-1) == 0),
    ]
    flat_indices = np.concatenate(
        [text_indices * NUM_FEATURES + columns for columns in feature_groups]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, NUM_FEATURES)
    frequencies = counts / lengths[rows]

    all_rows = np.arange(len(texts))
    log_lengths = np.log2(lengths + 1)
    diversity = np.bincount(rows, minlength=len(texts)) / (lengths + 1)
    return _SparseMatrix(
        np.concatenate([rows, all_rows, all_rows], dtype=np.int32),
        np.concatenate(
            [
                columns,
                _hash_feature_indices(4, log_lengths),
                _hash_feature_indices(5, 10 * diversity),
            ],
            dtype=np.int32,
        ),
        np.concatenate(
            [np.sqrt(frequencies), np.ones(2 * len(texts))], dtype=np.float32
        ),
    )


def _crc32_hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, encoded), np.uint64, len(encoded))


def _hash_feature_indices(namespace: int, keys: np.ndarray) -> np.ndarray:
    hashes = (keys.astype(np.uint64) + (namespace << 32)) * HASH_MULTIPLIER
    return (hashes >> (64 - HASH_BITS)).astype(np.int64)


def _build_feature_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice of examples, storing its matrix as raw bytes for cheap reloading."""
    for batch in batches:
        grades, texts = batch.columns
        for text_slice in iter_text_slices(texts):
            arrays = _extract_features(texts[text_slice])._asdict().items()
            block_grades = pa.array(
                [grades[text_slice].to_numpy()], pa.list_(pa.int32())
            )
            yield pa.record_batch(
                {"grades": block_grades} | {name: [a.tobytes()] for name, a in arrays}
            )


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Recover the thresholds, whose gaps are fitted in log space to keep them ordered."""
    return np.cumsum(
        [parameters[NUM_FEATURES], *np.exp(parameters[NUM_FEATURES + 1 :])]
    )


def _total_loss(
    blocks: DataFrame, grades: list[int], parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood over all examples, and its gradient."""
    broadcast_parameters = blocks.sparkSession.sparkContext.broadcast(parameters)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(broadcast_parameters.value))
        for block in (block for batch in batches for block in batch.to_pylist()):
            features = _SparseMatrix(
                np.frombuffer(block["rows"], np.int32),
                np.frombuffer(block["columns"], np.int32),
                np.frombuffer(block["values"], np.float32),
            )
            sums += _block_loss(
                features,
                np.searchsorted(grades, block["grades"]),
                broadcast_parameters.value,
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = blocks.mapInArrow(aggregate_partition, "sums binary").collect()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums)
    broadcast_parameters.destroy()
    return sums[0], sums[1:]


def _block_loss(
    features: _SparseMatrix, grade_indices: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return one block's loss followed by its gradient, in a single array."""
    thresholds = np.array([-np.inf, *_decode_thresholds(parameters), np.inf])
    scores = features.times(parameters[:NUM_FEATURES], len(grade_indices))
    lower = thresholds[grade_indices] - scores
    upper = thresholds[grade_indices + 1] - scores
    # -log(sigmoid(upper) - sigmoid(lower)), factored to avoid catastrophic cancellation.
    losses = (
        np.logaddexp(0, -upper)
        + np.logaddexp(0, lower)
        - np.log(-np.expm1(lower - upper))
    )
    gap_term = 1 / np.expm1(upper - lower)
    grad_lower = np.exp(-np.logaddexp(0, -lower)) + gap_term
    grad_upper = -np.exp(-np.logaddexp(0, upper)) - gap_term

    grad_thresholds = np.bincount(
        grade_indices, grad_lower, len(thresholds)
    ) + np.bincount(grade_indices + 1, grad_upper, len(thresholds))
    grad_gaps = np.cumsum(grad_thresholds[-2:0:-1])[::-1] * [
        1,
        *np.exp(parameters[NUM_FEATURES + 1 :]),
    ]
    return np.concatenate(
        [[losses.sum()], features.transposed_times(-grad_lower - grad_upper), grad_gaps]
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, backtracking by a factor of 4 on a higher or NaN loss."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(parameters)
    step = -gradient / max(np.linalg.norm(gradient), 1)
    for _ in range(max_iter):
        new_loss, new_gradient = objective(parameters + step)
        if not new_loss <= loss:
            step /= 4
            continue
        if step @ (grad_delta := new_gradient - gradient) > 0:
            history.append((step, grad_delta))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
        step = -_lbfgs_direction(gradient, history)
        if -step @ gradient <= RELATIVE_TOLERANCE * loss:
            break
    return parameters


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
