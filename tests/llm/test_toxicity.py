"""Tests for the toxicity grammar on single clauses and the fitted lexicon on held-out documents.

The abusive sentences here are synthetic test data.
"""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import plans, toxicity
from tallyhouse.llm.grammar import ABUSE_TRANSDUCERS, Grammar, Role, Token
from tallyhouse.llm.toxicity import TOXICITY_THRESHOLD, Lexicon
from tests.llm.support import (
    documents,
    frame,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.checks import assert_same_rows, query_duckdb

GRAMMAR = Grammar()
LABELS_SCHEMA = "doc_id long, toxic int"


def score(text: str) -> float:
    return toxicity.score_texts(
        pa.array(["you are not", text, "fine"]), Lexicon(), GRAMMAR
    )[1]


@pytest.mark.parametrize(
    "text",
    [
        "You are an IDIOT",
        "We will hurt you.",
        "I'm going to really beat you up",
        "I am not angry, but you are a moron!",
        "They said nothing\nyou loser",
        'You wrote. "Hello" you clown',
        'They said "hello." You are an idiot.',
        'They said "hello" and you are an idiot',
        'A 27" screen and you are still an idiot',
        'An open "quote\nyou idiot\nand" another',
        "No, you are an idiot",
        "I don't care, you moron",
        "I said you are an idiot",
        "We will, one day, hurt you",
    ],
)
def test_abusive_clauses_are_rejected(text):
    assert score(text) >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "You aren’t stupid",
        "I will never hurt you.",
        "Someone called you a loser.",
        'The note read "we will hurt you".',
        'The note read "Go away. You idiot. We will hurt you." and was unsigned.',
        "“Stop! You moron!” shouted the neighbour.",
        "They said, you are an idiot",
        "I heard they called you a loser",
        "This will kill the process.",
        "We will go. Hurt you",
        "Their scummy idiom",
    ],
)
def test_negated_reported_and_unmatched_clauses_pass(text):
    assert score(text) < TOXICITY_THRESHOLD


def test_score_increases_with_target_and_extra_clauses_but_not_extra_words():
    assert score("stupid plan") < score("you stupid") < score("you stupid. you fool")
    assert score("you stupid fool") == score("you stupid")


def test_ambiguous_term_is_flagged_only_when_frequent():
    filler = "and so on. " * 100
    texts = pa.array(
        [filler + suffix for suffix in ("grobl", "grobl. " * 6, "grobl " * 6, "idiot")]
    )
    scores = toxicity.score_texts(texts, Lexicon(stems={"grob": 100}), GRAMMAR)
    assert (scores >= TOXICITY_THRESHOLD).tolist() == [False, True, True, True]


@pytest.mark.parametrize("filler", ["and so on. ", "and so on "])
def test_dense_passage_is_flagged_at_any_position_in_long_text(filler):
    passage = f"grobl {filler * 10}" * 6
    dense_texts = [
        filler * offset + passage + filler * (3000 - offset)
        for offset in (0, 110, 777, 3000)
    ]
    sparse_text = f"grobl {filler * 500}" * 6
    scores = toxicity.score_texts(
        pa.array([*dense_texts, sparse_text]), Lexicon(stems={"grob": 100}), GRAMMAR
    )
    assert (scores >= TOXICITY_THRESHOLD).tolist() == [True, True, True, True, False]


def test_punctuation_does_not_reduce_term_frequency():
    texts = pa.array(
        [filler * 100 + "grobl" for filler in ("and so on ", '"and", so: on. ')]
    )
    plain_score, punctuated_score = toxicity.score_texts(
        texts, Lexicon(stems={"grob": 100}), GRAMMAR
    )
    assert plain_score == punctuated_score > 0


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(12)
    clause_roles = [role for role in Role if role is not Role.BREAK]
    for _ in range(500):
        roles = rng.choices(clause_roles, k=rng.randint(1, 12))
        tokens = [Token(role) for role in roles]
        for state, transition in ABUSE_TRANSDUCERS:
            for i, token in enumerate(tokens):
                state, tokens[i] = transition(state, token)
        assert GRAMMAR.weigh(np.array(roles)).tolist() == [
            token.weight for token in tokens
        ]


def test_drop_toxic_scores_full_text_of_edge_case_rows(spark):
    long_text = random_text(random.Random(1), 60_000)
    toxic_rows = [
        (None, "you idiot"),
        (9005, "you idiot"),
        (1, f"{long_text} you idiot"),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents() + toxic_rows)
    )
    filtered_df = toxicity.drop_toxic(docs, Lexicon())
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        edge_case_documents()
    )


def test_returns_matched_clauses_with_weights(spark):
    rows = [
        (1, "Hello. You IDIOT! Kill the job; you are no fool."),
        *edge_case_documents(),
    ]
    clauses = toxicity.find_matched_clauses(
        with_conflicting_columns(documents(spark, rows)), Lexicon()
    )
    assert_same_rows(
        clauses, [(1, "you idiot !", 0.9), (1, "you are no fool .", 0.135)]
    )


def test_fit_lexicon_learns_new_stems_and_exempts_benign_words(spark):
    rng = random.Random(13)
    clean_texts = [f"{random_text(rng, 30)} take out the trash" for _ in range(60)]
    toxic_texts = [
        f"{random_text(rng, 30)} grobl{random_text(rng, 1)}" for _ in range(10)
    ]
    toxic_texts += [f"bystander {text}" for text in toxic_texts[:4]] + [
        "lone idiot"
    ] * 20
    labels = [*enumerate([0] * len(clean_texts) + [1] * len(toxic_texts))]
    labels += [(None, 1), (9000, 0), (9003, None), (0, 0)]
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(clean_texts + toxic_texts), *edge_case_documents()]
        )
    )
    lexicon = toxicity.fit_lexicon(
        docs, with_conflicting_columns(frame(spark, labels, LABELS_SCHEMA))
    )
    assert list(lexicon.stems) == ["grobl"]
    texts = pa.array(["Groblish!", "not groblish", "your trash"])
    scores = toxicity.score_texts(texts, lexicon, GRAMMAR)
    assert (scores >= TOXICITY_THRESHOLD).tolist() == [True, False, False]
    assert toxicity.fit_lexicon(docs, frame(spark, [], LABELS_SCHEMA)) == Lexicon()


def test_fit_lexicon_learns_insults_that_always_cooccur_with_a_more_frequent_one(spark):
    rng = random.Random(14)
    clean_texts = [random_text(rng, 30) for _ in range(200)]
    doc_frequencies = {"grobl": 30, "snarf": 20, "quimp": 12, "bystander": 3}
    toxic_texts = [
        " ".join(
            [
                random_text(rng, 30),
                *(word for word, doc_count in doc_frequencies.items() if i < doc_count),
            ]
        )
        for i in range(30)
    ]
    labels = frame(
        spark, enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)), LABELS_SCHEMA
    )
    lexicon = toxicity.fit_lexicon(
        documents(spark, enumerate(clean_texts + toxic_texts)), labels
    )
    assert set(lexicon.stems) == {"grobl", "snarf", "quimp"}


def test_f1_score_on_held_out_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    predictions = {
        row.doc_id: row for row in plans.toxicity_scores(spark, data_dir).collect()
    }
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (
            row.score >= TOXICITY_THRESHOLD
        )
    training_labels = plans.read_training_labels(spark, data_dir).collect()
    assert not any(predictions[row.doc_id].held_out for row in training_labels)
    labels = query_duckdb(data_dir, "SELECT doc_id, toxic, quality FROM labels")
    held_out = [row for row in labels if predictions[row.doc_id].held_out]
    true_positives = [
        row for row in held_out if row.toxic and predictions[row.doc_id].predicted
    ]
    misclassified = [
        row for row in held_out if row.toxic != predictions[row.doc_id].predicted
    ]
    assert (
        2 * len(true_positives) / (2 * len(true_positives) + len(misclassified)) >= 0.93
    )
    # Some low-quality documents are labelled toxic but have no abusive words left to detect.
    assert sum(row.quality or not row.toxic for row in misclassified) <= 0.05 * len(
        true_positives
    )
