"""Score text toxicity by matching clauses against a weighted grammar.

A lexicon assigns each word a role, and the grammar in ``grammar.py`` weights matches by context. A
clause takes the weight of its strongest match, and a text's score is the probability that at least
one clause is abusive. Labelled documents are used to learn new terms as word stems, which extends
the grammar to other languages, and to identify terms that also have benign uses.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Ragged,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tallyhouse.llm.corpus import sample_labelled_documents
from tallyhouse.llm.grammar import Grammar, Role
from tallyhouse.operators.joins import deduplicate_with_counts, skew_join, sums
from tallyhouse.storage.scratch import TemporaryFolder, materialize_in

# English cue words by role. Words are split on apostrophes: "I'll" yields "ll", "don't" yields "t".
ENGLISH_CUES = {
    Role.BREAK: ". ! ? ; but however",
    Role.INTENT: "will ll shall gonna going wanna want hope should",
    Role.HARM: "kill murder hurt beat stab shoot strangle punch burn destroy kills hurts",
    Role.TARGET: "you your yours yourself yourselves u ur",
    Role.NEGATION: "not t no never nobody neither nor hardly",
    Role.REPORT: "said says told tells wrote writes called calls calling claimed shouted quoted",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", : – —",
    Role.SPEAKER: "i we",
}
ENGLISH_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag stupid trash worthless"
)
LINE_END = "¶"
MARKS = '.!?;,:–—"“”„«»' + LINE_END

TOXICITY_THRESHOLD = 0.3

# Weight of a direct, targeted insult or threat.
MATCH_WEIGHT = 0.9

# Calibrated so that an untargeted term occurring once per spacing words scores near the threshold.
SPACING_FACTOR = 0.6

# Smoothing added to each word count, since one occurrence in a short text is a noisy rate estimate.
PADDING_WORDS = 100

# Size and stride, in words, of the sliding windows that long texts are also scored over.
WINDOW_WORDS, WINDOW_STRIDE = 400, 100

SHORTEST_STEM, LONGEST_STEM = 4, 10

# Spacings are log-bucketed by this ratio. Learned stems extrapolate to twice the largest observed.
SPACING_STEP = 2**0.25
UNSEEN_STEPS = 8

# Approximate family-wise error rate: the probability of learning any additional stem by chance.
CHANCE_LEVEL = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Cue words by role, plus insult ``words`` and ``stems`` mapped to their spacings.

    A term flags a text as abusive when it occurs at least roughly once per *spacing* words, either
    in the full text or in any window. Terms with no benign use have infinite spacing, so a single
    occurrence is enough regardless of text length.
    """

    cues: Mapping[Role, str] = field(default_factory=ENGLISH_CUES.copy)
    words: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(ENGLISH_INSULTS.split(), math.inf)
    )
    stems: Mapping[str, float] = field(default_factory=dict)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the role and spacing of each word. Cue words are never treated as insults."""
        spacings = _values_of(words, self.words)
        for length in sorted(set(map(len, self.stems)), reverse=True):
            stem_spacings = _values_of(
                pc.utf8_slice_codeunits(words, 0, length), self.stems
            )
            spacings = np.where(spacings > 0, spacings, stem_spacings)
        cues = {
            word: role
            for role, cue_words in self.cues.items()
            for word in cue_words.split()
        }
        roles = _values_of(words, cues).astype(np.int8)
        roles[(roles == Role.OTHER) & (spacings > 0)] = Role.INSULT
        return roles, np.where(roles == Role.INSULT, spacings, math.inf)


def toxicity_score(lexicon: Lexicon) -> Column:
    """Score the ``text`` column from 0 to 1. Null, empty and unmatched texts score 0."""
    grammar = Grammar()
    return map_texts(
        lambda texts: pa.array(score_texts(texts, lexicon, grammar)), "double"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, unchanged. Each row is scored independently."""
    return docs.filter(toxicity_score(lexicon) < threshold)


def find_matched_clauses(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Explain scores by returning ``doc_id``, ``clause`` and ``weight`` per matched clause."""
    grammar = Grammar()

    def extract_clauses(texts: pa.Array) -> pa.Array:
        clauses = _score_clauses(texts, lexicon, grammar)
        clause_texts = pc.binary_join(clauses.words, pa.scalar(" ", texts.type))
        clause_texts = pc.utf8_rtrim(clause_texts, f" {LINE_END}")
        entries = pa.StructArray.from_arrays(
            [clause_texts, clauses.weights], ["clause", "weight"]
        )
        offsets = np.searchsorted(clauses.texts, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, entries)

    clauses_col = map_texts(
        extract_clauses, "array<struct<clause: string, weight: double>>"
    )
    return docs.select("doc_id", F.inline(clauses_col)).filter("weight > 0")


def score_texts(texts: pa.Array, lexicon: Lexicon, grammar: Grammar) -> np.ndarray:
    """Return each text's score: the maximum over the full text and its sliding windows."""
    return _score_clauses(texts, lexicon, grammar).scores


class _Clauses(NamedTuple):
    """The text index, words and maximum weight across windows for each clause.

    ``scores`` has one entry per text rather than per clause.
    """

    texts: np.ndarray
    words: pa.ListArray
    weights: np.ndarray
    scores: np.ndarray


def _score_clauses(texts: pa.Array, lexicon: Lexicon, grammar: Grammar) -> _Clauses:
    """Apply the grammar to clauses that contain an insult or a violent word."""
    newline = pa.scalar("\n", texts.type)
    empty = pa.scalar("", texts.type)
    terminated = pc.binary_join_element_wise(texts, newline, empty)
    words, codes = split_words(
        pc.replace_substring(terminated, "\n", f" {LINE_END} "), MARKS
    )
    word_roles, spacings = lexicon.look_up(words)
    line_end_code = words.index(LINE_END).as_py()
    word_roles[line_end_code] = Role.BREAK
    roles = word_roles[codes.values]
    _mask_breaks_in_quotes(roles, np.flatnonzero(codes.values == line_end_code))

    clauses = Ragged(roles, np.append(0, np.flatnonzero(roles == Role.BREAK) + 1))
    triggers = np.flatnonzero((roles == Role.INSULT) | (roles == Role.HARM))
    candidates = np.unique(clauses.owners(triggers))
    starts = clauses.offsets[candidates]
    lengths = clauses.lengths()[candidates]
    positions = concat_ranges(starts, lengths)

    is_punct = _values_of(words, dict.fromkeys(MARKS, 1)) > 0
    punct_positions = np.flatnonzero(is_punct[codes.values])
    word_offsets = codes.offsets - np.searchsorted(punct_positions, codes.offsets)
    weights = MATCH_WEIGHT * grammar.weigh(roles[positions])
    matches = positions[weights > 0]
    weights = weights[weights > 0]
    text_ids = codes.owners(matches)
    clause_ids = np.searchsorted(candidates, clauses.owners(matches))
    word_indices = (
        matches - np.searchsorted(punct_positions, matches) - word_offsets[text_ids]
    )
    scaled_spacings = SPACING_FACTOR * spacings[codes.values[matches]]

    clause_weights = np.zeros(len(candidates))
    scores = np.zeros(len(texts))
    for window_ids, window_sizes in _iter_windows(
        word_indices, np.diff(word_offsets)[text_ids]
    ):
        normalized = weights * np.minimum(
            scaled_spacings / (window_sizes + PADDING_WORDS), 1
        )
        # Sum length-normalized weights per clause, capped at the clause's highest raw weight.
        clause_runs = _run_starts(clause_ids, window_ids)
        capped = np.minimum(
            np.add.reduceat(normalized, clause_runs),
            np.maximum.reduceat(weights, clause_runs),
        )
        np.maximum.at(clause_weights, clause_ids[clause_runs], capped)
        text_runs = _run_starts(text_ids[clause_runs], window_ids[clause_runs])
        np.maximum.at(
            scores,
            text_ids[clause_runs[text_runs]],
            1 - np.multiply.reduceat(1 - capped, text_runs),
        )
    clause_words = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), words.take(codes.values[positions])
    )
    return _Clauses(codes.owners(starts), clause_words, clause_weights, scores)


def _iter_windows(
    word_indices: np.ndarray, text_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each word's window id and window size, for the full text and then each window shift.

    ``word_indices`` are positions within texts of ``text_lengths`` words. Partial windows at text
    boundaries count as full-size, so the start and end are scored like the rest of the text.
    """
    yield np.zeros_like(word_indices), text_lengths
    for shift in range(0, WINDOW_WORDS, WINDOW_STRIDE):
        yield (word_indices + shift) // WINDOW_WORDS, np.minimum(
            text_lengths, WINDOW_WORDS
        )


def _run_starts(group_ids: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal (group id, window id) pairs."""
    return np.flatnonzero(
        np.diff(group_ids, prepend=-1) | np.diff(window_ids, prepend=-1)
    )


def _mask_breaks_in_quotes(roles: np.ndarray, line_ends: np.ndarray) -> None:
    """Replace quoted breaks with pauses, in place, so that each quotation stays in one clause.

    Quotation marks are paired within each line. Unmatched marks are ignored.
    """
    quotes = np.flatnonzero(roles == Role.QUOTE)
    end_offsets = np.searchsorted(quotes, line_ends)
    unmatched = end_offsets[np.diff(end_offsets, prepend=0) % 2 == 1] - 1
    roles[quotes[unmatched]] = Role.OTHER
    opening, closing = np.delete(quotes, unmatched).reshape(-1, 2).T
    quoted = concat_ranges(opening, closing - opening)
    roles[quoted[roles[quoted] == Role.BREAK]] = Role.PAUSE


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples: int = 20_000,
    min_documents: int = 2,
    max_stems: int = 200_000,
) -> Lexicon:
    """Fit a lexicon on at most ``max_examples`` documents with a ``toxic`` label of 0 or 1.

    Each term gets the spacing that best separates the toxic and clean examples containing it. A
    seed word is only refitted if it occurs in at least ``min_documents`` clean examples.

    Each toxic example without a seed word then votes for its most discriminative stem, and stems
    with votes from at least ``min_documents`` distinct texts are learned. Voting repeats on the
    remaining stems until none has a statistically significant margin, which excludes words that
    co-occur with abuse only by chance.

    Null labels are skipped; with no labels, the seed lexicon is unchanged. ``max_stems`` limits the
    vocabulary to the stems with the highest document frequency in toxic examples. The vocabulary is
    broadcast to filter the clean examples.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_examples)
    texts = sample.groupBy("text").agg(
        F.expr("min(doc_id) doc_id"), F.expr("max(label) toxic")
    )
    word_counts = map_texts(_word_counts, "map<string, long>").alias("counts")
    with TemporaryFolder(docs.sparkSession, "labelled_words") as temp_dir:
        examples = materialize_in(
            texts.select("doc_id", "toxic", word_counts), temp_dir
        )
        seed_words = F.lit(list(seed.words)).cast("array<string>")
        features = examples.repartition("doc_id").select(
            "*",
            F.expr(
                "aggregate(map_values(counts), 0L, (total, uses) -> total + uses) AS words"
            ),
            F.arrays_overlap(F.map_keys("counts"), seed_words).alias("has_seed"),
        )
        term_counts = features.select(
            "*", F.explode("counts").alias("term", "uses")
        ).drop("counts")
        fitted = _best_spacings(
            term_counts.filter(F.array_contains(seed_words, F.col("term"))), math.inf
        )
        ambiguous = fitted.filter(F.col("clean") >= min_documents)
        word_spacings = dict(ambiguous.select("term", "spacing").collect())
        toxic_prior = examples.agg(
            F.expr("(count_if(toxic = 1) + 1) / (count(*) + 2)")
        ).first()[0]
        residual_counts = term_counts.filter("toxic = 0 OR NOT has_seed")
        stem_spacings = _fit_stems(
            residual_counts, toxic_prior, min_documents, max_stems
        )
    return replace(
        seed,
        words={**seed.words, **word_spacings},
        stems={**seed.stems, **stem_spacings},
    )


def _fit_stems(
    term_counts: DataFrame, toxic_prior: float, min_documents: int, max_stems: int
) -> dict[str, float]:
    """Learn up to ``max_stems`` stems and return them with their spacings."""
    lengths = f"sequence({SHORTEST_STEM}, least(length(term), {LONGEST_STEM}))"
    stems = (
        term_counts.filter(F.length("term") >= SHORTEST_STEM)
        .withColumn("length", F.explode(F.expr(lengths)))
        .withColumn("term", F.left("term", "length"))
    )

    def sum_by_doc(df: DataFrame) -> DataFrame:
        return df.groupBy("doc_id", "toxic", "words", "term").agg(*sums("uses"))

    toxic = sum_by_doc(stems.filter("toxic = 1"))
    doc_freqs = deduplicate_with_counts(toxic, "term", name="examples").filter(
        F.col("examples") >= min_documents
    )
    vocabulary = doc_freqs.orderBy(F.desc("examples"), "term").limit(max_stems)
    clean = sum_by_doc(
        stems.filter("toxic = 0").join(F.broadcast(vocabulary), "term", "left_semi")
    )
    predictive = _best_spacings(toxic.union(clean), UNSEEN_STEPS).filter(
        f"margin >= {min_documents}"
    )
    with TemporaryFolder(term_counts.sparkSession, "offered_stems") as temp_dir:
        candidates = materialize_in(skew_join(toxic, predictive, "term"), temp_dir)
        # The probability that a stem's first m examples are all toxic by chance is toxic_prior ** m.
        min_margin = math.log(CHANCE_LEVEL / max(vocabulary.count(), 1), toxic_prior)
        significant = candidates.filter(F.col("margin") >= min_margin)
        selected = learned = _select_stems(candidates, min_documents)
        # Later stems are inferred from the examples of earlier ones, so cap their spacing to match.
        max_spacing = max(learned.values(), default=0)
        while selected:
            remaining = significant.filter(
                ~F.exists(F.lit(list(learned)), _overlaps_stem)
            )
            selected = _select_stems(remaining, min_documents)
            learned |= {
                stem: min(spacing, max_spacing) for stem, spacing in selected.items()
            }
    return learned


def _overlaps_stem(stem: Column) -> Column:
    """Check whether ``term`` is a prefix of ``stem`` or vice versa."""
    return F.col("term").startswith(stem) | stem.startswith(F.col("term"))


def _select_stems(candidates: DataFrame, min_documents: int) -> dict[str, float]:
    """Return the stems ranked first in at least ``min_documents`` examples, with their spacings."""
    top_stems = candidates.groupBy("doc_id").agg(
        F.expr("max(struct(margin, excess, term, spacing)) best")
    )
    votes = top_stems.groupBy("best.term", "best.spacing").count()
    return dict(votes.filter(F.col("count") >= min_documents).drop("count").collect())


def _best_spacings(term_counts: DataFrame, unseen_steps: float) -> DataFrame:
    """Find the ``spacing`` cutoff that maximizes ``margin`` for each ``term``.

    ``margin`` is the number of toxic minus clean examples within the cutoff, and ``excess`` is the
    number of toxic minus clean occurrences across all examples. The cutoff lies halfway to the next
    example's spacing bucket, which is assumed to be ``unseen_steps`` away if there is none.
    """
    bucket = F.expr(
        f"floor(log({SPACING_STEP}, (words + {PADDING_WORDS}) / uses)) AS step"
    )
    bucket_stats = term_counts.groupBy("term", bucket).agg(
        F.expr("sum(2 * toxic - 1) AS lead"),
        F.expr("sum(uses * (2 * toxic - 1)) AS excess"),
        F.expr("sum(1 - toxic) AS clean"),
    )
    window_spec = "OVER (PARTITION BY term ORDER BY step)"
    next_bucket = f"coalesce(lead(step) {window_spec}, step + double('{unseen_steps}'))"
    cutoffs = bucket_stats.selectExpr(
        "*",
        f"sum(lead) {window_spec} AS margin",
        f"power({SPACING_STEP}, (step + 1 + {next_bucket}) / 2) AS spacing",
    )
    best_cutoff = F.expr("max(struct(margin, spacing)) AS cut")
    term_stats = cutoffs.groupBy("term").agg(best_cutoff, *sums("excess", "clean"))
    spacing = "if(cut.margin > 0, cut.spacing, 0) AS spacing"
    return term_stats.selectExpr("term", "excess", "clean", "cut.margin", spacing)


def _word_counts(texts: pa.Array) -> pa.Array:
    words, codes = split_words(texts)
    text_ids = np.repeat(np.arange(len(texts)), codes.lengths())
    pair_keys, counts = np.unique(
        text_ids * len(words) + codes.values, return_counts=True
    )
    offsets = np.searchsorted(pair_keys, np.arange(len(texts) + 1) * len(words))
    return pa.MapArray.from_arrays(offsets, words.take(pair_keys % len(words)), counts)


def _values_of(words: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
    """Look up each word in ``mapping``, defaulting to 0."""
    indices = pc.index_in(
        words, value_set=pa.array(list(mapping), words.type)
    ).fill_null(-1)
    return np.array([*mapping.values(), 0])[indices.to_numpy()]
