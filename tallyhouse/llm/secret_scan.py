"""Detect credentials in text using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. Postings are stored as 64-document
bitmaps, so intersecting them takes a few bitwise operations, and the regex only runs on the
resulting candidates. Rules with no required trigrams fall back to a full scan. No UDFs are used.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    ``group`` is the capture group containing the secret. It must extend to the end of the match;
    use a lookahead for any trailing context. Secrets shorter than ``min_length`` are dropped. The
    pattern must not match the empty string. The reported span covers only the secret, or the
    entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[bp]-[A-Za-z0-9-]{20,}"),
    SecretRule("google_key", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

SPANS_TYPE = "array<struct<start: int, rule: int, end: int>>"


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build postings: one bitmap (``bits``) per ``trigram`` and ``block`` of 64 document numbers.

    By default all trigrams are indexed, so a persisted index can be reused with any rules. For a
    one-off scan, it is much cheaper to pass only the ``trigrams`` that the rules need.
    """
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all("folded", F.lit("(?=([ -~]{3}))"), 1)
        )
    else:
        checks = [
            F.when(F.col("folded").contains(gram), gram) for gram in sorted(trigrams)
        ]
        doc_trigrams = F.array(*checks).cast("array<string>")
    lowered = _with_bitmap_position(docs).select(
        "block", "bit", F.lower("text").alias("folded")
    )
    postings = lowered.select(
        F.explode(doc_trigrams).alias("trigram"), "block", "bit"
    ).dropna()
    return postings.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bits"))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (the kind, start and end of each secret) per document.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule order, and spans from different rules may overlap. ``index`` is an optional
    :func:`build_index` result for the same documents, and must cover the rules' trigrams.

    Null or empty text yields no spans. Duplicate rows and rows with duplicate or null ids are
    scanned independently. Other columns are ignored.
    """
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    texts = _with_bitmap_position(docs)
    if queries:
        candidates = materialize(_candidates(docs, index, queries), "secret_candidates")
        texts = skew_join(texts, candidates, "block", "left")

    span_arrays = [F.array().cast(SPANS_TYPE)]
    for rule_id, rule in enumerate(rules):
        is_candidate = F.expr(
            f"rule_{rule_id} & bit <> 0" if rule_id in queries else "true"
        )
        has_match = is_candidate & F.col("text").rlike(rule.pattern)
        span_arrays.append(
            F.when(has_match, _find_spans(rule, rule_id)).otherwise(span_arrays[0])
        )

    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    spans = F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _with_bitmap_position(docs: DataFrame) -> DataFrame:
    """Assign each document a bitmap ``block`` and ``bit``. Collisions only add candidates."""
    doc_number = "coalesce(try_cast(doc_id AS bigint), xxhash64(doc_id, text))"
    return docs.select("doc_id", text_or_empty().alias("text")).selectExpr(
        "*",
        f"shiftright({doc_number}, 6) AS block",
        f"shiftleft(1L, int({doc_number} & 63)) AS bit",
    )


def _candidates(
    docs: DataFrame, index: DataFrame | None, queries: dict[int, Query]
) -> DataFrame:
    """Return a bitmap of candidate documents per block and rule, omitting blocks with none."""
    trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    if index is None:
        index = build_index(docs, trigrams)
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
        "postings"
    )
    blocks = (
        index.filter(F.col("trigram").isin(trigrams)).groupBy("block").agg(postings)
    )
    bitmaps = {
        f"rule_{rule_id}": _evaluate_bitmap_query(query)
        for rule_id, query in queries.items()
    }
    return (
        blocks.withColumns(bitmaps)
        .drop("postings")
        .filter(f"{' | '.join(bitmaps)} <> 0")
    )


def _evaluate_bitmap_query(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    operands = sorted(query.parts, key=lambda operand: sorted(trigrams_in(operand)))
    return reduce(
        lambda acc, x: getattr(acc, op)(x), map(_evaluate_bitmap_query, operands)
    )


def _find_spans(rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's spans, computing end offsets as prefix sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def group_lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all("text", pattern, group), F.length)

    segment_lengths = F.zip_with(
        F.split("text", pattern),
        group_lengths(0),
        lambda gap, length: F.length(gap) + length,
    )
    spans = F.zip_with(
        _prefix_sums(segment_lengths),
        group_lengths(0 if rule.whole_match else rule.group),
        lambda end, length: F.struct(end - length, F.lit(rule_id), end),
    )
    nullable_spans = F.zip_with(
        spans.cast(SPANS_TYPE),
        group_lengths(rule.group),
        lambda span, length: F.when(length >= rule.min_length, span),
    )
    return F.filter(nullable_spans, lambda span: span.isNotNull())


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan to avoid copying the array per element."""

    def scan_step(sums: Column, stride: Column) -> Column:
        def add_preceding(value: Column, index: Column) -> Column:
            return value + F.coalesce(F.get(sums, index - stride), F.lit(0))

        return F.when(
            stride < F.size(sums), F.transform(sums, add_preceding)
        ).otherwise(sums)

    return F.aggregate(
        F.expr("transform(sequence(0, 30), n -> shiftleft(1, n))"), values, scan_step
    )
