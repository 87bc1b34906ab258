"""Tests comparing the indexed secret scan with a brute-force regex scan.

All keys, tokens and passwords here are fake test data.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans, secret_scan
from tallyhouse.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretRule
from tallyhouse.llm.trigram_query import MATCH_ALL, AllOf, trigram_query, trigrams_in
from tests.llm.support import documents, edge_case_documents, with_conflicting_columns
from tests.support.checks import query_duckdb, collect_tuples

FRAGMENTS = [
    "PassWord = 'made.up-value_1'",
    'api_key":"0123456789abcdef0123"',
    "token=short",
    "token=secret=abcdefghijkl",
    "secret:token abcdefghijklmnop",
    "AKIA" + "X" * 13,
    "AKIA" + "X" * 14,
    "0123456789abcde",
    "0123456789abcdef",
    "ghp_" + "x" * 36,
    "xoxb-" + "0x" * 12,
    "AIza" + "x" * 35,
    "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 16,
    "-----BEGIN MADE UP PRIVATE KEY-----",
    "ftp://someone:made-up@example.com",
    "😀é İ",
    " ",
    "\n",
]
PATTERNS = [
    *(rule.pattern for rule in BASE_RULES),
    r"ab(cd|ef+g)?hij{2,4}k",
    r"(abc|d.f)+[x-z]Yz",
    r"(?:ab){3,}c*def|gh[ij]{0,2}klm",
    r"a[^b]cde\d[0-2]{3}é(fg|)hi",
]


def reference_spans(text, rules):
    spans = [
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_index,
            match.end(),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(spans))


def assert_spans_match_reference(result_df, rows, rules):
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, reference_spans(text, rules)) for doc_id, text in rows
    )


def holds(condition, text) -> bool:
    if isinstance(condition, str):
        return condition in text.lower()
    combine = all if isinstance(condition, AllOf) else any
    return combine(holds(part, text) for part in condition.parts)


def mixed_rows() -> list[tuple]:
    rng = random.Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 6))) for _ in range(300)]
    return [
        *enumerate(texts + FRAGMENTS, -100),
        (None, FRAGMENTS[0]),
        (9005, FRAGMENTS[1]),
    ]


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert holds(trigram_query(pattern), text)


def test_queries_contain_only_required_trigrams():
    assert trigram_query(r"AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigrams_in(trigram_query(r"x*(abc|DEFG)\d+(hij)?")) == {"abc", "def", "efg"}
    assert not holds(trigram_query(BASE_RULES[0].pattern), "pass the word")
    for pattern in [
        r"[0-9a-f]{16,}",
        r"abc|d",
        r"\p{Lu}abc",
        r"[a-z&&[^b]]cde",
        r"[a[b]]cd",
    ]:
        assert trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize("rules", [DEFAULT_RULES, BASE_RULES[2:], ()])
def test_spans_match_full_scan(spark, rules):
    rows = [*mixed_rows(), *edge_case_documents(), (8000, " ".join(FRAGMENTS * 2000))]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_spans_match_reference(secret_scan.find_secrets(docs, rules), rows, rules)


def test_full_index_supports_new_rules_and_selects_candidates(spark):
    rows = mixed_rows()
    rules = [SecretRule("phrase", r"made.up"), *BASE_RULES[:2]]
    docs = documents(spark, rows)
    index = secret_scan.build_index(docs)
    assert_spans_match_reference(
        secret_scan.find_secrets(docs, rules, index), rows, rules
    )
    index_without_access_keys = index.filter("trigram <> 'kia'")
    assert_spans_match_reference(
        secret_scan.find_secrets(docs, rules, index_without_access_keys),
        rows,
        rules[:2],
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    cases = {
        "😀 Token = 'abcdefghijkl'": (1, 0, 0, "assign:2:23"),
        "password = 'abcdefghijk'": (0, 0, 0, ""),
        "api_key:0123456789abcdef": (1, 0, 1, "assign:0:24,hex:8:24"),
        "AKIAXXXXXXXXXTOKEN=abcdefghijkl": (1, 1, 0, "access:0:18,assign:13:31"),
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_tuples(plans.secret_spans(spark, str(tmp_path)))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_sample_corpus_matches_reference(spark, sample_dir):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"):
        base_spans = reference_spans(text, BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                serialize_spans(reference_spans(text, DEFAULT_RULES)),
            )
        )
    assert sorted(collect_tuples(plans.secret_spans(spark, sample_dir))) == sorted(
        expected
    )
