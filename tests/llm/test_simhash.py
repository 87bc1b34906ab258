"""Tests comparing SimHash connected components with a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import plans, simhash
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import SimHashConfig
from tests.llm.support import (
    documents,
    frame,
    edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support.checks import query_duckdb, collect_tuples

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_fingerprints(fingerprints, max_distance=3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def reference_document_clusters(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = group_fingerprints([value for _, value in fingerprints])
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in rows_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def near_copies() -> list[tuple]:
    rng, texts = random.Random(4), []
    for _ in range(8):
        tokens = words(rng, 400)
        for _ in range(10):
            tokens[rng.randrange(400)] = "EDIT"
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents(), (None, texts[0])]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(cell_rows=16),
        SimHashConfig(max_distance=1),
        SimHashConfig(max_distance=5),
    ],
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, configure, settings
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng, fingerprints = random.Random(5), set()
    for centre in (rng.getrandbits(64) for _ in range(6)):
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 6))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    edges = simhash.link_fingerprints(
        frame(spark, zip(fingerprints), "fingerprint long"), settings
    )
    assert reference_connected_components(
        fingerprints, collect_tuples(edges)
    ) == group_fingerprints(fingerprints, settings.max_distance)


@pytest.mark.parametrize("distance", range(8))
def test_any_guaranteed_set_of_shared_bytes_includes_an_anchor(distance):
    masks = [
        mask & UINT64_MASK
        for mask in SimHashConfig(max_distance=distance).anchor_masks()
    ]
    for changed_bytes in combinations(range(8), distance):
        assert any(
            mask & sum(255 << 8 * i for i in changed_bytes) == 0 for mask in masks
        )


def test_links_near_duplicate_cluster_larger_than_cell_size(spark):
    fingerprints = spark.range(2**13).selectExpr(
        "id % 128 + shiftleft(id DIV 128, 30) AS fingerprint"
    )
    roots = connected_components(
        simhash.link_fingerprints(fingerprints, SimHashConfig(cell_rows=128))
    )
    assert collect_tuples(roots.groupBy("root").count()) == [(0, 2**13 - 1)]


def test_links_pair_with_minimum_shared_bytes(spark):
    for distance in (3, 5, 7):
        neighbor = sum(1 << 8 * position for position in range(distance))
        fingerprints = frame(spark, [(0,), (neighbor,)], "fingerprint long")
        edges = simhash.link_fingerprints(
            fingerprints, SimHashConfig(max_distance=distance)
        )
        assert set(collect_tuples(edges)) == {(neighbor, 0)}


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(6).sample(range(100, 400), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    degenerate_edges = [(7, 7), (None, 100), edges[0]]
    actual = dict(
        collect_tuples(
            connected_components(
                frame(spark, edges + degenerate_edges, "a long, b long")
            )
        )
    )
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_assigns_fingerprint_and_component_to_every_row(spark):
    rows = near_copies()
    actual = collect_tuples(
        simhash.find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    unsigned = [
        (doc_id, value & UINT64_MASK, component) for doc_id, value, component in actual
    ]
    assert Counter(unsigned) == Counter(reference_document_clusters(rows))


def test_deduplication_keeps_one_row_per_component(spark):
    rows = near_copies()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    components = zip(rows, reference_document_clusters(rows), strict=True)
    expected = {
        row for row, (doc_id, _, component) in components if doc_id == component
    }
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_sample_corpus_matches_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = reference_document_clusters(
        query_duckdb(data_dir, "SELECT doc_id, text FROM documents")
    )
    actual = collect_tuples(plans.near_copy_components(spark, data_dir))
    assert sorted(actual) == sorted((i, f"{value:016x}", c) for i, value, c in expected)
