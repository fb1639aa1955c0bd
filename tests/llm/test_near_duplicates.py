"""Tests that near-duplicate classes match an all-pairs comparison, however LSH buckets are split."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm import near_duplicates
from ratewright.llm.components import connected_components
from ratewright.llm.kernels.probminhash import (
    extract_shingles,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from ratewright.llm.near_duplicates import (
    MinHashParams,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def counted_shingles(text, size=5):
    words = text.split()
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(p, q):
    intersection = p.keys() & q.keys()
    union = p.keys() | q.keys()
    weight_pair_counts = Counter((p[i], q[i]) for i in intersection)
    return sum(
        n / sum(max(p[j] / a, q[j] / b) for j in union)
        for (a, b), n in weight_pair_counts.items()
    )


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(map(labels.get, edge))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return sorted(labels.items())


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1, "south")
    return " ".join(words)


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(0)
    return [
        " ".join(rng.choices("abcd", [9, 5, 2, 1], k=n)) for n in (1, 2, 9, 40, 41, 300)
    ]


def test_similarity_matches_reference_and_respects_upper_bound(repetitive):
    shingles = extract_shingles(pa.array(repetitive), 2)
    indices = np.arange(len(repetitive))
    bounds = similarity_upper_bounds(shingles, indices, indices)
    for a, b in combinations(indices, 2):
        expected = probability_jaccard(
            *(counted_shingles(repetitive[n], 2) for n in (a, b))
        )
        assert similarity(shingles, a, b) == pytest.approx(expected)
        assert bounds[a, b] >= expected - 1e-6


def test_signature_collision_rate_approximates_weighted_similarity(repetitive):
    shingles = extract_shingles(pa.array(repetitive), 2)
    signatures = compute_signatures(shingles, 8000)
    for a, b in combinations(range(len(repetitive)), 2):
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            similarity(shingles, a, b), abs=0.025
        )
    assert (
        compute_signatures(extract_shingles(pa.array(repetitive[3:4]), 2), 8000)
        == signatures[3]
    ).all()


def test_connected_components_handles_chains_hubs_and_self_loops(
    spark, large_table_plans
):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(400, 500)]
        + [(-5, -5)]
    )
    edges += [(rng.randrange(200, 390), rng.randrange(200, 390)) for _ in range(120)]
    edges_df = make_df(spark, edges, "source bigint, target bigint").repartition(12)
    nodes = {node for edge in edges for node in edge}
    assert collect_sorted(connected_components(edges_df)) == brute_force_components(
        nodes, edges
    )


@pytest.mark.parametrize("split", [False, True])
def test_duplicate_classes_match_all_pairs_comparison(spark, request, split):
    rng = random.Random(1)
    texts = [generate_text(rng, 150) for _ in range(12)]
    texts += [
        apply_random_edits(rng, texts[0], rng.randint(1, 5)) for _ in range(30)
    ] + [texts[1]] * 25
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    shingle_counts = list(map(counted_shingles, texts))
    ids = range(len(texts))
    pairs = combinations(ids, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    if split:
        request.getfixturevalue("large_table_plans")
    params = MinHashParams(block_bytes=10_000) if split else MinHashParams()
    classes = assign_duplicate_classes(make_documents(spark, texts), params)
    assert collect_sorted(classes) == brute_force_components(ids, edges)


def test_shared_passage_triggers_no_cross_block_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = near_duplicates._verify
    tile_row_counts = []
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 30)}" for _ in range(200)]

    def verify_spy(tiles, params):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, params)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    classes = assign_duplicate_classes(
        make_documents(spark, texts), MinHashParams(block_bytes=50_000)
    )
    assert collect_sorted(classes) == [(n, n) for n in range(200)]
    assert tile_row_counts[0] > 200 and tile_row_counts[1] == 0


def test_deduplication_handles_edge_cases_and_threshold_boundary(spark):
    prefix = "a b c d e f g h i j k l"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?"),
        (6, "Two words"),
        (7, "two, WORDS!"),
    ]
    rows += [(8, "two"), (9, f"{prefix} m"), (10, f"{prefix} n"), (11, f"{prefix} o p")]
    rows += [
        (12, "again"),
        (12, "again"),
        (12, "version"),
        (13, "version"),
        (None, "again"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    classes = collect_sorted(assign_duplicate_classes(docs))
    assert len(classes) == len(rows)
    assert {doc_id: class_id for doc_id, class_id in classes if doc_id != class_id} == {
        4: 3,
        7: 6,
        10: 9,
        13: 12,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        5,
        6,
        8,
        9,
        11,
        12,
    ]
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        deduplicated_df
    )
