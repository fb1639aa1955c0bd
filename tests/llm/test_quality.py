"""FTRL follows its published update rule, and the classifier generalises to unseen documents."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm.kernels.ftrl import Ftrl, HashedNgrams
from ratewright.llm.quality import QualityModel
from ratewright.llm.queries import quality_scores
from ratewright.llm.sampling import sample_labelled_docs
from ratewright.llm.tables import read_table
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_examples(n, seed):
    """Generate texts whose label depends only on the order of two words."""
    rng = random.Random(seed)
    return [
        f"{generate_text(rng, 5)} {('buy now', 'now buy')[k % 2]} {generate_text(rng, 5)}"
        for k in range(n)
    ]


def test_ftrl_matches_per_coordinate_reference():
    texts = pa.array(make_examples(30, 0))
    features = HashedNgrams(10)
    learner = Ftrl(epochs=1)
    buckets, values, offsets = features.rows(texts)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        if abs(z[i]) <= learner.l1:
            return 0.0
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (math.copysign(learner.l1, z[i]) - z[i]) / denominator

    for k in np.random.default_rng(0).permutation(30):
        row = list(zip(buckets, values))[offsets[k] : offsets[k + 1]]
        error = 1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in row))) - k % 2
        for i, x in row:
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / learner.alpha
            z[i] += error * x - sigma * compute_weight(i)
            n[i] += (error * x) ** 2
    weights, _ = learner.fit(features, texts, np.arange(30) % 2)
    np.testing.assert_allclose(
        weights, list(map(compute_weight, range(1024))), atol=1e-12
    )


def test_held_out_accuracy(spark, medium_dir):
    scored = quality_scores(spark, medium_dir).filter("held_out")
    joined = scored.join(read_table(spark, medium_dir, "labels"), "doc_id")
    positive_rates = dict(joined.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.97


@pytest.mark.parametrize("shard_bytes", [1 << 20, 15_000])
def test_learns_word_order_with_single_or_multiple_shards(spark, shard_bytes):
    labels = make_df(spark, [(k, k % 2) for k in range(600)], LABELS_SCHEMA)
    model = QualityModel.fit(
        make_documents(spark, make_examples(600, 1)), labels, shard_bytes=shard_bytes
    )
    scored = model.score(
        with_conflicting_columns(
            make_documents(spark, [*make_examples(100, 2), None, ""])
        )
    )
    *scores, null_score, empty_score = (
        score for _, score in collect_sorted(scored, "doc_id", "score")
    )
    assert sum((score >= 0.5) == k % 2 for k, score in enumerate(scores)) >= 95
    assert 0 < null_score == empty_score < 1 and preserves_conflicting_columns(
        scored, "score"
    )


def test_score_is_one_half_without_labels(spark):
    docs = make_documents(spark, ["some text"])
    assert collect_sorted(
        QualityModel.fit(docs, make_df(spark, [], LABELS_SCHEMA)).score(docs), "score"
    ) == [(0.5,)]


def test_sample_respects_limit_and_ignores_invalid_labels(spark):
    docs = make_df(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        DOCS_SCHEMA,
    )
    labels = make_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 2), (None, 1)], LABELS_SCHEMA
    )
    assert collect_sorted(sample_labelled_docs(docs, labels, 10)) == [
        (1, 1, "b"),
        (2, 0, ""),
    ]
    assert sample_labelled_docs(docs, labels, 1).count() == 1
