"""Toxicity features are computed correctly, and the classifier learns out-of-lexicon abuse.

The abusive sentences in this file are synthetic test data.
"""

import random

import pyarrow as pa
import pytest

from ratewright.llm.kernels.abuse import Lexicon, NormalizedWords
from ratewright.llm.queries import toxicity_scores
from ratewright.llm.tables import read_table
from ratewright.llm.toxicity import ToxicityModel
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_examples(n, seed):
    """Generate texts, adding inflected forms of two invented slurs to every fifth one."""
    rng = random.Random(seed)
    slurs = (
        f"{rng.choice(['grubz', 'znorf'])}{generate_text(rng, 1)}" for _ in range(2 * n)
    )
    return [
        generate_text(rng, 60) + (f" {next(slurs)} {next(slurs)}" * (k % 5 == 0))
        for k in range(n)
    ]


def test_features_match_expected_values():
    texts = ["YOU are an 1d!ot, a grubzer!!", "idiot a b c d e f you", "stuuupid", None]
    features = NormalizedWords(pa.array(texts)).features(Lexicon({"grub-": 0.5}))
    expected = {
        "insult_density": [1 / 6, 1 / 8, 1, 0],
        "lexicon_density": [2 / 6, 1 / 8, 1, 0],
        "densest_passage": [2, 1, 1, 0],
        "second_person_rate": [1 / 6, 1 / 8, 0, 0],
        "second_person_proximity": [1, 0, 0, 0],
        "capital_rate": [3 / 29, 0, 0, 0],
        "shouted_word_rate": [1 / 6, 0, 0, 0],
        "exclamation_rate": [3 / 29, 0, 0, 0],
        "punctuation_rate": [1 / 29, 0, 0, 0],
        "obfuscated_hit_rate": [1 / 6, 0, 1, 0],
    }
    for name, values in expected.items():
        assert features[name].tolist() == pytest.approx(values), name


def test_learns_out_of_lexicon_abuse(spark):
    labels = make_df(spark, [(k, int(k % 5 == 0)) for k in range(300)], LABELS_SCHEMA)
    model = ToxicityModel.fit(
        make_documents(spark, make_examples(300, 0)), labels, n_trees=5
    )
    docs = with_conflicting_columns(
        make_documents(spark, [*make_examples(100, 1), None, ""])
    )
    scores = [
        score for _, score in collect_sorted(model.score(docs), "doc_id", "score")
    ]
    assert [k for k, score in enumerate(scores) if score >= 0.3] == list(
        range(0, 100, 5)
    )
    assert preserves_conflicting_columns(model.score(docs), "score")
    filtered = model.drop_toxic(docs, 0.3)
    assert (
        filtered.count() == 82
        and filtered.columns == docs.columns
        and preserves_conflicting_columns(filtered)
    )


def test_held_out_accuracy(spark, medium_dir):
    scored = toxicity_scores(spark, medium_dir).filter("held_out")
    joined = scored.join(read_table(spark, medium_dir, "labels"), "doc_id")
    positive_rates = dict(joined.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.75


def test_falls_back_to_base_rate_with_too_few_examples(spark):
    docs = make_documents(spark, ["one", "two", "three", "four"])
    model = ToxicityModel.fit(
        docs, make_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABELS_SCHEMA)
    )
    assert set(collect_sorted(model.score(docs), "score")) == {(0.25,)}
