"""Tests for hypervector profiles and language identification on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm.kernels.hypervectors import HypervectorEncoder
from ratewright.llm.languages import LanguageModel
from ratewright.llm.queries import predicted_languages
from ratewright.llm.tables import read_table
from tests.helpers import make_df, collect_sorted
from tests.llm import samples

LABELLED_SCHEMA = "doc_id bigint, lang string, text string"


@pytest.mark.parametrize("n", [1, 3, 4])
def test_profile_bundles_products_of_rotated_character_vectors(n):
    encoder = HypervectorEncoder(256, n)
    normalized_text = " the cat the été "
    char_vectors = {
        char: HypervectorEncoder(256, 1).bind(np.array([[ord(char)]]))[0]
        for char in normalized_text
    }
    bundle = np.zeros(256)
    for ngram, count in Counter(
        normalized_text[i : i + n] for i in range(len(normalized_text) - n + 1)
    ).items():
        rotated = [
            np.roll(char_vectors[char], 8 * (n - 1 - position))
            for position, char in enumerate(ngram)
        ]
        bundle += round(4 * count**0.5) * np.prod(rotated, axis=0)
    profiles = encoder.profiles(
        pa.array(["before", "The cat, THE 2 Été", "12", "after"])
    )
    np.testing.assert_allclose(profiles[1], bundle / np.linalg.norm(bundle))
    assert not profiles[2].any()


def test_profile_is_independent_of_batch():
    random_text = "".join(
        map(chr, random.Random(0).choices(range(0x4E00, 0x9FA0), k=20_000))
    )
    batch_profiles = HypervectorEncoder(128).profiles(
        pa.array([random_text[::-1], random_text])
    )
    assert (
        batch_profiles[1]
        == HypervectorEncoder(128).profiles(pa.array([random_text]))[0]
    ).all()


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = predicted_languages(spark, medium_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_sampling_retains_rare_language_and_texts_without_letters_are_undetermined(
    spark,
):
    rng = random.Random(0)
    langs = ["north"] * 300 + ["south"] * 20 + ["east"]
    rows = [
        (n, lang, samples.generate_text(rng, 40, lang)) for n, lang in enumerate(langs)
    ]
    rows += [(900, None, "no label"), (901, "digits", "123"), (None, "south", None)]
    model = LanguageModel.fit(make_df(spark, rows, LABELLED_SCHEMA), per_language=10)
    assert model.languages == ["east", "north", "south"]

    texts = [
        *(samples.generate_text(rng, 8, lang) for lang in model.languages),
        None,
        "",
        "12 ?! ́",
    ]
    docs = samples.with_conflicting_columns(samples.make_documents(spark, texts))
    predictions = collect_sorted(model.predict(docs), "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        *model.languages,
        "und",
        "und",
        "und",
    ]
    assert [score > 0 for _, _, score in predictions] == [True] * 3 + [False] * 3
    assert samples.preserves_conflicting_columns(model.predict(docs), "score")
    untrained_predictions_df = LanguageModel.fit(
        make_df(spark, [], LABELLED_SCHEMA)
    ).predict(docs)
    assert set(collect_sorted(untrained_predictions_df, "lang_pred", "score")) == {
        ("und", 0.0)
    }
