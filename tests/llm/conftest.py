"""Data directory and vocabulary fixtures for the corpus tests."""

import os

import pytest

from ratewright.llm.queries import PSEUDONYM_SECRET_CONF
from tests.helpers import settings
from tests.llm import samples


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the vocabulary files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    return samples.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), samples.odd_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return samples.write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="module")
def pseudonym_secret(spark):
    # Dummy secret, used only in tests.
    with settings(spark, {PSEUDONYM_SECRET_CONF: "test secret"}):
        yield
