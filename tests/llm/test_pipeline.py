"""Each pipeline stage handles its injected test cases and leaves other documents unchanged."""

import random

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from ratewright.llm.tables import read_table
from ratewright.sources.tables import write_table
from tests.llm.samples import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("pseudonym_secret")


def test_each_stage_handles_injected_cases(spark, tmp_path, tokenizer_dir):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 20, "south")
    long_text = generate_text(rng, 600)
    # The slur and the card number are synthetic test data.
    texts = [
        generate_text(rng, 80) + " grubz, grubz" * (n % 5 == 0) for n in range(200)
    ]
    texts += [
        texts[1],
        f"{texts[2]} more",
        benchmark_text,
        f"{long_text} {benchmark_text}",
        "pay 4111111111111111",
    ]
    tables = {
        "documents": [
            (n, text, None, "web", len(text)) for n, text in enumerate(texts)
        ],
        "labels": [(n, 1, int(n % 5 == 0)) for n in range(150)],
        "benchmark": [(1, benchmark_text)],
    }
    data_dir = write_corpus(tmp_path, tables)
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_dtypes, current, changes = docs.dtypes, dict(enumerate(texts)), []
    for name, stage in cleaning_stages:
        docs = write_table(stage(spark, docs, data_dir), str(tmp_path / name))
        assert docs.dtypes == expected_dtypes and preserves_conflicting_columns(docs)
        assert docs.filter("n_chars != length(text)").isEmpty()
        previous, current = current, dict(docs.select("doc_id", "text").collect())
        changes.append(
            (
                previous.keys() - current.keys(),
                {n for n in current if current[n] != previous[n]},
            )
        )
    toxic_ids = set(range(0, 200, 5))
    assert changes == [
        (toxic_ids, set()),
        ({200, 201}, set()),
        ({202}, {203}),
        (set(), {204}),
    ]
    assert current[203] == f"{long_text} "

    tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    token_bytes = dict.fromkeys(current, b"")
    for row in packing_stage(spark, docs, data_dir).orderBy("piece").collect():
        token_bytes[row.doc_id] += row.ids
    assert {
        n: tokenizer.decode(np.frombuffer(token_bytes[n], "<u4")[:-1])
        for n in token_bytes
    } == current


@pytest.mark.parametrize("query", [corpus_pipeline.run])
@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_pieces_are_unique_for_edge_case_and_empty_tables(query, tables, outcome):
    pieces = [(row["doc_id"], row["piece"]) for row in outcome.table.to_pylist()]
    assert len(pieces) == len(set(pieces))
