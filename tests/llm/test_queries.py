"""Every corpus query returns a well-defined result on sample, edge-case and empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from ratewright.llm import queries
from ratewright.sources.tables import table_path
from tests.compare import assert_same_rows, query_table

pytestmark = [
    pytest.mark.usefixtures("pseudonym_secret"),
    pytest.mark.parametrize("tables", ["small", "odd_corpus", "empty_corpus"]),
]

SQL = {
    queries.largest_inner_products: queries.LARGEST_INNER_PRODUCTS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}
PER_DOCUMENT = [
    queries.toxicity_scores,
    queries.pseudonymised_documents,
    queries.near_duplicate_classes,
    queries.sequence_layout,
    queries.predicted_languages,
    queries.quality_scores,
    queries.token_counts,
]


def ids_of(outcome, table, column):
    return Counter(
        pq.read_table(table_path(outcome.data_dir, table))[column].to_pylist()
    )


@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(query, tables, outcome):
    assert_same_rows(outcome.table, query_table(outcome.data_dir, SQL[query]))


@pytest.mark.parametrize("query", PER_DOCUMENT)
def test_returns_result_for_every_document(query, tables, outcome):
    rows = [row for row in outcome.table.to_pylist() if row.get("piece", 0) == 0]
    assert Counter(row["doc_id"] for row in rows) == ids_of(
        outcome, "documents", "doc_id"
    )
    for row in rows:
        assert 0 <= row.get("score", 0) <= 1
        assert row["doc_id"] is None or None not in {**row, "text": ""}.values()


@pytest.mark.parametrize("query", [queries.main_texts])
def test_extracts_text_for_every_page(query, tables, outcome):
    rows = outcome.table.to_pylist()
    assert Counter(row["page_id"] for row in rows) == ids_of(
        outcome, "pages", "page_id"
    )
    assert all(len(row["text"]) == row["n_chars"] for row in rows)
