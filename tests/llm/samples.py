"""Small test corpora. All words, labels and pages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratewright.llm.tables import SCHEMAS
from tests.helpers import arrow_table, make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "north": "ka ri to mu sen lok var jy pek hal nu tis".split(),
    "south": "ba de lo ña ci que gua ez mi ros fa ón".split(),
    "east": "ва ни ко ст ре ду мы ля по жи ач ех".split(),
}
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "features",
    "label",
    "spans",
    "class_id",
    "count",
    "_shard",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate random lower-case words of one to four syllables."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(df: DataFrame, *excluded: str) -> bool:
    """Return whether each conflicting column not in ``excluded`` appears once and is unchanged."""
    names = [name for name in CONFLICTING_COLUMNS if name not in excluded]
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in names)


def write_corpus(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def odd_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls in every column, empty and huge texts, ties, and duplicate rows and ids."""
    rng = random.Random(0)
    item_text = generate_text(rng, 30)
    texts = [generate_text(rng, 60) for _ in range(12)]
    texts += [
        None,
        "",
        " \n",
        "?!",
        "İß😀\x00",
        item_text,
        texts[0],
        generate_text(rng, 60_000),
        "a" * 50_000,
    ]
    docs = [(doc_id, text, "north", "web", 0) for doc_id, text in enumerate(texts)]
    docs += [
        docs[1],
        (2, "another version", None, None, None),
        (None, texts[3], None, None, None),
    ]
    vectors = [(vector_id, [vector_id % 3 / 2, 1.0]) for vector_id in range(0, 300, 25)]
    vectors += [
        (350, None),
        (400, [None, 1.0]),
        (450, [float("nan"), 0.0]),
        (500, [float("inf")]),
    ]
    vectors += [(550, []), (-50, [-1.0, 0.3, 2.0]), (None, [1.0, 1.0]), vectors[1]]
    page = (
        0,
        "https://example.org/",
        "<nav>Menu</nav><article><p>Some text.</p></article>",
    )
    return {
        "documents": docs,
        "labels": [
            *((n, n % 2, n % 2) for n in range(16)),
            (1, 1, 1),
            (None, 1, 1),
            (17, None, 7),
        ],
        "benchmark": [
            (9, item_text),
            (10, item_text),
            (9, item_text),
            (1, None),
            (2, ""),
            (None, texts[5][:30]),
        ],
        "embeddings": vectors,
        "pages": [page, page, (1, None, None), (None, "", ""), (3, "x", "<<![x]><p")],
    }
