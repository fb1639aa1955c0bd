"""M-tree search matches a full scan and prunes most inner product computations where possible."""

import numpy as np
import pytest

from ratewright.llm.kernels.mtree import BestFirstSearch, bulk_load
from ratewright.llm.search import VectorIndex
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import with_conflicting_columns

RANDOM = np.random.default_rng(0)
CLUSTERED = RANDOM.integers(-900, 900, (30, 8)).repeat(100, 0) + RANDOM.integers(
    -9, 9, (3000, 8)
)
DATA = {
    "spread": RANDOM.integers(-50, 50, (400, 6)),
    "many ties": RANDOM.integers(-1, 2, (400, 3)),
    "all alike": np.ones((300, 4), np.int64),
    "all zero": np.zeros((50, 4), np.int64),
    "mixed lengths": RANDOM.integers(-9, 9, (300, 5))
    * 10 ** RANDOM.integers(0, 4, (300, 1)),
    "beyond doubles": 2**30 + RANDOM.integers(0, 3, (200, 4)),
    "fewer than k": RANDOM.integers(-50, 50, (3, 2)),
    "clustered": CLUSTERED,
}


def brute_force_top_k(vectors, query_ids, k):
    """Return each query's top k as (query id, rank, vector id, score) using a full scan."""
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(ranked[:k], 1)]
    return rows


@pytest.mark.parametrize("page_size", [2, 16])
@pytest.mark.parametrize("name", DATA)
def test_tree_matches_full_scan(name, page_size):
    vectors = DATA[name]
    ids = np.arange(len(vectors))
    query_ids = ids[:: 1 + len(ids) // 40]
    actual = BestFirstSearch(
        bulk_load(ids, vectors, page_size), query_ids, vectors[query_ids], 5
    ).run()
    assert list(zip(*actual)) == [
        (q, n, score) for q, _, n, score in brute_force_top_k(vectors, query_ids, 5)
    ]


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    ids = np.arange(len(CLUSTERED))
    search = BestFirstSearch(
        bulk_load(ids, CLUSTERED, 16), ids[::50], CLUSTERED[::50], 5
    )
    search.run()
    assert search.n_products < 0.2 * len(ids) * len(ids[::50])


def test_saved_index_matches_full_scan(spark, either_plan, tmp_path):
    vectors = (
        np.vstack([DATA["spread"][:60], DATA["spread"][:1].repeat(30, axis=0)]) / 4
    )
    df = make_df(
        spark, list(enumerate(vectors.tolist())), "vec_id bigint, vector array<float>"
    )
    df = with_conflicting_columns(df)
    VectorIndex.build(df, page_size=4).entries.write.parquet(str(tmp_path / "index"))
    index = VectorIndex(spark.read.parquet(str(tmp_path / "index")))
    assert index.entries.filter("child < 0").count() == len(vectors)
    actual = index.top_k(df.filter("vec_id % 2 = 0"), 3)
    assert collect_sorted(actual) == brute_force_top_k(vectors, range(0, 90, 2), 3)


def test_handles_duplicate_ids(spark):
    df = make_df(
        spark, [(1, [1]), (1, [2]), (2, [3]), (2, [3])], "vec_id int, vector array<int>"
    )
    actual = VectorIndex.build(df).top_k(df, 5)
    assert collect_sorted(actual) == [
        (1, 1, 2, 6),
        (1, 2, 2, 6),
        (2, 1, 1, 6),
        (2, 2, 1, 3),
    ]
