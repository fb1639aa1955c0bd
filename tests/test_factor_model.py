"""Tests for scoring and ranking with precomputed factor tables."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ratewright import FactorModel
from ratewright.operators.tiles import Tiling
from ratewright.queries import quality, recommending
from ratewright.queries.catalog import get_reference_sql
from ratewright.runtime.limits import Limits
from tests import brute_force, samples
from tests.compare import assert_same_rows, query_table
from tests.helpers import make_factor_model, get_physical_plan, collect_sorted


@pytest.mark.parametrize("rank", [1, 20, 70])
def test_ranking_and_scoring_match_exactly(spark, rank, either_plan):
    rng = np.random.default_rng(rank)
    users = dict(enumerate(rng.normal(size=(20, rank)).astype(np.float32)))
    # Each vector is shared by five items, so ties span tile boundaries and the top-k cutoff.
    items = dict(
        enumerate(np.tile(rng.normal(size=(8, rank)).astype(np.float32), (5, 1)))
    )
    model = make_factor_model(spark, users, items)
    ranked = model.recommend(7)
    expected = [
        (user, position, *entry)
        for user, vector in users.items()
        for position, entry in enumerate(
            brute_force.rank_partners(vector, items)[:7], 1
        )
    ]
    assert collect_sorted(ranked) == expected
    positions = model.positions(ranked.filter("position = 7"))
    assert collect_sorted(positions, *ranked.columns) == expected[6::7]


def test_save_round_trips_and_rejects_existing_path(spark, tmp_path):
    model = make_factor_model(spark, {2**40: [0.1, 2.0]}, {-1: [3.0, 4.0]})
    model.save(str(tmp_path))
    assert collect_sorted(
        FactorModel.load(spark, str(tmp_path)).factors()
    ) == collect_sorted(model.factors())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(str(tmp_path))


@pytest.mark.parametrize("items", [{1: [1.0]}, {1: [1.0, 2.0], 2: [1.0]}])
def test_rejects_mismatched_vector_lengths(spark, items):
    with pytest.raises(ValueError, match="length"):
        make_factor_model(spark, {1: [1.0, 2.0]}, items)


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(0, 0), (10**9, 1_500), (1_500, 10**9)]
)
def test_tile_size_is_bounded_for_any_input_size(spark, n_left, n_right):
    tiling = Tiling.plan(spark, n_left, n_right)
    max_tile_side = Limits.of(spark).tile_side
    assert (
        n_left / tiling.n_rows <= max_tile_side
        and n_right / tiling.n_columns <= max_tile_side
    )


def test_pushes_down_cleaning_filters_and_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(recommending.recommend_unseen(spark, small_dir))
    assert "IsNotNull(user_id)" in plan and "LessThan(rating,Infinity)" in plan
    assert "ts:bigint" not in plan


@pytest.mark.parametrize(
    "query",
    [
        recommending.list_turnover,
        recommending.served_lists_refresh,
        quality.ndcg_per_user,
        quality.graded_ndcg_at_k,
    ],
)
def test_includes_users_when_item_factors_are_empty(spark, tmp_path, query):
    data_dir = samples.write_tables(
        tmp_path, samples.make_edge_case_tables() | {"item_factors": []}
    )
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        query_table(data_dir, get_reference_sql(query)),
    )
