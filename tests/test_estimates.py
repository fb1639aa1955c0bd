"""Approximate and sampled results match the exact results within their error bounds."""

from math import ceil, floor, sqrt

import numpy as np
import pytest

from ratewright import FactorModel
from ratewright.models.shortlists import approximate_recommend
from ratewright.queries import quality, recommending, scorers, sql
from tests.compare import query_single_row, query_table
from tests.helpers import make_factor_model, settings, collect_sorted


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_error_quantiles(spark, data_dir):
    exact = query_table(
        data_dir,
        f"""WITH {sql.SCORES}, {sql.HOLDOUT}
        SELECT scorer, list_sort(list(abs(rating - prediction::DOUBLE))) AS errors
        FROM holdout JOIN scores USING (user_id, item_id) GROUP BY scorer""",
    )
    errors = {row["scorer"]: row["errors"] for row in exact.to_pylist()}
    rows = collect_sorted(scorers.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (s, p) for s in sorted(errors) for p in (50, 90, 95, 99)
    ]
    for scorer, pct, n, estimate in rows:
        min_rank = max(1, floor(n * (pct - 0.5) / 100))
        max_rank = ceil(n * (pct + 0.5) / 100)
        assert n == len(errors[scorer])
        assert errors[scorer][min_rank - 1] <= estimate <= errors[scorer][max_rank - 1]


def test_sampled_hit_rate(spark, data_dir):
    row = quality.sampled_hit_rate(spark, data_dir).first()
    exact = query_single_row(
        data_dir, f"FROM ({quality.HIT_RATE_CURVE_SQL}) WHERE k = 10"
    )
    assert row.n_users == exact["n_users"]
    assert abs(row.n_sampled - row.n_users / 10) <= 1.5 * sqrt(row.n_users)
    if row.n_sampled == 0:
        assert row[2:] == (0, None, None)
    else:
        rate = row.n_hits / row.n_sampled
        assert row[3:] == pytest.approx((rate, sqrt(rate * (1 - rate) / row.n_sampled)))
        assert rate == pytest.approx(exact["hit_rate"], abs=2 / sqrt(row.n_sampled))


def test_bootstrap_interval(spark, data_dir):
    row = quality.rmse_bootstrap_interval(spark, data_dir).first()
    user_errors = query_table(
        data_dir,
        f"""WITH {sql.HOLDOUT}, {sql.SCORED}
        SELECT count(*) AS n, sum((rating - prediction) ** 2) AS squares
        FROM scored WHERE prediction IS NOT NULL GROUP BY user_id""",
    )
    if user_errors.num_rows == 0:
        assert row == (0, 0, None, None, None, None)
        return
    n = np.asarray(user_errors["n"])
    squared_errors = np.asarray(user_errors["squares"])
    rmse = sqrt(squared_errors.sum() / n.sum())
    assert row[:3] == pytest.approx((len(n), n.sum(), rmse))
    sample_indices = np.random.default_rng(0).integers(len(n), size=(2_000, len(n)))
    resampled = np.sqrt(
        squared_errors[sample_indices].sum(axis=1) / n[sample_indices].sum(axis=1)
    )
    assert row.std_error == pytest.approx(resampled.std(), rel=0.2)
    assert row[4:] == pytest.approx(
        np.percentile(resampled, [2.5, 97.5]), abs=resampled.std()
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_approximate_recommendations_are_complete_with_exact_scores_and_high_recall(
    spark, folder, request, monkeypatch
):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(
        FactorModel, "recommend", lambda *_: pytest.fail("no shortlists used")
    )
    metrics = query_single_row(
        data_dir,
        f"""WITH {sql.GRID},
        bar AS (SELECT user_id, min(prediction) AS tenth FROM top GROUP BY user_id),
        checked AS (
            SELECT *, position = row_number() OVER (
                PARTITION BY user_id ORDER BY prediction DESC, item_id) AS in_order
            FROM result JOIN grid USING (user_id, item_id, prediction) JOIN bar USING (user_id))
        SELECT count(DISTINCT (user_id, item_id)) = (SELECT count(*) FROM top) AS is_full,
               bool_and(in_order) AS in_order, avg((prediction >= tenth)::INT) AS recall
        FROM checked""",
        result=recommending.approx_recommend(spark, data_dir).toArrow(),
    )
    assert metrics["is_full"] and metrics["in_order"] and metrics["recall"] >= 0.94


@pytest.mark.parametrize("rank", [2, 40], ids=["clustered", "without structure"])
def test_recall_on_skewed_and_unclustered_factors(spark, rank):
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(900, rank))
    user_factors[:300] = user_factors[0]
    item_factors = rng.normal(size=(200, rank))
    model = make_factor_model(
        spark, dict(enumerate(user_factors)), dict(enumerate(item_factors))
    )
    with settings(spark, {"spark.ratewright.tile_side": "100"}):
        approximate = collect_sorted(approximate_recommend(model), "user_id", "item_id")
    exact = collect_sorted(model.recommend(), "user_id", "item_id")
    assert len(set(approximate)) == len(approximate) == len(exact)
    assert len(set(approximate) & set(exact)) >= 0.94 * len(exact)
