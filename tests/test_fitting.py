"""Compare fitted models with brute force on a small dataset with a hot user and extreme IDs."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import ParamGridBuilder

from ratewright import Als, AlsParams
from ratewright.models import als
from ratewright.models.matrix import RatingMatrix
from ratewright.plans import experiments
from ratewright.queries import training
from ratewright.sources.tables import RATINGS
from tests import brute_force, samples
from tests.brute_force import ITEM, USER, assert_same_vectors, clean_rows, solve_side
from tests.helpers import (
    LARGE_TABLE_SETTINGS,
    make_df,
    settings,
    collect_sorted,
    vectors_of,
)

SMALL_PARAMS = AlsParams(rank=3, max_iter=2)
ROWS = clean_rows(samples.make_synthetic_ratings())
EDGE_CASE_TABLES = samples.make_edge_case_tables()
STORED_ITEMS = {
    item: np.float32(vector).astype(float)
    for item, vector in EDGE_CASE_TABLES["item_factors"]
}


@pytest.fixture(scope="module")
def matrix(tastes):
    return RatingMatrix(tastes)


def filter_to_stored_items(rows):
    return [row for row in clean_rows(rows) if row[ITEM] in STORED_ITEMS]


def test_fit_solves_users_last_and_generalizes_to_holdout(matrix):
    model = als.fit(matrix, replace(SMALL_PARAMS, max_iter=8))
    users = vectors_of(model.users)
    items = vectors_of(model.items)
    assert items.keys() == set(samples.ITEMS)
    assert_same_vectors(users, solve_side(ROWS, USER, items), tolerance=1e-4)
    assert dict(collect_sorted(model.users.table, "user_id", "n_ratings")) == Counter(
        r[USER] for r in ROWS
    )
    holdout_rows = samples.make_synthetic_ratings(seed=1)
    rmse = brute_force.rmse(holdout_rows, lambda user, item: users[user] @ items[item])
    assert rmse < 0.6 * np.std([row[2] for row in holdout_rows])


def test_fit_converges_to_mllib_rmse(tastes):
    ratings = tastes.filter("user_id BETWEEN 0 AND 999 AND item_id BETWEEN 0 AND 999")
    params = {
        "rank": 3,
        "maxIter": 25,
        "userCol": "user_id",
        "itemCol": "item_id",
        "seed": 1,
    }
    evaluate_rmse = RegressionEvaluator(labelCol="rating").evaluate
    estimators = Als(**params), ALS(**params, numUserBlocks=1, numItemBlocks=1)
    actual, expected = (
        evaluate_rmse(estimator.fit(ratings).transform(ratings))
        for estimator in estimators
    )
    assert actual == pytest.approx(expected, rel=0.02)


def test_fit_depends_on_seed_not_partitioning(tastes, matrix):
    baseline = vectors_of(als.fit(matrix, SMALL_PARAMS).items)
    assert_same_vectors(
        vectors_of(Als(SMALL_PARAMS).fit(tastes.repartition(3)).items), baseline, 1e-4
    )
    reseeded = vectors_of(als.fit(matrix, replace(SMALL_PARAMS, seed=1)).items)
    assert not np.allclose(reseeded[0], baseline[0], atol=0.01)


def test_params_override_settings_and_column_names(tastes, matrix):
    column_params = {
        "userCol": "who",
        "itemCol": "film",
        "ratingCol": "stars",
        "predictionCol": "guess",
    }
    estimator = Als(SMALL_PARAMS, rank=5, **column_params)
    ratings = tastes.toDF("who", "film", "stars", "user_id")
    (param_map,) = ParamGridBuilder().addGrid(estimator.rank, [3]).build()
    model = estimator.fit(ratings, param_map)
    assert estimator.settings == replace(SMALL_PARAMS, rank=5)
    assert_same_vectors(
        vectors_of(model.items), vectors_of(als.fit(matrix, SMALL_PARAMS).items), 1e-4
    )
    scored = model.transform(ratings)
    assert scored.columns == [*ratings.columns, "guess"]
    assert collect_sorted(scored.drop("guess")) == collect_sorted(ratings)


def test_implicit_fit_weights_all_pairs_and_counts_positive_duplicates(spark):
    user = samples.USERS[1]
    item = next(row[ITEM] for row in ROWS if row[USER] == user)
    rows = ROWS + [(user, item, 2.0)] * 50 + [(user, item, -1.0), (user, item, 0.0)]
    model = Als(SMALL_PARAMS, implicitPrefs=True).fit(make_df(spark, rows, RATINGS))
    items = vectors_of(model.items)
    design = np.array(list(items.values()))
    positive_rows = [row for row in rows if row[USER] == user and row[2] > 0]
    totals = np.array(
        [sum(row[2] for row in positive_rows if row[ITEM] == i) for i in items]
    )
    assert np.count_nonzero(totals) < len(items)
    weighted = design.T * (1 + totals)
    ridge = 0.1 * len(positive_rows) * np.eye(3)
    expected = np.linalg.solve(weighted @ design + ridge, weighted @ (totals > 0))
    np.testing.assert_allclose(vectors_of(model.users)[user], expected, atol=1e-4)


@pytest.mark.parametrize("best", [5.0, 0.0])
def test_implicit_fit_returns_zero_vector_for_ids_without_positive_ratings(spark, best):
    ratings = make_df(
        spark, [(1, 1, best, 0), (2, 1, 0.0, 0), (1, 2, -1.0, 0)], RATINGS
    )
    model = Als(replace(SMALL_PARAMS, max_iter=1, implicit=True)).fit(ratings)
    for factors in map(vectors_of, model.sides.values()):
        assert factors[1].any() == (best > 0) and not factors[2].any()


@pytest.mark.parametrize("variant", experiments.VARIANTS)
def test_broadcast_and_join_plans_produce_same_model(spark, matrix, variant):
    params = replace(SMALL_PARAMS, max_iter=1, **experiments.VARIANTS[variant])
    broadcast_model = als.fit(matrix, params)
    with settings(spark, LARGE_TABLE_SETTINGS):
        join_model = als.fit(matrix, params)
    for side, vectors in broadcast_model.sides.items():
        assert_same_vectors(
            vectors_of(join_model.sides[side]), vectors_of(vectors), 1e-5
        )
    assert (
        np.min(list(vectors_of(join_model.users).values())) >= 0
    ) == params.nonnegative


def test_staged_fit_matches_standalone_fit(matrix):
    first_stage, _ = als.fit_in_stages(matrix, SMALL_PARAMS, [2, 3])
    assert_same_vectors(
        vectors_of(first_stage.users),
        vectors_of(als.fit(matrix, SMALL_PARAMS).users),
        1e-6,
    )


def test_fit_tolerates_timestamp_in_rating_column(spark, tastes):
    outlier_df = make_df(spark, [(1, 10, 1_700_000_000.0, None)], RATINGS)
    model = Als(AlsParams(max_iter=3)).fit(tastes.union(outlier_df))
    users = vectors_of(model.users)
    items = vectors_of(model.items)
    assert np.isfinite([*users.values(), *items.values()]).all()
    assert users[1] @ items[10] == pytest.approx(1.7e9, rel=0.5)


@pytest.mark.parametrize("wrong", [{"rank": 0}, {"max_iter": 0}, {"reg_param": 0}])
def test_rejects_invalid_params(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        AlsParams(**wrong)


def test_convergence_metrics_match_brute_force(spark, tastes, matrix):
    holdout_rows = samples.make_synthetic_ratings(seed=1)
    holdout_df = make_df(spark, [*holdout_rows, (1, 1, 1.0, 1)], RATINGS)
    curve = collect_sorted(
        experiments.track_convergence(tastes, holdout_df, SMALL_PARAMS)
    )
    for row, step in zip(curve, als.iter_als_steps(matrix, SMALL_PARAMS), strict=True):
        users, items = vectors_of(step.users()), vectors_of(step.items())
        errors = [
            [r - users[u] @ items[i] for u, i, r, *_ in rows]
            for rows in (ROWS, holdout_rows)
        ]
        penalty = sum(users[u] @ users[u] + items[i] @ items[i] for u, i, _ in ROWS)
        objective = np.sum(np.square(errors[0])) + 0.1 * penalty
        rmses = np.sqrt(np.mean(np.square(errors), axis=1))
        assert row[1:] == pytest.approx(
            (len(ROWS), len(holdout_rows), objective, *rmses), rel=1e-9
        )


def test_warm_start_matches_brute_force(spark, odd_dir, either_plan):
    rows = filter_to_stored_items(EDGE_CASE_TABLES["ratings"])
    items = STORED_ITEMS
    for _ in range(5):
        users = solve_side(rows, USER, items)
        items = solve_side(rows, ITEM, users)
    result = training.als_warm_start(spark, odd_dir).collect()
    for name, side, expected in (("user", USER, users), ("item", ITEM, items)):
        actual = [row for row in result if row.side == name]
        assert_same_vectors({row.id: row.features for row in actual}, expected)
        assert {row.id: row.n_ratings for row in actual} == Counter(
            row[side] for row in rows
        )


def test_fold_in_matches_brute_force(spark, odd_dir, either_plan):
    feed_rows = filter_to_stored_items(
        {row[0]: row[1:] for row in EDGE_CASE_TABLES["rating_feed"]}.values()
    )
    active_users = {row[USER] for row in feed_rows}
    train_rows = [
        row
        for row in filter_to_stored_items(EDGE_CASE_TABLES["ratings"])
        if row[USER] in active_users
    ] + feed_rows
    result = training.fold_in_users(spark, odd_dir).collect()
    expected = solve_side(train_rows, USER, STORED_ITEMS)
    assert_same_vectors({row.user_id: row.features for row in result}, expected)
    assert {row.user_id: row.n_ratings for row in result} == Counter(
        row[USER] for row in train_rows
    )


def test_explanations_match_leave_one_item_out_refits(spark, odd_dir, either_plan):
    expected = []
    for user, rated in sorted(
        brute_force.group_by_side(
            filter_to_stored_items(EDGE_CASE_TABLES["ratings"]), USER
        ).items()
    ):
        item_ids, ratings = map(np.array, zip(*rated))
        design = np.array([STORED_ITEMS[item] for item in item_ids])
        ridge = 0.1 * len(rated) * np.eye(3)
        fits = {}
        for item in (None, *sorted(set(item_ids))):
            remaining = design[item_ids != item]
            fits[item] = np.linalg.solve(
                remaining.T @ remaining + ridge, remaining.T @ ratings[item_ids != item]
            )
        user_vector = fits.pop(None)
        unrated = sorted(STORED_ITEMS.keys() - fits.keys())
        unrated.sort(key=lambda item: -round(user_vector @ STORED_ITEMS[item], 9))
        for position, item in enumerate(unrated[:10], 1):
            influences = {
                rated_item: (user_vector - fit) @ STORED_ITEMS[item]
                for rated_item, fit in fits.items()
            }
            reason_item = max(
                influences, key=lambda rated_item: round(influences[rated_item], 9)
            )
            scores = map(
                pytest.approx,
                (user_vector @ STORED_ITEMS[item], influences[reason_item]),
            )
            expected.append((user, position, item, reason_item, *scores))
    columns = (
        "user_id",
        "position",
        "item_id",
        "reason_item_id",
        "prediction",
        "influence",
    )
    assert (
        collect_sorted(training.explain_recommendations(spark, odd_dir), *columns)
        == expected
    )


def test_bias_baseline_matches_brute_force(spark, odd_dir, either_plan):
    train = clean_rows(EDGE_CASE_TABLES["ratings"])
    test = clean_rows(EDGE_CASE_TABLES["holdout_ratings"])
    errors = enumerate(brute_force.bias_errors(train, test), 1)
    expected = [
        (iteration, len(train), len(test), *split_errors)
        for iteration, split_errors in errors
    ]
    np.testing.assert_allclose(
        collect_sorted(training.bias_baseline(spark, odd_dir)), expected, rtol=1e-9
    )
