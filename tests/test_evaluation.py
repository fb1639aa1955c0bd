"""Tests for the leave-one-out evaluator and the benchmark jobs."""

import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import ParamGridBuilder

from ratewright import (
    Als,
    AlsParams,
    ColumnNames,
    FactorModel,
    ItemNeighbours,
    ParamGrid,
    Popularity,
    evaluate_leave_one_out,
    evaluate_split,
    run_benchmark,
    run_sweep,
)
from ratewright.operators.splits import (
    leave_last_out,
    leave_one_out,
    random_split,
    sides,
)
from ratewright.plans import experiments
from ratewright.plans.benchmark import Benchmark
from ratewright.sources.tables import RATINGS
from tests import brute_force, samples
from tests.helpers import Stopped, make_df, stopping_after, collect_sorted, vectors_of

SMALL_PARAMS = AlsParams(rank=3, max_iter=2)
NAMES = ColumnNames(user="who", item="film", rating="stars", prediction="guess")


class LowIdsFirst(Estimator):
    """Stub external estimator that ranks low item ids first and predicts NaN for item 4."""

    def _fit(self, dataset):
        self.seen = collect_sorted(dataset, "who", "film", "stars")
        prediction_expr = "if(film = 4, double('nan'), -film) AS guess"
        return SQLTransformer(statement=f"SELECT *, {prediction_expr} FROM __THIS__")


@pytest.fixture
def files(tmp_path):
    path = tmp_path / "ratings.dat"
    lines = ["::".join(map(str, row)) for row in samples.make_synthetic_ratings()]
    path.write_text("\n".join(["user::item::stars::time", *lines]))
    return str(path)


def top_items(model, k):
    users = vectors_of(model.users)
    items = vectors_of(model.items)
    return {
        u: [item for item, _ in brute_force.rank_partners(users[u], items)[:k]]
        for u in users
    }


def test_evaluates_external_estimator_with_custom_column_names(spark):
    rows = [
        (1, 1, 5),
        (1, 2, 3),
        (2, 2, 5),
        (2, 3, 5),
        (3, 3, 4),
        (4, 4, 2),
        (None, 1, 5),
    ]
    estimator = LowIdsFirst()
    ratings = make_df(spark, rows, "who int, film int, stars int")
    result = evaluate_leave_one_out(estimator, ratings, k=2, names=NAMES)
    assert estimator.seen == [(1, 2, 3.0), (2, 3, 5.0)]
    assert collect_sorted(result) == [("LowIdsFirst", 2, 4, 2, 3, 2, 0.5)]


def test_external_estimator_ranks_only_given_candidates(spark):
    schema = "who int, film int, stars int"
    train = make_df(spark, [(1, 1, 3), (2, 2, 3), (3, 3, 3), (3, 4, 3)], schema)
    test = make_df(
        spark, [(1, 2, 5), (1, 3, 1), (2, 3, 5), (3, 4, 5), (9, 1, 5)], schema
    )
    pairs = [(1, 1), (1, 2), (1, 2), (1, 3), (2, 3), (2, 0), (3, 4), (9, 1), (None, 1)]
    candidates = make_df(spark, pairs, "who int, film int")
    options = {"k": 1, "names": NAMES, "exclude_seen": (False, True), "n_users": 5}
    assert collect_sorted(
        evaluate_split(LowIdsFirst(), train, test, candidates, **options)
    ) == [
        ("LowIdsFirst", False, 1, 5, 4, 5, 2, 1, 0.2),
        ("LowIdsFirst", True, 1, 5, 4, 3, 2, 2, 0.4),
    ]
    all_items_result = evaluate_split(LowIdsFirst(), train, test, **options)
    assert collect_sorted(all_items_result, "exclude_seen", "n_hits") == [
        (False, 1),
        (True, 2),
    ]


def test_leave_last_out_matches_expected_hit_rates(spark, either_plan):
    histories = {
        1: [10, 20],
        2: [10, 20, 30],
        3: [10, 20, 30, 40],
        4: [30, 10],
        5: [20],
    }
    rows = [
        (user, item, 4.0, ts)
        for user in histories
        for ts, item in enumerate(histories[user])
    ]
    train, test = sides(leave_last_out(make_df(spark, rows, RATINGS)))
    estimators = {"neighbours": ItemNeighbours(), "popularity": Popularity()}
    result = evaluate_split(estimators, train, test, k=1, exclude_seen=(False, True))
    assert collect_sorted(result, "estimator", "exclude_seen", "hit_rate") == [
        ("neighbours", False, 0.4),
        ("neighbours", True, 0.4),
        ("popularity", False, 0.2),
        ("popularity", True, 0.6),
    ]


def test_param_grid_returns_one_row_per_combination(tastes):
    estimator = Als(SMALL_PARAMS, userCol="who")
    grid = ParamGridBuilder().addGrid(estimator.rank, [1, 3]).build()
    train, test = sides(leave_one_out(tastes))
    result = evaluate_split(
        {"als": estimator, "top": Popularity()}, train, test, param_maps=grid
    )
    n_hits = dict(collect_sorted(result, "estimator", "n_hits"))
    assert n_hits.keys() == {"als rank=1", "als rank=3", "top"}
    assert (
        n_hits["als rank=3"]
        == evaluate_leave_one_out(Als(SMALL_PARAMS), tastes).first().n_hits
    )


def test_evaluates_spark_ml_als(tastes):
    ratings = tastes.filter("user_id BETWEEN 0 AND 999 AND item_id BETWEEN 0 AND 999")
    estimator = ALS(rank=3, maxIter=2, seed=1, userCol="user_id", itemCol="item_id")
    train, test = sides(leave_one_out(ratings))
    recommendations = dict(estimator.fit(train).recommendForAllUsers(3).collect())
    n_hits = sum(
        item in dict(recommendations[user])
        for user, item in collect_sorted(test, "user_id", "item_id")
    )
    assert evaluate_leave_one_out(estimator, ratings, k=3).first().n_hits == n_hits > 0


def test_benchmark_matches_manual_computation(spark, tastes, files, tmp_path):
    result = run_benchmark(spark, files, f"{tmp_path}/out", SMALL_PARAMS, k=1).first()
    assert spark.table("dataset").columns == ["user_id", "item_id", "rating"]
    assert spark.table("dataset").count() == result.n_ratings + 1 == 1_501
    sizes = collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/split_sizes"), "split", "n_rows"
    )
    assert sizes == [("test", 60), ("train", 1_440)]

    train, test = sides(random_split(tastes))
    model = Als(SMALL_PARAMS).fit(train)
    rows = collect_sorted(test)
    users, items, top_k = (
        vectors_of(model.users),
        vectors_of(model.items),
        top_items(model, 1),
    )
    relevant = brute_force.group_by_side(rows, brute_force.USER)
    assert (result.n_train, result.n_scored) == (1_500 - len(rows), len(rows))
    assert result.rmse == pytest.approx(
        brute_force.rmse(rows, lambda u, i: users[u] @ items[i])
    )
    # At k=1, NDCG is the fraction of test users whose recommended item is relevant.
    assert result.ndcg == sum(
        top_k[user][0] in dict(relevant[user]) for user in relevant
    ) / len(relevant)

    train, test = sides(leave_one_out(tastes))
    top_k = top_items(Als(SMALL_PARAMS).fit(train), 1)
    assert result.n_hits == sum(
        top_k[user] == [item] for user, item, *_ in collect_sorted(test)
    )


def test_resumed_sweep_skips_completed_runs(spark, files, tmp_path, monkeypatch):
    grid = ParamGrid([2], [1, 2], [0.1])
    output = f"{tmp_path}/out"
    with stopping_after(monkeypatch, "/results/"), pytest.raises(Stopped):
        run_sweep(spark, files, output, grid)
    fitted_max_iters = []
    original_evaluate = Benchmark.evaluate

    def record_and_evaluate(benchmark, run):
        fitted_max_iters.extend(params.max_iter for params in run)
        return original_evaluate(benchmark, run)

    monkeypatch.setattr(Benchmark, "evaluate", record_and_evaluate)
    for _ in range(2):
        assert collect_sorted(run_sweep(spark, files, output, grid), "max_iter") == [
            (1,),
            (2,),
        ]
    assert fitted_max_iters == [2]

    with open(files, "a") as ratings_file:
        ratings_file.write("\n1::2::3::4")
    with pytest.raises(ValueError, match="input has changed"):
        run_sweep(spark, files, output, ParamGrid([2], [3], [0.1]))


def test_completed_sweep_rejects_changed_input(spark, tmp_path):
    path = tmp_path / "ratings.dat"
    output = f"{tmp_path}/out"
    grid = ParamGrid([1], [1], [0.1])
    lines = ["1::10::5::0", "1::20::3::0", "2::10::4::0", "2::20::5::0"]

    def write_and_sweep(lines):
        path.write_text("\n".join(lines))
        return run_sweep(
            spark, str(path), output, grid, k=1, exclude_seen=True, fits_at_once=1
        )

    assert (
        write_and_sweep(lines).first().hit_rate
        == write_and_sweep(lines[::-1]).first().hit_rate
        == 1
    )
    for changed_lines in (lines * 3, [*lines[:3], "2::20::4::0"]):
        with pytest.raises(ValueError, match="input has changed"):
            write_and_sweep(changed_lines)


def test_selection_saves_best_model_and_params(spark, tastes, tmp_path):
    holdout = make_df(spark, samples.make_synthetic_ratings(seed=1), RATINGS)
    experiments.select_and_refit(
        tastes, holdout, str(tmp_path), ParamGrid([3], [4], [0.1, 50.0])
    )
    results = collect_sorted(
        spark.read.parquet(f"{tmp_path}/results"), "reg_param", "selected"
    )
    assert results == [(0.1, True), (50.0, False)]
    assert (
        spark.read.parquet(f"{tmp_path}/model/params.parquet").first().reg_param == 0.1
    )
    saved_model = FactorModel.load(spark, f"{tmp_path}/model")
    assert collect_sorted(saved_model.users.table.groupBy().sum("n_ratings")) == [
        (1_500,)
    ]
