"""Experiments that fit and compare multiple models. All expect cleaned ratings.

Independent fits run concurrently, and only their single-row metrics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from math import sqrt
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numeric import root_mean_square
from ratewright.functions.vectors import dot
from ratewright.models import als
from ratewright.models.als import AlsParams
from ratewright.models.alternation import AlsStep
from ratewright.models.bias import fit_biases
from ratewright.models.factors import FactorModel
from ratewright.models.matrix import RatingMatrix
from ratewright.operators.ordering import exact_percentiles
from ratewright.operators.ranking_metrics import mean_ndcg
from ratewright.operators.rating_metrics import rmse, rmse_with_baseline
from ratewright.operators.ratings import PAIR, narrow
from ratewright.operators.scores import DEFAULT_K
from ratewright.operators.splits import random_split, sides, with_fold
from ratewright.plans.benchmark import ParamGrid, group_by_shared_run
from ratewright.plans.training import save_with_params
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.frames import local_frame, collect_single_row, merge_aggregates
from ratewright.runtime.threads import map_concurrently
from ratewright.runtime.workspace import checkpoint

CROSS_VALIDATION_SCHEMA = """
    fold int, n_ratings bigint, n_test bigint, n_scored bigint, rmse double, baseline_rmse double,
    mean_rmse double
"""
BACKTEST_SCHEMA = """
    train_percent int, cutoff_ts bigint, n_train bigint, n_test bigint, n_scored bigint,
    baseline_rmse double, rmse double
"""
SELECTION_SCHEMA = """
    rank int, max_iter int, reg_param double, n_ratings bigint, n_holdout bigint,
    validation_rmse double, selected boolean, holdout_rmse double
"""
SPREAD_SCHEMA = """
    run int, n_users bigint, n_scored bigint, baseline_rmse double, rmse double, overlap double
"""
VARIANTS_SCHEMA = """
    variant string, n_users bigint, n_scored bigint, min_factor double, ndcg double, rmse double
"""
CONVERGENCE_SCHEMA = """
    iteration int, n_train bigint, n_scored bigint, objective double, train_rmse double,
    holdout_rmse double
"""

VARIANTS = {
    "explicit": {"nonnegative": False, "implicit": False},
    "nonnegative": {"nonnegative": True, "implicit": False},
    "implicit": {"nonnegative": False, "implicit": True},
}


def compute_test_errors(
    test: DataFrame, model: FactorModel, mean_rating: float | None
) -> dict:
    """Compute the RMSE of the model and of the mean-rating baseline on the scorable test rows."""
    return collect_single_row(
        rmse_with_baseline(model.score(test, keep_cold=True), mean_rating)
    )


def _fit_and_evaluate(train: DataFrame, test: DataFrame, params: AlsParams) -> dict:
    matrix = RatingMatrix(train)
    errors = compute_test_errors(test, als.fit(matrix, params), matrix.mean_rating)
    return errors | {"n_train": matrix.n_ratings}


def cross_validate(
    ratings: DataFrame, params: AlsParams = AlsParams(), n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation so that the result does not depend on a single split."""
    spark = ratings.sparkSession
    folds = with_fold(ratings, n_folds, params.seed)

    def evaluate_fold(fold: int) -> dict:
        row = _fit_and_evaluate(
            folds.filter(f"fold != {fold}"), folds.filter(f"fold = {fold}"), params
        )
        return row | {"fold": fold, "n_ratings": row["n_train"] + row["n_test"]}

    rows = map_concurrently(spark, evaluate_fold, range(1, n_folds + 1))
    errors = [row["rmse"] for row in rows if row["rmse"] is not None]
    summary = {"mean_rmse": fmean(errors) if errors else None}
    return local_frame(spark, [row | summary for row in rows], CROSS_VALIDATION_SCHEMA)


def time_backtest(
    ratings: DataFrame,
    params: AlsParams = AlsParams(),
    train_percents: Sequence[int] = (70, 80, 90),
    test_percent: int = 10,
) -> DataFrame:
    """Train on timestamped ratings up to each cutoff and test on the next ``test_percent``.

    Cutoffs are exact percentiles of ``ts``. Rows with the same timestamp stay in the same split.
    """
    if not all(0 < start < start + test_percent <= 100 for start in train_percents):
        raise ValueError(
            "training and test shares must be positive and add up to at most 100"
        )
    spark = ratings.sparkSession
    end_percents = [percent + test_percent for percent in train_percents]
    cutoffs = exact_percentiles(ratings, "ts", sorted({*train_percents, *end_percents}))

    def evaluate_period(percent: int) -> dict:
        ts = F.col("ts")
        start = cutoffs[percent]
        end = cutoffs[percent + test_percent]
        test = ratings.filter((ts > start) & (ts <= end))
        row = _fit_and_evaluate(ratings.filter(ts <= start), test, params)
        return row | {"train_percent": percent, "cutoff_ts": start}

    return local_frame(
        spark, map_concurrently(spark, evaluate_period, train_percents), BACKTEST_SCHEMA
    )


def select_and_refit(
    ratings: DataFrame,
    holdout: DataFrame,
    output_path: str,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Grid-search by validation RMSE, refit on all ratings, and evaluate once on the holdout.

    The holdout is not used for selection; ties go to the smallest configuration. Writes the
    refitted ``model`` and the ``results`` to the new folder ``output_path``. Returns the results.
    """
    spark = ratings.sparkSession
    train, validation = sides(random_split(ratings, seed=grid.base.seed))
    train_matrix, full_matrix = map_concurrently(spark, RatingMatrix, [train, ratings])

    def evaluate_group(group: list[AlsParams]) -> dict[AlsParams, float | None]:
        models = als.fit_in_stages(
            train_matrix, group[0], [params.max_iter for params in group]
        )
        return {
            p: collect_single_row(rmse(m.score(validation)))["rmse"]
            for p, m in zip(group, models)
        }

    candidates = grid.configurations()
    group_results = map_concurrently(
        spark, evaluate_group, group_by_shared_run(candidates)
    )
    errors = {
        params: error for result in group_results for params, error in result.items()
    }
    best_params = min(
        candidates, key=lambda p: float("inf") if errors[p] is None else errors[p]
    )

    model = save_with_params(
        als.fit(full_matrix, best_params), best_params, f"{output_path}/model"
    )
    holdout_metrics = collect_single_row(rmse(model.score(holdout)))
    rows = [
        asdict(params)
        | {
            "n_ratings": full_matrix.n_ratings,
            "n_holdout": holdout_metrics["n_scored"],
            "validation_rmse": errors[params],
            "selected": params == best_params,
            "holdout_rmse": holdout_metrics["rmse"] if params == best_params else None,
        }
        for params in candidates
    ]
    results = local_frame(spark, rows, SELECTION_SCHEMA)
    results.coalesce(1).write.parquet(f"{output_path}/results")
    return results


def measure_seed_variance(
    ratings: DataFrame,
    holdout: DataFrame,
    params: AlsParams = AlsParams(),
    n_runs: int = 5,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Refit with different seeds and report each run's RMSE and top-k ``overlap`` with run 1."""
    require_positive(n_runs=n_runs)
    spark = ratings.sparkSession
    matrix = RatingMatrix(ratings)
    run_params = [replace(params, seed=params.seed + run) for run in range(n_runs)]
    models = map_concurrently(spark, lambda p: als.fit(matrix, p), run_params)
    first_run_pairs = checkpoint(models[0].recommend(k).select(*PAIR))
    n_users = matrix.sizes["user"].n_ids
    # All lists have the same length, so the mean per-user overlap equals the overall overlap.
    n_recommendations = n_users * min(k, matrix.sizes["item"].n_ids)

    def evaluate_run(run: int) -> dict:
        n_shared = models[run].recommend(k).join(first_run_pairs, PAIR).count()
        overlap = n_shared / n_recommendations if n_recommendations else None
        errors = compute_test_errors(holdout, models[run], matrix.mean_rating)
        return errors | {"run": run + 1, "n_users": n_users, "overlap": overlap}

    return local_frame(
        spark, map_concurrently(spark, evaluate_run, range(n_runs)), SPREAD_SCHEMA
    )


def compare_variants(
    ratings: DataFrame,
    holdout: DataFrame,
    params: AlsParams = AlsParams(),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compare explicit, non-negative and implicit ALS models on the same holdout set.

    The implicit model predicts preferences rather than ratings, so its RMSE is null.
    """
    spark = ratings.sparkSession
    matrix = RatingMatrix(ratings)

    def evaluate_variant(name: str) -> dict:
        variant_params = replace(params, **VARIANTS[name])
        model = als.fit(matrix, variant_params)
        metrics = merge_aggregates(
            mean_ndcg(model.recommend(k, holdout), holdout, k),
            rmse(model.score(holdout)),
            model.factors().selectExpr(
                "double(min(array_min(features))) AS min_factor"
            ),
        )
        row = collect_single_row(metrics) | {"variant": name}
        return row | {"rmse": None} if variant_params.implicit else row

    return local_frame(
        spark, map_concurrently(spark, evaluate_variant, VARIANTS), VARIANTS_SCHEMA
    )


def track_convergence(
    ratings: DataFrame, holdout: DataFrame, params: AlsParams = AlsParams()
) -> DataFrame:
    """Report the objective, training RMSE and holdout RMSE after each explicit ALS iteration.

    The objective and training RMSE are derived from the user-side normal equations, so only the
    holdout is scored. Each iteration is evaluated while later iterations are being solved.
    """
    if params.implicit:
        raise ValueError(
            "convergence is measured on ratings, which an implicit model ignores"
        )
    spark = ratings.sparkSession
    matrix = RatingMatrix(ratings)
    n_train = matrix.n_ratings
    (sum_of_squares,) = collect_single_row(
        matrix.ratings.selectExpr("coalesce(sum(rating * rating), 0)")
    ).values()
    penalty = (
        params.reg_param * F.col("n_ratings") * dot("features", "features", params.rank)
    )

    def evaluate_iteration(indexed_step: tuple[int, AlsStep]) -> dict:
        iteration, step = indexed_step
        model = FactorModel(step.users().checkpointed(), step.items())
        factors = model.factors().withColumn("penalty", penalty)
        totals = factors.selectExpr(
            "coalesce(sum(if(side = 'user', -gain, penalty)), 0) AS change",
            "coalesce(sum(penalty), 0) AS penalty",
        )
        row = collect_single_row(merge_aggregates(totals, rmse(model.score(holdout))))
        # With all-zero user factors, the objective is the sum of squared ratings plus item penalty.
        objective = sum_of_squares + row["change"]
        squared_error = max(objective - row["penalty"], 0.0)
        return row | {
            "iteration": iteration,
            "n_train": n_train,
            "objective": objective,
            "train_rmse": sqrt(squared_error / n_train) if n_train else None,
            "holdout_rmse": row["rmse"],
        }

    steps = enumerate(als.iter_als_steps(matrix, params), 1)
    return local_frame(
        spark, map_concurrently(spark, evaluate_iteration, steps), CONVERGENCE_SCHEMA
    )


def bias_curve(
    ratings: DataFrame,
    holdout: DataFrame,
    n_iterations: int = 10,
    damping: float = 10.0,
) -> DataFrame:
    """Compute the bias baseline's training and holdout RMSE per iteration in a single pass."""
    bias_history = fit_biases(ratings, n_iterations, damping)
    residuals = [f"rating - predictions[{index}]" for index in range(n_iterations)]
    points = [
        F.struct(
            F.lit(iteration).alias("iteration"),
            root_mean_square(f"if(is_train, {residual}, NULL)").alias("train_rmse"),
            root_mean_square(f"if(is_train, NULL, {residual})").alias("holdout_rmse"),
        )
        for iteration, residual in enumerate(residuals, 1)
    ]
    totals = bias_history.score(_union_train_and_holdout(ratings, holdout)).agg(
        F.expr("count_if(is_train) AS n_train"),
        F.expr("count_if(NOT is_train) AS n_holdout"),
        F.array(*points).alias("points"),
    )
    curve = totals.select("n_train", "n_holdout", F.inline("points"))
    return curve.select(
        "iteration", "n_train", "n_holdout", "train_rmse", "holdout_rmse"
    )


def _union_train_and_holdout(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    train = narrow(ratings).withColumn("is_train", F.lit(True))
    return train.unionByName(narrow(holdout).withColumn("is_train", F.lit(False)))
