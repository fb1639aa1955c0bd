"""Error metrics for rating predictions.

All functions take *scored* rows, with ``rating`` and ``prediction``, and average over rows rather
than users. Metrics are null for empty input. ``by`` groups the results by model or segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.draws import uniform_to_poisson, uniform
from ratewright.functions.numeric import floor_to_half_star, root_mean_square
from ratewright.operators.splits import DEFAULT_SEED
from ratewright.runtime.arguments import require_positive

ERROR = "rating - double(prediction)"


def rmse(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rmse`` over the ``n_scored`` rows with a prediction; ``n_cold`` counts the rest."""
    return scored.groupBy(*by).agg(
        F.count("prediction").alias("n_scored"),
        F.expr("count_if(prediction IS NULL) AS n_cold"),
        root_mean_square(ERROR).alias("rmse"),
    )


def rmse_with_baseline(
    scored: DataFrame, baseline_prediction: float | None
) -> DataFrame:
    """Compute ``rmse`` and the ``baseline_rmse`` of a constant prediction on the same rows."""
    return scored.withColumn("constant", F.lit(baseline_prediction).cast("double")).agg(
        F.count("*").alias("n_test"),
        F.count("prediction").alias("n_scored"),
        root_mean_square(ERROR).alias("rmse"),
        root_mean_square("if(prediction IS NULL, NULL, rating - constant)").alias(
            "baseline_rmse"
        ),
    )


def error_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE, MSE, MAE and R-squared. R-squared is null when all ratings are equal."""
    mse_sql = f"avg(pow({ERROR}, 2))"
    variance_sql = "if(min(rating) < max(rating), var_pop(rating), NULL)"
    return scored.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr(f"{mse_sql} AS mse"),
        F.expr(f"avg(abs({ERROR})) AS mae"),
        F.expr(f"1 - try_divide({mse_sql}, {variance_sql}) AS r2"),
    )


def calibration(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean predicted and actual rating for each half-star prediction ``band``."""
    return scored.groupBy(*by, floor_to_half_star("prediction").alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
    )


def error_quantiles(
    scored: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Approximate absolute error percentiles using mergeable sketches, within 0.1% rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = scored.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(F.expr(f"abs({ERROR})"), probabilities, 1_000).alias(
            "abs_error"
        ),
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "abs_error")
    )
    return aggregated.select(*by, "n_rows", quantiles).select(
        *by, "pct", "n_rows", "abs_error"
    )


def bootstrap_rmse(
    scored: DataFrame, n_resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute exact RMSE with a user-level bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each user's weight in a resample is drawn independently, so
    resampling with replacement takes one pass and shuffles only the per-resample totals.
    """
    require_positive(n_resamples=n_resamples)
    user_errors = scored.groupBy("user_id").agg(
        F.count("*").alias("n"), F.expr(f"sum(pow({ERROR}, 2)) AS squares")
    )
    # Resample 0 gives every user a weight of 1, which yields the exact full-sample values.
    resamples = (
        user_errors.withColumn(
            "resample", F.expr(f"explode(sequence(0, {n_resamples}))")
        )
        .withColumn("draw", uniform("bootstrap", seed, "resample", "user_id"))
        .withColumn(
            "times",
            F.when(F.expr("resample = 0"), 1).otherwise(uniform_to_poisson("draw")),
        )
        .groupBy("resample")
        .agg(
            F.expr("sum(times) AS n_users"),
            F.expr("sum(times * n) AS n_rows"),
            F.expr("sqrt(try_divide(sum(times * squares), sum(times * n))) AS rmse"),
        )
    )
    return resamples.selectExpr(
        "coalesce(max(n_users) FILTER (WHERE resample = 0), 0) AS n_users",
        "coalesce(max(n_rows) FILTER (WHERE resample = 0), 0) AS n_rows",
        "max(rmse) FILTER (WHERE resample = 0) AS rmse",
        "stddev(rmse) FILTER (WHERE resample > 0) AS std_error",
        "percentile(rmse, 0.025) FILTER (WHERE resample > 0) AS ci_low",
        "percentile(rmse, 0.975) FILTER (WHERE resample > 0) AS ci_high",
    )
