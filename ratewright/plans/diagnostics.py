"""Diagnostic reports for a fitted factor model, using cleaned ``history`` and ``test`` ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.draws import uniform
from ratewright.functions.numeric import floor_to_power_of_two, root_mean_square
from ratewright.models.factors import FactorModel
from ratewright.operators.ranking_metrics import hit_rate, mean_ndcg, with_hit_flag
from ratewright.operators.rating_metrics import ERROR, rmse
from ratewright.operators.ratings import PAIR, get_top_item_per_user
from ratewright.operators.scores import DEFAULT_K
from ratewright.operators.splits import DEFAULT_SEED
from ratewright.runtime.frames import local_frame, collect_single_row, merge_aggregates
from ratewright.runtime.threads import run_concurrently
from ratewright.runtime.workspace import checkpoint
from ratewright.sources.store import KeyedTable

REPORT_SCHEMA = """
    model string, test_name string, k int, exclude_seen boolean, n_scored bigint, rmse double,
    n_users bigint, hit_rate double, n_ranked bigint, ndcg double
"""
REPORT_KEY = ["model", "test_name", "k", "exclude_seen"]


def record_report(
    model_path: str,
    history: DataFrame,
    test: DataFrame,
    results_path: str,
    test_name: str = "holdout",
    k: int = DEFAULT_K,
) -> DataFrame:
    """Evaluate a saved model with and without already-rated items, and upsert both result rows.

    Existing rows with the same model, ``test_name`` and ``k`` in the keyed table at
    ``results_path`` are replaced. Returns the rows written by this run.
    """
    spark = test.sparkSession
    model = FactorModel.load(spark, model_path)

    def compute_ranking_metrics(exclude_seen: bool) -> dict:
        ranked = checkpoint(model.recommend(k, test, history if exclude_seen else None))
        ndcg = mean_ndcg(ranked, test, k).withColumnRenamed("n_users", "n_ranked")
        metrics = collect_single_row(
            merge_aggregates(hit_rate(ranked, get_top_item_per_user(test), k), ndcg)
        )
        return metrics | {"exclude_seen": exclude_seen}

    errors, *ranking_metrics = run_concurrently(
        spark,
        lambda: collect_single_row(rmse(model.score(test))),
        lambda: compute_ranking_metrics(False),
        lambda: compute_ranking_metrics(True),
    )
    rows = [
        {"model": str(model_path), "test_name": test_name} | errors | m
        for m in ranking_metrics
    ]
    results = KeyedTable(spark, results_path, REPORT_SCHEMA, REPORT_KEY)
    version = results.upsert(local_frame(spark, rows, REPORT_SCHEMA))
    return results.read().filter(f"version = {version}").drop("version")


def cold_start_report(model: FactorModel, test: DataFrame) -> DataFrame:
    """Summarize test rows by cold-start status: scored, unknown user, unknown item or both."""
    status = F.expr(
        """CASE WHEN user_vector IS NULL AND item_vector IS NULL THEN 'cold_both'
                WHEN user_vector IS NULL THEN 'cold_user'
                WHEN item_vector IS NULL THEN 'cold_item'
                ELSE 'scored' END AS status"""
    )
    by_status = model.with_vectors(test, keep_cold=True).groupBy(status)
    report = by_status.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )
    summary = report.selectExpr(
        "collect_list(struct(*)) AS statuses", "sum(n_rows) AS total"
    )
    report_with_total = summary.select(F.inline("statuses"), "total")
    return report_with_total.withColumn("share", F.expr("n_rows / total")).drop("total")


def error_by_item(model: FactorModel, history: DataFrame, test: DataFrame) -> DataFrame:
    """Return the mean rating, mean prediction, RMSE and training rating count per scored item."""
    scored_by_item = model.score(test).groupBy("item_id")
    errors = scored_by_item.agg(
        F.count("*").alias("n_scored"),
        F.avg("rating").alias("mean_rating"),
        F.avg("prediction").alias("mean_prediction"),
        root_mean_square(ERROR).alias("rmse"),
    )
    history_counts = _count_history_by(history, "item_id")
    return history_counts.join(errors, "item_id", "right").fillna(0, ["n_history"])


def metrics_by_activity(
    model: FactorModel, history: DataFrame, test: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Compute hit rate and RMSE by ``band``, a user's rating count floored to a power of two."""
    by_user = model.score(test).groupBy("user_id")
    errors = by_user.agg(
        F.count("*").alias("n"), F.expr(f"sum(pow({ERROR}, 2)) AS squares")
    )
    user_metrics = (
        with_hit_flag(get_top_item_per_user(test), model.recommend(k, test), k)
        .join(errors, "user_id", "left")
        .join(_count_history_by(history, "user_id"), "user_id", "left")
    )
    return user_metrics.groupBy(floor_to_power_of_two("n_history").alias("band")).agg(
        F.expr("count(*) AS n_users"),
        F.expr("count_if(hit) AS n_hits"),
        F.expr("count_if(hit) / count(*) AS hit_rate"),
        F.expr("coalesce(sum(n), 0) AS n_scored"),
        F.expr("sqrt(sum(squares) / sum(n)) AS rmse"),
    )


def recall_by_popularity(
    model: FactorModel, history: DataFrame, test: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Compute recall at ``k`` over distinct test pairs, bucketed by item popularity.

    ``band`` is an item's rating count floored to a power of two. Cold-start pairs count as misses.
    """
    pairs = with_hit_flag(test.select(*PAIR).distinct(), model.recommend(k, test), k)
    items = pairs.groupBy("item_id").agg(
        F.count("*").alias("n"), F.count_if("hit").alias("hits")
    )
    items = items.join(_count_history_by(history, "item_id"), "item_id", "left")
    return items.groupBy(floor_to_power_of_two("n_history").alias("band")).agg(
        F.expr("count(*) AS n_items"),
        F.expr("sum(n) AS n_pairs"),
        F.expr("sum(hits) AS n_hits"),
        F.expr("sum(hits) / sum(n) AS recall"),
    )


def sampled_hit_rate(
    model: FactorModel,
    test: DataFrame,
    fraction: float = 0.1,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the hit rate and its standard error from a random sample of users."""
    is_sampled = uniform("sample", seed, "user_id") < fraction
    sample = get_top_item_per_user(test.filter(is_sampled))
    estimate = hit_rate(model.recommend(k, sample), sample, k)
    user_count = test.agg(F.count_distinct("user_id").alias("n_users"))
    return merge_aggregates(
        user_count, estimate.withColumnRenamed("n_users", "n_sampled")
    ).selectExpr(
        "n_users",
        "n_sampled",
        "n_hits",
        "hit_rate",
        "sqrt(try_divide(hit_rate * (1 - hit_rate), n_sampled)) AS std_error",
    )


def _count_history_by(history: DataFrame, key: str) -> DataFrame:
    return history.groupBy(key).agg(F.count("*").alias("n_history"))
