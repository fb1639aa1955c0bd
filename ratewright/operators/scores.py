"""Model-agnostic operations on tables of scored user-item pairs.

``by`` lists the columns that identify the model when one table holds scores from several models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numeric import is_finite
from ratewright.operators.ordering import top_k_per_group
from ratewright.operators.ratings import PAIR
from ratewright.operators.skew import skew_aware_join

DEFAULT_K = 10


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite prediction. A NaN would otherwise rank first."""
    scores_with_ids = scores.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    return scores_with_ids.filter(is_finite("prediction"))


def deduplicate_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per user-item pair, with its highest valid prediction."""
    return (
        filter_valid_scores(scores)
        .groupBy(*by, *PAIR)
        .agg(F.max("prediction").alias("prediction"))
    )


def top_k(scores: DataFrame, k: int = DEFAULT_K, by: Sequence[str] = ()) -> DataFrame:
    """Return each user's top ``k`` items with their ``position``; ties go to the lower item id.

    Expects the output of ``deduplicate_scores``.
    """
    ranked = top_k_per_group(
        scores, [*by, "user_id"], [F.desc("prediction"), "item_id"], k
    )
    return ranked.select(*by, "user_id", "position", "item_id", "prediction")


def join_test_ratings(scores: DataFrame, test: DataFrame) -> DataFrame:
    """Join clean test rows, including duplicates, to ``deduplicate_scores`` output by pair."""
    return skew_aware_join(test.select(*PAIR, "rating"), scores, PAIR)


def fill_missing_models(
    metrics: DataFrame, scores: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row with ``count_cols`` set to zero for each model in ``scores`` without metrics."""
    models = scores.select(*by).distinct()
    return models.join(metrics, list(by), "left").fillna(0, list(count_cols))
