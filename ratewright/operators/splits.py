"""Split clean ratings into training and test sets."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.draws import uniform
from ratewright.operators.ordering import add_group_row_numbers, top_k_per_group
from ratewright.operators.ratings import PAIR
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.limits import Limits
from ratewright.runtime.workspace import checkpoint
from ratewright.sources.tables import write_table

DEFAULT_SEED = 42
DEFAULT_WEIGHTS = {"train": 0.8, "test": 0.2}


class TrainTestSplit(NamedTuple):
    """The training and test sets of a split."""

    train: DataFrame
    test: DataFrame


def _rating_desc_order(ratings: DataFrame) -> list[Column]:
    ts_order = [F.asc_nulls_last("ts")] if "ts" in ratings.columns else []
    return [F.desc("rating"), F.asc("item_id"), *ts_order]


def rank_ratings(ratings: DataFrame) -> DataFrame:
    """Rank each user's rows by descending rating, breaking ties by item id, then earlier ``ts``."""
    return add_group_row_numbers(ratings, ["user_id"], _rating_desc_order(ratings))


def get_held_out_rows(ratings: DataFrame) -> DataFrame:
    """Return only the ``leave_one_out`` test set; each task emits just one row per user."""
    return top_k_per_group(ratings, ["user_id"], _rating_desc_order(ratings), 1).drop(
        "position"
    )


def leave_one_out(ratings: DataFrame) -> DataFrame:
    """Add ``split``: ``test`` for exactly one highest-rated row per user, otherwise ``train``."""
    ts_order = ["ts IS NULL", "ts"] if "ts" in ratings.columns else []
    return _hold_out_first_per_user(ratings, ["-rating", "item_id", *ts_order])


def leave_last_out(ratings: DataFrame) -> DataFrame:
    """Add ``split``: ``test`` for each user's latest row, regardless of its rating.

    A null ``ts`` is treated as oldest. Ties go to the higher rating, then the lower item id.
    """
    return _hold_out_first_per_user(
        ratings, ["ts IS NULL", "~ts", "-rating", "item_id"]
    )


def _hold_out_first_per_user(ratings: DataFrame, order_by: list[str]) -> DataFrame:
    """Label each user's first row by ``order_by`` as ``test``, sorting as few rows as possible.

    Each user's minimum sort key is aggregated and joined back, so only the matching rows need
    ranking. If there are too many users to broadcast, this applies only to hot users: for the
    rest, a window is cheaper than a join.
    """
    limits = Limits.of(ratings.sparkSession)
    sort_key = F.expr(f"struct({', '.join(order_by)})")
    user_stats = ratings.groupBy("user_id").agg(
        F.min(sort_key).alias("_least"), F.count("*").alias("n")
    )
    user_stats = checkpoint(user_stats)
    is_hot = F.col("n") > limits.group_rows
    n_users, n_hot, max_user_rows = user_stats.agg(
        F.count("*"), F.count_if(is_hot), F.max("n")
    ).first()
    if estimate_table_bytes(n_users, len(order_by)) > limits.broadcast_bytes:
        user_stats = user_stats.filter(is_hot)
        n_users = n_hot
    joined = skew_aware_join(
        ratings,
        user_stats.drop("n"),
        ["user_id"],
        "left",
        estimate_table_bytes(n_users, len(order_by)),
    )
    # A null check would be pushed down into one branch's join, which then needs its own broadcast.
    is_candidate = sort_key.eqNullSafe(F.coalesce("_least", sort_key))
    candidates, non_candidates = (
        joined.filter(condition).drop("_least")
        for condition in (is_candidate, ~is_candidate)
    )
    ranked = add_group_row_numbers(
        candidates, ["user_id"], list(map(F.expr, order_by)), max_user_rows
    )
    split_expr = F.expr("if(position = 1, 'test', 'train') AS split")
    labelled = ranked.select(*ratings.columns, split_expr)
    return labelled.unionByName(non_candidates.withColumn("split", F.lit("train")))


def random_split(
    ratings: DataFrame,
    weights: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``split`` in proportion to ``weights``: by default 80% ``train``, 20% ``test``.

    Assignment uses a hash of the seed and the user-item pair, so all rows of a pair get the same
    split, the result is independent of input order and partitioning, and no shuffle is needed.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    if not weights:
        raise ValueError("a split needs at least one weight")
    require_positive(**weights)
    random_value = uniform("split", seed, *PAIR) * sum(weights.values())
    *leading_splits, last_split = weights
    upper_bounds = accumulate(weights.values())
    cases = [
        F.when(random_value < bound, name)
        for name, bound in zip(leading_splits, upper_bounds)
    ]
    return ratings.withColumn("split", F.coalesce(*cases, F.lit(last_split)))


def stratified_split(
    ratings: DataFrame, test_percent: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``test`` for a random ``test_percent`` of each user's pairs, rounded down.

    Unlike a plain random split, this leaves every user a training row, so the test set has no
    cold-start users. All rows of a pair get the same split.
    """
    if not 0 < test_percent < 100:
        raise ValueError(f"test_percent must lie between 0 and 100, not {test_percent}")
    pairs = (
        ratings.select(*PAIR)
        .distinct()
        .withColumn("draw", uniform("strata", seed, *PAIR))
    )
    ranked_pairs = add_group_row_numbers(
        checkpoint(pairs), ["user_id"], ["draw", "item_id"]
    )
    # Select a pair each time the user's cumulative test quota reaches the next integer.
    is_test_sql = (
        f"position * {test_percent} DIV 100 > (position - 1) * {test_percent} DIV 100"
    )
    test_pairs = ranked_pairs.filter(is_test_sql).selectExpr(*PAIR, "'test' AS split")
    labelled = skew_aware_join(ratings, test_pairs, PAIR, "left").fillna(
        "train", ["split"]
    )
    return labelled.select(*ratings.columns, "split")


def with_fold(ratings: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a uniformly random ``fold`` from 1 to ``n_folds``, shared by all rows of a pair."""
    require_positive(n_folds=n_folds)
    return ratings.withColumn(
        "fold", (uniform("fold", seed, *PAIR) * n_folds).cast("int") + 1
    )


def sides(labelled: DataFrame) -> TrainTestSplit:
    """Separate ratings into training and test sets by their ``split`` column."""
    return TrainTestSplit(
        *(
            labelled.filter(f"split = '{name}'").drop("split")
            for name in TrainTestSplit._fields
        )
    )


def write_split(labelled: DataFrame, path: str) -> DataFrame:
    """Write ratings to a new directory, partitioned by ``split``, and read them back."""
    return write_table(labelled, path, "split")


def leave_one_out_sizes(ratings: DataFrame) -> DataFrame:
    """Compute leave-one-out train and test statistics from counts, without building the split.

    For each set, ``n_cold`` counts rows whose user or item is missing from the other set, and
    ``n_leaked`` counts rows whose user-item pair also appears in the other set.
    """
    pair_stats = ratings.groupBy(*PAIR).agg(
        F.max("rating").alias("rating"), F.count("*").alias("n")
    )
    user_stats = pair_stats.groupBy("user_id").agg(
        F.expr("min(struct(-rating, item_id, n)) AS held"), F.sum("n").alias("n_rows")
    )
    held_out_stats = user_stats.groupBy("held.item_id").agg(
        F.expr("count(*) AS n_test"),
        F.expr("count_if(n_rows = 1) AS n_lone_users"),
        F.expr("count_if(held.n > 1) AS n_test_leaked"),
        F.expr("sum(held.n - 1) AS n_train_leaked"),
    )
    item_stats = (
        ratings.groupBy("item_id")
        .count()
        .join(held_out_stats, "item_id", "left")
        .fillna(0)
    )
    item_stats = item_stats.withColumn("n_train", F.expr("count - n_test"))
    # Per-item contribution to each output column, as (train, test) SQL expressions.
    metric_exprs = {
        "n_rows": ("n_train", "n_test"),
        "n_users": ("n_test - n_lone_users", "n_test"),
        "n_items": ("int(n_train > 0)", "int(n_test > 0)"),
        "n_cold": (
            "if(n_test = 0, n_train, 0)",
            "if(n_train = 0, n_test, n_lone_users)",
        ),
        "n_leaked": ("n_train_leaked", "n_test_leaked"),
    }
    split_structs = [
        F.struct(
            F.lit(split_name).alias("split"),
            *(
                F.expr(f"coalesce(sum({exprs[i]}), 0) AS {name}")
                for name, exprs in metric_exprs.items()
            ),
        )
        for i, split_name in enumerate(TrainTestSplit._fields)
    ]
    return item_stats.agg(F.array(*split_structs).alias("rows")).select(
        F.inline("rows")
    )
