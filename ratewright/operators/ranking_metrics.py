"""Ranking quality metrics for recommendation lists.

A *ranking* has ``user_id``, a 1-based ``position`` and ``item_id``, with each item at most once
per user. A null item represents an empty slot. Test ratings must be clean, and are deduplicated
by user-item pair before any join, so a heavy user does not skew the join into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.ranking import dcg_discount, ideal_dcg
from ratewright.operators.ordering import top_k_per_group
from ratewright.operators.ratings import PAIR, get_max_rating_per_pair
from ratewright.runtime.frames import union_all


def find_hits(ranked: DataFrame, test: DataFrame) -> DataFrame:
    """Return the ranked rows found in the test set, with each pair's highest test ``rating``."""
    return ranked.join(get_max_rating_per_pair(test), PAIR)


def count_hits(
    ranked: DataFrame, held_out: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count the users whose single ``held_out`` item is in their top ``k``, as ``n_hits``."""
    hits = ranked.filter(f"position <= {k}").join(held_out.select(*PAIR), PAIR)
    return hits.groupBy(*by).agg(F.count("*").alias("n_hits"))


def compute_hit_rate(hit_counts: DataFrame, held_out: DataFrame, k: int) -> DataFrame:
    """Divide ``n_hits`` by the held-out user count; users without a ranking count as misses."""
    by = [name for name in hit_counts.columns if name != "n_hits"]
    counts = hit_counts.withColumn("n_users", held_out.agg(F.count("*")).scalar())
    return counts.selectExpr(
        *by, f"{k} AS k", "n_users", "n_hits", "try_divide(n_hits, n_users) AS hit_rate"
    )


def hit_rate(ranked: DataFrame, held_out: DataFrame, k: int) -> DataFrame:
    """Return one row with the fraction of held-out users whose item is in their top ``k``."""
    return with_hit_flag(held_out, ranked, k).selectExpr(
        f"{k} AS k",
        "count(*) AS n_users",
        "count_if(hit) AS n_hits",
        "try_divide(count_if(hit), count(*)) AS hit_rate",
    )


def with_hit_flag(held_out: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Add a ``hit`` flag to each held-out row, true if its item is in the user's top ``k``."""
    top_items = ranked.filter(f"position <= {k}").selectExpr(*PAIR, "true AS hit")
    # Prevent a broadcast: Spark estimates a ranking's size as if it had one row per user.
    return held_out.join(top_items.hint("merge"), PAIR, "left").fillna(False, ["hit"])


def hit_rate_curve(positions: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute hit rate and mean reciprocal rank at each cutoff; a null ``position`` is a miss."""
    cutoff_exprs = [
        f"""struct({k} AS k, count_if(position <= {k}) AS n_hits,
                   sum(if(position <= {k}, 1 / position, 0)) AS reciprocals)"""
        for k in cutoffs
    ]
    totals = positions.selectExpr(
        "count(*) AS n_users", f"array({', '.join(cutoff_exprs)}) AS points"
    )
    return totals.selectExpr("n_users", "inline(points)").selectExpr(
        "k",
        "n_users",
        "n_hits",
        "try_divide(n_hits, n_users) AS hit_rate",
        "try_divide(reciprocals, n_users) AS mrr",
    )


def metrics_per_user(
    ranked: DataFrame, test: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute NDCG, precision, recall and average precision per ranked user with test ratings.

    Relevance is binary: every test item is relevant regardless of its rating. Denominators are not
    reduced for lists shorter than ``k``. The definitions match Spark's ``RankingEvaluator``.
    """
    relevant_pairs = test.select(*PAIR).distinct()
    relevant_counts = relevant_pairs.groupBy("user_id").agg(
        F.count("*").alias("n_relevant")
    )
    hit_stats = (
        ranked.join(relevant_pairs.withColumn("relevant", F.lit(True)), PAIR, "left")
        .withColumn(
            "hit_at", F.expr(f"if(relevant AND position <= {k}, position, NULL)")
        )
        .groupBy(*by, "user_id")
        .agg(
            F.count("hit_at").alias("n_hits"),
            F.coalesce(F.sum(dcg_discount("hit_at")), F.lit(0.0)).alias("dcg"),
            F.sort_array(F.collect_list("hit_at")).alias("hits"),
        )
    )
    precision_sum_sql = (
        "aggregate(transform(hits, (p, i) -> (i + 1) / p), 0D, (a, b) -> a + b)"
    )
    return hit_stats.join(relevant_counts, "user_id").select(
        *by,
        "user_id",
        "n_relevant",
        "n_hits",
        "dcg",
        F.least(F.col("dcg") / ideal_dcg("n_relevant", k), F.lit(1.0)).alias("ndcg"),
        F.expr(f"n_hits / {k} AS precision"),
        F.expr("n_hits / n_relevant AS recall"),
        F.expr(f"{precision_sum_sql} / least(n_relevant, {k}) AS average_precision"),
    )


def mean_ndcg(
    ranked: DataFrame, test: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean ``ndcg`` over the ``n_users`` who have both a ranking and test ratings."""
    user_metrics = metrics_per_user(ranked, test, k, by)
    return user_metrics.groupBy(*by).agg(
        F.count("*").alias("n_users"), F.avg("ndcg").alias("ndcg")
    )


def mean_metrics(ranked: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """Return one row with the means of the four metrics from ``metrics_per_user``."""
    return metrics_per_user(ranked, test, k).selectExpr(
        f"{k} AS k",
        "count(*) AS n_users",
        "avg(precision) AS precision_at_k",
        "avg(recall) AS recall_at_k",
        "avg(average_precision) AS map_at_k",
        "avg(ndcg) AS ndcg_at_k",
    )


def graded_ndcg(ranked: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """Compute mean NDCG with each pair's max rating as gain, over users with a positive gain."""
    gains = get_max_rating_per_pair(test.filter("rating > 0"))
    dcg_expr = F.sum(
        F.when(F.expr(f"position <= {k}"), F.col("rating") * dcg_discount("position"))
    )
    ideal = top_k_per_group(gains, ["user_id"], [F.desc("rating")], k)
    ideal = ideal.groupBy("user_id").agg(dcg_expr.alias("ideal"))
    actual = (
        ranked.join(gains, PAIR, "left").groupBy("user_id").agg(dcg_expr.alias("dcg"))
    )
    return actual.join(ideal, "user_id").selectExpr(
        f"{k} AS k",
        "count(*) AS n_users",
        "avg(least(coalesce(dcg, 0) / ideal, 1)) AS ndcg",
    )


def pairwise_mcnemar_test(
    ranked: DataFrame, held_out: DataFrame, model_col: str
) -> DataFrame:
    """Run McNemar's test for each pair of models in ``model_col``, on their common users.

    Users are first aggregated by hit/miss pattern, so model pairs are generated once per pattern
    rather than once per user.
    """
    model_a_col = f"{model_col}_a"
    model_b_col = f"{model_col}_b"
    outcomes = (
        ranked.join(held_out.selectExpr("user_id", "item_id AS held_out_id"), "user_id")
        .groupBy("user_id", model_col)
        .agg(F.expr("bool_or(item_id = held_out_id) AS hit"))
    )
    pattern_counts = (
        outcomes.groupBy("user_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({model_col} AS name, hit))) AS pattern"
            )
        )
        .groupBy("pattern")
        .agg(F.count("*").alias("n"))
    )
    model_pairs = pattern_counts.selectExpr(
        "*", "posexplode(pattern) AS (index, a)"
    ).selectExpr("n", "a", "explode(slice(pattern, index + 2, size(pattern))) AS b")
    counts = model_pairs.groupBy(
        F.col("a.name").alias(model_a_col), F.col("b.name").alias(model_b_col)
    ).agg(
        F.expr("sum(n) AS n_users"),
        F.expr("sum(if(a.hit AND b.hit, n, 0)) AS n_both"),
        F.expr("sum(if(a.hit AND NOT b.hit, n, 0)) AS n_only_a"),
        F.expr("sum(if(b.hit AND NOT a.hit, n, 0)) AS n_only_b"),
    )
    return counts.selectExpr(
        "*",
        "(n_only_a - n_only_b) / n_users AS difference",
        "try_divide(n_only_a - n_only_b, sqrt(n_only_a + n_only_b)) AS z_score",
    )


def coverage_metrics(
    ranked: DataFrame, catalogue: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row with coverage, Gini coefficient, mean popularity and share of seen items.

    The Gini coefficient is computed from a histogram of per-item slot counts, which avoids sorting
    the catalogue. The distinct counts sum to at most ``n_slots``, so the histogram has no more
    than about ``sqrt(2 * n_slots)`` bins.
    """
    recommended_pairs = ranked.selectExpr(*PAIR, "1 AS slot")
    flagged_pairs = union_all(
        [recommended_pairs, history.selectExpr(*PAIR, "1 AS seen")]
    )
    pairs = flagged_pairs.groupBy(*PAIR).agg(
        F.max("slot").alias("slot"), F.max("seen").alias("seen")
    )
    item_stats = pairs.groupBy("item_id").agg(
        F.count("slot").alias("slots"),
        F.count("seen").alias("popularity"),
        F.expr("count(slot * seen) AS seen_slots"),
    )
    item_stats = (
        catalogue.select("item_id").join(item_stats, "item_id", "left").fillna(0)
    )
    histogram = item_stats.groupBy("slots").agg(
        F.count("*").alias("n"),
        F.sum("popularity").alias("popularity"),
        F.sum("seen_slots").alias("seen_slots"),
    )
    totals = histogram.selectExpr(
        "coalesce(sum(slots * n), 0) AS n_slots",
        "coalesce(sum(n), 0) AS n_items",
        "coalesce(sum(n) FILTER (WHERE slots > 0), 0) AS n_recommended",
        "sum(double(slots) * popularity) AS popularity",
        "sum(seen_slots) AS seen_slots",
        "sort_array(collect_list(struct(slots, n))) AS bars",
    )
    gini_numerator_sql = """aggregate(
        bars,
        struct(0L AS below, 0D AS total),
        (so_far, bar) -> struct(
            so_far.below + bar.n,
            so_far.total + double(bar.slots) * bar.n * (2 * so_far.below + bar.n - n_items))
    ).total"""
    return totals.selectExpr(
        "n_slots",
        "n_items",
        "n_recommended",
        "try_divide(n_recommended, n_items) AS coverage",
        f"try_divide({gini_numerator_sql}, double(n_items) * n_slots) AS gini",
        "try_divide(popularity, n_slots) AS mean_popularity",
        "try_divide(seen_slots, n_slots) AS seen_share",
    )
