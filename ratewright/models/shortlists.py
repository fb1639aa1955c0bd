"""Approximate top-k recommendations that avoid scoring the full user-item grid.

Users with similar vector directions rank items similarly. Users are clustered by direction and
scored only against their cluster's shortlist of candidate items. Shortlist length adapts to each
cluster's covariance, so the same method applies to any data size and distribution.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.draws import hash_bucket
from ratewright.kernels import clusters as kernel
from ratewright.kernels.arrays import to_lists, to_matrix
from ratewright.models.factors import FactorModel
from ratewright.operators.nearest import Vectors, find_top_k_per_tile, find_top_k
from ratewright.operators.ordering import top_k_per_group
from ratewright.operators.scores import DEFAULT_K
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.limits import Limits, count_chunks
from ratewright.runtime.workspace import checkpoint


class Clusters(NamedTuple):
    """Per-cluster centroid, user count, and mean and covariance of normalized user vectors."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def approximate_recommend(
    model: FactorModel,
    k: int = DEFAULT_K,
    n_clusters: int | None = None,
    n_iterations: int = 2,
    reach: float = 2.0,
) -> DataFrame:
    """Return the approximate top ``k`` items for each user, with exact predictions.

    Args:
        n_clusters: More clusters give shorter shortlists. Defaults to about twice the square root
            of the item count, which balances the costs of cluster assignment and scoring.
        n_iterations: Number of k-means iterations over all users.
        reach: Search radius in standard deviations. A shortlist holds the top ``k`` items for the
            cluster mean, plus any item that outranks one of them for a user within this radius.
    """
    n_clusters = (
        2 * math.isqrt(model.items.count) + 1 if n_clusters is None else n_clusters
    )
    require_positive(k=k, n_clusters=n_clusters, n_iterations=n_iterations, reach=reach)
    clusters = find_clusters(model.users, n_clusters, n_iterations)
    shortlists = checkpoint(_build_shortlists(model, clusters, k, reach))
    return _rank_shortlisted_items(model, clusters, shortlists, k)


def find_clusters(users: Vectors, n_clusters: int, n_iterations: int) -> Clusters:
    """Run spherical k-means from random assignments. Tasks emit only per-cluster partial sums."""
    users_df = users.named("id").withColumn("drawn", hash_bucket("id", n_clusters))
    moments = _compute_moments(
        users_df, (n_clusters, users.rank + 1, users.rank + 1), None
    )
    for _ in range(n_iterations):
        centroids = kernel.normalize_vectors(moments[:, -1, :-1])
        moments = _compute_moments(users_df, moments.shape, centroids)
    sizes = moments[:, -1, -1].astype(np.int64)
    mean_moments = moments / sizes.clip(min=1)[:, None, None]
    means = mean_moments[:, -1, :-1]
    covariances = mean_moments[:, :-1, :-1] - means[..., None] * means[:, None]
    return Clusters(centroids, sizes, means, covariances)


def _compute_moments(
    df: DataFrame, shape: tuple[int, ...], centroids: np.ndarray | None
) -> np.ndarray:
    partial_moments = df.mapInArrow(
        lambda batches: kernel.compute_partial_moments(batches, shape, centroids),
        kernel.MOMENTS_SCHEMA,
    )
    indices, values = partial_moments.groupBy("index").sum("value").toArrow().columns
    upper_triangle = np.zeros(shape)
    upper_triangle.put(indices, values)
    return upper_triangle + np.triu(upper_triangle, 1).swapaxes(1, 2)


def _build_shortlists(
    model: FactorModel, clusters: Clusters, k: int, reach: float
) -> DataFrame:
    """Return the ``id`` and ``features`` of the candidate items for each ``cluster``."""
    means = clusters.means
    covariances = clusters.covariances
    rank = model.rank
    means_table = pa.table(
        {"cluster": np.arange(len(means)), "features": to_lists(means)}
    )
    mean_vectors = Vectors(
        model.spark.createDataFrame(means_table), "cluster", len(means), rank
    )
    top_k = model.items.attach(
        find_top_k(mean_vectors, model.items, k), "features"
    ).toArrow()
    cluster_ids = np.asarray(top_k["cluster"])
    top_item_ids = np.asarray(top_k["item_id"])
    top_vectors = to_matrix(top_k["features"], rank)

    def select_candidates(batches):
        for batch in batches:
            item_ids = np.asarray(batch["id"])
            item_vectors = to_matrix(batch["features"], rank)
            for cluster, (mean, covariance) in enumerate(zip(means, covariances)):
                in_cluster = cluster_ids == cluster
                outrank_mask = kernel.may_outrank(
                    item_vectors, top_vectors[in_cluster], mean, covariance, reach
                )
                candidates = batch.filter(
                    outrank_mask | np.isin(item_ids, top_item_ids[in_cluster])
                )
                yield candidates.append_column(
                    "cluster", np.full(len(candidates), cluster)
                )

    items = model.items.named("id").withColumn(
        "features", F.col("features").cast("array<double>")
    )
    return items.mapInArrow(
        select_candidates, "id bigint, features array<double>, cluster bigint"
    )


def _rank_shortlisted_items(
    model: FactorModel, clusters: Clusters, shortlists: DataFrame, k: int
) -> DataFrame:
    """Rank each user's cluster shortlist, splitting large clusters and shortlists into tiles."""
    centroids = clusters.centres
    tile_side = Limits.of(model.spark).tile_side

    @F.arrow_udf("bigint")
    def assign_cluster(features: pa.Array, fallback_clusters: pa.Array) -> pa.Array:
        vectors = to_matrix(features, centroids.shape[1])
        nearest = kernel.assign_clusters(vectors, centroids)
        # Zero vectors score all items equally, so spread them across clusters to avoid skew.
        return pa.array(np.where(vectors.any(axis=1), nearest, fallback_clusters))

    shortlist_sizes = dict(shortlists.groupBy("cluster").count().collect())
    column_counts = [
        count_chunks(shortlist_sizes.get(cluster, 0), tile_side)
        for cluster in range(len(centroids))
    ]
    n_rows_expr = _cluster_lookup_sql(
        [count_chunks(n, tile_side) for n in clusters.sizes]
    )
    n_columns_expr = _cluster_lookup_sql(column_counts)
    tile_expr = f"(tile_row * {max(column_counts)} + tile_column) * {len(centroids)} + cluster AS tile"
    queries = (
        model.users.named("id")
        .withColumn(
            "cluster", assign_cluster("features", hash_bucket("id", len(centroids)))
        )
        .withColumn("tile_row", F.expr(f"pmod(hash(id), {n_rows_expr})"))
        .withColumn(
            "tile_column", F.expr(f"explode(sequence(0, {n_columns_expr} - 1))")
        )
        .selectExpr(
            tile_expr, "id", "features", "CAST(NULL AS array<bigint>) AS paired"
        )
    )
    candidates = (
        shortlists.withColumn(
            "tile_column", F.expr(f"pmod(hash(id), {n_columns_expr})")
        )
        .withColumn("tile_row", F.expr(f"explode(sequence(0, {n_rows_expr} - 1))"))
        .selectExpr(tile_expr, "id", "features")
    )
    top_k = find_top_k_per_tile(queries, candidates, model.rank, k)
    if max(column_counts) > 1:
        top_k = top_k_per_group(
            top_k.drop("position"), ["id"], [F.desc("score"), "partner"], k
        )
    return top_k.selectExpr(
        "id AS user_id", "position", "partner AS item_id", "score AS prediction"
    )


def _cluster_lookup_sql(values: list[int]) -> str:
    """Build a SQL expression that indexes a small integer array by the row's ``cluster``."""
    return f"array({', '.join(f'{value}L' for value in values)})[int(cluster)]"
