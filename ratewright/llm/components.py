"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.kernels.contraction import LINKS_PER_BATCH, contract
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.runtime.limits import count_chunks
from ratewright.runtime.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in (``source``, ``target``) edges to its component's minimum, ``least``.

    Each task contracts its local edges into stars. A node shared by several stars connects their
    roots, forming a smaller graph that is contracted next. Roots are re-randomised at each level,
    so even a path graph shrinks by a constant factor. Nodes are shuffled once per star rather
    than once per edge, so high-degree nodes do not become hot keys.
    """
    edges = edges.select("source", "target", F.least("source", "target").alias("least"))
    levels = []
    while True:
        contract_partition = partial(contract, seed=len(levels))
        level = checkpoint(
            # Sort the edges so that a retried task produces the same stars.
            edges.sortWithinPartitions("source", "target")
            .mapInArrow(contract_partition, "node bigint, root bigint, least bigint")
            .groupBy("node")
            .agg(
                F.collect_set("root").alias("roots"),
                F.min("root").alias("root"),
                F.min("least").alias("least"),
                F.expr("min(root) < max(root) OR min(least) < max(least)").alias(
                    "is_shared"
                ),
            )
        )
        n_nodes, n_edges = level.selectExpr(
            "count(*)", "sum(size(roots) * int(is_shared))"
        ).first()
        levels.append((level, n_nodes))
        if not n_edges:
            break
        edges = (
            level.filter("is_shared")
            .select(
                F.col("root").alias("source"), F.explode("roots").alias("target"), "*"
            )
            .filter("source != target OR size(roots) = 1")
            .groupBy("source", "target")
            .agg(F.min("least").alias("least"))
            # More edges per partition means fewer contraction levels.
            .coalesce(count_chunks(n_edges, LINKS_PER_BATCH))
        )

    labels, n_labelled = levels.pop()
    for level, n_nodes in reversed(levels):
        root_labels = labels.selectExpr("node AS root", "least AS reached")
        joined = skew_aware_join(
            level, root_labels, ["root"], "left", estimate_table_bytes(n_labelled, 1)
        )
        labels = checkpoint(
            joined.selectExpr("node", "coalesce(reached, least) AS least")
        )
        n_labelled = n_nodes
    return labels.select("node", "least")
