"""Expressions for ranking metrics and recommendation lists."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def dcg_discount(position_col: str) -> Column:
    """Return the DCG discount for a 1-based position."""
    return F.expr(f"1 / log2(`{position_col}` + 1)")


def ideal_dcg(n_relevant_col: str, k: int) -> Column:
    """Return the ideal DCG at ``k``, with all of a user's relevant items ranked first."""
    idcg_values = accumulate(
        1 / math.log2(position + 1) for position in range(1, k + 1)
    )
    idcg_literals = ", ".join(f"{idcg!r}D" for idcg in idcg_values)
    return F.expr(f"array(0D, {idcg_literals})[int(least(`{n_relevant_col}`, {k}))]")


def extract_item_ids(recommendations_col: str, k: int | None = None) -> Column:
    """Extract recommended item ids, optionally only the first ``k``. Null entries give null ids."""
    ids = F.col(recommendations_col).getField("item_id")
    return ids if k is None else F.slice(ids, 1, k)


def as_doubles(values: Column) -> Column:
    """Cast a numeric array to ``array<double>`` for ranking evaluators, rounding if necessary."""
    return values.cast("array<double>")
