"""Expressions for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so two comparisons suffice. Both are pushed down to the scan.
    return F.expr(f"`{col_name}` > double('-inf') AND `{col_name}` < double('inf')")


def root_mean_square(sql_expr: str) -> Column:
    """Aggregate a SQL expression to its root mean square, or null if there are no rows."""
    return F.expr(f"sqrt(avg(pow({sql_expr}, 2)))")


def to_fixed_point(col_name: str, decimals: int) -> Column:
    """Scale a value by ``10**decimals`` and round it to a fixed-point integer.

    When used as a sort key, values that differ only by floating-point noise are tied.
    """
    return F.expr(f"floor(`{col_name}` * 1e{decimals} + 0.5D)")


def floor_to_half_star(col_name: str) -> Column:
    """Round a value down to a multiple of 0.5."""
    # Doubles of magnitude 2^52 or more are already integers and can overflow floor's 64-bit result.
    return F.expr(
        f"if(abs(`{col_name}`) < pow(2, 52), floor(`{col_name}` * 2D) / 2D, double(`{col_name}`))"
    )


def floor_to_power_of_two(col_name: str) -> Column:
    """Round a count down to a power of two, returning 0 for zero or null."""
    return F.expr(
        f"if(`{col_name}` > 0, shiftleft(1L, length(bin(`{col_name}`)) - 1), 0L)"
    )
