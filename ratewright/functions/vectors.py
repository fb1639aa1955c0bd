"""Expressions on factor vectors, always in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dot products are unrolled up to this rank, which allows codegen and is about four times faster.
# At much higher ranks, the generated method exceeds the JVM's size limit for compilation.
_MAX_UNROLLED_RANK = 20


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Return the dot product of two vectors of length ``rank``, summed in index order."""
    if 0 < rank <= _MAX_UNROLLED_RANK:
        terms = (
            f"double(`{left_col}`[{j}]) * double(`{right_col}`[{j}])"
            for j in range(rank)
        )
        return F.expr(" + ".join(["0D", *terms]))
    products = f"zip_with(`{left_col}`, `{right_col}`, (x, y) -> double(x) * double(y))"
    return F.expr(f"aggregate({products}, 0D, (total, term) -> total + term)")


def is_nonzero(vector_col: str) -> Column:
    """Return true if any element of the vector is nonzero."""
    return F.expr(f"exists(`{vector_col}`, x -> x != 0)")


def l2_normalize(vector_col: str, rank: int) -> Column:
    """Scale a vector to unit L2 norm, leaving zero vectors unchanged."""
    norms = F.array_repeat(F.sqrt(dot(vector_col, vector_col, rank)), rank)
    return F.zip_with(
        vector_col, norms, lambda x, norm: F.coalesce(F.try_divide(x, norm), F.lit(0.0))
    )


def add(left_col: str, right_col: str) -> Column:
    """Return the element-wise sum of two vectors."""
    return F.expr(
        f"zip_with(`{left_col}`, `{right_col}`, (x, y) -> double(x) + double(y))"
    )
