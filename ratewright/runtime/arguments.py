"""Argument validation, run before any job starts."""

from __future__ import annotations


def require_positive(**values: float) -> None:
    """Raise a ``ValueError`` naming the first argument that is not positive."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
