"""Numeric SQL expressions."""

from collections.abc import Iterable


def double_literal(value: float | None) -> str:
    """Return a full-precision double literal, or a typed null for None."""
    return (
        "CAST(NULL AS double)"
        if value is None
        else f"CAST('{float(value)!r}' AS double)"
    )


def double_array(values: Iterable[float]) -> str:
    """Return an array of full-precision double literals."""
    return f"array({', '.join(map(double_literal, values))})"


def flagged_count(n_events: str, capacity_pct: int | str) -> str:
    """Return `capacity_pct` percent of `n_events`, rounded up using integer arithmetic."""
    return f"(({n_events}) * {capacity_pct} + 99) DIV 100"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
