"""Text builders for the DuckDB statements that state what the analyses return.

The statements work in integer cents (``HUGEINT``) so every sum, ratio and
comparison is exact, independently of how Spark evaluates the same analysis.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A ``decimal(_,2)`` expression as exact integer cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def exact_round(n: str, d: str, places: int) -> str:
    """``n / d`` (integers) rounded half away from zero to ``places`` places, as a double."""
    scale = 10**places
    return (
        f"(CASE WHEN ({d}) = 0 OR ({d}) IS NULL OR ({n}) IS NULL THEN NULL "
        f"ELSE (CASE WHEN (({n}) < 0) <> (({d}) < 0) AND ({n}) <> 0 THEN -1 ELSE 1 END) "
        f"* ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))) / {scale}.0 END)"
    )
