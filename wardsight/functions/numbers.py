"""Safe arithmetic expressions that never produce NaN or raise.

These helpers return SQL strings. Operators apply them to dozens of columns at once, and Spark parses a SQL
expression much faster than it builds the equivalent through the Column API.
"""

from collections.abc import Sequence


def double(value: float | None) -> str:
    """Return a SQL DOUBLE literal for ``value`` with no loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def finite_or_null(expr: str) -> str:
    """Return SQL that maps NaN and infinity to null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({expr}) < CAST('inf' AS DOUBLE), {expr}, NULL)"


def not_null_bitmask(columns: Sequence[str]) -> str:
    """Return SQL for a bitmask over up to 63 columns, where bit k is set if column k is not null."""
    return " | ".join(
        f"nvl2(`{column}`, {1 << bit_index}L, 0L)"
        for bit_index, column in enumerate(columns)
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for the quotient, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
