"""SQL expressions that bin values by ascending edges. Null, NaN and out-of-range values get a null bin index."""

from collections.abc import Sequence
from itertools import pairwise

from wardsight.functions.numbers import double


def bin_right_closed(column: str, edges: Sequence[float]) -> str:
    """Return SQL for the zero-based index of the ``(low, high]`` bin containing the column's value."""
    return _bin_index_sql(f"`{column}` > {{low}} AND `{column}` <= {{high}}", edges)


def bin_left_closed(column: str, edges: Sequence[float]) -> str:
    """Return SQL for the zero-based index of the ``[low, high)`` bin containing the column's value."""
    return _bin_index_sql(f"`{column}` >= {{low}} AND `{column}` < {{high}}", edges)


def _bin_index_sql(condition_template: str, edges: Sequence[float]) -> str:
    when_clauses = [
        f"WHEN {condition_template.format(low=double(low), high=double(high))} THEN {bin_index}"
        for bin_index, (low, high) in enumerate(pairwise(edges))
    ]
    return f"CASE {' '.join(when_clauses)} END"
