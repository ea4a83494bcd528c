"""Column metadata for a learner's training table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

# Standardized values within this tolerance differ only because of summation order, so no split may separate them.
ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LearningTask:
    """Column roles of a training table with one row per ``id_column`` and a binary (0 or 1) ``label``.

    ``categories`` maps each categorical feature to its number of zero-based codes. ``fills`` maps features
    to the value imputed for nulls by learners that cannot handle missing values; the default is 0.
    """

    id_column: str
    label: str
    features: tuple[str, ...]
    categories: Mapping[str, int] = field(default_factory=dict)
    fills: Mapping[str, float] = field(default_factory=dict)

    def fill(self, feature: str) -> float:
        """Return the value imputed for nulls in ``feature``."""
        return self.fills.get(feature, 0.0)

    def filled_features(self) -> dict[str, str]:
        """Return a SQL expression per feature that casts it to double and imputes nulls."""
        return {
            name: f"coalesce(CAST(`{name}` AS DOUBLE), {self.fill(name)}D)"
            for name in self.features
        }


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric Arrow columns as the rows of a float matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )
