"""Row numbering, stratified fold assignment and ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsight.functions.names import numeric_sort_key
from wardsight.operators.columns import assign
from wardsight.operators.series import Series, running_total, total


def number_by_numeric_id(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add a 1-based ``row_no`` per key in numeric ID order (2 before 10). IDs must be unique per key."""
    series = Series.of(
        df.withColumn("_sort_key", numeric_sort_key(id_column)), keys, "_sort_key"
    )
    return series.sweep({"row_no": running_total()}).rows.drop("_sort_key")


def assign_stratified_folds(
    df: DataFrame, id_column: str, label_column: str, num_folds: int
) -> DataFrame:
    """Split each class, ordered by ID, into ``num_folds`` contiguous folds of near-equal size.

    Adds ``fold`` and ``class_row``, the row's 0-based index within its class.
    """
    numbered_df = (
        Series.of(df, [label_column], id_column)
        .sweep({"_place": running_total(), "_size": total()})
        .rows
    )
    folds_df = assign(
        numbered_df,
        {
            "class_row": "_place - 1",
            "fold": f"CAST({num_folds} * (_place - 1) DIV _size AS INT)",
        },
    )
    return folds_df.drop("_place", "_size")


def add_rank(
    report_df: DataFrame,
    score_column: str,
    tiebreakers: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank_no`` by descending score. Intended for aggregated reports, such as one row per model."""
    window = Window.partitionBy(*within).orderBy(F.desc(score_column), *tiebreakers)
    return report_df.withColumn("rank_no", F.row_number().over(window))
