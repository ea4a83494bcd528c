"""Sample weights that correct for class imbalance. Labels are 0 or 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(f"`{label_col}` IN (0, 1)")


def positive_weight(label_col: str, weight: float) -> Column:
    """Return a column that is ``weight`` for positive rows and 1 otherwise."""
    return F.when(F.col(label_col) == 1, float(weight)).otherwise(1.0)


def compute_balanced_class_weights(
    df: DataFrame, label_col: str
) -> tuple[float, float]:
    """Return the (negative, positive) class weights that give each class half of the total weight."""
    num_negatives, num_positives = df.selectExpr(
        f"count_if(`{label_col}` = 0)", f"count_if(`{label_col}` = 1)"
    ).first()
    half_total = (num_negatives + num_positives) / 2
    return half_total / max(num_negatives, 1), half_total / max(num_positives, 1)


def build_balanced_weight_column(df: DataFrame, label_col: str) -> Column:
    """Return a weight column that gives each class half of the total weight. Counts the classes eagerly."""
    neg_weight, pos_weight = compute_balanced_class_weights(df, label_col)
    return F.when(F.col(label_col) == 1, pos_weight).otherwise(neg_weight)
