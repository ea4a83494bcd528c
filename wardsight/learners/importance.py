"""Feature importance computed from a table of tree nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardsight.functions.numbers import safe_divide
from wardsight.operators.columns import aggregate, aggregate_to_rows
from wardsight.operators.ranking import add_rank


def split_importance(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features per model and ``importance_type``: split count ('weight'), mean gain or mean cover."""

    def build_importance_exprs(feature: str) -> dict[str, str]:
        split_filter = f"FILTER (WHERE left_no != -1 AND feature = '{feature}')"
        return {
            "feature": f"'{feature}'",
            "weight": f"CAST(count(*) {split_filter} AS DOUBLE)",
            "gain": f"coalesce(avg(gain) {split_filter}, 0D)",
            "cover": f"coalesce(avg(cover) {split_filter}, 0D)",
        }

    stats_df = aggregate_to_rows(
        nodes_df,
        ["model_name"],
        [build_importance_exprs(feature) for feature in features],
    )
    importance_df = stats_df.unpivot(
        ["model_name", "feature"], None, "importance_type", "importance"
    )
    importance_df = importance_df.select(
        "model_name", "importance_type", "feature", "importance"
    )
    return add_rank(
        importance_df,
        "importance",
        ["feature"],
        within=["model_name", "importance_type"],
    )


def impurity_importance(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features per model by their fraction of each tree's total gain, averaged over trees with positive gain."""
    gain_exprs = {
        f"_gain_{i}": f"sum(IF(left_no != -1 AND feature = '{feature}', gain, 0))"
        for i, feature in enumerate(features)
    }
    gains_df = aggregate(
        nodes_df,
        ["model_name", "tree_no"],
        {"_gain": "sum(IF(left_no != -1, gain, 0))", **gain_exprs},
    )
    importance_exprs = [
        {
            "feature": f"'{feature}'",
            "importance": safe_divide(
                f"sum(try_divide({gain}, _gain))", "count_if(_gain > 0)"
            ),
        }
        for feature, gain in zip(features, gain_exprs, strict=True)
    ]
    importance_df = aggregate_to_rows(gains_df, ["model_name"], importance_exprs)
    return add_rank(importance_df, "importance", ["feature"], within=["model_name"])
