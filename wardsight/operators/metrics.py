"""Binary classification metrics. Class 1 is positive, and ratios with a zero denominator evaluate to 0."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardsight import runtime
from wardsight.functions.numbers import safe_divide
from wardsight.operators.columns import aggregate, aggregate_to_rows, assign

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

TOTAL_COUNT_SQL = "tp + fp + fn + tn"
METRIC_EXPRESSIONS = {
    "accuracy": safe_divide("tp + tn", TOTAL_COUNT_SQL),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "rmse": f"sqrt({safe_divide('fp + fn', TOTAL_COUNT_SQL)})",
}


@dataclass(frozen=True)
class Slice:
    """A subgroup, defined by the column values that identify it in a report and a SQL filter condition."""

    names: Mapping[str, str | int]
    condition: str


def build_confusion_aggregates(
    label_column: str, condition: str = "true"
) -> dict[str, str]:
    """Build SQL aggregates for the `CONFUSION_CELLS` of the label vs. ``predicted``, filtered by ``condition``."""
    return {
        cell: f"count_if(`{label_column}` = {actual} AND predicted = {predicted} AND ({condition}))"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }


def compute_confusion_counts(
    predictions_df: DataFrame, keys: Sequence[str], label_column: str
) -> DataFrame:
    """Compute confusion counts per key, ignoring rows whose label or prediction is not 0 or 1."""
    return aggregate(predictions_df, keys, build_confusion_aggregates(label_column))


def compute_confusion_matrix(
    predictions_df: DataFrame, keys: Sequence[str], label_column: str
) -> DataFrame:
    """Return four rows per key, with the number of ``patients`` for each pair of actual and predicted labels."""
    count_exprs = build_confusion_aggregates(label_column)
    row_exprs = [
        {
            label_column: str(actual),
            "predicted": str(predicted),
            "patients": count_exprs[cell],
        }
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return aggregate_to_rows(predictions_df, keys, row_exprs)


def compute_confusion_by_slice(
    predictions_df: DataFrame,
    keys: Sequence[str],
    label_column: str,
    slices: Sequence[Slice],
) -> DataFrame:
    """Compute confusion counts per key and slice in a single pass, including empty slices. Slices may overlap."""
    row_exprs = [
        {name: repr(value) for name, value in subgroup.names.items()}
        | build_confusion_aggregates(label_column, subgroup.condition)
        for subgroup in slices
    ]
    return aggregate_to_rows(predictions_df, keys, row_exprs)


def sum_confusion_counts(
    counts_df: DataFrame, keys: Sequence[str], expected_keys: Iterable[Sequence]
) -> DataFrame:
    """Sum partial confusion counts per key, returning zeros for any ``expected_keys`` missing from the input."""
    counts_schema = StructType(
        [counts_df.schema[name] for name in (*keys, *CONFUSION_CELLS)]
    )
    zeros_df = runtime.create_local_df(
        counts_df.sparkSession,
        [(*key, 0, 0, 0, 0) for key in expected_keys],
        counts_schema,
    )
    return aggregate(
        counts_df.unionByName(zeros_df),
        keys,
        {cell: f"sum({cell})" for cell in CONFUSION_CELLS},
    )


def add_metrics(
    counts_df: DataFrame, metric_names: Iterable[str] = tuple(METRIC_EXPRESSIONS)
) -> DataFrame:
    """Add the requested metrics from `METRIC_EXPRESSIONS` to a DataFrame of confusion counts."""
    return assign(counts_df, {name: METRIC_EXPRESSIONS[name] for name in metric_names})


def compute_confusion_by_threshold(
    predictions_df: DataFrame, label_column: str
) -> DataFrame:
    """Compute confusion counts for each ``cutoff_percent`` from 1 to 99, predicting 1 if ``probability`` exceeds it.

    Rows are aggregated once, by the highest threshold they exceed. All thresholds are evaluated from those counts.
    """
    rounded_percent = "CAST(rint(probability * 100) AS INT)"
    bucketed_df = assign(
        predictions_df,
        {
            "cleared": f"{rounded_percent} - IF(probability > {rounded_percent} / 100, 0, 1)"
        },
    )
    counts_df = aggregate(
        bucketed_df, ["cleared", label_column], {"patients": "count(*)"}
    )
    thresholds_df = counts_df.selectExpr(
        "*", "explode(sequence(1, 99)) AS cutoff_percent"
    )
    cell_exprs = [
        f"IF(`{label_column}` = {actual} AND CAST(cleared >= cutoff_percent AS INT) = {predicted}, patients, 0) AS {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return sum_confusion_counts(
        thresholds_df.selectExpr("cutoff_percent", *cell_exprs),
        ["cutoff_percent"],
        zip(range(1, 100)),
    )


def compute_pairwise_agreement(
    predictions_df: DataFrame, run_column: str, entity_column: str, label_column: str
) -> DataFrame:
    """Compare each pair of runs on the entities both scored. The input must have one row per run and entity.

    Entities are first aggregated by their pattern of outcomes across runs, so only the distinct
    patterns are exploded into run pairs.
    """
    outcome_struct = f"named_struct('run', `{run_column}`, 'truth', `{label_column}`, 'guess', predicted)"
    patterns_df = aggregate(
        predictions_df,
        [entity_column],
        {"outcomes": f"sort_array(collect_set({outcome_struct}))"},
    )
    pairs_df = (
        aggregate(patterns_df, ["outcomes"], {"entities": "count(*)"})
        .selectExpr("*", "posexplode(outcomes) AS (place, a)")
        .selectExpr(
            "entities", "a", "explode(slice(outcomes, place + 2, size(outcomes))) AS b"
        )
        .selectExpr("*", "a.run AS run_a", "b.run AS run_b")
        .selectExpr("*", "a.truth = a.guess AS a_right", "b.truth = b.guess AS b_right")
    )

    def build_f1_sql(side: str) -> str:
        actual = f"{side}.truth"
        predicted = f"{side}.guess"
        return safe_divide(
            f"sum(2 * entities * {actual} * {predicted})",
            f"sum(entities * ({actual} + {predicted}))",
        )

    return aggregate(
        pairs_df,
        ["run_a", "run_b"],
        {
            "patients": "sum(entities)",
            "both_right": "sum(IF(a_right AND b_right, entities, 0))",
            "only_a_right": "sum(IF(a_right AND NOT b_right, entities, 0))",
            "only_b_right": "sum(IF(b_right AND NOT a_right, entities, 0))",
            "both_wrong": "sum(IF(a_right OR b_right, 0, entities))",
            "f1_a": build_f1_sql("a"),
            "f1_b": build_f1_sql("b"),
        },
    )
