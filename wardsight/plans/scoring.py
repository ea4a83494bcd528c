"""Batch scoring of new charts with a saved model bundle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight import runtime, schema
from wardsight.functions.numbers import double, not_null_bitmask
from wardsight.learners.shapley import Explainer
from wardsight.operators.columns import (
    aggregate,
    build_double_array_sql,
    build_literal_array_sql,
    assign,
)
from wardsight.operators.imputation import impute_cohort_means
from wardsight.operators.ranking import number_by_numeric_id
from wardsight.operators.rollup import add_rolling_aggregates
from wardsight.operators.series import (
    Series,
    join_per_key,
    latest_or_first,
    running_bits,
    running_total,
)
from wardsight.plans import ingest
from wardsight.plans.bundle import Bundle, BundleError
from wardsight.plans.preparation import build_truncated_charts, add_age_group
from wardsight.schema import COHORT_COLUMNS, LABEL_COL, LINE_COL, PATIENT_COL
from wardsight.sources import filesystem, tables


def score_charts(
    charts: Series, bundle: Bundle, model_kind: str | None = None
) -> DataFrame:
    """Return one row per chart with its features and one model's ``score``, ``probability`` and ``predicted``."""
    return bundle.model(model_kind).transform(bundle.features(charts))


def score_with_all_models(features_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return one row per input row and ``model_name``, with that model's ``score`` and ``predicted``."""
    score_columns = {
        f"{kind}_score": model.score(features_df.sparkSession)
        for kind, model in bundle.models.items()
    }
    stack_args = [
        f"'{kind}', {kind}_score, {model.predicted(f'{kind}_score')}"
        for kind, model in bundle.models.items()
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model_name, score, predicted)"
    return features_df.withColumns(score_columns).selectExpr(
        *features_df.columns, stack_expr
    )


def explain_scores(
    charts: Series, bundle: Bundle, model_kind: str | None = None
) -> DataFrame:
    """Return one row per chart and ``feature`` with its value (``amount``) and Shapley ``contribution`` to the score.

    A chart's contributions sum to its score minus ``base_score``, the expected score when no feature is known.
    """
    features_df = bundle.features(charts)
    feature_names = bundle.feature_names
    explainer = Explainer(bundle.model(model_kind), feature_names)
    contributions_df = features_df.withColumn(
        "shares", explainer.contributions(features_df.sparkSession)
    )
    return contributions_df.selectExpr(
        *charts.keys,
        f"inline(arrays_zip({build_literal_array_sql(feature_names)}, {build_double_array_sql(feature_names)}, shares)) AS (feature, amount, contribution)",
        f"{double(explainer.base_score)} AS base_score",
    )


def export_predictions(
    predictions_df: DataFrame, group_col: str, path: str, single_file: bool = False
) -> DataFrame:
    """Write ``id`` and ``prediction`` as one CSV table per ``group_col`` value, sorted by numeric id.

    Large tables are split into part files unless ``single_file`` is set. Returns the rows with their ``row_no``.
    """
    checkpointed_df = runtime.checkpoint(
        predictions_df.select(group_col, "id", "prediction")
    )
    numbered_df = runtime.checkpoint(
        number_by_numeric_id(checkpointed_df, [group_col], "id").select(
            *checkpointed_df.columns, "row_no"
        )
    )
    tables.write_csv(
        numbered_df,
        path,
        split_by=group_col,
        order_by="row_no",
        single_file=single_file,
    )
    return numbered_df


def publish_folder_predictions(
    scored: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Write scored chart files to the ``predictions`` table, split by folder, using `export_predictions`."""
    predictions_df = scored.withColumnsRenamed(
        {PATIENT_COL: "id", "predicted": "prediction"}
    )
    return export_predictions(
        predictions_df, "folder", filesystem.join(output, "predictions"), single_file
    )


def score_folders(
    files_df: DataFrame,
    bundle: Bundle,
    output: str,
    model_kind: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score every chart file with at least one valid line and write each folder's ``predictions``."""
    charts = build_truncated_charts(ingest.read_valid_lines(files_df, output))
    return publish_folder_predictions(
        score_charts(charts, bundle, model_kind), output, single_file
    )


def build_hourly_features(charts: Series, bundle: Bundle) -> DataFrame:
    """Compute point-in-time features for every line, as if the chart ended at that line.

    Recomputing each chart prefix would take quadratic time. However, once a column has a non-null value,
    filling the prefix gives the same result as filling the whole chart; before that, the column is null on
    every line. One fill pass, a cumulative bitmask of observed columns and one trailing window therefore suffice.
    """
    preprocessor = bundle.preparation
    signals = bundle.preparation.signals
    if preprocessor.rollup.mean_kind != "plain" or preprocessor.rollup.last_lines < 1:
        raise BundleError(
            "Hourly features need a bundle that takes the plain mean of a fixed number of lines."
        )
    fill_columns = (*signals, *COHORT_COLUMNS)
    scan_specs = {name: latest_or_first(name) for name in fill_columns}
    scan_specs |= {
        "position": running_total(),
        "seen": running_bits(not_null_bitmask(fill_columns)),
    }
    filled_df = add_age_group(charts, signals).sweep(scan_specs).rows

    copy_and_null_exprs = {
        f"{signal}_own": signal for signal in signals
    } | dict.fromkeys(signals, "CAST(NULL AS DOUBLE)")
    imputed_df = impute_cohort_means(
        assign(filled_df, copy_and_null_exprs),
        preprocessor.cohort_means,
        COHORT_COLUMNS,
        signals,
    )
    window_aggs = {name: f"max({name})" for name in (*COHORT_COLUMNS, "iculos")} | {
        "recent_lines": "count(*)"
    }
    for signal in signals:
        window_aggs |= {signal: f"avg({signal})", f"{signal}_own": f"sum({signal}_own)"}
    rolling_df = add_rolling_aggregates(
        imputed_df, charts.keys, "position", preprocessor.rollup.last_lines, window_aggs
    )

    observed_flags = {
        f"{name}_so_far": f"getbit(seen, {bit_index}) = 1"
        for bit_index, name in enumerate(fill_columns)
    }
    cohort_observed = " AND ".join(f"{name}_so_far" for name in COHORT_COLUMNS)
    feature_exprs = {
        name: f"IF({name}_so_far, {name}, NULL)" for name in COHORT_COLUMNS
    } | {"iculos_scaled": "CAST(iculos AS DOUBLE)"}
    for name in signals:
        feature_exprs[name] = (
            f"CASE WHEN {name}_so_far THEN {name}_own / recent_lines WHEN {cohort_observed} THEN {name} END"
        )
    features_df = assign(assign(rolling_df, observed_flags), feature_exprs)
    features_df = features_df.selectExpr(
        *charts.keys,
        LINE_COL,
        "position",
        LABEL_COL,
        *schema.get_feature_columns(signals),
    )
    return preprocessor.scaler.apply(features_df)


def hourly_risk(
    charts: Series, bundle: Bundle, model_kind: str | None = None
) -> DataFrame:
    """Score every line using point-in-time features and flag each patient's ``first_alert``."""
    keys = list(charts.keys)
    scored_df = bundle.model(model_kind).transform(
        build_hourly_features(charts, bundle)
    )
    scored_df = runtime.stage(
        scored_df.select(*keys, LINE_COL, "position", LABEL_COL, "score", "predicted")
    )
    first_alerts_df = aggregate(
        scored_df.filter("predicted = 1"), keys, {"alert_line": f"min({LINE_COL})"}
    )
    joined_df = join_per_key(scored_df, first_alerts_df, keys, LINE_COL)
    return joined_df.select(
        *scored_df.columns,
        F.col(LINE_COL).eqNullSafe(F.col("alert_line")).alias("first_alert"),
    )
