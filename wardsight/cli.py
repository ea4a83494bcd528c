"""Command-line interface with one subcommand per job.

Each command is a function that takes a SparkSession and paths. Required parameters after the session become
positional arguments, and parameters with defaults become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardsight import runtime, schema
from wardsight.learners.ensemble import PROBABILITY_SQL
from wardsight.plans import (
    analysis,
    exploration,
    ingest,
    preparation,
    scoring,
    selection,
    training,
    tuning,
    updates,
)
from wardsight.plans.bundle import Bundle
from wardsight.plans.recipes import PARAM_GRIDS, RECIPES, Recipe
from wardsight.sources import chart_files, filesystem, tables
from wardsight.sources.catalog import read_parquet_stream
from wardsight.sources.chart_files import read_chart_folder
from wardsight.sources.handover import (
    read_line_table,
    read_table,
    list_superseded_versions,
)
from wardsight.streaming import feed, files, monitors
from wardsight.streaming.job import StreamJob

MAX_REPORT_ROWS = 200

# Streaming jobs with a Parquet source: name -> (input schema, job builder, whether the builder requires a bundle).
STREAMS = {
    "lines": (schema.FEED_MESSAGES_SCHEMA, feed.current_lines, False),
    "signals": (schema.FEED_MESSAGES_SCHEMA, feed.latest_signals, False),
    "onsets": (schema.FEED_MESSAGES_SCHEMA, feed.onsets, False),
    "risk": (schema.FEED_MESSAGES_SCHEMA, feed.patient_risk, True),
    "coverage": (schema.FEED_MESSAGES_SCHEMA, monitors.daily_coverage, False),
    "uploads": (schema.CHART_UPLOADS_SCHEMA, files.score_uploads, True),
    "quality": (schema.SCORED_PATIENTS_SCHEMA, monitors.run_quality, False),
}

ARGUMENTS = {
    "charts": {"help": "folder of .psv chart files, with any subfolders"},
    "lines": {"help": "table of chart lines, in Parquet or CSV"},
    "test_lines": {"help": "table of held-out chart lines"},
    "scored": {
        "help": "table of scored patients, such as a training job's scored_test"
    },
    "uploads": {"help": "Parquet table of chart uploads"},
    "messages": {"help": "Parquet table of ward messages"},
    "source": {"help": "folder in which Parquet files arrive"},
    "bundle": {"help": "the bundle that a training job saved"},
    "table": {"help": "a table that a job published"},
    "output": {"help": "folder that receives the job's tables"},
    "recipe": {"help": "which model to train", "choices": RECIPES},
    "tuned": {
        "help": "output folder of a `tune` run, whose best settings replace those of the recipe"
    },
    "learner": {"help": "which kind of model", "choices": PARAM_GRIDS},
    "model": {
        "help": "which of the bundle's models to use, by default its first",
        "choices": PROBABILITY_SQL,
    },
    "signals": {
        "help": "the measurements to model",
        "nargs": "*",
        "choices": schema.MEASUREMENTS,
        "metavar": "NAME",
    },
    "last_lines": {
        "help": "how many of a chart's last lines to average; 0 means all",
        "type": int,
    },
    "line_counts": {
        "help": "the numbers of last lines to try; 0 means all",
        "type": int,
        "nargs": "+",
    },
    "single_file": {
        "help": "write one prediction file per folder, however large",
        "action": "store_true",
    },
    "job": {"help": "which table to keep up to date", "choices": STREAMS},
    "every": {
        "help": "keep running, with one batch per interval such as '1 minute'; by default catch up and stop"
    },
}


def _show_report(report_df: DataFrame, *sort_cols: str) -> None:
    report_df.orderBy(*sort_cols).show(MAX_REPORT_ROWS, truncate=False)


def _write_report(report_df: DataFrame, output: str, name: str) -> DataFrame:
    report_df = runtime.checkpoint(report_df)
    tables.write_csv(report_df, filesystem.join(output, name))
    return report_df


def _resolve_recipe(
    spark: SparkSession,
    name: str,
    tuned: str | None,
    signals: Sequence[str] | None,
    last_lines: int | None,
) -> Recipe:
    recipe = (
        RECIPES[name]
        if tuned is None
        else tuning.with_best_settings(spark, RECIPES[name], tuned)
    )
    recipe = recipe if signals is None else recipe.with_signals(signals)
    return recipe if last_lines is None else recipe.with_last_lines(last_lines)


def merge(spark: SparkSession, charts: str, output: str) -> None:
    """Merge chart files into one CSV table per folder, truncating each chart at sepsis onset."""
    _show_report(
        ingest.merge_charts(read_chart_folder(spark, charts), output)
        .groupBy("folder")
        .count(),
        "folder",
    )


def audit_files(spark: SparkSession, charts: str, output: str) -> None:
    """Report whether each input file is usable, damaged or empty."""
    audit_df = chart_files.audit_files(
        read_chart_folder(spark, charts, include_empty=True)
    )
    _show_report(
        _write_report(audit_df, output, "file_audit").groupBy("status").count(),
        "status",
    )


def audit_lines(spark: SparkSession, lines: str, output: str) -> None:
    """Report whether each chart's hours, age, gender and labels are consistent."""
    audit_df = ingest.audit_consistency(read_line_table(spark, lines))
    _show_report(
        _write_report(audit_df, output, "consistency_audit")
        .groupBy("consistent")
        .count(),
        "consistent",
    )


def explore(spark: SparkSession, lines: str, output: str) -> None:
    """Write summary statistics, correlations, histograms and density curves for a table of chart lines."""
    _show_report(
        exploration.publish_profiles(read_line_table(spark, lines), output),
        "figure",
        "subject",
    )


def prepare(
    spark: SparkSession, lines: str, output: str, bundle: str | None = None
) -> None:
    """Truncate charts and impute missing values, using cohort means from the input or from a bundle."""
    charts = preparation.build_truncated_charts(read_line_table(spark, lines))
    if bundle is None:
        prepared_df = preparation.prepare_training_lines(charts, output)
    else:
        prepared_df = preparation.prepare_lines(
            charts, Bundle.load(spark, bundle).preparation.cohort_means
        )
    tables.write_parquet(prepared_df, filesystem.join(output, "prepared"))


def features(spark: SparkSession, lines: str, test_lines: str, output: str) -> None:
    """Build standardized features for the training and test sets, as columns and as vectors for other learners."""
    datasets = read_line_table(spark, lines), read_line_table(spark, test_lines)
    fitted_preparation, _ = preparation.publish_feature_matrix(*datasets, output)
    Bundle(fitted_preparation).save(filesystem.join(output, "bundle"))


def train(
    spark: SparkSession,
    lines: str,
    test_lines: str,
    output: str,
    recipe: str = "boosting",
    tuned: str | None = None,
    signals: Sequence[str] | None = None,
    last_lines: int | None = None,
) -> None:
    """Train, evaluate and save a model."""
    datasets = read_line_table(spark, lines), read_line_table(spark, test_lines)
    scored = training.train_and_evaluate(
        *datasets, output, _resolve_recipe(spark, recipe, tuned, signals, last_lines)
    )
    _show_report(analysis.compute_metrics(scored, ["data_set"]), "data_set")


def train_folders(
    spark: SparkSession,
    charts: str,
    output: str,
    recipe: str = "boosting",
    tuned: str | None = None,
    signals: Sequence[str] | None = None,
    last_lines: int | None = None,
) -> None:
    """Train on the chart files in subfolder 'train', evaluate on 'test' and score all other subfolders."""
    resolved_recipe = _resolve_recipe(spark, recipe, tuned, signals, last_lines)
    scored = training.train_from_folders(
        read_chart_folder(spark, charts), output, resolved_recipe
    )
    _show_report(analysis.compute_metrics(scored, ["folder"]), "folder")


def compare(spark: SparkSession, lines: str, test_lines: str, output: str) -> None:
    """Train gradient boosting, AdaBoost and random forest models on the same features, and save the best."""
    datasets = read_line_table(spark, lines), read_line_table(spark, test_lines)
    _show_report(training.compare_learners(*datasets, output), "data_set", "rank_no")


def tune(
    spark: SparkSession,
    lines: str,
    output: str,
    learner: str = "boosting",
    signals: Sequence[str] = schema.SIGNALS,
    line_counts: Sequence[int] = (preparation.RECENT_MEAN.last_lines,),
) -> None:
    """Grid-search a learner's hyperparameters, ranking candidates by cross-validated F1."""
    results_df = tuning.tune(
        read_line_table(spark, lines),
        output,
        PARAM_GRIDS[learner],
        signals,
        line_counts,
    )
    _show_report(results_df.filter("rank_no <= 10"), "rank_no")


def tune_train_score(
    spark: SparkSession,
    lines: str,
    test_lines: str,
    output: str,
    learner: str = "adaboost",
    signals: Sequence[str] | None = None,
    line_counts: Sequence[int] = selection.CANDIDATE_LINE_COUNTS,
) -> None:
    """Select signals by coverage, tune window sizes and hyperparameters, and save the best model and its predictions."""
    datasets = read_line_table(spark, lines), read_line_table(spark, test_lines)
    analysis.compute_metrics(
        selection.tune_train_score(
            *datasets, output, PARAM_GRIDS[learner], signals, line_counts
        ),
        [],
    ).show()


def tune_rollup(
    spark: SparkSession, lines: str, output: str, learner: str = "forest"
) -> None:
    """Rank aggregation strategies: full stay vs. most recent lines, and unweighted vs. last-weighted means."""
    ranking_df = tuning.compare_rollups(
        read_line_table(spark, lines), RECIPES[learner].estimator
    )
    _show_report(_write_report(ranking_df, output, "rollups"), "rank_no")


def cross_validate(
    spark: SparkSession, lines: str, output: str, learner: str = "forest"
) -> None:
    """Write out-of-fold predictions for labelled patients, fitting both statistics and model on the other folds."""
    scored = tuning.out_of_fold_predictions(
        read_line_table(spark, lines), output, RECIPES[learner].estimator
    )
    tables.write_csv(scored, filesystem.join(output, "out_of_fold"))
    _show_report(analysis.compute_metrics(scored, ["fold"]), "fold")


def refit(spark: SparkSession, lines: str, bundle: str, output: str) -> None:
    """Refit a boosting model's leaf values on current data and save it as a new bundle."""
    training.refresh_boosting(
        read_line_table(spark, lines), Bundle.load(spark, bundle), output
    )


def analyze(spark: SparkSession, scored: str, bundle: str, output: str) -> None:
    """Report feature importances and model metrics sliced by stay, gender, age, heart rate and temperature."""
    patients_df = read_table(spark, scored)
    run_cols = ["run_name"] if "run_name" in patients_df.columns else []
    saved_bundle = Bundle.load(spark, bundle)
    report_df = analysis.analyze(
        patients_df.distinct(),
        saved_bundle.nodes(spark),
        output,
        run_cols,
        saved_bundle.feature_names,
    )
    _show_report(report_df, *run_cols, "slice_by", "slice_no")


def score(
    spark: SparkSession,
    charts: str,
    bundle: str,
    output: str,
    model: str | None = None,
    single_file: bool = False,
) -> None:
    """Predict sepsis for new chart files, writing one prediction table per folder sorted by numeric id."""
    inputs = read_chart_folder(spark, charts), Bundle.load(spark, bundle)
    predictions_df = scoring.score_folders(*inputs, output, model, single_file)
    _show_report(
        predictions_df.groupBy("folder", "prediction").count(), "folder", "prediction"
    )


def explain(
    spark: SparkSession, lines: str, bundle: str, output: str, model: str | None = None
) -> None:
    """Decompose each patient's score into per-feature Shapley values."""
    charts = preparation.build_truncated_charts(read_line_table(spark, lines))
    contributions_df = scoring.explain_scores(charts, Bundle.load(spark, bundle), model)
    tables.write_parquet(contributions_df, filesystem.join(output, "contributions"))


def backtest(
    spark: SparkSession, lines: str, bundle: str, output: str, model: str | None = None
) -> None:
    """Score every hour of each chart using only data available at that time, and report alert lead times."""
    charts = preparation.build_full_charts(read_line_table(spark, lines))
    hourly_risk_df = scoring.hourly_risk(charts, Bundle.load(spark, bundle), model)
    hourly_risk_df = tables.write_parquet(
        hourly_risk_df, filesystem.join(output, "hourly_risk")
    )
    lead_times_df = _write_report(
        analysis.alert_lead_times(hourly_risk_df, charts.keys),
        output,
        "alert_lead_times",
    )
    _show_report(lead_times_df.groupBy("outcome").count(), "outcome")


def apply_uploads(spark: SparkSession, charts: str, uploads: str, output: str) -> None:
    """Merge new, corrected and withdrawn files into the stored charts."""
    uploads_df = tables.read_parquet(spark, uploads, schema.CHART_UPLOADS_SCHEMA)
    updates.apply_uploads(read_chart_folder(spark, charts), uploads_df, output)


def apply_feed(
    spark: SparkSession,
    lines: str,
    messages: str,
    output: str,
    bundle: str | None = None,
) -> None:
    """Upsert ward messages into the stored lines and, if a bundle is given, rescore the affected patients."""
    inputs = read_line_table(spark, lines), tables.read_parquet(
        spark, messages, schema.FEED_MESSAGES_SCHEMA
    )
    if bundle is None:
        updates.upsert_feed(*inputs, output)
    else:
        changes_df = updates.rescore_changed(
            *inputs, Bundle.load(spark, bundle), output
        )
        _show_report(
            _write_report(changes_df, output, "score_changes")
            .groupBy("outcome")
            .count(),
            "outcome",
        )


def watch_charts(
    spark: SparkSession, charts: str, output: str, every: str | None = None
) -> None:
    """Ingest chart files into a merged table as they arrive."""
    _run_stream(
        files.merge_files(chart_files.read_chart_folder_stream(spark, charts), output),
        every,
    )


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    bundle: str | None = None,
    every: str | None = None,
) -> None:
    """Incrementally update a table from a stream of ward messages, chart uploads or scored patients."""
    input_schema, build_job, needs_bundle = STREAMS[job]
    if needs_bundle and bundle is None:
        raise SystemExit(f"The streaming job '{job}' needs --bundle.")
    extra_args = [Bundle.load(spark, bundle)] if needs_bundle else []
    _run_stream(
        build_job(
            read_parquet_stream(spark, source, input_schema), output, *extra_args
        ),
        every,
    )


def superseded(spark: SparkSession, table: str) -> None:
    """List the superseded versions of a published table that can be deleted."""
    for version_dir in list_superseded_versions(spark, table):
        print(version_dir)


def _run_stream(job: StreamJob, every: str | None) -> None:
    if every is None:
        job.drain()
    else:
        job.start(every).awaitTermination()


COMMANDS: tuple[Callable[..., None], ...] = (
    merge,
    audit_files,
    audit_lines,
    explore,
    prepare,
    features,
    train,
    train_folders,
    compare,
    tune,
    tune_train_score,
    tune_rollup,
    cross_validate,
    refit,
    analyze,
    score,
    explain,
    backtest,
    apply_uploads,
    apply_feed,
    watch_charts,
    stream,
    superseded,
)


def parse_args(
    argv: Sequence[str] | None = None,
) -> tuple[Callable[..., None], dict[str, str]]:
    """Parse the command line and return the selected command function and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="wardsight", description="Sepsis prediction from hourly charts, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **ARGUMENTS[name],
                )
    kwargs = vars(parser.parse_args(argv))
    return kwargs.pop("command"), kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command in its own SparkSession."""
    command, kwargs = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardsight").setLevel(logging.INFO)
    with runtime.build_session(f"wardsight {command.__name__}") as spark:
        try:
            command(spark, **kwargs)
        finally:
            runtime.cleanup_scratch_dir(spark)
