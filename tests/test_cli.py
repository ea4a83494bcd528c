"""End-to-end tests for every CLI command, from chart files to published tables. Models are kept small for speed."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import run_concurrently, write_files
from wardsight import cli
from wardsight.learners.adaboost import AdaBoost
from wardsight.learners.boosting import Boosting
from wardsight.learners.forest import Forest
from wardsight.learners.validation import Grid
from wardsight.plans.recipes import PARAM_GRIDS, RECIPES
from wardsight.sources import tables
from wardsight.sources.handover import read_table

EXPLORE_OUTPUTS = "column_summary correlations patient_histograms patient_curves signal_histograms signal_curves headline_figures"

# Maps each command line to the tables it must publish in the output directory.
COMMAND_OUTPUTS = {
    "merge {charts} {output}": "merged quarantine",
    "audit-files {charts} {output}": "file_audit",
    "audit-lines {merged} {output}": "consistency_audit",
    "explore {merged} {output}": EXPLORE_OUTPUTS,
    "prepare {lines} {output}": "prepared cohort_means",
    "prepare {lines} {output} --bundle {bundle}": "prepared",
    "train {merged} {lines} {output} --recipe adaboost --last-lines 0": "cut_train cut_test metrics scored_test",
    "features {merged} {lines} {output}": "feature_matrix",
    "compare {lines} {lines} {output}": "comparison",
    "tune {merged} {output} --learner forest --signals hr dbp --line-counts 0 4": "candidates best",
    "tune-train-score {lines} {lines} {output} --learner forest --line-counts 5": "candidates metrics predictions",
    "tune-rollup {lines} {output} --learner adaboost": "rollups",
    "cross-validate {lines} {output} --learner boosting": "out_of_fold fold_scores",
    "refit {lines} {bundle} {output}": "",
    "analyze {trained}/scored_test {bundle} {output}": "subgroups split_importance impurity_importance",
    "score {charts} {bundle} {output} --single-file": "predictions quarantine",
    "explain {lines} {bundle} {output}": "contributions",
    "backtest {lines} {bundle} {output}": "hourly_risk alert_lead_times",
    "apply-uploads {charts} {data}/chart_uploads.parquet {output}": "charts quarantine",
    "apply-feed {lines} {data}/hour_feed.parquet {output} --bundle {bundle}": "lines scores score_changes",
    "watch-charts {charts} {output}": "merged quarantine",
    "stream risk {data}/hour_feed.* {output} --bundle {bundle}": "lines risks",
}


def run(spark, command_line: str, paths: dict) -> None:
    command, kwargs = cli.parse_args(
        [arg.format(**paths) for arg in command_line.split()]
    )
    command(spark, **kwargs)


@pytest.fixture(scope="module")
def paths(spark, sample_dir, tmp_path_factory):
    """Write chart files to disk, merge them into a table, train a model on them and yield the paths."""
    data_dir = Path(sample_dir).with_name("sf0.001")
    root = tmp_path_factory.mktemp("cli")
    files = pq.read_table(data_dir / "chart_files.parquet").to_pylist()
    paths = {
        "data": data_dir,
        "lines": data_dir / "train_hours.parquet",
        "charts": write_files(
            root / "charts", {file["file_path"]: file["file_text"] for file in files}
        ),
        "trained": root,
        "merged": root / "merged",
        "bundle": root / "bundle",
    }
    with pytest.MonkeyPatch.context() as patch:
        for estimator in (
            Boosting(trees=2, max_depth=2),
            AdaBoost(rounds=2),
            Forest(trees=2, max_depth=2),
        ):
            patch.setitem(
                RECIPES,
                estimator.kind,
                replace(RECIPES[estimator.kind], estimator=estimator),
            )
        patch.setitem(
            PARAM_GRIDS,
            "forest",
            Grid(RECIPES["forest"].estimator, {"max_depth": (1, 2)}),
        )
        run(spark, "merge {charts} {trained}", paths)
        run(spark, "train-folders {charts} {trained}", paths)
        yield paths


@pytest.fixture(scope="module")
def outputs(spark, paths, tmp_path_factory):
    """Run every command line and map each to a future holding its output directory."""
    output_dirs = {line: tmp_path_factory.mktemp("output") for line in COMMAND_OUTPUTS}

    def run_command(line: str) -> Path:
        run(spark, line, paths | {"output": output_dirs[line]})
        return output_dirs[line]

    return run_concurrently(run_command, COMMAND_OUTPUTS)


@pytest.mark.parametrize("line", COMMAND_OUTPUTS, ids=lambda line: line.split()[0])
def test_command_publishes_expected_tables(spark, outputs, line):
    output_dir = outputs[line].result()
    assert list(output_dir.glob(f"*/*/{tables.COMPLETE_MARKER}"))
    for name in COMMAND_OUTPUTS[line].split():
        assert not read_table(spark, output_dir / name).isEmpty()


def test_scoring_flat_directory_reproduces_training_run_predictions(
    spark, paths, tmp_path
):
    run(spark, "score {charts}/test {bundle} {output}", paths | {"output": tmp_path})
    [scoring_csv] = tmp_path.glob("predictions/*/*/*.csv")
    [training_csv] = paths["trained"].glob("predictions/*/folder=test/*.csv")
    assert scoring_csv.read_text() == training_csv.read_text()
    assert scoring_csv.read_text().startswith("id,prediction\n")


def test_scoring_stream_requires_bundle(spark):
    with pytest.raises(SystemExit, match="--bundle"):
        run(spark, "stream risk source output", {})


def test_superseded_lists_all_but_the_current_version(spark, tmp_path, capsys):
    for _ in range(2):
        tables.write_parquet(spark.range(1), tmp_path)
    run(spark, "superseded {table}", {"table": tmp_path})
    assert capsys.readouterr().out.split() == [f"file:{tmp_path}/v00000001"]
