"""Model bundle: the training artifacts needed for scoring, saved and loaded as one unit."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardsight import runtime, schema
from wardsight.learners.ensemble import Ensemble
from wardsight.operators.columns import union_tables
from wardsight.operators.rollup import Rollup
from wardsight.operators.series import Series
from wardsight.plans.preparation import RECENT_MEAN, Preprocessor, preaggregate_charts
from wardsight.sources import filesystem, tables

_MANIFEST_FILE = "manifest.json"
_ARTIFACT_NAMES = ("cohorts", "scaler", "trees")


class BundleError(ValueError):
    """Raised when a bundle is incomplete or incompatible with the features the library builds."""


@dataclass(frozen=True)
class Bundle:
    """A fitted preprocessor, the ordered feature names, and the models keyed by kind."""

    preparation: Preprocessor
    feature_names: tuple[str, ...] = schema.FEATURES
    models: Mapping[str, Ensemble] = field(default_factory=dict)

    def __post_init__(self):
        used_features = {
            feature
            for model in self.models.values()
            for feature in model.walker.features
        }
        available_features = schema.get_feature_columns(self.preparation.signals)
        if unknown_features := (used_features - set(self.feature_names)) | (
            set(self.feature_names) - set(available_features)
        ):
            raise BundleError(
                f"The bundle names unknown features: {', '.join(sorted(unknown_features))}."
            )

    @classmethod
    def from_tables(
        cls,
        cohort_means_df: DataFrame,
        scaler_df: DataFrame,
        nodes_df: DataFrame,
        kinds: Sequence[str],
        feature_names: Sequence[str] = schema.FEATURES,
        rollup: Rollup = RECENT_MEAN,
    ) -> Self:
        """Build a bundle for the given model ``kinds`` from cohort means, scaler statistics and tree nodes."""
        model_loaders = [partial(Ensemble.from_table, nodes_df, kind) for kind in kinds]
        preprocessor, *models = runtime.run_concurrently(
            nodes_df.sparkSession,
            [
                partial(Preprocessor.from_tables, cohort_means_df, scaler_df, rollup),
                *model_loaders,
            ],
        )
        return cls(
            preprocessor, tuple(feature_names), dict(zip(kinds, models, strict=True))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest bundle at ``path`` without reading training data. Raises `BundleError` if it is incomplete."""
        version_dir = tables.get_current_version(spark, path)
        if version_dir is None or not filesystem.exists(
            spark, filesystem.join(version_dir, _MANIFEST_FILE)
        ):
            raise BundleError(f"There is no complete bundle at {path}.")
        manifest = json.loads(
            filesystem.read(spark, filesystem.join(version_dir, _MANIFEST_FILE))
        )
        if manifest["bytes"] != _get_artifact_sizes(spark, version_dir):
            raise BundleError(
                f"The bundle at {version_dir} is incomplete: its parts are not those that were saved."
            )
        schemas = (
            schema.build_cohort_means_schema(manifest.get("signals", schema.SIGNALS)),
            schema.SCALER_SCHEMA,
            schema.TREE_NODES_SCHEMA,
        )
        paths = (filesystem.join(version_dir, name) for name in _ARTIFACT_NAMES)
        artifacts = [
            spark.read.schema(table_schema).parquet(path)
            for path, table_schema in zip(paths, schemas, strict=True)
        ]
        return cls.from_tables(
            *artifacts,
            manifest["models"],
            manifest["features"],
            Rollup(**manifest["rollup"]),
        )

    def save(self, path: str) -> None:
        """Save the bundle to ``path``. It becomes visible to readers only after every artifact is written."""
        spark = self.preparation.cohort_means.sparkSession
        artifacts = {
            "cohorts": self.preparation.cohort_means,
            "scaler": self.preparation.scaler.to_table(spark),
            "trees": self.nodes(spark),
        }
        with tables.new_version(spark, path) as version_dir:
            write_tasks = [
                partial(df.write.parquet, filesystem.join(version_dir, name))
                for name, df in artifacts.items()
            ]
            runtime.run_concurrently(spark, write_tasks)
            manifest = {
                "signals": self.preparation.signals,
                "features": self.feature_names,
                "rollup": asdict(self.preparation.rollup),
                "models": list(self.models),
                "bytes": _get_artifact_sizes(spark, version_dir),
            }
            filesystem.create(
                spark,
                filesystem.join(version_dir, _MANIFEST_FILE),
                json.dumps(manifest, indent=2).encode(),
            )

    def model(self, kind: str | None = None) -> Ensemble:
        """Return the model of the given kind, defaulting to the first in the bundle."""
        kind = kind or next(iter(self.models), None)
        if kind not in self.models:
            raise BundleError(f"The bundle has no model {kind or 'at all'}.")
        return self.models[kind]

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the tree nodes of all models."""
        empty_df = runtime.create_local_df(spark, [], schema.TREE_NODES_SCHEMA)
        return union_tables(
            [empty_df, *(model.to_table(spark) for model in self.models.values())]
        )

    def features(self, charts: Series) -> DataFrame:
        """Build one row of model features per chart. Nothing is refitted, so patients do not affect each other."""
        preprocessor = self.preparation
        return preprocessor.features(
            preaggregate_charts(
                charts, [preprocessor.rollup.last_lines], preprocessor.signals
            )
        )


def _get_artifact_sizes(spark: SparkSession, version_dir: str) -> dict[str, int]:
    paths = {name: filesystem.join(version_dir, name) for name in _ARTIFACT_NAMES}
    return {
        name: filesystem.size(spark, path)
        for name, path in paths.items()
        if filesystem.exists(spark, path)
    }
