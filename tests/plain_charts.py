"""Reference pandas implementation of chart preprocessing, applying the definitions directly to each patient."""

from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from wardsight.schema import (
    AGE_BIN_EDGES,
    CHART_COLUMNS,
    COHORT_COLUMNS,
    SIGNALS,
    STATIC_COLUMNS,
)


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table, representing null and non-finite values as NaN."""
    return (
        pq.read_table(Path(data_dir, f"{name}.parquet"))
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )


def read_charts(data_dir: str, name: str) -> pd.DataFrame:
    """Read chart lines sorted by patient and line number."""
    return (
        read(data_dir, name)
        .astype(dict.fromkeys(CHART_COLUMNS, float))
        .sort_values(["patient_id", "line_no"])
    )


def cut(lines: pd.DataFrame) -> pd.DataFrame:
    """Truncate each patient's chart at sepsis onset."""
    truncated_charts = []
    for _, chart in lines.groupby("patient_id"):
        labels = [
            object() if np.isnan(label) else label for label in chart.sepsis_label
        ]
        run_lengths = [len(list(run)) for _, run in groupby(labels)]
        truncated_charts.append(
            chart.head(
                run_lengths[0] + 1
                if len(run_lengths) == 2
                else 1 if labels[0] == 1 else len(chart)
            )
        )
    return pd.concat(truncated_charts)


def age_group(ages: pd.Series) -> pd.Series:
    """Return the index of the right-closed bin for each age."""
    return pd.cut(ages, AGE_BIN_EDGES, labels=False).astype(float)


def fill_within_patients(lines: pd.DataFrame, signals=SIGNALS) -> pd.DataFrame:
    """Forward-fill and then backward-fill signal and cohort columns within each patient."""
    lines = lines.assign(age_group=age_group(lines.age))
    columns = [*signals, *COHORT_COLUMNS]
    lines[columns] = (
        lines[columns]
        .groupby(lines.patient_id)
        .ffill()
        .groupby(lines.patient_id)
        .bfill()
    )
    return lines


def cohort_means(lines: pd.DataFrame, signals=SIGNALS) -> pd.DataFrame:
    """Compute the per-cohort signal means used for imputation from truncated chart lines."""
    return (
        fill_within_patients(lines, signals)
        .groupby(list(COHORT_COLUMNS))[list(signals)]
        .mean()
    )


def impute_lines(lines: pd.DataFrame, means: pd.DataFrame) -> pd.DataFrame:
    """Impute missing values within each patient, falling back to cohort means."""
    lines = fill_within_patients(lines, means.columns)
    return lines.fillna(
        lines[list(COHORT_COLUMNS)].join(means, on=list(COHORT_COLUMNS))
    )


def aggregate_by_patient(
    lines: pd.DataFrame, means: pd.DataFrame, last_lines: int = 10
) -> pd.DataFrame:
    """Aggregate each patient's last ``last_lines`` imputed lines into one row of unscaled features."""
    recent_by_patient = (
        impute_lines(lines, means)
        .groupby("patient_id")
        .tail(last_lines)
        .groupby("patient_id")
    )
    patients = (
        recent_by_patient[list(means.columns)]
        .mean()
        .join(recent_by_patient[list(STATIC_COLUMNS)].max())
    )
    return patients.assign(iculos_scaled=patients.iculos)


def features(
    lines: pd.DataFrame,
    train_lines: pd.DataFrame,
    signals=SIGNALS,
    last_lines: int = 10,
) -> pd.DataFrame:
    """Build features for ``lines`` using statistics fitted on ``train_lines``. Both must already be truncated."""
    means = cohort_means(train_lines, signals)
    scaled_cols = [*signals, "iculos_scaled"]
    patients = aggregate_by_patient(lines, means, last_lines)
    train_features = aggregate_by_patient(train_lines, means, last_lines)[scaled_cols]
    std = train_features.std(ddof=0)
    patients[scaled_cols] = (patients[scaled_cols] - train_features.mean()) / std.mask(
        std < 1e-12, 1
    )
    return patients
