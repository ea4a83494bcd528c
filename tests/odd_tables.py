"""Generate small input tables of edge-case rows. All data, including the malformed chart text, is synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardsight.learners.ensemble import Node
from wardsight.schema import (
    FEATURES,
    COLUMN_TO_HEADER,
    MEASUREMENTS,
    SCALED_FEATURES,
    SIGNALS,
)
from wardsight.sources.catalog import TABLE_SCHEMAS

SEED = 7
EDGE_CASE_IDS = (
    "",
    " p_1",
    "p_1 ",
    "P_1",
    "p_01",
    "007",
    "null",
    "NaN",
    "#p_3",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    "p_\u0663",
    'p_4, "moved"',
    "back\\slash",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "bed9_p_0000000000000000000000",
    "p_9000000000000000000174",
)
LABEL_PATTERNS = (
    [0],
    [1],
    [None],
    [None, None],
    [None, 1, 1],
    [0, 0, None],
    [1, None],
    [1, None, None],
    [0, None, 1, 1],
    [1, 1, 0, 0],
    [1, 0, 1],
    [0, 1, 0, 1],
    [0, 2, 2],
    [0, 1, 2],
    [0] * 11,
    [0] * 25,
    [0] * 14 + [1] * 4,
    [0] * 3 + [1] * 9,
    [0, 1] + [0] * 12,
)
EDGE_CASE_FIELDS = (
    *(
        "",
        " ",
        " 7 ",
        "1.2e2",
        "+.5",
        "5.",
        "1.0",
        "-0",
        "1E+1",
        "1.5",
        "3000000000",
        "1e19",
        "1e999",
        "-1e999",
    ),
    *(
        "nan",
        "inf",
        "err",
        "37,5",
        ">500",
        "1d",
        "0x1p3",
        "\t7",
        '"7"',
        "\u0663",
        "1_0",
        ".",
        "-",
        "1e",
    ),
)
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def _generate_chart(rng: Random, labels: list) -> list[dict]:
    """Lines with gaps everywhere, a constant column, a column that is never measured, and changing cohorts."""
    fill_rates = {name: rng.choice([0, 0.1, 0.5, 0.9]) for name in MEASUREMENTS}
    ages = rng.choice(
        [
            [None],
            [0.0],
            [18.0],
            [30.0, None],
            [45.5],
            [45.5],
            [70.0, 70.5, None],
            [100.0, 111.0],
            [math.nan, 62.0],
        ]
    )
    genders = rng.choice([[0], [0], [1], [1], [None], [0, 1, None], [2]])
    rows, hour = [], rng.choice([0, 0, 25, 50, 395])
    for label in labels:
        hour += rng.choice([1, 1, 1, 1, 1, 0, 3, -2])
        row = {
            name: (
                round(rng.gauss(50, 10), 1)
                if rng.random() < fill_rate
                else rng.choice([None, None, math.nan, math.inf])
            )
            for name, fill_rate in fill_rates.items()
        }
        row |= {
            "magnesium": rng.choice([2.0, None]),
            "calcium": None,
            "hosp_adm_time": -3.5,
        }
        row |= {
            "age": rng.choice(ages),
            "gender": rng.choice(genders),
            "sepsis_label": label,
        }
        rows.append(row | {"iculos": None if rng.random() < 0.1 else hour})
    return rows


def _generate_hourly_rows(rng: Random, num_regular_patients: int) -> list[dict]:
    """Generate skewed hourly rows: two patients hold half of them. Line numbers can be negative or exceed 32 bits."""
    patient_ids = [
        *EDGE_CASE_IDS,
        *(f"p_{number}" for number in range(1, num_regular_patients)),
    ]
    labels = {patient_id: rng.choice(LABEL_PATTERNS) for patient_id in patient_ids}
    labels["p_0"] = [rng.choice([0, 0, 0, 1, None]) for _ in range(400)]
    labels["long_stay"] = [0] * 203 + [1] * 90
    rows = []
    for patient_id, pattern in labels.items():
        line_no = rng.choice([0, 0, -50, 2**40, -(2**62)])
        for row in _generate_chart(rng, pattern):
            line_no += rng.choice([1, 1, 1, 7, 2**33])
            rows.append({"patient_id": patient_id, "line_no": line_no, **row})
    rng.shuffle(rows)
    return rows


def _generate_file_text(rng: Random, labels: list) -> str:
    columns = rng.sample(list(COLUMN_TO_HEADER), rng.choice([25, 25, 24, 12]))
    columns += rng.choice([[], [], ["Unit", "Note"], ["hr"], ["Unit", "Unit", ""]])
    header = "|".join(
        rng.choice(["{}", "{}", " {} "]).format(COLUMN_TO_HEADER.get(name, name))
        for name in columns
    )
    lines = [*rng.choice([[], [], [""]]), header]
    for row in _generate_chart(rng, labels):
        values = [row.get(name, "\u00e4 note") for name in columns]
        fields = [
            "NaN" if value is None or value in (math.nan, math.inf) else str(value)
            for value in values
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        lines.append("|".join(fields))
        if rng.random() < 0.1:
            lines.append(
                rng.choice(
                    ["", " ", header, lines[-1], lines[-1] + "|1", lines[-1][:9]]
                )
            )
    line_ending = rng.choice(["\n", "\n", "\r\n"])
    return (
        rng.choice(["", "", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending, "\r"])
    )


def _generate_files(rng: Random) -> list[dict]:
    texts = {
        "train/empty.psv": "",
        "test/blank.psv": "\ufeff\r\n\n",
        "bare/header.psv": "HR|Temp\n",
    }
    texts["train/p_0.psv"] = _generate_file_text(rng, [0] * 1100 + [1] * 20)
    paths = [
        f"{rng.choice(['train', 'train', 'test'])}/{name}.psv" for name in EDGE_CASE_IDS
    ]
    paths += [
        f"{folder}/p_{number}.psv"
        for folder in ("train", "test", "incoming")
        for number in range(1, 12)
    ]
    paths += [
        "top.psv",
        "ward 1/\u00e9=100%/steps.psv",
        "007/p.psv.psv",
        "train/p_2.psv.bak",
        "stray/p_3.PSV",
    ]
    texts |= {
        path: _generate_file_text(rng, rng.choice(LABEL_PATTERNS)) for path in paths
    }
    return [
        {"file_path": path, "modified_at": START_TIME, "file_text": text}
        for path, text in texts.items()
    ]


def _generate_uploads(rng: Random, files: list[dict]) -> list[dict]:
    paths = [file["file_path"] for file in files[::2]] + [
        "test/new_1.psv",
        "new/new_2.psv",
        "test/new_3.txt",
    ]
    rows = [
        {
            "upload_id": upload_id,
            "file_path": rng.choice(paths),
            "uploaded_at": START_TIME + timedelta(hours=rng.choice([-1, 0, 1, 1, 2])),
            "file_text": rng.choice(
                [
                    None,
                    "",
                    "HR\nerr",
                    *[_generate_file_text(rng, rng.choice(LABEL_PATTERNS))] * 6,
                ]
            ),
        }
        for upload_id in rng.sample(range(1000), 70)
    ]
    return _add_duplicates(rng, rows)


def _generate_feed(rng: Random, train_rows: list[dict]) -> list[dict]:
    payloads = [
        row | {"patient_id": f"new {row['patient_id']}"}
        for row in _generate_hourly_rows(rng, 5)
    ]
    for row_to_correct in rng.choices(payloads, k=150) + rng.choices(train_rows, k=150):
        payloads.append(
            row_to_correct | _generate_chart(rng, [rng.choice([0, 0, 1, None])])[0]
        )
    rows = [
        {
            "message_id": message_id,
            "sent_at": START_TIME + timedelta(days=rng.randrange(3)),
            "charted_at": rng.choice(
                [
                    None,
                    START_TIME - timedelta(microseconds=1),
                    START_TIME + timedelta(hours=rng.randrange(72)),
                ]
            ),
            **payload,
        }
        for message_id, payload in zip(
            rng.sample(range(10_000), len(payloads)), payloads, strict=True
        )
    ]
    return _add_duplicates(rng, rows)


def _generate_predictions(rng: Random) -> list[dict]:
    z_scores = (
        None,
        math.nan,
        -math.inf,
        -4.0,
        -1.0,
        -0.1,
        -0.0,
        0.0,
        0.1,
        0.5,
        1.0,
        4.0,
        1e10,
        1.2345678e7,
    )
    predictions_by_run = {
        "a": [0, 1],
        "A": [0, 1, None],
        "": [0, 1, 2],
        "r\u00fcn/1, b": [0],
        "12": [None],
    }
    rows = [
        {
            "run_name": run_name,
            "patient_id": patient_id,
            "age_group": rng.choice([None, 0, 2, 5, 6]),
            "gender": rng.choice([None, 0, 1, 2]),
            "iculos": rng.choice([None, -1, 0, 29, 30, 55, 399, 400, 2**40]),
            "sepsis_label": rng.choice([0, 0, 1, 1, None, 2]),
            **{feature: rng.choice(z_scores) for feature in SCALED_FEATURES},
            "wbc": None,
            "hgb": 1.2345678e7,
            "predicted": rng.choice(choices),
        }
        for run_name, choices in predictions_by_run.items()
        for patient_id in [*EDGE_CASE_IDS, *(f"p_{number}" for number in range(30))]
        if rng.random() < 0.85
    ]
    return _add_duplicates(rng, rows)


def _generate_tree(
    rng: Random, tree_no: int, max_depth: int, leaf_min: float, leaf_max: float
) -> list[Node]:
    nodes, stack, next_no = [], [(0, max_depth)], 1
    while stack:
        node_no, remaining_depth = stack.pop()
        if remaining_depth == 0 or rng.random() < 0.15:
            nodes.append(
                Node(
                    tree_no,
                    node_no,
                    leaf_value=rng.uniform(leaf_min, leaf_max),
                    cover=rng.random(),
                )
            )
            continue
        feature = rng.choice(FEATURES[1:])
        threshold = (
            float(rng.randrange(4))
            if feature in ("age_group", "gender")
            else rng.gauss(0, 1)
        )
        missing_left = rng.random() < 0.5
        gain = rng.random()
        cover = rng.random()
        nodes.append(
            Node(
                tree_no,
                node_no,
                feature,
                threshold,
                next_no + 1,
                next_no,
                missing_left,
                0.0,
                gain,
                cover,
            )
        )
        stack += [(next_no, remaining_depth - 1), (next_no + 1, remaining_depth - 1)]
        next_no += 2
    return nodes


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def build_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    train_rows = _generate_hourly_rows(rng, 50)
    files = _generate_files(rng)
    tree_params = {"boosting": (4, -1, 1), "adaboost": (1, -1, 1), "forest": (5, 0, 1)}
    return {
        "train_hours": train_rows,
        "test_hours": _generate_hourly_rows(rng, 20),
        "chart_files": files,
        "chart_uploads": _generate_uploads(rng, files),
        "hour_feed": _generate_feed(rng, train_rows),
        "past_predictions": _generate_predictions(rng),
        "saved_cohorts": [
            {"age_group": age_group, "gender": gender}
            | {
                signal: rng.choice([None, math.nan, *[rng.gauss(50, 5)] * 6])
                for signal in SIGNALS
            }
            for age_group in range(1, 6)
            for gender in (0, 1)
        ],
        "saved_scaler": [
            {
                "feature": feature,
                "center": rng.gauss(50, 2),
                "spread": rng.uniform(5, 10),
            }
            for feature in SCALED_FEATURES
        ],
        "saved_trees": [
            {"model_name": model_name, **node._asdict()}
            for model_name, params in tree_params.items()
            for tree_no in range(12)
            for node in _generate_tree(rng, tree_no, *params)
        ],
    }


def write_rows(rows: list[dict], name: str, path: Path) -> None:
    """Write rows to a Parquet file using the schema of the named input table."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        write_rows(rows, name, folder / f"{name}.parquet")
    return str(folder)
