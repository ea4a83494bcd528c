"""Compare window operations, fills, truncation and rollups with brute-force results, on whole and segmented charts."""

from itertools import accumulate, groupby, product
from operator import or_
from random import Random

import pytest

from tests.support import collect_column, collect_sorted_rows
from wardsight.operators import imputation, onset, rollup, series
from wardsight.operators.rollup import Rollup
from wardsight.operators.series import Series


@pytest.fixture(params=["spark", "splitting_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_series(
    spark, charts: dict[str, list], value_type: str = "double", stride: int = 1
) -> Series:
    rows = [
        (key, index * stride, value)
        for key, values in charts.items()
        for index, value in enumerate(values)
    ]
    Random(0).shuffle(rows)
    return Series.of(
        spark.createDataFrame(rows, f"key string, place long, value {value_type}"),
        ["key"],
        "place",
    )


def collect_values_by_key(
    input_series: Series, column: str = "value"
) -> dict[str, list]:
    rows = input_series.rows.orderBy("key", "place").collect()
    return {
        key: [row[column] for row in group]
        for key, group in groupby(rows, lambda row: row.key)
    }


def forward_fill(values: list) -> list:
    return list(
        accumulate(values, lambda previous, value: previous if value is None else value)
    )


@pytest.fixture(scope="module")
def gappy_charts():
    rng = Random(1)
    return {
        "dense": [rng.choice([None, rng.random()]) for _ in range(300)],
        "one late value": [None] * 250 + [5.0] + [None] * 49,
        "never measured": [None] * 200,
        "short": [None, None, 5.0, None, 7.0, None],
        "single": [9.0],
    }


def test_window_operations_match_brute_force(session, gappy_charts):
    non_null_flag = "CAST(value IS NOT NULL AS INT)"
    window_ops = {
        "latest": series.ffill("value"),
        "previous": series.lag_non_null("value"),
        "upcoming": series.bfill("value"),
        "latest_or_first": series.latest_or_first("value"),
        "running_total": series.running_total(non_null_flag),
        "running_bits": series.running_bits(f"1 + {non_null_flag}"),
        "total": series.total(non_null_flag),
        "rows_from_end": series.rows_from_end(),
    }
    rows = (
        make_series(session, gappy_charts, stride=2**50)
        .sweep(window_ops)
        .rows.orderBy("key", "place")
        .collect()
    )

    for key, values in gappy_charts.items():
        counts = list(accumulate(int(value is not None) for value in values))
        expected = {
            "latest": forward_fill(values),
            "previous": [None, *forward_fill(values)[:-1]],
            "upcoming": forward_fill(values[::-1])[::-1],
            "latest_or_first": forward_fill(forward_fill(values)[::-1])[::-1],
            "running_total": counts,
            "running_bits": list(
                accumulate((1 + (value is not None) for value in values), or_)
            ),
            "total": [counts[-1]] * len(values),
            "rows_from_end": list(range(len(values), 0, -1)),
        }
        assert {
            name: [row[name] for row in rows if row.key == key] for name in window_ops
        } == expected


@pytest.mark.parametrize(
    "fill", [imputation.forward_fill, imputation.backward_fill, imputation.two_way_fill]
)
def test_fill_is_idempotent(splitting_spark, gappy_charts, fill):
    filled = fill(make_series(splitting_spark, gappy_charts), ["value"])
    assert collect_values_by_key(fill(filled, ["value"])) == collect_values_by_key(
        filled
    )


@pytest.mark.parametrize(
    "order", ["id", "id * 1000000007", "IF(id = 0, -1e18, id)", "concat('p_', id)"]
)
def test_skewed_key_is_split_regardless_of_order_values(spark, order):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 60) AS key", f"{order} AS place"
    )
    skewed_series = Series.of(df, ["key"], "place")
    segment_sizes_df = skewed_series.segmented.groupBy(
        *skewed_series.segment_keys
    ).count()
    assert max(collect_column(segment_sizes_df, "count")) < 600_000 / 8
    assert collect_column(skewed_series.segment_starts, "key") == [-1]


def test_evenly_distributed_keys_are_not_split(spark):
    df = spark.range(600_000).selectExpr("id DIV 400 AS key", "id AS place")
    assert Series.of(df, ["key"], "place").segment_starts is None


def find_run_starts(labels: list) -> list[int]:
    return [
        index
        for index, label in enumerate(labels)
        if index == 0 or label is None or label != labels[index - 1]
    ]


@pytest.fixture(scope="module")
def label_charts():
    """Return every sequence of up to five labels, plus two sequences long enough to be split."""
    charts = {
        str(labels): list(labels)
        for size in range(1, 6)
        for labels in product((0, 1, 2, None), repeat=size)
    }
    return charts | {
        "late onset": [0] * 1500 + [1] * 1500,
        "relapses": [1] * 1000 + [0] * 1000 + [1] * 1000,
    }


def test_onset_truncation_matches_brute_force_and_is_idempotent(session, label_charts):
    def truncate_labels(labels: list) -> list:
        starts = find_run_starts(labels)
        return (
            labels[: starts[1] + 1]
            if len(starts) == 2
            else labels[:1] if labels[0] == 1 else labels
        )

    truncated = onset.truncate_at_onset(
        make_series(session, label_charts, "int"), "value"
    )
    assert collect_values_by_key(truncated) == {
        key: truncate_labels(labels) for key, labels in label_charts.items()
    }
    assert collect_values_by_key(
        onset.truncate_at_onset(truncated, "value")
    ) == collect_values_by_key(truncated)


def test_unordered_onset_filter_matches_truncation(session, label_charts):
    charts = make_series(session, label_charts, "int")
    filtered_df = onset.filter_rows_until_onset(
        charts.rows, charts.keys, charts.order, "value"
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        onset.truncate_at_onset(charts, "value").rows
    )


def test_label_runs_match_brute_force(session, label_charts):
    expected = []
    for key, labels in label_charts.items():
        starts = find_run_starts(labels)
        for run_no, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(labels)], strict=True), start=1
        ):
            expected.append(
                (key, run_no, labels[start], start, stop - 1, stop - start, len(starts))
            )
    assert set(
        collect_sorted_rows(
            onset.summarize_label_runs(
                make_series(session, label_charts, "int"), "value"
            )
        )
    ) == set(expected)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            Rollup(10, "plain"),
            {"counting": 7.5, "early gap": 3.0, "last gap": 3.0, "single": 9.0},
        ),
        (
            Rollup(10, "weighted"),
            {"counting": 87 / 11, "early gap": 2.5, "last gap": None, "single": 9.0},
        ),
        (
            Rollup(0, "plain"),
            {"counting": 6.5, "early gap": 3.0, "last gap": 3.0, "single": 9.0},
        ),
        (
            Rollup(0, "weighted"),
            {"counting": 90 / 13, "early gap": 2.5, "last gap": None, "single": 9.0},
        ),
    ],
)
def test_rollup_computes_plain_and_weighted_means(spark, how, expected):
    charts = {
        "counting": [float(value) for value in range(1, 13)],
        "early gap": [None, 2.0, 4.0],
        "last gap": [2.0, 4.0, None],
        "single": [9.0],
    }
    rollup_df = how.apply(
        rollup.take_last_n_rows(make_series(spark, charts).rows, ["key"], "place", 0),
        ["key"],
        [],
        ["value"],
    )
    assert dict(collect_sorted_rows(rollup_df, "key", "value")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "how",
    [
        Rollup(0, "weighted"),
        Rollup(1, "plain"),
        Rollup(2, "weighted"),
        Rollup(10, "plain"),
    ],
)
def test_preaggregated_rollup_matches_direct_rollup(session, gappy_charts, how):
    filled = imputation.two_way_fill(make_series(session, gappy_charts), ["value"])
    filled = filled.sweep({"from_end": series.rows_from_end()})
    filled = filled.transform(lambda df: df.selectExpr("*", "place % 3 AS cohort"))
    preaggregated_df = rollup.preaggregate_series(
        filled, [how.last_lines], ["cohort"], ["cohort", "place"], ["value"]
    )
    expected = collect_sorted_rows(
        how.apply(filled.rows, ["key"], ["cohort", "place"], ["value"])
    )
    actual = collect_sorted_rows(
        how.apply(
            preaggregated_df,
            ["key"],
            ["cohort", "place"],
            ["value"],
            weight="line_count",
        )
    )
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("count", [2, 1200])
def test_take_last_n_rows_handles_small_and_large_limits(splitting_spark, count):
    df = splitting_spark.range(1501).selectExpr(
        "IF(id = 7, 'single', 'long') AS key", "id AS place"
    )
    expected = [
        ("long", position, 1501 - position) for position in range(1501 - count, 1501)
    ] + [("single", 7, 1)]
    assert (
        collect_sorted_rows(rollup.take_last_n_rows(df, ["key"], "place", count))
        == expected
    )


def test_rollup_rejects_unknown_mean_type():
    with pytest.raises(ValueError, match="median"):
        Rollup(10, "median")


def test_rolling_windows_span_block_boundaries(spark):
    num_rows = 2 * rollup.TRAILING_BLOCK_ROWS + 5
    df = spark.range(1, num_rows + 1).selectExpr("'long' AS key", "id AS place")
    rolling_df = rollup.add_rolling_aggregates(
        df, ["key"], "place", 10, {"recent": "sum(place)"}
    )
    assert collect_column(rolling_df, "recent", "place") == [
        sum(range(max(position - 9, 1), position + 1))
        for position in range(1, num_rows + 1)
    ]
