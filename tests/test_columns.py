"""Test row-level expressions and column helpers."""

import math

import pytest

from tests.support import collect_column, collect_sorted_rows
from wardsight.functions import bands, names
from wardsight.operators import columns, ranking, weights
from wardsight.operators.scaling import Scaler
from wardsight.schema import AGE_BIN_EDGES, STAY_BIN_EDGES


def create_indexed_df(spark, values, value_type="double"):
    return spark.createDataFrame(
        list(enumerate(values)), f"place int, value {value_type}"
    )


def test_age_bins_are_right_closed(spark):
    ages_df = create_indexed_df(
        spark, [0.0, 0.5, 18.0, 18.5, 30.0, 90.0, 100.0, 101.0, None, math.nan]
    )
    binned_df = columns.assign(
        ages_df, {"code": bands.bin_right_closed("value", AGE_BIN_EDGES)}
    )
    assert collect_column(binned_df, "code", "place") == [
        None,
        0,
        0,
        1,
        1,
        4,
        5,
        None,
        None,
        None,
    ]


def test_stay_bins_are_left_closed(spark):
    stays_df = create_indexed_df(spark, [-1, 0, 29, 30, 55, 399, 400, None], "long")
    binned_df = columns.assign(
        stays_df, {"code": bands.bin_left_closed("value", STAY_BIN_EDGES)}
    )
    assert collect_column(binned_df, "code", "place") == [
        None,
        0,
        0,
        1,
        2,
        2,
        None,
        None,
    ]


def test_file_stem_strips_only_trailing_suffix(spark):
    paths_df = create_indexed_df(
        spark, ["train/steps.psv", "a/b/p.psv.psv", "top.psv"], "string"
    )
    parts_df = paths_df.select(
        "place",
        names.parent_folder("value").alias("folder"),
        names.file_stem("value", ".psv").alias("stem"),
    )
    assert collect_sorted_rows(parts_df) == [
        (0, "train", "steps"),
        (1, "a/b", "p.psv"),
        (2, "", "top"),
    ]


def test_row_numbers_follow_last_number_in_id(splitting_spark):
    sorted_ids = [
        "p_000",
        "P_2",
        "p_2",
        "s3_p_007",
        *(f"p_{n}" for n in range(10, 300)),
        "p_" + "9" * 22,
        "p_1" + "0" * 22,
    ]
    sorted_ids += ["", "Zed", "abc"]
    ids_df = splitting_spark.createDataFrame(
        [("run", name) for name in reversed(sorted_ids)], "run string, id string"
    )
    numbered_df = ranking.number_by_numeric_id(ids_df, ["run"], "id")
    assert collect_sorted_rows(numbered_df, "row_no", "id") == list(
        enumerate(sorted_ids, start=1)
    )


def test_stratified_folds_are_contiguous_within_each_class(splitting_spark):
    labels = {f"p_{number:02d}": int(number < 6) for number in range(15)}
    patients_df = splitting_spark.createDataFrame(
        list(labels.items()), "id string, label int"
    )
    folds_df = ranking.assign_stratified_folds(patients_df, "id", "label", 3)
    assert collect_column(folds_df, "fold", "id") == [0, 0, 1, 1, 2, 2] + [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
    ]


def test_balanced_weights_give_each_class_half_of_the_total(spark):
    patients_df = weights.filter_labelled(
        create_indexed_df(spark, [1, 1, *[0] * 8, None, 2], "int"), "value"
    )
    weighted_df = patients_df.withColumn(
        "weight", weights.build_balanced_weight_column(patients_df, "value")
    )
    assert collect_column(weighted_df, "weight", "place") == [2.5] * 2 + [0.625] * 8


def test_column_selection_preserves_order_and_ignores_missing_columns(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `b c`, 3 AS d")
    assert columns.select_existing_columns(df, ["d", "missing", "b c"]).columns == [
        "b c",
        "d",
    ]
    assert columns.get_remaining_columns(df, ["b c", "missing"]) == ["a", "d"]


def test_union_tables_matches_columns_by_name(spark):
    union_df = columns.union_tables(
        [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 4 AS c, 3 AS a")]
    )
    assert collect_sorted_rows(union_df) == [(1, 2, None), (3, None, 4)]


@pytest.mark.parametrize(
    ("training", "held_out", "expected"),
    [
        ([1.0, 2.0, 3.0, None], 4.0, 2.449490),
        ([5.0, 5.0, 5.0], 7.0, 2.0),
        ([0.3, 0.1 + 0.2], 1.3, 1.0),
        ([None], 7.0, None),
        ([], 7.0, None),
    ],
)
def test_scaler_uses_population_stddev_of_training_rows(
    spark, training, held_out, expected
):
    scaler = Scaler.fit(create_indexed_df(spark, training), ["value"])
    assert collect_column(
        scaler.apply(create_indexed_df(spark, [held_out])), "value"
    ) == [pytest.approx(expected, abs=1e-6)]


def test_scaler_from_table_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="other"):
        Scaler.from_table(
            Scaler({"value": (0.0, 1.0)}).to_table(spark), ["value", "other"]
        )
