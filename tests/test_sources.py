"""Tests for chart files, published tables and keyed tables. All chart text, including malformed lines, is synthetic."""

import math
import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_column,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
)
from wardsight import runtime, schema
from wardsight.operators.series import join_per_key
from wardsight.plans import ingest
from wardsight.sources import chart_files, filesystem, handover, keyed_table, tables
from wardsight.sources.keyed_table import KeyedTable


def parse_chart_text(spark, text: str):
    return ingest.split_valid_invalid_lines(
        runtime.create_local_df(
            spark, [("ward/p_1.psv", None, text)], schema.CHART_FILES_SCHEMA
        )
    )


def test_columns_resolve_by_name_using_first_duplicate_header(spark):
    valid_df, _ = parse_chart_text(
        spark, "\ufeff\r\nNote| Temp |HR|HR\r\nfine|NaN| 80 |junk\r\n\r\n|37.5||\r\n"
    )
    assert collect_sorted_rows(
        valid_df, "folder", "patient_id", "line_no", "hr", "temp_c", "sepsis_label"
    ) == [
        ("ward", "p_1", 1, 80.0, None, None),
        ("ward", "p_1", 2, None, 37.5, None),
    ]


def test_invalid_lines_are_quarantined_and_keep_line_numbers(spark):
    valid_df, invalid_df = parse_chart_text(
        spark, "HR|Temp\n1|2\nHR|Temp\n1|2|3\n \n3|4\n5"
    )
    assert collect_column(valid_df, "line_no") == [1, 5]
    assert collect_sorted_rows(invalid_df) == [
        ("ward/p_1.psv", *line)
        for line in [(2, "HR|Temp"), (3, "1|2|3"), (4, " "), (6, "5")]
    ]


@pytest.mark.parametrize(
    ("name", "accepted", "refused"),
    [
        (
            "hr",
            {"1.2e2": 120.0, "+.5": 0.5, "5.": 5.0, "-3E-1": -0.3, "1e-999": 0.0},
            [
                "nan",
                "inf",
                "Infinity",
                "1e999",
                "-1e999",
                "1d",
                "0x1p3",
                "37,5",
                ">500",
                "1 2",
                "\t1",
                "1\r ",
                ".",
            ],
        ),
        (
            "gender",
            {"1.0": 1, "1e0": 1, "-0": 0, "2147483647": 2**31 - 1},
            ["0.5", "2147483648", "1e30"],
        ),
        (
            "iculos",
            {
                "1.2e2": 120,
                "9223372036854775807": 2**63 - 1,
                "-9223372036854775808": -(2**63),
                "1e18": 10**18,
            },
            [
                "9223372036854775808",
                "1.00000000000000001",
                "9007199254740992.5",
                "1e19",
            ],
        ),
    ],
)
def test_field_must_be_finite_decimal_that_fits_column_type(
    spark, name, accepted, refused
):
    valid_df, invalid_df = parse_chart_text(
        spark, "\n".join([schema.COLUMN_TO_HEADER[name], *accepted, *refused])
    )
    assert collect_column(valid_df, name, "line_no") == list(accepted.values())
    assert collect_column(invalid_df, "line_text", "line_no") == refused


def test_numeric_looking_lines_are_still_validated_per_field(spark):
    invalid_lines = [
        "-NaN|1",
        "NaNNaN|1",
        "1.2.3|1",
        "1-2|1",
        "-|1",
        "1|2|",
        "9" * 400 + "|1",
    ]
    valid_df, invalid_df = parse_chart_text(
        spark, "\n".join(["HR|Temp", "-1.5|NaN", "2|", "|3", *invalid_lines])
    )
    assert collect_sorted_rows(valid_df, "line_no", "hr", "temp_c") == [
        (1, -1.5, None),
        (2, 2.0, None),
        (3, None, 3.0),
    ]
    assert collect_column(invalid_df, "line_text", "line_no") == invalid_lines


@pytest.mark.parametrize("pages", [2, 30])
def test_line_numbers_are_preserved_across_file_chunks(spark, pages):
    num_lines = pages * chart_files.LINES_PER_CHUNK + 1
    valid_df, _ = parse_chart_text(
        spark, "\n".join(["ICULOS", *map(str, range(1, num_lines + 1))])
    )
    assert collect_sorted_rows(valid_df, "line_no", "iculos") == [
        (hour, hour) for hour in range(1, num_lines + 1)
    ]


def test_reads_and_audits_chart_folder_on_disk(spark, tmp_path):
    file_contents = {
        "train/patient 1 (2)+50%.psv": "HR|Unit\n80|a",
        "train/deep/p_2.psv": "HR|SepsisLabel\n80|0\nerr|0",
        "train/p_3.psv": "HR\n",
        "train/p_4.psv": "",
        "p_5.psv.bak": "HR\n80",
    }
    root = write_files(tmp_path / "my charts", file_contents)
    assert collect_sorted_rows(
        chart_files.audit_files(
            chart_files.read_chart_folder(spark, root, include_empty=True)
        )
    ) == [
        ("p_5.psv.bak", "skipped", 0, 0, None, None, None, None),
        ("train/deep/p_2.psv", "damaged", 1, 1, 2, 23, 0, True),
        ("train/p_3.psv", "header_only", 0, 0, None, 24, 0, False),
        ("train/p_4.psv", "empty", 0, 0, None, None, None, None),
        ("train/patient 1 (2)+50%.psv", "ok", 1, 0, None, 24, 1, False),
    ]


def test_hidden_files_are_read_in_batch_and_rejected_in_streaming(spark, tmp_path):
    paths = [
        "train/p1.psv",
        "train/_p2.psv",
        "train/.p3.psv",
        "_new/p4.psv",
        "_new/.deep/_p5.psv",
        "_new/.deep/p6.psv",
    ]
    file_contents = {path: f"HR\n{number}" for number, path in enumerate(paths, 1)} | {
        "_SUCCESS": ""
    }
    root = write_files(tmp_path / "charts [1]", file_contents)
    files_df = chart_files.read_chart_folder(spark, root, include_empty=True)
    assert dict(
        collect_sorted_rows(chart_files.audit_files(files_df), "file_path", "status")
    ) == {path: "ok" if path in paths else "skipped" for path in file_contents}
    lines_df = ingest.read_valid_lines(
        chart_files.read_chart_folder(spark, root), tmp_path
    )
    assert collect_column(lines_df, "patient_id", "hr") == [
        "p1",
        "_p2",
        ".p3",
        "p4",
        "_p5",
        "p6",
    ]
    with pytest.raises(ValueError, match="would skip"):
        chart_files.read_chart_folder_stream(spark, root)


def test_merge_writes_partition_per_folder_regardless_of_name_or_content(
    spark, tmp_path
):
    long_name = "\u043f\u0430\u043b\u0430\u0442" * 20
    file_contents = {
        f"{long_name}/p.psv": "HR\n1",
        "a/b/p.psv": "HR\n2",
        "a_b/p.psv": "HR\n3",
        "idle/p.psv": "HR\n",
    }
    merged_df = ingest.merge_charts(
        chart_files.read_chart_folder(
            spark, write_files(tmp_path / "in", file_contents)
        ),
        tmp_path,
    )
    for lines_df in (merged_df, handover.read_line_table(spark, tmp_path / "merged")):
        assert collect_column(lines_df, "folder", "hr") == [long_name, "a/b", "a_b"]
    [header_only_file] = tmp_path.glob("merged/*/folder=idle/part-*")
    assert (
        header_only_file.read_text() == ",".join(schema.CHART_LINES_SCHEMA.names) + "\n"
    )


def test_csv_round_trip_preserves_text_and_finite_numbers(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "NaN",
        "null",
        "#",
        "\u00e9",
    ]
    numbers = [None, math.nan, -math.inf, 0.1 + 0.2, 5e-324, 1e300, *[1.0] * 10]
    rows = list(zip(range(16), texts, numbers, strict=True))
    tables.write_csv(
        spark.createDataFrame(rows, "place int, text string, number double"), tmp_path
    )
    expected = [
        (index, text, number if index > 2 else None) for index, text, number in rows
    ]
    assert (
        collect_sorted_rows(tables.read_csv(spark, tmp_path, text_columns=["text"]))
        == expected
    )


def test_ordered_csv_is_sorted_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "IF(id % 3 = 0, 'a', 'b') AS run", "id", "-id AS place"
    )
    output_dir = tables.write_csv(df, tmp_path, split_by="run", order_by="place")
    parts = [
        part.read_text().split()
        for part in sorted(Path(output_dir, "run=b").glob("*.csv"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {"id"}
    assert [int(line) for part in parts for line in part[1:]] == [
        n for n in reversed(range(3000)) if n % 3
    ]
    output_dir = tables.write_csv(
        df, tmp_path, split_by="run", order_by="place", single_file=True
    )
    [csv_file] = Path(output_dir, "run=b").glob("*.csv")
    assert csv_file.read_text().split() == [
        "id",
        *(line for part in parts for line in part[1:]),
    ]


def test_new_version_replaces_previous_only_after_commit(spark, tmp_path):
    tables.write_parquet(spark.range(1), tmp_path)
    with pytest.raises(InterruptedError), tables.new_version(
        spark, tmp_path
    ) as version_dir:
        spark.range(2).write.parquet(version_dir, mode="append")
        raise InterruptedError
    assert not Path(version_dir).exists()
    assert tables.read_parquet(spark, tmp_path).count() == 1
    tables.write_parquet(spark.range(3), tmp_path)
    assert tables.read_parquet(spark, tmp_path).count() == 3


def test_publishing_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    tables.write_csv(spark.range(1), tmp_path)
    tables.write_csv(spark.range(2), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reading_uncommitted_table_raises(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "v00000001"))
    with pytest.raises(FileNotFoundError):
        tables.read_parquet(spark, tmp_path)


@pytest.mark.parametrize("as_parquet", [False, True])
def test_external_merged_table_gets_chart_schema_and_line_numbers(
    spark, tmp_path, as_parquet
):
    path = tmp_path / "merged.csv"
    path.write_bytes(
        b"HR,Unit,ICULOS,SepsisLabel,patient_id\r\n80.5,a,9.0,0,007\r\n,a,2.0,0,007\r\nNaN,b,5.0,1,007\r\n"
    )
    if as_parquet:
        handover.read_table(spark, path).write.parquet(str(path := tmp_path / "merged"))
    lines_df = handover.read_line_table(spark, path)
    assert lines_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in schema.CHART_LINES_SCHEMA
    ]
    expected = [("007", 80.5, 9, None), ("007", None, 2, None), ("007", None, 5, None)]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            lines_df, "line_no", "patient_id", "hr", "iculos", "wbc"
        )
    ] == expected


def test_large_csv_preserves_line_order_across_input_partitions(spark, tmp_path):
    path = tmp_path / "merged.csv"
    path.write_text(
        "patient_id,ICULOS\n" + "".join(f"p,{hour}\n" for hour in range(20_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    assert tables.read_csv(session, path).rdd.getNumPartitions() > 5
    assert collect_column(
        handover.read_line_table(session, path), "iculos", "line_no"
    ) == list(range(20_000))


def test_read_csv_supports_custom_separator_and_nan_token(spark, tmp_path):
    (tmp_path / "chart.psv").write_text("HR|Temp\n80|NaN\n81|37.5\n")
    assert collect_sorted_rows(
        tables.read_csv(spark, tmp_path / "chart.psv", separator="|")
    ) == [(80, None), (81, 37.5)]


@pytest.mark.parametrize("order", [None, "value"])
def test_keyed_table_matches_dict_semantics_across_compactions(
    splitting_spark, tmp_path, monkeypatch, order
):
    spark = splitting_spark
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 30_000)
    table_schema = schema.build_schema(key=schema.LONG, value=schema.DOUBLE)
    table = KeyedTable(spark, str(tmp_path), table_schema, ["key"], order)
    rng = Random(0)
    assert not table.exists()
    assert table.read().count() == 0

    expected = {}
    for num_keys in (3000, 5, 0, 5, 5, 3000, 5):
        keys = rng.sample(range(num_keys + 9), num_keys)
        updates = {
            key: [rng.random() for _ in range(2000 if key == 4 else 2)] for key in keys
        }
        deleted_keys = rng.sample(range(12), 3)
        updates_df = runtime.create_local_df(
            spark,
            [(key, value) for key, values in updates.items() for value in values],
            table_schema,
        )
        table.upsert(
            updates_df,
            delete=runtime.create_local_df(
                spark, zip(deleted_keys), schema.build_schema(key=schema.LONG)
            ),
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | updates
        assert collect_sorted_rows(table.read()) == sorted(
            (key, value) for key, values in expected.items() for value in values
        )

    superseded_versions = {
        Path(version_dir).name
        for version_dir in handover.list_superseded_versions(spark, tmp_path)
    }
    assert superseded_versions
    assert not superseded_versions & {
        Path(file).parts[-4] for file in table.read().inputFiles()
    }


@pytest.mark.parametrize(("max_named", "pushed_scans"), [(4, 2), (3, 0)])
def test_lookup_reflects_updates_and_deletes_and_pushes_down_small_key_sets(
    spark, tmp_path, monkeypatch, max_named, pushed_scans
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(keyed_table, "MAX_NAMED_KEYS", max_named)
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema.build_schema(id=schema.LONG, value=schema.INT),
        ["id"],
    )
    table.upsert(spark.range(100).selectExpr("id", "1 AS value"))
    table.upsert(
        spark.range(3, 10).selectExpr("id", "2 AS value"), delete=spark.range(1, 2)
    )
    matched_df = table.lookup(spark.createDataFrame(zip([1, 2, 3, 500]), "id long"))
    assert collect_sorted_rows(matched_df) == [(2, 1), (3, 2)]
    assert (
        len(re.findall(r"PushedFilters: \[.*In\(id", get_physical_plan(matched_df)))
        == pushed_scans
    )


def test_lookup_prunes_buckets_and_balances_skewed_key(spark, tmp_path, monkeypatch):
    session, partition_sizes = spark.newSession(), []
    session.conf.set(runtime.MAX_BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 300_000)
    table = KeyedTable(
        session,
        str(tmp_path),
        schema.build_schema(id=schema.LONG, line=schema.LONG),
        ["id", "line"],
    )
    table.upsert(
        session.range(660_000).selectExpr(
            "IF(id < 600000, id % 60000, -1) AS id", "id AS line"
        )
    )
    bucket_dirs = {Path(file).parent for file in table.read().inputFiles()}
    matched_df = table.lookup(session.range(2))
    assert (
        matched_df.count() == 20
        and len({Path(file).parent for file in matched_df.inputFiles()})
        <= 2
        < len(bucket_dirs) / 4
    )

    def join_and_record_partition_sizes(*args):
        joined_df = join_per_key(*args)
        partition_sizes.extend(
            collect_column(joined_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return joined_df

    monkeypatch.setattr(keyed_table, "join_per_key", join_and_record_partition_sizes)
    assert table.lookup(session.range(-1, 55_000)).count() == 610_000
    assert (
        len(partition_sizes) == 32 and partition_sizes[-1] < 2.5 * partition_sizes[16]
    )


def test_writer_resolves_current_version_without_listing_older_versions(
    spark, tmp_path, monkeypatch
):
    table, other_writer = (
        KeyedTable(spark, str(tmp_path), schema.build_schema(id=schema.LONG), ["id"])
        for _ in range(2)
    )
    table.upsert(spark.range(1))
    other_writer.upsert(spark.range(1, 2))
    monkeypatch.setattr(filesystem, "find", None)
    table.upsert(spark.range(2, 3))
    assert collect_column(table.read(), "id") == [0, 1, 2]


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), schema.build_schema(id=schema.LONG), ["id"]
    )
    table.upsert(spark.range(1000))
    snapshot_df = table.read()
    table.upsert(spark.range(998, 1003))
    assert (
        spark.read.parquet(
            f"{tables.get_current_version(spark, tmp_path)}/changes"
        ).count()
        == 5
    )
    assert (snapshot_df.count(), table.read().count()) == (1000, 1003)


def test_read_after_large_upsert_joins_only_old_lines_of_changed_charts(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    join_input_counts = []
    session.conf.set(runtime.MAX_BROADCAST_BYTES_KEY, "100")
    table_schema = schema.build_schema(
        id=schema.LONG, line=schema.LONG, value=schema.INT
    )
    table = KeyedTable(session, str(tmp_path), table_schema, ["id", "line"])
    old_values = {
        (chart_id, line_no): 1
        for chart_id in (*range(20), None)
        for line_no in (*range(9), None)
    }
    new_values = {
        (chart_id, line_no): 2 for chart_id in (3, 4, 77) for line_no in range(5, 15)
    }
    for values in (old_values, new_values):
        table.upsert(
            runtime.create_local_df(
                session, [(*key, value) for key, value in values.items()], table_schema
            )
        )

    def join_and_record_input_count(df, *args):
        join_input_counts.append(df.count())
        return join_per_key(df, *args)

    monkeypatch.setattr(keyed_table, "join_per_key", join_and_record_input_count)
    expected = [(*key, value) for key, value in (old_values | new_values).items()]
    assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
        expected, key=str
    )
    assert join_input_counts == [20]
