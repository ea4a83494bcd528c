"""Read tables and publish them atomically, so that readers never see partial results.

A published table is a directory of numbered versions (``v00000001`` and so on). A write adds a version
and commits it by creating a completion marker last; a read uses the latest complete version. An interrupted
job therefore leaves the previous version current. Nothing is ever overwritten, and a job deletes only
a version that it started itself and failed to complete.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from wardsight import runtime, schema
from wardsight.operators.columns import finite_only
from wardsight.sources import filesystem

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"

_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_PARTITION_MANIFEST_PATH = "_manifest/names"
_SOURCE_METADATA_FILE = "_source.json"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


def _build_version_path(path: str, version_number: int) -> str:
    return filesystem.join(path, f"v{version_number:0{_VERSION_DIGITS}d}")


def _list_versions(
    spark: SparkSession, path: str, since: str | None = None
) -> list[str]:
    """Return the version directories in order. With ``since``, probe from that version on to avoid a listing."""
    if since is None:
        return sorted(
            filesystem.find(spark, path, _VERSION_GLOB), key=_parse_version_number
        )
    candidate_paths = (
        _build_version_path(path, number)
        for number in count(_parse_version_number(since))
    )
    return list(
        takewhile(partial(filesystem.exists, spark), candidate_paths)
    ) or _list_versions(spark, path)


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, filesystem.join(folder, COMPLETE_MARKER))


def get_current_version(
    spark: SparkSession, path: str, since: str | None = None
) -> str | None:
    """Return the directory of the latest complete version, or None. ``since`` is a version known to be complete."""
    return next(
        filter(
            partial(_is_complete, spark), reversed(_list_versions(spark, path, since))
        ),
        None,
    )


def list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of all complete versions, for tables whose versions are incremental."""
    return [
        folder for folder in _list_versions(spark, path) if _is_complete(spark, folder)
    ]


def list_older_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of all versions before the current one."""
    current = get_current_version(spark, path)
    return (
        list(takewhile(lambda folder: folder != current, _list_versions(spark, path)))
        if current
        else []
    )


@contextmanager
def new_version(
    spark: SparkSession, path: str, since: str | None = None
) -> Iterator[str]:
    """Yield an empty version directory, committing it as the current version on success and removing it on error."""
    existing_numbers = map(_parse_version_number, _list_versions(spark, path, since))
    folder = filesystem.ManagedDirectory(
        spark, _build_version_path(path, max(existing_numbers, default=0) + 1)
    )
    try:
        yield folder.path
    except BaseException:
        folder.remove()
        raise
    filesystem.create(spark, filesystem.join(folder.path, COMPLETE_MARKER))
    logger.info("Published %s", folder.path)


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the table's current version, or ``path`` itself if the table is unversioned."""
    current = get_current_version(spark, path)
    if current is None and filesystem.find(spark, path, _VERSION_GLOB):
        raise FileNotFoundError(f"No version of {path} was completed.")
    return current or str(path)


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Publish ``frame`` as Parquet and return it read back from storage."""
    with new_version(frame.sparkSession, path) as folder:
        frame.write.parquet(folder, mode="append")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_parquet(
    spark: SparkSession, path: str, table_schema: StructType | None = None
) -> DataFrame:
    """Read a versioned or plain Parquet table. Columns in ``table_schema`` that are missing from the files are null."""
    return (spark.read.schema(table_schema) if table_schema else spark.read).parquet(
        resolve_table_path(spark, path)
    )


def fingerprint(*columns: str) -> Column:
    """Return an aggregate expression that computes an order-independent checksum of the rows."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(28)"))
    ).alias("fingerprint")


def materialize_once(
    source_df: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, bool]:
    """Materialize ``transform(source_df)`` as Parquet at ``path``, unless a complete version already exists.

    Returns the table and whether this call built it. Raises ValueError if the existing table was built from
    different input.
    """
    spark = source_df.sparkSession

    def compute_fingerprint() -> str:
        return (
            source_df.agg(fingerprint(*[f"`{name}`" for name in source_df.columns]))
            .first()
            .fingerprint
        )

    if current := get_current_version(spark, path):
        if (
            json.loads(
                filesystem.read(spark, filesystem.join(current, _SOURCE_METADATA_FILE))
            )
            != compute_fingerprint()
        ):
            raise ValueError(
                f"The table at {path} was built from other input. Give new data a new output folder."
            )
        logger.info("Reusing %s", current)
        return spark.read.parquet(current), False
    with new_version(spark, path) as folder:
        source_fingerprint, _ = runtime.run_concurrently(
            spark,
            [
                compute_fingerprint,
                lambda: transform(source_df).write.parquet(folder, "append"),
            ],
        )
        filesystem.create(
            spark,
            filesystem.join(folder, _SOURCE_METADATA_FILE),
            json.dumps(source_fingerprint).encode(),
        )
    return spark.read.parquet(folder), True


def encode_partition_name(col_name: str) -> Column:
    """Encode a column's values as short, filesystem-safe partition names.

    Values that are already short and safe are unchanged. Others become a sanitized prefix followed by a hash.
    """
    prefix = F.regexp_replace(col_name, "[^A-Za-z0-9-]+", "_").substr(1, 24)
    hashed_name = F.concat_ws("~", prefix, F.sha2(col_name, 256).substr(1, 20))
    return F.when(
        F.col(col_name).rlike(r"\A[A-Za-z0-9][\w-]{0,39}\z"), F.col(col_name)
    ).otherwise(hashed_name)


def write_csv(
    frame: DataFrame,
    path: str,
    split_by: str | None = None,
    order_by: str | None = None,
    groups: DataFrame | None = None,
    single_file: bool = False,
) -> str:
    """Publish ``frame`` as CSV with a header and return the version directory.

    Nulls and non-finite numbers are written as empty fields. ``split_by`` is a string column to partition by, with
    values encoded by `encode_partition_name`. Values in the single-column ``groups`` get a partition even if they
    have no rows. ``order_by`` is a column that sorts rows within and across part files (in file name order) and is
    dropped from the output. With ``single_file``, a single task writes one file per partition.
    """
    rows = finite_only(frame)
    partition_cols = [split_by] if split_by else []
    rows = rows.withColumns(
        {name: encode_partition_name(name) for name in partition_cols}
    )
    rows = rows.repartition(1) if single_file else rows
    if order_by:
        rows = (rows.sortWithinPartitions if single_file else rows.orderBy)(
            *partition_cols, order_by
        ).drop(order_by)
    options = {"mode": "append", "lineSep": "\n", **_CSV_OPTIONS}
    with new_version(frame.sparkSession, path) as folder:
        jobs = [partial(rows.write.partitionBy(*partition_cols).csv, folder, **options)]
        jobs += [
            partial(_write_partition_manifest, frame.select(name), groups, folder)
            for name in partition_cols
        ]
        _, *manifests = runtime.run_concurrently(frame.sparkSession, jobs)
        for manifest_df in manifests:
            if groups is not None:
                header = F.lit(",".join(rows.drop(split_by).columns))
                empty_partitions = manifest_df.filter("NOT has_rows").select(
                    F.col("subfolder").alias(split_by), header
                )
                empty_partitions.write.partitionBy(split_by).mode("append").text(folder)
            if manifest_df.isEmpty():
                rows.limit(0).write.csv(folder, **options)
    return folder


def _write_partition_manifest(
    used: DataFrame, groups: DataFrame | None, folder: str
) -> DataFrame:
    """Write the mapping from encoded partition names to original values, under a path that table scans ignore."""
    manifest_df = used.toDF("name").withColumn("has_rows", F.lit(True))
    if groups is not None:
        manifest_df = manifest_df.union(groups.withColumn("has_rows", F.lit(False)))
    manifest_df = manifest_df.groupBy("name").agg(
        F.bool_or("has_rows").alias("has_rows")
    )
    manifest_df.withColumn("subfolder", encode_partition_name("name")).write.parquet(
        filesystem.join(folder, _PARTITION_MANIFEST_PATH)
    )
    return _read_partition_manifest(used.sparkSession, folder)


def _read_partition_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("name string, has_rows boolean, subfolder string").parquet(
        filesystem.join(folder, _PARTITION_MANIFEST_PATH)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    table_schema: StructType | None = None,
    split_by: str | None = None,
    text_columns: Sequence[str] = (),
    separator: str = ",",
) -> DataFrame:
    """Read delimited files with a header, written by `write_csv` or another tool. Empty fields and NaN become null.

    Without ``table_schema``, each column is inferred as an integer, double or string type, except
    that ``text_columns`` are always read as strings.
    """
    folder = resolve_table_path(spark, path)
    # Use a null sentinel that matches no field, to distinguish quoted empty strings from empty fields.
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    if _is_complete(spark, folder):
        # Values may contain newlines, so read each part file whole. External files can be huge and stay splittable.
        options |= {"multiLine": True, "lineSep": "\n"}
    if table_schema is None:
        inferred_schema = spark.read.csv(folder, inferSchema=True, **options).schema
        table_schema = StructType(
            [
                StructField(
                    field.name,
                    (
                        schema.TEXT
                        if field.name in text_columns
                        else _normalize_inferred_type(field.dataType)
                    ),
                )
                for field in inferred_schema
            ]
        )
    frame = finite_only(
        spark.read.csv(folder, schema=table_schema, enforceSchema=False, **options)
    )
    if split_by and filesystem.exists(
        spark, filesystem.join(folder, _PARTITION_MANIFEST_PATH)
    ):
        manifest_df = _read_partition_manifest(spark, folder).selectExpr(
            f"subfolder AS `{split_by}`", "name AS _name"
        )
        frame = frame.join(
            runtime.broadcast_if_small(manifest_df), split_by
        ).withColumn(split_by, F.col("_name"))
    return frame.selectExpr(*[f"`{name}`" for name in table_schema.names])


def _normalize_inferred_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType):
        return data_type
    return schema.DOUBLE if isinstance(data_type, FractionalType) else schema.TEXT
