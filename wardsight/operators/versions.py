"""Deduplication of repeated, late-arriving and corrected records by version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``.

    Spark applies the window limit within each input partition before the shuffle, so a key with many
    versions shuffles only one row per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_newer_versions(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the latest incoming row for each key that is new or has an older version in ``stored_df``.

    ``stored_df`` must have one row per key. A null version sorts before any other. The ``carry`` columns of
    ``stored_df`` are included in the result and are null for new keys.
    """
    stored_versions_df = stored_df.select(
        *keys, *carry, F.struct(*version_cols).alias("_stored")
    )
    joined_df = get_latest_versions(incoming_df, keys, version_cols).join(
        stored_versions_df, list(keys), "left"
    )
    return joined_df.filter(
        F.col("_stored").isNull() | (F.struct(*version_cols) > F.col("_stored"))
    ).drop("_stored")
