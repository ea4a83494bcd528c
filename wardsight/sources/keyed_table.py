"""A versioned, merge-on-read Parquet table that supports upserts and deletes without rewriting unchanged rows."""

import json
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardsight import runtime, schema
from wardsight.operators.columns import aggregate, union_tables, union_with_source_tag
from wardsight.operators.series import join_per_key
from wardsight.sources import filesystem, tables

MAX_LAYERS = 8
MANIFEST_FILE = "layers.json"

# Target bucket size. A layer's bucket count is rounded up to a power of two and capped at MAX_BUCKETS.
BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 2**16

# Maximum number of keys that a lookup on a multi-bucket table pushes down to the scan as an IN filter.
MAX_NAMED_KEYS = 20_000

# Parquet dictionary filtering can skip a row group only if all of its keys fit in the dictionary page.
DICTIONARY_SIZE_BYTES = 16 * 2**20


class _DeltaLayer(NamedTuple):
    """Metadata for one layer of changes, stored at ``name`` relative to the table path.

    ``buckets`` is the bucket count, and ``empty`` lists the IDs of empty buckets, which have no directory.
    """

    name: str
    size: int
    buckets: int
    empty: list[int]


@dataclass
class KeyedTable:
    """A single-writer table at ``path`` whose rows are upserted by key.

    Each version stores only a delta layer and a manifest of the active layers. For each key, the latest layer
    containing it takes precedence. Layers are hash-bucketed on the first key column and sorted, so a lookup reads
    only the matching buckets. If a key can have many rows, ``order`` names their sequence column, which is used
    to distribute skewed keys across tasks.
    """

    spark: SparkSession
    path: str
    layout: StructType
    keys: Sequence[str]
    order: str | None = None
    _last_written: str | None = field(default=None, init=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at ``path``, using the schema and keys from its manifest."""
        manifest = _read_manifest(spark, tables.resolve_table_path(spark, path))
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["layout"]),
            manifest["keys"],
            manifest["order"],
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return (
            tables.get_current_version(self.spark, self.path, self._last_written)
            is not None
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        key, layers = self.keys[0], self._layers()
        rows = self._stack(layers)
        if (changed_keys := self._touched_first_keys(rows, layers)) is None:
            return self._live(self._newest(rows, layers))
        unchanged_df = rows.filter("_layer = 0").join(changed_keys, key, "anti")
        return self._live(unchanged_df).union(
            self._live(self._newest(rows.join(changed_keys, key, "semi"), layers))
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key is in ``keys_df``, a materialized table of distinct key values."""
        key = self.keys[0]
        layers = self._layers()
        bucket_ids = None
        key_values = None
        if not layers:
            return self.read()
        if (num_buckets := max(layer.buckets for layer in layers)) > 1:
            bucket_ids = [
                bucket
                for (bucket,) in keys_df.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ]
            key_values = [
                row[key] for row in keys_df.limit(MAX_NAMED_KEYS + 1).collect()
            ]
        rows = self._stack(layers, bucket_ids)
        if key_values is not None and len(key_values) <= MAX_NAMED_KEYS:
            rows = rows.filter(F.col(key).isin(key_values))
        elif runtime.can_broadcast(keys_df):
            rows = rows.join(F.broadcast(keys_df), key, "semi")
        else:
            order_col = (
                self._sort_columns()[-1] if self.order or len(self.keys) > 1 else None
            )
            rows = join_per_key(
                rows,
                keys_df.selectExpr(f"`{key}`", "true AS _wanted"),
                [key],
                order_col,
            )
            rows = runtime.stage(rows.filter("_wanted").drop("_wanted"))
        return self._live(self._newest(rows, layers))

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, size: int | None = None
    ) -> DataFrame:
        """Atomically delete the existing rows of every key in ``rows`` or ``delete``, and insert ``rows``.

        Returns ``rows`` read back from storage. By default they are first staged to measure their size. If they are
        cheap to recompute, pass their estimated Parquet ``size`` in bytes instead; it affects only the bucket count.
        """
        layers = self._layers()
        changes = rows.selectExpr(*self.layout.names, "false AS _deleted")
        if delete is not None and layers:
            changes = union_tables(
                [changes, delete.selectExpr(*self.keys, "true AS _deleted")]
            )
        with runtime.scratch_scope(self.spark), tables.new_version(
            self.spark, self.path, self._last_written
        ) as folder:
            if size is None:
                changes.write.parquet(
                    staging_path := runtime.new_scratch_path(self.spark, "changes")
                )
                changes, size = self._reader().parquet(staging_path), filesystem.size(
                    self.spark, staging_path
                )
            version = folder.rpartition("/")[2]
            new_layer = self._write(changes, f"{version}/changes", size)
            layers = self._compacted([*layers, new_layer], f"{version}/merged")
            manifest = {
                "layout": self.layout.jsonValue(),
                "keys": self.keys,
                "order": self.order,
                "layers": layers,
            }
            filesystem.create(
                self.spark,
                filesystem.join(folder, MANIFEST_FILE),
                json.dumps(manifest).encode(),
            )
        self._last_written = folder
        return self._live(self._stack([new_layer]))

    def versions_in_use(self) -> set[str]:
        """Return the names of the versions that contain active layers."""
        return {layer.name.partition("/")[0] for layer in self._layers()}

    def _layers(self) -> list[_DeltaLayer]:
        current = tables.get_current_version(self.spark, self.path, self._last_written)
        return (
            [
                _DeltaLayer(*layer)
                for layer in _read_manifest(self.spark, current)["layers"]
            ]
            if current
            else []
        )

    def _sort_columns(self) -> list[str]:
        return [*self.keys, self.order] if self.order else list(self.keys)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast(self.layout[self.keys[0]].dataType)),
            F.lit(num_buckets),
        )

    def _stored_layout(self) -> StructType:
        return StructType([*self.layout, StructField("_deleted", schema.BOOLEAN)])

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._stored_layout())

    def _write(self, rows: DataFrame, name: str, size: int) -> _DeltaLayer:
        """Write a layer of about ``size`` bytes. Range partitioning spreads skewed keys across tasks and files."""
        num_buckets = min(
            2 ** math.ceil(math.log2(max(size / BUCKET_BYTES, 1))), MAX_BUCKETS
        )
        empty_buckets = []
        path = filesystem.join(self.path, name)
        if num_buckets == 1:
            writer = rows.sortWithinPartitions(self._sort_columns()).write
            path = filesystem.join(path, "bucket=0")
        else:
            rows = rows.withColumn("bucket", self._bucket(num_buckets))
            empty_buckets = sorted(
                set(range(num_buckets))
                - {bucket for (bucket,) in rows.select("bucket").distinct().collect()}
            )
            writer = rows.orderBy("bucket", *self._sort_columns()).write.partitionBy(
                "bucket"
            )
        writer.option("parquet.dictionary.page.size", DICTIONARY_SIZE_BYTES).parquet(
            path
        )
        return _DeltaLayer(
            name, filesystem.size(self.spark, path), num_buckets, empty_buckets
        )

    def _compacted(self, layers: list[_DeltaLayer], name: str) -> list[_DeltaLayer]:
        """Compact the latest layers once the layer count exceeds ``MAX_LAYERS``.

        Old layers that are larger than all newer layers combined are skipped to limit write amplification.
        """
        if len(layers) <= MAX_LAYERS:
            return layers
        sizes, start = [layer.size for layer in layers], 0
        while start < len(layers) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        merged = self._newest(self._stack(layers[start:]), layers[start:])
        # Tombstones are needed only while an older layer remains.
        return [
            *layers[:start],
            self._write(
                merged if start else merged.filter("NOT _deleted"),
                name,
                sum(sizes[start:]),
            ),
        ]

    def _stack(
        self, layers: list[_DeltaLayer], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Union the layers, tagging each row with its layer index in ``_layer``.

        If given, ``bucket_ids`` prunes the scan to those buckets, numbered as in the layer with the most buckets.
        """
        layer_dfs = {}
        for index, layer in enumerate(layers):
            buckets = (
                range(layer.buckets)
                if bucket_ids is None
                else (bucket % layer.buckets for bucket in bucket_ids)
            )
            if folders := [
                f"bucket={bucket}" for bucket in set(buckets).difference(layer.empty)
            ]:
                layer_dfs[index] = self._reader().parquet(
                    *(
                        filesystem.join(self.path, layer.name, folder)
                        for folder in folders
                    )
                )
        return union_with_source_tag(
            layer_dfs
            or {0: runtime.create_local_df(self.spark, [], self._stored_layout())},
            "_layer",
        )

    def _touched_first_keys(
        self, layered_df: DataFrame, layers: list[_DeltaLayer]
    ) -> DataFrame | None:
        """Return the distinct first-key values of all changes, with a broadcast hint.

        Returns None unless these values are small enough to broadcast and the full composite keys are not.
        """
        changes = layered_df.filter("_layer > 0").select(*self.keys, "_layer")
        if len(layers) < 2 or len(self.keys) < 2 or runtime.can_broadcast(changes):
            return None
        changed_keys = runtime.checkpoint(changes.select(self.keys[0]).distinct())
        return (
            F.broadcast(changed_keys) if runtime.can_broadcast(changed_keys) else None
        )

    def _newest(self, layered_df: DataFrame, layers: list[_DeltaLayer]) -> DataFrame:
        """Return each key's rows from the latest layer that contains the key.

        Rows in the last layer cannot be superseded, so they bypass the join. Older layers are shuffled if many
        keys changed.
        """
        if (last_index := len(layers) - 1) > 0:
            changes = layered_df.filter(
                " AND ".join(
                    ["_layer > 0", *(f"`{key}` IS NOT NULL" for key in self.keys)]
                )
            )
            latest_layer_df = aggregate(changes, self.keys, {"_newest": "max(_layer)"})
            older_df = join_per_key(
                layered_df.filter(f"_layer < {last_index}"),
                latest_layer_df,
                self.keys,
                self.order,
            )
            layered_df = union_tables(
                [
                    older_df.filter("_layer = coalesce(_newest, 0)"),
                    changes.filter(f"_layer = {last_index}"),
                ]
            )
        return layered_df.drop("_layer", "_newest")

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _deleted").selectExpr(*self.layout.names)


def _read_manifest(spark: SparkSession, version: str) -> dict:
    return json.loads(filesystem.read(spark, filesystem.join(version, MANIFEST_FILE)))
