"""Merge-on-read Parquet tables whose upsert cost scales with the size of the update, not the table.

Data files are never overwritten. A write stores only the changed keys in a new folder, adding a delta layer
to each affected partition, and reads take each key's rows from the latest layer that contains it. Layers
are compacted periodically to limit their number per partition.

A manifest lists the current layers, which makes commits atomic and avoids directory listing on read.
Commits alternate between two manifest files, so if one is truncated, readers fall back to the other.
Only one job at a time may write to a table.

Each file of an ``indexed`` table covers one range of series keys, so a merge opens only the files it needs.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.frames import broadcast_if_small, semi_join_keys
from shelfcast.operators.series import SERIES_KEY
from shelfcast.sources.files import get_folder_size, list_names, read_text, write_text
from shelfcast.sources.skipping import (
    collect_lookup_keys,
    prune_files,
    write_key_ranges,
    apply_id_filters,
)

MAX_LAYERS = 8


def partition_by_month(column: str) -> str:
    """Return a monthly partition expression, for long histories where updates affect recent dates."""
    return f"year({column}) * 100 + month({column})"


def partition_by_week(column: str) -> str:
    """Return a seven-day partition expression, for tables that are updated by every batch."""
    return f"unix_date(date({column})) div 7"


def partition_by_series(n_buckets: int = 16) -> str:
    """Return a hash partition expression on the series key, for tables where updates replace entire series."""
    return f"pmod(hash(store_id, item_id), {n_buckets})"


class _Layer(NamedTuple):
    folder: str
    n_bytes: int


def _count_layers_to_keep(layers: list[_Layer]) -> int:
    """Return how many layers to exclude from compaction. The base is rewritten only once the deltas exceed its size."""
    if sum(layer.n_bytes for layer in layers[1:]) > layers[0].n_bytes:
        return 0
    return 1 if len(layers) > MAX_LAYERS else len(layers)


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table at ``path``.

    ``partition`` is an integer SQL expression that must be the same for all rows with the same ``key``.
    With ``presorted``, upserts skip repartitioning and sorting, so the input should already be
    range-partitioned by partition value and series key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition: str
    indexed: bool = False
    presorted: bool = False

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of its last commit. Later writes do not affect it."""
        return self._newest(self._manifest()[1].values())

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the stored partitions that ``rows`` map to."""
        partitions = self._manifest()[1]
        partition_values = (
            rows.selectExpr(self.partition).distinct().collect() if partitions else []
        )
        return self._newest(
            partitions[part] for (part,) in partition_values if part in partitions
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        keys_df = rows.select(*self.key)
        if self.indexed:
            return semi_join_keys(self._read_series_of(rows), keys_df)
        return self.read_partitions_of(rows).join(
            broadcast_if_small(keys_df), list(self.key), "left_semi"
        )

    def is_empty(self) -> bool:
        """Return whether the table has no committed rows."""
        return not self._manifest()[1]

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, replacing all stored rows with the same keys, and return the written rows."""
        version, partitions = self._manifest()
        new_layers = self._add_layers(version + 1, partitions, rows, self.presorted)
        retained = {
            part: layers[: _count_layers_to_keep(layers)]
            for part, layers in partitions.items()
        }
        if to_compact := [
            layers[len(retained[part]) :]
            for part, layers in partitions.items()
            if layers != retained[part]
        ]:
            self._add_layers(version + 2, retained, self._newest(to_compact))
        return self._newest([layer] for layer in new_layers)

    def seed(self, rows: DataFrame) -> None:
        """Load the table's initial rows. Does nothing if the table is not empty."""
        if self.is_empty():
            self.upsert(rows)

    def merge(
        self, updates_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``updates_df`` with the stored rows of the same keys, apply ``resolve`` and upsert the result."""
        existing_df = self.look_up(updates_df) if self._manifest()[1] else self.read()
        return self.upsert(
            resolve(existing_df.unionByName(updates_df, allowMissingColumns=True))
        )

    def add(self, rows: DataFrame) -> None:
        """Drop exact duplicates from ``rows`` and upsert the result."""
        self.upsert(rows.distinct())

    def superseded_folders(self) -> list[str]:
        """List folders not in the current manifest, which a retention job may delete while no job is writing."""
        active_folders = {
            layer.folder for layers in self._manifest()[1].values() for layer in layers
        }
        active_versions = set(map(dirname, active_folders))
        versions = {
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("version-")
        }
        part_folders = {
            f"{version}/{name}"
            for version in active_versions
            for name in self._part_names(version)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(
                (versions - active_versions) | (part_folders - active_folders)
            )
        ]

    def _read_series_of(self, rows: DataFrame) -> DataFrame:
        """Read the files that may contain the series in ``rows``. Rows returned for other series may be stale."""
        if (
            keys := collect_lookup_keys(rows, F.expr(self.partition).alias("part"))
        ) is None:
            return self.read_partitions_of(rows)
        partitions = self._manifest()[1]
        keys_by_partition = {}
        for key in keys:
            keys_by_partition.setdefault(key.part, []).append(key)
        matched_partitions = {
            part: partitions[part] for part in keys_by_partition if part in partitions
        }
        layer_files = {
            layer: prune_files(
                self.spark, f"{self.path}/{layer.folder}", keys_by_partition[part]
            )
            for part, layers in matched_partitions.items()
            for layer in layers
        }
        return apply_id_filters(
            self._newest(matched_partitions.values(), layer_files), keys
        )

    def _manifest(self) -> tuple[int, dict[int, list[_Layer]]]:
        """Return the latest committed version and each partition's layers, oldest first."""
        manifests = [{"version": 0, "partitions": {}}]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    json.loads(
                        read_text(self.spark, f"{self.path}/manifest-{slot}.json")
                    )
                )
        latest = max(manifests, key=lambda manifest: manifest["version"])
        return latest["version"], {
            int(part): list(map(_Layer._make, layers))
            for part, layers in latest["partitions"].items()
        }

    def _add_layers(
        self,
        version: int,
        partitions: dict[int, list[_Layer]],
        rows: DataFrame,
        presorted: bool = False,
    ) -> list[_Layer]:
        """Write ``rows`` as new layers, append them to ``partitions`` in place, and commit the result as ``version``."""
        folder = f"version-{version}-{uuid.uuid4().hex[:8]}"
        new_layers = []
        versioned_df = rows.withColumns(
            {"version": F.lit(version).cast("bigint"), "part": F.expr(self.partition)}
        )
        if presorted:
            partitioned_df = versioned_df
        elif self.indexed:
            partitioned_df = versioned_df.repartitionByRange(
                "part", *SERIES_KEY
            ).sortWithinPartitions("part", *SERIES_KEY)
        else:
            partitioned_df = versioned_df.hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        for name in self._part_names(folder):
            new_layers.append(
                _Layer(
                    f"{folder}/{name}",
                    get_folder_size(self.spark, f"{self.path}/{folder}/{name}"),
                )
            )
            partitions.setdefault(int(name.removeprefix("part=")), []).append(
                new_layers[-1]
            )
        if new_layers and self.indexed:
            write_key_ranges(
                self.spark, [f"{self.path}/{layer.folder}" for layer in new_layers]
            )
        if new_layers:
            manifest_json = json.dumps({"version": version, "partitions": partitions})
            write_text(
                self.spark, f"{self.path}/manifest-{version % 2}.json", manifest_json
            )
        return new_layers

    def _part_names(self, version_folder: str) -> list[str]:
        return [
            name
            for name in list_names(self.spark, f"{self.path}/{version_folder}")
            if name.startswith("part=")
        ]

    def _newest(
        self,
        partitions: Iterable[list[_Layer]],
        layer_files: dict[_Layer, list[str]] | None = None,
    ) -> DataFrame:
        """Return each key's rows from the latest layer that contains it.

        ``layer_files`` restricts which files of a layer are read; unlisted layers are read in full.
        Single-layer partitions are scanned without a merge.
        """
        schema = f"{self.schema}, version BIGINT"

        def read_layers(layers: list[_Layer]) -> DataFrame:
            paths = [
                path
                for layer in layers
                for path in (layer_files or {}).get(
                    layer, [f"{self.path}/{layer.folder}"]
                )
            ]
            if not paths:
                return self.spark.createDataFrame([], schema).limit(0)
            return self.spark.read.schema(schema).parquet(*paths)

        partitions = list(partitions)
        result_df = read_layers(
            [layers[0] for layers in partitions if len(layers) == 1]
        )
        if multi_layer_partitions := [
            layers for layers in partitions if len(layers) > 1
        ]:
            deltas_df = read_layers(
                [layer for layers in multi_layer_partitions for layer in layers[1:]]
            )
            is_latest = F.col("version") == F.max("version").over(
                Window.partitionBy(*self.key)
            )
            latest_deltas_df = (
                deltas_df.withColumn("is_last", is_latest)
                .filter("is_last")
                .drop("is_last")
            )
            base_df = read_layers([layers[0] for layers in multi_layer_partitions])
            delta_keys_df = (
                deltas_df.select(*self.key).distinct()
                if self.indexed
                else deltas_df.select(*self.key)
            )
            unchanged_df = base_df.join(
                broadcast_if_small(delta_keys_df), list(self.key), "left_anti"
            )
            result_df = result_df.unionByName(unchanged_df).unionByName(
                latest_deltas_df
            )
        return result_df.drop("version")
