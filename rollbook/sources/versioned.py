"""Versioned Parquet tables with atomic commits.

Plain Parquet can't be updated in place, so each commit writes a new version directory followed by
a commit marker. Readers ignore directories without a marker. Nothing is deleted, so concurrent
reads are safe; `superseded` lists what a retention job can delete. A commit can be retried with
the same version number, provided that it produces the same rows.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.groups import latest_per_key
from rollbook.runtime import get_shuffle_partitions, create_small_df
from rollbook.sources import files

COMMIT_MARKER = "_COMMITTED"
MANIFEST_FILE = "_MANIFEST.json"
PARTITION_COLUMN = "_part"

# A partition is due for compaction once it has this many delta layers.
MAX_PENDING_VERSIONS = 64


class _VersionedTableBase:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_version(self) -> int:
        latest_commit = self._newest()
        return 0 if latest_commit is None else _parse_version(latest_commit) + 1

    def _newest(self, before: int | None = None) -> str | None:
        """Return the directory name of the latest commit, optionally before a given version."""
        commits = (
            name
            for name in reversed(files.list_names(self.spark, self.folder))
            if before is None or _parse_version(name) < before
            if files.exists(self.spark, f"{self.folder}/{name}/{COMMIT_MARKER}")
        )
        return next(commits, None)

    def _previous_and_older(self) -> tuple[str | None, list[str]]:
        """Return the commit a retry of the latest version would read, and all older directories."""
        previous_commit = self._newest(before=self.next_version() - 1)
        names = files.list_names(self.spark, self.folder) if previous_commit else []
        return previous_commit, [
            name
            for name in names
            if _parse_version(name) < _parse_version(previous_commit)
        ]

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        if not relative_paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder}/{path}" for path in relative_paths))


class VersionedTable(_VersionedTableBase):
    """A table that is overwritten atomically. A new version may be derived from an earlier one."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally before a given version. A new table is empty."""
        latest_commit = self._newest(before)
        return self._scan([latest_commit] if latest_commit else [])

    def replace(self, version: int, df: DataFrame) -> None:
        path = f"{self.folder}/{_new_version_folder_name(version)}"
        df.select(self.schema.names).write.parquet(path)
        files.touch(self.spark, f"{path}/{COMMIT_MARKER}")

    def superseded(self) -> list[str]:
        """List the directories no longer needed to read or retry the latest version."""
        return [f"{self.folder}/{name}" for name in self._previous_and_older()[1]]


class Layer(NamedTuple):
    """One commit's data for one partition: its table-relative path and size in bytes."""

    name: str
    size: int


class UpsertTable(_VersionedTableBase):
    """A merge-on-read table that keeps the row with the highest `order` per key across all merges.

    The table is hash-partitioned on the key columns in `divided_by`. Each partition consists of
    a base layer and delta layers, listed in each commit's manifest and deduplicated by key on
    read. A merge adds a layer to each affected partition. Once a partition's deltas reach the size
    of its base, the next merge into it compacts the layers into one. Unaffected partitions are
    neither read nor written.

    The partition count is fixed to `spark.sql.shuffle.partitions` at the first merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str],
        divided_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self.order = list(order)
        self.divided_by = list(divided_by or key)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by a semi join with `among`.

        `among` must contain only key columns, including `divided_by`, used for partition pruning.
        """
        partitions = self._parts(self._newest(before))
        if among is not None and any(partitions):
            partitions = [
                partitions[index] for index in self._touched(among, len(partitions))
            ]

        def scan_partitions(has_deltas: bool) -> DataFrame:
            selected_partitions = (
                layers for layers in partitions if (len(layers) > 1) == has_deltas
            )
            df = self._scan(
                [layer.name for layers in selected_partitions for layer in layers]
            )
            return df if among is None else df.join(among, among.columns, "left_semi")

        latest_df = latest_per_key(
            scan_partitions(has_deltas=True), self.key, self.order
        )
        return (
            scan_partitions(has_deltas=False)
            .unionByName(latest_df)
            .select(self.schema.names)
        )

    def merge(self, version: int, df: DataFrame) -> None:
        """Upsert a batch with at most one row per key. The batch may be evaluated repeatedly."""
        partitions = self._parts(self._newest(before=version))
        df = df.select(self.schema.names)
        partition_id = self._part(len(partitions))
        ids_to_compact = {
            index
            for index, layers in enumerate(partitions)
            if _needs_compaction(layers)
        }
        if ids_to_compact:
            ids_to_compact &= self._touched(df, len(partitions))
        if ids_to_compact:
            existing_df = self._scan(
                [layer.name for index in ids_to_compact for layer in partitions[index]]
            )
            compacted_df = latest_per_key(
                existing_df.union(df.filter(partition_id.isin(ids_to_compact))),
                self.key,
                self.order,
            )
            df = df.filter(~partition_id.isin(ids_to_compact)).union(compacted_df)

        version_folder = _new_version_folder_name(version)
        path = f"{self.folder}/{version_folder}"
        df.withColumn(PARTITION_COLUMN, partition_id).hint(
            "rebalance", PARTITION_COLUMN
        ).write.partitionBy(PARTITION_COLUMN).parquet(path)
        partitions = [
            [] if index in ids_to_compact else layers
            for index, layers in enumerate(partitions)
        ]
        for entry in files.list_names(self.spark, path):
            if entry.startswith(f"{PARTITION_COLUMN}="):
                layer = Layer(
                    f"{version_folder}/{entry}",
                    files.size_in_bytes(self.spark, f"{path}/{entry}"),
                )
                partitions[int(entry.partition("=")[2])].append(layer)
        files.write_text(self.spark, f"{path}/{MANIFEST_FILE}", json.dumps(partitions))
        files.touch(self.spark, f"{path}/{COMMIT_MARKER}")

    def superseded(self) -> list[str]:
        """List the directories no longer needed to read or retry the latest version."""
        previous_commit, older_folders = self._previous_and_older()
        referenced_layers = {
            layer.name for layers in self._parts(previous_commit) for layer in layers
        }
        obsolete_paths = []
        for name in older_folders:
            entries = files.list_names(self.spark, f"{self.folder}/{name}")
            layers = {
                f"{name}/{entry}"
                for entry in entries
                if entry.startswith(f"{PARTITION_COLUMN}=")
            }
            obsolete_paths += (
                [name]
                if layers.isdisjoint(referenced_layers)
                else sorted(layers - referenced_layers)
            )
        return [f"{self.folder}/{name}" for name in obsolete_paths]

    def _parts(self, version_folder: str | None) -> list[list[Layer]]:
        if version_folder is None:
            return [[] for _ in range(get_shuffle_partitions(self.spark))]
        manifest = json.loads(
            files.read_text(
                self.spark, f"{self.folder}/{version_folder}/{MANIFEST_FILE}"
            )
        )
        return [[Layer(*layer) for layer in layers] for layers in manifest]

    def _part(self, num_partitions: int) -> Column:
        columns = (
            F.col(name).cast(self.schema[name].dataType) for name in self.divided_by
        )
        return F.pmod(F.xxhash64(*columns), F.lit(num_partitions))

    def _touched(self, df: DataFrame, num_partitions: int) -> set[int]:
        return {
            index
            for (index,) in df.select(self._part(num_partitions)).distinct().collect()
        }


def _needs_compaction(layers: Sequence[Layer]) -> bool:
    if len(layers) < 2:
        return False
    base_size, *delta_sizes = (layer.size for layer in layers)
    return sum(delta_sizes) >= base_size or len(delta_sizes) >= MAX_PENDING_VERSIONS


def _new_version_folder_name(version: int) -> str:
    return f"{version:012d}-{uuid4().hex}"


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
