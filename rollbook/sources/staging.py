"""Durable staging for the data that a load will validate and publish."""

import hashlib
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.runtime import SCRATCH_PARQUET_OPTIONS, shared_folder
from rollbook.sources import files
from rollbook.sources.store import ParquetStore

FILLED_MARKER = "_FILLED"
RELEASED_MARKER = "_RELEASED"


class StagingArea(ParquetStore):
    """Staging tables in the shared directory for a single load, keyed by `identity`.

    Staged data is isolated from source changes and survives executor or application failure. If a
    previous attempt at the same load finished staging but never released its area, that area is
    reused and `resumed` is true.
    """

    def __init__(self, spark: SparkSession, identity: str):
        root = _staging_root(spark)
        prefix = hashlib.sha256(identity.encode()).hexdigest()[:32]
        resumable_areas = [
            name
            for name in files.list_names(spark, root)
            if name.startswith(prefix)
            and files.exists(spark, f"{root}/{name}/{FILLED_MARKER}")
            and not files.exists(spark, f"{root}/{name}/{RELEASED_MARKER}")
        ]
        self.resumed = bool(resumable_areas)
        name = resumable_areas[0] if resumable_areas else f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{root}/{name}", SCRATCH_PARQUET_OPTIONS)

    def fill(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables, then a completion marker so that a retry can safely reuse them."""
        self.overwrite_all(tables)
        files.touch(self.spark, f"{self.location}/{FILLED_MARKER}")

    def release(self) -> None:
        """Mark the area as released and delete it unless resumed (see `list_released_areas`)."""
        files.touch(self.spark, f"{self.location}/{RELEASED_MARKER}")
        if not self.resumed:
            fs, staging_path = files.resolve_hadoop_path(self.spark, self.location)
            fs.delete(staging_path, True)


def list_released_areas(spark: SparkSession) -> list[str]:
    """List the staging directories released by resumed loads, for a retention job to delete."""
    folders = (
        f"{_staging_root(spark)}/{name}"
        for name in files.list_names(spark, _staging_root(spark))
    )
    return [
        folder
        for folder in folders
        if files.exists(spark, f"{folder}/{RELEASED_MARKER}")
    ]


def _staging_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/staging"
