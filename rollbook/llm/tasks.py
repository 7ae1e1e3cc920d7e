"""Utilities for running Python on executors with bounded memory and disk usage."""

from collections.abc import Iterator
from functools import cache
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame

from rollbook.llm.arrays import changes, lengths_to_offsets, find_runs
from rollbook.runtime import checkpoint

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = Lock()


def with_library_shipped(df: DataFrame) -> DataFrame:
    """Ship this library to the executors so that they can import it, and return `df` unchanged."""
    _ship_library(df.sparkSession.sparkContext)
    return df


@cache
def _ship_library(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package.name}-tasks.zip"
    )
    archive.parent.mkdir(exist_ok=True)
    with ZipFile(archive, "w") as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(str(archive))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its upstream shuffle files immediately.

    Otherwise the files would remain until the next garbage collection, and shuffle data from an
    operator's phases would accumulate on the executors' disks.
    """
    conf = df.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # Spark reads the setting when a DataFrame is created, not when it is executed.
            cleanup_df = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
    return checkpoint(cleanup_df)


def split_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield evenly sized slices, each with at most `max_bytes` of text excluding its last row."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
    offsets = lengths_to_offsets(sizes.astype(np.int64) + 1)
    num_slices = -(-offsets[-1] // max_bytes)
    for start, length in zip(
        *find_runs(changes(offsets[:-1] * num_slices // offsets[-1])), strict=True
    ):
        yield batch.slice(start, length)
