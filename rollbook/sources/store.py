"""Storage interface for job sources and targets, with Parquet and catalog implementations."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.quoting import quote_identifier
from rollbook.operators.schema import apply_schema_by_position
from rollbook.runtime import map_concurrently, new_scratch_path, create_small_df
from rollbook.sources import files

log = logging.getLogger(__name__)


class Store(ABC):
    """A set of named tables at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the table names listed by the underlying store."""

    @abstractmethod
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as stored. Passing the schema it was written with may skip inference."""

    @abstractmethod
    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        """Write a table using the given Spark save mode."""

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist."""
        exists = name.lower() in map(str.lower, self.table_names())
        return (
            self.read(name, schema)
            if exists
            else create_small_df(self.spark, [], schema)
        )

    def scan(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, applying the schema's column names and types by position."""
        return apply_schema_by_position(self.read(name), schema)

    def overwrite(self, name: str, df: DataFrame, writers: int | None = None) -> None:
        """Overwrite a table's data and schema.

        `writers` sets the number of write tasks. The data is repartitioned with a shuffle, so
        upstream stages keep their parallelism.
        """
        self._write(
            name, df if writers is None else df.repartition(writers), "overwrite"
        )

    def overwrite_all(
        self, tables: Mapping[str, DataFrame], single_writer: Collection[str] = ()
    ) -> None:
        """Overwrite tables concurrently, using one write task for each table in `single_writer`."""

        def overwrite_table(name: str) -> None:
            self.overwrite(
                name, tables[name], writers=1 if name in single_writer else None
            )

        map_concurrently(self.spark, overwrite_table, tables)

    def save(self, name: str, df: DataFrame, writers: int | None = None) -> DataFrame:
        """Overwrite a table and read it back."""
        self.overwrite(name, df, writers)
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, leaving existing rows unchanged."""
        self._write(name, df, "append")

    def declare(self, schemas: Mapping[str, StructType]) -> list[str]:
        """Create missing tables as empty and return their names. Existing tables are unchanged."""
        existing_tables = {name.lower() for name in self.table_names()}
        missing_tables = [
            name for name in schemas if name.lower() not in existing_tables
        ]

        def create_table(name: str) -> None:
            self._write(name, create_small_df(self.spark, [], schemas[name]), "ignore")

        map_concurrently(self.spark, create_table, missing_tables)
        return missing_tables


class ParquetStore(Store):
    """A directory that stores each table NAME as a `NAME.parquet` file or subdirectory."""

    SUFFIX = ".parquet"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        write_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder.rstrip("/"))
        self.write_options = dict(write_options or {})

    def path(self, name: str) -> str:
        return f"{self.location}/{name}{self.SUFFIX}"

    def table_names(self) -> list[str]:
        entries = files.list_names(self.spark, self.location)
        return [
            entry.removesuffix(self.SUFFIX)
            for entry in entries
            if entry.endswith(self.SUFFIX)
        ]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).options(**self.write_options).parquet(self.path(name))


class CatalogStore(Store):
    """A database in the session's catalog, created on first write."""

    def table_names(self) -> list[str]:
        if not self.spark.catalog.databaseExists(self._qualified()):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {self._qualified()}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._qualified()}")
        df.write.mode(mode).saveAsTable(self._qualified(name))

    def _qualified(self, *table: str) -> str:
        return quote_identifier(*self.location.split("."), *table)


def create_scratch_store(spark: SparkSession) -> ParquetStore:
    """Create an empty store in the shared directory, used as a job's default target."""
    folder = new_scratch_path(spark, "tables")
    log.info("Writing tables to %s", folder)
    return ParquetStore(spark, folder)
