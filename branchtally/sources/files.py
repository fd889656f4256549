"""Batch and streaming readers for file-based tables under a root directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from branchtally.session import apply_defaults, map_concurrently
from branchtally.sources.filesystem import HadoopFolder
from branchtally.sources.schemas import (
    EXPORT_SPECS,
    FEED_SPECS,
    LANDING_SPECS,
    TableSpec,
)


class TableSource(Protocol):
    """Interface for reading tables by name, such as from a directory, a table store or a pair of databases."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class FileTableSource(TableSource, Protocol):
    """A table source backed by Parquet files, which can be reused to initialize another table."""

    def paths(self, name: str) -> list[str]: ...


class ParquetTableSource:
    """A directory containing a Parquet file or subdirectory ``<name>.parquet`` for each declared table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        specs: Mapping[str, TableSpec] | None = None,
    ):
        self.spark = apply_defaults(spark)
        self._folder = HadoopFolder(spark, root)
        self._specs = specs or LANDING_SPECS | FEED_SPECS | EXPORT_SPECS

    def __contains__(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet")

    def names(self) -> list[str]:
        """List all tables in the directory, including undeclared ones."""
        return [
            name.removesuffix(".parquet")
            for name in self._folder.names()
            if name.endswith(".parquet")
        ]

    def paths(self, name: str) -> list[str]:
        return [self._folder.path(f"{name}.parquet")]

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids schema inference. Infer it for undeclared tables."""
        if name not in self._specs and name in self:
            return self.spark.read.parquet(*self.paths(name))
        return self.spark.read.schema(self._specs[name].schema).parquet(
            *self.paths(name)
        )

    def as_found(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given tables with schemas inferred from their files, skipping missing tables."""
        existing = [name for name in names if name in self]
        dfs = map_concurrently(
            self.spark,
            lambda name: self.spark.read.parquet(*self.paths(name)),
            existing,
        )
        return dict(zip(existing, dfs))

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads the table's files as they arrive."""
        reader = self.spark.readStream.schema(self._specs[name].schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source rejects a single-file path, so use a glob that matches only this path.
        return reader.parquet(self._folder.path(f"{name}[.]parquet"))
