"""A Parquet table store with atomic multi-table commits.

Spark cannot overwrite Parquet files that it is reading, and an interrupted overwrite loses the table.
Every write therefore goes to a new directory, and a small versioned commit file records the paths of each
table. Readers see the latest commit, and committed files are never modified or deleted. A store
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from branchtally.operators.frames import empty_frame
from branchtally.session import apply_defaults, map_concurrently
from branchtally.sources.filesystem import HadoopFolder
from branchtally.sources.scratch import new_scratch_path

Transform = Callable[[DataFrame], DataFrame]

SMALL_FILE_BYTES = 4 << 20

# Most tables are dominated by hash keys and increasing IDs, which compress poorly with Snappy and plain encoding.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"
FORMAT_SETTING = "parquet.writer.version"
FORMAT = "v2"

# Each write to a partitioned table uses a Hive-style partition directory, so that one scan can span several writes.
WRITE_COLUMN = "written_by"


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hash-partitioned by ``key`` into ``count`` files, each sorted by ``order``."""

    key: str
    count: int
    order: Sequence[str]


class StoreSnapshot:
    """A store's tables as of one commit, and the job metadata (``notes``) committed with them."""

    def __init__(
        self, spark: SparkSession, folder: HadoopFolder, tables: Mapping, notes: Mapping
    ):
        self.spark = spark
        self.tables: dict[str, dict] = dict(tables)
        self.notes: dict[str, Any] = dict(notes)
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def names(self) -> list[str]:
        return sorted(self.tables)

    def paths(self, name: str) -> list[str]:
        """Return the full paths of the table's data files and directories."""
        if name not in self.tables:
            raise KeyError(f"no table {name!r} in {self._folder.location}")
        return [
            path if ":/" in path else self._folder.path(path)
            for path in self.tables[name]["paths"]
        ]

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to a subset of its paths."""
        return self._scan(name, self.paths(name) if paths is None else paths)

    def partitions(self, name: str) -> dict[tuple[str, str], str]:
        """Map each partition's ``(column, value)`` to its directory. The result is empty for an unpartitioned table."""
        folders = []
        for path in self.paths(name) if self.tables[name].get("partitioned") else ():
            if _parent_path(path) == self._folder.path(name):
                folders += [
                    f"{path}/{child}"
                    for child in HadoopFolder(self.spark, path).names()
                    if "=" in child
                ]
            else:
                folders.append(path)
        return {
            tuple(map(unquote, folder.rpartition("/")[2].split("="))): folder
            for folder in folders
        }

    def buckets(self, name: str) -> BucketSpec | None:
        return (
            BucketSpec(*layout)
            if (layout := self.tables[name].get("buckets"))
            else None
        )

    def as_found(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given tables with schemas merged from their files, skipping missing tables."""
        existing = [name for name in names if name in self]
        dfs = map_concurrently(
            self.spark,
            lambda name: self.spark.read.parquet(*self.paths(name), mergeSchema=True),
            existing,
        )
        return dict(zip(existing, dfs))

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = self._schema(name)
        if not paths:
            return empty_frame(self.spark, schema)
        if self.tables[name].get("partitioned"):
            reader = self.spark.read.schema(schema.add(WRITE_COLUMN, "string"))
            return (
                reader.option("basePath", self._folder.path(name))
                .parquet(*paths)
                .drop(WRITE_COLUMN)
            )
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(StoreSnapshot):
    """Uncommitted changes, visible only to their writer. Threads may write to different tables concurrently."""

    def __init__(
        self, spark: SparkSession, folder: HadoopFolder, tables: Mapping, notes: Mapping
    ):
        super().__init__(spark, folder, tables, notes)
        self._written: list[str] = []

    def adopt(self, name: str, paths: Sequence[str], schema: StructType) -> None:
        """Register existing Parquet files as a table without copying them. The files must not change afterwards.

        The paths must include their URI scheme. Columns of ``schema`` missing from the files are read as null.
        """
        source_paths = set(paths)
        for file in map(
            plain_path, self.spark.read.schema(schema).parquet(*paths).inputFiles()
        ):
            if file not in source_paths and _parent_path(file) not in source_paths:
                raise ValueError(
                    f"{name} is partitioned into subfolders, so it must be copied, not adopted"
                )
        self.tables[name] = {"schema": schema.jsonValue(), "paths": list(paths)}

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        paths = [self._write(name, df, partition_by, options)]
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "paths": paths,
            "partitioned": bool(partition_by),
        }
        return self.read(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Iterable[str],
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite only the given partitions with ``df``, whose rows must all belong to them."""
        replaced = {(column, value) for value in values}
        if replaced:
            retained_paths = [
                folder
                for partition, folder in self.partitions(name).items()
                if partition not in replaced
            ]
            paths = [
                *map(self._relative, retained_paths),
                self._write(name, df, [column], options),
            ]
            self.tables[name] = {**self.tables[name], "paths": paths}
        return self.read(name)

    def replace_bucketed(self, name: str, df: DataFrame, buckets: BucketSpec) -> None:
        """Overwrite the table with ``df``, bucketed. Only reads through the catalog can use the bucketing."""
        output_dir = self._new_folder(f"{name}/")
        temp_table = f"default.draft_{uuid.uuid4().hex}"
        writer = df.repartition(buckets.count, buckets.key).write.bucketBy(
            buckets.count, buckets.key
        )
        # Bucketed writes require saveAsTable. Setting a path makes the table external, so dropping it keeps the files.
        writer.sortBy(*buckets.order).saveAsTable(
            temp_table, "parquet", path=self._folder.path(output_dir)
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "paths": [output_dir],
            "buckets": buckets,
        }

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df``, creating the table if needed, and return only the new rows as read back from storage."""
        if name not in self:
            return self.replace(name, df)
        self._extend(name, self.paths(name), df)
        return self._scan(name, self.paths(name)[-1:])

    def rewrite(self, name: str, affected: Transform, update: Transform) -> None:
        """Rewrite only the files that contain affected rows (copy-on-write).

        ``affected`` filters the table to the rows that may change. ``update`` receives all rows from the
        matching files and returns their replacement rows.
        """
        file_paths_df = (
            affected(self.read(name).select("*", "_metadata"))
            .select("_metadata.file_path")
            .distinct()
        )
        affected_files = {plain_path(row.file_path) for row in file_paths_df.collect()}
        # Once a file in a directory is rewritten, track the remaining files individually instead of the directory.
        affected_dirs = set(map(_parent_path, affected_files)) & set(self.paths(name))
        dir_files = sorted(
            map(plain_path, self._scan(name, sorted(affected_dirs)).inputFiles())
        )
        retained_paths = [
            path
            for path in (*self.paths(name), *dir_files)
            if path not in affected_files and path not in affected_dirs
        ]
        self._extend(
            name, retained_paths, update(self._scan(name, sorted(affected_files)))
        )

    def replace_where(self, name: str, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``df``, creating the table if needed."""
        if name in self:
            self.rewrite(
                name,
                affected=lambda table_df: table_df.where(condition),
                update=lambda existing_df: existing_df.where(
                    ~condition.eqNullSafe(True)
                ).unionByName(df),
            )
        else:
            self.replace(name, df)

    def compact(self, name: str, sort_columns: Sequence[str]) -> None:
        """Compact the small files produced by frequent small writes."""
        self.rewrite(
            name,
            affected=lambda table_df: table_df.where(
                col("_metadata.file_size") < SMALL_FILE_BYTES
            ),
            update=lambda existing_df: existing_df.sort(*sort_columns),
        )

    def forget(self, name: str) -> None:
        """Drop a table from the commit. Its files are retained for readers of earlier commits."""
        self.tables.pop(name, None)

    def discard(self) -> None:
        """Delete the directories written by this transaction."""
        while self._written:
            self._folder.discard(self._written.pop())

    def _extend(self, name: str, retained_paths: Sequence[str], df: DataFrame) -> None:
        if self.tables[name].get("partitioned") or self.buckets(name):
            raise ValueError(
                f"{name} is partitioned or bucketed, so rows cannot be merged into it"
            )
        schema = self._schema(name)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{name} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        paths = [
            *map(self._relative, retained_paths),
            self._write(name, df.select(*schema.names)),
        ]
        self.tables[name] = {**self.tables[name], "paths": paths}

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> str:
        output_dir = self._new_folder(
            f"{name}/{WRITE_COLUMN}=" if partition_by else f"{name}/"
        )
        get_conf = self.spark.conf.get
        defaults = {
            "compression": get_conf(CODEC_SETTING, None) or CODEC,
            FORMAT_SETTING: get_conf(FORMAT_SETTING, FORMAT),
        }
        df.write.options(**{**defaults, **(options or {})}).partitionBy(
            *partition_by
        ).parquet(self._folder.path(output_dir))
        return output_dir

    def _new_folder(self, prefix: str) -> str:
        output_dir = self._folder.new_name(prefix)
        self._written.append(output_dir)
        return output_dir

    def _relative(self, path: str) -> str:
        return path.removeprefix(self._folder.path(""))


class TableStore:
    """A directory of tables that supports atomic multi-table commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.folder = HadoopFolder(spark, root)
        self._version = 0
        self._commit: dict[str, dict] = {"tables": {}, "notes": {}}

    @classmethod
    def temporary(cls, spark: SparkSession, label: str = "store") -> TableStore:
        """Create an empty store in scratch space, deleted when the current scratch scope or the application exits."""
        return cls(spark, new_scratch_path(spark, label))

    def state(self) -> StoreSnapshot:
        """Return a snapshot of the latest commit. Tables read from the same snapshot are mutually consistent."""
        latest_version = self._newest_version()
        if latest_version != self._version:
            self._commit = json.loads(
                self.folder.read_text(_commit_file_path(latest_version))
            )
            self._version = latest_version
        return StoreSnapshot(self.spark, self.folder, **self._commit)

    def __contains__(self, name: str) -> bool:
        return name in self.state()

    def read(self, name: str) -> DataFrame:
        return self.state().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits normally and rolls back otherwise."""
        snapshot = self.state()
        version = self._version + 1
        txn = Transaction(self.spark, self.folder, snapshot.tables, snapshot.notes)
        try:
            yield txn
        except BaseException:
            txn.discard()
            raise
        if (txn.tables, txn.notes) == (snapshot.tables, snapshot.notes):
            return
        try:
            commit = {"tables": txn.tables, "notes": txn.notes}
            self.folder.publish_text(_commit_file_path(version), json.dumps(commit))
        except FileExistsError as error:
            txn.discard()
            raise RuntimeError(
                f"another writer changed {self.folder.location}; run the job again"
            ) from error

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = self._version, 1
        while step:
            if self.folder.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def plain_path(uri: str) -> str:
    """Normalize a file URI to the unescaped path that Spark readers expect.

    Spark reports files as percent-encoded URIs, in either ``scheme:/`` or ``scheme:///`` form.
    """
    return unquote(uri).replace(":///", ":/", 1)


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]
