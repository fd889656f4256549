"""Detect landing loads that are new or have been replaced since a job last processed them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, count, isnull, lit, unix_micros, xxhash64

from branchtally.clock import EPOCH, MICROSECOND
from branchtally.operators.frames import union_by_name
from branchtally.sources.files import FileTableSource
from branchtally.sources.schemas import TableSpec
from branchtally.sources.store import StoreSnapshot


def row_hash(df: DataFrame, salt: int = 0) -> Column:
    """Hash all columns, plus a null flag for each one because Spark's hash functions skip nulls."""
    return xxhash64(lit(salt), *df.columns, *map(isnull, df.columns))


def compute_load_checksums(tables: Iterable[DataFrame]) -> dict[str, list[int]]:
    """Return the row count and combined hash across all tables for each ``loaded_at``, keyed by ISO timestamp.

    This scans the tables, but shuffles and collects only per-load aggregates.
    """
    hashes = union_by_name(
        df.select(
            unix_micros("loaded_at").alias("load"),
            row_hash(df, table_index).alias("hash"),
        )
        for table_index, df in enumerate(tables)
    )
    checksum_rows = hashes.groupBy("load").agg(count("*"), bit_xor("hash")).collect()
    return {
        (EPOCH + load_micros * MICROSECOND).isoformat(): checksum
        for load_micros, *checksum in checksum_rows
    }


def update_load_checksums(
    landing: FileTableSource,
    specs: Sequence[TableSpec],
    old_checksums: Mapping[str, list[int]],
    previous_paths: Mapping[str, Sequence[str]],
) -> dict[str, list[int]]:
    """Return the tables' current load checksums, given the ``old_checksums`` computed over ``previous_paths``.

    Store files are immutable, so if ``landing`` is a store and paths have only been added, only the new paths are read.
    """
    current_paths = {spec.name: set(landing.paths(spec.name)) for spec in specs}
    is_append_only = all(
        name in previous_paths and paths >= set(previous_paths[name])
        for name, paths in current_paths.items()
    )
    if not (is_append_only and isinstance(landing, StoreSnapshot)):
        return compute_load_checksums(landing.read(spec.name) for spec in specs)
    checksums = dict(old_checksums)
    appended_dfs = (
        landing.read(name, sorted(paths - set(previous_paths[name])))
        for name, paths in current_paths.items()
    )
    for load, (row_count, checksum) in compute_load_checksums(appended_dfs).items():
        old_row_count, old_checksum = old_checksums.get(load, (0, 0))
        checksums[load] = [old_row_count + row_count, old_checksum ^ checksum]
    return checksums


def find_changed_loads(
    old_checksums: Mapping[str, list[int]], new_checksums: Mapping[str, list[int]]
) -> list[datetime]:
    """Return the timestamps of added, modified or deleted loads, oldest first."""
    return sorted(
        datetime.fromisoformat(load)
        for load in {*old_checksums, *new_checksums}
        if old_checksums.get(load) != new_checksums.get(load)
    )
