"""Register views in the Spark catalog for SQL users, either permanent (in a database) or session-scoped.

A stored table is published in two steps. Its files are first registered as an external table in the ``stored`` schema,
which has no readers yet. A view with the public name is then pointed at that table. All slow work therefore finishes
before any view changes, and a multi-view swap can be rolled back.

The catalog updates one view at a time. To swap several atomically, each is first replaced by a *transition view*: a
union of its old and new queries, where a flag in a shared *switch view* (``lever``) selects the active side. Flipping
the flag switches all views at once, and each transition view is then replaced by its new query. If the process is
killed at any point, the views return either all old or all new data.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from itertools import compress
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from branchtally.session import map_concurrently
from branchtally.sources.files import FileTableSource
from branchtally.sources.store import StoreSnapshot, plain_path

STORAGE_SCHEMA = "stored"

_SWITCH_VIEW_PREFIX = "_lever_"
_STORAGE_TABLE_PATTERN = re.compile(rf"`{STORAGE_SCHEMA}`\.`\w+_[0-9a-f]{{32}}`")


class ViewName(NamedTuple):
    database: str
    name: str

    @property
    def in_sql(self) -> str:
        return qualify_name(self.name, self.database)


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_name(name: str, database: str | None) -> str:
    return f"{quoted(database)}.{quoted(name)}" if database else quoted(name)


def create_view(
    spark: SparkSession, name: str, query: str, database: str | None
) -> None:
    """Create or update a view, which is temporary if no database is given.

    Spark replaces a permanent view by dropping it first, so an existing view is altered instead to keep it available.
    """
    view = qualify_name(name, database)
    if not database:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
    elif spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def register_external_table(tables: FileTableSource, name: str) -> str:
    """Register a table's current files as an external table and return a query that reads them in a single scan.

    Partitioning or bucketing is recorded in the catalog. A table that has neither but spans several directories gets a
    hidden partition per directory. Unrelated files in those directories are pruned by file name without being opened.
    """
    spark = tables.spark
    df = tables.read(name)
    paths = tables.paths(name)
    files = df.inputFiles()
    if not files:
        null_columns = (
            f"CAST(NULL AS {dtype}) AS {quoted(column)}" for column, dtype in df.dtypes
        )
        return f"SELECT {', '.join(null_columns)} WHERE FALSE"
    column_defs = [f"{quoted(column)} {dtype}" for column, dtype in df.dtypes]
    is_store = isinstance(tables, StoreSnapshot)
    partitions, buckets = (
        (tables.partitions(name), tables.buckets(name)) if is_store else ({}, None)
    )
    layout = file_filter = ""
    if buckets:
        layout = f"CLUSTERED BY ({buckets.key}) SORTED BY ({', '.join(buckets.order)}) INTO {buckets.count} BUCKETS"
    elif not partitions and len(paths) > 1:
        folders = sorted({plain_path(file).rpartition("/")[0] for file in files})
        partitions = {
            ("_folder", str(index)): folder for index, folder in enumerate(folders)
        }
        column_defs.append("_folder int")
        if not set(folders) <= set(paths):
            file_filter = f" WHERE _metadata.file_name IN ({', '.join(literal(f.rpartition('/')[2]) for f in files)})"
    if partitions:
        layout = f"PARTITIONED BY ({next(iter(partitions))[0]})"

    table = qualify_name(
        re.sub(r"\W", "_", f"{name}_{uuid.uuid4().hex}"), STORAGE_SCHEMA
    )
    location = next(iter(partitions.values()), paths[0])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(STORAGE_SCHEMA)}")
    spark.sql(
        f"CREATE TABLE {table} ({', '.join(column_defs)}) USING parquet {layout} LOCATION {literal(location)}"
    )
    if partitions:
        partition_clauses = (
            f"PARTITION ({column} = {literal(value)}) LOCATION {literal(folder)}"
            for (column, value), folder in partitions.items()
        )
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_clauses)}")
    return f"SELECT {', '.join(map(quoted, df.columns))} FROM {table}{file_filter}"


def swap_views(spark: SparkSession, queries: Mapping[ViewName, str]) -> None:
    """Create or replace all the views, rolling them back on an error or interrupt.

    Views with an unchanged schema switch atomically; new views and those with schema changes follow immediately after.
    Tables from ``register_external_table`` that are no longer referenced are then dropped, without deleting any files.
    Transition views left by a killed process are slower to read and remain until the next swap.
    """
    old_queries = dict(
        zip(
            queries,
            map_concurrently(
                spark, lambda view: _get_view_definition(spark, view), queries
            ),
        )
    )
    switch_view = ViewName(STORAGE_SCHEMA, f"{_SWITCH_VIEW_PREFIX}{uuid.uuid4().hex}")
    try:
        _swap_atomically(spark, old_queries, queries, switch_view)
        _create_or_replace_views(spark, queries)
    except BaseException:
        _create_or_replace_views(spark, old_queries)
        _drop_unreferenced_tables(
            spark,
            [*queries.values(), switch_view.in_sql],
            still_read_by=list(old_queries.values()),
        )
        raise
    _drop_unreferenced_tables(
        spark,
        [*old_queries.values(), switch_view.in_sql],
        still_read_by=list(queries.values()),
    )


def _swap_atomically(
    spark: SparkSession,
    earlier: Mapping[ViewName, str | None],
    queries: Mapping[ViewName, str],
    lever: ViewName,
) -> None:
    existing = [view for view in queries if earlier[view]]
    is_switched = f"(SELECT pulled FROM {lever.in_sql})"
    same_schema = map_concurrently(
        spark,
        lambda view: _has_same_columns(spark, earlier[view], queries[view]),
        existing,
    )
    transition_views = {
        view: f"SELECT * FROM ({earlier[view]}) WHERE NOT {is_switched} "
        f"UNION ALL SELECT * FROM ({queries[view]}) WHERE {is_switched}"
        for view in compress(existing, same_schema)
    }
    if len(transition_views) > 1:
        for step in (
            {lever: "SELECT FALSE AS pulled"},
            transition_views,
            {lever: "SELECT TRUE AS pulled"},
        ):
            _create_or_replace_views(spark, step)


def _has_same_columns(spark: SparkSession, earlier: str, query: str) -> bool:
    """Return whether both queries have the same column names and types.

    An unreadable old view counts as a mismatch: it has no rows to preserve and must not block its replacement.
    """
    new_dtypes = spark.sql(query).dtypes
    try:
        return spark.sql(earlier).dtypes == new_dtypes
    except AnalysisException:
        return False


def _create_or_replace_views(
    spark: SparkSession, queries: Mapping[ViewName, str | None]
) -> None:
    def create_or_drop_view(view: ViewName) -> None:
        if queries[view]:
            create_view(spark, view.name, queries[view], view.database)
        else:
            spark.sql(f"DROP VIEW IF EXISTS {view.in_sql}")

    map_concurrently(spark, create_or_drop_view, queries)


def _get_view_definition(spark: SparkSession, view: ViewName) -> str | None:
    name = view.in_sql
    if not spark.catalog.tableExists(name):
        return None
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    if "view_text" not in metadata:
        raise ValueError(f"{name} is taken by a table")
    return metadata["view_text"]


def _drop_unreferenced_tables(
    spark: SparkSession,
    queries: Iterable[str | None],
    still_read_by: Sequence[str | None],
) -> None:
    def find_referenced_tables(sql_texts: Iterable[str | None]) -> set[str]:
        return {
            table
            for sql in sql_texts
            for table in _STORAGE_TABLE_PATTERN.findall(sql or "")
        }

    def drop_table_or_view(name: str) -> None:
        spark.sql(
            f"DROP {'VIEW' if '`' + _SWITCH_VIEW_PREFIX in name else 'TABLE'} IF EXISTS {name}"
        )

    map_concurrently(
        spark,
        drop_table_or_view,
        find_referenced_tables(queries) - find_referenced_tables(still_read_by),
    )
