"""Shared Spark utilities for corpus operators: input normalization, scratch tables and model array aggregation."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
)

import branchtally
from branchtally.sources.filesystem import HadoopFolder
from branchtally.sources.scratch import new_unscoped_scratch_path, stash

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FILE_LISTING_CACHE_CONF = "spark.sql.hive.filesourcePartitionFileCacheSize"
# Spark's default batch of 10,000 documents takes tens of megabytes in both the JVM and the Python worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
SUM_BLOCKS = 1024

Batches = Iterator[pa.RecordBatch]

_apps_with_package: set[str] = set()


def as_text(column: str | Column = "text") -> Column:
    """Normalize a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def as_bytes(column: str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def quoted(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct(*map(quoted, rows.columns)).alias("row")


def unpack_row(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and append the result columns. A result replaces any column of the same name."""
    input_columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    # With a single select, a lambda in a result would resolve an intermediate column to an input column of the same name.
    results_df = rows.select(
        "row",
        struct(*(value.alias(name) for name, value in results.items())).alias(
            "results"
        ),
    )
    return results_df.select(
        *(
            input_columns | {name: col("results")[name].alias(name) for name in results}
        ).values()
    )


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and deduplicate by ID, keeping the row with the greatest ``content``.

    Operators that compare rows with each other require unique IDs. The ID column is checked for duplicates first,
    which avoids shuffling the content when there are none.
    """
    rows = rows.where(col(key).isNotNull())
    if not rows.groupBy(key).count().where("count > 1").count():
        return rows
    dedup_window = Window.partitionBy(col("row")[key]).orderBy(
        col("row")[content].desc(), to_json("row")
    )
    ranked_df = rows.select(pack_row(rows)).withColumn(
        "choice", row_number().over(dedup_window)
    )
    return unpack_row(ranked_df.where("choice = 1"), {})


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to a narrow table with at most one row per document, using a shuffle hash join to avoid a sort.

    The results table grows with the corpus, so it is not broadcast even when small. A test run on a sample therefore
    has the same query plan and cost per byte as the full job.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    existing_value = spark.conf.get(setting, None)
    spark.conf.set(setting, existing_value or value)
    try:
        yield
    finally:
        if existing_value is None:
            spark.conf.unset(setting)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action in this context finishes, instead of waiting for garbage collection."""
    return _temporary_conf_default(spark, SHUFFLE_CLEANUP_CONF, "true")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table in the shared folder and clean up its shuffle files.

    The session's file listing cache is bypassed because it would retain the listing long after the table is deleted.
    """
    with eager_shuffle_cleanup(rows.sparkSession), _temporary_conf_default(
        rows.sparkSession, FILE_LISTING_CACHE_CONF, "0"
    ):
        return stash(rows, label)


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _apps_with_package:
        return
    package_dir = Path(branchtally.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = HadoopFolder(spark, new_unscoped_scratch_path(spark, "library"))
    folder.publish("branchtally-tasks.zip", zip_buffer.getvalue())
    sc.addPyFile(folder.path("branchtally-tasks.zip"))
    _apps_with_package.add(sc.applicationId)


def sum_over_partitions(
    rows: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Return the element-wise sum of the fixed-shape arrays that ``aggregate_partition`` computes per partition.

    The arrays are split into blocks, and each block is summed incrementally on an executor. Only the total is
    collected, so neither a task nor the driver holds more than one array, regardless of the number of partitions.
    """

    def to_record_batch(blocks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        nonzero_blocks = [
            {"block": block_id, "cells": cells.tobytes()}
            for block_id, cells in blocks
            if cells.any()
        ]
        return pa.RecordBatch.from_pylist(
            nonzero_blocks, pa.schema([("block", pa.int32()), ("cells", pa.binary())])
        )

    def compute_partial_blocks(batches: Batches) -> Batches:
        yield to_record_batch(
            enumerate(
                np.array_split(
                    np.asarray(aggregate_partition(batches), dtype).ravel(), SUM_BLOCKS
                )
            )
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    cells.as_buffer(), dtype
                )
        yield to_record_batch(sums.items())

    configure_python_workers(rows.sparkSession)
    schema = "block int, cells binary"
    total = np.zeros(shape, dtype)
    blocks = np.array_split(total.reshape(-1), SUM_BLOCKS)
    with eager_shuffle_cleanup(rows.sparkSession):
        for block_id, cells in (
            rows.mapInArrow(compute_partial_blocks, schema)
            .repartition("block")
            .mapInArrow(sum_blocks, schema)
            .collect()
        ):
            blocks[block_id][:] = np.frombuffer(cells, dtype)
    return total
