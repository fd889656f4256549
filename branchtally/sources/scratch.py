"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from branchtally.sources.filesystem import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the current ``scratch_scope`` or the application exits."""
    return (
        f"{_scope.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def new_unscoped_scratch_path(spark: SparkSession, label: str) -> str:
    """Like ``new_scratch_path``, but the path is cleaned up only on application exit."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running jobs."""
    folder = HadoopFolder(spark, _get_application_folder(spark))
    name = folder.new_name("scope-")
    token = _scope.set(folder.path(name))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard(name)


def stash(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Eagerly materialize a DataFrame to scratch Parquet files and return a DataFrame that reads them.

    Use this for results that a query plan reads more than once. Unlike a checkpoint, Parquet supports column
    pruning for each reader and gives Spark accurate size statistics for broadcast join decisions.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = HadoopFolder(
                spark, checkpoint_dir
            ).new_temporary("branchtally-")
        return _application_folders[cache_key]
