"""Materialize intermediate tables on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import Folder, TemporaryFolder
from barloom.sources.parquet import save_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, cleaned up on scope or application exit."""
    parent = _scope.get() or _application_folder(spark, _shared_folder(spark)).path
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit to limit disk usage in long-running jobs."""
    folder = TemporaryFolder.make(
        _application_folder(spark, _shared_folder(spark)), "scope"
    )
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Unlike `checkpoint()`, Parquet gives downstream readers column pruning and size statistics.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, prefix))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate tables and shuffle files."""
    path = scratch_path(spark, prefix)
    with lean_scope(spark):
        return _write_and_reload(build(), path)


@contextmanager
def lean_scope(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` that deletes each step's shuffle files once its output is written.

    Spark would otherwise keep them until the next garbage collection.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            yield
    finally:
        if not was_enabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    save_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _application_folder(spark: SparkSession, shared_dir: str) -> Folder:
    folder = TemporaryFolder.make(Folder(spark, shared_dir), "barloom")
    folder.remove_at_exit()
    return folder
