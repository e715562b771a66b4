"""Scratch storage that survives executor loss.

Files are written to the shared directory set in ``spark.checkpoint.dir``, falling back to the session's
warehouse directory, which is also shared. In local mode, the ``PLACARD_LOCAL_SCRATCH`` environment variable
can override that fallback.
"""

import atexit
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Lock
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from placard.runtime.shared_path import SharedPath

LOCAL_SCRATCH_VARIABLE = "PLACARD_LOCAL_SCRATCH"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each process keeps all its scratch files under its own unique directory.
_RUN_FOLDER = f"placard-{uuid.uuid4().hex}"
_run_folders: dict[str, SharedPath] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_cleanup_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for the session's scratch files."""
    sc = spark.sparkContext
    local_dir = (
        os.environ.get(LOCAL_SCRATCH_VARIABLE)
        if sc.master.partition("[")[0] == "local"
        else None
    )
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or local_dir
    )
    return (configured_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory. Its contents are deleted when the process exits."""
    run_dir = f"{get_scratch_root(spark)}/{_RUN_FOLDER}"
    if run_dir not in _run_folders:
        _run_folders[run_dir] = SharedPath(spark, run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files on completion instead of waiting for garbage collection."""
    with _cleanup_lock:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true"
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _cleanup_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Eagerly write ``rows`` to the shared scratch directory and read them back.

    This truncates lineage in iterative jobs and avoids recomputing a result that has several consumers.
    Unlike a checkpoint, a Parquet table gives Spark accurate size statistics for join planning and supports
    column pruning. For multi-megabyte rows, set ``rows_per_file``: Parquet is written and read in batches
    of hundreds of rows, regardless of row size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with _eager_shuffle_cleanup(spark):
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized] = path
    return materialized


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        SharedPath(df.sparkSession, _table_paths.pop(df)).remove_tree()


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows``, read them back with ``spark``, and delete the files when the ``with`` block exits."""
    path = new_scratch_path(spark, "batch")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        SharedPath(spark, path).remove_tree()


def cleanup_scratch() -> None:
    """Delete the scratch directories created by this process, including any results still stored in them."""
    while _run_folders:
        _run_folders.popitem()[1].remove_tree()


@atexit.register
def _cleanup_scratch_if_spark_alive() -> None:
    with suppress(Py4JError, ConnectionError):
        cleanup_scratch()
