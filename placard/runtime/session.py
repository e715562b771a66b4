"""Recommended Spark settings for the jobs.

These settings are not required for correctness, and no job permanently changes the configuration of its session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on skewed keys are written so that adaptive query execution can split them; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent writers avoid a sort when a task writes a few partitions (valid and invalid rows, or a few dates).
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streams never drop late rows, so their state outgrows the heap and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Dashboards, streams and loops rerun the same plans; the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by ``settings``. ``master`` defaults to Spark's."""
    builder = SparkSession.builder.appName("placard").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL ``settings`` to the actions in a ``with`` block, restoring the original values on exit."""
    with _settings_lock:
        originals = {
            key: original
            for key, value in settings.items()
            if (original := spark.conf.get(key)) != value
        }
        for key in originals:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key, original in originals.items():
                spark.conf.set(key, original)
