"""Helpers for building a Spark session and temporarily configuring an existing one."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A load compiles more stages than the default 100-entry codegen cache holds, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# AQE coalesces small shuffle partitions but does not split uniformly large ones.
_CLUSTER_SHUFFLE_PARTITIONS = 16_384


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("ringledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()

    defaults = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    elif spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            _CLUSTER_SHUFFLE_PARTITIONS
        )
    _apply_default_settings(spark, defaults)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def allows_broadcasts(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled. A negative threshold disables them."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, str(settings[key]))
    return missing_keys
