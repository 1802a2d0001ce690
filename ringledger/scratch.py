"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or produced at the end of an iteration, are materialized as Parquet. Unlike
caching, this survives executor loss, truncates lineage, and gives the optimizer accurate size statistics.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ringledger.session import is_local
from ringledger.sources.files import SUCCESS_MARKER, FileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ringledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


class Scratch:
    """A unique temporary directory under the shared checkpoint directory.

    It is deleted when its ``with`` block or the enclosing ``scratch_scope`` exits, or else on application exit.
    """

    def __init__(self, spark: SparkSession):
        self._folder, self._discard = FileSystem(spark).make_temporary_folder(
            shared_folder(spark)
        )
        if scope := _scope.get():
            scope.push(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._discard()

    def path(self, prefix: str) -> str:
        """Return a unique path in this directory."""
        return f"{self._folder}/{prefix}-{uuid4().hex[:12]}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize ``rows`` as Parquet and return a DataFrame that reads it back."""
        path = self.path("rows")
        rows.write.option(SUCCESS_MARKER, False).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` with ``save`` and collect global aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        saved_df = self.save(rows.observe(observation, *metric_columns))
        return saved_df, observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables created in the block on exit. DataFrames that read them must be consumed first.

    Long-lived sessions should run each query in its own scope.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage with the lifetime of a ``Scratch``."""
    return Scratch(spark).path(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary table with the lifetime of a ``Scratch``."""
    return Scratch(rows.sparkSession).save(rows)
