"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardhouse.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each shared directory to this process's subdirectory. Nothing outside that subdirectory is ever deleted.
_application_dirs: dict[str, str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def get_application_dir(spark: SparkSession) -> str:
    """Get or create this application's directory in shared storage. It is deleted when the application exits."""
    shared_dir = _get_shared_dir(spark)
    if shared_dir not in _application_dirs:
        _application_dirs[shared_dir] = folders.create_temporary_folder(
            spark, shared_dir, "wardhouse"
        )
    return _application_dirs[shared_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, fully qualified path in shared storage.

    Data written there is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    return f"{_current_scope.get() or get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that this thread created within the context."""
    with folders.temporary_folder(
        spark, get_application_dir(spark), "scope"
    ) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so that they are computed only once.

    Besides truncating lineage, this gives Spark size statistics. In a join, the result is broadcast
    exactly when it is below the broadcast threshold, without first shuffling the other side.
    Above the threshold both sides use plain shuffles, so adaptive query execution can split skewed partitions.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and immediately delete its intermediate tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path)


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Return the materialized rows along with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]
