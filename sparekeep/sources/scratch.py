"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sparekeep.errors import SparekeepError
from sparekeep.sources.location import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)

# Per session: the number of active writes using shuffle cleanup, and the config value to restore.
_shuffle_cleanup_sessions: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise SparekeepError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparekeep-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application exits."""
    folder = (
        Location(spark, _get_checkpoint_dir(spark)) / f"sparekeep-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    scope = _scope.get()
    if scope is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Required for long-running jobs."""
    created_folders: list[Location] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table, truncating the lineage.

    Unlike `checkpoint()`, Parquet allows downstream column pruning and gives the planner accurate
    size statistics.
    """
    return store(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the values of `aggregates`, computed in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def store(rows: DataFrame, folder: Location) -> DataFrame:
    """Write `rows` to a new folder as Parquet and read them back."""
    with releasing_shuffles(rows.sparkSession):
        rows.write.mode("append").parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files on completion rather than at garbage collection.

    A multi-step job then only needs enough disk for its largest step. With concurrent writes from
    several threads, the last one to finish restores the session config.
    """
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_sessions.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _shuffle_cleanup_sessions[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_sessions.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_sessions[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
