"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import BooleanType, NumericType

from starcast.functions.sql import named_columns

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet v2 delta-encodes integers, so sorted ids and row numbers take very little space.
_NUMERIC_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Per session: the number of active writes, and the shuffle cleanup setting to restore when they finish.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()
# Checkpoints written by this process. Only these may be deleted.
_owned_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starcast-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starcast-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialise(frame: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, truncating its lineage.

    For tables as large as the ratings, this is smaller and faster to reread than a checkpoint. ``compact`` further
    compresses tables with only numeric or boolean columns, at a small CPU cost.
    """
    path = new_scratch_path(frame.sparkSession, "scratch")
    all_numeric = all(
        isinstance(column.dataType, NumericType | BooleanType)
        for column in frame.schema
    )
    frame.write.options(
        **_NUMERIC_PARQUET_OPTIONS if compact and all_numeric else {}
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of a DataFrame, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    _owned_checkpoints.add(checkpointed_df)
    return checkpointed_df


def checkpoint_with_aggregates(
    frame: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute SQL aggregates over all its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(frame.observe(observation, *named_columns(**totals)))
    return checkpointed_df, observation.get


def delete_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files that ``checkpoint`` wrote for a DataFrame, which must not be read afterwards."""
    if checkpointed_df not in _owned_checkpoints:
        raise ValueError("Only a checkpoint that this run has written can be discarded")
    _owned_checkpoints.remove(checkpointed_df)
    sc = checkpointed_df.sparkSession.sparkContext
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(checkpoint_path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. The last overlapping context to exit restores the setting.

    The setting is session-wide. Queries on other threads keep their results, but may have to
    recompute a shuffle if they are run again.
    """
    with _active_writes_lock:
        ref_count, original_value = _active_writes.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        )
        _active_writes[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            ref_count, original_value = _active_writes.pop(spark)
            if ref_count > 1:
                _active_writes[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
