"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``, safe from the loss of executors.

They are removed when the application ends, or with the enclosing ``temporary_checkpoints`` block. Only folders that
this module made earlier in the same application are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallygrid import filesystem

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If it is unset, only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="tallygrid-")
        )
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the checkpoint directory and return its path."""
    scratch_dir = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    fs, path = filesystem.resolve_path(spark, scratch_dir)
    fs.mkdirs(path)
    _remove_later(spark, scratch_dir)
    return scratch_dir


def checkpoint(df: DataFrame, columnar: bool = False) -> DataFrame:
    """Eagerly materialize ``df`` to reliable storage and return the checkpointed DataFrame.

    A ``columnar`` checkpoint is stored as Parquet. It has more setup overhead but is much smaller and faster to
    read, which suits large tables that are read several times.
    """
    if columnar:
        table_path = f"{create_scratch_dir(df.sparkSession, 'checkpoint')}/rows"
        df.write.parquet(table_path)
        return df.sparkSession.read.schema(df.schema).parquet(
            filesystem.escape_glob(table_path)
        )
    # toDF assigns new expression IDs to the columns. Otherwise Spark may fail to join the checkpoint to its source.
    return _checkpoint_rows(df).toDF(*df.columns)


def checkpoint_with_metrics(
    df: DataFrame, columnar: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute the named aggregate ``metrics`` in the same pass.

    Metrics are collected in the job's final stage, where Spark counts each partition once even if tasks are retried.
    """
    return _save_with_metrics(partial(checkpoint, columnar=columnar), df, metrics)


def checkpoint_counted(df: DataFrame, columnar: bool = False) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    saved_df, metrics = checkpoint_with_metrics(df, columnar, rows=count("*"))
    return saved_df, metrics["rows"]


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created in a block or function on exit. Use for jobs that write their results to tables."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


class LoopState:
    """State of an iterative algorithm: the current ``df`` and the metrics (``figures``) observed while saving it.

    Each new state is checkpointed, which truncates lineage and preserves partitioning. Only the latest stays on disk.
    """

    def __init__(self, initial: DataFrame, **metrics: Column):
        self.df, self.figures = _save_with_metrics(_checkpoint_rows, initial, metrics)

    def advance(self, df: DataFrame, **metrics: Column) -> None:
        """Checkpoint ``df`` as the new state. The previous state is deleted and can no longer be read."""
        previous_dir = filesystem.get_checkpoint_dir(self.df)
        self.df, self.figures = _save_with_metrics(_checkpoint_rows, df, metrics)
        _delete_dir(df.sparkSession, previous_dir)


def _checkpoint_rows(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    saved_df = df.checkpoint()
    _remove_later(df.sparkSession, filesystem.get_checkpoint_dir(saved_df))
    return saved_df


def _save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict]:
    if not metrics:
        return save_fn(df), {}
    observation = Observation()
    saved_df = save_fn(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get


def _remove_later(spark: SparkSession, own_folder: str) -> None:
    fs, path = filesystem.resolve_path(spark, own_folder)
    fs.deleteOnExit(path)
    if cleanup := _cleanup.get():
        cleanup.callback(_delete_dir, spark, own_folder)


def _delete_dir(spark: SparkSession, own_folder: str) -> None:
    fs, path = filesystem.resolve_path(spark, own_folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)
