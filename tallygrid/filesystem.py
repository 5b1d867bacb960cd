"""Wrappers for JVM calls that PySpark does not expose publicly. They work on any Hadoop file system."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` that match a glob pattern, sorted by name."""
    fs, path = resolve_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def get_checkpoint_dir(checkpointed_df: DataFrame) -> str:
    """Return the directory written by ``DataFrame.checkpoint``, given its result or a projection of it."""
    return (
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .rdd()
        .getCheckpointFile()
        .get()
    )


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting it if it exists."""
    fs, path = resolve_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())
