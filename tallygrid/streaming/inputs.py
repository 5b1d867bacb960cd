"""Streaming file sources with explicit schemas and bounded micro-batch sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallygrid.filesystem import escape_glob
from tallygrid.sources.tables import SCHEMAS

MAX_BATCH_BYTES = 256 << 30

# By default Spark ignores files more than a week older than the newest one seen, which could skip backfills.
_UNLIMITED_FILE_AGE = "365000d"


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the text files in a directory as a single ``line`` column."""
    return _create_stream_reader(spark, max_files).text(path).toDF("line")


def stream_parquet(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a directory using the schema of the given input table."""
    return _create_stream_reader(spark, max_files).schema(SCHEMAS[table]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    # A streaming source path must be a directory or a glob, but a table may be a single file.
    return stream_parquet(spark, f"{escape_glob(data_dir)}/{{{table}.parquet}}", table)


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if max_files is None:
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", max_files)
