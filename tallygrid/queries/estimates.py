"""Samples and sketches of ``numbers``."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators import sampling, sketches
from tallygrid.plans.workspace import create_scratch_dir
from tallygrid.sources.parquet import write_parquet
from tallygrid.sources.tables import read_table


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible Bernoulli sample of about sqrt(n) of the n records."""
    return sampling.bernoulli_sample(
        read_table(spark, data_dir, "numbers").select("num_id", "val"), "num_id"
    )


def sampled_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's mean from a reproducible 10% sample of its rows.

    The sampling key includes the file name and row index, so duplicates of a record are sampled independently.
    """
    sampling_key = ["num_id", "_metadata.file_name", "_metadata.row_index"]
    return sampling.estimate_mean(
        read_table(spark, data_dir, "numbers"), "val", ["grp"], sampling_key
    )


def balanced_splitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split points that partition the n values into about sqrt(n) balanced ranges."""
    return sampling.compute_balanced_splitters(
        read_table(spark, data_dir, "numbers"), "val"
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: values with a frequency of at least 0.1%, which would skew a sort's buckets."""
    heavy_hitters = sampling.find_frequent_values(
        read_table(spark, data_dir, "numbers"), "val", one_in=1000
    )
    return heavy_hitters.withColumnRenamed("n", "est_count")


FREQUENT_VALUES_SQL = """
SELECT val, count(*) AS est_count FROM numbers WHERE val IS NOT NULL
GROUP BY val HAVING 1000 * count(*) >= (SELECT count(val) FROM numbers)"""


def distinct_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's distinct count using a small, fixed-size sketch."""
    return sketches.estimate_distinct(
        read_table(spark, data_dir, "numbers"), "val", ["grp"]
    )


def rolling_distinct_estimate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate each group's rolling seven-day distinct count."""
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "numbers"), "val", "ts", ["grp"]
    )
    stored_sketches = write_parquet(
        daily_sketches, f"{folder or create_scratch_dir(spark, 'sketches')}/daily"
    )
    return sketches.estimate_rolling_distinct(stored_sketches, "ts_date", ["grp"])


def quantile_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's median, quartiles and tail percentiles without sorting."""
    return sketches.estimate_quantiles(
        read_table(spark, data_dir, "numbers"), "val", ["grp"]
    )
