"""Streaming queries, each of which runs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans.workspace import create_scratch_dir
from tallygrid.queries.common_sql import (
    BUCKETED_NUMBERS,
    EDITED_CELLS,
    MERGED_ENTRIES,
    PARSED_INTEGERS,
)
from tallygrid.queries.text_files import restore_text_files
from tallygrid.sources.tables import read_table
from tallygrid.streaming.inputs import stream_lines, stream_table
from tallygrid.streaming.products import ChangeDataProduct, IncrementalProduct
from tallygrid.streaming.routing import DistinctValueWriter, RangePartitioner
from tallygrid.streaming.statistics import (
    HourlyStatistics,
    NumberFileStatistics,
    SeriesStatistics,
)


def stream_number_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally compute the mean, distinct count and maximum distance as number files arrive."""
    job = NumberFileStatistics(
        spark, folder or create_scratch_dir(spark, "number-files")
    )
    return job.catch_up(
        stream_lines(spark, restore_text_files(spark, data_dir, "number_lines", folder))
    )


NUMBER_FILE_STATISTICS_SQL = f"""WITH {PARSED_INTEGERS}
SELECT count(val) AS n, count(*) - count(val) AS n_invalid, sum(val)::DOUBLE / count(val) AS mean,
       count(DISTINCT val) AS n_distinct, max(val) - min(val) AS max_dist
FROM parsed"""


def stream_series_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the count, mean and diameter of each series, deduplicating redelivered records."""
    job = SeriesStatistics(spark, folder or create_scratch_dir(spark, "series"))
    return job.catch_up(stream_table(spark, data_dir, "numbers"))


SERIES_STATISTICS_SQL = """
SELECT series_id, count(*) AS n, sum(val)::DOUBLE / count(*) AS mean, max(val) - min(val) AS max_dist
FROM (SELECT DISTINCT ON (num_id) * FROM numbers WHERE val IS NOT NULL) GROUP BY series_id"""


def stream_new_values(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the stream by value, keeping the first record seen for each."""
    job = DistinctValueWriter(spark, folder or create_scratch_dir(spark, "new-values"))
    return job.catch_up(stream_table(spark, data_dir, "numbers"))


def stream_hourly_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each group's hourly mean, distinct count and diameter by event time, counting late records separately."""
    job = HourlyStatistics(spark, folder or create_scratch_dir(spark, "hourly"))
    return job.catch_up(stream_table(spark, data_dir, "numbers"))


HOURLY_PROFILE_SQL = """
WITH records AS (
    SELECT DISTINCT ON (num_id) grp, date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
           CASE WHEN make_timestamp(epoch_us(loaded_at)) <= hour_start + INTERVAL 2 HOUR THEN val END AS on_time
    FROM numbers WHERE ts IS NOT NULL AND val IS NOT NULL)
SELECT hour_start, grp, count(on_time) AS n, count(*) - count(on_time) AS n_late,
       sum(on_time)::DOUBLE / count(on_time) AS mean, count(DISTINCT on_time) AS n_distinct,
       max(on_time) - min(on_time) AS max_dist
FROM records GROUP BY hour_start, grp"""


def stream_range_partition(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Range-partition the stream by value and return each bucket's row count, minimum and maximum."""
    job = RangePartitioner(
        spark,
        folder or create_scratch_dir(spark, "ranges"),
        read_table(spark, data_dir, "splitters"),
    )
    return job.catch_up(stream_table(spark, data_dir, "numbers"))


RANGE_EXTENTS_SQL = f"""WITH {BUCKETED_NUMBERS}
SELECT bucket, count(*) AS n, min(val) AS lo, max(val) AS hi FROM bucketed GROUP BY bucket"""


def stream_matvec(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """The matrix-vector product, kept current while the triple files arrive."""
    job = IncrementalProduct(spark, folder or create_scratch_dir(spark, "product"))
    return job.catch_up(
        stream_lines(spark, restore_text_files(spark, data_dir, "triple_lines", folder))
    )


def stream_matvec_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """The stored matrix-vector product, kept current under the stream of ``cell_changes``."""
    job = ChangeDataProduct(spark, folder or create_scratch_dir(spark, "product"))
    job.initialize(
        read_table(spark, data_dir, "matrix_cells"),
        read_table(spark, data_dir, "vector_entries"),
    )
    return job.catch_up(stream_table(spark, data_dir, "cell_changes"))


EDITED_PRODUCT_SQL = f"""WITH {EDITED_CELLS}, {MERGED_ENTRIES}
SELECT i, sum(coalesce(a * v, 0))::BIGINT AS y FROM edited LEFT JOIN entries USING (j) GROUP BY i"""
