"""Exact sums, means and distinct counts of ``numbers``."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.dates import utc_date
from tallygrid.operators import aggregates, distinct, overlap
from tallygrid.plans.workspace import create_scratch_dir
from tallygrid.sources.parquet import write_parquet
from tallygrid.sources.tables import read_table


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the default number of blocks to split the rows into."""
    return aggregates.row_count(read_table(spark, data_dir, "numbers"))


ROW_COUNT_SQL = "SELECT count(*) AS n, floor(sqrt(count(*)))::BIGINT AS s FROM numbers"


def mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all values."""
    return aggregates.mean_by_key(read_table(spark, data_dir, "numbers"), "val").select(
        "mean"
    )


MEAN_SQL = "SELECT sum(val)::DOUBLE / count(val) AS mean FROM numbers"


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum of each series."""
    return aggregates.sum_by_key(
        read_table(spark, data_dir, "numbers"), "val", ["series_id"]
    )


KEYED_SUM_SQL = "SELECT series_id, sum(val)::DECIMAL(38, 0) AS total FROM numbers GROUP BY series_id"


def keyed_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value of each series."""
    return aggregates.max_by_key(
        read_table(spark, data_dir, "numbers"), "val", ["series_id"]
    )


KEYED_MAX_SQL = "SELECT series_id, max(val) AS max_val FROM numbers GROUP BY series_id"


def keyed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each series."""
    return aggregates.mean_by_key(
        read_table(spark, data_dir, "numbers"), "val", ["series_id"]
    )


KEYED_MEAN_SQL = """
SELECT series_id, count(val) AS n, sum(val)::DOUBLE / count(val) AS mean FROM numbers GROUP BY series_id"""


def mean_from_partials(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write partial aggregates per group, series and load date, then merge them into each group's mean."""
    numbers = read_table(spark, data_dir, "numbers").withColumn(
        "load_date", utc_date("loaded_at")
    )
    partials = aggregates.partial_sums(
        numbers, "val", ["grp", "series_id", "load_date"]
    )
    stored_partials = write_parquet(
        partials, f"{folder or create_scratch_dir(spark, 'means')}/partials"
    )
    return aggregates.merge_partial_sums(stored_partials, ["grp"])


MEAN_FROM_PARTIALS_SQL = """
SELECT grp, count(DISTINCT (series_id, make_timestamp(epoch_us(loaded_at))::DATE)) AS n_partials,
       count(*) AS n, sum(val)::DECIMAL(38, 0) AS total, sum(val)::DOUBLE / count(*) AS mean
FROM numbers WHERE val IS NOT NULL GROUP BY grp"""


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct values."""
    return distinct.distinct_count(read_table(spark, data_dir, "numbers"), "val")


DISTINCT_COUNT_SQL = "SELECT count(DISTINCT val) AS n_distinct FROM numbers"


def keyed_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct values in each series."""
    return distinct.distinct_count(
        read_table(spark, data_dir, "numbers"), "val", ["series_id"]
    )


KEYED_DISTINCT_COUNT_SQL = "SELECT series_id, count(DISTINCT val) AS n_distinct FROM numbers GROUP BY series_id"


def distinct_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each group."""
    return distinct.distinct_values(
        read_table(spark, data_dir, "numbers"), "val", ["grp"]
    )


DISTINCT_PER_GROUP_SQL = "SELECT DISTINCT grp, val FROM numbers WHERE val IS NOT NULL"


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by value, keeping the lowest ``grp`` that contains each value as its owner."""
    return distinct.assign_value_owners(
        read_table(spark, data_dir, "numbers"), "val", "grp"
    )


VALUE_OWNERS_SQL = (
    "SELECT val, min(grp) AS grp FROM numbers WHERE val IS NOT NULL GROUP BY val"
)


def distinct_count_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct values each group owns, along with the overall distinct count."""
    return distinct.distinct_count_by_owner(
        read_table(spark, data_dir, "numbers"), "val", "grp"
    )


DISTINCT_COUNT_BY_OWNER_SQL = f"""
SELECT grp, count(*) AS n_owned, ({DISTINCT_COUNT_SQL}) AS n_distinct FROM ({VALUE_OWNERS_SQL}) GROUP BY grp"""


def cumulative_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily, new and cumulative distinct counts for each date."""
    return distinct.cumulative_distinct(
        read_table(spark, data_dir, "numbers"), "val", "ts"
    )


CUMULATIVE_DISTINCT_SQL = """
WITH seen AS (
    SELECT DISTINCT make_timestamp(epoch_us(ts))::DATE AS day, val FROM numbers
    WHERE ts IS NOT NULL AND val IS NOT NULL)
SELECT ts_date, count(DISTINCT val) FILTER (day = ts_date) AS n_distinct,
       count(DISTINCT val) - count(DISTINCT val) FILTER (day < ts_date) AS n_new, count(DISTINCT val) AS n_so_far
FROM (SELECT DISTINCT day AS ts_date FROM seen) JOIN seen ON day <= ts_date GROUP BY ts_date"""


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection and union sizes of the distinct values for each pair of overlapping groups."""
    return overlap.group_overlap(read_table(spark, data_dir, "numbers"), "val", "grp")


GROUP_OVERLAP_SQL = """
WITH held AS (
    SELECT grp, val, count(*) OVER (PARTITION BY grp) AS size
    FROM (SELECT DISTINCT grp, val FROM numbers WHERE grp IS NOT NULL AND val IS NOT NULL))
SELECT a.grp AS grp_a, b.grp AS grp_b, count(*) AS n_shared, min(a.size + b.size) - count(*) AS n_union
FROM held a JOIN held b ON a.val = b.val AND a.grp < b.grp GROUP BY a.grp, b.grp"""
