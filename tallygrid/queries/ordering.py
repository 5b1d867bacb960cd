"""Sort positions, range buckets and order statistics of ``numbers``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from tallygrid.functions.dates import SECONDS_PER_DAY
from tallygrid.jobs import sorted_table
from tallygrid.operators import aggregates, order_statistics, ordering
from tallygrid.operators.buckets import RangeBuckets
from tallygrid.operators.drift import daily_drift
from tallygrid.plans.workspace import create_scratch_dir
from tallygrid.queries.common_sql import BUCKETED_NUMBERS
from tallygrid.sources.tables import read_table


def _read_numbers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "numbers").select(*columns)


def _read_buckets(spark: SparkSession, data_dir: str) -> RangeBuckets:
    return RangeBuckets(read_table(spark, data_dir, "splitters"))


def sample_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value with its global position in ascending order, nulls first."""
    return ordering.with_position(
        _read_numbers(spark, data_dir, "val", "num_id"), ["val", "num_id"]
    ).select("pos", "val")


SORTED_VALUES_SQL = (
    "SELECT row_number() OVER (ORDER BY val NULLS FIRST) - 1 AS pos, val FROM numbers"
)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a contiguous zero-based index, ordered by group and id."""
    indexed = ordering.with_position(
        _read_numbers(spark, data_dir, "num_id", "grp"), ["grp", "num_id"], output="idx"
    )
    return indexed.select("idx", "num_id", "grp")


ROW_INDEX_SQL = "SELECT row_number() OVER (ORDER BY grp NULLS FIRST, num_id) - 1 AS idx, num_id, grp FROM numbers"


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the n records round-robin to about sqrt(n) evenly sized blocks, ordered by group and id."""
    return ordering.assign_blocks(
        _read_numbers(spark, data_dir, "num_id", "grp"), ["grp", "num_id"]
    ).drop("grp")


ASSIGN_BLOCKS_SQL = f"""
WITH indexed AS (SELECT *, floor(sqrt(count(*) OVER ()))::BIGINT AS n_blocks FROM ({ROW_INDEX_SQL}))
SELECT num_id, idx % n_blocks AS block, n_blocks FROM indexed"""


def rank_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's position within its series, ordered by value and id."""
    numbers = _read_numbers(spark, data_dir, "series_id", "num_id", "val")
    return ordering.with_position(numbers, ["val", "num_id"], ["series_id"]).select(
        "series_id", "pos", "num_id", "val"
    )


RANK_WITHIN_GROUP_SQL = """
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY val NULLS FIRST, num_id) - 1 AS pos, num_id, val
FROM numbers"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact running total over the whole table, ordered by timestamp."""
    totals = ordering.running_total(
        _read_numbers(spark, data_dir, "ts", "num_id", "val"), "val", ["ts", "num_id"]
    )
    return totals.select("pos", "num_id", "running_total")


RUNNING_TOTAL_SQL = """
WITH placed AS (SELECT row_number() OVER (ORDER BY ts NULLS FIRST, num_id) - 1 AS pos, num_id, val FROM numbers)
SELECT pos, num_id, (sum(coalesce(val, 0)) OVER (ORDER BY pos))::DECIMAL(38, 0) AS running_total FROM placed"""


def moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 100-row moving average of each series' non-null values, ordered by timestamp."""
    numbers = _read_numbers(spark, data_dir, "series_id", "ts", "num_id", "val")
    means = ordering.moving_mean(
        numbers, "val", ["ts", "num_id"], length=100, by=["series_id"]
    )
    return means.select("series_id", "pos", "num_id", "moving_mean")


MOVING_MEAN_SQL = """
WITH placed AS (
    SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts NULLS FIRST, num_id) - 1 AS pos, num_id, val
    FROM numbers WHERE val IS NOT NULL)
SELECT series_id, pos, num_id, (sum(val) OVER latest)::DOUBLE / count(*) OVER latest AS moving_mean
FROM placed WINDOW latest AS (PARTITION BY series_id ORDER BY pos ROWS 99 PRECEDING)"""


def write_ordered(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the table as files sorted by value and id, then read it back with each row's global position."""
    folder = folder or create_scratch_dir(spark, "ordered")
    sorted_table.write_ordered(
        read_table(spark, data_dir, "numbers"), ["val", "num_id"], folder
    )
    return sorted_table.read_sorted_table(spark, folder).select("pos", "num_id", "val")


ORDERED_RECORDS_SQL = "SELECT row_number() OVER (ORDER BY val NULLS FIRST, num_id) - 1 AS pos, num_id, val FROM numbers"


def sorted_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the latest day's load into a stored sorted table of earlier loads, returning old and new positions."""
    numbers = read_table(spark, data_dir, "numbers")
    max_load_ts = numbers.agg(unix_seconds(F.max("loaded_at"))).first()[0] or 0
    is_new = col("loaded_at") >= timestamp_seconds(
        lit(max_load_ts - max_load_ts % SECONDS_PER_DAY)
    )
    table = sorted_table.PositionedTable(
        spark,
        folder or create_scratch_dir(spark, "sorted"),
        ["val", "num_id"],
        "num_id",
    )
    table.create(numbers.where(~is_new).select("num_id", "val"))
    table.merge(numbers.where(is_new).select("num_id", "val"))
    return table.read().select("pos", "old_pos", "num_id", "val")


SORTED_MERGE_SQL = """
WITH dated AS (SELECT num_id, val, make_timestamp(epoch_us(loaded_at))::DATE AS day FROM numbers),
flagged AS (SELECT num_id, val, day < max(day) OVER () AS is_stored FROM dated),
placed AS (
    SELECT num_id, val,
           CASE WHEN is_stored THEN row_number() OVER (PARTITION BY is_stored ORDER BY val NULLS FIRST, num_id) - 1 END
               AS old_pos
    FROM flagged)
SELECT row_number() OVER (ORDER BY val NULLS FIRST, num_id, old_pos) - 1 AS pos, old_pos, num_id, val FROM placed"""


def range_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a range bucket by value, using ``splitters`` as the boundaries."""
    return _read_buckets(spark, data_dir).assign(
        _read_numbers(spark, data_dir, "num_id", "val"), "val"
    )


RANGE_BUCKETS_SQL = f"WITH {BUCKETED_NUMBERS} SELECT num_id, val, bucket FROM bucketed"


def keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's histogram over the range buckets defined by ``splitters``."""
    bucketed = _read_buckets(spark, data_dir).assign(
        _read_numbers(spark, data_dir, "grp", "val"), "val"
    )
    return aggregates.count_by_key(bucketed, ["grp", "bucket"])


GROUP_HISTOGRAM_SQL = f"WITH {BUCKETED_NUMBERS} SELECT grp, bucket, count(*) AS n FROM bucketed GROUP BY grp, bucket"


def prefix_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and start offset in sort order of each range bucket defined by ``splitters``."""
    buckets = _read_buckets(spark, data_dir)
    bucketed = buckets.assign(
        _read_numbers(spark, data_dir, "val").where("val IS NOT NULL"), "val"
    )
    return ordering.prefix_offsets(
        aggregates.count_by_key(bucketed, ["bucket"]),
        "bucket",
        max_rows=buckets.max_buckets,
    )


PREFIX_OFFSETS_SQL = f"""WITH {BUCKETED_NUMBERS}
SELECT bucket, count(*) AS n, (sum(count(*)) OVER (ORDER BY bucket) - count(*))::BIGINT AS start_pos
FROM bucketed WHERE val IS NOT NULL GROUP BY bucket"""


def value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an order-preserving dictionary encoding, with each value's frequency and first sorted position."""
    return order_statistics.value_ranks(read_table(spark, data_dir, "numbers"), "val")


VALUE_RANKS_SQL = """
SELECT val, count(*) AS n, row_number() OVER (ORDER BY val) - 1 AS code,
       (sum(count(*)) OVER (ORDER BY val) - count(*))::BIGINT AS start_pos
FROM numbers WHERE val IS NOT NULL GROUP BY val"""

_RANKED_VALUES = """placed AS (
    SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY val) - 1 AS pos,
           count(*) OVER (PARTITION BY {group}) AS n
    FROM numbers WHERE val IS NOT NULL)"""


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact value at each integer percentile from 0 to 100."""
    return order_statistics.percentiles(read_table(spark, data_dir, "numbers"), "val")


EXACT_PERCENTILES_SQL = f"""WITH {_RANKED_VALUES.format(group="true")}
SELECT pct::INTEGER AS pct, pos, val
FROM (SELECT pct, pct * ((SELECT count(val) FROM numbers) - 1) // 100 AS pos FROM range(101) AS percents(pct))
JOIN placed USING (pos)"""


def series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and quartiles of each series."""
    return order_statistics.quartiles(
        read_table(spark, data_dir, "numbers"), "val", ["series_id"]
    )


SERIES_QUARTILES_SQL = f"""WITH {_RANKED_VALUES.format(group="series_id")}
SELECT series_id, n, min(val) FILTER (pos = (n - 1) // 4) AS q1, min(val) FILTER (pos = (n - 1) // 2) AS q2,
       min(val) FILTER (pos = 3 * (n - 1) // 4) AS q3
FROM placed GROUP BY series_id, n"""


def trimmed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's mean, excluding the lowest and highest 5% of its values."""
    return order_statistics.trimmed_mean(
        read_table(spark, data_dir, "numbers"), "val", ["grp"]
    )


TRIMMED_MEAN_SQL = f"""WITH {_RANKED_VALUES.format(group="grp")}
SELECT grp, count(*) AS n_kept, min(val) AS lo, max(val) AS hi, sum(val)::DOUBLE / count(*) AS trimmed_mean
FROM placed WHERE pos >= n // 20 AND pos < n - n // 20 GROUP BY grp"""


def equal_depth_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equi-depth histogram of the n values with floor(sqrt(n)) buckets."""
    return order_statistics.equi_depth_histogram(
        read_table(spark, data_dir, "numbers"), "val"
    )


EQUAL_DEPTH_BUCKETS_SQL = f"""WITH {_RANKED_VALUES.format(group="true")}
SELECT pos * floor(sqrt(n))::BIGINT // n AS bucket, count(*) AS n_values, min(val) AS lo, max(val) AS hi,
       count(DISTINCT val) AS n_distinct
FROM placed GROUP BY bucket"""


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's day-over-day drift (Kolmogorov-Smirnov statistic) and the value at which it occurs."""
    drift = daily_drift(read_table(spark, data_dir, "numbers"), "val", "ts", ["grp"])
    return drift.withColumnRenamed("date", "ts_date")


DISTRIBUTION_DRIFT_SQL = """
WITH dated AS (
    SELECT grp, make_timestamp(epoch_us(ts))::DATE AS day, val FROM numbers WHERE ts IS NOT NULL AND val IS NOT NULL),
shares AS (
    SELECT grp, day + age AS ts_date, val, sum(1 - age) OVER days AS n, sum(age) OVER days AS n_before,
           sum(1 - age) OVER up_to AS now_through, sum(age) OVER up_to AS before_through
    FROM dated, (VALUES (0), (1)) AS ages(age)
    WINDOW days AS (PARTITION BY grp, day + age), up_to AS (PARTITION BY grp, day + age ORDER BY val)),
gaps AS (SELECT *, abs(now_through * n_before - before_through * n) AS gap FROM shares WHERE n > 0 AND n_before > 0)
SELECT grp, ts_date, n::BIGINT AS n, n_before::BIGINT AS n_before, gap / (n * n_before) AS drift, val AS at_val
FROM gaps QUALIFY row_number() OVER (PARTITION BY grp, ts_date ORDER BY gap DESC, val) = 1"""
