"""Exact distinct counts and deduplication of a column. Null values are ignored; null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from tallygrid.functions.dates import utc_date
from tallygrid.functions.predicates import all_not_null
from tallygrid.plans.workspace import checkpoint_with_metrics


def distinct_count(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_distinct`` per key or overall. The first shuffle also partitions by value, which splits hot keys."""
    return df.groupBy(*by).agg(count_distinct(value).alias("n_distinct"))


def distinct_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null values in each group."""
    return df.where(isnotnull(value)).select(*by, value).distinct()


def assign_value_owners(df: DataFrame, value: str, group: str) -> DataFrame:
    """Assign each distinct value a deterministic owner: the smallest non-null group containing it, or null if none."""
    return df.where(isnotnull(value)).groupBy(value).agg(F.min(group).alias(group))


def distinct_count_by_owner(df: DataFrame, value: str, group: str) -> DataFrame:
    """Return the number of distinct values each group owns, ``n_owned``, and the overall total, ``n_distinct``."""
    owner_counts = (
        assign_value_owners(df, value, group)
        .groupBy(group)
        .agg(count("*").alias("n_owned"))
    )
    owner_counts, metrics = checkpoint_with_metrics(
        owner_counts, total=F.sum("n_owned")
    )
    return owner_counts.withColumn("n_distinct", lit(metrics["total"]).cast("bigint"))


def cumulative_distinct(df: DataFrame, value: str, timestamp: str) -> DataFrame:
    """Count values per UTC ``<timestamp>_date``: daily ``n_distinct``, first-seen ``n_new`` and cumulative ``n_so_far``."""
    date_col = f"{timestamp}_date"
    daily_values = (
        df.where(all_not_null(value, timestamp))
        .select(value, utc_date(timestamp).alias(date_col))
        .distinct()
    )
    first_seen = daily_values.groupBy(value).agg(F.min(date_col).alias(date_col))
    is_first = col("_is_first")
    daily_counts = (
        daily_values.withColumn("_is_first", lit(False))
        .unionByName(first_seen.withColumn("_is_first", lit(True)))
        .groupBy(date_col)
        .agg(count_if(~is_first).alias("n_distinct"), count_if(is_first).alias("n_new"))
    )
    # One row per calendar day, so a single window partition is enough.
    return daily_counts.withColumn(
        "n_so_far", F.sum("n_new").over(Window.orderBy(date_col))
    )
