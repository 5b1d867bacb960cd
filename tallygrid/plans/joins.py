"""Skew-safe joins between a large fact table and a keyed lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    expr,
    greatest,
    lit,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from tallygrid.functions.draws import hash_bucket
from tallygrid.functions.partitions import row_index_in_partition
from tallygrid.functions.predicates import all_of
from tallygrid.plans.sizing import (
    MAX_TASKS,
    can_broadcast,
    estimate_max_bytes,
    compute_task_count,
)

# Key sampling keeps this many leading rows per partition, then the k-th row with probability KEY_SAMPLE_ROWS / k.
KEY_SAMPLE_ROWS = 1024

# Maximum bytes of a lookup table that one task holds as a hash table.
HASH_TABLE_BYTES = 64 << 20

# A key with at least half a task's rows is hot, and is salted into buckets of an eighth of a task each.
_HOT_KEY_FRACTION = 1 / 2
_SALTS_PER_TASK = 8
_MIN_SAMPLE_COUNT = 4


@dataclass(frozen=True)
class KeyCensus:
    """Statistics for a table's join keys ``on``, collected in a single pass.

    ``rows`` is the row count, ``largest`` is the maximum of the first key column if it is an integer, and
    ``repeatedly`` holds the hash and estimated row count of each frequently sampled key.
    """

    on: StructType
    rows: int
    largest: int | None
    repeatedly: pa.Table

    @classmethod
    def take(cls, fact_df: DataFrame, on: Sequence[str]) -> "KeyCensus":
        """Collect key statistics. The sampling rate decays along each partition, so no upfront count is needed."""
        keys = fact_df.select(*on)
        first_key = (
            col(on[0])
            if isinstance(keys.schema[0].dataType, IntegralType)
            else lit(None).cast("bigint")
        )
        weight = greatest(lit(1.0), (row_index_in_partition() + 1) / KEY_SAMPLE_ROWS)
        weighted = keys.select(
            "*",
            first_key.alias("_first"),
            weight.alias("_weight"),
            rand(1).alias("_draw"),
        )
        counts = weighted.groupBy(
            when(expr("_draw * _weight < 1"), xxhash64(*on)).alias("key")
        ).agg(
            count("*").alias("rows"),
            F.sum("_weight").alias("weight"),
            F.max("_first").alias("largest"),
        )
        pooled = counts.groupBy(
            when(col("rows") >= _MIN_SAMPLE_COUNT, col("key")).alias("key")
        ).agg(
            F.sum("rows").alias("rows"),
            F.sum("weight").alias("weight"),
            F.max("largest").alias("largest"),
        )
        top_keys_sql = f"slice(sort_array(collect_list(IF(key IS NULL, NULL, (weight, key))), false), 1, {2 * MAX_TASKS})"
        # Collect the sample to the driver so that both sides of a join are salted consistently.
        row_count, max_key, top_keys = (
            pooled.selectExpr("sum(rows)", "max(largest)", top_keys_sql)
            .toArrow()
            .columns
        )
        frequent_keys = pa.Table.from_struct_array(top_keys.combine_chunks().flatten())
        return cls(
            keys.schema, row_count[0].as_py() or 0, max_key[0].as_py(), frequent_keys
        )

    def salting(self, spark: SparkSession, num_tasks: int) -> "Salting":
        """Plan salts for the keys that are hot with ``num_tasks`` tasks. At most about two keys per task are hot."""
        task_loads = self.repeatedly["weight"].to_numpy() / max(
            self.rows / num_tasks, _SALTS_PER_TASK
        )
        salts = pa.table(
            {
                "_key": self.repeatedly["key"],
                "_salts": np.ceil(task_loads * _SALTS_PER_TASK).astype(np.int64),
            }
        )
        hot_keys = salts.filter(task_loads >= _HOT_KEY_FRACTION)
        return Salting(
            self.on, spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )


@dataclass(frozen=True)
class Salting:
    """Distributes the rows of hot keys across several tasks and replicates the matching lookup rows to each."""

    on: StructType
    hot: DataFrame | None

    @property
    def keys(self) -> list[str]:
        """The join keys, including ``_salt`` if there are hot keys."""
        return [*self.on.names] if self.hot is None else [*self.on.names, "_salt"]

    def scatter(self, fact_df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts. Salts do not depend on row order, so they are stable on retry."""
        if self.hot is None:
            return fact_df
        hashable_cols = (name for name, dtype in fact_df.dtypes if "map<" not in dtype)
        salt = hash_bucket(
            expr("coalesce(_salts, 1)"), spark_partition_id(), *hashable_cols
        )
        return self._with_salts(fact_df).withColumn("_salt", salt).drop("_salts")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        if self.hot is None:
            return lookup_df
        salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
        return self._with_salts(lookup_df).withColumn("_salt", salts).drop("_salts")

    def split(self, fact_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into rows with non-hot keys and rows with hot keys. The latter is None if no key is hot."""
        if self.hot is None:
            return fact_df, None
        tagged_df = self._with_salts(fact_df)
        return tagged_df.where("_salts IS NULL").drop("_salts"), tagged_df.where(
            "_salts IS NOT NULL"
        ).drop("_salts")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        # Equal numbers of different types hash differently, so cast both sides to the sampled type first.
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self.on)
        )
        return (
            df.withColumn("_key", key_hash)
            .join(broadcast(self.hot), "_key", "left")
            .drop("_key")
        )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    key_stats: KeyCensus | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    Uses a broadcast join if the lookup table is provably small, and otherwise a shuffle join with hot keys salted.
    ``max_rows``, an upper bound on the lookup table's row count, avoids measuring it if its rows are fixed-width.
    Precomputed ``key_stats`` avoid a pass over the fact table.
    """
    spark = fact_df.sparkSession
    size_bytes = estimate_max_bytes(lookup_df, max_rows)
    if can_broadcast(spark, size_bytes):
        return fact_df.join(broadcast(lookup_df), list(on), how)
    key_stats = key_stats or KeyCensus.take(fact_df, on)
    num_tasks = max(
        compute_task_count(spark, key_stats.rows),
        compute_task_count(spark, size_bytes, HASH_TABLE_BYTES),
    )
    salting = key_stats.salting(spark, num_tasks)
    salted_df = salting.scatter(fact_df).repartition(num_tasks, *salting.keys)
    replicated_df = salting.replicate(lookup_df).repartition(num_tasks, *salting.keys)
    # A shuffle hash join avoids sorting the fact table, but cannot spill to disk.
    strategy = "shuffle_hash" if size_bytes <= num_tasks * HASH_TABLE_BYTES else "merge"
    return salted_df.join(replicated_df.hint(strategy), salting.keys, how).drop("_salt")


def filter_by_keys(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe left_semi or left_anti join to two tables with few rows per key.

    ``df`` is not shuffled if the keys of ``other`` are provably small enough to broadcast.
    """
    keys = other.select(*(col(column).alias(f"_other_{column}") for column in on))
    join_condition = all_of(equal_null(column, f"_other_{column}") for column in on)
    strategy = (
        "broadcast"
        if can_broadcast(df.sparkSession, estimate_max_bytes(keys))
        else "merge"
    )
    return df.join(keys.hint(strategy), join_condition, how)
