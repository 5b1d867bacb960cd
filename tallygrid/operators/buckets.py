"""Range bucketing: assign values to the buckets defined by a set of split points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from tallygrid.plans.scans import apply_ordered_scan, inclusive_prefix_sum
from tallygrid.plans.search import SortedArray
from tallygrid.plans.workspace import checkpoint_with_metrics

MAX_INLINE_SPLITS = 100_000


class RangeBuckets:
    """Range buckets defined by the integer split points in the ``cut`` column of ``splitters``.

    A value's bucket is the number of split points at or below it, so a value equal to a split point goes to the upper
    bucket. Duplicate split points each count, and nulls are ignored. Up to ``max_inline_splits`` are broadcast and
    searched per row with no shuffle; a longer list is merged with the rows in one ordered scan.
    """

    def __init__(
        self,
        splitters: DataFrame,
        cut: str = "cut",
        max_inline_splits: int = MAX_INLINE_SPLITS,
    ):
        self._cuts = splitters.where(isnotnull(cut)).select(
            col(cut).cast("bigint").alias("_key")
        )
        inline_splits = self._cuts.limit(max_inline_splits + 1).agg(
            sort_array(collect_list("_key")).alias("items")
        )
        inline_splits, metrics = checkpoint_with_metrics(
            inline_splits, size=F.max(size("items"))
        )
        self._list = (
            SortedArray(inline_splits, metrics["size"])
            if metrics["size"] <= max_inline_splits
            else None
        )

    @property
    def max_buckets(self) -> int | None:
        """Maximum number of buckets for non-null values, or None if there are too many split points to inline."""
        return None if self._list is None else self._list.size + 1

    def assign(self, df: DataFrame, value: str, output: str = "bucket") -> DataFrame:
        """Add the bucket index of each row's ``value``, or null if the value is null."""
        if self._list is None:
            with_counts = self._count_by_merging(df, value)
        else:
            with_counts = self._list.count_at_most(df, col(value), "_cuts_below")
        bucket = when(isnotnull(value), col("_cuts_below").cast("bigint"))
        return with_counts.withColumn(output, bucket).drop("_cuts_below")

    def _count_by_merging(self, df: DataFrame, value: str) -> DataFrame:
        rows = df.withColumns({"_key": col(value), "_is_row": lit(1)})
        merged = rows.unionByName(
            self._cuts.withColumn("_is_row", lit(0)), allowMissingColumns=True
        )
        with_counts = apply_ordered_scan(
            merged,
            ["_key", "_is_row"],
            _cuts_below=inclusive_prefix_sum(1 - col("_is_row")),
        )
        return with_counts.where("_is_row = 1").drop("_key", "_is_row")
