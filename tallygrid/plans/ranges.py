"""Sample sort: splitters from a bounded sample divide a sort order into balanced ranges, one per task.

The splitters are chosen once and checkpointed, so a row's range depends only on the row. Range assignment is
therefore consistent across passes over a table and across task retries, which ``repartitionByRange`` does not
guarantee. The sample affects only partition balance, never results.
"""

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    equal_null,
    from_json,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tallygrid.functions.draws import uniform
from tallygrid.functions.partitions import row_index_in_partition
from tallygrid.functions.predicates import all_of
from tallygrid.plans.search import SortedArray
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.workspace import checkpoint_counted, checkpoint_with_metrics

SAMPLE_ROWS_PER_RANGE = 256
MAX_SAMPLE_ROWS = 1_000_000

# A key must be sampled more than this many times to count as hot, however small the sample is.
_MIN_HOT_KEY_SAMPLES = 8


@dataclass(frozen=True)
class Ranges:
    """Balanced ranges over ``keys`` in ascending order. ``crowded`` is true if one key fills at least half a range."""

    keys: Sequence[str]
    splitters: SortedArray
    crowded: bool

    @classmethod
    def of_rows(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "Ranges":
        """Build ranges with roughly equal row counts. Pass ``row_count`` to avoid counting ``df``."""
        num_ranges, fraction = _plan_sampling(df, row_count)
        return cls._cut(
            df.select(*keys)
            .sample(fraction, seed=1)
            .agg(collect_list(_sort_key(keys))),
            keys,
            num_ranges,
        )

    @classmethod
    def of_distinct(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "Ranges":
        """Build ranges with roughly equal distinct key counts. ``row_count`` includes rows with duplicate keys."""
        num_ranges, fraction = _plan_sampling(df, row_count)
        return cls._cut(
            df.where(uniform(1, *keys) <= fraction).agg(collect_set(_sort_key(keys))),
            keys,
            num_ranges,
        )

    @classmethod
    def cut_at(cls, splitters: DataFrame, keys: Sequence[str]) -> "Ranges":
        """Build an initial range plus one starting at each row of ``splitters``, which has at most one row per task."""
        bounds = splitters.agg(sort_array(collect_list(_sort_key(keys))).alias("items"))
        bounds, metrics = checkpoint_with_metrics(bounds, size=F.max(size("items")))
        return cls(keys, SortedArray(bounds, metrics["size"]), crowded=False)

    @classmethod
    def _cut(
        cls, sample_df: DataFrame, keys: Sequence[str], num_ranges: int
    ) -> "Ranges":
        """Select evenly spaced splitters from a sample that has been aggregated into a single array."""
        sorted_sample = sample_df.toDF("drawn").select(
            sort_array("drawn").alias("drawn"), size("drawn").alias("n")
        )
        starts_range = (
            f"k > 0 AND k * {num_ranges}L div n > (k - 1) * {num_ranges}L div n"
        )
        half_range = f"greatest(int(n div {2 * num_ranges}), {_MIN_HOT_KEY_SAMPLES})"
        bounds = sorted_sample.selectExpr(
            f"filter(drawn, (key, k) -> {starts_range}) AS items",
            f"array_contains(transform(drawn, (key, k) -> key <=> get(drawn, k + {half_range})), true) AS crowded",
        )
        bounds, metrics = checkpoint_with_metrics(
            bounds, size=F.max(size("items")), crowded=F.max("crowded")
        )
        return cls(keys, SortedArray(bounds, metrics["size"]), metrics["crowded"])

    @property
    def count(self) -> int:
        """The number of ranges."""
        return self.splitters.size + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, the index of the range that contains each row."""
        return self.splitters.count_at_most(df, _sort_key(self.keys), "_range")

    def shuffle(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition so that range k becomes partition k."""
        return assigned_df.repartitionById(self.count, "_range")

    def on_edges(self, assigned_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return rows whose group may cross a range boundary: their leading keys ``by`` match an adjacent splitter."""

        def matches_splitter(offset: int) -> Column:
            splitter = self.splitters.item(col("_range") + offset)
            return all_of(
                equal_null(splitter[f"k{k}"], column) for k, column in enumerate(by)
            )

        return (
            assigned_df.where(matches_splitter(-1) | matches_splitter(0))
            if by
            else assigned_df
        )


def _plan_sampling(df: DataFrame, row_count: int | None) -> tuple[int, float]:
    """Return the number of ranges for a table and the sampling fraction used to choose their splitters."""
    row_count = df.count() if row_count is None else row_count
    num_ranges = compute_task_count(df.sparkSession, row_count)
    return num_ranges, min(
        1.0,
        min(num_ranges * SAMPLE_ROWS_PER_RANGE, MAX_SAMPLE_ROWS) / max(row_count, 1),
    )


def _sort_key(keys: Sequence[str]) -> Column:
    return struct(*(col(key).alias(f"k{k}") for k, key in enumerate(keys)))


def compute_balanced_ranges(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Ranges]:
    """Return ``df`` and its ranges, adding the tie-breaker ``_copy`` to both if a hot key would skew a range."""
    ranges = Ranges.of_rows(df, keys)
    if not ranges.crowded:
        return df, ranges
    # Duplicates differ only by physical position, so checkpoint their IDs to keep them stable in later passes.
    df_with_id, row_count = checkpoint_counted(
        df.withColumn("_copy", monotonically_increasing_id()), columnar=True
    )
    return df_with_id, Ranges.of_rows(df_with_id, [*keys, "_copy"], row_count)


def sort_balanced(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first, into evenly sized partitions regardless of key skew."""
    df, ranges = compute_balanced_ranges(df, order)
    return (
        ranges.shuffle(ranges.assign(df))
        .sortWithinPartitions(*order)
        .drop("_range", "_copy")
    )


def range_start_offset(sizes: Sequence[int], range_index: Column) -> Column:
    """Return the global row offset at which range ``range_index`` starts, given the ``sizes`` of all ranges."""
    return from_json(
        lit(json.dumps(list(itertools.accumulate(sizes, initial=0)))), "array<bigint>"
    )[range_index]


def sort_with_position(
    df: DataFrame, order: Sequence[str], output_col: str, ranges: Ranges | None = None
) -> DataFrame:
    """Sort into balanced partitions and add each row's global position: its range offset plus its index in the range.

    One pass counts the rows per range and one shuffle sorts them, so ``df`` must return the same rows both times.
    If ``ranges`` is given, its keys must start with ``order``; any additional keys only distribute ties.
    """
    if ranges is None:
        df, ranges = compute_balanced_ranges(df, order)
    assigned_df = ranges.assign(df)
    sizes = dict(assigned_df.groupBy("_range").count().collect())
    offset = range_start_offset(
        [sizes.get(k, 0) for k in range(ranges.count)], col("_range")
    )
    sorted_df = ranges.shuffle(assigned_df).sortWithinPartitions(*order)
    return sorted_df.withColumn(output_col, offset + row_index_in_partition()).drop(
        "_range", "_copy"
    )
