"""Tests that ordered scans match window functions and keep partitions balanced with skewed groups and duplicate keys."""

import itertools
import random
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number

from tallygrid.operators import (
    distance_histogram,
    line_distances,
    order_statistics,
    ordering,
)
from tallygrid.operators.buckets import RangeBuckets
from tallygrid.operators.inversions import inversion_count
from tallygrid.plans import scans
from tallygrid.plans.ranges import Ranges, sort_balanced
from tallygrid.plans.workspace import checkpoint
from tests.helpers import (
    INT64_MAX,
    INT64_MIN,
    partition_sizes,
    physical_plan,
    rows,
    table,
    values,
)

NUM_ROWS = 24_000
ROWS_PER_PARTITION = NUM_ROWS / 8


@pytest.mark.parametrize("by", [[], ["grp"], ["grp", "sub"]])
def test_scan_functions_match_window_functions(spark, by):
    rng = random.Random(1)
    groups = [None, None, "hot", "hot", "hot", "hot", *"abcdef"]
    records = [
        (rng.choice(groups), rng.choice([None, 1, 2]), key, rng.randint(-9, 9))
        for key in range(600)
    ]
    df = table(
        spark,
        "grp string, sub int, key bigint, val bigint",
        rng.sample(records, len(records)),
    )
    scanned_df = scans.apply_ordered_scan(
        df,
        ["key"],
        by,
        pos=scans.row_position(),
        before=scans.exclusive_prefix_sum("val"),
        through=scans.inclusive_prefix_sum("val"),
        total=scans.group_aggregate(F.sum, "val"),
        last=scans.group_aggregate(F.max, "key"),
        previous=scans.previous("val", "key"),
        following=scans.next_value("val", "key"),
    )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("key")
    expected_df = df.select(
        "*",
        row_number().over(ordered_window) - 1,
        F.sum("val").over(ordered_window) - col("val"),
        F.sum("val").over(ordered_window),
        F.sum("val").over(group_window),
        F.max("key").over(group_window),
        lag("val").over(ordered_window),
        lead("val").over(ordered_window),
    )
    assert rows(scanned_df) == rows(expected_df)


def test_skewed_group_is_balanced_across_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr("IF(id % 2 = 0, 0, id) AS grp", "id")
    ranked_df = ordering.with_position(df, ["id"], ["grp"])
    assert max(partition_sizes(ranked_df)) < 1.3 * ROWS_PER_PARTITION
    assert ranked_df.where("pos != IF(grp = 0, id div 2, 0)").isEmpty()


def test_duplicate_rows_are_balanced_across_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr("IF(id % 2 = 0, 501, id) AS val")
    ranked_df = ordering.with_position(df, ["val"])
    assert max(partition_sizes(ranked_df)) < 1.3 * ROWS_PER_PARTITION
    assert max(partition_sizes(sort_balanced(df, ["val"]))) < 1.3 * ROWS_PER_PARTITION
    assert [tuple(row) for row in ranked_df.collect()] == [
        (val, pos) for pos, (val,) in enumerate(rows(df))
    ]


def test_value_ranks_balances_partitions_by_distinct_values(spark):
    df = spark.range(2 * NUM_ROWS).selectExpr("IF(id % 2 = 0, id % 50, id) AS val")
    assert (
        max(partition_sizes(order_statistics.value_ranks(df, "val")))
        < 1.4 * ROWS_PER_PARTITION
    )


def test_scan_result_is_independent_of_range_boundaries(spark):
    df = values(spark, [3, None, 1, INT64_MIN, INT64_MAX, 3])
    unrelated_ranges = Ranges.of_rows(
        values(spark, [None, 3, 3, 3, 7, 8, INT64_MAX, INT64_MAX]), ["val"]
    )
    scanned_df = scans.apply_ordered_scan(
        df, ["val"], ranges=unrelated_ranges, pos=scans.row_position()
    )
    assert rows(scanned_df) == [
        (None, 0),
        (INT64_MIN, 1),
        (1, 2),
        (3, 3),
        (3, 4),
        (INT64_MAX, 5),
    ]
    with pytest.raises(ValueError, match="ranges are for"):
        scans.apply_ordered_scan(
            df, ["other"], ranges=unrelated_ranges, pos=scans.row_position()
        )


def test_scan_shuffles_once_and_avoids_single_partition(spark):
    df = spark.range(NUM_ROWS)
    for plan in map(
        physical_plan,
        (ordering.with_position(df, ["id"]), ordering.running_total(df, "id", ["id"])),
    ):
        assert plan.count("Exchange shufflepartitionidpassthrough") == 1
        assert "SinglePartition" not in plan


def test_positions_are_stable_under_downstream_filters_joins_and_sorts(spark):
    ranked_df = ordering.with_position(spark.range(999, -1, -1), ["id"])
    subset_df = spark.range(0, 1000, 7)
    expected = [(k, k) for k in range(0, 1000, 7)]
    assert (
        rows(ranked_df.where("id % 7 = 0").coalesce(1).orderBy(desc("id"))) == expected
    )
    assert (
        rows(ranked_df.join(subset_df, "id", "left_semi"))
        == rows(ranked_df.join(subset_df.hint("merge"), "id"))
        == expected
    )
    assert rows(ranked_df.agg(F.max(F.abs(col("pos") - col("id"))))) == [(0,)]


def test_blocks_are_assigned_round_robin(spark):
    assert rows(ordering.assign_blocks(spark.range(7), ["id"], blocks=3)) == [
        (k, k % 3, 3) for k in range(7)
    ]


@pytest.mark.parametrize("max_listed", [100, 2])
def test_range_buckets_match_bisect_right(spark, max_listed):
    boundaries = [INT64_MIN, 5, 5, 9, INT64_MAX]
    numbers = [INT64_MIN, 4, 5, 8, 9, 10, INT64_MAX] + [5] * 40
    buckets = RangeBuckets(
        values(spark, [None, *reversed(boundaries)]), "val", max_listed
    )
    expected = [(None, None)] + [
        (val, bisect_right(boundaries, val)) for val in sorted(numbers)
    ]
    assert rows(buckets.assign(values(spark, [None, *numbers]), "val")) == expected


def test_range_buckets_avoid_shuffle_with_few_boundaries(spark):
    assert "Exchange" not in physical_plan(
        RangeBuckets(values(spark, range(600)), "val").assign(spark.range(9), "id")
    )


@pytest.mark.parametrize("max_rows", [3, None])
def test_prefix_offsets_with_and_without_max_rows(spark, max_rows):
    sizes_df = table(spark, "bucket bigint, n bigint", [(4, 1), (0, 5), (2, 7)])
    assert rows(ordering.prefix_offsets(sizes_df, "bucket", max_rows=max_rows)) == [
        (0, 5, 0),
        (2, 7, 5),
        (4, 1, 12),
    ]


def test_trimmed_mean_splits_ties_at_trim_boundary(spark):
    assert rows(
        order_statistics.trimmed_mean(
            values(spark, [1, 1, 4, 7, 7]), "val", [], one_in=5
        )
    ) == [(3, 1, 7, 4.0)]


def test_frequent_value_spans_multiple_equi_depth_buckets(spark):
    histogram_df = order_statistics.equi_depth_histogram(
        values(spark, [1, 5, 5, 5, 5, 5, 9]), "val", buckets=3
    )
    assert rows(histogram_df) == [(0, 3, 1, 5, 2), (1, 2, 5, 5, 1), (2, 2, 5, 9, 2)]


@pytest.mark.parametrize("block_values", [3, 1000])
def test_distance_histogram_matches_brute_force(spark, block_values):
    rng = random.Random(2)
    numbers = [INT64_MIN, INT64_MIN, INT64_MAX, 0, 9, 10, 10, 109, 110]
    numbers += [rng.randint(-(9**k), 9**k) for k in range(19) for _ in range(3)]
    expected_counts = Counter(
        len(str(abs(a - b))) if a != b else 0
        for a, b in itertools.combinations(numbers, 2)
    )
    histogram_df = distance_histogram.count_pairs_by_magnitude(
        values(spark, [None, *numbers]), "val", block_values
    )
    assert rows(histogram_df) == sorted(expected_counts.items())


def test_hot_block_join_is_balanced_across_partitions(spark):
    blocks_df = checkpoint(
        distance_histogram._build_blocks(
            spark.range(4000).selectExpr("id * 3 AS val"), 10
        )
    )
    last_block_pairs_df = distance_histogram._build_block_pairs(blocks_df).where(
        "upper = 399"
    )
    assert (
        max(
            partition_sizes(
                distance_histogram._join_block_contents(last_block_pairs_df, blocks_df)
            )
        )
        < 400 / 3
    )


@pytest.mark.parametrize("radius", [0, 3, INT64_MAX])
def test_count_within_radius_uses_inclusive_bounds(spark, radius):
    numbers = [INT64_MIN, -1, 0, 0, 3, 6, 7, INT64_MAX]
    expected = sorted(
        {(a, sum(abs(a - b) <= radius for b in numbers) - 1) for a in numbers}
    )
    assert (
        rows(
            line_distances.count_within_radius(
                values(spark, [None, *numbers]), "val", radius
            )
        )
        == expected
    )


def test_inversion_count_across_many_blocks(spark):
    rng = random.Random(3)
    groups = {
        "falling": [*range(100, 0, -1)],
        "mixed": rng.choices([INT64_MIN, *range(30), INT64_MAX], k=500),
        "one": [4],
    }
    records = [
        (name, 3 * index, val)
        for name, items in groups.items()
        for index, val in enumerate([None, *items])
    ]
    result_df = inversion_count(
        table(spark, "name string, seq bigint, val bigint", records),
        "val",
        "seq",
        ["name"],
        16,
    )
    expected_counts = {
        name: sum(a > b for a, b in itertools.combinations(items, 2))
        for name, items in groups.items()
    }
    assert rows(result_df) == [
        (name, len(items), expected_counts[name]) for name, items in groups.items()
    ]
