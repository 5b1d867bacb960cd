"""Tests that lookup joins and tiled joins match a plain join while distributing hot keys across tasks."""

import itertools
import random

import pytest
from pyspark.sql.functions import array, array_repeat, lit, repeat

from tallygrid.operators import overlap
from tallygrid.plans import sizing
from tallygrid.plans.joins import KeyCensus, filter_by_keys, lookup_join
from tallygrid.plans.tiles import tiled_join, generate_unordered_pairs
from tallygrid.session import override_settings
from tests.helpers import partition_sizes, physical_plan, rows, table, values


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows are duplicates of a single row."""
    return spark.range(0, 16_000, 1, 64).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "IF(id % 2 = 0, 0, -id) AS fact"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, facts, either_join, how):
    lookup_df = table(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (1, "c"), (2, "unused"), (None, "null")],
    )
    assert rows(lookup_join(facts, lookup_df, ["key"], how)) == rows(
        facts.join(lookup_df, "key", how)
    )


def test_lookup_join_handles_different_join_key_types(spark, facts, either_join):
    assert lookup_join(facts, table(spark, "key int", [(0,)]), ["key"]).count() == 8_000


def test_lookup_join_uses_salted_shuffle_above_broadcast_threshold(spark, facts):
    lookup_df = spark.range(16_000).toDF("key")
    assert "BroadcastHashJoin [key" in physical_plan(
        lookup_join(facts, lookup_df, ["key"])
    )
    with override_settings(spark, {sizing.BROADCAST_BYTES_KEY: 1000}):
        assert "ShuffledHashJoin [key" in physical_plan(
            lookup_join(facts, lookup_df, ["key"])
        )
    assert "SortMergeJoin [key" in physical_plan(
        lookup_join(facts, lookup_df, ["key"], max_rows=10**12)
    )


def test_salting_distributes_hot_key_across_partitions(spark, facts):
    salting = KeyCensus.take(facts, ["key"]).salting(spark, 8)
    assert (
        max(partition_sizes(salting.scatter(facts).repartition(8, *salting.keys)))
        < 16_000 / 4
    )


def test_size_estimate_accounts_for_long_strings_and_arrays(spark):
    df = spark.range(100)
    assert sizing.estimate_max_bytes(df.select(lit("x")), max_rows=100) < 10**4
    assert (
        sizing.estimate_max_bytes(df.select(repeat(lit("x"), 10**4)), max_rows=100)
        > 10**6
    )
    assert (
        sizing.estimate_max_bytes(df.select(array_repeat("id", 10**4)), max_rows=100)
        > 8 * 10**6
    )
    assert (
        sizing.estimate_max_bytes(
            df.select(array(array_repeat("id", 10**4))), max_rows=100
        )
        > 8 * 10**6
    )
    assert sizing.estimate_max_bytes(df, max_rows=10**9) > 8 * 10**9


def test_filter_by_keys_uses_null_safe_equality(spark, either_join):
    df = values(spark, [None, 1, 2])
    keys_df = values(spark, [None, 2])
    assert rows(filter_by_keys(df, keys_df, ["val"], "left_semi")) == [(None,), (2,)]
    assert rows(filter_by_keys(df, keys_df, ["val"], "left_anti")) == [(1,)]


def test_unordered_pairs_are_generated_once_without_partition_skew(spark, either_join):
    records = [(k, 0 if k < 120 else k // 3) for k in range(150)]
    pairs_df = generate_unordered_pairs(
        table(spark, "id bigint, grp bigint", records), "id", ["grp"], block_rows=8
    )
    assert rows(pairs_df) == [
        (g, a, b) for (a, g), (b, h) in itertools.combinations(records, 2) if g == h
    ]
    sizes = partition_sizes(pairs_df)
    assert max(sizes) < sum(sizes) / 4


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(200).selectExpr("IF(id < 150, 0, id) AS key", "id AS a")
    right_df = spark.range(220).selectExpr("IF(id < 90, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], block_rows=10)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    sizes = partition_sizes(joined_df)
    assert max(sizes) < sum(sizes) / 4


def test_group_overlap_with_more_groups_than_fit_in_one_bitmask(spark):
    rng = random.Random(3)
    groups = {
        k: {k % 2, *rng.sample(range(900), 4)}
        for k in range(overlap.GROUPS_PER_CHUNK + 40)
    }
    df = table(
        spark,
        "grp bigint, val bigint",
        [(grp, val) for grp in groups for val in groups[grp]] * 2,
    )
    pairs = (
        (a, b, len(groups[a] & groups[b]), len(groups[a] | groups[b]))
        for a, b in itertools.combinations(groups, 2)
    )
    assert rows(overlap.group_overlap(df, "val", "grp")) == [
        pair for pair in pairs if pair[2]
    ]
