"""Tests for exact integer arithmetic and the aggregates built on it."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallygrid.functions.exact import abs_diff, to_bigint
from tallygrid.operators import aggregates, distinct, line_distances
from tallygrid.session import override_settings
from tests.helpers import INT64_MAX, INT64_MIN, rows, table, values

integers = st.one_of(
    st.sampled_from([INT64_MIN, INT64_MAX, -1, 0]), st.integers(INT64_MIN, INT64_MAX)
)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(integers, min_size=1, max_size=30))
def test_sum_and_mean_match_python_integer_arithmetic(spark, numbers):
    merged_df = aggregates.merge_partial_sums(
        aggregates.partial_sums(values(spark, numbers), "val", ["val"])
    )
    assert rows(merged_df) == [
        (
            len(set(numbers)),
            len(numbers),
            sum(numbers),
            float(sum(numbers)) / len(numbers),
        )
    ]


def test_mean_avoids_floating_point_precision_loss(spark):
    assert rows(
        aggregates.mean_by_key(values(spark, [2**53 + 1, -(2**53)]), "val")
    ) == [(2, 0.5)]


def test_profile_skips_nulls(spark):
    assert rows(aggregates.profile(values(spark, [3, None, 1, 3]), "val")) == [
        (3, 1, 7 / 3, 2, 2)
    ]


def test_abs_diff_supports_results_up_to_int64_max(spark):
    pairs_df = table(
        spark,
        "a bigint, b bigint",
        [(INT64_MAX, 0), (INT64_MIN, -1), (INT64_MIN, INT64_MIN), (None, 1)],
    )
    assert rows(pairs_df.select(abs_diff("a", "b"))) == [
        (None,),
        (0,),
        (INT64_MAX,),
        (INT64_MAX,),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_int64_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    with override_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="does not fit in 64 bits"):
            line_distances.max_distance(values(spark, [INT64_MAX, -1]), "val").collect()
        with pytest.raises(
            PySparkException, match=f"sum {INT64_MAX + 1} does not fit in 64 bits"
        ):
            aggregates.sum_by_key(values(spark, [INT64_MAX, 1]), "val").select(
                to_bigint("total", "sum")
            ).collect()


def test_operators_accept_int32_and_column_names_with_spaces(spark):
    df = table(
        spark,
        "`group by` string, `raw value` int",
        [("a", 2**31 - 1), ("a", -(2**31)), ("b", 1)],
    )
    assert rows(aggregates.sum_by_key(df, "raw value", ["group by"])) == [
        ("a", -1),
        ("b", 1),
    ]
    assert rows(distinct.distinct_count_by_owner(df, "raw value", "group by")) == [
        ("a", 2, 3),
        ("b", 1, 3),
    ]
    mean_distance_df = line_distances.mean_pairwise_distance(
        df, "raw value", ["group by"]
    )
    assert rows(mean_distance_df) == [("a", 1, 2**32 - 1, 2**32 - 1), ("b", 0, 0, None)]
