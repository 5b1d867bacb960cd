"""Tests for sampling and sketches, on tables large enough that neither retains every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, timestamp_seconds

from tallygrid.operators import sampling, sketches
from tests.helpers import INT64_MAX, rows

NUM_ROWS = 1_000_000


@pytest.mark.parametrize(
    ("copies", "records"), [(1_000, 450), (9_000, 50), (10_000, 50), (333_333, 1)]
)
def test_duplicates_are_sampled_independently_regardless_of_row_order(
    spark, copies, records
):
    df = spark.range(NUM_ROWS).selectExpr(
        f"IF(id < {copies * records}, id - id % {copies}, id) AS id"
    )
    df = df.withColumn("val", F.hash("id"))
    sample = sampling.bernoulli_sample(df, "id").toArrow()
    population = df.toArrow()
    assert rows(sample) == rows(sampling.bernoulli_sample(df.repartition(5), "id"))
    assert len(sample) == pytest.approx(1000, abs=6 * 1000**0.5)
    for column in df.columns:
        ecdfs = (
            np.searchsorted(np.sort(data[column]), population[column]) / len(data)
            for data in (sample, population)
        )
        assert np.abs(np.subtract(*ecdfs)).max() <= 3 / len(sample) ** 0.5
    sampled_counts = np.bincount(sample["id"].to_numpy() // copies)[:records]
    assert records == 1 or sampled_counts.var() == pytest.approx(
        sampled_counts.mean(), rel=0.6
    )


def test_frequent_values_includes_counts_exactly_at_threshold(spark):
    df = spark.range(NUM_ROWS).selectExpr("IF(id < 500999, id div 1000, id) AS val")
    assert rows(sampling.find_frequent_values(df, "val", one_in=1000)) == [
        (val, 1000) for val in range(500)
    ]


def test_splitters_produce_balanced_ranges(spark):
    splitters = rows(sampling.compute_balanced_splitters(spark.range(NUM_ROWS), "id"))
    assert [k for k, _ in splitters] == list(range(1, 1000))
    bounds = [0, *(boundary for _, boundary in splitters), NUM_ROWS]
    assert all(
        0 < high - low <= 3000 for low, high in zip(bounds, bounds[1:], strict=False)
    )


def test_quantile_estimates_preserve_int64_precision(spark):
    low = INT64_MAX - 2 * NUM_ROWS
    for pct, n, estimate in rows(
        sketches.estimate_quantiles(spark.range(low, INT64_MAX, 2), "id")
    ):
        assert n == NUM_ROWS and (estimate - low) % 2 == 0
        assert (estimate - low) // 2 == pytest.approx(
            pct * NUM_ROWS / 100, abs=NUM_ROWS / 500
        )


def test_rolling_distinct_estimate_deduplicates_values_across_days(spark):
    day = col("id") % 10
    df = spark.range(NUM_ROWS).select(
        timestamp_seconds(day * 86_400).alias("ts"), expr("id div 10") + day * 50_000
    )
    daily_sketches_df = sketches.build_daily_sketches(df.toDF("ts", "val"), "val", "ts")
    assert daily_sketches_df.agg(F.max(length("sketch"))).first()[0] < 33_000
    estimates = [
        estimate
        for _, estimate in rows(
            sketches.estimate_rolling_distinct(daily_sketches_df, "ts_date")
        )
    ]
    assert estimates == pytest.approx(
        [100_000 + 50_000 * min(k, 6) for k in range(10)], rel=0.03
    )
