"""Random sampling, and sample-based statistics that avoid shuffling the full table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    when,
)

from tallygrid.functions.draws import uniform
from tallygrid.functions.exact import exact_mean
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.ranges import Ranges, sort_with_position
from tallygrid.plans.sizing import ceil_div
from tallygrid.plans.workspace import checkpoint_counted

# Expected sample count of a value exactly at the frequency threshold. The value is missed if it is sampled less
# than half as often, which has a probability below 1e-11.
DRAWS_PER_FREQUENT_VALUE = 160

# With this many samples per range, the probability of a range reaching three times its target size is below 1e-13.
DRAWS_PER_SPLITTER = 32

_SAMPLE_CHUNK_ROWS = 100_000


def find_frequent_values(df: DataFrame, value: str, one_in: int = 1000) -> DataFrame:
    """Return the heavy hitters that make up at least 1 / ``one_in`` of the non-null values, with exact counts ``n``.

    A fixed-size sample yields at most about 2 * ``one_in`` candidates, and only those are counted exactly.
    """
    values = df.where(isnotnull(value)).select(value)
    total = values.count()
    fraction = min(1.0, DRAWS_PER_FREQUENT_VALUE * one_in / max(total, 1))
    frequent_in_sample = (
        values.sample(fraction, seed=1)
        .groupBy(value)
        .count()
        .where(f"count >= {fraction * total / one_in / 2}")
    )
    candidates, n_candidates = checkpoint_counted(frequent_in_sample.select(value))
    matched = lookup_join(values, candidates, [value], "left_semi", n_candidates)
    return (
        matched.groupBy(value)
        .agg(count("*").alias("n"))
        .where(f"n >= {ceil_div(total, one_in)}")
    )


def bernoulli_sample(
    df: DataFrame, id_col: str, fraction: float | None = None, seed: int = 42
) -> DataFrame:
    """Sample each row with probability ``fraction``, which by default keeps about sqrt(n) of n rows.

    Rows with the same ``id_col`` must be exact duplicates. They are counted, and copy k is sampled by hashing the ID
    and k, so draws are independent and unaffected by row order or partitioning. A single geometric draw selects the
    first sampled copy, which filters out nearly all records before the duplicates are expanded again.
    """
    if fraction is None:
        total = df.count()
        fraction = math.isqrt(total) / max(total, 1)
    if not 0 < fraction < 1:
        return df.where(lit(fraction > 0))
    first_sampled_copy = floor(log(uniform(seed, id_col)) / math.log1p(-fraction)) + 1
    record_counts = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", first_sampled_copy)
    )
    sampled_records = record_counts.where("_first <= _copies")
    chunks = sampled_records.selectExpr(
        "*", f"explode(sequence(_first, _copies, {_SAMPLE_CHUNK_ROWS})) AS _lot"
    )
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, id_col, "_lot"
    )
    copies = repartitioned.selectExpr(
        "*",
        f"explode(sequence(_lot, least(_lot + {_SAMPLE_CHUNK_ROWS - 1}, _copies))) AS _copy",
    )
    return copies.where(
        expr("_copy = _first") | (uniform(seed, id_col, "_copy") <= fraction)
    ).select(*df.columns)


def estimate_mean(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    id_cols: Sequence[str],
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Return each group's count ``n`` and the mean ``est_mean`` of ``n_sampled`` values sampled by hashing ``id_cols``."""
    sampled_value = when(uniform(seed, *id_cols) <= fraction, col(value))
    return (
        df.where(isnotnull(value))
        .withColumn("_drawn", sampled_value)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            count("_drawn").alias("n_sampled"),
            exact_mean("_drawn").alias("est_mean"),
        )
    )


def compute_balanced_splitters(
    df: DataFrame, value: str, buckets: int | None = None, seed: int = 42
) -> DataFrame:
    """Return split points ``cut``, indexed by ``k`` from 1, that divide the non-null values into similarly sized ranges.

    There are ``buckets`` ranges, by default the square root of the number of values. Only a sample is sorted,
    and split points are taken at evenly spaced positions in it, so a frequent value may be chosen several times.
    """
    values = df.where(isnotnull(value)).select(col(value).alias("cut"))
    total = values.count()
    if buckets is None:
        buckets = max(1, math.isqrt(total))
    sample = values.sample(min(1.0, DRAWS_PER_SPLITTER * buckets / max(total, 1)), seed)
    sample, sample_size = checkpoint_counted(
        sample.withColumn("_draw", monotonically_increasing_id())
    )
    ranked = sort_with_position(
        sample, ["cut"], "pos", Ranges.of_rows(sample, ["cut", "_draw"], sample_size)
    )
    # Split point k is the sample value at 1-based rank ceil(k * sample_size / buckets).
    first_k = f"pos * {buckets} div {max(sample_size, 1)} + 1"
    last_k = f"least((pos + 1) * {buckets} div {max(sample_size, 1)}, {buckets - 1})"
    return ranked.where(f"{first_k} <= {last_k}").selectExpr(
        f"explode(sequence({first_k}, {last_k})) AS k", "cut"
    )
