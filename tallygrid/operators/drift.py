"""Day-over-day distribution drift of an integer column, measured by the exact Kolmogorov-Smirnov distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallygrid.functions.dates import utc_date
from tallygrid.functions.exact import safe_divide, to_wide_decimal
from tallygrid.functions.predicates import all_not_null
from tallygrid.plans.ranges import Ranges
from tallygrid.plans.scans import (
    apply_ordered_scan,
    inclusive_prefix_sum,
    group_aggregate,
)
from tallygrid.plans.workspace import checkpoint_counted


def daily_drift(
    df: DataFrame, value: str, timestamp: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute drift for each group and UTC ``date`` with values on that day (``n``) and the day before (``n_before``).

    ``drift`` is the maximum absolute difference between the two days' empirical CDFs, and ``at_val`` is the smallest
    value at which it occurs. Differences are compared as exact fractions. Rows with a null value or timestamp are
    ignored. Rows are pre-aggregated by value, and the scan of a large group is split across tasks.
    """
    dated = df.where(all_not_null(value, timestamp)).select(
        *by, value, utc_date(timestamp).alias("_day")
    )
    stacked = dated.selectExpr(
        *by,
        value,
        "stack(2, _day, true, date_add(_day, 1), false) AS (date, _is_today)"
    )
    group_keys = [*by, "date"]
    counts = stacked.groupBy(*group_keys, value).agg(
        expr("count_if(_is_today) _now"), expr("count_if(!_is_today) _before")
    )
    counts, n_rows = checkpoint_counted(counts, columnar=True)
    cumulative_counts = apply_ordered_scan(
        counts,
        [value],
        group_keys,
        Ranges.of_rows(counts, [*group_keys, value], n_rows),
        _now_through=inclusive_prefix_sum("_now"),
        _before_through=inclusive_prefix_sum("_before"),
        n=group_aggregate(F.sum, "_now"),
        n_before=group_aggregate(F.sum, "_before"),
    )
    scaled_cdf_diff = F.abs(
        to_wide_decimal("_now_through") * col("n_before")
        - to_wide_decimal("_before_through") * col("n")
    )
    return (
        cumulative_counts.where("n > 0 AND n_before > 0")
        .groupBy(*group_keys, "n", "n_before")
        .agg(
            safe_divide(
                F.max(scaled_cdf_diff), to_wide_decimal("n") * col("n_before")
            ).alias("drift"),
            F.min(struct(-scaled_cdf_diff, value))[value].alias("at_val"),
        )
    )
