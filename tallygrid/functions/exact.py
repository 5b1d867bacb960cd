"""Integer arithmetic without silent overflow or loss of precision.

Intermediate results are wide decimals (38 digits), which can hold the product of any two 64-bit integers.
Only final results are cast to ``bigint``, and the job fails on overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    greatest,
    isnotnull,
    least,
    raise_error,
    shiftright,
    sqrt,
    try_divide,
    try_subtract,
    when,
)

WIDE_DECIMAL = "decimal(38,0)"
BIGINT_MAX = 2**63 - 1

_LIMB_BITS = 16


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_wide_decimal(col: Column | str) -> Column:
    """Cast an integer column to ``decimal(38,0)``."""
    return _to_column(col).cast(WIDE_DECIMAL)


def to_bigint(col: Column | str, label: str) -> Column:
    """Cast a wide decimal to ``bigint``. On overflow, fail the job with an error message that includes ``label``."""
    overflow_error = raise_error(
        format_string(f"{label} %s does not fit in 64 bits", col)
    )
    return coalesce(
        _to_column(col).try_cast("bigint"), when(isnotnull(col), overflow_error)
    )


def exact_sum(col: Column | str) -> Column:
    """Aggregate function: return the exact sum of a ``bigint`` column as a wide decimal, or null if it has no values.

    The four 16-bit limbs are summed separately and recombined once per group. This keeps per-row arithmetic in
    native 64-bit integers and supports up to 2**47 rows per group.
    """
    col = _to_column(col).cast("bigint")
    total = to_wide_decimal(F.sum(shiftright(col, 3 * _LIMB_BITS)))
    for limb_index in (2, 1, 0):
        limb = shiftright(col, limb_index * _LIMB_BITS).bitwiseAND(2**_LIMB_BITS - 1)
        total = total * 2**_LIMB_BITS + F.sum(limb)
    return total


def safe_divide(total: Column | str, count: Column | str) -> Column:
    """Divide an exact total by a count, returning a double, or null if the count is 0."""
    return try_divide(
        _to_column(total).cast("double"), _to_column(count).cast("double")
    )


def exact_mean(col: Column | str) -> Column:
    """Aggregate function: return the mean of a ``bigint`` column. Unlike ``avg``, it does not sum in floating point."""
    return safe_divide(exact_sum(col), F.count(col))


def abs_diff(a: Column | str, b: Column | str) -> Column:
    """Return the absolute difference of two integers, or null if either is null. Fail the job on 64-bit overflow."""
    high = greatest(a, b).cast("bigint")
    low = least(a, b).cast("bigint")
    overflow_error = raise_error(
        format_string("distance from %s to %s does not fit in 64 bits", low, high)
    )
    return when(
        isnotnull(a) & isnotnull(b), coalesce(try_subtract(high, low), overflow_error)
    )


def value_range(col: Column | str) -> Column:
    """Aggregate function: return max minus min, which is the largest distance between any two values."""
    return abs_diff(F.max(col), F.min(col))


def floor_sqrt(count: Column | str) -> Column:
    """Return the integer square root of a row count. The result is exact for counts below 2**52."""
    return floor(sqrt(count))
