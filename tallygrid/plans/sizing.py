"""Size estimates for choosing task counts and deciding whether to broadcast a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Session config keys and their defaults.
ROWS_PER_TASK_KEY = "spark.tallygrid.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.tallygrid.broadcastBytes"
_DEFAULTS = {ROWS_PER_TASK_KEY: 4_000_000, BROADCAST_BYTES_KEY: 64 << 20}

MAX_TASKS = 65_536

# Upper bound on the in-row size of any fixed-width field (including wide decimals) or string or array header.
_FIELD_BYTES = 24


def ceil_div(a: int, b: int) -> int:
    """Return ``a / b``, rounded up."""
    return -(-a // b)


def _get_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def compute_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that uses every core and targets ``rows_per_task`` (default: the session setting)."""
    tasks_by_size = ceil_div(
        row_count, rows_per_task or _get_setting(spark, ROWS_PER_TASK_KEY)
    )
    return min(MAX_TASKS, max(spark.sparkContext.defaultParallelism, tasks_by_size))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes``, from ``estimate_max_bytes``, is within the session's broadcast threshold."""
    return size_bytes <= _get_setting(spark, BROADCAST_BYTES_KEY)


def estimate_max_bytes(df: DataFrame, max_rows: int | None = None) -> int:
    """Return an upper bound on the in-memory size of ``df`` in bytes.

    Runs one aggregation over the table, unless its rows are fixed-width and ``max_rows`` bounds the row count.
    """
    fixed_bytes = _FIELD_BYTES * len(df.schema)
    payload_exprs = [expr for field in df.schema if (expr := _payload_bytes_sql(field))]
    if max_rows is not None and not payload_exprs:
        return max_rows * fixed_bytes
    row_bytes_sql = " + ".join(
        [f"{fixed_bytes}L", *(f"coalesce({expr}, 0)" for expr in payload_exprs)]
    )
    return df.selectExpr(f"sum({row_bytes_sql})").first()[0] or 0


def _payload_bytes_sql(field: StructField) -> str | None:
    """Return a SQL expression for the size of a variable-width field, or None for a fixed-width field."""
    dtype = field.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        return f"octet_length(`{field.name}`)"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"{_FIELD_BYTES}L * array_size(`{field.name}`)"
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return f"{_FIELD_BYTES}L * octet_length(to_json(`{field.name}`))"
    return None
