"""Data-skipping filters that use Parquet statistics to prune stored rows that cannot match a batch."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MAX_EXPLICIT_KEYS = 64


def build_key_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate that matches at least every row whose ``key`` is null or occurs in ``batch``.

    Small key sets use OR-ed equality checks, because Spark would widen an IN list to a min/max range on pushdown.
    Larger key sets use only that range.
    """
    column = col(key)
    keys = batch.select(key).dropna()
    distinct_keys = (
        keys.distinct().limit(MAX_EXPLICIT_KEYS + 1).toArrow()[key].to_pylist()
    )
    if len(distinct_keys) <= MAX_EXPLICIT_KEYS:
        return reduce(
            or_, (column == value for value in distinct_keys), column.isNull()
        )
    min_key, max_key = (
        bound[0].as_py() for bound in keys.agg(F.min(key), F.max(key)).toArrow().columns
    )
    return column.between(min_key, max_key) | column.isNull()
