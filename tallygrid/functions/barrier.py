"""Optimizer barrier that prevents an expensive expression from being evaluated repeatedly."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(col: Column | str) -> Column:
    """Wrap ``col`` in a single-row generator to block predicate pushdown. Use at the top level of a ``select``.

    A filter on a computed column is normally pushed below the projection, inlining the whole expression at
    every reference to the column. Filters are not pushed below the generator that produces their column.
    """
    return explode(array(col))
