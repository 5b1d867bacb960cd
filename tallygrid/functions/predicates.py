"""Multi-column predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: Column | str) -> Column:
    """Check that every column is non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return all_of(map(isnotnull, columns))
