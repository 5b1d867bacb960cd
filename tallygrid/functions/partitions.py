"""Partition-local row indexing."""

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id


def row_index_in_partition() -> Column:
    """Return the 0-based row index within the partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)
