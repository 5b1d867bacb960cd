"""Binary search over a sorted array of bounded size that is copied to every task."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from tallygrid.functions.barrier import pushdown_barrier


@dataclass(frozen=True)
class SortedArray:
    """A sorted array of ``size`` elements, stored in the ``items`` column of a checkpointed single-row ``table``."""

    table: DataFrame
    size: int

    def item(self, index: Column) -> Column:
        """Return the element at the 0-based ``index``, or null if it is out of bounds.

        A scalar subquery sends the array to tasks in compact form, whereas a literal would be inlined in the plan.
        """
        return get(self.table.select("items").scalar(), index)

    def count_at_most(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, the number of elements less than or equal to the row's ``key``.

        The binary search is unrolled into one projection per step, which keeps it in whole-stage code generation.
        A higher-order function would be interpreted.
        """
        position = col("_found")
        df = df.withColumns({"_sought": key, "_found": lit(0)})
        for bit in reversed(range(self.size.bit_length())):
            probe = position + 2**bit
            df = df.withColumn(
                "_found",
                when(self.item(probe - 1) <= col("_sought"), probe).otherwise(position),
            )
        return df.withColumn(output_col, pushdown_barrier(position)).drop(
            "_sought", "_found"
        )
