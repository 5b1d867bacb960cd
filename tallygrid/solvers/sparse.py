"""A sparse matrix that is partitioned and cached once for repeated multiplication with distributed vectors.

A vector is a DataFrame with one row per ``index`` and any number of double columns. The cells are partitioned
and cached by the index used to join them to the vector, with skewed rows or columns salted across several tasks.
Each product then shuffles only its partial sums, and its result is already partitioned for the next one.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from tallygrid.operators.matrices import nonzero_cells
from tallygrid.plans.joins import KeyCensus, Salting
from tallygrid.plans.sizing import compute_task_count
from tallygrid.session import override_settings


class LinearMap:
    """A linear map from source-indexed to target-indexed vectors, stored as cells ``(source, target, a)``."""

    def __init__(self, cells: DataFrame, salting: Salting):
        self.cells = cells
        self._salting = salting

    def where(self, condition: Column) -> "LinearMap":
        """Return a map of the cells that satisfy ``condition``, preserving their partitioning."""
        return LinearMap(self.cells.where(condition), self._salting)

    def over(self, cells: DataFrame) -> "LinearMap":
        """Return a map of ``cells`` that reuses this map's salting. Their source key frequencies should be similar."""
        return LinearMap(self._salting.scatter(cells), self._salting)

    def meet(self, vector: DataFrame, how: str = "inner") -> DataFrame:
        """Join the cells to the vector on their source index; ``how`` is inner or left."""
        entries = self._salting.replicate(vector.withColumnRenamed("index", "source"))
        return self.cells.join(entries.hint("shuffle_hash"), self._salting.keys, how)

    def gather(self, vector: DataFrame, **terms: str) -> DataFrame:
        """Sum each named SQL term by target index. Terms may reference ``a`` and the vector's columns.

        Cells whose source has no row in the vector are dropped, and a target with no remaining cells is omitted.
        """
        return sum_by_index(self.meet(vector), "target", **terms)

    def sum_on_arrival(self, df: DataFrame, **terms: str) -> DataFrame:
        """Sum each named SQL term by ``source`` after shuffling ``df``, which has one row per cell.

        Shuffling raw rows instead of partial sums moves less data when many terms are derived from few columns. Only
        hot keys are pre-aggregated, so that their rows are never all sent to a single task.
        """
        df, hot_df = self._salting.split(df)
        if hot_df is not None:
            sums = array(*(expr(f"sum({term})") for term in terms.values()))
            df = df.unionByName(
                hot_df.groupBy("source").agg(sums.alias("_sums")),
                allowMissingColumns=True,
            )
            terms = {
                name: f"coalesce(_sums[{k}], {term})"
                for k, (name, term) in enumerate(terms.items())
            }
        return sum_by_index(df.repartition("source"), "source", **terms)

    def apply(self, vector: DataFrame) -> DataFrame:
        """Apply the map to every value column of the vector."""
        return self.gather(
            vector,
            **{name: f"a * {name}" for name in vector.columns if name != "index"},
        )


class SparseMatrix:
    """Cached ``cells`` ``(i, j, a)`` with their forward and backward maps. Create one with ``prepare_matrix``."""

    def __init__(self, cells: DataFrame, size: int, cleanup: ExitStack):
        self._size = size
        self._cleanup = cleanup
        self.cells = self.cache(cells.selectExpr("i", "j", "double(a) AS a"))

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the ``prepare_matrix`` context exits. Lost blocks are recomputed from their lineage."""
        self._cleanup.callback(df.persist().unpersist)
        return df

    @cached_property
    def forward(self) -> LinearMap:
        """Multiplication by the matrix: maps column indices to row indices."""
        return self._map("j", "i")

    @cached_property
    def backward(self) -> LinearMap:
        """Multiplication by the transpose: maps row indices to column indices."""
        return self._map("i", "j")

    def _map(self, source: str, target: str) -> LinearMap:
        cells = self.cells.selectExpr(f"{source} AS source", f"{target} AS target", "a")
        spark = cells.sparkSession
        salting = KeyCensus.take(cells, ["source"]).salting(
            spark, compute_task_count(spark, self._size)
        )
        # Sorting by source keeps the copies of each vector entry adjacent, so they compress well in a shuffle.
        partitioned = (
            salting.scatter(cells)
            .repartition(*salting.keys)
            .sortWithinPartitions("source")
        )
        return LinearMap(self.cache(partitioned), salting)


@contextmanager
def prepare_matrix(matrix: DataFrame, merged: bool = False) -> Iterator[SparseMatrix]:
    """Yield a ``SparseMatrix`` of the non-zero cells, or of all cells if they are already ``merged``.

    Inside the context every shuffle in the session uses the same number of partitions and adaptive execution is off,
    which keeps cached and checkpointed tables co-partitioned. Checkpoint any result that must outlive the context.
    """
    spark, size = matrix.sparkSession, matrix.count()
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": compute_task_count(spark, size),
        "spark.sql.inMemoryColumnarStorage.compressed": False,
    }
    with override_settings(spark, settings), ExitStack() as cleanup:
        yield SparseMatrix(matrix if merged else nonzero_cells(matrix), size, cleanup)


def sum_by_index(df: DataFrame, index: str, /, **terms: str) -> DataFrame:
    """Group by the column named by ``index`` and return the sum of each named SQL term as a vector."""
    sums = (expr(f"sum({term}) AS {name}") for name, term in terms.items())
    return df.groupBy(expr(f"{index} AS index")).agg(*sums)


def join_vectors(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two vectors on their index, with no shuffle if both are partitioned by it."""
    return left.join(right.hint("shuffle_hash"), "index", how)


def sql_double(value: float) -> str:
    """Format a finite double as a SQL literal without losing precision."""
    return f"({float(value)!r}D)"
