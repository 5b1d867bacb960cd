"""Deflation of the few high-curvature directions that hub columns and very long rows add to a linear model's loss.

Their curvature grows with the matrix, and so does the iteration count of a gradient method. Deflation solves for these
directions separately, leaving only the remaining subspace to the gradient method, and needs no extra matrix products.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from tallygrid.plans.arrow import sum_over_batches
from tallygrid.plans.workspace import checkpoint
from tallygrid.solvers.sparse import SparseMatrix, join_vectors, sql_double

# Maximum number of hubs to deflate. The gradient method handles any others.
HUB_COLUMNS = 12
HUB_ROWS = 4

# Keeps the system non-singular when hubs are collinear, and the residual of a deflated direction above rounding error.
_DAMPING = 1e-9


@dataclass(frozen=True)
class Hubs:
    """Deflation vectors (``on_columns``) and their products with the matrix (``on_rows``). Missing entries are 0."""

    on_columns: DataFrame
    on_rows: DataFrame

    @classmethod
    def of(
        cls,
        a: SparseMatrix,
        columns: DataFrame,
        stiff_columns: DataFrame,
        long_rows: DataFrame,
    ) -> "Hubs":
        """Build one deflation vector for each of the top ``stiff_columns`` and ``long_rows``.

        ``long_rows`` must include ``length``. ``columns`` must list every model column with its ``stiffness``
        (Hessian diagonal).
        """
        index = col("index")
        entries = [
            (index == j).cast("double")
            for j in _get_top_indices(stiff_columns, "stiffness", HUB_COLUMNS)
        ]
        if row_ids := _get_top_indices(long_rows, "length", HUB_ROWS):
            pivot_exprs = (
                F.sum(when(col("i") == i, col("a"))).alias(f"a{k}")
                for k, i in enumerate(row_ids)
            )
            pivoted = (
                a.cells.where(col("i").isin(row_ids))
                .groupBy(col("j").alias("index"))
                .agg(*pivot_exprs)
            )
            columns = join_vectors(columns, pivoted, "left")
            entries += [
                expr(f"coalesce({value_col}, 0) / stiffness")
                for value_col in pivoted.columns[1:]
            ]
        directions = columns.select(
            index, *(entry.alias(f"hub{k}") for k, entry in enumerate(entries))
        )
        on_columns = checkpoint(
            directions.where(
                " OR ".join(f"{hub} != 0" for hub in directions.columns[1:])
            )
        )
        return cls(on_columns, checkpoint(a.forward.apply(on_columns)))

    def newton_step(self, columns: DataFrame, rows: DataFrame) -> np.ndarray:
        """Compute the Newton step in the deflation subspace from each term's ``slope`` and ``curvature``."""
        hub_cols = self.on_columns.columns[1:]

        def compute_partial_system(batch: pa.RecordBatch) -> np.ndarray:
            basis = np.array([batch[name].to_numpy() for name in hub_cols])
            return (
                basis
                @ np.vstack(
                    [basis * batch["curvature"].to_numpy(), batch["slope"].to_numpy()]
                ).T
            )

        terms = (
            join_vectors(columns, self.on_columns)
            .drop("index")
            .unionByName(join_vectors(rows, self.on_rows).drop("index"))
        )
        system = sum_over_batches(
            terms, compute_partial_system, (len(hub_cols), len(hub_cols) + 1)
        )
        scale = np.sqrt(system.diagonal())
        hessian = system[:, :-1] / np.outer(scale, scale) + _DAMPING * np.eye(
            len(hub_cols)
        )
        return -np.linalg.solve(hessian, system[:, -1] / scale) / scale

    def bend(
        self, columns: DataFrame, rows: DataFrame, step: np.ndarray
    ) -> tuple[DataFrame, DataFrame]:
        """Add a ``newton_step`` to the columns' search direction ``d``, and its matrix product to the rows' ``q``."""
        return _add(columns, "d", self.on_columns, step), _add(
            rows, "q", self.on_rows, step
        )


def _get_top_indices(vector: DataFrame, order_col: str, count: int) -> list:
    return [
        row[0]
        for row in vector.orderBy(desc(order_col), "index")
        .limit(count)
        .select("index")
        .collect()
    ]


def _add(
    vector: DataFrame, col_name: str, directions: DataFrame, step: np.ndarray
) -> DataFrame:
    delta_sql = " + ".join(
        f"{sql_double(coefficient)} * {hub}"
        for coefficient, hub in zip(step, directions.columns[1:])
    )
    joined = join_vectors(
        vector, directions.selectExpr("index", f"{delta_sql} AS change"), "left"
    )
    return joined.withColumn(col_name, expr(f"{col_name} + coalesce(change, 0)")).drop(
        "change"
    )
