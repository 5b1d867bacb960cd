"""Principal component analysis (PCA) of a tall dense matrix, using two aggregation passes and no row shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, posexplode

from tallygrid.plans.arrow import sum_over_batches, to_list_array, to_matrix


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model: the ``mean``, the unit principal ``axes`` (one per row) and their explained ``variances``."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, dimensions: int, count: int) -> "PrincipalAxes":
        """Fit the top ``count`` axes to the output of ``filter_valid_points``.

        Each axis is signed so that its largest-magnitude element is positive. The points are mean-centred first, so a
        large common offset causes no loss of precision in the covariance.
        """

        def compute_sum_and_count(batch: pa.RecordBatch) -> np.ndarray:
            return np.append(
                to_matrix(batch["coords"]).sum(axis=0, dtype=np.float64), batch.num_rows
            )

        def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
            centred = to_matrix(batch["coords"]) - mean
            return centred.T @ centred

        rows = points.select("coords")
        sums = sum_over_batches(rows, compute_sum_and_count, (dimensions + 1,))
        n = max(sums[-1], 1)
        mean = sums[:-1] / n
        variances, eigenvectors = np.linalg.eigh(
            sum_over_batches(rows, compute_scatter, (dimensions, dimensions)) / n
        )
        axes = eigenvectors.T[::-1][:count]
        signs = np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
        )
        return cls(mean, axes * signs, variances[::-1][:count].clip(0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one ``(k, axis, variance, mean)`` row per axis, where ``k`` is 1-based."""
        axis_ids = np.arange(1, len(self.axes) + 1, dtype=np.int32)
        means = np.tile(self.mean, (len(self.axes), 1))
        columns = {
            "k": axis_ids,
            "axis": to_list_array(self.axes),
            "variance": self.variances,
            "mean": to_list_array(means),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, table: DataFrame) -> "PrincipalAxes":
        """Load a model from the output of ``to_table``."""
        rows = table.toArrow().sort_by("k")
        return cls(
            to_matrix(rows["mean"])[0],
            to_matrix(rows["axis"]),
            rows["variance"].to_numpy(),
        )

    def project(self, points: DataFrame) -> DataFrame:
        """Project the centred points, returning the ``score`` and axis ``variance`` for each ``id`` and axis ``k``."""

        @arrow_udf("array<double>")
        def compute_scores(coords: pa.Array) -> pa.Array:
            return to_list_array((to_matrix(coords) - self.mean) @ self.axes.T)

        projected = points.select(
            "id", posexplode(compute_scores("coords")).alias("place", "score")
        )
        variance = lit(self.variances.tolist())[col("place")]
        return projected.select(
            "id", (col("place") + 1).alias("k"), "score", variance.alias("variance")
        )
