"""Iterative algorithms and model training on ``matrix_cells``, ``points`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans.workspace import create_scratch_dir
from tallygrid.queries.distances import read_valid_points
from tallygrid.solvers import (
    completion,
    components,
    regression,
    singular_values,
    stationary,
)
from tallygrid.solvers.principal_components import PrincipalAxes
from tallygrid.sources.parquet import write_parquet
from tallygrid.sources.tables import EMBEDDING_DIMENSIONS, POINT_DIMENSIONS, read_table
from tallygrid.spatial import density, farthest_first, kmeans
from tallygrid.spatial.points import filter_valid_points


def _read_matrix_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "matrix_cells"), read_table(
        spark, data_dir, "row_targets"
    )


def _save_model(model: DataFrame, folder: str | None, name: str) -> DataFrame:
    return write_parquet(
        model, f"{folder or create_scratch_dir(model.sparkSession, 'model')}/{name}"
    )


def power_iteration(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Approximate the matrix's dominant eigenvector with ten power iterations, checkpointing progress."""
    matrix = read_table(spark, data_dir, "matrix_cells")
    return stationary.power_iteration(
        matrix, folder or create_scratch_dir(spark, "power")
    )


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fifteen iterations of damped PageRank, treating the matrix cells as weighted edges."""
    return stationary.pagerank(read_table(spark, data_dir, "matrix_cells"))


def iterative_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately solve ``Ax = b`` for the matrix and ``row_targets`` with ten SIRT iterations."""
    return stationary.solve_sirt(*_read_matrix_and_targets(spark, data_dir))


def matrix_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the matrix, which can be multiplied or solved independently."""
    return components.connected_components(read_table(spark, data_dir, "matrix_cells"))


def top_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest singular values of the matrix."""
    return singular_values.top_singular_values(
        read_table(spark, data_dir, "matrix_cells")
    )


def ridge_fit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit a ridge regression of ``row_targets`` on the matrix, then save and return the weights."""
    return _save_model(
        regression.fit_ridge(*_read_matrix_and_targets(spark, data_dir)),
        folder,
        "weights",
    )


def logistic_fit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit a binary logistic regression on the matrix rows, then save and return the weights."""
    return _save_model(
        regression.fit_logistic(*_read_matrix_and_targets(spark, data_dir)),
        folder,
        "weights",
    )


def low_rank_completion(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit a low-rank matrix completion model on all stored cells, then save and return its row and column factors."""
    return _save_model(
        completion.fit_low_rank(read_table(spark, data_dir, "matrix_cells")).to_table(),
        folder,
        "factors",
    )


def low_rank_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the low-rank model on a 10% holdout of the cells, against mean-only and bias-only baselines."""
    return completion.evaluate_on_holdout(read_table(spark, data_dir, "matrix_cells"))


def farthest_first_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sixteen well-separated centres by farthest-first traversal."""
    centres = farthest_first.select_farthest_first_centres(
        read_valid_points(spark, data_dir)
    )
    return centres.withColumnRenamed("id", "point_id")


def kmeans_points(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit k-means with sixteen clusters on the points, then save and return the centres."""
    return _save_model(
        kmeans.fit_kmeans(read_valid_points(spark, data_dir)), folder, "centres"
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the points with DBSCAN (radius 10,000, minimum 5 points), including noise points in the result."""
    clusters = density.dbscan(
        read_valid_points(spark, data_dir),
        POINT_DIMENSIONS,
        radius=10_000,
        min_points=5,
    )
    return clusters.withColumnRenamed("id", "point_id")


def principal_components(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save the top eight principal axes, then project every embedding onto them."""
    vectors = filter_valid_points(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        EMBEDDING_DIMENSIONS,
    )
    axes_df = _save_model(
        PrincipalAxes.fit(vectors, EMBEDDING_DIMENSIONS, count=8).to_table(spark),
        folder,
        "axes",
    )
    return (
        PrincipalAxes.from_table(axes_df)
        .project(vectors)
        .withColumnRenamed("id", "vec_id")
    )
