"""Compute the largest singular values of a sparse matrix with a block Krylov method on its Gram matrix A'A.

The basis vectors are the columns of a distributed table with one row per matrix column. Each iteration multiplies
the latest block by A'A and orthogonalizes the result against the basis to form the next block. Only the small
matrix of the vectors' inner products is ever collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, concat, element_at

from tallygrid.errors import ConvergenceError
from tallygrid.functions.draws import uniform
from tallygrid.plans.arrow import sum_over_batches, to_list_array, to_matrix
from tallygrid.plans.workspace import LoopState, temporary_checkpoints
from tallygrid.solvers.sparse import SparseMatrix, join_vectors, prepare_matrix

MAX_ITERATIONS = 200
EXTRA_VECTORS = 3

# Thick restart: once the basis reaches this many blocks, it is truncated to its leading Ritz vectors.
MAX_BLOCKS = 7
BLOCKS_AFTER_RESTART = 3

# Values below this fraction of the largest squared singular value are lost to rounding error.
_RESOLUTION = 1e-13

# Each random start vector has a component of about 0.29 along any unit vector. The combined component of the whole
# block is very unlikely to fall below this threshold.
_MIN_START_COMPONENT = 0.01


def top_singular_values(
    matrix: DataFrame, count: int = 5, tolerance: float = 0.01, seed: int = 42
) -> DataFrame:
    """Return the ``count`` largest singular values ``(k, sigma)`` with multiplicity, padded with 0 beyond the rank.

    The estimates converge from below and are returned once they are within the relative ``tolerance``. This is
    guaranteed when they account for the matrix's entire Frobenius norm. Otherwise their residuals must be small, and
    enough iterations must have run to detect any larger value from the random start. That takes a few iterations if
    the values are well separated from the rest of the spectrum, and a few dozen if they are not.
    """
    with prepare_matrix(matrix) as a, temporary_checkpoints():
        sigmas = _iterate(a, count, tolerance, seed)
    ranks = np.arange(1, count + 1, dtype=np.int32)
    return matrix.sparkSession.createDataFrame(pa.table({"k": ranks, "sigma": sigmas}))


def _iterate(a: SparseMatrix, count: int, tolerance: float, seed: int) -> np.ndarray:
    block = count + EXTRA_VECTORS
    state = LoopState(
        _append_gram_products(a, _create_initial_block(a, block, seed), block),
        columns=F.count("*"),
    )
    # A'A projected onto the basis: the inner products of the basis vectors with their images under A'A.
    projected = np.zeros((0, 0))
    # The random start block, expressed as a linear combination of the basis vectors.
    start_coeffs = np.eye(block)
    squared_norm = a.cells.agg(F.sum(F.pow("a", 2))).first()[0] or 0.0
    # A random unit vector has a component of about 1 / sqrt(columns) along any singular vector. Given a relative gap
    # of `tolerance`, each iteration amplifies it by exp(2 * sqrt(2 * tolerance)), the Chebyshev polynomial growth rate.
    min_iterations = math.log(2 * math.sqrt(state.figures["columns"] + 1)) / (
        2 * math.sqrt(2 * tolerance)
    )
    for iteration in range(1, MAX_ITERATIONS + 1):
        size = len(projected) + block
        products = sum_over_batches(
            state.df.select("vectors"),
            _compute_inner_products,
            (size + block, size + block),
        )
        projected = np.pad(projected, (0, block))
        projected[:, -block:] = products[:size, size:]
        projected[-block:, :] = products[size:, :size]

        orthonormal = _compute_orthonormal_coefficients(products[:size, :size])
        eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
        ritz_vectors = orthonormal @ eigvecs[:, ::-1]
        leading = np.pad(eigvals[::-1].clip(0), (0, count))[:count]
        max_errors = tolerance * leading + _RESOLUTION * leading[0]
        residuals = _compute_residuals(
            products, orthonormal, ritz_vectors[-block:, :count]
        )
        start_products = products[:size, :size] @ start_coeffs
        found_largest = iteration >= min_iterations
        if not found_largest and len(eigvals) == iteration * block:
            trailing = ritz_vectors[:, count:]
            gaps = (
                leading[-1]
                + np.geomspace(max_errors[-1], squared_norm, 256)[:, None]
                - eigvals[::-1][count:]
            )
            bound = _bound_missed_component(
                products,
                orthonormal,
                trailing[-block:],
                trailing.T @ start_products,
                gaps,
            )
            found_largest = bound < _MIN_START_COMPONENT
        has_converged = found_largest and np.all(
            residuals <= max_errors[: len(residuals)]
        )
        if has_converged or squared_norm - eigvals.sum() <= max_errors[-1]:
            return np.sqrt(leading)

        retained = (
            ritz_vectors
            if size < MAX_BLOCKS * block
            else ritz_vectors[:, : BLOCKS_AFTER_RESTART * block]
        )
        projected = retained.T @ projected @ retained
        start_coeffs = np.pad(retained.T @ start_products, ((0, block), (0, 0)))
        coeffs = np.hstack(
            [
                np.pad(retained, ((0, block), (0, 0))),
                _compute_new_directions(products, orthonormal),
            ]
        )
        state.advance(
            _append_gram_products(a, _recombine_vectors(state.df, coeffs), block)
        )
    raise ConvergenceError(
        f"the singular values still move after {MAX_ITERATIONS} iterations"
    )


def _create_initial_block(a: SparseMatrix, block: int, seed: int) -> DataFrame:
    """Create ``block`` random vectors indexed by the matrix's non-empty columns."""
    random_values = array(*(uniform(seed + k, "index") - 0.5 for k in range(block)))
    return (
        a.cells.selectExpr("j AS index").distinct().withColumn("vectors", random_values)
    )


def _append_gram_products(a: SparseMatrix, basis: DataFrame, block: int) -> DataFrame:
    """Append the products of A'A with the last ``block`` vectors."""
    latest = basis.select(
        "index",
        *(element_at("vectors", k - block).alias(f"x{k}") for k in range(block)),
    )
    images = a.backward.apply(a.forward.apply(latest))
    return join_vectors(basis, images).select(
        "index", concat("vectors", array(*latest.columns[1:])).alias("vectors")
    )


def _compute_inner_products(batch: pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(batch["vectors"])
    return vectors.T @ vectors


def _compute_orthonormal_coefficients(products: np.ndarray) -> np.ndarray:
    """Compute coefficients that turn vectors with these inner products into an orthonormal basis of their span."""
    norms = np.sqrt(products.diagonal()).clip(1e-150)
    eigvals, eigvecs = np.linalg.eigh(products / np.outer(norms, norms))
    is_independent = eigvals > 1e-2
    return (
        eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent]) / norms[:, None]
    )


def _compute_residuals(
    products: np.ndarray, orthonormal: np.ndarray, latest_coeffs: np.ndarray
) -> np.ndarray:
    """Compute the residual norm of each Ritz vector, excluding what rounding error can explain.

    Only the images of the latest block have components outside the span of the basis, so each vector's coefficients
    on that block, ``latest_coeffs``, are sufficient.
    """
    size = len(orthonormal)
    image_gram = products[size:, size:]
    overlap = orthonormal.T @ products[:size, size:]
    residual_gram = (
        image_gram
        - overlap.T @ overlap
        - _RESOLUTION * image_gram.trace() * np.eye(len(image_gram))
    )
    return np.sqrt(
        ((residual_gram @ latest_coeffs) * latest_coeffs).sum(axis=0).clip(0)
    )


def _bound_missed_component(
    products: np.ndarray,
    orthonormal: np.ndarray,
    latest_coeffs: np.ndarray,
    start_coeffs: np.ndarray,
    gaps: np.ndarray,
) -> float:
    """Bound the start block's component along any missed eigenvector with a larger value than the last one found.

    A trailing Ritz vector's component along such an eigenvector equals that of its residual, divided by the gap
    between their eigenvalues. ``start_coeffs`` expresses the start block in terms of the Ritz vectors, and ``gaps``
    has one row per candidate eigenvalue. The bound holds only while no vectors have been dropped from the basis.
    """
    size = len(orthonormal)
    image_gram = products[size:, size:]
    overlap = orthonormal.T @ products[:size, size:]
    residual_gram = (
        image_gram
        - overlap.T @ overlap
        + _RESOLUTION * image_gram.trace() * np.eye(len(image_gram))
    )
    image_coeffs = (latest_coeffs / gaps[:, None, :]) @ start_coeffs
    return math.sqrt(
        np.abs(((residual_gram @ image_coeffs) * image_coeffs).sum(axis=(1, 2))).max()
    )


def _compute_new_directions(
    products: np.ndarray, orthonormal: np.ndarray
) -> np.ndarray:
    """Compute coefficients that approximately orthonormalize the latest images against the basis and each other.

    An approximation is sufficient because the next iteration recomputes the inner products. A direction that is too
    small to resolve next to a dominant one is therefore kept and scaled up rather than dropped.
    """
    size = len(orthonormal)
    overlap = orthonormal.T @ products[:size, size:]
    eigvals, eigvecs = np.linalg.eigh(products[size:, size:] - overlap.T @ overlap)
    scaled = eigvecs / np.sqrt(
        eigvals.clip(1e-14 * products[size:, size:].trace() + 1e-300)
    )
    return np.vstack([-orthonormal @ overlap @ scaled, scaled])


def _recombine_vectors(df: DataFrame, coeffs: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def combine(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(vectors) @ coeffs)

    return df.withColumn("vectors", combine("vectors"))
