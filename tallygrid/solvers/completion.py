"""Low-rank matrix completion: learn latent row and column factors from observed cells to predict the missing ones.

A missing cell is treated as unknown and a stored zero as an observation. The model is

    estimate(i, j) = mean + bias(row i) + bias(column j) + factors(row i) . factors(column j)

fitted by alternating least squares (ALS). The normal equations are sums per row or column. They are much wider than
the factors, so the factors are shuffled instead. Map-side aggregation is used only for long rows, so that their cells
are never shuffled to a single task.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, stddev_pop

from tallygrid.errors import ConvergenceError
from tallygrid.functions.draws import uniform
from tallygrid.operators.matrices import sum_duplicate_cells
from tallygrid.plans.arrow import to_list_array, to_matrix
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import (
    LoopState,
    checkpoint_with_metrics,
    temporary_checkpoints,
)
from tallygrid.solvers.sparse import LinearMap, prepare_matrix, sql_double, sum_by_index

# L2 penalty on the biases, equivalent to this many extra observations with zero residual.
BIAS_PENALTY = 1.0

PENALTIES = (5.0, 1.5, 0.5)
VALIDATION_FRACTION = 0.1
MAX_SWEEPS = 200

_BIAS_ONLY_PENALTY = math.inf


@dataclass(frozen=True)
class LowRankModel:
    """A fitted model: the global ``mean``, plus ``rows`` and ``columns`` with schema ``(index, bias, factors)``."""

    mean: float
    rank: int
    rows: DataFrame
    columns: DataFrame

    def estimate(self, coordinates: DataFrame) -> DataFrame:
        """Add an ``estimate`` column with the prediction for each ``(i, j)``. An unseen row or column contributes 0."""
        joined = lookup_join(
            coordinates, self.rows.toDF("i", "_row_bias", "_row"), ["i"], "left"
        )
        joined = lookup_join(
            joined, self.columns.toDF("j", "_column_bias", "_column"), ["j"], "left"
        )
        return joined.selectExpr(
            *coordinates.columns, f"{_prediction_sql(self)} AS estimate"
        )

    def errors(self, cells: DataFrame) -> DataFrame:
        """Return the ``rmse`` on ``n`` cells with unique coordinates, and the mean predictor's ``baseline_rmse``."""
        return self.estimate(cells).selectExpr(
            "count(*) AS n",
            "sqrt(avg(pow(a - estimate, 2))) AS rmse",
            f"sqrt(avg(pow(a - {sql_double(self.mean)}, 2))) AS baseline_rmse",
        )

    def to_table(self) -> DataFrame:
        """Serialise the model as ``(side, index, bias, factors, mean)``, where ``side`` is row or column."""
        sides = self.rows.selectExpr("'row' AS side", "*").unionByName(
            self.columns.selectExpr("'column' AS side", "*")
        )
        return sides.selectExpr("*", f"{sql_double(self.mean)} AS mean")

    @classmethod
    def from_table(cls, table: DataFrame) -> "LowRankModel":
        """Load a model from the output of ``to_table``."""
        mean, rank = table.select("mean", F.size("factors")).first() or (0.0, 1)
        sides = (
            table.where(col("side") == side).select("index", "bias", "factors")
            for side in ("row", "column")
        )
        return cls(mean, rank, *sides)


def train_test_split(
    matrix: DataFrame, share: float = 0.1, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Split a matrix into training and test sets by coordinate hash, summing duplicate cells in the test set."""
    is_test = uniform(seed, "i", "j") <= share
    return matrix.where(~is_test), sum_duplicate_cells(matrix.where(is_test))


def fit_low_rank(
    matrix: DataFrame,
    rank: int = 3,
    penalties: Sequence[float] = PENALTIES,
    tolerance: float = 0.005,
    seed: int = 42,
) -> LowRankModel:
    """Tune the penalty and the number of ALS sweeps on a 10% validation split, then refit on all cells.

    The factor ``penalties`` are in standard deviations of the cell values, and are tried in descending order until the
    error worsens. A sweep or penalty is an improvement if it lowers the error by both the relative ``tolerance`` and
    one standard error. The factors stay at zero if they do not beat the bias-only model or ``penalties`` is empty.
    """
    if rank < 1 or min(penalties, default=1) <= 0:
        raise ValueError("rank and penalties must be positive")
    cells = sum_duplicate_cells(matrix).selectExpr("i", "j", "double(a) AS a")
    cells, metrics = checkpoint_with_metrics(
        cells, mean=avg("a"), deviation=stddev_pop("a"), n=count("*")
    )
    tolerance = max(
        tolerance, 1 / math.sqrt(2 * VALIDATION_FRACTION * metrics["n"] + 4)
    )
    run_als = partial(
        _run_als_sweeps,
        mean=metrics["mean"] or 0.0,
        deviation=metrics["deviation"] or 1.0,
        rank=rank,
        seed=seed,
    )

    def is_validation(i: str, j: str) -> Column:
        return uniform(seed + 1, i, j) <= VALIDATION_FRACTION

    with prepare_matrix(cells, merged=True) as a:
        train = a.forward.where(~is_validation("target", "source")), a.backward.where(
            ~is_validation("source", "target")
        )
        evaluate = partial(
            _compute_rmse,
            a.forward.where(is_validation("target", "source")),
            a.backward,
        )
        with temporary_checkpoints():
            best_penalty = _BIAS_ONLY_PENALTY
            best_rmse, best_n_sweeps = _find_best_sweep(
                map(evaluate, run_als(*train, best_penalty)), tolerance
            )
            for penalty in sorted(penalties, reverse=True) if best_rmse else ():
                rmse, n_sweeps = _find_best_sweep(
                    map(evaluate, run_als(*train, penalty)), tolerance
                )
                if rmse > (1 + tolerance) * best_rmse:
                    break
                if rmse < (1 - tolerance) * best_rmse:
                    best_penalty, best_rmse, best_n_sweeps = penalty, rmse, n_sweeps
        return next(
            islice(
                run_als(a.forward, a.backward, best_penalty), best_n_sweeps - 1, None
            )
        )


def evaluate_on_holdout(matrix: DataFrame) -> DataFrame:
    """Fit a model and return its ``errors`` on a 10% holdout set, plus the bias-only model's ``biases_rmse``."""
    train_df, test_df = train_test_split(matrix)
    model = fit_low_rank(train_df)
    errors = model.errors(test_df)
    if model.rows.where("exists(factors, factor -> factor != 0)").isEmpty():
        return errors.withColumn("biases_rmse", col("rmse"))
    bias_only_model = fit_low_rank(train_df, penalties=())
    return errors.withColumn(
        "biases_rmse", bias_only_model.errors(test_df).select("rmse").scalar()
    )


def _prediction_sql(model: LowRankModel) -> str:
    """Build the SQL prediction for a cell already joined to its ``_row`` and ``_column`` factors and biases."""
    interaction = " + ".join(f"_row[{k}] * _column[{k}]" for k in range(model.rank))
    terms = (
        f"coalesce({term}, 0)" for term in ("_row_bias", "_column_bias", interaction)
    )
    return f"({sql_double(model.mean)} + {' + '.join(terms)})"


def _compute_rmse(
    forward: LinearMap, backward: LinearMap, model: LowRankModel
) -> float:
    """Compute the model's RMSE on the cells of ``forward``, which must be a subset of those in ``backward``."""
    joined = forward.meet(
        model.columns.toDF("index", "_column_bias", "_column"), "left"
    )
    by_row = backward.over(
        joined.selectExpr(
            "target AS source", "source AS target", "a", "_column_bias", "_column"
        )
    )
    joined = by_row.meet(model.rows.toDF("index", "_row_bias", "_row"), "left")
    return (
        joined.selectExpr(f"sqrt(avg(pow(a - {_prediction_sql(model)}, 2)))").first()[0]
        or 0.0
    )


def _find_best_sweep(errors: Iterator[float], tolerance: float) -> tuple[float, int]:
    """Apply early stopping and return the validation error and sweep count at the last sufficient improvement."""
    best_error = math.inf
    for n_sweeps, error in enumerate(islice(errors, MAX_SWEEPS)):
        if error >= (1 - tolerance) * best_error:
            return best_error, n_sweeps
        best_error = error
    raise ConvergenceError(f"the held-out error still falls after {MAX_SWEEPS} sweeps")


def _run_als_sweeps(
    forward: LinearMap,
    backward: LinearMap,
    penalty: float,
    mean: float,
    deviation: float,
    rank: int,
    seed: int,
) -> Iterator[LowRankModel]:
    """Yield the model after each ALS sweep. Only the latest model is readable. A bias-only fit has zero factors."""
    factor_ids = range(0 if penalty == _BIAS_ONLY_PENALTY else rank)
    penalties = np.diag([BIAS_PENALTY] + [penalty * deviation for _ in factor_ids])
    solve = (
        partial(_solve_factors, penalties=penalties)
        if factor_ids
        else partial(_solve_biases, rank=rank)
    )
    terms = _normal_equation_terms(["1D", *(f"factor{k}" for k in factor_ids)])
    centred = f"a - {sql_double(mean)}"

    def refit_side(
        linear_map: LinearMap, transpose: LinearMap, fixed_side: DataFrame
    ) -> DataFrame:
        factors = (f"factors[{k}] AS factor{k}" for k in factor_ids)
        cells = linear_map.meet(fixed_side).selectExpr(
            "target AS source", f"{centred} - bias AS residual", *factors
        )
        return solve(
            transpose.sum_on_arrival(cells, **terms)
            if factor_ids
            else sum_by_index(cells, "source", **terms)
        )

    # Initialise the column factors from a hash of their index, so the first row update needs no shuffle to get them.
    scale = sql_double(math.sqrt(deviation) / 2**63)
    initial_factors = (
        f"xxhash64({seed}, {k}, target) * {scale} AS factor{k}" for k in factor_ids
    )
    initial_cells = backward.cells.selectExpr(
        "source", f"{centred} AS residual", *initial_factors
    )
    rows = LoopState(solve(sum_by_index(initial_cells, "source", **terms)))
    columns = LoopState(refit_side(backward, forward, rows.df))
    while True:
        yield LowRankModel(mean, rank, rows.df, columns.df)
        rows.advance(refit_side(forward, backward, columns.df))
        columns.advance(refit_side(backward, forward, rows.df))


def _normal_equation_terms(features: Sequence[str]) -> dict[str, str]:
    """Build one cell's SQL terms in the normal equations: the Gram matrix upper triangle, then the right-hand side."""
    terms = [
        f"{features[p]} * {features[q]}"
        for p, q in zip(*np.triu_indices(len(features)))
    ]
    terms += [f"{feature} * residual" for feature in features]
    return {f"sum{k}": term for k, term in enumerate(terms)}


def _solve_biases(sums: DataFrame, rank: int) -> DataFrame:
    """Solve the scalar normal equation of each row or column for its regularised least-squares bias."""
    bias = f"sum1 / (sum0 + {sql_double(BIAS_PENALTY)})"
    return sums.selectExpr(
        "index", f"{bias} AS bias", f"array_repeat(0D, {rank}) AS factors"
    )


def _solve_factors(sums: DataFrame, penalties: np.ndarray) -> DataFrame:
    """Solve the normal equations of each row or column for its regularised least-squares bias and factors."""
    size = len(penalties)
    upper = np.triu_indices(size)

    @arrow_udf("array<double>")
    def solve(packed: pa.Array) -> pa.Array:
        equations = to_matrix(packed)
        gram = np.zeros((len(equations), size, size))
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = equations[:, :-size]
        return to_list_array(
            np.linalg.solve(gram + penalties, equations[:, -size:, None])[..., 0]
        )

    solutions = sums.select("index", solve(array(*sums.columns[1:])).alias("solution"))
    return solutions.selectExpr(
        "index", "solution[0] AS bias", f"slice(solution, 2, {size - 1}) AS factors"
    )
