"""Linear models with one weight per matrix column. Weights stay in a DataFrame to support any number of columns.

The solver uses conjugate gradients with a diagonal preconditioner, at two matrix-vector products per iteration.
The L2 penalty makes the loss strongly convex, so the gradient bounds the optimality gap, and the fit stops only when
that bound is within tolerance. If badly scaled values slow convergence, the preconditioner switches to the exact
Hessian block for the stiffest (highest-curvature) columns. Until then, hub columns and very long rows are deflated
(solved for separately), so that the iteration count does not grow with their size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    struct,
)

from tallygrid.errors import ConvergenceError
from tallygrid.operators.matrices import select_non_null
from tallygrid.plans.arrow import sum_over_batches
from tallygrid.plans.workspace import LoopState, checkpoint_with_metrics
from tallygrid.solvers.hubs import Hubs
from tallygrid.solvers.sparse import (
    SparseMatrix,
    join_vectors,
    prepare_matrix,
    sql_double,
)

MAX_ITERATIONS = 1000

# After DIAGONAL_ITERATIONS, or on a stall, the Hessian of up to MAX_STIFF_COLUMNS columns is collected and inverted.
DIAGONAL_ITERATIONS = 40
MAX_STIFF_COLUMNS = 1024

# Improvements below this fraction of the loss are lost in floating-point error.
_MIN_IMPROVEMENT = 1e-15

# The line search evaluates the directional derivative at all these step sizes in one pass.
_LINE_SEARCH_STEPS = (0, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1, 2, 4, 8, 2**6, 2**12, 2**24)
_MAX_REFINEMENTS = 60

# Rows with more than this multiple of the average cell count are down-weighted in the preconditioner.
_LONG_ROW_THRESHOLD = 10

# A hub is a column above this multiple of the geometric mean stiffness, or a row above this multiple of the mean length.
_HUB_THRESHOLD = 100

# Deflation adds passes to each iteration, so it pays off only if the largest hub exceeds its threshold by this factor.
_LARGE_HUB_THRESHOLD = 10


@dataclass(frozen=True)
class Loss:
    """A convex per-row loss and its first two derivatives, as SQL templates in target ``y`` and prediction ``{p}``."""

    value: str
    slope: str
    curvature: str

    @property
    def is_quadratic(self) -> bool:
        """Whether the curvature is independent of the prediction."""
        return "{p}" not in self.curvature


SQUARED_ERROR = Loss(
    value="({p} - y) * ({p} - y)", slope="2 * ({p} - y)", curvature="2"
)
LOG_LOSS = Loss(
    value="greatest({p}, 0) - y * {p} + log1p(exp(-abs({p})))",
    slope="1 / (1 + exp(-{p})) - y",
    curvature="1 / (2 + exp({p}) + exp(-{p}))",
)


def fit_ridge(
    matrix: DataFrame,
    targets: DataFrame,
    penalty: float = 100.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit weights ``(j, w)`` that minimise the squared error on ``targets`` ``(i, b)`` plus ``penalty`` * |w|^2."""
    return fit(
        matrix, select_non_null(targets, ["i", "b"]), SQUARED_ERROR, penalty, tolerance
    )


def fit_logistic(
    matrix: DataFrame,
    targets: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit weights ``(j, w)`` whose dot product with a row is the log-odds that its ``outcome`` is 1 rather than 0."""
    return fit(
        matrix,
        targets.where("outcome IN (0, 1)").select("i", "outcome"),
        LOG_LOSS,
        penalty,
        tolerance,
    )


def fit(
    matrix: DataFrame, targets: DataFrame, loss: Loss, penalty: float, tolerance: float
) -> DataFrame:
    """Minimise the total row loss plus ``penalty`` * |w|^2 to within a relative ``tolerance`` of the optimum.

    ``targets`` has two columns, a unique row index and its target. Rows without a target or without a non-zero
    cell are ignored. There is no intercept and no feature scaling.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    with prepare_matrix(matrix) as a:
        state = _DescentState(a, targets.toDF("index", "y"), loss, penalty)
        for _ in range(MAX_ITERATIONS):
            if state.is_within(tolerance):
                return state.columns.df.selectExpr("index AS j", "w")
            state.iterate()
    raise ConvergenceError(
        f"the loss is not within {tolerance:.2%} of its minimum after {MAX_ITERATIONS} iterations"
    )


def _dot_products() -> dict[str, Column]:
    """Return aggregates for the solver's dot products, which are computed while the column state is checkpointed."""
    products = (
        "w * w",
        "w * d",
        "w * u",
        "d * d",
        "d * u",
        "u * u",
        "g * g",
        "g * u",
        "last_g * u",
    )
    return {product: expr(f"coalesce(sum({product}), 0)") for product in products}


def _loss_term_at_step(term: str, step: float) -> str:
    """Build the SQL for a loss term evaluated after a ``step`` along the search direction."""
    return f"({term.format(p=f'(p + {sql_double(step)} * q)')})"


@dataclass(frozen=True)
class _StiffBlock:
    """A block preconditioner. ``places`` maps columns to block positions; their inverse Hessian is root @ root.T."""

    places: DataFrame
    root: np.ndarray

    @classmethod
    def of(
        cls, a: SparseMatrix, curvatures: DataFrame, penalty: float
    ) -> "_StiffBlock":
        """Build the preconditioner for the highest-curvature columns from the per-row ``curvatures``."""
        stiffness = a.backward.gather(curvatures, stiffness="a * a * curvature")
        stiffest = (
            stiffness.orderBy(desc("stiffness"), "index")
            .limit(MAX_STIFF_COLUMNS)
            .select("index")
            .toArrow()
        )
        size = stiffest.num_rows
        positions = broadcast(
            a.cells.sparkSession.createDataFrame(
                stiffest.append_column("place", [np.arange(size)])
            )
        )
        cells = a.cells.join(positions.withColumnRenamed("index", "j"), "j").groupBy(
            col("i").alias("index")
        )
        rows = join_vectors(
            cells.agg(collect_list(struct("place", "a")).alias("cells")), curvatures
        )

        def compute_partial_hessian(batch: pa.RecordBatch) -> np.ndarray:
            dense, (col_indices, values) = (
                np.zeros((batch.num_rows, size)),
                batch["cells"].flatten().flatten(),
            )
            dense[batch["cells"].value_parent_indices(), col_indices] = values
            return (dense.T * batch["curvature"].to_numpy()) @ dense

        hessian = sum_over_batches(
            rows, compute_partial_hessian, (size, size)
        ) + 2 * penalty * np.eye(size)
        scale = np.sqrt(hessian.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(hessian / np.outer(scale, scale))
        return cls(
            positions,
            eigenvectors
            / np.sqrt(eigenvalues.clip(1e-15 * eigenvalues[-1]))
            / scale[:, None],
        )

    def precondition(self, columns: DataFrame) -> DataFrame:
        """Replace ``u`` with the Newton direction for the columns in the block."""
        gradient = (
            columns.join(self.places, "index")
            .select("place", "index", "g")
            .toArrow()
            .sort_by("place")
        )
        newton = pa.table(
            {
                "index": gradient["index"],
                "newton": self.root @ (gradient["g"].to_numpy() @ self.root),
            }
        )
        joined = columns.join(
            broadcast(columns.sparkSession.createDataFrame(newton)), "index", "left"
        )
        return joined.withColumn("u", coalesce("newton", "u")).drop("newton")


class _DescentState:
    """State of the conjugate gradient solver.

    ``columns`` holds each column's weight ``w``, gradient ``g``, ``curvature``, preconditioned gradient ``u`` and
    last search direction ``d``. ``rows`` holds each row's target ``y``, cell count ``length``, prediction ``p``
    before the last step, and dot product ``q`` with that step's direction.
    """

    def __init__(self, a: SparseMatrix, targets: DataFrame, loss: Loss, penalty: float):
        self.a, self.loss, self.penalty = a, loss, penalty
        self.step = self.momentum = self.loss_at_least = 0.0
        self.block: _StiffBlock | None = None
        self.next_block_in = DIAGONAL_ITERATIONS
        self.blocks_made = 0
        lengths = a.cells.groupBy(col("i").alias("index")).agg(
            count("*").alias("length")
        )
        train_df = join_vectors(lengths, targets).selectExpr(
            "index", "double(y) AS y", "length", "0D AS p", "0D AS q"
        )
        self.rows = LoopState(train_df, length=avg("length"), longest=F.max("length"))
        self.long_row = _LONG_ROW_THRESHOLD * (self.rows.figures["length"] or 1)
        self.hub_row = _HUB_THRESHOLD * (self.rows.figures["length"] or 1)
        columns, self.hubs = self._start_and_hubs()
        if self.hubs:
            columns = self._with_derivatives(self._settle_hubs(columns))
        self.columns = LoopState(self._with_gradient(columns), **_dot_products())

    def is_within(self, tolerance: float) -> bool:
        """Return whether the loss is provably within a relative ``tolerance`` of its minimum."""
        gap_bound = self.columns.figures["g * g"] / (4 * self.penalty)
        return gap_bound <= tolerance * (self.loss_at_least - gap_bound)

    def iterate(self) -> None:
        """Update the search direction, run a line search along it, and recompute the gradient."""
        old_dots = self.columns.figures
        columns = self.columns.df.withColumn(
            "d", expr(f"{sql_double(self.momentum)} * d - u")
        )
        rows = join_vectors(
            self._predicted(), self.a.forward.gather(columns, q="a * d")
        )
        if self.hubs:
            columns = self._search_around_hubs(columns, rows)
        else:
            columns = self._search_line(columns, rows, self._direction_products())
        self.columns.advance(
            self._with_gradient(self._with_derivatives(columns)), **_dot_products()
        )
        should_restart = self._renew_block()
        if self.block:
            self.columns.advance(
                self.block.precondition(self.columns.df), **_dot_products()
            )
        dots = self.columns.figures
        # Polak-Ribiere update.
        self.momentum = (
            0.0
            if should_restart
            else max(0.0, (dots["g * u"] - dots["last_g * u"]) / old_dots["g * u"])
        )

    def _start_and_hubs(self) -> tuple[DataFrame, Hubs | None]:
        """Return the initial column state, with derivatives at zero weights, and the hubs to deflate, if any."""
        stiffness = f"curvature + {sql_double(2 * self.penalty)} AS stiffness"
        columns = self._derivatives().selectExpr(
            "*", stiffness, "0D AS w", "0D AS d", "0D AS g"
        )
        columns, metrics = checkpoint_with_metrics(
            columns, typical=expr("exp(avg(ln(stiffness)))"), most=F.max("stiffness")
        )
        if metrics["most"] is None:
            return columns, None
        threshold = _HUB_THRESHOLD * metrics["typical"]
        if (
            max(
                metrics["most"] / threshold, self.rows.figures["longest"] / self.hub_row
            )
            <= _LARGE_HUB_THRESHOLD
        ):
            return columns, None
        long_rows = self.rows.df.where(col("length") > self.hub_row)
        return columns, Hubs.of(
            self.a, columns, columns.where(col("stiffness") > threshold), long_rows
        )

    def _settle_hubs(self, columns: DataFrame) -> DataFrame:
        """Take an extra step in the deflation subspace only, preserving the columns' search direction."""
        zero_direction = columns.withColumns({"kept": col("d"), "d": lit(0.0)})
        rows = self._predicted().withColumn("q", lit(0.0))
        updated = self._search_bent(
            zero_direction, "w", rows, self.loss.slope, self.loss.curvature
        )
        return updated.withColumn("d", col("kept")).drop("kept")

    def _search_around_hubs(self, columns: DataFrame, rows: DataFrame) -> DataFrame:
        """Step along the deflated search direction, which keeps the loss minimised in the hub directions."""
        self.rows.advance(rows)
        # Even where a long row's loss is flat, a tiny step can reach its steep region, so always treat it as stiff.
        curvature = self.loss.curvature.format(
            p=f"IF(length > {sql_double(self.hub_row)}, 0, p)"
        )
        updated = self._search_bent(
            columns, "d", self.rows.df, f"({curvature}) * q", curvature
        )
        # If the curvature changes during the step, the hub directions still drift from their optimum.
        return updated if self.loss.is_quadratic else self._settle_hubs(updated)

    def _search_bent(
        self,
        columns: DataFrame,
        vector_col: str,
        rows: DataFrame,
        slope: str,
        curvature: str,
    ) -> DataFrame:
        """Line-search after adding the hubs' Newton step for the rows' ``slope`` and the penalty on ``vector_col``."""
        stiffness = sql_double(2 * self.penalty)
        column_terms = columns.selectExpr(
            "index", f"{stiffness} * {vector_col} AS slope", f"{stiffness} AS curvature"
        )
        row_exprs = (f"double({term.format(p='p')})" for term in (slope, curvature))
        row_terms = rows.selectExpr("index", *row_exprs).toDF(*column_terms.columns)
        columns, rows = self.hubs.bend(
            columns, rows, self.hubs.newton_step(column_terms, row_terms)
        )
        return self._search_line(
            columns,
            rows,
            columns.selectExpr("sum(w * w)", "sum(w * d)", "sum(d * d)").first(),
        )

    def _renew_block(self) -> bool:
        """Build the block preconditioner and return True if due. Non-quadratic losses rebuild at growing intervals."""
        self.next_block_in -= 1
        stalled = (
            self.block is None
            and self.columns.figures["g * u"] <= _MIN_IMPROVEMENT * self.loss_at_least
        )
        if self.next_block_in != 0 and not stalled:
            return False
        curvature = (
            f"double({_loss_term_at_step(self.loss.curvature, self.step)}) AS curvature"
        )
        self.block = _StiffBlock.of(
            self.a, self.rows.df.selectExpr("index", curvature), self.penalty
        )
        self.hubs = None
        self.blocks_made += 1
        self.next_block_in = -1 if self.loss.is_quadratic else 1 + self.blocks_made // 4
        return True

    def _predicted(self) -> DataFrame:
        """Return the rows with their predictions updated for the last step."""
        return self.rows.df.selectExpr(
            "index", "y", "length", f"{_loss_term_at_step('{p}', self.step)} AS p"
        )

    def _search_line(
        self,
        columns: DataFrame,
        rows: DataFrame,
        dot_products: tuple[float, float, float],
    ) -> DataFrame:
        """Find ``step`` by line search and update the weights, given the dot products w * w, w * d and d * d."""
        w_dot_w, w_dot_d, d_dot_d = dot_products

        def compute_penalty_slopes(steps: np.ndarray) -> np.ndarray:
            return 2 * self.penalty * (w_dot_d + steps * d_dot_d)

        steps = np.array(_LINE_SEARCH_STEPS)
        self.rows.advance(
            rows,
            loss=expr(f"sum({self.loss.value.format(p='p')})"),
            slopes=self._row_slopes(steps),
        )
        slopes = compute_penalty_slopes(steps) + self.rows.figures["slopes"]
        initial_slope = slopes[0]
        # Interpolation is accurate enough once the slope's zero is bracketed, unless the slope jumps across the bracket.
        for _ in range(_MAX_REFINEMENTS):
            k = np.searchsorted(slopes, 0).clip(1, len(steps) - 1)
            if slopes[-1] < 0:
                steps = steps[-1] * 16.0 ** np.arange(len(steps))
            elif (
                slopes[k] - slopes[k - 1] > 1.5 * abs(initial_slope)
                and initial_slope < 0
            ):
                steps = np.linspace(steps[k - 1], steps[k], len(steps))
            else:
                break
            slopes = (
                compute_penalty_slopes(steps)
                + self.rows.df.agg(self._row_slopes(steps)).first()[0]
            )
        self.step = float(np.interp(0.0, slopes, steps))
        # The loss is convex, so its tangent gives a lower bound.
        initial_loss = self.rows.figures["loss"] + self.penalty * w_dot_w
        self.loss_at_least = max(0.0, initial_loss + self.step * initial_slope)
        return columns.withColumn("w", expr(f"w + {sql_double(self.step)} * d"))

    def _row_slopes(self, steps: np.ndarray) -> Column:
        """Return an aggregate expression for the directional derivative of the row loss at each step size."""
        return array(
            *(
                expr(f"sum(q * {_loss_term_at_step(self.loss.slope, step)})")
                for step in steps
            )
        )

    def _direction_products(self) -> tuple[float, float, float]:
        """Derive the dot products for ``_search_line`` from the stored ones, as the direction is momentum * d - u."""
        dots = self.columns.figures
        momentum = self.momentum
        w_dot_d = momentum * dots["w * d"] - dots["w * u"]
        d_dot_d = (
            momentum**2 * dots["d * d"] - 2 * momentum * dots["d * u"] + dots["u * u"]
        )
        return dots["w * w"], w_dot_d, d_dot_d

    def _derivatives(self) -> DataFrame:
        """Compute the ``slope`` and ``curvature`` of the row loss for each column after the step.

        A very long row makes the loss stiff in one direction only. At full weight it would inflate the curvature of
        all its columns and slow their convergence, so its curvature is down-weighted.
        """
        discount = f"pow(least({sql_double(self.long_row)} / length, 1), 2)"
        row_derivatives = self.rows.df.selectExpr(
            "index",
            f"{_loss_term_at_step(self.loss.slope, self.step)} AS slope",
            f"{_loss_term_at_step(self.loss.curvature, self.step)} * {discount} AS curvature",
        )
        return self.a.backward.gather(
            row_derivatives, slope="a * slope", curvature="a * a * curvature"
        )

    def _with_derivatives(self, columns: DataFrame) -> DataFrame:
        """Join the columns to their derivatives after the step. Constant curvature is not recomputed."""
        derivatives = (
            self._derivatives().drop("curvature")
            if self.loss.is_quadratic
            else self._derivatives()
        )
        return join_vectors(columns.drop(*derivatives.columns[1:]), derivatives)

    def _with_gradient(self, columns: DataFrame) -> DataFrame:
        """Compute the gradient ``g`` and preconditioned gradient ``u`` from the updated weights and derivatives."""
        stiffness = sql_double(2 * self.penalty)
        gradient = f"(slope + {stiffness} * w)"
        scaled = f"{gradient} / (curvature + {stiffness})"
        return columns.selectExpr(
            "index",
            "w",
            "d",
            "g AS last_g",
            "curvature",
            f"{gradient} AS g",
            f"{scaled} AS u",
        )
