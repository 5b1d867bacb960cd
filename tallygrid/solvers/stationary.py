"""Methods that repeat the same matrix-vector step a fixed number of times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallygrid.operators.matrices import select_non_null
from tallygrid.plans.workspace import LoopState
from tallygrid.solvers.sparse import join_vectors, prepare_matrix, sql_double
from tallygrid.sources.versioned import SnapshotTable

# The vector is normalized only once per save. After this many products its squared norm still fits in a double.
ITERATIONS_PER_SAVE = 4


def power_iteration(
    matrix: DataFrame, progress_path: str, iterations: int = 10
) -> DataFrame:
    """Approximate the dominant eigenvector: start from all ones, then multiply and normalize ``iterations`` times.

    Returns the unit vector ``(i, z)`` over all indices of non-zero cells, or zeros if the product is the zero vector,
    and ``growth``, the factor by which the last product scaled its norm. Progress is saved at ``progress_path``, which
    must be used only for this matrix, and a later call resumes from it.
    """
    progress = SnapshotTable(
        matrix.sparkSession, progress_path, "index bigint, y double"
    )
    n_done = progress.latest_version() or 0
    if iterations < max(n_done, 1):
        raise ValueError(f"iterations must be at least {max(n_done, 1)}")
    with prepare_matrix(matrix) as a:
        indices = a.cache(
            a.cells.selectExpr("explode(array(i, j)) AS index").distinct()
        )
        while n_done < iterations:
            z = (
                _normalize(progress.read())[0]
                if n_done
                else indices.selectExpr("index", "1D AS z")
            )
            # Run the last product separately, so that it starts from a unit vector and its norm is the growth factor.
            n_steps = max(1, min(ITERATIONS_PER_SAVE, iterations - 1 - n_done))
            for _ in range(n_steps):
                z = a.forward.apply(z)
            n_done += n_steps
            progress.replace(
                join_vectors(indices, z, "left").selectExpr(
                    "index", "coalesce(z, 0) AS y"
                ),
                version=n_done,
            )
    z, growth = _normalize(progress.read())
    return z.selectExpr("index AS i", "z", f"{sql_double(growth)} AS growth")


def _normalize(vector: DataFrame) -> tuple[DataFrame, float]:
    norm = vector.selectExpr("coalesce(sqrt(sum(y * y)), 0)").first()[0]
    return vector.selectExpr("index", f"y / {sql_double(norm or 1)} AS z"), norm


def pagerank(
    matrix: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank scores ``(i, score)`` that sum to 1.

    Each non-zero cell is an edge from i to j with weight ``|a|``. A dangling node (one without outgoing edges)
    distributes its score evenly over all nodes.
    """
    with prepare_matrix(matrix) as a:
        endpoints = a.cells.selectExpr("stack(2, i, abs(a), j, 0D) AS (index, weight)")
        # Scores are scaled by n during the iterations, so that they can be initialized to 1 before n is known.
        initial_scores = endpoints.groupBy("index").agg(
            F.sum("weight").alias("outgoing"), lit(1.0).alias("score")
        )
        dangling_mass = expr("coalesce(sum(IF(outgoing = 0, score, 0)), 0)")
        state = LoopState(initial_scores, n=count("*"), stranded=dangling_mass)
        n = max(state.figures["n"], 1)
        for _ in range(iterations):
            contributions = state.df.where("outgoing > 0").selectExpr(
                "index", "score / outgoing AS share"
            )
            incoming = a.backward.gather(contributions, received="abs(a) * share")
            base_score = sql_double(
                1 - damping + damping * state.figures["stranded"] / n
            )
            scores = join_vectors(
                state.df.select("index", "outgoing"), incoming, "left"
            ).selectExpr(
                "index",
                "outgoing",
                f"{base_score} + {sql_double(damping)} * coalesce(received, 0) AS score",
            )
            state.advance(scores, stranded=dangling_mass)
    return state.df.selectExpr("index AS i", f"score / {n} AS score")


def solve_sirt(
    matrix: DataFrame, targets: DataFrame, iterations: int = 10
) -> DataFrame:
    """Approximate a solution ``(j, z)`` of A z = b with the simultaneous iterative reconstruction technique (SIRT).

    The equations are the rows with a non-zero cell and a target ``(i, b)``. Starting from 0, each iteration
    back-projects the residuals through the transpose, normalized by the absolute row and column sums.
    """
    with prepare_matrix(matrix) as a:
        row_sums = a.cells.groupBy(expr("i AS index")).agg(
            expr("sum(abs(a)) AS row_sum")
        )
        equations = a.cache(
            join_vectors(
                row_sums, select_non_null(targets, ["i", "b"]).toDF("index", "b")
            )
        )
        state = LoopState(
            a.backward.gather(equations, column_sum="abs(a)").selectExpr("*", "0D AS z")
        )
        for _ in range(iterations):
            predicted = a.forward.gather(state.df, predicted="a * z")
            residuals = join_vectors(equations, predicted).selectExpr(
                "index", "(b - predicted) / row_sum AS residual"
            )
            corrections = a.backward.gather(residuals, correction="a * residual")
            joined = join_vectors(state.df, corrections)
            state.advance(
                joined.selectExpr(
                    "index", "column_sum", "z + correction / column_sum AS z"
                )
            )
    return state.df.selectExpr("index AS j", "z")
