"""Exact products of sparse integer matrices and vectors. Terms may exceed 64 bits; a result that does fails the job.

Products are linear, so duplicate cells are multiplied individually, avoiding a shuffle to aggregate the matrix.
The vector is aggregated first, then broadcast if known to be small and joined with salting otherwise. Each term is
computed as a bigint if it fits and as two wide decimal limbs if not, so no prior pass over the matrix values is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    pmod,
    posexplode,
    raise_error,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tallygrid.functions.exact import (
    BIGINT_MAX,
    WIDE_DECIMAL,
    exact_mean,
    exact_sum,
    to_bigint,
    to_wide_decimal,
)
from tallygrid.operators.matrices import (
    drop_null_cells,
    select_non_null,
    nonzero_cells,
    transpose,
)
from tallygrid.plans.joins import KeyCensus, lookup_join
from tallygrid.plans.scans import apply_ordered_scan, group_aggregate
from tallygrid.plans.sizing import MAX_TASKS, compute_task_count
from tallygrid.plans.tiles import Tiling, tiled_join
from tallygrid.plans.workspace import (
    checkpoint,
    checkpoint_counted,
    checkpoint_with_metrics,
)

MAX_WINDOW_BLOCKS = 1_000_000

# Each band of adjacent output rows is aggregated in one task, since adjacent rows often join to the same arrays, which
# then compress well. Together, these two limits cap a band at 64**3 terms.
SHORT_ROW_CELLS = 64
BAND_ROWS = 64

# A task that chains aggregations without a shuffle holds several hash tables at once, so it gets fewer rows.
_TASK_SPLIT_FACTOR = 8

_INTEGER_LIMITS = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": 2**63}

_LIMB_BASE = 2**32

# A value is guaranteed to fit in 64 bits if the floating-point estimate of its magnitude is below this threshold.
_SAFE_BIGINT = 0.99 * BIGINT_MAX


def sum_duplicate_entries(vector: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one entry per index, with the exact sum of its values as a wide decimal."""
    return (
        select_non_null(vector, [*by, "j", "v"])
        .groupBy(*by, "j")
        .agg(F.sum(to_wide_decimal("v")).alias("v"))
    )


def product_terms(
    matrix: DataFrame,
    vector: DataFrame,
    how: str = "left",
    by: Sequence[str] = (),
    census: KeyCensus | None = None,
) -> DataFrame:
    """Return the product terms for ``sum_terms`` to aggregate; ``how="inner"`` drops columns with no vector entry.

    Each row has ``i``, ``j``, and either a 64-bit ``term`` or wide limbs representing ``high`` * 2**32 + ``low``.
    The ``by`` columns identify each vector in a batch and are passed through.
    """
    entries = sum_duplicate_entries(vector, by).select(*by, "j", *split_high_low("v"))
    entries, max_rows = checkpoint_counted(entries) if by else (entries, vector.count())
    joined = lookup_join(
        drop_null_cells(matrix), entries, ["j"], how, max_rows, census
    ).fillna(0, ["high", "low"])
    return joined.select(*by, "i", "j", *term_columns())


def split_high_low(value: str) -> list[Column]:
    """Split a wide integer into the bigint limbs ``high`` and ``low``."""
    return [
        expr(f"{value} div {_LIMB_BASE} AS high"),
        expr(f"bigint({value} % {_LIMB_BASE}) AS low"),
    ]


def term_columns() -> list[Column]:
    """Return the columns for the product of ``a`` and a value split by ``split_high_low``."""
    fits_bigint = expr(
        f"greatest(abs(double(a)), 1) * greatest(abs(double(high) * {_LIMB_BASE} + low), 1) < {_SAFE_BIGINT}"
    )
    term = when(fits_bigint, expr(f"bigint(a) * (high * {_LIMB_BASE} + low)"))
    limbs = (
        when(~fits_bigint, _raise_on_overflow(to_wide_decimal("a") * col(limb))).alias(
            limb
        )
        for limb in ("high", "low")
    )
    return [term.alias("term"), *limbs]


def sum_terms() -> Column:
    """Aggregate ``product_terms`` into an exact wide decimal sum, independent of row order."""
    high, low = (
        expr(f"sum({limb}) FILTER (WHERE term IS NULL)") for limb in ("high", "low")
    )
    with_wide_terms = _raise_on_overflow(
        zeroifnull(exact_sum("term")) + high * _LIMB_BASE + low
    )
    return when(count("high") == 0, exact_sum("term")).otherwise(with_wide_terms)


def sum_terms_as_double() -> Column:
    """Aggregate ``product_terms`` into a double, rounding only at the end. The sum may exceed 38 digits."""
    high, low = (
        expr(f"double(sum({limb}) FILTER (WHERE term IS NULL))")
        for limb in ("high", "low")
    )
    return when(F.abs(high) * _LIMB_BASE > 5e37, high * _LIMB_BASE + low).otherwise(
        sum_terms().cast("double")
    )


def _raise_on_overflow(value: Column) -> Column:
    return coalesce(
        value, raise_error("a product's intermediate result has more than 38 digits")
    )


def sum_terms_by_row(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``product_terms`` by row into product entries ``(i, y)``, with ``y`` as a wide decimal."""
    return terms.groupBy(*by, "i").agg(sum_terms().alias("y"))


def scale_columns(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Compute ``term`` = A[i, j] * x[j] for every coordinate whose column has a vector entry."""
    grouped_terms = product_terms(matrix, vector, "inner").groupBy("i", "j")
    return grouped_terms.agg(sum_terms().alias("term")).withColumn(
        "term", to_bigint("term", "term")
    )


def matvec(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Compute the matrix-vector product ``(i, y)``, with one row per non-empty matrix row."""
    return sum_terms_by_row(product_terms(matrix, vector)).withColumn(
        "y", to_bigint("y", "product entry")
    )


def transposed_matvec(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Compute the product ``(j, y)`` of the transposed matrix and the vector, with one row per non-empty column."""
    return matvec(transpose(matrix), vector).toDF("j", "y")


def batch_matvec(matrix: DataFrame, vectors: DataFrame, name_col: str) -> DataFrame:
    """Multiply by several named vectors in a single join and return the non-zero entries ``(<name_col>, i, y)``."""
    products = sum_terms_by_row(
        product_terms(matrix, vectors, "inner", [name_col]), [name_col]
    )
    return products.where("y != 0").withColumn("y", to_bigint("y", "product entry"))


def blocked_matvec(
    matrix: DataFrame, vector: DataFrame, blocks: int | None = None
) -> DataFrame:
    """Compute the product ``y`` along with each row's ``partial_sum`` for every column ``block`` it has cells in.

    Column j belongs to block j modulo ``blocks``, which defaults to the square root of the number of columns.
    """
    key_stats = None
    if blocks is None:
        key_stats = KeyCensus.take(drop_null_cells(matrix), ["j"])
        max_vector_index = (
            select_non_null(vector, ["j", "v"]).agg(F.max("j")).first()[0]
        )
        blocks = math.isqrt(max(key_stats.largest or 0, max_vector_index or 0, 0) + 1)
    grouped_terms = product_terms(matrix, vector, census=key_stats).groupBy(
        "i", pmod("j", blocks).alias("block")
    )
    partials = grouped_terms.agg(sum_terms().alias("partial_sum"))
    partials = partials.withColumn(
        "partial_sum", to_bigint("partial_sum", "partial sum")
    )
    # A row has at most one partial sum per block, so a window function is safe unless the block count is very large.
    if blocks <= MAX_WINDOW_BLOCKS:
        totals = partials.withColumn(
            "y", F.sum(to_wide_decimal("partial_sum")).over(Window.partitionBy("i"))
        )
    else:
        wide_partials = checkpoint(
            partials.withColumn("y", to_wide_decimal("partial_sum")), columnar=True
        )
        totals = apply_ordered_scan(
            wide_partials, ["block"], ["i"], y=group_aggregate(F.sum, "y")
        )
    return totals.withColumn("y", to_bigint("y", "product entry"))


def matmul(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices and return the non-zero cells ``(i, j, amount)``.

    Each cell (i, k) of ``left`` is joined to row k of ``right``, stored as arrays, and sent to the task for output row i.
    Terms are computed and summed there without a shuffle. Only heavy rows, which may have too many terms for one task,
    shuffle their terms by coordinate. Long columns of ``left`` and long rows of ``right`` are tiled for the join.
    """
    left_rows = _Rows.gather(left)
    right_rows = left_rows if right is left else _Rows.gather(right)
    # By the Cauchy-Schwarz inequality, no sum of terms exceeds the product of the two norms.
    sums_fit_bigint = left_rows.norm * right_rows.norm < _SAFE_BIGINT
    left_cells = left_rows.cells.selectExpr(
        "i", "j AS k", f"CAST(a AS {left_rows.a_type})"
    )
    right_arrays = right_rows.lists.selectExpr(
        "i AS k",
        f"CAST(j AS array<{right_rows.j_type}>)",
        f"CAST(a AS array<{right_rows.a_type}>) AS b",
    )
    tiling = Tiling.between(left_cells, right_rows.cells.selectExpr("i AS k"), ["k"])

    # An output row is heavy if it is long in ``left`` or joins to a long row of ``right``.
    high_fanout_cells = lookup_join(
        left_cells, right_rows.long.toDF("k"), ["k"], "left_semi", right_rows.n_long
    )
    heavy_rows, n_heavy = checkpoint_counted(
        high_fanout_cells.select("i").union(left_rows.long).distinct()
    )
    light_df, heavy_df = (
        tiled_join(subset, right_arrays, ["k"], tiling=tiling)
        for subset in _split_by_rows(left_cells, heavy_rows, n_heavy)
    )
    band = expr(f"i div {BAND_ROWS}")

    def multiply_and_sum(joined: DataFrame) -> DataFrame:
        factors = _explode_cells(joined, "b").select(
            "i", "j", "a", *split_high_low("b")
        )
        terms = factors.select(band.alias("band"), "i", "j", *term_columns())
        return terms.groupBy("band", "i", "j").agg(
            (F.sum("term") if sums_fit_bigint else sum_terms()).alias("amount")
        )

    light_by_band = light_df.repartition(
        min(MAX_TASKS, _TASK_SPLIT_FACTOR * tiling.tasks), band
    )
    product = (
        multiply_and_sum(light_by_band)
        .union(multiply_and_sum(heavy_df))
        .where("amount != 0")
    )
    column_index = col("j").cast(right_rows.cells.schema["j"].dataType)
    return product.select(
        "i", column_index, to_bigint("amount", "product cell").alias("amount")
    )


@dataclass(frozen=True)
class _Rows:
    """The non-zero cells of a matrix, stored in ``lists`` as a row index ``i`` with parallel arrays ``j`` and ``a``.

    A short row is one record, while ``long`` rows have one record per cell so they are never collected in a single task.
    ``norm`` is the Frobenius norm, or 1 if there are no cells. ``j_type`` and ``a_type`` are the narrowest types that
    hold all column indices and all values, respectively.
    """

    lists: DataFrame
    long: DataFrame
    n_long: int
    norm: float
    j_type: str
    a_type: str

    @classmethod
    def gather(cls, matrix: DataFrame) -> "_Rows":
        non_null_cells = drop_null_cells(matrix)
        is_long = col("count") > SHORT_ROW_CELLS
        row_lengths, counts = checkpoint_with_metrics(
            non_null_cells.groupBy("i").count(),
            cells=F.sum("count"),
            long=count_if(is_long),
        )
        long_row_ids = row_lengths.where(is_long).select("i")
        short_row_cells, long_row_cells = _split_by_rows(
            non_null_cells, long_row_ids, counts["long"]
        )
        # Partition by row so that one shuffle covers both summing duplicate cells and collecting them into arrays.
        short_row_cells = short_row_cells.repartition(
            compute_task_count(
                matrix.sparkSession, _TASK_SPLIT_FACTOR * (counts["cells"] or 0)
            ),
            "i",
        )

        cell, square = struct("j", "a"), F.pow("a", 2)
        short_rows = (
            nonzero_cells(short_row_cells)
            .groupBy("i")
            .agg(collect_list(cell), F.sum(square))
        )
        rows = short_rows.union(
            nonzero_cells(long_row_cells).select("i", array(cell), square)
        ).toDF("i", "cells", "squares")
        rows = rows.select("i", "cells.j", "cells.a", "squares")
        row_arrays, metrics = checkpoint_with_metrics(
            rows,
            columnar=True,
            squares=F.sum("squares"),
            j=_max_abs("j"),
            a=_max_abs("a"),
        )
        norm = math.sqrt(metrics["squares"] or 1)
        return cls(
            row_arrays,
            long_row_ids,
            counts["long"],
            norm,
            _narrowest_integer_type(metrics["j"]),
            _narrowest_integer_type(metrics["a"]),
        )

    @property
    def cells(self) -> DataFrame:
        """The matrix exploded to one record per cell ``(i, j, a)``."""
        return _explode_cells(self.lists, "a")


def _explode_cells(row_arrays: DataFrame, values_col: str) -> DataFrame:
    """Explode the index array ``j``, pairing each index with the corresponding element of ``values_col``."""
    other_cols = (name for name in row_arrays.columns if name != "j")
    cells = row_arrays.select(*other_cols, posexplode("j").alias("place", "j"))
    return cells.withColumn(values_col, get(values_col, "place")).drop("place")


def _split_by_rows(
    cells: DataFrame, row_ids: DataFrame, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split cells into ``(unmatched, matched)`` by whether their row index is in ``row_ids``."""
    return lookup_join(cells, row_ids, ["i"], "left_anti", n_rows), lookup_join(
        cells, row_ids, ["i"], "left_semi", n_rows
    )


def _max_abs(array_col: str) -> Column:
    """Aggregate an array column to its largest absolute element as a double, or 0 if there is none."""
    return zeroifnull(
        F.max(
            greatest(
                array_max(array_col).cast("double"),
                -array_min(array_col).cast("double"),
            )
        )
    )


def _narrowest_integer_type(magnitude: float) -> str:
    return next(
        (
            type_name
            for type_name, limit in _INTEGER_LIMITS.items()
            if magnitude < limit
        ),
        WIDE_DECIMAL,
    )


def summarize_residuals(
    matrix: DataFrame, vector: DataFrame, targets: DataFrame
) -> DataFrame:
    """Evaluate a vector as a solution of A x = b, given ``targets`` with one row ``(i, b)`` per equation.

    Returns the count ``n`` of residuals b - A x, their mean, root mean square and maximum absolute value, and
    ``worst_i``, the lowest row index with that maximum.
    """
    equations = select_non_null(targets, ["i", "b"]).join(
        sum_terms_by_row(product_terms(matrix, vector, "inner")), "i", "left"
    )
    residuals = equations.select(
        "i",
        to_bigint(to_wide_decimal("b") - zeroifnull("y"), "residual").alias("residual"),
    )
    # The absolute value can overflow a bigint, but its negation always fits.
    neg_abs_residual = expr("IF(residual > 0, -residual, residual)")
    return residuals.agg(
        count("*").alias("n"),
        exact_mean("residual").alias("mean_residual"),
        sqrt(avg(F.pow("residual", 2))).alias("rms_residual"),
        to_bigint(-to_wide_decimal(F.min(neg_abs_residual)), "residual").alias(
            "max_abs_residual"
        ),
        F.min(struct(neg_abs_residual, "i"))["i"].alias("worst_i"),
    )
