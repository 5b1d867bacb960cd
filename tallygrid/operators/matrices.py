"""Sparse integer matrices and vectors in coordinate (COO) format.

A matrix is a table of cells ``(i, j, a)`` and a vector is a table of entries ``(j, v)``. Throughout the library,
rows containing nulls are ignored, duplicate coordinates are summed, and missing coordinates are treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tallygrid.functions.exact import to_bigint, to_wide_decimal
from tallygrid.functions.parsing import VECTOR_ROW
from tallygrid.functions.predicates import all_not_null
from tallygrid.operators.order_statistics import value_ranks
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.ranges import Ranges
from tallygrid.plans.scans import apply_ordered_scan, exclusive_prefix_sum
from tallygrid.plans.workspace import checkpoint, checkpoint_counted


def select_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and drop rows with a null in any of them."""
    return df.select(*columns).where(all_not_null(*columns))


def drop_null_cells(matrix: DataFrame) -> DataFrame:
    """Drop cells with a null index or value."""
    return select_non_null(matrix, ["i", "j", "a"])


def sum_duplicate_cells(matrix: DataFrame) -> DataFrame:
    """Return one cell per coordinate, with the exact sum of its values as a wide decimal."""
    return (
        drop_null_cells(matrix)
        .groupBy("i", "j")
        .agg(F.sum(to_wide_decimal("a")).alias("a"))
    )


def nonzero_cells(matrix: DataFrame) -> DataFrame:
    """Sum duplicate cells, then drop explicit zeros and cells that sum to zero."""
    return sum_duplicate_cells(matrix).where("a != 0")


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap the row and column indices of the matrix."""
    return matrix.selectExpr("j AS i", "i AS j", "a")


def split_triples(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid triples ``(i, j, v)`` into the matrix and the vector, which is stored as row -1."""
    return triples.where("i >= 0").selectExpr("i", "j", "v AS a"), triples.where(
        f"i = {VECTOR_ROW}"
    ).select("j", "v")


def shape(triples: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_cols`` (largest index plus 1) and the counts of matrix cells and vector entries."""
    return triples.agg(
        to_bigint(to_wide_decimal(F.max("i")) + 1, "row count").alias("n_rows"),
        to_bigint(to_wide_decimal(F.max("j")) + 1, "column count").alias("n_cols"),
        count_if(col("i") >= 0).alias("n_cells"),
        count_if(col("i") == VECTOR_ROW).alias("n_entries"),
    )


def norms(matrix: DataFrame) -> DataFrame:
    """Return ``n_nonzero``, the exact absolute ``max_row_sum`` and ``max_column_sum``, and the ``frobenius`` norm.

    Product entries are bounded by ``max_row_sum`` times the vector's largest magnitude, which allows an upfront overflow check.
    """
    magnitudes = nonzero_cells(matrix).selectExpr(
        "abs(a) AS size", "stack(2, true, i, false, j) AS (is_row, index)"
    )
    axis_totals = magnitudes.groupBy("is_row", "index").agg(
        count("*").alias("n"),
        F.sum("size").alias("total"),
        F.sum(F.pow("size", 2)).alias("squares"),
    )
    return axis_totals.selectExpr(
        "coalesce(sum(n) FILTER (WHERE is_row), 0) AS n_nonzero",
        "coalesce(max(total) FILTER (WHERE is_row), 0) AS max_row_sum",
        "coalesce(max(total) FILTER (WHERE NOT is_row), 0) AS max_column_sum",
        "coalesce(sqrt(sum(squares) FILTER (WHERE is_row)), 0) AS frobenius",
    )


def audit_inputs(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Return one row ``(fault, i, j, n)`` per data quality issue that a product would silently sum or treat as 0.

    Fault types are ``repeated_cell``, ``repeated_entry``, ``missing_entry`` (a column with cells but no entry) and
    ``unused_entry`` (the reverse). ``n`` is the number of affected input rows; ``i`` is set only for duplicate cells.
    """
    cells = drop_null_cells(matrix)
    entries = select_non_null(vector, ["j", "v"])
    duplicate_cells = cells.groupBy("i", "j").agg(count("*").alias("n")).where("n > 1")
    column_counts = (
        cells.selectExpr("j", "true AS is_cell")
        .unionByName(entries.selectExpr("j", "false AS is_cell"))
        .groupBy("j")
        .agg(
            expr("count_if(is_cell) AS n_cells"),
            expr("count_if(NOT is_cell) AS n_entries"),
        )
    )
    faults_expr = """stack(3,
        'repeated_entry', IF(n_entries > 1, n_entries, 0),
        'missing_entry', IF(n_entries = 0, n_cells, 0),
        'unused_entry', IF(n_cells = 0, n_entries, 0)) AS (fault, n)"""
    column_faults = column_counts.selectExpr("j", faults_expr).where("n > 0")
    return duplicate_cells.selectExpr("'repeated_cell' AS fault", "*").unionByName(
        column_faults, allowMissingColumns=True
    )


def compress_rows(matrix: DataFrame) -> DataFrame:
    """Return the non-zero cells in compressed sparse row (CSR) format, sorted by their row-major position ``pos``.

    ``row_no`` and ``col_no`` are consecutive indices of the non-empty rows and columns, and ``row_start`` is the
    ``pos`` of the first cell in the same row.
    """
    cells = checkpoint(
        nonzero_cells(matrix).withColumn("a", to_bigint("a", "cell amount")),
        columnar=True,
    )
    column_numbers, n_columns = checkpoint_counted(
        value_ranks(cells, "j").selectExpr("j", "code AS col_no")
    )
    indexed_cells = lookup_join(cells, column_numbers, ["j"], "left", n_columns)

    # A marker after each matrix row holds its length. Prefix sums over the markers give ``row_no`` and ``row_start``.
    markers = (
        cells.groupBy("i")
        .agg(count("*").alias("length"))
        .withColumn("is_marker", lit(1))
    )
    with_markers = indexed_cells.withColumn("is_marker", lit(0)).unionByName(
        markers, allowMissingColumns=True
    )
    with_markers, n_records = checkpoint_counted(with_markers, columnar=True)
    order = ["i", "is_marker", "j"]
    with_offsets = apply_ordered_scan(
        with_markers,
        order,
        ranges=Ranges.of_rows(with_markers, order, n_records),
        pos=exclusive_prefix_sum(1 - col("is_marker")),
        row_no=exclusive_prefix_sum("is_marker"),
        row_start=exclusive_prefix_sum("length"),
    )
    return with_offsets.where("is_marker = 0").select(
        "pos", "i", "j", "a", "row_no", "col_no", "row_start"
    )
