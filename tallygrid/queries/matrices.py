"""Products, data quality checks and updates of the sparse matrix in ``matrix_cells``."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs.stored_matrix import StoredMatrix
from tallygrid.operators import matrices, products, similarity
from tallygrid.plans.workspace import create_scratch_dir
from tallygrid.queries.common_sql import EDITED_CELLS, MERGED_CELLS, MERGED_ENTRIES
from tallygrid.sources.parquet import write_parquet
from tallygrid.sources.tables import read_table


def _read_matrix_and_vector(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "matrix_cells"), read_table(
        spark, data_dir, "vector_entries"
    )


def matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact matrix-vector product."""
    return products.matvec(*_read_matrix_and_vector(spark, data_dir))


MATVEC_SQL = f"""WITH {MERGED_CELLS}, {MERGED_ENTRIES}
SELECT i, sum(a * coalesce(v, 0))::BIGINT AS y FROM cells LEFT JOIN entries USING (j) GROUP BY i"""


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each matrix column by the corresponding vector entry."""
    return products.scale_columns(*_read_matrix_and_vector(spark, data_dir))


SCALE_COLUMNS_SQL = f"""WITH {MERGED_CELLS}, {MERGED_ENTRIES}
SELECT i, j, (a * v)::BIGINT AS term FROM cells JOIN entries USING (j)"""


def matvec_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix-vector product along with each row's partial sums per column block."""
    return products.blocked_matvec(*_read_matrix_and_vector(spark, data_dir))


BLOCKED_MATVEC_SQL = f"""WITH {MERGED_CELLS}, {MERGED_ENTRIES},
size AS (
    SELECT floor(sqrt(greatest(max(j), 0)::HUGEINT + 1))::BIGINT AS s
    FROM (SELECT j FROM cells UNION SELECT j FROM entries)),
partials AS (
    SELECT i, (j % s + s) % s AS block, sum(a * coalesce(v, 0)) AS partial_sum
    FROM (SELECT *, (FROM size) AS s FROM cells) LEFT JOIN entries USING (j) GROUP BY i, block)
SELECT i, block, partial_sum::BIGINT AS partial_sum, (sum(partial_sum) OVER (PARTITION BY i))::BIGINT AS y
FROM partials"""


def transposed_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact product of the transposed matrix and the vector."""
    return products.transposed_matvec(*_read_matrix_and_vector(spark, data_dir))


TRANSPOSED_MATVEC_SQL = f"""WITH {MERGED_CELLS}, {MERGED_ENTRIES}
SELECT cells.j, sum(a * coalesce(v, 0))::BIGINT AS y FROM cells LEFT JOIN entries ON i = entries.j GROUP BY cells.j"""


def batch_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the matrix by each named vector in ``vector_batch``."""
    vectors = read_table(spark, data_dir, "vector_batch")
    return products.batch_matvec(
        read_table(spark, data_dir, "matrix_cells"), vectors, "vec_name"
    )


BATCH_MATVEC_SQL = f"""WITH {MERGED_CELLS}
SELECT vec_name, i, sum(a * v)::BIGINT AS y FROM cells JOIN vector_batch USING (j)
WHERE vec_name IS NOT NULL GROUP BY vec_name, i HAVING y <> 0"""


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square the matrix, so that two successive matrix-vector products can be computed as one."""
    matrix = read_table(spark, data_dir, "matrix_cells")
    return products.matmul(matrix, matrix)


MATRIX_SQUARE_SQL = f"""WITH {MERGED_CELLS}
SELECT l.i, r.j, sum(l.a * r.a)::BIGINT AS amount FROM cells l JOIN cells r ON l.j = r.i
GROUP BY l.i, r.j HAVING amount <> 0"""


def matvec_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the residuals between the observed values in ``row_targets`` and the matrix-vector product."""
    return products.summarize_residuals(
        *_read_matrix_and_vector(spark, data_dir),
        read_table(spark, data_dir, "row_targets"),
    )


RESIDUAL_SUMMARY_SQL = f"""WITH {MERGED_CELLS}, {MERGED_ENTRIES},
product AS (SELECT i, sum(a * v) AS y FROM cells JOIN entries USING (j) GROUP BY i),
residuals AS (
    SELECT i, (b - coalesce(y, 0))::BIGINT AS r FROM row_targets LEFT JOIN product USING (i) WHERE b IS NOT NULL)
SELECT count(*) AS n, sum(r)::DOUBLE / count(*) AS mean_residual, sqrt(avg(r::DOUBLE * r)) AS rms_residual,
       max(abs(r)) AS max_abs_residual, first(i ORDER BY abs(r) DESC, i) AS worst_i
FROM residuals"""


def matrix_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's row-sum, column-sum and Frobenius norms, which bound the magnitude of its products."""
    return matrices.norms(read_table(spark, data_dir, "matrix_cells"))


MATRIX_NORMS_SQL = f"""WITH {MERGED_CELLS},
sums AS (
    SELECT a, sum(abs(a)) OVER (PARTITION BY i) AS of_row, sum(abs(a)) OVER (PARTITION BY j) AS of_column
    FROM cells WHERE a <> 0)
SELECT count(*) AS n_nonzero, coalesce(max(of_row), 0)::DECIMAL(38, 0) AS max_row_sum,
       coalesce(max(of_column), 0)::DECIMAL(38, 0) AS max_column_sum, sqrt(coalesce(sum(a::DOUBLE * a), 0)) AS frobenius
FROM sums"""


def matrix_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate coordinates, and column indices present in only the matrix or only the vector."""
    return matrices.audit_inputs(*_read_matrix_and_vector(spark, data_dir))


MATRIX_INPUT_AUDIT_SQL = """
WITH cells AS (FROM matrix_cells WHERE i IS NOT NULL AND j IS NOT NULL AND a IS NOT NULL),
entries AS (FROM vector_entries WHERE j IS NOT NULL AND v IS NOT NULL)
SELECT 'repeated_cell' AS fault, i, j, count(*) AS n FROM cells GROUP BY i, j HAVING n > 1
UNION ALL SELECT 'repeated_entry', NULL, j, count(*) AS n FROM entries GROUP BY j HAVING n > 1
UNION ALL SELECT 'missing_entry', NULL, j, count(*) FROM cells ANTI JOIN entries USING (j) GROUP BY j
UNION ALL SELECT 'unused_entry', NULL, j, count(*) FROM entries ANTI JOIN cells USING (j) GROUP BY j"""


def matrix_compress(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the matrix in compressed sparse row (CSR) form with contiguous indices, and return the stored table."""
    compressed = matrices.compress_rows(read_table(spark, data_dir, "matrix_cells"))
    return write_parquet(
        compressed, f"{folder or create_scratch_dir(spark, 'matrix')}/compressed"
    )


COMPRESSED_ROWS_SQL = f"""WITH {MERGED_CELLS}
SELECT row_number() OVER (ORDER BY i, j) - 1 AS pos, i, j, a::BIGINT AS a, dense_rank() OVER (ORDER BY i) - 1 AS row_no,
       dense_rank() OVER (ORDER BY j) - 1 AS col_no, rank() OVER (ORDER BY i) - 1 AS row_start
FROM cells WHERE a <> 0"""


def matrix_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the matrix, apply the upserts and deletes in ``cell_changes``, and return the result."""
    stored_matrix = StoredMatrix(spark, folder or create_scratch_dir(spark, "matrix"))
    stored_matrix.initialize(read_table(spark, data_dir, "matrix_cells"))
    stored_matrix.apply(read_table(spark, data_dir, "cell_changes"))
    return stored_matrix.read()


EDITED_MATRIX_SQL = f"WITH {EDITED_CELLS} SELECT i, j, a::BIGINT AS a, change_id FROM edited WHERE a IS NOT NULL"


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each matrix column, return the top five other columns by cosine similarity."""
    return similarity.find_similar_columns(read_table(spark, data_dir, "matrix_cells"))
