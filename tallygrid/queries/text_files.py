"""Queries over the raw text in ``number_lines`` and ``triple_lines``.

These tables are archives of text files. The file jobs take paths, so their queries restore the lines to files first.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallygrid import filesystem
from tallygrid.functions.parsing import VECTOR_ROW
from tallygrid.jobs import text_files as jobs
from tallygrid.operators import aggregates, inversions, matrices, ordering
from tallygrid.plans.workspace import create_scratch_dir
from tallygrid.queries.common_sql import PARSED_INTEGERS, PARSED_TRIPLES
from tallygrid.sources.tables import read_table
from tallygrid.sources.text import (
    IS_VALID,
    parse_integer_lines,
    parse_triple_lines,
    write_lines,
)


def restore_text_files(
    spark: SparkSession, data_dir: str, table: str, folder: str | None = None
) -> str:
    """Write an archive table verbatim to text files and return their path, reusing a completed export in ``folder``."""
    folder = folder or create_scratch_dir(spark, table)
    if success_markers := filesystem.glob_paths(spark, folder, f"{table}-*/_SUCCESS"):
        return success_markers[0].removesuffix("/_SUCCESS")
    output_path = f"{folder}/{table}-{uuid.uuid4().hex}"
    write_lines(read_table(spark, data_dir, table), output_path)
    return output_path


def _prepare_job_paths(
    spark: SparkSession, data_dir: str, table: str, folder: str | None
) -> tuple[str, str]:
    return (
        restore_text_files(spark, data_dir, table),
        f"{folder or create_scratch_dir(spark, 'job')}/output",
    )


def mean_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the mean of all integers in the number files, with the counts of valid and invalid lines."""
    return jobs.mean(
        spark, *_prepare_job_paths(spark, data_dir, "number_lines", folder)
    )


MEAN_OF_LINES_SQL = f"""WITH {PARSED_INTEGERS}
SELECT count(val) AS n, count(*) - count(val) AS n_invalid, sum(val)::DOUBLE / count(val) AS mean FROM parsed"""


def distinct_count_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the exact distinct count of the integers in the number files."""
    return jobs.distinct_count(
        spark, *_prepare_job_paths(spark, data_dir, "number_lines", folder)
    )


DISTINCT_COUNT_OF_LINES_SQL = f"""WITH {PARSED_INTEGERS}
SELECT count(val) AS n, count(*) - count(val) AS n_invalid, count(DISTINCT val) AS n_distinct FROM parsed"""


def max_distance_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the maximum distance between any two integers in the number files."""
    return jobs.max_distance(
        spark, *_prepare_job_paths(spark, data_dir, "number_lines", folder)
    )


MAX_DISTANCE_OF_LINES_SQL = f"""WITH {PARSED_INTEGERS}
SELECT count(val) AS n, count(*) - count(val) AS n_invalid, max(val) - min(val) AS max_dist FROM parsed"""


def matrix_vector_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the matrix-vector product of the triple files in row order and return the output table."""
    return jobs.matrix_vector(
        spark, *_prepare_job_paths(spark, data_dir, "triple_lines", folder)
    ).table


PRODUCT_OF_TRIPLES_SQL = f"""WITH {PARSED_TRIPLES},
entries AS (SELECT j, sum(v) AS x FROM triples WHERE i = -1 GROUP BY j)
SELECT i, sum(v * coalesce(x, 0))::BIGINT AS y FROM triples LEFT JOIN entries USING (j) WHERE i >= 0 GROUP BY i"""


def sample_sort_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the integers in the number files in ascending order and return them with their global positions."""
    return jobs.sort(
        spark, *_prepare_job_paths(spark, data_dir, "number_lines", folder)
    ).table


SORTED_LINES_SQL = f"""WITH {PARSED_INTEGERS}
SELECT row_number() OVER (ORDER BY val) - 1 AS pos, val FROM parsed WHERE val IS NOT NULL"""


def scan_integer_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the number files and return the union of the valid and quarantined rows."""
    load_result = jobs.load_integers(
        spark, *_prepare_job_paths(spark, data_dir, "number_lines", folder)
    )
    return load_result.valid.unionByName(load_result.quarantine)


INTEGER_LINE_STATUS_SQL = f"""WITH {PARSED_INTEGERS}
SELECT line,
       CASE WHEN val IS NOT NULL THEN 'ok' WHEN well_formed THEN 'out_of_range'
            WHEN line = '' THEN 'blank' ELSE 'malformed' END AS status,
       val
FROM parsed"""


def scan_matrix_triples(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the triple files and return the union of the valid and quarantined rows."""
    load_result = jobs.load_triples(
        spark, *_prepare_job_paths(spark, data_dir, "triple_lines", folder)
    )
    return load_result.valid.unionByName(load_result.quarantine)


TRIPLE_LINE_STATUS_SQL = f"""WITH {PARSED_TRIPLES},
whole AS (SELECT line, CASE WHEN list_count(t) = 3 THEN t END AS t FROM tokens)
SELECT line,
       CASE WHEN t IS NULL THEN 'malformed' WHEN t[1] < -1 OR t[2] < 0 THEN 'bad_index' ELSE 'ok' END AS status,
       t[1] AS i, t[2] AS j, t[3] AS v
FROM whole"""


def split_matrix_vector(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the triples into matrix and vector tables and return their union, tagged by ``kind``."""
    lines = read_table(spark, data_dir, "triple_lines")
    matrix, vector = jobs.split_matrix_vector(
        lines, folder or create_scratch_dir(spark, "split")
    )
    cells = matrix.selectExpr("'matrix' AS kind", "i", "j", "a AS v")
    return cells.unionByName(
        vector.selectExpr("'vector' AS kind", f"{VECTOR_ROW}L AS i", "j", "v")
    )


TRIPLE_KINDS_SQL = f"""WITH {PARSED_TRIPLES}
SELECT CASE WHEN i = -1 THEN 'vector' ELSE 'matrix' END AS kind, i, j, v FROM triples"""


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions of the matrix in the triple files, with the counts of cells and vector entries."""
    return matrices.shape(
        parse_triple_lines(read_table(spark, data_dir, "triple_lines")).where(IS_VALID)
    )


MATRIX_SHAPE_SQL = f"""WITH {PARSED_TRIPLES}
SELECT max(i) + 1 AS n_rows, max(j) + 1 AS n_cols,
       count(*) FILTER (i >= 0) AS n_cells, count(*) FILTER (i = -1) AS n_entries
FROM triples"""


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, distinct count and maximum distance for each number file."""
    parsed = parse_integer_lines(read_table(spark, data_dir, "number_lines"))
    return aggregates.profile(parsed, "val", ["file_name"]).withColumnRenamed(
        "n_null", "n_invalid"
    )


FILE_PROFILE_SQL = f"""WITH {PARSED_INTEGERS}
SELECT file_name, count(val) AS n, count(*) - count(val) AS n_invalid, sum(val)::DOUBLE / count(val) AS mean,
       count(DISTINCT val) AS n_distinct, max(val) - min(val) AS max_dist
FROM parsed GROUP BY file_name"""


def file_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sortedness of each number file by its descent count and maximum displacement from sorted order."""
    parsed = parse_integer_lines(read_table(spark, data_dir, "number_lines"))
    return ordering.measure_sortedness(parsed, "val", "line_no", ["file_name"])


FILE_ORDER_AUDIT_SQL = f"""WITH {PARSED_INTEGERS},
placed AS (
    SELECT file_name, val < lag(val) OVER given AS descends,
           row_number() OVER given - row_number() OVER (PARTITION BY file_name ORDER BY val, line_no) AS shift
    FROM parsed WHERE val IS NOT NULL WINDOW given AS (PARTITION BY file_name ORDER BY line_no))
SELECT file_name, count(*) AS n, count(*) FILTER (descends) AS n_descents, max(abs(shift)) AS max_shift
FROM placed GROUP BY file_name"""


def inversion_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of inversions (out-of-order pairs of lines) in each number file."""
    parsed = parse_integer_lines(read_table(spark, data_dir, "number_lines"))
    return inversions.inversion_count(parsed, "val", "line_no", ["file_name"])


INVERSION_COUNT_SQL = f"""WITH {PARSED_INTEGERS}, valid AS (FROM parsed WHERE val IS NOT NULL)
SELECT file_name, count(DISTINCT a.line_no) AS n, (count(*) FILTER (a.val > b.val))::DECIMAL(38, 0) AS n_inversions
FROM valid AS a JOIN valid AS b USING (file_name) WHERE a.line_no <= b.line_no GROUP BY file_name"""
