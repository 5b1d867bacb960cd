"""End-to-end batch jobs that read text files and write Parquet.

Each job reads the files at ``input_path``, validates every line and writes to ``output_path``, which must not exist.
Invalid lines are counted and excluded; with ``strict``, the first one fails the job and no result is written.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tallygrid.functions.exact import value_range, exact_mean
from tallygrid.operators.matrices import split_triples
from tallygrid.operators.products import matvec
from tallygrid.plans.ranges import Ranges, sort_with_position
from tallygrid.plans.workspace import checkpoint_with_metrics, temporary_checkpoints
from tallygrid.sources.parquet import write_parquet
from tallygrid.sources.text import (
    IS_VALID,
    parse_integer_lines,
    parse_triple_lines,
    read_lines,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """A job's output ``table`` and its counts of valid and invalid input lines."""

    table: DataFrame
    n_valid: int
    n_invalid: int

    def line_counts(self) -> dict[str, int]:
        """Return the valid and invalid line counts."""
        return {"n": self.n_valid, "n_invalid": self.n_invalid}


@dataclass(frozen=True)
class LoadedLines:
    """A typed table of ``valid`` lines and a ``quarantine`` table of invalid lines with their raw text and status."""

    valid: DataFrame
    quarantine: DataFrame

    def line_counts(self) -> dict[str, int]:
        """Return the valid and invalid line counts."""
        return {"n": self.valid.count(), "n_invalid": self.quarantine.count()}


def mean(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write and return ``(n, n_invalid, mean)`` for files with one integer per line."""
    return _write_summary(
        spark, input_path, output_path, strict, exact_mean("val").alias("mean")
    )


def distinct_count(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write and return ``(n, n_invalid, n_distinct)``, comparing integers by value rather than by text."""
    return _write_summary(
        spark,
        input_path,
        output_path,
        strict,
        expr("count(DISTINCT val) AS n_distinct"),
    )


def max_distance(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write and return ``(n, n_invalid, max_dist)``, the largest distance between any two integers."""
    return _write_summary(
        spark, input_path, output_path, strict, value_range("val").alias("max_dist")
    )


@temporary_checkpoints()
def sort(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> JobOutput:
    """Sort the integers in ascending order and write them with their positions as ``(pos, val)``."""
    parsed_df = parse_integer_lines(read_lines(spark, input_path), strict)
    # Use the line number as a tiebreaker so that a skewed value can span multiple range partitions.
    values_df, counts = _materialize_valid_lines(
        parsed_df.selectExpr(
            "status", "val", "monotonically_increasing_id() AS line_no"
        )
    )
    sorted_df = sort_with_position(
        values_df,
        ["val"],
        "pos",
        Ranges.of_rows(values_df, ["val", "line_no"], counts["n_valid"]),
    )
    return JobOutput(
        write_parquet(sorted_df.select("pos", "val"), output_path), **counts
    )


@temporary_checkpoints()
def matrix_vector(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> JobOutput:
    """Compute the matrix-vector product from files of triples and write it as ``(i, y)``, sorted by ``i``."""
    triples_df, counts = _materialize_valid_lines(
        parse_triple_lines(read_lines(spark, input_path), strict).drop("line")
    )
    return JobOutput(
        write_parquet(matvec(*split_triples(triples_df)).orderBy("i"), output_path),
        **counts,
    )


def load_integers(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> LoadedLines:
    """Load files of integers into ``output_path``/part=valid, routing invalid lines to part=quarantine."""
    return _write_parsed_lines(
        parse_integer_lines(read_lines(spark, input_path), strict), output_path
    )


def load_triples(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> LoadedLines:
    """Load files of triples into ``output_path``/part=valid, routing invalid lines to part=quarantine."""
    return _write_parsed_lines(
        parse_triple_lines(read_lines(spark, input_path), strict), output_path
    )


@temporary_checkpoints()
def split_matrix_vector(
    lines: DataFrame, output_path: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write the valid triples in ``lines`` to the tables ``output_path``/matrix and /vector, and return both."""
    matrix_df, vector_df = split_triples(
        _materialize_valid_lines(
            parse_triple_lines(lines, strict).select("status", "i", "j", "v")
        )[0]
    )
    return write_parquet(matrix_df, f"{output_path}/matrix"), write_parquet(
        vector_df, f"{output_path}/vector"
    )


def split_triple_files(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Split files of triples into the tables ``output_path``/matrix and /vector, and return their row counts."""
    matrix_df, vector_df = split_matrix_vector(
        read_lines(spark, input_path), output_path, strict
    )
    return matrix_df.agg(
        count("*").alias("n_cells"), lit(vector_df.count()).alias("n_entries")
    )


def _write_summary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool,
    agg_expr: Column,
) -> DataFrame:
    parsed_df = parse_integer_lines(read_lines(spark, input_path), strict)
    summary_df = parsed_df.agg(
        expr("count(val) AS n"), expr("count_if(val IS NULL) AS n_invalid"), agg_expr
    )
    return write_parquet(summary_df, output_path)


def _materialize_valid_lines(parsed_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint the input to avoid reparsing it on each pass, and return the valid rows and the line counts."""
    parsed_df, counts = checkpoint_with_metrics(
        parsed_df.withColumn("is_valid", expr(IS_VALID)).drop("status"),
        columnar=True,
        n_valid=expr("count_if(is_valid)"),
        n_invalid=expr("count_if(NOT is_valid)"),
    )
    logger.info("read %(n_valid)d valid and %(n_invalid)d invalid lines", counts)
    return parsed_df.where("is_valid").drop("is_valid"), counts


def _write_parsed_lines(parsed_df: DataFrame, output_path: str) -> LoadedLines:
    labeled_df = parsed_df.withColumn(
        "part", expr(f"IF({IS_VALID}, 'valid', 'quarantine')")
    )
    output_df = write_parquet(labeled_df, output_path, partition_by=["part"])
    return LoadedLines(
        *(
            output_df.where(f"part = '{part}'").drop("part")
            for part in ("valid", "quarantine")
        )
    )
