"""Read, write and parse text files of integers and matrix triples. Parsers accept batch and streaming DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    raise_error,
    when,
)

from tallygrid.functions import parsing
from tallygrid.functions.barrier import pushdown_barrier
from tallygrid.functions.partitions import row_index_in_partition
from tallygrid.sources.versioned import SUCCESS_MARKER_OPTIONS

IS_VALID = f"status = '{parsing.OK}'"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column. ``path`` may be a file, a folder or a glob."""
    return spark.read.text(path).toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new folder of text files that round-trips through ``read_lines``."""
    # The reader strips one byte order mark at the start of a file, so double it if the first line begins with one.
    line = col("line")
    is_first_line = row_index_in_partition() == 0
    escaped = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )
    lines.select(escaped.otherwise(line)).write.options(
        maxRecordsPerFile=0, **SUCCESS_MARKER_OPTIONS
    ).text(path)


def parse_integer_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add each line's ``status`` (ok, blank, out_of_range or malformed) and its integer ``val``, null unless ok.

    With ``strict``, the first line that is not ok fails the job.
    """
    line, val = col("line"), col("val")
    parsed = lines.withColumn("val", pushdown_barrier(parsing.parse_integer(line)))
    parsed = parsed.select(
        *lines.columns, parsing.integer_status(line, val).alias("status"), val
    )
    return _fail_unless_valid(parsed) if strict else parsed


def parse_triple_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add each line's ``status`` (ok, bad_index or malformed) and its ``i``, ``j`` and ``v``, null if malformed.

    Tokens are separated by single spaces, and any after the third are ignored. With ``strict``, the first line that
    is not ok fails the job.
    """
    triple = col("_triple")
    is_well_formed = col("status") != parsing.MALFORMED
    parsed = (
        lines.withColumn("_triple", pushdown_barrier(parsing.parse_triple(col("line"))))
        .withColumn("status", parsing.triple_status(triple))
        .select(
            *lines.columns,
            "status",
            *(when(is_well_formed, triple[name]).alias(name) for name in "ijv"),
        )
    )
    return _fail_unless_valid(parsed) if strict else parsed


def _fail_unless_valid(parsed: DataFrame) -> DataFrame:
    error = raise_error(format_string('invalid line (%s): "%s"', "status", "line"))
    return parsed.where(when(expr(IS_VALID), True).otherwise(error))
