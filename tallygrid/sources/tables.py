"""The input tables: one Parquet file or folder per table, named ``<table>.parquet``, with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "number_lines": "file_name string, line_no bigint, line string",
    "triple_lines": "file_name string, line_no bigint, line string",
    "numbers": "num_id bigint, series_id bigint, grp string, val bigint, ts timestamp, loaded_at timestamp",
    "splitters": "splitter_id bigint, cut bigint",
    "points": "point_id bigint, set_id bigint, val bigint, coords array<bigint>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "matrix_cells": "i bigint, j bigint, a bigint",
    "vector_entries": "j bigint, v bigint",
    "vector_batch": "vec_name string, j bigint, v bigint",
    "cell_changes": "change_id bigint, i bigint, j bigint, op string, a bigint, changed_at timestamp",
    "row_targets": "i bigint, b bigint, outcome int",
}

POINT_DIMENSIONS = 6
EMBEDDING_DIMENSIONS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
