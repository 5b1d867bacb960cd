"""Test the text file jobs, their CLI commands and the line parsers."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tallygrid import cli
from tallygrid.jobs import text_files
from tallygrid.sources.text import (
    parse_integer_lines,
    parse_triple_lines,
    read_lines,
    write_lines,
)
from tests.helpers import INT64_MAX, INT64_MIN, sort_rows, rows, table

# Sample inputs: a list of integers, a list to sort, and a dense matrix with a vector.
INTEGERS = "1 2 3 6 1 6 57 567 9 5 67 3 75 7 58 59 97 6 4 4 7 9 9 8 6 3 -8 -433 23 422 5 2 444 343 5 54 412".split()
UNSORTED = "2 3 4 5 6 7 8 9 10 12 14 15 16 13".split()
MATRIX = [[2, 3, 4, -1], [1, 5, 6, -2], [2, 3, 4, -4], [1, 5, 6, 0]]
VECTOR = [2, 3, 1, -1]


@pytest.fixture
def paths(tmp_path):
    """Provide a function that writes lines without a trailing newline and returns the input and output paths."""

    def write_input(lines: list[str]) -> tuple[str, str]:
        (tmp_path / "input.txt").write_text("\n".join(lines))
        return str(tmp_path / "input.txt"), str(tmp_path / "output")

    return write_input


def read_rows_in_file_order(folder: str) -> list[tuple]:
    files = sorted(Path(folder).glob("*.parquet"))
    return [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]


@pytest.mark.parametrize(
    ("command", "figure"),
    [
        ("mean", {"mean": 2348 / 37}),
        ("distinct-count", {"n_distinct": 24}),
        ("max-distance", {"max_dist": 1000}),
        ("sort", {}),
        ("load-integers", {}),
    ],
)
def test_cli_reports_metrics_and_invalid_line_count(
    spark, paths, capsys, command, figure
):
    cli.main([command, *paths(["value", *INTEGERS])])
    assert json.loads(capsys.readouterr().out) == {"n": 37, "n_invalid": 1, **figure}


def test_cli_writes_named_query_result(spark, table_folders, tmp_path):
    cli.main(
        ["query", "distinct_count", table_folders["single"], str(tmp_path / "output")]
    )
    assert read_rows_in_file_order(tmp_path / "output") == [(1,)]


def test_sort_writes_positions_in_file_order(spark, paths):
    source, output = paths(UNSORTED)
    text_files.sort(spark, source, output)
    assert read_rows_in_file_order(output) == list(
        enumerate(sorted(map(int, UNSORTED)))
    )


def test_sort_distributes_hot_key_across_files(spark, paths):
    source, output = paths(["5"] * 4000)
    text_files.sort(spark, source, output)
    assert read_rows_in_file_order(output) == [(pos, 5) for pos in range(4000)]
    assert (
        max(pq.read_metadata(file).num_rows for file in Path(output).glob("*.parquet"))
        < 800
    )


def test_matrix_vector_writes_product_in_row_order(spark, paths):
    triples = [
        f"{i} {j} {v}"
        for i, row in [*enumerate(MATRIX), (-1, VECTOR)]
        for j, v in enumerate(row)
    ]
    source, output = paths([*reversed(triples), "-2 0 1"])
    assert text_files.matrix_vector(spark, source, output).line_counts() == {
        "n": 20,
        "n_invalid": 1,
    }
    assert read_rows_in_file_order(output) == [(0, 18), (1, 25), (2, 21), (3, 23)]


@pytest.mark.parametrize("command", cli.FILE_JOBS)
def test_strict_job_fails_on_invalid_line_and_writes_nothing(spark, paths, command):
    source, output = paths(
        [
            (
                "0 0 1"
                if command in ("matrix-vector", "load-triples", "split-triples")
                else "1"
            ),
            "1.5",
        ]
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match=r'invalid line \(malformed\): "1.5"'
    ):
        cli.main([command, source, output, "--strict"])
    assert (
        not Path(output, "_SUCCESS").exists() and read_rows_in_file_order(output) == []
    )


def test_strict_split_accepts_only_valid_triples(spark, tmp_path):
    lines = table(spark, "line string", [("0 1 2",), ("-1 1 3",), ("0 -1 2",)])
    with pytest.raises(PySparkException, match="bad_index"):
        text_files.split_matrix_vector(lines, str(tmp_path), strict=True)
    matrix, vector = text_files.split_matrix_vector(
        lines.where("line != '0 -1 2'"), str(tmp_path), strict=True
    )
    assert (rows(matrix), rows(vector)) == ([(0, 1, 2)], [(1, 3)])


def test_job_does_not_overwrite_existing_output(spark, paths):
    source, output = paths(["1"])
    text_files.mean(spark, source, output)
    with pytest.raises(AnalysisException, match="already exists"):
        text_files.mean(spark, *paths(["2"]))
    assert read_rows_in_file_order(output) == [(1, 0, 1.0)]


def test_parsers_accept_full_int64_range_and_reject_overflow(spark):
    integers = [
        (f"{INT64_MAX}", "ok", INT64_MAX),
        (f"{INT64_MIN}", "ok", INT64_MIN),
        (f"+000{INT64_MAX}", "ok", INT64_MAX),
        (f"{INT64_MAX + 1}", "out_of_range", None),
        (f"{INT64_MIN - 1}", "out_of_range", None),
    ]
    lines = table(spark, "line string", (row[:1] for row in integers))
    assert rows(parse_integer_lines(lines)) == sort_rows(integers)

    triples = [
        (f"{INT64_MAX} {INT64_MAX} {INT64_MIN}", "ok", INT64_MAX, INT64_MAX, INT64_MIN),
        (f"-5 0 {INT64_MAX + 1}", "malformed", None, None, None),
    ]
    lines = table(spark, "line string", (row[:1] for row in triples))
    assert rows(parse_triple_lines(lines)) == sort_rows(triples)


def test_text_file_round_trip_preserves_lines(spark, tmp_path):
    # Synthetic lines that a text reader or writer might strip, escape or drop.
    lines = table(
        spark,
        "line string",
        [("\N{BYTE ORDER MARK}1",), ("\N{BYTE ORDER MARK}2",), (' "3",\t',), ("",)],
    )
    write_lines(lines.coalesce(1), str(tmp_path / "text"))
    assert rows(read_lines(spark, str(tmp_path / "text"))) == rows(lines)


def test_cli_splits_triples(spark, tmp_path, capsys):
    (tmp_path / "triples.txt").write_text("0 0 2\n1 0 3\n-1 0 5\nx\n")
    cli.main(["split-triples", str(tmp_path / "triples.txt"), str(tmp_path / "out")])
    assert json.loads(capsys.readouterr().out) == {"n_cells": 2, "n_entries": 1}
    assert rows(spark.read.parquet(str(tmp_path / "out" / "vector"))) == [(0, 5)]
