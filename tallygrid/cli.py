"""Exact statistics, sorting and matrix products on Spark, from input paths to output paths."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrid.jobs import text_files
from tallygrid.queries.catalog import get_all_queries, writes_tables
from tallygrid.session import create_session
from tallygrid.sources.tables import read_table
from tallygrid.streaming.inputs import stream_lines, stream_parquet
from tallygrid.streaming.job import StreamJob
from tallygrid.streaming.products import ChangeDataProduct, IncrementalProduct
from tallygrid.streaming.routing import DistinctValueWriter, RangePartitioner
from tallygrid.streaming.statistics import (
    HourlyStatistics,
    NumberFileStatistics,
    SeriesStatistics,
)

FILE_JOBS = {
    "mean": text_files.mean,
    "distinct-count": text_files.distinct_count,
    "max-distance": text_files.max_distance,
    "sort": text_files.sort,
    "matrix-vector": text_files.matrix_vector,
    "load-integers": text_files.load_integers,
    "load-triples": text_files.load_triples,
    "split-triples": text_files.split_triple_files,
}
TEXT_STREAMS = {
    "number-files": NumberFileStatistics,
    "matrix-vector": IncrementalProduct,
}
RECORD_STREAMS = {
    "series-stats": SeriesStatistics,
    "hourly-profile": HourlyStatistics,
    "new-values": DistinctValueWriter,
}
STREAMS_WITH_TABLES = ("range-partition", "product-refresh")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(
        SparkSession.getActiveSession()
        or create_session(f"tallygrid {arguments.command}"),
        arguments,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in FILE_JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.add_argument("input", help="a text file, a folder of them, or a glob")
        subparser.add_argument("output", help="a new folder for the Parquet result")
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on an invalid line instead of counting it",
        )
        subparser.set_defaults(run=_run_file_job)

    queries = get_all_queries()
    subparser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a folder of Parquet tables.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}: {_get_doc_summary(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    subparser.add_argument("tables", help="the folder that holds <table>.parquet")
    subparser.add_argument("output", help="a new folder for the Parquet result")
    subparser.add_argument(
        "--folder",
        help="where to keep the tables that the query writes, such as a model or state",
    )
    subparser.set_defaults(run=_run_query)

    subparser = subparsers.add_parser(
        "stream",
        help="Keep a result current while files arrive; resumes where it stopped.",
    )
    subparser.add_argument(
        "name", choices=[*TEXT_STREAMS, *RECORD_STREAMS, *STREAMS_WITH_TABLES]
    )
    subparser.add_argument(
        "input",
        help="the folder in which text files, or Parquet files of records, arrive",
    )
    subparser.add_argument(
        "folder", help="the folder for the job's checkpoint and tables"
    )
    subparser.add_argument(
        "--interval",
        help="look for new files this often, say '1 minute'; default: catch up and stop",
    )
    subparser.add_argument(
        "--tables",
        help="the folder with the splitters, or the matrix and vector, to start from",
    )
    subparser.set_defaults(run=_run_stream)
    return parser


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _run_file_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    output = FILE_JOBS[arguments.command](
        spark, arguments.input, arguments.output, arguments.strict
    )
    print(
        json.dumps(
            output.first().asDict()
            if isinstance(output, DataFrame)
            else output.line_counts()
        )
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = get_all_queries()[arguments.name]
    if arguments.folder and not writes_tables(query):
        raise SystemExit(f"{arguments.name} keeps no tables, so it takes no --folder")
    options = {"folder": arguments.folder} if arguments.folder else {}
    query(spark, arguments.tables, **options).write.parquet(arguments.output)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, stream_df = _open_stream(spark, arguments)
    job.start(stream_df, arguments.interval).awaitTermination()
    job.result().show(truncate=False)


def _open_stream(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    name = arguments.name
    job_dir = arguments.folder
    tables_dir = arguments.tables
    if name in TEXT_STREAMS:
        return TEXT_STREAMS[name](spark, job_dir), stream_lines(spark, arguments.input)
    if name in RECORD_STREAMS:
        return RECORD_STREAMS[name](spark, job_dir), stream_parquet(
            spark, arguments.input, "numbers"
        )
    if not tables_dir:
        raise SystemExit(f"{name} needs --tables")
    if name == "range-partition":
        job = RangePartitioner(
            spark, job_dir, read_table(spark, tables_dir, "splitters")
        )
        return job, stream_parquet(spark, arguments.input, "numbers")
    job = ChangeDataProduct(spark, job_dir)
    job.initialize(
        read_table(spark, tables_dir, "matrix_cells"),
        read_table(spark, tables_dir, "vector_entries"),
    )
    return job, stream_parquet(spark, arguments.input, "cell_changes")
