"""Test that every streaming job matches its batch result, even with incremental input and a mid-stream crash."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallygrid import cli
from tallygrid.functions.dates import SECONDS_PER_DAY
from tallygrid.queries import streams, text_files
from tallygrid.sources.tables import read_table
from tallygrid.streaming.first_arrivals import deduplicate_stream
from tallygrid.streaming.inputs import stream_lines, stream_parquet, stream_table
from tallygrid.streaming.job import StreamJob
from tallygrid.streaming.products import ChangeDataProduct, IncrementalProduct
from tallygrid.streaming.routing import DistinctValueWriter, RangePartitioner
from tallygrid.streaming.statistics import (
    HourlyStatistics,
    NumberFileStatistics,
    SeriesStatistics,
)
from tests import expectations, odd_tables
from tests.helpers import assert_same_table, rows, run_sql

NUM_BATCHES = 4

# Maps each job class to its source table and the reference SQL for its final result.
JOBS = {
    NumberFileStatistics: ("number_lines", streams.NUMBER_FILE_STATISTICS_SQL),
    SeriesStatistics: ("numbers", streams.SERIES_STATISTICS_SQL),
    HourlyStatistics: ("numbers", streams.HOURLY_PROFILE_SQL),
    DistinctValueWriter: ("numbers", None),
    RangePartitioner: ("numbers", streams.RANGE_EXTENTS_SQL),
    IncrementalProduct: ("triple_lines", text_files.PRODUCT_OF_TRIPLES_SQL),
    ChangeDataProduct: ("cell_changes", streams.EDITED_PRODUCT_SQL),
}


def create_job(kind: type[StreamJob], spark, folder: Path, tables: str) -> StreamJob:
    if kind is RangePartitioner:
        return RangePartitioner(
            spark, str(folder), read_table(spark, tables, "splitters")
        )
    if kind is ChangeDataProduct:
        job = ChangeDataProduct(spark, str(folder))
        job.initialize(
            read_table(spark, tables, "matrix_cells"),
            read_table(spark, tables, "vector_entries"),
        )
        return job
    return kind(spark, str(folder))


def write_input_batch(input_dir: Path, table_name: str, batch_index: int) -> None:
    """Write one input file with a modification time a month before the previous batch, to simulate a backfill."""
    records = odd_tables.build_tables()[table_name]
    records = random.Random(1).sample(records, len(records))[batch_index::NUM_BATCHES]
    if table_name.endswith("_lines"):
        (input_dir / f"{batch_index}.txt").write_text(
            "".join(f"{line}\n" for *_, line in records), encoding="utf-8-sig"
        )
    else:
        odd_tables.write_table(
            input_dir / f"{batch_index}.parquet", table_name, records
        )
    mtime = time.time() - batch_index * 30 * SECONDS_PER_DAY
    os.utime(next(input_dir.glob(f"{batch_index}.*")), (mtime, mtime))


def run_with_crash_recovery(
    kind: type[StreamJob], spark, folder: Path, tables: str
) -> StreamJob:
    """Crash after the second micro-batch is stored but before it is committed, then resume with a new job instance."""
    table_name = JOBS[kind][0]
    input_dir = folder / "inbox"
    input_dir.mkdir()
    if table_name.endswith("_lines"):
        stream = stream_lines(spark, str(input_dir), max_files=1)
    else:
        stream = stream_parquet(spark, str(input_dir), table_name, max_files=1)

    def store_and_crash(batch, version):
        kind.store(failing_job, batch, version)
        if version == 2:
            raise RuntimeError("simulated crash")

    failing_job = create_job(kind, spark, folder / "job", tables)
    failing_job.store = store_and_crash
    for batch_index in range(2):
        write_input_batch(input_dir, table_name, batch_index)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        failing_job.catch_up(stream)

    for batch_index in range(2, NUM_BATCHES):
        write_input_batch(input_dir, table_name, batch_index)
    resumed_job = create_job(kind, spark, folder / "job", tables)
    resumed_job.catch_up(stream)
    return resumed_job


@pytest.fixture(scope="module")
def finished(spark, table_folders, tmp_path_factory):
    """Map each job class to a future holding the recovered job. The jobs run concurrently to save time."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            kind: pool.submit(
                run_with_crash_recovery,
                kind,
                spark.newSession(),
                tmp_path_factory.mktemp("stream"),
                table_folders["odd"],
            )
            for kind in JOBS
        }


@pytest.mark.parametrize("kind", JOBS)
def test_job_processes_input_exactly_once_after_crash(finished, table_folders, kind):
    result = finished[kind].result().result().toArrow()
    if kind is DistinctValueWriter:
        expectations.stream_new_values(result, table_folders["odd"])
    else:
        assert_same_table(result, run_sql(JOBS[kind][1], table_folders["odd"]))


def test_late_records_are_stored_once(finished, table_folders):
    late_records_sql = """
    SELECT DISTINCT * FROM numbers WHERE val IS NOT NULL
    AND make_timestamp(epoch_us(loaded_at)) > date_trunc('hour', make_timestamp(epoch_us(ts))) + INTERVAL 2 HOUR"""
    assert rows(finished[HourlyStatistics].result().late_records.read()) == rows(
        run_sql(late_records_sql, table_folders["odd"])
    )


def test_invalid_changes_are_quarantined_once(finished):
    quarantine_df = finished[ChangeDataProduct].result().matrix.quarantine.read()
    assert quarantine_df.count() == quarantine_df.select("change_id").distinct().count()
    assert rows(quarantine_df.select("fault").distinct()) == [
        ("missing_amount",),
        ("missing_index",),
        ("unknown_op",),
    ]


def test_crash_between_table_writes_does_not_lose_change(
    spark, table_folders, tmp_path
):
    tables = table_folders["single"]

    def simulate_crash(*_):
        raise RuntimeError("simulated crash")

    failing_job = create_job(ChangeDataProduct, spark, tmp_path, tables)
    failing_job.product.accumulate = simulate_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        failing_job.catch_up(stream_table(spark, tables, "cell_changes"))
    assert (rows(failing_job.matrix.read()), rows(failing_job.result())) == (
        [(0, 1, 9, 0)],
        [(0, 6)],
    )
    resumed_job = create_job(ChangeDataProduct, spark, tmp_path, tables)
    assert rows(resumed_job.catch_up(stream_table(spark, tables, "cell_changes"))) == [
        (0, 27)
    ]


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(0, 50_000, 1, 2).selectExpr("7L AS val").write.parquet(
        str(tmp_path / "numbers.parquet")
    )
    deduplicated_df = deduplicate_stream(
        stream_table(spark, str(tmp_path), "numbers"), ["val"]
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    [state] = query.recentProgress[0].stateOperators
    assert (
        state.numRowsUpdated == 1
        and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_cli_stream_processes_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    input_dir.mkdir()
    for name, text in {"first.txt": "1\n5\n", "second.txt": "5\n9\nx\n"}.items():
        (input_dir / name).write_text(text)
        cli.main(["stream", "number-files", str(input_dir), folder])
    assert rows(NumberFileStatistics(spark, folder).result()) == [(4, 1, 5.0, 3, 8)]


@pytest.mark.parametrize(
    ("name", "kind"),
    [("range-partition", RangePartitioner), ("product-refresh", ChangeDataProduct)],
)
def test_cli_stream_with_additional_input_tables(
    spark, table_folders, tmp_path, name, kind
):
    tables, (table_name, sql) = table_folders["single"], JOBS[kind]
    cli.main(
        ["stream", name, f"{tables}/{table_name}.*", str(tmp_path), "--tables", tables]
    )
    assert_same_table(
        create_job(kind, spark, tmp_path, tables).result().toArrow(),
        run_sql(sql, tables),
    )
