"""Test that table writes are atomic and idempotent, and that intermediate files are cleaned up."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallygrid import cli, filesystem
from tallygrid.jobs import sorted_table
from tallygrid.jobs.stored_matrix import StoredMatrix
from tallygrid.plans import workspace
from tallygrid.plans.skipping import build_key_filter
from tallygrid.queries.matrices import EDITED_MATRIX_SQL
from tallygrid.sources.tables import read_table
from tallygrid.sources.versioned import AppendTable, SnapshotTable, UpsertTable
from tests.helpers import physical_plan, rows, run_sql, table, values


def checkpoint_exists(checkpointed_df) -> bool:
    return Path(
        filesystem.get_checkpoint_dir(checkpointed_df).removeprefix("file:")
    ).exists()


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "odd [name] {1}"))
    snapshot_table.replace(values(spark, [1]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        snapshot_table.replace(
            spark.range(9).selectExpr("IF(id = 5, raise_error('broken'), id) AS val")
        )
    assert rows(snapshot_table.read()) == [(1,)]
    snapshot_table.replace(values(spark, [2]))
    assert rows(snapshot_table.read()) == [(2,)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "val bigint")
    assert rows(append_table.read()) == []
    for version in (1, 2, 2, 1):
        append_table.append(values(spark, [version]), version)
    assert rows(append_table.read()) == [(1,), (2,)]
    assert rows(append_table.read(before=2)) == [(1,)]


def test_compaction_of_appended_versions_enables_data_skipping(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "id bigint", key="id", fan_in=2)
    for version in (1, 2, 3, 4, 4):
        append_table.append(spark.range(version - 1, 8000, 4, 1), version)
    assert (
        rows(append_table.read()) == [(k,) for k in range(8000)]
        and append_table.read(before=4).count() == 6000
    )
    assert len({Path(file).parent for file in append_table.read().inputFiles()}) == 1
    filtered_df = append_table.read().where(
        build_key_filter(spark.range(1, 8000, 7990), "id")
    )
    assert sorted(filtered_df.collect()) == [(1,), (7991,)]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 3000


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    schema = "key bigint, val bigint"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=3)
    expected = {}
    for version, changes in enumerate(
        [{None: 1, 1: 1}, {None: 2, 2: 2}, {1: None}, {None: 4}, {None: 5, 3: 5}], 1
    ):
        upsert_table.upsert(table(spark, schema, changes.items()), version)
        expected |= changes
        assert dict(
            rows(upsert_table.read())
        ) == expected and upsert_table.read().count() == len(expected)
    assert rows(upsert_table.read(before=3)) == [(None, 2), (1, 1), (2, 2)]
    assert len({Path(file).parent for file in upsert_table.read().inputFiles()}) == 3


def test_sorted_table_files_are_globally_ordered_and_overwritten_on_rerun(
    spark, tmp_path
):
    sorted_table.write_ordered(values(spark, [99]), ["val"], str(tmp_path))
    sorted_table.write_ordered(
        values(spark, [*range(500, 0, -1), None]), ["val"], str(tmp_path)
    )
    values_per_file = [
        pq.read_table(tmp_path / file)["val"].to_pylist()
        for file in (tmp_path / "MANIFEST").read_text().split()
    ]
    assert len(values_per_file) > 1 and sum(values_per_file, []) == [
        None,
        *range(1, 501),
    ]
    assert rows(sorted_table.read_sorted_table(spark, str(tmp_path))) == [
        (None, 0),
        *((k, k) for k in range(1, 501)),
    ]


def test_merge_is_idempotent(spark, tmp_path):
    schema = "id bigint, val bigint"
    target_table = sorted_table.PositionedTable(
        spark, str(tmp_path), ["val", "id"], "id"
    )
    target_table.create(table(spark, schema, [(1, 30), (2, 10)]))
    batch_df = table(spark, schema, [(3, 20), (3, 20), (1, 30)])
    assert [target_table.merge(batch_df), target_table.merge(batch_df)] == [2, 0]
    assert rows(target_table.read().select("pos", "old_pos", "id")) == [
        (0, 0, 2),
        (1, None, 3),
        (2, None, 3),
        (3, 1, 1),
    ]


def read_stored_files(spark, root) -> list[list[dict]]:
    folder = Path(
        SnapshotTable(spark, str(root)).current_folder().removeprefix("file:")
    )
    return [
        pq.read_table(file).to_pylist() for file in sorted(folder.glob("*.parquet"))
    ]


def test_merge_shuffles_only_new_rows_and_preserves_sort_order(
    spark, tmp_path, monkeypatch
):
    def create_batch(start, end):
        return spark.range(start, end).selectExpr(
            "id", "IF(id % 3 = 0, NULL, id * 7919 % 1009) AS val"
        )

    def record_plan(self, df, buckets):
        plans.append(physical_plan(df))
        original_replace(self, df, buckets)

    root = tmp_path / "it's [odd] {1}"
    plans = []
    original_replace = SnapshotTable.replace_in_buckets
    target_table = sorted_table.PositionedTable(spark, str(root), ["val", "id"], "id")
    target_table.create(
        create_batch(0, 4000).union(spark.range(2000).selectExpr("-1L", "500L"))
    )
    monkeypatch.setattr(SnapshotTable, "replace_in_buckets", record_plan)
    for start in (4000, 4300):
        before = sum(read_stored_files(spark, root), [])
        assert target_table.merge(create_batch(start - 10, start + 300)) == 300
        after = sum(read_stored_files(spark, root), [])
        assert [row["pos"] for row in after] == list(range(len(before) + 300))
        assert after == sorted(
            after, key=lambda row: (row["val"] is not None, row["val"], row["id"])
        )
        existing_rows = [
            (row["old_pos"], row["id"]) for row in after if row["old_pos"] is not None
        ]
        assert existing_rows == [(row["pos"], row["id"]) for row in before]
        plan_above_scan, bucketed_scan, _ = plans.pop().partition("Bucketed: true")
        assert bucketed_scan and "Exchange" not in plan_above_scan
    assert not spark.catalog.listTables(pattern="tallygrid*")


@pytest.mark.parametrize("n_stored", [0, 800])
def test_merge_repartitions_table_when_range_would_be_oversized(
    spark, tmp_path, n_stored
):
    target_table = sorted_table.PositionedTable(spark, str(tmp_path), ["id"], "id")
    target_table.create(spark.range(n_stored))
    target_table.merge(spark.range(n_stored, 1600))
    rows_per_file = read_stored_files(spark, tmp_path)
    assert [(row["id"], row["pos"]) for row in sum(rows_per_file, [])] == [
        (k, k) for k in range(1600)
    ]
    assert max(map(len, rows_per_file)) <= 200


def test_stored_matrix_handles_overlapping_out_of_order_and_replayed_changes(
    spark, table_folders, tmp_path
):
    tables_dir = table_folders["odd"]
    changes_df = read_table(spark, tables_dir, "cell_changes")
    stored_matrix = StoredMatrix(spark, str(tmp_path))
    stored_matrix.initialize(read_table(spark, tables_dir, "matrix_cells"))
    for batch_df in (
        changes_df.where("change_id > 60"),
        changes_df.where("change_id < 80"),
        changes_df,
    ):
        stored_matrix.apply(batch_df)
    assert rows(stored_matrix.read()) == rows(run_sql(EDITED_MATRIX_SQL, tables_dir))
    invalid_changes_sql = """
    SELECT DISTINCT change_id FROM cell_changes
    WHERE (i + j IS NOT NULL AND (op = 'delete' OR op = 'set' AND a IS NOT NULL)) IS NOT TRUE"""
    assert rows(stored_matrix.quarantine.read().select("change_id")) == rows(
        run_sql(invalid_changes_sql, tables_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "write_ordered",
        "sorted_merge",
        "matrix_upsert",
        "stream_range_partition",
        "stream_number_files",
        "stream_matvec",
    ],
)
def test_query_rerun_in_same_folder_is_idempotent(spark, table_folders, tmp_path, name):
    outputs = [str(tmp_path / run) for run in ("first", "second")]
    for output in outputs:
        cli.main(
            [
                "query",
                name,
                table_folders["odd"],
                output,
                "--folder",
                str(tmp_path / "tables"),
            ]
        )
    first, second = (rows(spark.read.parquet(output)) for output in outputs)
    assert first and first == second


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = workspace.LoopState(spark.range(3))
    initial_df = state.df
    state.advance(initial_df.selectExpr("id + 1 AS id"))
    assert not checkpoint_exists(initial_df) and rows(state.df) == [(1,), (2,), (3,)]


def test_temporary_checkpoints_removes_only_checkpoints_created_in_scope(spark):
    before = workspace.checkpoint(spark.range(1))
    with workspace.temporary_checkpoints():
        inside = workspace.checkpoint(before)
    after = workspace.checkpoint(before)
    assert [checkpoint_exists(df) for df in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
