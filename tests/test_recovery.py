"""Tests that results are unchanged when executors lose all cached blocks and shuffle output mid-query."""

import pytest

from tallygrid.plans import workspace
from tallygrid.queries import distances, iterative, ordering
from tests import expectations
from tests.helpers import assert_same_table, run_sql


def simulate_executor_loss(spark) -> None:
    """Unregister the shuffle output and drop the cached blocks of the single local-mode executor."""
    env = spark.sparkContext._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def loss_after_every_checkpoint(spark, monkeypatch):
    original_remove_later = workspace._remove_later

    def remove_later_with_executor_loss(session, path):
        original_remove_later(session, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(workspace, "_remove_later", remove_later_with_executor_loss)


@pytest.mark.parametrize("name", ["pagerank", "matrix_components"])
def test_iterative_query_recovers_from_repeated_executor_loss(
    spark, table_folders, loss_after_every_checkpoint, name
):
    result_df = getattr(iterative, name)(spark, table_folders["odd"])
    getattr(expectations, name)(result_df.toArrow(), table_folders["odd"])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ordering.row_index, ordering.ROW_INDEX_SQL),
        (ordering.running_total, ordering.RUNNING_TOTAL_SQL),
        (distances.nearest_neighbour, distances.NEAREST_NEIGHBOUR_SQL),
    ],
    ids=["sort", "scan", "neighbours"],
)
def test_recomputing_lost_shuffle_output_returns_same_rows(
    spark, table_folders, loss_after_every_checkpoint, query, sql
):
    result_df = query(spark, table_folders["odd"])
    result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df.toArrow(), run_sql(sql, table_folders["odd"]))
