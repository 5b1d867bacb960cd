"""Test each catalog query against reference SQL or a brute-force check on typical, edge-case, single-row and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallygrid.queries import (
    aggregates,
    distances,
    estimates,
    matrices,
    ordering,
    streams,
    text_files,
)
from tallygrid.queries.catalog import get_all_queries
from tests import expectations
from tests.helpers import assert_same_table, physical_plan, run_sql

QUERIES = get_all_queries()

REFERENCE_SQL = {
    text_files.mean_job: text_files.MEAN_OF_LINES_SQL,
    text_files.distinct_count_job: text_files.DISTINCT_COUNT_OF_LINES_SQL,
    text_files.max_distance_job: text_files.MAX_DISTANCE_OF_LINES_SQL,
    text_files.matrix_vector_job: text_files.PRODUCT_OF_TRIPLES_SQL,
    text_files.sample_sort_job: text_files.SORTED_LINES_SQL,
    text_files.scan_integer_lines: text_files.INTEGER_LINE_STATUS_SQL,
    text_files.scan_matrix_triples: text_files.TRIPLE_LINE_STATUS_SQL,
    text_files.split_matrix_vector: text_files.TRIPLE_KINDS_SQL,
    text_files.matrix_shape: text_files.MATRIX_SHAPE_SQL,
    text_files.file_profile: text_files.FILE_PROFILE_SQL,
    text_files.file_order_audit: text_files.FILE_ORDER_AUDIT_SQL,
    text_files.inversion_count: text_files.INVERSION_COUNT_SQL,
    aggregates.row_count: aggregates.ROW_COUNT_SQL,
    aggregates.mean: aggregates.MEAN_SQL,
    aggregates.keyed_sum: aggregates.KEYED_SUM_SQL,
    aggregates.keyed_max: aggregates.KEYED_MAX_SQL,
    aggregates.keyed_mean: aggregates.KEYED_MEAN_SQL,
    aggregates.mean_from_partials: aggregates.MEAN_FROM_PARTIALS_SQL,
    aggregates.distinct_count: aggregates.DISTINCT_COUNT_SQL,
    aggregates.keyed_distinct_count: aggregates.KEYED_DISTINCT_COUNT_SQL,
    aggregates.distinct_per_group: aggregates.DISTINCT_PER_GROUP_SQL,
    aggregates.dedup_by_key: aggregates.VALUE_OWNERS_SQL,
    aggregates.distinct_count_by_owner: aggregates.DISTINCT_COUNT_BY_OWNER_SQL,
    aggregates.cumulative_distinct: aggregates.CUMULATIVE_DISTINCT_SQL,
    aggregates.group_overlap: aggregates.GROUP_OVERLAP_SQL,
    ordering.sample_sort: ordering.SORTED_VALUES_SQL,
    ordering.row_index: ordering.ROW_INDEX_SQL,
    ordering.assign_blocks: ordering.ASSIGN_BLOCKS_SQL,
    ordering.rank_within_group: ordering.RANK_WITHIN_GROUP_SQL,
    ordering.running_total: ordering.RUNNING_TOTAL_SQL,
    ordering.moving_mean: ordering.MOVING_MEAN_SQL,
    ordering.write_ordered: ordering.ORDERED_RECORDS_SQL,
    ordering.sorted_merge: ordering.SORTED_MERGE_SQL,
    ordering.range_bucketize: ordering.RANGE_BUCKETS_SQL,
    ordering.keyed_count: ordering.GROUP_HISTOGRAM_SQL,
    ordering.prefix_offsets: ordering.PREFIX_OFFSETS_SQL,
    ordering.value_ranks: ordering.VALUE_RANKS_SQL,
    ordering.exact_percentiles: ordering.EXACT_PERCENTILES_SQL,
    ordering.series_quartiles: ordering.SERIES_QUARTILES_SQL,
    ordering.trimmed_mean: ordering.TRIMMED_MEAN_SQL,
    ordering.equal_depth_buckets: ordering.EQUAL_DEPTH_BUCKETS_SQL,
    ordering.distribution_drift: ordering.DISTRIBUTION_DRIFT_SQL,
    distances.max_pairwise_distance: distances.MAX_DISTANCE_SQL,
    distances.group_diameter: distances.GROUP_DIAMETER_SQL,
    distances.cross_group_max_distance: distances.CROSS_GROUP_MAX_DISTANCE_SQL,
    distances.pairwise_distances: distances.PAIRWISE_DISTANCES_SQL,
    distances.nearest_farthest_distance: distances.NEAREST_FARTHEST_DISTANCE_SQL,
    distances.neighbour_counts: distances.NEIGHBOUR_COUNTS_SQL,
    distances.id_gaps: distances.ID_GAPS_SQL,
    distances.mean_pairwise_distance: distances.MEAN_PAIRWISE_DISTANCE_SQL,
    distances.distance_histogram: distances.DISTANCE_HISTOGRAM_SQL,
    distances.max_pairwise_distance_blocked: distances.MAX_VECTOR_DISTANCE_SQL,
    distances.farthest_pair: distances.FARTHEST_PAIR_SQL,
    distances.set_diameters: distances.SET_DIAMETERS_SQL,
    distances.nearest_neighbour: distances.NEAREST_NEIGHBOUR_SQL,
    matrices.matvec: matrices.MATVEC_SQL,
    matrices.scale_columns: matrices.SCALE_COLUMNS_SQL,
    matrices.matvec_blocked: matrices.BLOCKED_MATVEC_SQL,
    matrices.transposed_matvec: matrices.TRANSPOSED_MATVEC_SQL,
    matrices.batch_matvec: matrices.BATCH_MATVEC_SQL,
    matrices.matrix_product: matrices.MATRIX_SQUARE_SQL,
    matrices.matvec_residuals: matrices.RESIDUAL_SUMMARY_SQL,
    matrices.matrix_norms: matrices.MATRIX_NORMS_SQL,
    matrices.matrix_input_audit: matrices.MATRIX_INPUT_AUDIT_SQL,
    matrices.matrix_compress: matrices.COMPRESSED_ROWS_SQL,
    matrices.matrix_upsert: matrices.EDITED_MATRIX_SQL,
    estimates.frequent_values: estimates.FREQUENT_VALUES_SQL,
    streams.stream_number_files: streams.NUMBER_FILE_STATISTICS_SQL,
    streams.stream_series_stats: streams.SERIES_STATISTICS_SQL,
    streams.stream_hourly_profile: streams.HOURLY_PROFILE_SQL,
    streams.stream_range_partition: streams.RANGE_EXTENTS_SQL,
    streams.stream_matvec: text_files.PRODUCT_OF_TRIPLES_SQL,
    streams.stream_matvec_refresh: streams.EDITED_PRODUCT_SQL,
}


@pytest.fixture(scope="module")
def runs(request, spark, table_folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle on tables this small."""

    def run_query(name: str, tables: str) -> tuple[str, pa.Table]:
        df = QUERIES[name](spark.newSession(), table_folders[tables])
        return physical_plan(df), df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "odd", "single", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(runs, table_folders, name, tables):
    plan, result = runs[name, tables].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if QUERIES[name] in REFERENCE_SQL:
        assert_same_table(
            result, run_sql(REFERENCE_SQL[QUERIES[name]], table_folders[tables])
        )
    else:
        getattr(expectations, name)(result, table_folders[tables])
