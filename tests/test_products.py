"""Tests for exact matrix products, covering broadcast and shuffle joins, and 64-bit and extended-precision arithmetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallygrid.operators import matrices, products, similarity
from tallygrid.operators.similarity import find_similar_columns
from tallygrid.queries import matrices as queries
from tallygrid.session import override_settings
from tests import brute_force
from tests.helpers import (
    INT64_MAX,
    INT64_MIN,
    NO_BROADCAST_CONFIG,
    assert_same_table,
    with_read_counter,
    partition_sizes,
    physical_plan,
    rows,
    run_sql,
    measure_shuffle,
    table,
)

MATRIX_SCHEMA = "i bigint, j bigint, a bigint"
VECTOR_SCHEMA = "j bigint, v bigint"
HASH_EXCHANGE_PREFIX = "Exchange hashpartitioning("


def test_matvec_treats_missing_entries_as_zero_and_sums_duplicates(spark, either_join):
    matrix = table(spark, MATRIX_SCHEMA, [(0, 0, 2), (0, 0, 3), (1, 1, 3), (2, 0, 0)])
    vector = table(spark, VECTOR_SCHEMA, [(0, 4), (0, 1), (7, 9)])
    assert rows(products.matvec(matrix, vector)) == [(0, 25), (1, 0), (2, 0)]


def test_matvec_allows_terms_exceeding_int64_that_cancel(spark):
    matrix = table(
        spark, MATRIX_SCHEMA, [(0, 0, INT64_MAX), (0, 1, INT64_MAX), (0, 2, 1)]
    )
    vector = table(
        spark, VECTOR_SCHEMA, [(0, INT64_MAX), (1, -INT64_MAX), (2, INT64_MIN)]
    )
    assert rows(products.matvec(matrix, vector)) == [(0, INT64_MIN)]
    with pytest.raises(PySparkException, match="term .* does not fit in 64 bits"):
        products.scale_columns(matrix, vector).collect()


@pytest.mark.parametrize("entry", [2**62, INT64_MAX])
def test_matvec_allows_only_intermediate_sums_to_exceed_int64(spark, entry):
    vector = table(spark, VECTOR_SCHEMA, [(0, entry)])
    assert rows(
        products.matvec(
            table(spark, MATRIX_SCHEMA, [(0, 0, 1)] * 3 + [(0, 0, -1)] * 2), vector
        )
    ) == [(0, entry)]
    with pytest.raises(
        PySparkException, match="product entry .* does not fit in 64 bits"
    ):
        products.matvec(table(spark, MATRIX_SCHEMA, [(0, 0, 1)] * 2), vector).collect()


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("signs", [(1, 1, -1, -1), (1, -1, 1, -1)])
def test_extreme_terms_cancel_in_any_order(spark, signs, ansi):
    matrix = table(
        spark, MATRIX_SCHEMA, [(0, j, INT64_MAX) for j in range(4)]
    ).coalesce(1)
    vector = table(
        spark,
        VECTOR_SCHEMA,
        [(j, sign * INT64_MAX) for j, sign in enumerate(signs)] * 3,
    )
    with override_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert rows(products.matvec(matrix, vector)) == [(0, 0)]
        assert rows(products.blocked_matvec(matrix, vector, 1)) == [(0, 0, 0, 0)]
        assert (
            rows(
                products.matmul(
                    matrix, vector.selectExpr("j AS i", "0L AS j", "v AS a")
                )
            )
            == []
        )


@pytest.mark.parametrize(
    ("product", "settings", "scans"),
    [
        (products.matvec, {}, 1),
        (products.matvec, NO_BROADCAST_CONFIG, 2),
        (products.blocked_matvec, NO_BROADCAST_CONFIG, 2),
    ],
)
def test_matrix_scan_count_across_all_jobs(spark, product, settings, scans):
    matrix, read_counter = with_read_counter(
        spark.range(5000).selectExpr("id % 70 AS i", "id % 3 * id AS j", "id AS a")
    )
    with override_settings(spark, settings):
        product(matrix, spark.range(100).selectExpr("id AS j", "id AS v")).collect()
    assert read_counter.value == scans * 5000


def test_matmul_with_terms_exceeding_int64(spark):
    left = table(
        spark, MATRIX_SCHEMA, [(0, 0, INT64_MAX), (0, 1, INT64_MAX), (0, 2, 3)]
    )
    right = table(
        spark,
        MATRIX_SCHEMA,
        [(0, 5, INT64_MAX), (1, 5, -INT64_MAX), (2, 5, 2), (0, 6, 1), (1, 6, -1)],
    )
    assert rows(products.matmul(left, right)) == [(0, 5, 6)]
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        products.matmul(left, left).collect()


def expected_product_cells(left, right):
    right_rows, totals = defaultdict(list), Counter()
    for k, j, b in (cell for cell in right if None not in cell):
        right_rows[k].append((j, b))
    for i, k, a in (cell for cell in left if None not in cell):
        for j, b in right_rows[k]:
            totals[i, j] += a * b
    return sorted((i, j, total) for (i, j), total in totals.items() if total)


def test_matmul_with_short_long_and_edge_case_rows(spark, either_join):
    rng = random.Random(3)
    threshold = products.SHORT_ROW_CELLS
    edge_cases = [
        (None, 1, 1),
        (1, None, 1),
        (1, 1, None),
        (2, 3, 0),
        (900, 1, 4),
        (900, 1, -4),
        (INT64_MIN, INT64_MAX, 2),
        (INT64_MAX, INT64_MIN, 3),
    ]

    def build_cells(long_row):
        cells = [
            (rng.randrange(-150, 150), rng.randrange(-150, 150), rng.randint(-3, 3))
            for _ in range(900)
        ]
        cells += [
            (i, j, 1)
            for i, n in {
                long_row: 5 * threshold,
                200: threshold,
                201: threshold + 1,
            }.items()
            for j in range(n)
        ]
        return [
            *cells,
            *cells[:50],
            *edge_cases,
            *[(9, 200, 1), (10, 201, 1)] * 2 * threshold,
        ]

    left = build_cells(long_row=5)
    right = build_cells(long_row=6)
    assert rows(
        products.matmul(
            table(spark, MATRIX_SCHEMA, left), table(spark, MATRIX_SCHEMA, right)
        )
    ) == expected_product_cells(left, right)


@pytest.mark.parametrize("number", [127, 128, -129, 2**15, 2**31, INT64_MAX, INT64_MIN])
def test_matmul_at_integer_type_boundaries(spark, number):
    product = products.matmul(
        table(spark, MATRIX_SCHEMA, [(0, 1, 1)]),
        table(spark, MATRIX_SCHEMA, [(1, number, number)]),
    )
    assert rows(product) == [(0, number, number)]
    assert product.dtypes == [("i", "bigint"), ("j", "bigint"), ("amount", "bigint")]


def test_matmul_does_not_shuffle_partial_products_of_short_rows(spark):
    num_rows, row_length = 2000, 20
    matrix = spark.range(num_rows * row_length).selectExpr(
        f"id % {num_rows} AS i", f"pmod(xxhash64(id), {num_rows}) AS j", "1L AS a"
    )
    assert (
        num_rows * row_length
        <= measure_shuffle(products.matmul(matrix, matrix), "shuffleRecordsWritten")
        < num_rows * row_length**2 / 4
    )


def test_matmul_balances_partitions_when_short_row_joins_long_rows(spark):
    left = spark.range(4).selectExpr("0L AS i", "id AS j", "1L AS a")
    right = spark.range(8000).selectExpr("id % 4 AS i", "id AS j", "1L AS a")
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sizes = partition_sizes(products.matmul(left, right))
    assert sum(sizes) == 8000 and max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize("blocks", [2, products.MAX_WINDOW_BLOCKS + 1])
def test_blocked_matvec_sums_partial_products(spark, blocks):
    matrix = table(
        spark, MATRIX_SCHEMA, [(0, 0, 1), (0, blocks, 2), (0, 1, 3), (1, -1, 4)]
    )
    vector = table(spark, VECTOR_SCHEMA, [(0, 10), (blocks, 100), (1, 1000)])
    expected = [(0, 0, 210, 3210), (0, 1, 3000, 3210), (1, blocks - 1, 0, 0)]
    assert rows(products.blocked_matvec(matrix, vector, blocks)) == expected


def test_shape_raises_when_dimension_overflows_int64(spark):
    with pytest.raises(PySparkException, match="row count .* does not fit in 64 bits"):
        matrices.shape(
            table(spark, "i bigint, j bigint, v bigint", [(INT64_MAX, 0, 1)])
        ).collect()


def test_matvec_pushes_down_filters_and_broadcasts_vector(spark, table_folders):
    plan = physical_plan(queries.matvec(spark, table_folders["typical"]))
    assert "PushedFilters: [IsNotNull(i), IsNotNull(j), IsNotNull(a)]" in plan
    # Plan order, top down: the row aggregation, the join, then the vector aggregation on the broadcast side.
    plan_nodes = re.findall(
        r"Exchange hashpartitioning\(\w+|BroadcastHashJoin|BroadcastExchange", plan
    )
    assert plan_nodes == [
        f"{HASH_EXCHANGE_PREFIX}i",
        "BroadcastHashJoin",
        "BroadcastExchange",
        f"{HASH_EXCHANGE_PREFIX}j",
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.matvec, queries.MATVEC_SQL),
        (queries.batch_matvec, queries.BATCH_MATVEC_SQL),
        (queries.matrix_compress, queries.COMPRESSED_ROWS_SQL),
        (queries.matrix_upsert, queries.EDITED_MATRIX_SQL),
    ],
    ids=["product", "batch", "compress", "upsert"],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, data_root, query, sql
):
    data_dir = str(data_root / "sf0.01")
    with override_settings(spark, NO_BROADCAST_CONFIG):
        assert_same_table(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))


def test_similar_columns_with_long_rows_of_mixed_signs(spark):
    rng = np.random.default_rng(1)
    dense = rng.integers(-3, 9, (60, 90)) * (
        rng.random((60, 90)) < np.repeat([1, 0.4, 0.04], [2, 3, 55])[:, None]
    )
    cells = [(i, j, int(a)) for (i, j), a in np.ndenumerate(dense) if a]
    cells += [(i, j, INT64_MAX) for i in range(60, 64) for j in (90, 91)]
    brute_force.assert_most_similar(
        rows(find_similar_columns(table(spark, MATRIX_SCHEMA, cells), depth=6)),
        cells,
        5,
    )


def test_similar_columns_joins_only_columns_of_long_rows(
    spark, either_join, monkeypatch
):
    rng = np.random.default_rng(2)
    density = np.full((150, 200), 0.02)
    density[:, [0, 199]], density[:2, :40] = 0.6, 1
    dense = rng.choice([-3, -1, 1, 2, 5, 8], density.shape) * (
        rng.random(density.shape) < density
    )
    cells = [(i, j, int(a)) for (i, j), a in np.ndenumerate(dense) if a]
    original_tiled_join = similarity.tiled_join
    joined_columns = set()

    def spy_tiled_join(left_df, right_df, on):
        joined_columns.update(j for (j,) in rows(left_df.select("j")))
        return original_tiled_join(left_df, right_df, on)

    monkeypatch.setattr(similarity, "tiled_join", spy_tiled_join)
    monkeypatch.setattr(similarity, "HUB_CELLS", 50)
    brute_force.assert_most_similar(
        rows(find_similar_columns(table(spark, MATRIX_SCHEMA, cells), depth=4)),
        cells,
        5,
    )
    assert joined_columns == set(np.flatnonzero(dense[:2].any(axis=0)))
