"""Test the iterative solvers on ill-conditioned, skewed and degenerate matrices."""

import re
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallygrid.errors import ConvergenceError
from tallygrid.plans.workspace import LoopState, checkpoint
from tallygrid.solvers import completion, regression, singular_values, stationary
from tallygrid.solvers.components import connected_components
from tallygrid.solvers.singular_values import top_singular_values
from tallygrid.solvers.sparse import LinearMap, join_vectors, prepare_matrix
from tallygrid.sources.tables import read_table
from tallygrid.sources.versioned import SnapshotTable
from tests import brute_force, expectations
from tests.helpers import physical_plan, rows, table

MATRIX_SCHEMA = "i bigint, j bigint, a bigint"


def cells(spark, dense: np.ndarray):
    return table(
        spark,
        MATRIX_SCHEMA,
        [(i, j, int(a)) for (i, j), a in np.ndenumerate(dense) if a],
    )


def column_to_array(df, column_index: int = 1) -> np.ndarray:
    return np.array([row[column_index] for row in rows(df)])


def test_matrix_vector_product_shuffles_only_partial_sums(spark):
    with prepare_matrix(
        spark.range(4000).selectExpr("id % 997 AS i", "id % 991 AS j", "1L AS a")
    ) as a:
        ones = checkpoint(
            a.cells.selectExpr("j AS index").distinct().selectExpr("index", "1D AS x")
        )
        plan = physical_plan(a.forward.apply(ones))
    plan_above_cache, _, plan_below_cache = plan.partition("InMemoryRelation")
    assert (
        plan_above_cache.count("Exchange") == 1
        and "ShuffledHashJoin" in plan_above_cache
    )
    assert plan_below_cache.count("Exchange hashpartitioning(source") == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_loop_state_preserves_partitioning_across_iterations(spark):
    with prepare_matrix(
        spark.range(4000).selectExpr("id % 997 AS i", "id % 991 AS j", "1L AS a")
    ) as a:
        state = LoopState(
            a.cells.groupBy(col("j").alias("index")).agg(F.sum("a").alias("x"))
        )
        for _ in range(2):
            product = a.forward.gather(state.df, y="a * x")
            state.advance(
                join_vectors(state.df, product).selectExpr("index", "x + y AS x"),
                total=F.sum("x"),
            )
        assert "Exchange" not in physical_plan(state.df.groupBy("index").count())


def test_products_are_correct_with_skewed_row_and_column(spark):
    star_df = spark.range(1, 3000).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (i, j)", "2L AS a"
    )
    with prepare_matrix(star_df) as a:
        x = spark.range(3000).selectExpr("id AS index", "id + 1D AS x")
        expected = [(0, 2 * sum(range(2, 3001))), *((k, 2) for k in range(1, 3000))]
        assert rows(a.forward.apply(x)) == rows(a.backward.apply(x)) == expected
        assert "_salt" in physical_plan(a.forward.apply(x))


def test_power_iteration_resumes_from_last_snapshot(spark, tmp_path, monkeypatch):
    dense = np.random.default_rng(1).integers(-3, 9, (12, 12))
    original_replace = SnapshotTable.replace
    original_apply = LinearMap.apply
    apply_calls = []

    def interrupt_after_first_save(self, df, version):
        original_replace(self, df, version)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SnapshotTable, "replace", interrupt_after_first_save)
        stationary.power_iteration(cells(spark, dense), str(tmp_path))

    monkeypatch.setattr(
        LinearMap,
        "apply",
        lambda self, vector: apply_calls.append(1) or original_apply(self, vector),
    )
    result = stationary.power_iteration(cells(spark, dense), str(tmp_path))
    z, growth = brute_force.power_iteration(dense, 10)
    assert len(apply_calls) == 10 - stationary.ITERATIONS_PER_SAVE
    assert column_to_array(result) == pytest.approx(z) and column_to_array(
        result, 2
    ) == pytest.approx(growth)


def test_power_iteration_returns_zeros_for_nilpotent_matrix(spark, tmp_path):
    result = stationary.power_iteration(
        cells(spark, np.eye(3, k=1)), str(tmp_path), iterations=4
    )
    assert rows(result) == [(k, 0.0, 0.0) for k in range(3)]


def test_connected_components_of_long_chain_and_star(spark, either_join):
    chain = [(k, k + 1, 1) for k in range(1500)]
    star = [(5000, 5000 + k, 1) for k in range(800)]
    matrix = [*chain, *star, (700, 701, -1), (9000, 9001, 0)]
    assert rows(
        connected_components(table(spark, MATRIX_SCHEMA, matrix))
    ) == brute_force.components(matrix)


SPECTRUM_MATRICES = {
    "repeated": np.diag([9] * 12 + [3] * 20),
    "rank two": np.outer(np.arange(30), np.arange(20)) + 1,
    "flat": np.random.default_rng(2).integers(-5, 6, (150, 120)),
    "one dominant": np.diag([10**9, 40_000, 30_000, 20_000, 10_000, *range(1, 60)]),
    "dense block behind spikes": np.diag([100] * 9 + [0] * 110)
    + np.pad(np.ones((110, 110)), (9, 0)),
}


@pytest.mark.parametrize("spectrum", SPECTRUM_MATRICES)
def test_singular_values(spark, spectrum):
    expected = brute_force.singular_values(SPECTRUM_MATRICES[spectrum], 5)
    sigmas = column_to_array(
        top_singular_values(cells(spark, SPECTRUM_MATRICES[spectrum]))
    )
    assert sigmas == pytest.approx(expected, rel=0.01, abs=1e-6 * expected[0])


def test_singular_values_with_small_gap_above_many_repeated_values(spark):
    value_expr = "CASE WHEN id = 7 THEN 105 WHEN id = 9 THEN 102 WHEN id % 2 = 0 THEN 100 ELSE 1 + id div 2 % 30 END AS a"
    sigmas = column_to_array(
        top_singular_values(
            spark.range(200_000).selectExpr("id AS i", "id AS j", value_expr)
        )
    )
    assert sigmas == pytest.approx([105, 102, 100, 100, 100], rel=0.01)


def test_well_separated_singular_values_converge_quickly(spark, monkeypatch):
    rng = np.random.default_rng(6)
    density = np.concatenate([[0.9, 0.6, 0.4, 0.3, 0.2, 0.1], np.full(494, 0.004)])
    dense = rng.integers(-3, 9, (1500, 500)) * (rng.random((1500, 500)) < density)
    monkeypatch.setattr(singular_values, "MAX_ITERATIONS", 5)
    assert column_to_array(top_singular_values(cells(spark, dense))) == pytest.approx(
        brute_force.singular_values(dense, 5), rel=0.01
    )


def test_ridge_fit_with_one_large_magnitude_row(spark):
    dense = np.array([[1e10, 1e10], [100, 0], [0, -100]])
    b = np.array([0, 1000, 1000])
    w = column_to_array(
        regression.fit_ridge(
            cells(spark, dense),
            table(spark, "i bigint, b bigint", enumerate(b.tolist())),
        )
    )
    optimal_w = np.array([1, -1]) * 1000 / 101
    assert brute_force.ridge_loss(dense, b, 100, w) <= 1.01 * brute_force.ridge_loss(
        dense, b, 100, optimal_w
    )


def test_logistic_fit_with_two_large_magnitude_rows(spark):
    dense = np.array([[1e10, 1e10], [1e10, 1e10], [100, 0], [0, -100]])
    y = np.array([0, 1, 1, 1])
    targets = table(spark, "i bigint, outcome int", enumerate(y.tolist()))
    w = column_to_array(regression.fit_logistic(cells(spark, dense), targets))
    min_loss = min(
        brute_force.logistic_loss(dense, y, 10, np.array([x, -x]))
        for x in np.linspace(0, 0.1, 1000)
    )
    assert brute_force.logistic_loss(dense, y, 10, w) <= 1.01 * min_loss


@pytest.mark.parametrize(
    ("fit", "check"),
    [
        (regression.fit_ridge, expectations.ridge_fit),
        (regression.fit_logistic, expectations.logistic_fit),
    ],
)
def test_fit_with_values_much_larger_than_penalty(
    spark, data_root, tmp_path, fit, check
):
    tables_dir = shutil.copytree(
        data_root / "sf0.001", tmp_path / "tables", copy_function=shutil.copyfile
    )
    matrix = read_table(spark, str(tables_dir), "matrix_cells").withColumn(
        "a", col("a") * 100
    )
    pq.write_table(matrix.toArrow(), tables_dir / "matrix_cells.parquet")
    weights = fit(
        *(
            read_table(spark, str(tables_dir), name)
            for name in ("matrix_cells", "row_targets")
        )
    )
    check(weights.toArrow(), str(tables_dir))


def test_ridge_fit_with_badly_scaled_columns(spark):
    rng = np.random.default_rng(3)
    dense = rng.integers(1, 9, (60, 6)) * 10 ** np.arange(0, 12, 2)
    b = rng.integers(-1000, 1000, 60)
    w = column_to_array(
        regression.fit_ridge(
            cells(spark, dense),
            table(spark, "i bigint, b bigint", enumerate(b.tolist())),
        )
    )
    assert brute_force.ridge_loss(
        dense * 1.0, b, 100, w
    ) <= 1.01 * brute_force.ridge_loss(dense * 1.0, b, 100)


def test_logistic_fit_with_separable_classes(spark):
    dense = 50 * np.random.default_rng(4).integers(-9, 10, (80, 3)) + 1
    y = (dense @ [1, -2, 1] > 0).astype(int)
    targets = table(spark, "i bigint, outcome int", enumerate(y.tolist()))
    w = column_to_array(regression.fit_logistic(cells(spark, dense), targets))
    assert brute_force.logistic_loss(
        dense, y, 10, w
    ) <= 1.01 * brute_force.logistic_loss(dense, y, 10)


@pytest.mark.parametrize(
    ("fit", "check", "hot_cell"),
    [
        (regression.fit_ridge, expectations.ridge_fit, "struct(1L AS i, j, a)"),
        (
            regression.fit_logistic,
            expectations.logistic_fit,
            "struct(1L AS i, 77L AS j, 300L AS a)",
        ),
    ],
    ids=["hot row", "hot cell"],
)
def test_fit_converges_quickly_with_a_third_of_cells_on_one_key(
    spark, data_root, tmp_path, monkeypatch, fit, check, hot_cell
):
    tables_dir = shutil.copytree(
        data_root / "sf0.001", tmp_path / "tables", copy_function=shutil.copyfile
    )
    skew_expr = (
        f"inline(array(IF(pmod(hash(i, j), 3) = 0, {hot_cell}, struct(i, j, a))))"
    )
    matrix = read_table(spark, str(tables_dir), "matrix_cells").selectExpr(skew_expr)
    pq.write_table(matrix.toArrow(), tables_dir / "matrix_cells.parquet")
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 20)
    weights = fit(
        *(
            read_table(spark, str(tables_dir), name)
            for name in ("matrix_cells", "row_targets")
        )
    )
    check(weights.toArrow(), str(tables_dir))


def generate_skewed_matrix(rng: np.random.Generator) -> np.ndarray:
    """Generate a sparse matrix with six denser, large-magnitude columns and one fully dense row."""
    density = np.concatenate([[0.4, 0.2, 0.1, 0.1, 0.05, 0.05], np.full(894, 0.004)])
    dense = rng.integers(-2, 7, (900, 900)) * (rng.random((900, 900)) < density)
    dense[:, :6] *= 300
    dense[0] = 100 * rng.integers(1, 7, 900)
    return dense


def test_ridge_fit_converges_quickly_on_skewed_matrix(spark, monkeypatch):
    rng = np.random.default_rng(7)
    dense = generate_skewed_matrix(rng)
    b = rng.integers(-1000, 1000, 900)
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 6)
    w = column_to_array(
        regression.fit_ridge(
            cells(spark, dense),
            table(spark, "i bigint, b bigint", enumerate(b.tolist())),
        )
    )
    assert brute_force.ridge_loss(
        dense * 1.0, b, 100, w
    ) <= 1.01 * brute_force.ridge_loss(dense * 1.0, b, 100)


def test_logistic_fit_converges_quickly_on_skewed_matrix(spark, monkeypatch):
    rng = np.random.default_rng(8)
    dense = generate_skewed_matrix(rng)
    y = rng.integers(0, 2, 900)
    targets = table(spark, "i bigint, outcome int", enumerate(y.tolist()))
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 6)
    w = column_to_array(regression.fit_logistic(cells(spark, dense), targets))
    assert brute_force.logistic_loss(
        dense * 1.0, y, 10, w
    ) <= 1.01 * brute_force.logistic_loss(dense * 1.0, y, 10)


def test_fit_raises_convergence_error_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        regression.fit_ridge(
            cells(spark, np.array([[50, 1], [49, 2]])),
            table(spark, "i bigint, b bigint", [(0, 900)]),
        )


def test_completion_recovers_held_out_cells_of_low_rank_matrix(spark):
    rng = np.random.default_rng(5)
    dense = np.rint(rng.normal(0, 10, (70, 2)) @ rng.normal(0, 10, (2, 60))) + 1000
    train_df, holdout_df = completion.train_test_split(cells(spark, dense), share=0.3)
    model = completion.LowRankModel.from_table(
        completion.fit_low_rank(train_df, rank=2).to_table()
    )
    _, rmse, baseline_rmse = model.errors(holdout_df).first()
    assert rmse < 0.1 * baseline_rmse
    assert rows(model.estimate(table(spark, "i bigint, j bigint", [(999, 999)]))) == [
        (999, 999, model.mean)
    ]


def test_completion_shuffles_factors_instead_of_normal_equations(spark, monkeypatch):
    original_advance = LoopState.advance
    shuffle_column_counts = []

    def record_shuffles(self, df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffle_column_counts.extend(
            map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))
        )
        original_advance(self, df)

    monkeypatch.setattr(LoopState, "advance", record_shuffles)
    matrix = spark.range(4000).selectExpr(
        "id % 997 AS i", "id % 991 AS j", "id % 7 AS a"
    )
    completion.fit_low_rank(matrix, rank=3, penalties=[5.0])
    assert max(shuffle_column_counts) == len(["index", "residual"]) + 3


def test_sum_on_arrival_is_correct_with_skewed_key(spark):
    star_df = spark.range(1, 3000).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (i, j)", "2L AS a"
    )
    with prepare_matrix(star_df) as a:
        sums = a.forward.sum_on_arrival(
            star_df.selectExpr("j AS source", "i", "a"), n="1L", total="a * i"
        )
        assert rows(sums) == [
            (0, 2999, 2 * sum(range(3000))),
            *((k, 1, 0) for k in range(1, 3000)),
        ]
        assert "_sums" in physical_plan(sums)


def test_holdout_evaluation_scores_model_without_factors_once(spark, monkeypatch):
    original_errors = completion.LowRankModel.errors
    score_calls = []
    monkeypatch.setattr(
        completion.LowRankModel,
        "errors",
        lambda self, holdout_df: score_calls.append(1)
        or original_errors(self, holdout_df),
    )
    [(n, *rmses)] = rows(
        completion.evaluate_on_holdout(cells(spark, np.full((20, 20), 7)))
    )
    assert n > 0 and rmses == [0, 0, 0] and len(score_calls) == 1
