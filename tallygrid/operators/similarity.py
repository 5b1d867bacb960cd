"""Exact top-k cosine similarity between sparse matrix columns, without enumerating all pairs in long rows.

Two columns can share a long row only if both appear in one. All other pairs are resolved without being shuffled:
each short row is sent as an array to its columns, whose tasks sum the dot product terms and keep only the top matches.

Columns in long rows are matched with Fagin's threshold algorithm, all in parallel. Each row ranks its cells by
magnitude relative to the column norm. A column is compared only with the top-ranked cells of its rows, and the next
cell in each row gives an upper bound on its cosine with any unseen column. The few columns whose matches do not reach
that bound are searched again at a greater depth.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    row_number,
    sqrt,
    struct,
    when,
)

from tallygrid.operators.matrices import nonzero_cells
from tallygrid.operators.products import (
    split_high_low,
    sum_terms_as_double,
    term_columns,
)
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.scans import row_position, apply_ordered_scan, group_aggregate
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.tiles import tiled_join
from tallygrid.plans.workspace import (
    checkpoint,
    checkpoint_counted,
    checkpoint_with_metrics,
)

INITIAL_DEPTH = 32
DEPTH_GROWTH_FACTOR = 16

# A row is short if its cell count is at most this multiple of the initial depth.
SHORT_ROW_THRESHOLD = 8

# A column with more cells than this is a hub, and its pairs are distributed across all tasks.
HUB_CELLS = 4096

# When sizing tasks, a cell or pair that must be grouped and sorted counts as this many streamed rows.
_BUFFERED_ROW_THRESHOLD = 4

# The dot product of two columns with norms below this limit cannot overflow 64 bits.
_SMALL_NORM_LIMIT = 2.0**31

# Cosines within this relative tolerance are treated as tied.
_ROUNDING_TOLERANCE = 1e-12


def find_similar_columns(
    matrix: DataFrame, count: int = 5, depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Return up to ``count`` matches ``other_j`` per column ``j``, ranked (``place``) by descending positive ``cosine``."""
    cells = checkpoint(nonzero_cells(matrix), columnar=True)
    length = col("count")
    is_long = col("count") > SHORT_ROW_THRESHOLD * depth
    row_lengths, row_metrics = checkpoint_with_metrics(
        cells.groupBy("i").count(),
        long=count_if(is_long),
        pairs=F.sum(when(~is_long, length * length)),
    )
    long_rows = row_lengths.where(is_long).selectExpr("i", "true AS is_long")
    cells = lookup_join(cells, long_rows, ["i"], "left", row_metrics["long"]).fillna(
        {"is_long": False}
    )
    column_stats = cells.groupBy("j").agg(
        sqrt(F.sum(F.pow("a", 2))).alias("norm"),
        bool_or("is_long").alias("in_long_row"),
        (F.count("*") > HUB_CELLS).alias("is_hub"),
    )
    column_stats, metrics = checkpoint_with_metrics(
        column_stats, n=F.count("*"), longest=F.max("norm")
    )
    fits_int64 = (metrics["longest"] or 0) < _SMALL_NORM_LIMIT
    cells = cells.withColumn("a", expr("bigint(a)")) if fits_int64 else cells
    cells, n_cells = checkpoint_counted(
        lookup_join(cells, column_stats, ["j"], max_rows=metrics["n"]), columnar=True
    )

    matches = _match_in_short_rows(
        cells.where("NOT is_long"),
        n_cells,
        row_metrics["pairs"] or 0,
        count,
        fits_int64,
    )
    matches = checkpoint(matches, columnar=True)
    resolved, partial_matches = (
        matches.where(cond).drop("in_long_row")
        for cond in ("NOT in_long_row", "in_long_row")
    )
    if not row_metrics["long"]:
        return resolved
    remaining_cells = cells.where("in_long_row").select("i", "j", "a", "norm")
    return resolved.unionByName(
        _match_by_threshold(remaining_cells, partial_matches, count, depth)
    )


def _match_in_short_rows(
    cells: DataFrame, n_cells: int, n_pairs: int, count: int, fits_int64: bool
) -> DataFrame:
    """Return each column's top matches among the columns with which it cannot share a long row."""
    row_tasks, pair_tasks = (
        compute_task_count(cells.sparkSession, _BUFFERED_ROW_THRESHOLD * size)
        for size in (n_cells, n_pairs)
    )
    fields = ["j", "a", "norm", "in_long_row"]
    rows = (
        cells.repartition(row_tasks, "i")
        .groupBy("i")
        .agg(collect_list(struct(*fields, "is_hub")).alias("row"))
    )
    row_arrays = rows.select(
        "row", *(col("row")[name].alias(f"row_{name}") for name in fields)
    )
    row_arrays = row_arrays.selectExpr("inline(row)", *row_arrays.columns[1:])
    pair_keys = ["j", "in_long_row", "other_j", "norms"]

    def explode_pairs(df: DataFrame) -> DataFrame:
        pairs = df.selectExpr("*", "posexplode(row_j) AS (k, other_j)")
        pairs = pairs.where("j != other_j AND NOT (in_long_row AND row_in_long_row[k])")
        return pairs.withColumn("norms", expr("norm * row_norm[k]")).selectExpr(
            *pair_keys, "a", "row_a[k] AS other_a"
        )

    def rank_matches(pairs: DataFrame) -> DataFrame:
        terms = (
            pairs
            if fits_int64
            else pairs.select("*", *split_high_low("other_a")).select(
                *pair_keys, *term_columns()
            )
        )
        dot = expr("sum(a * other_a)") if fits_int64 else sum_terms_as_double()
        return _select_top_matches(
            terms.groupBy(pair_keys).agg((dot / col("norms")).alias("cosine")),
            count,
            "in_long_row",
        )

    non_hub_pairs = explode_pairs(
        row_arrays.where("NOT is_hub").repartition(pair_tasks, "j")
    )
    hub_pairs = explode_pairs(row_arrays.where("is_hub")).repartition(
        pair_tasks, "j", "other_j"
    )
    return rank_matches(non_hub_pairs).unionByName(rank_matches(hub_pairs))


def _match_by_threshold(
    cells: DataFrame, partial_matches: DataFrame, count: int, depth: int
) -> DataFrame:
    """Find the top matches among the columns in ``cells``, merged with their existing ``partial_matches``.

    ``cells`` must contain every cell of those columns.
    """
    cells = cells.selectExpr("*", "-abs(double(a)) / norm AS minus_share", "1 AS one")
    ranked = apply_ordered_scan(
        cells,
        ["minus_share", "j"],
        ["i"],
        rank=row_position(),
        length=group_aggregate(F.sum, "one"),
    )
    ranked = checkpoint(ranked.drop("one"), columnar=True)

    result, active_cells = None, ranked
    while True:
        cosines = (
            _compute_cosines(active_cells, ranked, depth)
            .drop("norms")
            .unionByName(partial_matches.drop("place"))
        )
        matches = checkpoint(_select_top_matches(cosines, count), columnar=True)
        unresolved, n_unresolved = checkpoint_counted(
            _find_unresolved_columns(active_cells, ranked, matches, count, depth)
        )
        resolved = lookup_join(matches, unresolved, ["j"], "left_anti", n_unresolved)
        result = resolved if result is None else result.unionByName(resolved)
        if not n_unresolved:
            return result
        partial_matches = lookup_join(
            partial_matches, unresolved, ["j"], "left_semi", n_unresolved
        )
        active_cells = lookup_join(ranked, unresolved, ["j"], "left_semi", n_unresolved)
        depth = depth * DEPTH_GROWTH_FACTOR


def _compute_cosines(
    active_cells: DataFrame, ranked: DataFrame, depth: int
) -> DataFrame:
    """Compute the exact cosine of each active column with every column in the top ``depth`` of any of its rows.

    The join yields the terms for rows with at most ``depth`` cells. Terms for longer rows are then looked up,
    probing from whichever column of the pair appears in fewer such rows.
    """
    top_cells = ranked.where(f"rank < {depth}")
    top_cells = top_cells.select(
        "i", expr("j AS other_j"), expr("norm AS other_norm"), *split_high_low("a")
    )
    joined = tiled_join(
        active_cells.selectExpr("i", "j", "norm", f"IF(length > {depth}, 0, a) AS a"),
        top_cells,
        ["i"],
    )
    pair_keys = ["j", "other_j", "norms"]
    terms = (
        joined.where("j != other_j")
        .withColumn("norms", expr("norm * other_norm"))
        .select(*pair_keys, *term_columns())
    )

    long_cells = ranked.where(f"length > {depth}")
    long_row_counts, n_columns = checkpoint_counted(long_cells.groupBy("j").count())
    if n_columns:
        terms = checkpoint(terms, columnar=True)
        pairs = lookup_join(
            terms.select(pair_keys), long_row_counts, ["j"], max_rows=n_columns
        )
        pairs = lookup_join(
            pairs,
            long_row_counts.toDF("other_j", "other_count"),
            ["other_j"],
            max_rows=n_columns,
        ).distinct()
        side_exprs = (
            "IF(count < other_count, j, other_j) AS light",
            "IF(count < other_count, other_j, j) AS heavy",
        )
        probes = lookup_join(
            pairs.selectExpr(*pair_keys, *side_exprs),
            long_cells.selectExpr("j AS light", "i", "a"),
            ["light"],
        )
        matched = lookup_join(
            probes,
            long_cells.select(expr("j AS heavy"), "i", *split_high_low("a")),
            ["heavy", "i"],
        )
        terms = terms.where("term IS DISTINCT FROM 0").unionByName(
            matched.select(*pair_keys, *term_columns())
        )
    return terms.groupBy(pair_keys).agg(
        (sum_terms_as_double() / col("norms")).alias("cosine")
    )


def _select_top_matches(cosines: DataFrame, count: int, *extra_cols: str) -> DataFrame:
    """Keep the top ``count`` matches with a positive cosine for each column.

    Spark applies the rank limit in each task before the shuffle, so hub columns do not create large window partitions.
    """
    rank = row_number().over(Window.partitionBy("j").orderBy(desc("cosine"), "other_j"))
    ranked = cosines.where("cosine > 0").select(
        "j", rank.alias("place"), "other_j", "cosine", *extra_cols
    )
    return ranked.where(f"place <= {count}")


def _find_unresolved_columns(
    active_cells: DataFrame,
    ranked: DataFrame,
    matches: DataFrame,
    count: int,
    depth: int,
) -> DataFrame:
    """Return the columns ``j`` whose lowest-ranked match could still be outranked by an unseen column."""
    next_cells = ranked.where(f"rank = {depth}").selectExpr(
        "i", "minus_share AS minus_next"
    )
    bound_terms = lookup_join(active_cells, next_cells, ["i"])
    bounds = bound_terms.groupBy("j").agg(
        expr("sum(minus_share * minus_next) AS bound")
    )
    with_last_match = bounds.join(matches.where(f"place = {count}"), "j", "left")
    return with_last_match.where(
        f"coalesce(cosine, 0) < least(bound, 1) * {1 - _ROUNDING_TOLERANCE}"
    ).select("j")
