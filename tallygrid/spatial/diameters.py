"""Euclidean diameters of multidimensional point sets, which cannot be derived from the extremes of a single axis.

Inputs come from ``filter_valid_points``. The distinct positions left after pruning are hash-partitioned into blocks.
Each pair of blocks (a tile) is searched by one task that returns a single row. Point pairs are never materialised.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallygrid.functions.draws import hash_bucket
from tallygrid.plans.arrow import to_matrix
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.workspace import checkpoint, checkpoint_with_metrics
from tallygrid.spatial.metric import (
    farthest_pair_candidates,
    offsets,
    squared_distances,
    to_signed,
)
from tallygrid.spatial.outline import compute_outlines
from tallygrid.spatial.points import pack_single_group, prepend_group_field
from tallygrid.spatial.pruning import find_candidate_endpoints

POINTS_PER_BLOCK = 32_768


def estimate_diameter(points: DataFrame) -> DataFrame:
    """Estimate the diameter of integer points in one pass, returning a distant pair, its ``dist`` and an ``upper_bound``."""
    return (
        compute_outlines(pack_single_group(points))
        .where("id_a < id_b")
        .select("id_a", "id_b", "dist", "upper_bound")
    )


def find_farthest_pair(
    points: DataFrame, block_points: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return the farthest pair of integer points, ``id_a`` < ``id_b``, and its exact ``sq_dist``.

    Ties are broken by the smallest ids. The ids are null with fewer than two points, and the distance is null
    for empty input.
    """
    packs = pack_single_group(points)
    outline, metrics = checkpoint_with_metrics(
        compute_outlines(packs), dist=F.max("dist")
    )
    if metrics["dist"]:
        return find_farthest_pair_per_group(packs, outline, block_points).drop("grp")
    # All points coincide, so the tie is broken by the two smallest ids.
    first_two = points.orderBy("id").limit(2)
    is_pair = count("*") == 2
    return first_two.agg(
        when(is_pair, F.min("id")).alias("id_a"),
        when(is_pair, F.max("id")).alias("id_b"),
        F.max(lit(0).cast("bigint")).alias("sq_dist"),
    )


def find_farthest_pair_per_group(
    packs: DataFrame, outline: DataFrame, block_points: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return each group's farthest pair as ``id_a``, ``id_b`` and ``sq_dist``, using the smallest id at each position."""
    endpoints = checkpoint(find_candidate_endpoints(packs, outline))
    block_counts = endpoints.groupBy("grp").agg(
        ceil(count("*") / block_points).alias("blocks")
    )
    block_counts, metrics = checkpoint_with_metrics(
        block_counts, groups=count("*"), tiles=expr("sum(blocks * (blocks + 1) div 2)")
    )
    bucketed = lookup_join(
        endpoints, block_counts, ["grp"], max_rows=metrics["groups"]
    ).withColumn("block", hash_bucket("blocks", "coords"))
    replicated = bucketed.withColumn(
        "partner", expr("explode(sequence(0L, blocks - 1))")
    ).drop("blocks")
    tiles = group_by_tile(replicated, metrics["tiles"])
    schema = prepend_group_field(packs, "id_a bigint, id_b bigint, sq_dist bigint")
    farthest_pair = F.min(struct(-col("sq_dist"), "id_a", "id_b", "sq_dist")).alias(
        "pair"
    )
    per_group = (
        tiles.applyInArrow(_find_farthest_pair_in_tile, schema)
        .groupBy("grp")
        .agg(farthest_pair)
    )
    return per_group.select("grp", "pair.id_a", "pair.id_b", "pair.sq_dist")


def group_by_tile(replicated: DataFrame, n_tiles: int) -> GroupedData:
    """Repartition and group by tile. Each position in a ``grp`` and ``block`` must have one row per ``partner`` block."""
    n_tasks = compute_task_count(replicated.sparkSession, n_tiles, rows_per_task=1)
    return (
        replicated.withColumns(
            {"first": least("block", "partner"), "second": greatest("block", "partner")}
        )
        .withColumn(
            "task",
            expr(
                f"int(pmod(hash(grp) + second * (second + 1) div 2 + first, {n_tasks}))"
            ),
        )
        .drop("partner")
        .repartitionById(n_tasks, "task")
        .groupBy("task", "grp", "first", "second")
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. In a single-block tile, the block is paired with itself."""
    block = tile["block"].to_numpy()
    return np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())


def _find_farthest_pair_in_tile(tile: pa.Table) -> pa.Table:
    ids = tile["id"].to_numpy()
    coords = to_matrix(tile["coords"])
    relative_coords = offsets(coords, coords[0])
    left, right = split_tile(tile)
    best_pairs = []
    for rows, columns in farthest_pair_candidates(
        relative_coords[left], relative_coords[right]
    ):
        a, b = left[rows], right[columns]
        sq_dists = to_signed(squared_distances(coords[a], coords[b]))
        best_pairs.append(
            min(
                zip(
                    -sq_dists,
                    np.minimum(ids[a], ids[b]),
                    np.maximum(ids[a], ids[b]),
                    strict=True,
                )
            )
        )
    neg_sq_dist, id_a, id_b = min(best_pairs)
    return pa.table(
        {
            "grp": tile["grp"].slice(0, 1),
            "id_a": [id_a],
            "id_b": [id_b],
            "sq_dist": [-neg_sq_dist],
        }
    )
