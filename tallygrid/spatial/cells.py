"""Partition space into cells with roughly equal numbers of integer points, regardless of their distribution.

A k-d tree built on a bounded sample defines the regions. If there are more points than that sample can resolve, the
points in each region are counted, and oversized regions are split on the executors using a tree of their own sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, count, lit

from tallygrid.functions.draws import hash_bucket, uniform
from tallygrid.plans.arrow import to_matrix
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.sizing import ceil_div, compute_task_count
from tallygrid.plans.workspace import checkpoint, checkpoint_counted
from tallygrid.spatial.kdtree import KdTree

POINTS_PER_CELL = 200_000
SAMPLE_POINTS_PER_CELL = 256
MAX_SAMPLE_POINTS = 1_000_000


@dataclass(frozen=True)
class Cells:
    """A spatial partitioner: a ``tree`` of regions, plus split counts (``parts``) and ``samples`` of oversized ones."""

    tree: KdTree
    tasks: int
    parts: DataFrame | None = None
    samples: DataFrame | None = None

    @classmethod
    def of(
        cls, positions: DataFrame, n: int, cell_points: int = POINTS_PER_CELL
    ) -> "Cells":
        """Build cells of about ``cell_points`` points each from ``n`` distinct positions ``(id, coords)``."""
        n_tasks = compute_task_count(positions.sparkSession, n, cell_points)
        n_regions = min(n_tasks, ceil_div(MAX_SAMPLE_POINTS, SAMPLE_POINTS_PER_CELL))
        sample_df = positions.select("coords").sample(
            min(1.0, n_regions * SAMPLE_POINTS_PER_CELL / n), seed=1
        )
        sample = to_matrix(sample_df.toArrow()["coords"])
        cells = cls(
            KdTree(sample, ceil_div(len(sample), n_regions), sample=True), n_tasks
        )
        if n_regions == n_tasks:
            return cells
        located = cells.locate(positions.select("id", "coords"))
        parts = (
            located.groupBy("cell")
            .agg(ceil(count("*") / cell_points).alias("parts"))
            .where("parts > 1")
        )
        parts, n_oversized = checkpoint_counted(parts)
        sample_df = located.where(
            uniform(1, "id") <= SAMPLE_POINTS_PER_CELL / cell_points
        )
        return replace(
            cells,
            parts=parts,
            samples=checkpoint(
                lookup_join(sample_df, parts, ["cell"], max_rows=n_oversized)
            ),
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each point."""
        return self.spread(points.withColumn("sq_reach", lit(0).cast("bigint"))).drop(
            "sq_reach"
        )

    def spread(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every ``cell`` within its squared search radius ``sq_reach``."""
        tree = self.tree
        schema = f"{points.schema.toDDL()}, cell bigint"

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, region_ids = _find_leaves_in_range(tree, batch)
                yield batch.take(rows).append_column("cell", pa.array(region_ids))

        replicated = points.mapInArrow(assign_regions, schema)
        if self.parts is None:
            return replicated
        replicated = checkpoint(
            lookup_join(replicated, self.parts, ["cell"], "left", len(tree.child)),
            columnar=True,
        )
        salted = (
            replicated.where("parts IS NOT NULL")
            .withColumn("pack", hash_bucket("parts", "id"))
            .groupBy("cell", "pack")
        )
        samples = self.samples.selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS pack"
        ).groupBy("cell", "pack")
        subdivided = salted.cogroup(samples).applyInArrow(
            _split_into_subregions, schema
        )
        return replicated.where("parts IS NULL").drop("parts").unionByName(subdivided)

    def gather(self, df: DataFrame) -> GroupedData:
        """Repartition and group the rows by ``cell``."""
        if self.parts is not None:
            return df.repartition(self.tasks, "cell").groupBy("cell")
        n_regions = int(np.count_nonzero(self.tree.child == 0))
        return (
            df.selectExpr("*", "int(cell) AS task")
            .repartitionById(n_regions, "task")
            .groupBy("task")
        )


def _find_leaves_in_range(
    tree: KdTree, points: pa.RecordBatch | pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and zero-based leaf number for every leaf within a row's search radius."""
    rows, leaves = tree.leaves_within(
        to_matrix(points["coords"]), points["sq_reach"].to_numpy().view(np.uint64)
    )
    return rows, np.cumsum(tree.child == 0)[leaves] - 1


def _split_into_subregions(pack: pa.Table, sample: pa.Table) -> pa.Table:
    """Assign one salt bucket (``pack``) of a region's points to subregions. All its buckets build the same tree."""
    points = pack.drop_columns(["parts", "pack"])
    if not (pack.num_rows and sample.num_rows):
        return points
    tree = KdTree(
        to_matrix(sample["coords"]),
        ceil_div(sample.num_rows, pack["parts"][0].as_py()),
        sample=True,
    )
    rows, subregions = _find_leaves_in_range(tree, points)
    return (
        points.take(rows)
        .drop_columns("cell")
        .append_column("cell", [pack["cell"][0].as_py() + (subregions << 32)])
    )
