"""Helpers for repeated passes over cached points. Each pass collects a fixed-size summary without shuffling the points."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

TOP_K_POINTS = 4_096

# Above this many partitions, the partial top-k results are first merged in a shuffle to bound the data collected.
_MERGE_TASKS = 64


@contextmanager
def persist_points(points: DataFrame) -> Iterator[DataFrame]:
    """Persist the points within the context, with at least one partition per core. Lost blocks are recomputed from lineage."""
    points, parallelism = (
        points.select("id", "coords"),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    if points.rdd.getNumPartitions() < parallelism:
        points = points.repartition(parallelism, "id")
    try:
        yield points.persist()
    finally:
        points.unpersist()


def collect_top_k(
    points: DataFrame,
    score_fn: Callable[[pa.RecordBatch], np.ndarray],
    score_type: str,
    k: int = TOP_K_POINTS,
) -> pa.Table:
    """Collect the ``k`` highest-scoring points in descending score order, breaking ties by the smallest id."""

    def top_k_per_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_batches: list[pa.RecordBatch] = []
        for batch in batches:
            scored = pa.Table.from_batches(
                [*top_batches, batch.append_column("score", pa.array(score_fn(batch)))]
            )
            top_indices = pc.sort_indices(
                scored, [("score", "descending"), ("id", "ascending")]
            )[:k]
            top_batches = scored.take(top_indices).combine_chunks().to_batches()
        yield from top_batches

    candidates = points.mapInArrow(
        top_k_per_partition, f"{points.schema.toDDL()}, score {score_type}"
    )
    if points.rdd.getNumPartitions() > _MERGE_TASKS:
        candidates = candidates.repartition(_MERGE_TASKS, "id")
    return candidates.orderBy(desc("score"), "id").limit(k).toArrow()
