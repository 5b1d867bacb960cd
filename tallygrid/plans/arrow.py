"""Conversions between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists without nulls to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_numpy(field: pa.Scalar) -> np.ndarray | float:
    """Convert an Arrow scalar: a list to a vector, a nested list to a matrix, and a number to a Python number."""
    if not pa.types.is_list(field.type):
        return field.as_py()
    return (
        to_matrix(field.values)
        if pa.types.is_list(field.type.value_type)
        else field.values.to_numpy()
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the results, which must be small arrays of this ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, part double")
    sums = partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return total
