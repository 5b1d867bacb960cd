"""Input formats for the spatial operators: ``(id, coords)`` rows, and packs of many points.

A pack is a single ``(grp, ids, coords)`` row that stores a bounded number of one group's points as arrays.
Group-level data can be joined to packs without being duplicated for every point.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    forall,
    get,
    struct,
)
from pyspark.sql.types import IntegralType

from tallygrid.functions.draws import hash_bucket
from tallygrid.functions.predicates import all_not_null
from tallygrid.plans.arrow import to_numpy

POINTS_PER_PACK = 32_768


def filter_valid_points(
    df: DataFrame,
    id_col: str,
    coords_col: str,
    dimensions: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows whose coordinate array has exactly ``dimensions`` elements, none of them null, infinite or NaN.

    Returns the unique ``id``, the ``coords`` and the columns listed in ``extra_cols``.
    """
    position = col(coords_col)
    if isinstance(df.schema[coords_col].dataType.elementType, IntegralType):
        has_valid_coords = all_not_null(
            *(get(position, axis) for axis in range(dimensions))
        )
        position = position.cast("array<bigint>")
    else:
        has_valid_coords = forall(position, lambda x: F.abs(x) < float("inf"))
    valid_df = df.where((array_size(coords_col) == dimensions) & has_valid_coords)
    return valid_df.select(
        col(id_col).cast("bigint").alias("id"), position.alias("coords"), *extra_cols
    )


def pack_single_group(points: DataFrame) -> DataFrame:
    """Pack all integer points into group 0, one pack per Arrow batch, without a shuffle."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, coords = (
                pa.ListArray.from_arrays([0, batch.num_rows], column)
                for column in batch.columns
            )
            yield pa.record_batch({"grp": [0], "ids": ids, "coords": coords})

    schema = "grp bigint, ids array<bigint>, coords array<array<bigint>>"
    return points.select("id", "coords").mapInArrow(pack_partition, schema)


def pack_by_group(
    points: DataFrame, points_per_pack: int = POINTS_PER_PACK
) -> DataFrame:
    """Hash-bucket each group into packs of about ``points_per_pack`` points. Requires ``grp`` and the group size ``n``."""
    buckets = points.groupBy("grp", hash_bucket(ceil(col("n") / points_per_pack), "id"))
    packs = buckets.agg(collect_list(struct("id", "coords")).alias("members"))
    return packs.selectExpr("grp", "members.id AS ids", "members.coords AS coords")


def map_packs(packs: DataFrame, func: Callable[..., Mapping], schema: str) -> DataFrame:
    """Apply ``func`` to each pack and return the resulting rows with the pack's ``grp`` prepended.

    ``func`` receives the pack's other fields as keyword arguments, with lists converted to NumPy arrays.
    """
    fields = [name for name in packs.columns if name != "grp"]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                result = pa.record_batch(
                    func(**{name: to_numpy(batch[name][row_idx]) for name in fields})
                )
                yield result.add_column(
                    0, "grp", pa.repeat(batch["grp"][row_idx], result.num_rows)
                )

    return packs.mapInArrow(map_partition, prepend_group_field(packs, schema))


def prepend_group_field(df: DataFrame, schema: str) -> str:
    """Prepend the ``grp`` field of ``df`` to a DDL schema string."""
    return f"grp {df.schema['grp'].dataType.simpleString()}, {schema}"
