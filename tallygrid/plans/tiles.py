"""Skew-safe many-to-many joins, for results that inherently need every pair of rows with the same key.

The rows of a large key are hashed into blocks, and each pair of blocks (a tile) becomes a separate join key.
This distributes a key's pairs across all tasks, however large the key is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallygrid.functions.draws import hash_bucket
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.workspace import checkpoint_with_metrics

BLOCK_ROWS = 256

# Each row is replicated once per block of the other side, so cap the block count and give huge keys larger blocks.
_MAX_BLOCKS_PER_TASK = 4

_TILE_COLUMNS = ["_tile_a", "_tile_b"]


def generate_unordered_pairs(
    df: DataFrame, id_col: str, by: Sequence[str] = (), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per unordered pair of rows in a group: ``by``, then every other column as ``*_a`` and ``*_b``.

    ``id_col`` must be unique within a group; side a has the smaller ID. Rows with a null in ``by`` are not paired.
    """
    if not by:
        return generate_unordered_pairs(
            df.withColumn("_all", lit(0)), id_col, ["_all"], block_rows
        ).drop("_all")
    key_counts = df.groupBy(*by).agg(
        count("*").alias("_rows_a"), count("*").alias("_rows_b")
    )
    tiling = Tiling.measure(key_counts, by, block_rows)
    value_cols = [column for column in df.columns if column not in by]
    blocked = tiling.with_blocks(df).withColumns(
        {"_block": hash_bucket("_blocks_a", id_col), "_row": struct(*value_cols)}
    )
    # Generate only the tiles on and above the diagonal, so rows from different blocks are paired exactly once.
    side_a = blocked.select(
        *by,
        *map(
            expr,
            [
                "_block AS _tile_a",
                "explode(sequence(_block, _blocks_a - 1)) AS _tile_b",
                "_row AS _a",
            ],
        ),
    )
    side_b = blocked.select(
        *by,
        *map(
            expr,
            [
                "explode(sequence(0L, _block)) AS _tile_a",
                "_block AS _tile_b",
                "_row AS _b",
            ],
        ),
    )
    a, b = col("_a"), col("_b")
    in_order = a[id_col] < b[id_col]
    pairs = tiling.join(side_a, side_b).where(expr("_tile_a < _tile_b") | in_order)
    return pairs.select(
        *by,
        *(
            when(in_order, a[column]).otherwise(b[column]).alias(f"{column}_a")
            for column in value_cols
        ),
        *(
            when(in_order, b[column]).otherwise(a[column]).alias(f"{column}_b")
            for column in value_cols
        ),
    )


def tiled_join(
    a: DataFrame,
    b: DataFrame,
    on: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    tiling: "Tiling | None" = None,
) -> DataFrame:
    """Inner join two tables that have no duplicate rows, handling key skew on either or both sides.

    A precomputed ``tiling`` avoids a pass over both tables.
    """
    tiling = tiling or Tiling.between(a, b, on, block_rows)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return tiling.with_blocks(df).select(
            *df.columns,
            hash_bucket(f"_blocks_{side}", *df.columns).alias(f"_tile_{side}"),
            expr(
                f"explode(sequence(0L, _blocks_{other_side} - 1)) AS _tile_{other_side}"
            ),
        )

    return tiling.join(assign_tiles(a, "a", "b"), assign_tiles(b, "b", "a")).drop(
        *_TILE_COLUMNS
    )


@dataclass(frozen=True)
class Tiling:
    """A tiled join plan: the ``large`` keys that need multiple blocks on a side, and the number of join ``tasks``."""

    on: Sequence[str]
    large: DataFrame
    n_large: int
    tasks: int

    @classmethod
    def between(
        cls, a: DataFrame, b: DataFrame, on: Sequence[str], block_rows: int = BLOCK_ROWS
    ) -> "Tiling":
        """Plan the join of two tables by counting their rows per key."""
        sides = a.select(*on, lit(True).alias("_in_a")).unionByName(
            b.select(*on, lit(False).alias("_in_a"))
        )
        key_counts = sides.groupBy(*on).agg(
            expr("count_if(_in_a) AS _rows_a"), expr("count_if(NOT _in_a) AS _rows_b")
        )
        return cls.measure(key_counts, on, block_rows)

    @classmethod
    def measure(
        cls, key_counts: DataFrame, on: Sequence[str], block_rows: int
    ) -> "Tiling":
        """Plan the join from the per-key row counts ``_rows_a`` and ``_rows_b``."""
        is_large = greatest("_rows_a", "_rows_b") > block_rows
        join_cost = expr("sum((_rows_a + 1D) * (_rows_b + 1D))")
        key_counts, metrics = checkpoint_with_metrics(
            key_counts, n_large=count_if(is_large), work=join_cost
        )
        num_tasks = compute_task_count(
            key_counts.sparkSession, int(metrics["work"] or 0)
        )

        def count_blocks(side: str) -> Column:
            num_blocks = greatest(ceil(col(f"_rows_{side}") / block_rows), lit(1))
            return least(num_blocks, lit(_MAX_BLOCKS_PER_TASK * num_tasks)).alias(
                f"_blocks_{side}"
            )

        return cls(
            on,
            key_counts.where(is_large).select(
                *on, count_blocks("a"), count_blocks("b")
            ),
            metrics["n_large"],
            num_tasks,
        )

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block counts ``_blocks_a`` and ``_blocks_b`` for each row's key."""
        if self.n_large == 0:
            return df.selectExpr("*", "1L AS _blocks_a", "1L AS _blocks_b")
        return lookup_join(df, self.large, self.on, "left", self.n_large).fillna(
            1, ["_blocks_a", "_blocks_b"]
        )

    def join(self, a: DataFrame, b: DataFrame) -> DataFrame:
        """Join on key and tile. The partition count is explicit, as Spark would base it on the much smaller input."""
        keys = [*self.on, *_TILE_COLUMNS]
        return a.repartition(self.tasks, *keys).join(
            b.repartition(self.tasks, *keys).hint("merge"), keys
        )
