"""Count the distinct values shared by each pair of groups.

To avoid self-joining the input rows, one aggregation reduces each value to a bitmask of the groups that contain it.
Values with the same mask are counted together, and each mask contributes its count to its group pairs.
Each mask covers a chunk of 256 groups, so it stays small even if a value occurs in every group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from tallygrid.functions.predicates import all_not_null
from tallygrid.operators.ordering import prefix_offsets
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.workspace import (
    checkpoint,
    checkpoint_counted,
    checkpoint_with_metrics,
)

_WORD_BITS = 64
_MASK_WORDS = 4
GROUPS_PER_CHUNK = _WORD_BITS * _MASK_WORDS


def group_overlap(df: DataFrame, value: str, group: str) -> DataFrame:
    """Return the intersection size ``n_shared`` and union size ``n_union`` for each pair of overlapping non-null groups.

    Each pair appears once, with ``<group>_a`` < ``<group>_b``.
    """
    memberships = df.where(all_not_null(value, group)).select(
        col(value).alias("val"), col(group).alias("name")
    )
    group_names, n_groups = checkpoint_counted(
        memberships.select("name", lit(1).alias("n")).distinct()
    )
    group_codes = checkpoint(
        prefix_offsets(group_names, "name", max_rows=n_groups).selectExpr(
            "name", "start_pos AS code"
        )
    )

    shared_counts = checkpoint(
        _count_shared(lookup_join(memberships, group_codes, ["name"]), n_groups)
    )
    group_sizes = checkpoint(
        group_codes.join(
            shared_counts.where("a = b").selectExpr("a AS code", "n_shared AS size"),
            "code",
        )
    )
    pairs = lookup_join(
        shared_counts.where("a < b"),
        group_sizes.toDF("a", f"{group}_a", "size_a"),
        ["a"],
    )
    pairs = lookup_join(pairs, group_sizes.toDF("b", f"{group}_b", "size_b"), ["b"])
    return pairs.select(
        f"{group}_a",
        f"{group}_b",
        "n_shared",
        expr("size_a + size_b - n_shared AS n_union"),
    )


def _count_shared(encoded_df: DataFrame, n_groups: int) -> DataFrame:
    """Compute ``n_shared`` for group codes ``a`` <= ``b``. Where ``a`` = ``b``, this is the group's distinct count."""
    bit = f"shiftleft(1L, int(code % {_WORD_BITS}))"
    words = (
        expr(f"bit_or(IF(code div {_WORD_BITS} % {_MASK_WORDS} = {k}, {bit}, 0))")
        for k in range(_MASK_WORDS)
    )
    masks = encoded_df.groupBy(
        "val", expr(f"code div {GROUPS_PER_CHUNK} AS chunk")
    ).agg(array(*words).alias("words"))
    masks = masks.select("val", struct("chunk", "words").alias("mask"))

    mask_pairs = masks.selectExpr("mask AS low", "mask AS high")
    if n_groups > GROUPS_PER_CHUNK:
        mask_pairs = (
            masks.toDF("val", "low")
            .join(masks.toDF("val", "high"), "val")
            .where("low.chunk <= high.chunk")
        )
    mask_counts = mask_pairs.groupBy("low", "high").agg(count("*").alias("n_values"))

    # Masks are small but explode into many pairs, so Spark would use too few tasks without an explicit repartition.
    mask_counts, metrics = checkpoint_with_metrics(
        mask_counts, pairs=F.sum(_count_mask_bits("low") * _count_mask_bits("high"))
    )
    repartitioned = mask_counts.repartition(
        compute_task_count(encoded_df.sparkSession, metrics["pairs"] or 0),
        xxhash64("low", "high"),
    )
    pairs = _explode_mask(_explode_mask(repartitioned, "low", "a"), "high", "b").where(
        "a <= b"
    )
    return pairs.groupBy("a", "b").agg(F.sum("n_values").alias("n_shared"))


def _count_mask_bits(mask_col: str) -> Column:
    return sum(
        bit_count(col(mask_col)["words"][k]).cast("bigint") for k in range(_MASK_WORDS)
    )


def _explode_mask(df: DataFrame, mask_col: str, code_col: str) -> DataFrame:
    """Emit one row per set bit in ``mask_col``, with the corresponding group code in ``code_col``."""
    return (
        df.withColumn("bit", expr(f"explode(sequence(0, {GROUPS_PER_CHUNK - 1}))"))
        .where(
            f"bit_get({mask_col}.words[int(bit div {_WORD_BITS})], bit % {_WORD_BITS}) = 1"
        )
        .withColumn(code_col, expr(f"{mask_col}.chunk * {GROUPS_PER_CHUNK} + bit"))
    )
