"""Globally sorted tables: rows are sorted within each file and across files in file name order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, row_number

from tallygrid import filesystem
from tallygrid.operators.ordering import merge_sorted, prefix_offsets, with_position
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.ranges import Ranges, range_start_offset, sort_balanced
from tallygrid.plans.sizing import ceil_div, compute_task_count
from tallygrid.plans.skipping import build_key_filter
from tallygrid.plans.workspace import (
    checkpoint,
    checkpoint_counted,
    temporary_checkpoints,
)
from tallygrid.sources.bucketed import BUCKET_KEY, BucketLayout
from tallygrid.sources.versioned import SnapshotTable

MANIFEST = "MANIFEST"

# Rebalance the table when a range grows beyond this multiple of the target rows per task.
MAX_RANGE_GROWTH = 2


@temporary_checkpoints()
def write_ordered(df: DataFrame, order: Sequence[str], path: str) -> None:
    """Write ``df`` as globally sorted, evenly sized Parquet files.

    The text file ``path``/MANIFEST lists the files in order, one per line and relative to ``path``; readers need no
    other metadata. A rerun writes a new snapshot directory and then updates the manifest, so a failed run leaves the
    previous output intact and in-progress reads can finish.
    """
    spark = df.sparkSession
    table = SnapshotTable(df.sparkSession, path)
    table.replace(sort_balanced(df, order))
    path_parts = (
        file_path.split("/")[-2:]
        for file_path in filesystem.glob_paths(
            spark, table.current_folder(), "*.parquet"
        )
    )
    filesystem.write_text(
        spark,
        f"{path}/{MANIFEST}",
        "".join(f"{dir_name}/{file_name}\n" for dir_name, file_name in path_parts),
    )


def read_sorted_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output of ``write_ordered``, adding each row's 0-based global position as ``pos``.

    Only the per-file row counts are shuffled, not the rows themselves.
    """
    snapshot_df = SnapshotTable(spark, path).read()
    indexed_df = snapshot_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    row_counts_df = indexed_df.groupBy("_file").agg(count("*").alias("n"))
    offsets_df = prefix_offsets(
        row_counts_df, "_file", max_rows=len(snapshot_df.inputFiles())
    ).selectExpr("_file", "start_pos AS _start")
    joined_df = lookup_join(indexed_df, checkpoint(offsets_df), ["_file"], "left")
    return joined_df.withColumn("pos", col("_start") + col("_row")).drop(
        "_file", "_row", "_start"
    )


class PositionedTable:
    """A persisted table that stores each row's position ``pos`` when sorted by ``order``.

    ``identity`` names the non-null record key column; rows with the same key are duplicates of one record.

    The table is bucketed by ranges of the sort key. A merge shuffles only the new rows to their ranges and recomputes
    positions without shuffling existing rows. A full re-sort happens only if a range would exceed its size limit.
    """

    def __init__(
        self, spark: SparkSession, path: str, order: Sequence[str], identity: str
    ):
        self._spark = spark
        self._table = SnapshotTable(spark, path)
        self.order = list(order)
        self.identity = identity

    @temporary_checkpoints()
    def create(self, df: DataFrame) -> None:
        """Sort and write the initial rows. Do nothing if the table already exists."""
        if self._table.latest_version() is None:
            self._store_evenly(
                with_position(df, self.order).selectExpr(
                    "*", "bigint(NULL) AS old_pos"
                ),
                df.count(),
            )

    @temporary_checkpoints()
    def merge(self, df: DataFrame) -> int:
        """Insert records that are not yet in the table, recompute positions, and return the number of inserted rows.

        Afterwards, ``old_pos`` holds each row's position before the merge, or null for inserted rows. The merge is
        idempotent. Only existing records within the key range of ``df`` are checked for matches.
        """
        existing_df = self.read()
        join_keys = [self.identity]
        n_incoming = df.count()
        candidate_keys_df = existing_df.select(*join_keys).where(
            build_key_filter(df, self.identity)
        )
        matched_keys_df = lookup_join(
            candidate_keys_df,
            df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            n_incoming,
        ).distinct()
        new_df, n_new = checkpoint_counted(
            lookup_join(df, matched_keys_df, join_keys, "left_anti", n_incoming)
        )
        if n_new:
            self._add(new_df)
        return n_new

    def read(self) -> DataFrame:
        """Return the table's rows, including ``pos`` and ``old_pos``."""
        return self._table.read().drop(BUCKET_KEY)

    def _add(self, new_df: DataFrame) -> None:
        existing_df = self._table.read()
        lower_bound_exprs = (
            min_by(column, "pos").alias(column) for column in self.order
        )
        bucket_stats_df = existing_df.groupBy(BUCKET_KEY).agg(
            *lower_bound_exprs, F.min("pos").alias("old_pos"), count("*").alias("_n")
        )
        bucket_stats_df = checkpoint(bucket_stats_df)
        ranges = Ranges.cut_at(
            bucket_stats_df.where("old_pos > 0"), [*self.order, "old_pos"]
        )
        assigned_df = ranges.assign(new_df.selectExpr("*", "bigint(NULL) AS old_pos"))
        new_counts = dict(assigned_df.groupBy("_range").count().collect())
        range_sizes = [
            n + new_counts.get(range_id, 0)
            for range_id, (_, n) in enumerate(
                sorted(bucket_stats_df.select("old_pos", "_n").collect())
            )
        ]
        total_rows = sum(range_sizes or new_counts.values())
        if not range_sizes or max(range_sizes) > MAX_RANGE_GROWTH * self._even_share(
            total_rows
        ):
            self._store_evenly(
                merge_sorted(existing_df.drop(BUCKET_KEY), new_df, self.order),
                total_rows,
            )
            return

        layout = BucketLayout(self._spark, ranges.count, ["pos"])
        repartitioned_df = assigned_df.withColumn(
            "_range", layout.key(col("_range"))
        ).repartition(layout.count, "_range")
        local_pos = (
            row_number().over(Window.partitionBy("_range").orderBy(*ranges.keys)) - 1
        )
        with layout.opened(
            self._table.current_folder(), existing_df.schema
        ) as bucketed_df:
            # A union preserves its inputs' common partitioning, but misses it if the key is qualified by the table name.
            merged_df = (
                bucketed_df.drop("old_pos")
                .withColumnsRenamed({"pos": "old_pos", BUCKET_KEY: "_range"})
                .unionByName(repartitioned_df)
            )
            merged_df = merged_df.withColumn("pos", local_pos).withColumnRenamed(
                "_range", BUCKET_KEY
            )
            global_pos = range_start_offset(range_sizes, layout.number()) + col("pos")
            self._table.replace_in_buckets(
                merged_df.withColumn("pos", global_pos), layout
            )

    def _store_evenly(self, positioned_df: DataFrame, total_rows: int) -> None:
        if not total_rows:
            # An empty bucketed write produces no file to infer the schema from.
            self._table.replace(positioned_df.withColumn(BUCKET_KEY, col("pos")))
            return
        rows_per_bucket = self._even_share(total_rows)
        layout = BucketLayout(
            self._spark, ceil_div(total_rows, rows_per_bucket), ["pos"]
        )
        self._table.replace_in_buckets(
            positioned_df.withColumn(
                BUCKET_KEY, layout.key(expr(f"pos div {rows_per_bucket}"))
            ),
            layout,
        )

    def _even_share(self, total_rows: int) -> int:
        return ceil_div(total_rows, compute_task_count(self._spark, total_rows))
