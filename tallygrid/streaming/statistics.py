"""Exact running statistics. Each micro-batch is reduced to partial aggregates and merged into the stored ones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from tallygrid.functions.dates import utc_hour
from tallygrid.functions.exact import WIDE_DECIMAL, abs_diff, exact_sum, safe_divide
from tallygrid.plans.workspace import checkpoint
from tallygrid.sources.tables import SCHEMAS
from tallygrid.sources.text import parse_integer_lines
from tallygrid.sources.versioned import AppendTable, SnapshotTable, UpsertTable
from tallygrid.streaming.first_arrivals import deduplicate_stream
from tallygrid.streaming.job import StreamJob

_STATS_SCHEMA = f"n bigint, total {WIDE_DECIMAL}, lo bigint, hi bigint"


def _stats_aggregates(value: Column | str) -> list[Column]:
    """Return aggregate expressions that compute the ``_STATS_SCHEMA`` columns from ``value``."""
    return [
        count(value).alias("n"),
        exact_sum(value).alias("total"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    ]


def _merge_stats_aggregates(*counter_cols: str) -> list[Column]:
    """Return aggregate expressions that merge ``_STATS_SCHEMA`` rows and sum any additional ``counter_cols``."""
    sums = (
        zeroifnull(F.sum(name)).alias(name) for name in ("n", "total", *counter_cols)
    )
    return [*sums, F.min("lo").alias("lo"), F.max("hi").alias("hi")]


def _with_mean_and_diameter(stats: DataFrame) -> DataFrame:
    return stats.withColumns(
        {"mean": safe_divide("total", "n"), "max_dist": abs_diff("hi", "lo")}
    )


def _tagged_union(records: DataFrame, new_values: DataFrame) -> DataFrame:
    """Union both streams with an ``is_new_value`` flag, so that one micro-batch updates all statistics together."""
    records = records.withColumn("is_new_value", lit(False))
    return records.unionByName(
        new_values.withColumn("is_new_value", lit(True)), allowMissingColumns=True
    )


class NumberFileStatistics(StreamJob):
    """Maintains the mean, distinct count and diameter (max - min) of all integers in a stream of text lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.figures = SnapshotTable(
            spark,
            f"{folder}/figures",
            f"{_STATS_SCHEMA}, n_invalid bigint, n_distinct bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        values = parse_integer_lines(stream).select("val")
        return _tagged_union(
            values, deduplicate_stream(values.where("val IS NOT NULL"), ["val"])
        )

    def store(self, batch: DataFrame, version: int) -> None:
        batch_stats = batch.agg(
            *_stats_aggregates(when(~col("is_new_value"), col("val"))),
            count_if(isnull("val")).alias("n_invalid"),
            count_if("is_new_value").alias("n_distinct"),
        )
        combined = checkpoint(batch_stats).unionByName(self.figures.read())
        self.figures.replace(
            combined.agg(*_merge_stats_aggregates("n_invalid", "n_distinct")), version
        )

    def result(self) -> DataFrame:
        stats = self.figures.read().agg(
            *_merge_stats_aggregates("n_invalid", "n_distinct")
        )
        return _with_mean_and_diameter(stats).select(
            "n", "n_invalid", "mean", "n_distinct", "max_dist"
        )


class SeriesStatistics(StreamJob):
    """Maintains the count, mean and diameter per series over a ``numbers`` stream, deduplicated by ``num_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.figures = UpsertTable(
            spark,
            f"{folder}/figures",
            f"series_id bigint, {_STATS_SCHEMA}",
            ["series_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.where("val IS NOT NULL").select("num_id", "series_id", "val"),
            ["num_id"],
        )

    def store(self, batch: DataFrame, version: int) -> None:
        batch_stats = checkpoint(
            batch.groupBy("series_id").agg(*_stats_aggregates("val"))
        )
        self.figures.accumulate(batch_stats, version, _merge_stats_aggregates())

    def result(self) -> DataFrame:
        return _with_mean_and_diameter(self.figures.read()).select(
            "series_id", "n", "mean", "max_dist"
        )


class HourlyStatistics(StreamJob):
    """Maintains the mean, distinct count and diameter per group and UTC hour of ``ts`` over a ``numbers`` stream.

    A record is late if it was loaded more than ``grace`` after the start of its hour. Late records are counted and
    routed to ``late_records``. Lateness comes from the record's own timestamps rather than a watermark, so the result
    does not depend on micro-batch boundaries. Redelivered records are counted once.
    """

    _HOUR = ("hour_start", "grp")

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(hours=2)
    ):
        super().__init__(spark, folder)
        self.grace = grace
        schema = f"hour_start timestamp, grp string, {_STATS_SCHEMA}, n_late bigint, n_distinct bigint"
        self.figures = UpsertTable(spark, f"{folder}/figures", schema, self._HOUR)
        self.late_records = AppendTable(
            spark, f"{folder}/late_records", SCHEMAS["numbers"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = (
            stream.where("ts IS NOT NULL AND val IS NOT NULL")
            .withColumn("hour_start", utc_hour("ts"))
            .withColumn("is_late", self._loaded_after_grace())
        )
        on_time = records.where("NOT is_late").select(*self._HOUR, "val")
        return _tagged_union(
            deduplicate_stream(records, ["num_id"]),
            deduplicate_stream(on_time, on_time.columns),
        )

    def _loaded_after_grace(self) -> Column:
        # Use epoch microseconds: timestamp subtraction uses the session time zone and is affected by daylight saving.
        return unix_micros("loaded_at") - unix_micros(
            "hour_start"
        ) > self.grace // timedelta(microseconds=1)

    def store(self, batch: DataFrame, version: int) -> None:
        batch = checkpoint(batch, columnar=True)
        self.late_records.append(batch.where("is_late"), version)
        batch_stats = batch.groupBy(*self._HOUR).agg(
            *_stats_aggregates(
                when(~col("is_new_value") & ~col("is_late"), col("val"))
            ),
            count_if("is_late").alias("n_late"),
            count_if("is_new_value").alias("n_distinct"),
        )
        self.figures.accumulate(
            checkpoint(batch_stats),
            version,
            _merge_stats_aggregates("n_late", "n_distinct"),
        )

    def result(self) -> DataFrame:
        stats = _with_mean_and_diameter(self.figures.read())
        return stats.select(
            *self._HOUR, "n", "n_late", "mean", "n_distinct", "max_dist"
        )
