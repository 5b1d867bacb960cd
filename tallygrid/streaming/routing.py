"""Streaming jobs that append ``numbers`` records to an output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygrid.operators.buckets import RangeBuckets
from tallygrid.plans.workspace import checkpoint
from tallygrid.sources.tables import SCHEMAS
from tallygrid.sources.versioned import AppendTable
from tallygrid.streaming.first_arrivals import deduplicate_stream
from tallygrid.streaming.job import StreamJob


class DistinctValueWriter(StreamJob):
    """Appends each distinct value when first seen, with the ``num_id`` and ``grp`` of one record that contains it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.values = AppendTable(
            spark, f"{folder}/values", "val bigint, num_id bigint, grp string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.where("val IS NOT NULL").select("val", "num_id", "grp"), ["val"]
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.values.append(checkpoint(batch), version)

    def result(self) -> DataFrame:
        return self.values.read()


class RangePartitioner(StreamJob):
    """Appends every record with its range ``bucket``, so that each range can be sorted independently.

    Micro-batches are not shuffled. Files are sorted by bucket, so a read of one bucket can skip the rest using Parquet
    statistics. Partitioning directories by bucket would instead add one small file per bucket per batch.
    """

    def __init__(self, spark: SparkSession, folder: str, splitters: DataFrame):
        super().__init__(spark, folder)
        self.buckets = RangeBuckets(splitters)
        self.records = AppendTable(
            spark,
            f"{folder}/records",
            f"{SCHEMAS['numbers']}, bucket bigint",
            key="bucket",
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.records.append(self.buckets.assign(batch, "val"), version)

    def result(self) -> DataFrame:
        """Return the record count ``n`` and the minimum and maximum value of each bucket."""
        by_bucket = self.records.read().groupBy("bucket")
        return by_bucket.agg(
            expr("count(*) AS n"), expr("min(val) AS lo"), expr("max(val) AS hi")
        )
