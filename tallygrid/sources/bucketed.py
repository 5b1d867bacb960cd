"""Bucketed Parquet folders that Spark reads back pre-partitioned, so that a join shuffles only the other side.

Spark honours bucketing only through a catalog table. The tables registered here are external and exist only for the
duration of a ``with`` block; dropping them does not delete the files.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, pmod
from pyspark.sql.types import StructType

from tallygrid import filesystem

BUCKET_KEY = "_bucket"

# With this many candidate keys per bucket, the probability that a bucket gets none is below 1e-9.
_CANDIDATES_PER_BUCKET = 32

# Reader option that controls glob expansion. When it is false, brackets and asterisks in a path are literal.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class BucketLayout:
    """A layout of ``count`` buckets, hashed on the ``BUCKET_KEY`` column, with each file sorted by ``order``."""

    spark: SparkSession
    count: int
    order: Sequence[str]

    def key(self, bucket_id: Column) -> Column:
        """Return a key that hashes to ``bucket_id``, which allows hash buckets to serve as range partitions."""
        candidates = self.spark.range(_CANDIDATES_PER_BUCKET * self.count).toDF(
            BUCKET_KEY
        )
        keys = [
            key
            for _, key in sorted(
                candidates.groupBy(self.number()).agg(F.min(BUCKET_KEY)).collect()
            )
        ]
        return from_json(lit(json.dumps(keys)), "array<bigint>")[bucket_id]

    def number(self) -> Column:
        """Return the bucket id of each row."""
        return pmod(F.hash(BUCKET_KEY), lit(self.count))

    def write(self, df: DataFrame, folder: str, options: Mapping[str, str]) -> None:
        """Write ``df`` to a new folder. File names sort by task and then by bucket."""
        writer = df.write.options(**options, **{_GLOB_PATHS_OPTION: "false"})
        with self._catalog_name() as name:
            writer.bucketBy(self.count, BUCKET_KEY).sortBy(*self.order).saveAsTable(
                name, "parquet", path=self._full(folder)
            )

    @contextmanager
    def opened(self, folder: str, schema: StructType) -> Iterator[DataFrame]:
        """Yield a DataFrame that reads a folder in this layout, with bucket k as partition k."""
        location = self._full(folder).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false) "
                f"CLUSTERED BY ({BUCKET_KEY}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            yield self.spark.table(name)

    def _full(self, folder: str) -> str:
        """Return the fully qualified path, since the catalog resolves relative paths against the warehouse."""
        fs, path = filesystem.resolve_path(self.spark, folder)
        return fs.makeQualified(path).toString()

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        name = f"tallygrid_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
