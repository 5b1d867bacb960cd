"""Plain Parquet output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrid.filesystem import escape_glob


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a folder that does not exist yet, and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
