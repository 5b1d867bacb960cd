"""Shared test utilities, including comparison of query results against DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallygrid.plans.sizing import BROADCAST_BYTES_KEY
from tallygrid.sources.tables import SCHEMAS

INT64_MAX = 2**63 - 1
INT64_MIN = -(2**63)

NO_BROADCAST_CONFIG = {
    BROADCAST_BYTES_KEY: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def table(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the given rows via Arrow, so that reading it does not start Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def values(spark: SparkSession, integers: Iterable[int | None]) -> DataFrame:
    """Create a DataFrame with a single ``val`` column."""
    return table(spark, "val bigint", ((integer,) for integer in integers))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples ordered by ``sort_rows``, with timestamps as epoch microseconds."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in result.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns), strict=True))


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    with_partition_id = df.withColumn("_partition", spark_partition_id()).toArrow()
    return with_partition_id["_partition"].value_counts().field("counts").to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum a metric, such as ``shuffleRecordsWritten``, across its shuffles."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_metric(execution.executedPlan(), metric)


def sum_shuffle_metric(plan, metric: str) -> int:
    """Sum a metric across the shuffle exchanges of an executed physical plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return sum_shuffle_metric(plan.executedPlan(), metric)
    if node_name.endswith("QueryStage"):
        return sum_shuffle_metric(plan.plan(), metric)
    node_value = plan.metrics().apply(metric).value() if node_name == "Exchange" else 0
    return node_value + sum(
        sum_shuffle_metric(plan.children().apply(k), metric)
        for k in range(plan.children().size())
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB session, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Only doubles are compared with a small relative tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _column_types(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in result.schema]


def _values_match(got, wanted) -> bool:
    return got == wanted or (
        isinstance(got, float)
        and wanted is not None
        and math.isclose(got, wanted, rel_tol=1e-12)
    )
