"""Matrix-vector products maintained incrementally by applying each micro-batch's delta instead of recomputing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tallygrid.functions.exact import WIDE_DECIMAL, to_bigint
from tallygrid.jobs.stored_matrix import StoredMatrix
from tallygrid.operators.edits import resolve_changes
from tallygrid.operators.matrices import split_triples
from tallygrid.operators.products import (
    sum_duplicate_entries,
    product_terms,
    sum_terms_by_row,
)
from tallygrid.plans.skipping import build_key_filter
from tallygrid.plans.workspace import checkpoint
from tallygrid.sources.text import IS_VALID, parse_triple_lines
from tallygrid.sources.versioned import AppendTable, UpsertTable
from tallygrid.streaming.job import StreamJob


class _ProductJob(StreamJob):
    """Stores the product as wide decimals, since a row's running sum may temporarily exceed the 64-bit range."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.product = UpsertTable(
            spark, f"{folder}/product", f"i bigint, y {WIDE_DECIMAL}", ["i"]
        )

    def result(self) -> DataFrame:
        return self.product.read().withColumn("y", to_bigint("y", "product entry"))

    def _add_terms(self, terms: DataFrame, version: int) -> None:
        self.product.accumulate(
            checkpoint(sum_terms_by_row(terms)), version, [F.sum("y").alias("y")]
        )


class IncrementalProduct(_ProductJob):
    """Maintains the product of a matrix and a vector whose triples arrive as text lines, in any order.

    Each micro-batch adds its new cells times the full vector, plus the previous cells times its new vector entries.
    Both tables are sorted by column index, so a small batch reads only the ranges that contain its columns. Invalid
    lines are dropped and counted in the query's progress metrics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = AppendTable(
            spark, f"{folder}/cells", "i bigint, j bigint, a bigint", key="j"
        )
        self.entries = AppendTable(
            spark, f"{folder}/entries", "j bigint, v bigint", key="j"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_triple_lines(stream).observe(
            "lines", count_if(~expr(IS_VALID)).alias("n_invalid")
        )
        return parsed.where(IS_VALID).select("i", "j", "v")

    def store(self, batch: DataFrame, version: int) -> None:
        cells, entries = split_triples(checkpoint(batch, columnar=True))
        self.cells.append(cells, version)
        self.entries.append(entries, version)

        terms = product_terms(
            cells,
            self.entries.read(before=version + 1).where(build_key_filter(cells, "j")),
        )
        if version > 1:
            previous_cells = self.cells.read(before=version).where(
                build_key_filter(entries, "j")
            )
            terms = terms.unionByName(product_terms(previous_cells, entries, "inner"))
        self._add_terms(terms, version)


class ChangeDataProduct(_ProductJob):
    """Maintains the product of a stored matrix and a fixed vector from a CDC stream of ``cell_changes``.

    Changes may be late or duplicated. Each micro-batch adds the delta between each changed cell's new and old value,
    multiplied by the vector.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.vector = UpsertTable(
            spark, f"{folder}/vector", f"j bigint, v {WIDE_DECIMAL}", ["j"]
        )
        self.matrix = StoredMatrix(spark, f"{folder}/matrix")

    def initialize(self, matrix: DataFrame, vector: DataFrame) -> None:
        """Store the matrix, the aggregated vector and their product. Call before the first start; idempotent."""
        self.matrix.initialize(matrix)
        self.vector.initialize(sum_duplicate_entries(vector))
        self.product.initialize(
            sum_terms_by_row(
                product_terms(self.matrix.cells.read(before=1), self.vector.read())
            )
        )

    def store(self, batch: DataFrame, version: int) -> None:
        edits = checkpoint(
            resolve_changes(self.matrix.cells.read(before=version), batch)
        )
        self.matrix.commit(batch, edits, version)
        deltas = edits.selectExpr("i", "j", "coalesce(a, 0) - coalesce(old_a, 0) AS a")
        self._add_terms(
            product_terms(
                deltas, self.vector.read().where(build_key_filter(edits, "j"))
            ),
            version,
        )
