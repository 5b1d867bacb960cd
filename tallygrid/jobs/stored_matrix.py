"""A persisted matrix table, updated by merging cell-level change logs."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.edits import (
    EDITED_CELLS_SCHEMA,
    resolve_changes,
    drop_deleted_cells,
    find_invalid_changes,
    to_edited_cells_schema,
)
from tallygrid.plans.workspace import temporary_checkpoints
from tallygrid.sources.tables import SCHEMAS
from tallygrid.sources.versioned import UpsertTable


class StoredMatrix:
    """A matrix's ``cells`` table and a ``quarantine`` table of invalid changes, both stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.cells = UpsertTable(
            spark, f"{folder}/cells", EDITED_CELLS_SCHEMA, ["i", "j"]
        )
        self.quarantine = UpsertTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['cell_changes']}, fault string",
            ["change_id"],
        )

    def initialize(self, matrix_df: DataFrame) -> None:
        """Write the initial matrix, which must have one row per coordinate. Do nothing if one already exists."""
        self.cells.initialize(to_edited_cells_schema(matrix_df))

    @temporary_checkpoints()
    def apply(self, changes_df: DataFrame) -> None:
        """Merge a change log of inserts, updates and deletes, keeping the latest change for each cell.

        Only changed cells are written. Change logs may overlap or arrive out of order, and applying one is
        idempotent.
        """
        self.commit(
            changes_df,
            resolve_changes(self.cells.read(), changes_df),
            self.cells.next_version(),
        )

    def commit(
        self, changes_df: DataFrame, resolved_df: DataFrame, version: int
    ) -> None:
        """Quarantine invalid changes and upsert ``resolved_df``, the output of ``resolve_changes``, as ``version``."""
        self.quarantine.upsert(
            find_invalid_changes(changes_df).distinct(), self.quarantine.next_version()
        )
        self.cells.upsert(resolved_df, version)

    def read(self) -> DataFrame:
        """Return the non-deleted cells ``(i, j, a, change_id)``. ``change_id`` is null for cells never modified."""
        return drop_deleted_cells(self.cells.read())
