"""Matrix change logs ``(change_id, i, j, op, a, changed_at)``, which may be out of order and contain duplicates.

An edited matrix stores the last change applied to each cell and keeps a deleted cell as a tombstone, a row with a null
amount. This allows late-arriving or duplicate changes to be recognised as stale.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallygrid.functions.exact import WIDE_DECIMAL, to_bigint
from tallygrid.operators.matrices import sum_duplicate_cells
from tallygrid.plans.joins import filter_by_keys
from tallygrid.plans.skipping import build_key_filter
from tallygrid.plans.workspace import checkpoint

EDITED_CELLS_SCHEMA = (
    f"i bigint, j bigint, a {WIDE_DECIMAL}, change_id bigint, changed_at timestamp"
)

_VALIDATION_ERROR_SQL = """CASE
    WHEN i IS NULL OR j IS NULL THEN 'missing_index'
    WHEN op IS NULL OR op NOT IN ('set', 'delete') THEN 'unknown_op'
    WHEN op = 'set' AND a IS NULL THEN 'missing_amount'
END"""


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with the reason in ``fault``."""
    return changes.withColumn("fault", expr(_VALIDATION_ERROR_SQL)).where(
        "fault IS NOT NULL"
    )


def to_edited_cells_schema(matrix: DataFrame) -> DataFrame:
    """Convert a matrix to ``EDITED_CELLS_SCHEMA``, with null change metadata."""
    return sum_duplicate_cells(matrix).selectExpr(
        "*", "bigint(NULL) AS change_id", "timestamp(NULL) AS changed_at"
    )


def resolve_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the new state of each cell to upsert, with its previous amount as ``old_a``.

    For each coordinate, the valid change with the latest ``changed_at`` is selected, with ties broken by the largest
    ``change_id``. It takes effect only if it is newer than the last change applied to the cell.
    """
    edit_sql = f"struct(changed_at, change_id, CAST(IF(op = 'set', a, NULL) AS {WIDE_DECIMAL}) AS a)"
    latest_changes = checkpoint(
        changes.where(f"{_VALIDATION_ERROR_SQL} IS NULL")
        .groupBy("i", "j")
        .agg(expr(f"max({edit_sql}) AS edit"))
    )
    affected_cells = filter_by_keys(
        cells.where(build_key_filter(latest_changes, "i")),
        latest_changes,
        ["i", "j"],
        "left_semi",
    )
    is_newer = "change_id IS NULL OR (edit.changed_at, edit.change_id) > (changed_at, change_id)"
    upserts = latest_changes.join(affected_cells, ["i", "j"], "left").where(is_newer)
    return upserts.selectExpr(
        "i", "j", "edit.a", "edit.change_id", "edit.changed_at", "a AS old_a"
    )


def drop_deleted_cells(cells: DataFrame) -> DataFrame:
    """Filter out tombstones and return the remaining cells as ``(i, j, a, change_id)``."""
    return cells.where("a IS NOT NULL").select(
        "i", "j", to_bigint("a", "cell amount").alias("a"), "change_id"
    )
