"""Helpers for adding columns to documents without name collisions with their existing columns."""

from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

_STASH_PREFIX = "own_"


def stashed_name(name: str) -> str:
    """Return the name that ``stash_columns`` gives an input column. It contains no dots and needs no quoting."""
    return _STASH_PREFIX + quote(name, safe="").replace(".", "%2E")


def stash_columns(docs: DataFrame, working_column: str = "text") -> DataFrame:
    """Rename every column to its ``stashed_name`` to avoid collisions, and add a copy of ``working_column``."""
    renamed = docs.toDF(*map(stashed_name, docs.columns)).withColumn(
        working_column, col(stashed_name(working_column))
    )
    return (
        renamed.withColumn("text", text_or_empty())
        if working_column == "text"
        else renamed
    )


def restore_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo ``stash_columns``: select the original columns, then ``added_columns``, which replace any of the same name."""
    original_names = (
        unquote(name.removeprefix(_STASH_PREFIX))
        for name in df.columns
        if name.startswith(_STASH_PREFIX)
    )
    return df.select(
        *(
            col(stashed_name(name)).alias(name)
            for name in non_conflicting_names(original_names, added_columns)
        ),
        *added_columns
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression exactly once per row.

    The optimizer would otherwise inline the expressions into later filters, or into lambdas that run once per word.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*non_conflicting_names(df.columns, columns), inline(array(fields)))


def non_conflicting_names(names: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return the ``names`` that are not in ``reserved``, comparing case-insensitively as Spark does."""
    reserved_lower = {name.lower() for name in reserved}
    return [name for name in names if name.lower() not in reserved_lower]
