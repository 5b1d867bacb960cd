"""Name-based lookup of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrid.queries import (
    aggregates,
    distances,
    estimates,
    iterative,
    matrices,
    ordering,
    streams,
    text_files,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every public function of ``(spark, data_dir)`` in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            text_files,
            aggregates,
            ordering,
            distances,
            matrices,
            estimates,
            iterative,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_parameter_names(function) - {"folder"} == {"spark", "data_dir"}
    }


def writes_tables(query: Query) -> bool:
    """Return whether the query accepts a ``folder`` for its output tables."""
    return "folder" in _get_parameter_names(query)


def _get_parameter_names(function: Callable) -> set[str]:
    return set(inspect.signature(function).parameters)
