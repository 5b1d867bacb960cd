"""Array and text column expressions that run in the JVM and scale near-linearly with text length."""

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_POWERS_OF_TWO = f"array({', '.join(str(1 << power) for power in range(31))})"


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal from nested lists and dictionaries. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def find_all(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a regex as an array of strings."""
    return regexp_extract_all(text, lit(pattern), 0)


def hash_elements(items: Column) -> Column:
    """Return the 64-bit hash of each array element."""
    return transform(items, lambda item: xxhash64(item))


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` consecutive elements. Shorter arrays yield an empty result.

    ``items`` is referenced repeatedly, so it must be cheap to evaluate.
    """
    first_items = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: combine(
            first, *(items[i + offset] for offset in range(1, width))
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Each pass doubles the stride (Hillis-Steele). Appending to an accumulator instead would copy it once per element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            F.filter(expr(_POWERS_OF_TWO), lambda stride: stride < size(initial)),
            initial,
            scan_step,
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``find_all`` matches as structs of ``start``, ``end`` (code points, end exclusive) and ``value``."""

    def to_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def compute_spans(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        offset_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(matches, prefix_scan(offset_deltas, operator.add), to_span)

    return let(find_all(text, pattern), compute_spans)
