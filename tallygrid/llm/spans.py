"""Column expressions for finding, merging and redacting text spans, evaluated in the JVM.

A span is a struct of ``start`` and ``end`` (zero-based code point offsets, end exclusive) and its ``kind``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_sort,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tallygrid.llm.expressions import let, find_match_spans, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of ``pattern`` that satisfy the optional ``accepts`` predicate."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the rule's spans in ``text``. A rejected match still consumes its characters."""
        matches = find_match_spans(text, self.pattern)
        if self.accepts:
            matches = F.filter(matches, lambda match: self.accepts(match["value"]))
        return transform(
            matches, lambda match: span(match["start"], match["end"], lit(self.kind))
        )


def span(start: Column, end: Column, kind: Column) -> Column:
    """Build a span struct."""
    return struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def find_spans(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the spans of all rules, sorted by start and then by rule order."""
    return sort_by_start(concat(*(rule.spans(text) for rule in rules)))


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return array_sort(spans, lambda a, b: a["start"] - b["start"])


def add_uncovered_spans(base: Column, extra: Column) -> Column:
    """Return all ``base`` spans plus the ``extra`` spans not contained in another span, sorted by start.

    Base spans come first on ties. If several extra spans cover the same range, only the first is kept.
    """

    def sort_key(item: Column, index: Column) -> Column:
        return struct(
            item["start"].alias("start"),
            (-item["end"]).alias("back"),
            index.alias("place"),
            item.alias("of"),
        )

    def find_uncovered(sorted_keys: Column) -> Column:
        def filter_uncovered(negated_max_ends: Column) -> Column:
            return F.filter(
                sorted_keys,
                lambda key, i: (key["place"] >= size(base))
                & ((i == 0) | (key["back"] < get(negated_max_ends, i - 1))),
            )

        return let(prefix_scan(sorted_keys["back"], least), filter_uncovered)["of"]

    return sort_by_start(
        concat(
            base,
            let(sort_array(transform(concat(base, extra), sort_key)), find_uncovered),
        )
    )


def to_utf32(text: Column) -> Column:
    """Encode text with four bytes per code point, so that ``slice_utf32`` can seek to any offset in constant time."""
    return encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points ``start`` to ``end`` of a ``to_utf32`` result. Both offsets are clamped to the text."""
    start = greatest(start, lit(0))
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK), substring(encoded, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. ``spans`` must be sorted by start.

    Overlapping spans are merged and use the first span's placeholder. A text without spans is unchanged, even if null.
    """

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def render_segment(item: Column, prev_end: Column) -> Column:
            placeholder = concat(lit("["), upper(item["kind"]), lit("]"))
            tail = slice_utf32(encoded, prev_end, length(text))
            return when(item.isNull(), tail).when(
                item["start"] >= prev_end,
                concat(slice_utf32(encoded, prev_end, item["start"]), placeholder),
            )

        return array_join(
            zip_with(spans, array_prepend(max_ends, 0), render_segment), ""
        )

    redacted = let(
        to_utf32(text),
        lambda encoded: replace_spans(encoded, prefix_scan(spans["end"], greatest)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def count_spans_of_kind(spans: Column | str, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda item: item["kind"] == kind)).cast("bigint")


def format_spans(spans: Column | str) -> Column:
    """Format spans as the string ``kind:start:end,kind:start:end``."""
    return array_join(
        transform(
            spans, lambda item: concat_ws(":", item["kind"], item["start"], item["end"])
        ),
        ",",
    )
