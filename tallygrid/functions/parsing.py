"""Parsers for the two text formats: one integer per line, and one ``row column value`` triple per line."""

from pyspark.sql import Column
from pyspark.sql.functions import struct, substring_index, when

# An optional sign followed by ASCII digits. A cast alone would also accept leading and trailing whitespace.
_INTEGER = "[+-]?[0-9]++"
INTEGER_LINE = rf"\A{_INTEGER}\z"
TRIPLE_LINE = rf"\A{_INTEGER} {_INTEGER} {_INTEGER}(?: |\z)"

# Sentinel row index that marks a triple as a vector entry.
VECTOR_ROW = -1

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
BAD_INDEX = "bad_index"


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a signed 64-bit integer, returning null if it is invalid."""
    return when(text.rlike(INTEGER_LINE), text.try_cast("bigint"))


def integer_status(text: Column, parsed: Column) -> Column:
    """Return the validation status of an integer line: ``OK`` or the reason it is invalid."""
    return (
        when(parsed.isNotNull(), OK)
        .when(text == "", BLANK)
        .when(text.rlike(INTEGER_LINE), OUT_OF_RANGE)
        .otherwise(MALFORMED)
    )


def parse_triple(text: Column) -> Column:
    """Parse the first three tokens of a line into a struct ``(i, j, v)``, returning null if the line is malformed.

    A field is null if its value overflows 64 bits.
    """

    def parse_token(position: int) -> Column:
        return substring_index(substring_index(text, " ", position), " ", -1).try_cast(
            "bigint"
        )

    return when(
        text.rlike(TRIPLE_LINE),
        struct(
            parse_token(1).alias("i"),
            parse_token(2).alias("j"),
            parse_token(3).alias("v"),
        ),
    )


def triple_status(triple: Column) -> Column:
    """Return ``OK`` if a parsed triple is a valid matrix cell or vector entry, or else the reason it is invalid."""
    i, j, v = triple["i"], triple["j"], triple["v"]
    return (
        when(i.isNull() | j.isNull() | v.isNull(), MALFORMED)
        .when((i < VECTOR_ROW) | (j < 0), BAD_INDEX)
        .otherwise(OK)
    )
