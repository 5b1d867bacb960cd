"""Detects credentials in text using known patterns and Shannon entropy.

Rows are scanned independently in the JVM, without a shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from tallygrid.llm.expressions import let
from tallygrid.llm.rows import with_columns_once, restore_columns, stash_columns
from tallygrid.llm.spans import Rule, add_uncovered_spans, find_spans

ENTROPY_WINDOW = 20

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` used for keys, and the entropy threshold in bits per character at which a window is flagged."""

    alphabet: str
    min_bits: float


# Ordered from narrowest to widest. About 99% of random 32-character strings reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.digits + string.ascii_uppercase, 3.5),
    CharacterClass(string.digits + string.ascii_lowercase, 3.5),
    CharacterClass(string.digits + string.ascii_letters + "+/_-", 3.75),
)

# Known false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",  # numbers and dates
    r"^[A-Z_/+-]+$",  # uppercase words
    r"^[A-Za-z][a-z_/+-]+[0-9]{0,4}$",  # words, slugs and paths
    r"^(?:[A-Z]?[a-z]{2,}+|[_/+-][0-9]{0,8}+)++[0-9]{0,4}$",  # camel-case names, dated paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|sample|dummy|placeholder|changeme",  # placeholders in documentation
    r"(?i)abcdefgh|01234567|12345678",  # sequential letters or digits
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add two span arrays, sorted by start, to every row of ``docs``. Both are empty for a null or empty text.

    ``base_spans`` holds the matches of ``BASE_RULES``, which are never suppressed. ``spans`` adds a span of kind
    ``entropy`` for every run of key characters not contained in a base span in which some 20-character window reaches
    the entropy threshold of the run's narrowest character class, unless an ``allow_list`` pattern matches in the run.
    Duplicate rows get the same result. Pass either array to ``spans.redact`` to remove the secrets.
    """

    def is_secret(candidate: Column) -> Column:
        case_expr = when(
            candidate.rlike(
                "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
            ),
            False,
        )
        for char_class in CHARACTER_CLASSES:
            in_class = candidate.rlike(f"^[{char_class.alphabet}]++$")
            case_expr = case_expr.when(
                in_class,
                max_window_entropy(candidate, char_class.alphabet)
                >= char_class.min_bits,
            )
        return case_expr

    entropy_rule = Rule(
        "entropy", f"[{CHARACTER_CLASSES[-1].alphabet}]{{{ENTROPY_WINDOW},}}", is_secret
    )
    text = col("text")
    df = with_columns_once(
        stash_columns(docs),
        base_spans=find_spans(text, BASE_RULES),
        random=entropy_rule.spans(text),
    )
    return restore_columns(
        with_columns_once(
            df, spans=add_uncovered_spans(col("base_spans"), col("random"))
        ),
        "base_spans",
        "spans",
    )


def max_window_entropy(
    candidate: Column, alphabet: str, window: int = ENTROPY_WINDOW
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any sliding window of a string over ``alphabet``.

    The entropy of a window is log2(window) - sum(c * log2(c)) / window over its character counts c. Each step changes
    two counts, so the sum is updated with two table lookups. Returns 0 for a string shorter than the window.
    """
    entropy_terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = lit(
        [after - before for before, after in zip(entropy_terms, entropy_terms[1:])]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = state["counts"]
        decrement = when(outgoing >= 0, term_deltas[counts[outgoing] - 1]).otherwise(
            0.0
        )
        total = state["total"] + when(incoming == outgoing, 0.0).otherwise(
            term_deltas[counts[incoming]] - decrement
        )
        return make_state(
            transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            ),
            total,
            when(step["full"], least(state["least"], total)).otherwise(state["least"]),
        )

    def build_steps(codes: Column) -> Column:
        def make_step(code: Column, i: Column) -> Column:
            outgoing = coalesce(get(codes, i - window), lit(-1))
            return struct(
                code.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window - 1).alias("full"),
            )

        return transform(codes, make_step)

    codes = transform(
        split(candidate, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    initial_state = make_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(entropy_terms[window])
    )
    return (
        math.log2(window)
        - aggregate(let(codes, build_steps), initial_state, slide_window)["least"]
        / window
    )
