"""Restores words obfuscated by leetspeak, letter spacing or repeated characters, using a noisy-channel model.

Each character of a suspicious span has a few candidate decodings, each with the channel probability that a writer
would obfuscate it that way. The candidates form a lattice. Viterbi decoding finds the most likely path under the
channel probabilities and a character 4-gram model of the corpus. Ordinary words have a single path and are skipped.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.llm.arrays import (
    add_derived_columns,
    to_code_points,
    split_batches,
    to_python_strings,
)

# Model alphabet: a word boundary symbol, a to z, and five buckets for all non-ASCII characters.
ALPHABET_SIZE = 32
NGRAM_ORDER = 4

# Letters that each digit or special character may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "*": "aeiou",
}

# Channel model log-probabilities.
LOG_PROB_SUBSTITUTION = math.log(0.5)
LOG_PROB_LITERAL = math.log(0.0005)
LOG_PROB_REPEAT = math.log(0.3)
LOG_PROB_LETTER_SPACING = math.log(0.98)
LOG_PROB_WORD_BOUNDARY = math.log(0.02)

_OBFUSCATION_PATTERN = re.compile(
    r"""(?<![\w@$])
    (?: [\w@$] (?: [ .*-] [\w@$!] (?![\w@$]) ){2,}+                 # single characters between separators
      | (?= [^\W\d_]*+ (?: [\d@$_] | [!*]++\w ) | \w*?(\w)\1\1 )    # a word with a sign, or a letter three times
        [\w@$]++ (?: [!*]++ [\w@$]++ )*+
    )""",
    re.VERBOSE,
)
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model, indexed as ``log_probs[context * ALPHABET_SIZE + symbol]``.

    The context encodes the previous three symbols of the current word.
    """

    log_probs: np.ndarray

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode every suspicious span. Nulls are treated as empty strings."""
        cached_decode = cache(self.decode)
        restored = (
            _OBFUSCATION_PATTERN.sub(
                lambda match: cached_decode(match[0]), text.lower()
            )
            for text in to_python_strings(texts)
        )
        return pa.array(restored, pa.string())

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a span. A span without letters, such as a number, is left unchanged."""
        if not any(map(str.isalpha, span)):
            return span
        log_probs, states, prev_char = memoryview(self.log_probs), {0: (0.0, None)}, ""
        for char in span:
            next_states = {}
            for output, symbol, channel_log_prob in _lattice_edges(
                char, char == prev_char
            ):
                for context, (score, path) in states.items():
                    score += channel_log_prob
                    if symbol is not None and (symbol or context):
                        score += log_probs[context * ALPHABET_SIZE + symbol]
                        context = (
                            (context * ALPHABET_SIZE + symbol) % _NUM_CONTEXTS
                            if symbol
                            else 0
                        )
                    if context not in next_states or score > next_states[context][0]:
                        next_states[context] = score, (path, output)
            states, prev_char = next_states, char
        _, path = states[
            max(
                states,
                key=lambda context: states[context][0]
                + (context and log_probs[context * ALPHABET_SIZE]),
            )
        ]
        backtrace = []
        while path:
            path, output = path
            backtrace.append(output)
        return "".join(reversed(backtrace))


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model on all words in the corpus, smoothed with Witten-Bell interpolation.

    Counts are pre-aggregated within each task before the shuffle. An empty corpus yields the uniform model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
        for batch in split_batches(batches, "text", 1 << 18):
            np.add.at(
                totals,
                _extract_ngrams(
                    "\n".join([*to_python_strings(batch["text"]), ""]).lower()
                ),
                1,
            )
        yield pa.record_batch(
            {"ngram": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_ngrams, "ngram bigint, n bigint")
        .groupBy("ngram")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), ALPHABET_SIZE**NGRAM_ORDER
    ).reshape([ALPHABET_SIZE] * NGRAM_ORDER)
    counts.flat[0] = 0
    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for backoff_level in reversed(range(NGRAM_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(backoff_level)))
        n_continuations = np.maximum(
            np.count_nonzero(marginal_counts, axis=-1, keepdims=True), 1
        )
        probs = (marginal_counts + n_continuations * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    return CharacterModel(np.log(probs).astype(np.float32).ravel())


def deobfuscate_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text. Null text becomes an empty string."""
    return add_derived_columns(
        docs, "text", "restored string", lambda texts: [model.restore_all(texts)]
    )


def _encode_symbols(code_points: np.ndarray | int) -> np.ndarray | int:
    return (code_points > 127) * (27 + code_points % 5) + (
        (code_points > 96) & (code_points < 123)
    ) * (code_points % 32)


def _extract_ngrams(text: str) -> np.ndarray:
    """Return the integer-encoded n-gram ending at each symbol, with the context truncated at word boundaries."""
    symbols = np.pad(_encode_symbols(to_code_points(text)), (NGRAM_ORDER - 1, 0))
    ngrams = symbols[NGRAM_ORDER - 1 :].copy()
    in_word = True
    for lag in range(1, NGRAM_ORDER):
        lagged_symbols = symbols[NGRAM_ORDER - 1 - lag : -lag] * in_word
        ngrams += lagged_symbols * ALPHABET_SIZE**lag
        in_word = lagged_symbols > 0
    return ngrams


def _lattice_edges(char: str, is_repeat: bool) -> list[tuple[str, int | None, float]]:
    """Return a character's lattice edges as (output text, symbol or None for a deletion, channel log-probability)."""
    deletions = [("", None, LOG_PROB_REPEAT)] * is_repeat
    if char.isalpha():
        return [(char, _encode_symbols(ord(char)), 0.0), *deletions]
    substitutions = [
        (letter, _encode_symbols(ord(letter)), LOG_PROB_SUBSTITUTION)
        for letter in HOMOGLYPHS.get(char, "")
    ]
    if char in " ._*-":
        return [
            *substitutions,
            ("", None, LOG_PROB_LETTER_SPACING),
            (char, 0, LOG_PROB_WORD_BOUNDARY),
        ]
    return [
        *substitutions,
        (char, 0, 0.0 if is_repeat else LOG_PROB_LITERAL),
        *deletions,
    ]
