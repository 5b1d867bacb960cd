"""Byte-level BPE encoding by corpus-level merge replay, and decoding.

Each task pre-tokenizes several megabytes of text at a time into words and deduplicates them. An inverted index maps
each mergeable token pair to its positions in those words. Merges are then replayed in rank order: each step applies
one merge at all of its positions and indexes only the new pairs on either side.
Token ids match those of the tiktoken library. No shuffle is required.
"""

import base64
import heapq
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallygrid.llm.arrays import (
    Texts,
    add_derived_columns,
    run_start_mask,
    to_python_strings,
    to_list_array,
    to_string_array,
)

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that the GPT-2 family of tokenizers uses to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MERGE_BATCH_BYTES = 8 << 20

_SEGMENTS_PER_BATCH = 4096
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of ``tokens`` by id, the sorted mergeable id ``pairs``, and their ``merged`` ids."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary where a token's rank is both its id and its merge priority. Every byte needs a rank."""
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)], np.int64
        ).T
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, pairs.copy(), merged.astype(np.int32))

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``.tiktoken`` file, by default the multilingual one in ``$TOKENIZER_DIR``. Only the driver needs it."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .split()
        )
        return cls.from_ranks(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged id of each pair, or ``_NO_MERGE``. Negative ids mark word boundaries and never merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged[indices], _NO_MERGE
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column. With ``round_trip``, also add the ``decoded`` bytes.

    Null or empty text yields no tokens. Special tokens are treated as ordinary text. Duplicate rows get the same ids.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = _encode(texts, vocabulary)
        return [ids, _decode(ids, vocabulary)] if round_trip else [ids]

    return add_derived_columns(
        docs,
        "text",
        "token_ids array<int>" + ", decoded binary" * round_trip,
        encode_batch,
        MERGE_BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null if the list is null or has an unknown id."""
    return add_derived_columns(
        encoded_df,
        "token_ids",
        "decoded binary",
        lambda ids: [_decode(ids, vocabulary)],
    )


def _encode(strings: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = _encode_deduplicated(
        _split_into_segments(strings),
        lambda segments: _encode_deduplicated(
            _pretokenize(segments), partial(_encode_words, vocabulary)
        ),
    )
    # Arrow's memory pool would otherwise retain the freed pages, which NumPy could not reuse for the next batch.
    pa.default_memory_pool().release_unused()
    return ids


def _split_into_segments(strings: pa.Array) -> pa.Array:
    """Split texts before each space that follows a visible ASCII character. No word spans such a boundary."""
    texts = Texts.of(strings)
    data = np.delete(texts.data, texts.bounds[1:] - 1)
    bounds = texts.bounds - np.arange(len(texts) + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 128)
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_string_array(data, np.diff(offsets)),
        np.diff(np.searchsorted(offsets, bounds)),
    )


def _pretokenize(segments: pa.Array) -> pa.Array:
    """Split each segment into words, in small batches because Python strings have a high memory overhead."""
    split_words = regex.compile(SPLIT_PATTERN).findall
    batches = (
        segments.slice(start, _SEGMENTS_PER_BATCH)
        for start in range(0, len(segments) or 1, _SEGMENTS_PER_BATCH)
    )
    return pa.concat_arrays(
        [
            pa.array(map(split_words, to_python_strings(batch)), pa.list_(pa.binary()))
            for batch in batches
        ]
    )


def _encode_deduplicated(
    string_lists: pa.Array, encode_func: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the concatenated token ids for each list of strings, encoding each distinct string only once."""
    dict_array = string_lists.values.dictionary_encode()
    token_ids = encode_func(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(string_lists.offsets), token_ids.values
    )


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    merged_ids = _BpeMerger(Texts.of(words), vocabulary).run()
    # A word that is in the vocabulary encodes as a single token, even if no sequence of merges produces it.
    whole_word_ids = pc.index_in(words, vocabulary.tokens)
    return pc.if_else(
        whole_word_ids.is_valid(),
        to_list_array(whole_word_ids, np.ones(len(whole_word_ids), int)),
        merged_ids,
    )


def _decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.tokens))
    )
    tokens = vocabulary.tokens.take(pc.if_else(in_range, flat_ids, None))
    decoded = pc.binary_join(
        to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pc.if_else(ids.is_valid(), decoded, None)


class _BpeMerger:
    """Applies BPE merges to a batch of words, using a linked list of tokens and an index of pending merge positions."""

    def __init__(self, words: Texts, vocabulary: Vocabulary):
        self.words, self.vocabulary = words, vocabulary
        self.tokens = vocabulary.byte_ids[words.data]
        self.tokens[words.bounds[1:] - 1] = -1
        self.next = np.arange(1, len(self.tokens) + 1)
        self.previous = self.next - 2
        self.pending = np.full(len(self.tokens), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        positions = np.flatnonzero(self.tokens >= 0)
        self._note(
            positions,
            vocabulary.merge_of(self.tokens[positions], self.tokens[positions + 1]),
        )

    def run(self) -> pa.Array:
        """Apply all merges in rank order and return the token ids of each word."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.sort(np.concatenate(self.index.pop(rank)))
            positions = positions[self.pending[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        token_positions = np.flatnonzero(self.tokens >= 0)
        return to_list_array(
            self.tokens[token_positions], self.words.tally(token_positions)
        )

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        positions = candidates
        overlaps = self.next[candidates[:-1]] == candidates[1:]
        if overlaps.any():
            # Overlapping pairs, as in "aaaa", merge left to right, so only alternate pairs are merged.
            indices = np.arange(len(positions))
            positions = positions[
                (
                    indices
                    - np.maximum.accumulate(indices * np.insert(~overlaps, 0, True))
                )
                % 2
                == 0
            ]
        successors = self.next[self.next[positions]]
        merged_ids = np.full(len(positions), rank)
        follows_merge = np.concatenate([[False], successors[:-1] == positions[1:]])
        left_ranks = self.vocabulary.merge_of(
            np.where(follows_merge, rank, self.tokens[self.previous[positions]]),
            merged_ids,
        )
        right_ranks = self.vocabulary.merge_of(merged_ids, self.tokens[successors])

        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            # A new lower-rank pair has priority and may consume tokens of the word's remaining merges, so defer those.
            prior_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
            is_ready = prior_counts == np.maximum.accumulate(
                prior_counts * run_start_mask(self.words.owners(positions))
            )
            self._note(candidates, self.pending[candidates])
            positions = positions[is_ready]
            successors = successors[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]

        removed = self.next[positions]
        self.tokens[positions], self.tokens[removed], self.pending[removed] = (
            rank,
            -1,
            _NO_MERGE,
        )
        self.next[positions], self.previous[successors] = successors, positions
        self._note(positions, right_ranks)
        self._note(self.previous[positions], left_ranks)

    def _note(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Record and enqueue the pending merge at each position. Stale index entries are skipped when popped."""
        self.pending[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:end])
