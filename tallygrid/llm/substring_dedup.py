"""Removes word sequences that also occur in an earlier document, using a count-min sketch as a prefilter.

The first pass merges per-block sketches of all word windows. A window with an estimated count of 1 is guaranteed to
be unique, which rules out most windows. The second pass groups the remaining candidates by a 128-bit fingerprint and
finds the smallest ``doc_id`` of each. The sketch grows with the corpus, so its false positive rate stays constant.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.llm.arrays import (
    Texts,
    interval_mask,
    run_start_mask,
    hash_slices,
    hash_windows,
    to_string_array,
)
from tallygrid.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    CountMin,
    ShardQuery,
    keys_per_shard,
    records,
)

SKETCH_DEPTH = 2

# A word averages about six bytes, so roughly 1 in 40 unique windows passes the prefilter as a false positive.
COUNTERS_PER_BYTE = 1

_OCCURRENCE_DTYPE = np.dtype([("key", "<u8"), ("check", "<u8"), ("doc_id", "<i8")])
_DUPLICATE_FLAG_DTYPE = np.dtype([("seen_earlier", "?")])
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, space-joined) for every row.

    A word is removed if it is part of ``width`` consecutive words that also occur in a document with a smaller id.
    Windows are matched against the original input. Repeats within a document are kept, and rows with the same id are
    not deduplicated against each other. A null text has no words. A row with a null id is excluded from matching.
    """
    blocks = Blocks.deal(docs, block_bytes)
    sketch = CountMin(SKETCH_DEPTH, COUNTERS_PER_BYTE * blocks.n_bytes)

    def find_candidates(block: Block) -> np.ndarray:
        return _Windows.of(block, width).suspects(sketch)[0]

    def deduplicate_block(block: Block) -> pa.Table:
        windows = _Windows.of(block, width)
        first_occurrences, group_ids, first_words = windows.suspects(sketch)
        seen_in_block = first_occurrences["doc_id"][group_ids] < windows.doc_ids(
            first_words
        )
        first_words = first_words[
            seen_in_block | block.replies[1]["seen_earlier"][group_ids]
        ]
        is_removed = interval_mask(
            len(windows.starts), first_words, first_words + width
        )
        kept_text = _join_words(
            block.texts, windows.starts[~is_removed], windows.lengths[~is_removed]
        )
        counts = block.texts.tally(windows.starts), block.texts.tally(
            windows.starts[is_removed]
        )
        return pa.table(
            [block.ids, *counts, kept_text],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )

    blocks = blocks.ask(
        sketch.question(
            lambda block: _Windows.of(block, width).hashes(seed=0), blocks.count
        )
    )
    blocks = blocks.ask(
        ShardQuery(
            find_candidates,
            _OCCURRENCE_DTYPE,
            keys_per_shard(blocks.count),
            _flag_duplicates,
            _DUPLICATE_FLAG_DTYPE,
        )
    )
    return blocks.apply(deduplicate_block, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Windows:
    """A block's words, and the first word index of each window that lies within one document with a non-null id."""

    block: Block
    width: int
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, block: Block, width: int) -> "_Windows":
        starts, lengths = block.texts.words()
        doc_indices = block.texts.owners(starts)
        end_doc_indices = doc_indices[width - 1 :]
        is_valid_window = (
            doc_indices[: len(end_doc_indices)] == end_doc_indices
        ) & block.has_id[end_doc_indices]
        return cls(
            block, width, starts, lengths, doc_indices, np.flatnonzero(is_valid_window)
        )

    def hashes(self, seed: int) -> np.ndarray:
        word_hashes = hash_slices(
            self.block.texts.data, self.starts, self.lengths, seed
        )
        return hash_windows(word_hashes, self.width)[self.first_words]

    def doc_ids(self, words: np.ndarray) -> np.ndarray:
        return self.block.id_numbers[self.owners[words]]

    def suspects(self, sketch: CountMin) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first occurrence of each candidate duplicate, and every occurrence's group id and first word index."""
        keys = self.hashes(seed=0)
        is_candidate = sketch.estimate(keys, self.block.replies[0]) > 1
        first_words = self.first_words[is_candidate]
        check_hashes = self.hashes(seed=1)[is_candidate]
        doc_ids = self.doc_ids(first_words)
        return (
            *_find_first_occurrences(
                records(
                    _OCCURRENCE_DTYPE,
                    key=keys[is_candidate],
                    check=check_hashes,
                    doc_id=doc_ids,
                )
            ),
            first_words,
        )


def _find_first_occurrences(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's occurrence with the smallest id, in key order, and each input's index into that result."""
    order = np.lexsort((sightings["check"], sightings["key"]))
    sorted_occurrences = sightings[order]
    is_group_start = run_start_mask(
        sorted_occurrences["key"], sorted_occurrences["check"]
    )
    first_occurrences = sorted_occurrences[is_group_start]
    group_ids = np.empty(len(order), np.int64)
    first_occurrences["doc_id"] = np.minimum.reduceat(
        sorted_occurrences["doc_id"], np.flatnonzero(is_group_start)
    )
    group_ids[order] = np.cumsum(is_group_start) - 1
    return first_occurrences, group_ids


def _flag_duplicates(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first_occurrences, group_ids = _find_first_occurrences(sightings)
    return np.arange(len(group_ids)), records(
        _DUPLICATE_FLAG_DTYPE,
        seen_earlier=first_occurrences["doc_id"][group_ids] < sightings["doc_id"],
    )


def _join_words(texts: Texts, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    doc_indices = texts.owners(starts)
    lengths_with_separator = lengths + ~run_start_mask(doc_indices[::-1])[::-1]
    data = texts.data.copy()
    data[starts + lengths] = ord(" ")
    sizes = np.bincount(doc_indices, lengths_with_separator, len(texts)).astype(
        np.int64
    )
    return to_string_array(
        data[interval_mask(len(data), starts, starts + lengths_with_separator)],
        sizes,
        pa.string(),
    )
