"""Exact substring deduplication of a corpus using a partitioned sparse suffix array.

Every substring of the minimum length has an anchor: its minimizer, the k-gram with the smallest hash, where k is
about a third of that length. Equal substrings have equal anchors, so only the suffixes at anchors need sorting, and
they can be partitioned by anchor hash. Each suffix carries its stretch (super-k-mer), the span of text covered by
the substrings that share the anchor. A count-min sketch first filters out anchors that occur once. Blocks
deduplicate their stretches before sending them, and each shard scans its own enhanced suffix array.

A hot anchor can be too frequent for one shard. Its stretches are instead sent as one suffix per byte offset,
partitioned by the hash of the whole substring, which removes the skew without missing any repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallygrid.llm import arrays
from tallygrid.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    CountMin,
    ShardQuery,
    keys_per_shard,
    records,
)
from tallygrid.llm.suffix_arrays import PaddedStrings, find_maximal_repeats

SKETCH_DEPTH = 2
COUNTERS_PER_ANCHOR = 16
HOT_ANCHOR_THRESHOLD = 50_000

_REPEAT_DTYPE = np.dtype(
    [
        ("stretch", "<i4"),
        ("before", "<u2"),
        ("after", "<u2"),
        ("doc_id", "<i8"),
        ("start", "<i8"),
        ("count", "<i8"),
    ]
)
_GROUPS_SCHEMA = "first_doc_id bigint, first_start bigint, length bigint, n_occurrences bigint, doc_id bigint, start bigint"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 100,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and byte offset ``start`` for each occurrence of a maximal repeat of ``min_length`` bytes or more.

    A repeat is identified by its ``length`` and first occurrence (``first_doc_id``, ``first_start``), and each row
    includes its ``n_occurrences``. Repeats are maximal within one anchor's stretch, so a longer repeat is reported as
    a chain of overlapping groups that cover it. Texts are compared as UTF-8 bytes. Rows with a null text or id are
    ignored, and rows with a duplicate id count as separate occurrences.
    """
    search, blocks = _search_repeats(
        docs, min_length, hot_anchor_threshold, block_bytes
    )

    def build_occurrence_table(block: Block) -> pa.Table:
        repeats, text_indices, starts = search.occurrences(block)
        length = repeats["before"].astype(np.int64) + repeats["after"]
        columns = (
            repeats["doc_id"],
            repeats["start"],
            length,
            repeats["count"],
            block.id_numbers[text_indices],
            starts,
        )
        return pa.table(
            list(columns),
            names=[field.split()[0] for field in _GROUPS_SCHEMA.split(",")],
        )

    return blocks.apply(build_occurrence_table, _GROUPS_SCHEMA)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, merged ``removed`` byte spans and ``kept`` bytes after deduplication.

    For each group from ``find_repeat_groups``, every occurrence is removed except the first, ordered by id and then
    start. Occurrences may overlap and may split a multi-byte character, which is why ``kept`` is binary. A null text
    is treated as empty. Rows with the same id and text produce the same output. A row with a null id is left intact
    and does not affect other rows.
    """
    search, blocks = _search_repeats(
        docs, min_length, hot_anchor_threshold, block_bytes
    )

    def deduplicate_block(block: Block) -> pa.Table:
        texts = block.texts
        repeats, text_indices, starts = search.occurrences(block)
        is_duplicate = (repeats["doc_id"] != block.id_numbers[text_indices]) | (
            repeats["start"] != starts
        )
        starts, repeats = (texts.bounds[text_indices] + starts)[is_duplicate], repeats[
            is_duplicate
        ]
        drop_mask = arrays.interval_mask(
            len(texts.data), starts, starts + repeats["before"] + repeats["after"]
        )
        starts, ends = arrays.find_runs(drop_mask)
        text_indices, n_bytes = texts.owners(starts), np.diff(texts.bounds) - 1
        n_kept = n_bytes - np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays(
            [pos - texts.bounds[text_indices] for pos in (starts, ends)],
            ["start", "end"],
        )
        drop_mask[texts.bounds[1:] - 1] = True
        removed = arrays.to_list_array(spans, texts.tally(starts))
        kept = arrays.to_string_array(texts.data[~drop_mask], n_kept)
        return pa.table(
            {"doc_id": block.ids, "n_bytes": n_bytes, "removed": removed, "kept": kept}
        )

    return blocks.apply(deduplicate_block, _CLEANED_SCHEMA)


def _search_repeats(
    docs: DataFrame, min_length: int, hot_anchor_threshold: int, block_bytes: int
) -> tuple["_Search", Blocks]:
    if not 16 <= min_length <= 1024:
        raise ValueError("min_length must be from 16 to 1024")
    blocks = Blocks.deal(docs, block_bytes)
    anchor_length = 8 * max(1, min_length // 24)
    n_anchors = 2 * blocks.n_bytes // (min_length - anchor_length) + 1
    search = _Search(
        min_length,
        anchor_length,
        hot_anchor_threshold,
        CountMin(SKETCH_DEPTH, COUNTERS_PER_ANCHOR * n_anchors),
    )
    blocks = blocks.ask(
        search.sketch.question(lambda block: search.anchors(block)[0], blocks.count)
    )
    repeat_query = ShardQuery(
        search.stretches,
        search.stretch_type,
        keys_per_shard(blocks.count),
        search.repeats,
        _REPEAT_DTYPE,
    )
    return search, blocks.ask(repeat_query)


@dataclass(frozen=True)
class _Search:
    """The per-block and per-shard stages of the repeat search."""

    min_length: int
    anchor_length: int
    hot_anchor: int
    sketch: CountMin

    @property
    def reach(self) -> int:
        """Maximum number of bytes a stretch can extend to the left of its anchor."""
        return self.min_length - self.anchor_length

    @property
    def stretch_type(self) -> np.dtype:
        """Record dtype of a stretch: key, left and right context, index in its block, first anchor position and count."""
        return np.dtype(
            [
                ("key", "<u8"),
                ("left", "u1", self.reach),
                ("right", "u1", self.min_length),
                *_REPEAT_DTYPE.descr,
            ]
        )

    def anchors(self, block: Block) -> list[np.ndarray]:
        """Return each anchor's hash and position, and the start offsets of the first and last substring it anchors."""
        texts = block.texts
        uint64_view = arrays.sliding_uint64(block.texts.data)
        results = []
        ends = np.where(
            block.has_id,
            np.maximum(texts.bounds[1:] - self.min_length, texts.bounds[:-1]),
            0,
        )
        is_valid_start = arrays.interval_mask(
            len(texts.data), np.minimum(texts.bounds[:-1], ends), ends
        )
        for offset in range(
            0, len(is_valid_start) - self.min_length, arrays.CHUNK_SIZE
        ):
            word_hashes = arrays.mix64(
                uint64_view[
                    offset : offset + arrays.CHUNK_SIZE + self.min_length - 8
                ].copy()
            )
            hashes = word_hashes[: len(word_hashes) - self.anchor_length + 8]
            for shift in range(8, self.anchor_length, 8):
                hashes = (
                    hashes * (arrays.salt_from_seed(shift) | 1)
                    + word_hashes[shift : shift + len(hashes)]
                )
            starts = np.flatnonzero(is_valid_start[offset : offset + arrays.CHUNK_SIZE])
            positions = _find_minimizers(hashes, self.reach + 1)[starts]
            is_first = arrays.run_start_mask(positions)
            last = arrays.run_start_mask(positions[::-1])[::-1]
            results.append(
                (
                    hashes[positions[is_first]],
                    offset + positions[is_first],
                    offset + starts[is_first],
                    offset + starts[last],
                )
            )
        empty_result = (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
        hashes, positions, first, last = map(
            np.concatenate, zip(empty_result, *results)
        )
        is_first = arrays.run_start_mask(positions)
        return [
            hashes[is_first],
            positions[is_first],
            first[is_first],
            last[arrays.run_start_mask(positions[::-1])[::-1]],
        ]

    def suspects(self, block: Block) -> list[np.ndarray]:
        """Return each candidate stretch's key, position, left and right lengths, and id; duplicates sort earliest first."""
        keys, positions, first, last = self.anchors(block)
        counts = self.sketch.estimate(keys, block.replies[0])
        is_hot = counts > self.hot_anchor
        is_regular = (counts > 1) & ~is_hot
        hot_starts = arrays.concat_ranges(first[is_hot], (last - first + 1)[is_hot])
        positions, first, last = (
            np.concatenate([column[is_regular], hot_starts])
            for column in (positions, first, last)
        )
        content_hashes = [
            arrays.hash_slices(
                block.texts.data, first, last - first + self.min_length, seed
            )
            for seed in (0, 1)
        ]
        # Minimizer hashes are biased low, so rehash them to avoid sending most stretches to the first shards.
        keys = np.concatenate(
            [
                arrays.mix64(keys[is_regular]),
                content_hashes[0][len(positions) - len(hot_starts) :],
            ]
        )
        text_indices = block.texts.owners(positions)
        order = np.lexsort(
            (
                positions - block.texts.bounds[text_indices],
                block.id_numbers[text_indices],
                *content_hashes,
                keys,
            )
        )
        stretch_ids = (
            np.cumsum(
                arrays.run_start_mask(
                    keys[order], *(hashes[order] for hashes in content_hashes)
                )
            )
            - 1
        )
        return [
            *(
                column[order]
                for column in (
                    keys,
                    positions,
                    positions - first,
                    last + self.min_length - positions,
                )
            ),
            stretch_ids,
        ]

    def stretches(self, block: Block) -> np.ndarray:
        """Return one record for each distinct candidate stretch in a block."""
        *columns, stretch_ids = self.suspects(block)
        keys, positions, before, after = (
            column[arrays.run_start_mask(stretch_ids)] for column in columns
        )
        padded = np.pad(block.texts.data, (self.reach, self.min_length))
        context = sliding_window_view(padded, self.reach + self.min_length)[positions]
        text_indices = block.texts.owners(positions)
        return records(
            self.stretch_type,
            key=keys,
            left=context[:, : self.reach][:, ::-1]
            * (np.arange(self.reach) < before[:, None]),
            right=context[:, self.reach :]
            * (np.arange(self.min_length) < after[:, None]),
            stretch=np.arange(len(keys)),
            before=before,
            after=after,
            doc_id=block.id_numbers[text_indices],
            start=positions - block.texts.bounds[text_indices],
            count=np.bincount(stretch_ids),
        )

    def repeats(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each maximal repeat in a shard, once for every stretch that contains it."""
        # Add a stretch twice if it occurs several times in its block, so that it forms an LCP interval with itself.
        entries = np.concatenate(
            [np.arange(len(stretches)), np.flatnonzero(stretches["count"] > 1)]
        )
        suffixes = PaddedStrings(
            stretches["right"][entries], stretches["after"][entries]
        )
        left_contexts = PaddedStrings(
            stretches["left"][entries], stretches["before"][entries]
        )
        matches = find_maximal_repeats(
            suffixes, left_contexts, self.anchor_length, self.min_length
        )

        is_original = matches.members < len(stretches)
        members = matches.members[is_original]
        repeat_ids = np.repeat(np.arange(len(matches.sizes)), matches.sizes)[
            is_original
        ]
        group_starts = np.flatnonzero(arrays.run_start_mask(repeat_ids))
        corpus_order = np.lexsort((stretches["start"], stretches["doc_id"]))
        earliest = corpus_order[
            np.minimum.reduceat(np.argsort(corpus_order)[members], group_starts)
        ]
        counts = np.add.reduceat(stretches["count"][members], group_starts)
        order = np.argsort(members, kind="stable")
        members = members[order]
        repeat_ids = repeat_ids[order]
        return members, records(
            _REPEAT_DTYPE,
            stretch=stretches["stretch"][members],
            before=matches.before[repeat_ids],
            after=matches.after[repeat_ids],
            doc_id=stretches["doc_id"][earliest][repeat_ids],
            start=(stretches["start"][earliest] - matches.before)[repeat_ids],
            count=counts[repeat_ids],
        )

    def occurrences(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the repeat record, text index and start offset within the text for every occurrence in a block."""
        _, positions, _, _, stretch_ids = self.suspects(block)
        repeats = block.replies[1]
        stretch_counts = np.bincount(stretch_ids)
        sizes = stretch_counts[repeats["stretch"]]
        positions = positions[
            arrays.concat_ranges(
                arrays.offsets(stretch_counts)[repeats["stretch"]], sizes
            )
        ]
        repeats = np.repeat(repeats, sizes)
        text_indices = block.texts.owners(positions)
        return (
            repeats,
            text_indices,
            positions - repeats["before"] - block.texts.bounds[text_indices],
        )


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span = span + shift
    return minima.astype(np.uint32).astype(np.int64)
