"""Vectorized NumPy and Arrow helpers for processing text on executors: byte buffers, word splitting and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallygrid.llm.rows import non_conflicting_names

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)

# Process large arrays in chunks of this many elements so that temporaries fit in the CPU cache.
CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 byte buffer. Text ``k`` starts at ``bounds[k]`` and is newline-terminated."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string array, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            strings.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        terminated = (
            terminated.combine_chunks()
            if isinstance(terminated, pa.ChunkedArray)
            else terminated
        )
        bounds = offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds[1:], positions, "right")

    def tally(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Split on ASCII whitespace and return the start offset and byte length of each word."""
        starts, ends = find_runs(
            (self.data != 32) & ((self.data < 9) | (self.data > 13))
        )
        return starts, ends - starts


def to_python_strings(strings: pa.Array) -> list[str]:
    """Decode an Arrow string array, mapping nulls to empty strings and invalid bytes to replacement characters."""
    return [
        text.decode(errors="replace")
        for text in strings.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def salt_from_seed(seed: int) -> np.uint64:
    """Derive a well-mixed 64-bit salt from a small integer seed."""
    return mix64(np.array([seed + 1], np.uint64) * _GOLDEN_GAMMA)[0]


def distinct_pair_indices(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct pair of a small integer group ID and a 64-bit hash."""
    pair_hashes = mix64(hashes.view(np.uint64)) + mix64(
        group_ids.astype(np.uint64) + _GOLDEN_GAMMA
    )
    order = np.argsort(pair_hashes)
    return order[run_start_mask(pair_hashes[order])]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian ``uint64`` that starts at each offset of a byte array, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the 64-bit hash of each non-empty slice of a byte array. Different seeds give independent hashes."""
    windows = sliding_uint64(data)
    salt = salt_from_seed(seed)
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + CHUNK_SIZE)
        block_counts = (lengths[chunk] + 7) >> 3
        block_offsets = 8 * concat_ranges(
            np.zeros(len(block_counts), np.int64), block_counts
        )
        remaining_bytes = np.repeat(lengths[chunk], block_counts) - block_offsets
        blocks = (
            windows[np.repeat(starts[chunk], block_counts) + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        block_hashes = mix64(blocks ^ mix64(remaining_bytes.view(np.uint64) + salt))
        hashes[chunk] = np.add.reduceat(block_hashes, offsets(block_counts)[:-1])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes. Each pass up to doubles the window width."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = mix64(hashes[:-shift] + salt_from_seed(current_width)) + hashes[shift:]
        current_width += shift
    return hashes


def to_string_array(
    data: np.ndarray, sizes: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from consecutive segments of a byte array."""
    buffers = [
        None,
        pa.py_buffer(offsets(sizes).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(sizes), buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive segments of ``values``."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``target_size`` bytes or list elements of ``column``, excluding its last row."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        split_points = np.flatnonzero(
            run_start_mask(
                offsets(lengths.fill_null(0).to_numpy() + 1)[:-1] // target_size
            )
        )
        for start, end in zip(split_points, [*split_points[1:], len(batch)]):
            yield batch.slice(start, end - start)


def add_derived_columns(
    docs: DataFrame,
    input_col: str,
    derived_schema: str,
    derive_fn: Callable[[pa.Array], Sequence],
    portion: int = 1 << 20,
) -> DataFrame:
    """Add the columns that ``derive_fn`` computes from each batch of ``input_col``, overwriting any with the same names.

    ``derived_schema`` is their DDL schema, and ``portion`` is the target batch size in bytes or list elements.
    """
    derived_fields = StructType.fromDDL(derived_schema)
    column_names = docs.columns
    passthrough_cols = non_conflicting_names(docs.columns, derived_fields.names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            (batch.rename_columns(column_names) for batch in batches),
            input_col,
            portion,
        ):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *derive_fn(batch[input_col])],
                names=[*passthrough_cols, *derived_fields.names],
            )

    # Use positional column names because mapInArrow would treat a dot in a name as nested field access.
    renamed_df = docs.toDF(*(f"column{i}" for i in range(len(column_names))))
    return renamed_df.mapInArrow(
        process_partition,
        StructType(
            [*(docs.schema[name] for name in passthrough_cols), *derived_fields]
        ),
    )
