"""Distributed key lookups for operators that compare text windows across the whole corpus.

Documents are hash-partitioned once into blocks of a few megabytes. To look up its keys, a block sends each distinct
key once to the shard that owns it, and the shard replies. A hot key that occurs in every document therefore costs
one entry per block, not per occurrence, and block and shard sizes stay constant as the corpus grows. All records
from one block to one shard are shuffled as a single compressed row, at about two bytes per key.

Every step is a deterministic function of the input rows, so Spark can recompute partitions after an executor loss.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from tallygrid.llm.arrays import Texts, run_start_mask, mix64, salt_from_seed
from tallygrid.llm.rows import text_or_empty
from tallygrid.plans.sizing import ceil_div, compute_task_count

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8

# Estimates are capped at the limit of exact integer counting in float32. These counters saturate and never wrap.
MAX_COUNT_ESTIMATE = 1 << 24

_MESSAGE_SCHEMA = "block int, shard int, size int, payload binary"
_KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u2")])
_ESTIMATE_DTYPE = np.dtype([("count", "<u4")])


@dataclass(frozen=True)
class Block:
    """The document ``ids`` and ``texts`` of one block, and the shard ``replies`` to each query run so far."""

    ids: pa.Array
    texts: Texts
    replies: list[np.ndarray]

    @property
    def has_id(self) -> np.ndarray:
        """Boolean mask of the documents with a non-null id."""
        return self.ids.is_valid().to_numpy(zero_copy_only=False)

    @property
    def id_numbers(self) -> np.ndarray:
        """Document ids as a NumPy array, with nulls replaced by 0."""
        return self.ids.fill_null(0).to_numpy()


@dataclass(frozen=True)
class ShardQuery:
    """A request/reply exchange between blocks and shards.

    ``ask`` returns a block's request records, of dtype ``asked``, sorted ascending by their unsigned ``key`` field.
    Each shard owns a range of ``keys_per_shard`` consecutive keys. ``answer`` takes all requests for a shard and
    returns the index of the request that each reply belongs to, in ascending order, and the replies, of dtype
    ``replied``. A block receives its replies in request order.
    """

    ask: Callable[[Block], np.ndarray]
    asked: np.dtype
    keys_per_shard: int
    answer: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    replied: np.dtype


@dataclass(frozen=True)
class Blocks:
    """A corpus of ``n_bytes`` partitioned into ``count`` blocks, with the shard replies received so far."""

    rows: DataFrame
    n_bytes: int
    count: int
    tasks: int
    replies: tuple[DataFrame, ...] = ()
    reply_types: tuple[np.dtype, ...] = ()

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition documents by id, which spreads duplicates and sources evenly and co-locates equal ids."""
        docs = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        n_bytes = docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        n_tasks = compute_task_count(
            docs.sparkSession, n_bytes, block_bytes * BLOCKS_PER_TASK
        )
        n_blocks = n_tasks * ceil_div(n_bytes, block_bytes * n_tasks)
        doc_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
        rows = docs.withColumn("block", pmod(doc_hash, lit(n_blocks)).cast("int"))
        return cls(rows.repartitionById(n_tasks, "block"), n_bytes, n_blocks, n_tasks)

    def ask(self, query: ShardQuery) -> "Blocks":
        """Return a copy of these blocks with the replies to ``query`` appended."""

        def build_requests(block_id: int, block: Block) -> pa.Table:
            requests = query.ask(block)
            shard_ids = (requests["key"] // np.uint64(query.keys_per_shard)).astype(
                np.int64
            )
            return _pack_messages(requests, np.full(len(requests), block_id), shard_ids)

        def build_replies(messages: pa.Table) -> pa.Table:
            block_ids = np.repeat(
                messages["block"].to_numpy(), messages["size"].to_numpy()
            )
            request_indices, replies = query.answer(
                _unpack_records(messages, query.asked)
            )
            return _pack_messages(
                replies,
                block_ids[request_indices],
                np.full(len(replies), messages["shard"][0].as_py()),
            )

        requests_df = self._each(build_requests, _MESSAGE_SCHEMA).repartitionById(
            self.tasks, "shard"
        )
        replies_df = (
            requests_df.groupBy("shard")
            .applyInArrow(build_replies, _MESSAGE_SCHEMA)
            .repartition(self.tasks, "block")
        )
        return replace(
            self,
            replies=(*self.replies, replies_df),
            reply_types=(*self.reply_types, query.replied),
        )

    def apply(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the output rows as a DataFrame."""
        return self._each(lambda _, block: func(block), schema)

    def _each(self, func: Callable[[int, Block], pa.Table], schema: str) -> DataFrame:
        reply_types = self.reply_types

        def process_block(rows: pa.Table, messages: pa.Table | None) -> pa.Table:
            rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            replies = [
                _unpack_records(
                    messages.filter(pc.field("question") == query_id).sort_by("shard"),
                    dtype,
                )
                for query_id, dtype in enumerate(reply_types)
            ]
            block = Block(
                rows["doc_id"].combine_chunks(), Texts.of(rows["text"]), replies
            )
            return func(rows["block"][0].as_py(), block)

        if not self.replies:
            return self.rows.groupBy("block").applyInArrow(
                lambda rows: process_block(rows, None), schema
            )
        tagged_replies = (
            df.withColumn("question", lit(query_id))
            for query_id, df in enumerate(self.replies)
        )
        messages = reduce(DataFrame.unionByName, tagged_replies).repartitionById(
            self.tasks, "block"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


@dataclass(frozen=True)
class CountMin:
    """A distributed count-min sketch with ``depth`` rows of ``width`` counters. Counts may be overestimated.

    Each block builds a sparse sketch of its own hashes, listing only the nonzero counters. Each shard sums one range
    of counters and returns the merged values to the blocks that sent them, so no machine holds the full sketch.
    """

    depth: int
    width: int

    def question(
        self, hash_func: Callable[[Block], np.ndarray], shards: int
    ) -> ShardQuery:
        """Build the query that merges the per-block sketches of the hashes returned by ``hash_func``."""
        counters_per_shard = ceil_div(self.depth * self.width, shards)

        def build_sketch(block: Block) -> np.ndarray:
            counters, counts = np.unique(
                self._counters(hash_func(block)), return_counts=True
            )
            return records(
                _KEY_COUNT_DTYPE,
                key=counters,
                count=np.minimum(counts, np.iinfo(np.uint16).max),
            )

        def merge_sketches(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counters = (sketches["key"] % np.uint64(counters_per_shard)).view(np.int64)
            merged = np.zeros(counters_per_shard, np.float32)
            np.add.at(merged, counters, sketches["count"].astype(np.float32))
            return np.arange(len(sketches)), records(
                _ESTIMATE_DTYPE, count=np.minimum(merged[counters], MAX_COUNT_ESTIMATE)
            )

        return ShardQuery(
            build_sketch,
            _KEY_COUNT_DTYPE,
            counters_per_shard,
            merge_sketches,
            _ESTIMATE_DTYPE,
        )

    def estimate(self, hashes: np.ndarray, reply: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count, possibly overestimated, of each hash that a block queried."""
        _, reply_indices = np.unique(self._counters(hashes), return_inverse=True)
        return (
            reply["count"][reply_indices].reshape(self.depth, len(hashes)).min(axis=0)
        )

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        width = np.uint64(self.width)
        return np.concatenate(
            [
                mix64(hashes + salt_from_seed(row)) % width + row * width
                for row in range(self.depth)
            ]
        )


def keys_per_shard(shards: int) -> int:
    """Return the size of each shard's range of the 64-bit key space, using at least two shards."""
    return ceil_div(1 << 64, max(2, shards))


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        result[name] = fields[name]
    return result


def _pack_messages(
    data: np.ndarray, block_ids: np.ndarray, shards: np.ndarray
) -> pa.Table:
    """Serialize each run of records with the same block and shard into one compressed row."""
    starts = np.flatnonzero(run_start_mask(block_ids, shards))
    sizes = np.diff(starts, append=len(data))
    codec = pa.Codec("zstd")
    payloads = []
    for start, size in zip(starts, sizes):
        chunk = data[start : start + size].copy()
        if "key" in chunk.dtype.names:
            chunk["key"][1:] = np.diff(chunk["key"])
        # Delta-encoding the keys and byte-shuffling the records makes the payload highly compressible.
        payloads.append(
            codec.compress(
                chunk.view(np.uint8).reshape(size, -1).T.tobytes(), asbytes=True
            )
        )
    columns = {"block": block_ids[starts], "shard": shards[starts], "size": sizes}
    int_columns = {name: column.astype(np.int32) for name, column in columns.items()}
    return pa.table({**int_columns, "payload": pa.array(payloads, pa.binary())})


def _unpack_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize messages into a single structured array, in message order."""
    sizes = messages["size"].to_pylist()
    codec = pa.Codec("zstd")
    start = 0
    data = np.empty(sum(sizes), dtype)
    for size, payload in zip(sizes, messages["payload"].to_pylist()):
        chunk = data[start : start + size]
        byte_planes = np.frombuffer(
            codec.decompress(payload, size * dtype.itemsize), np.uint8
        ).reshape(-1, size)
        chunk.view(np.uint8).reshape(size, -1)[:] = byte_planes.T
        if "key" in dtype.names:
            chunk["key"] = np.cumsum(chunk["key"])
        start += size
    return data
