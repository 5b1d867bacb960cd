"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word shingles.

Implements the grouped prefix-filter join of Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With
shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with the same
prefix and size are collapsed into a group, group pairs are pruned by the size and positional filters, and the
remaining candidate pairs are expanded to their members and verified.

Only connected components are needed, so the join runs in two passes and never enumerates all pairs in a cluster of
near-duplicates. The first pass pairs each set with one likely match per prefix shingle. The second pairs sets that
share a prefix shingle but are still in different components, which makes the result exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallygrid.llm import arrays
from tallygrid.llm.blocks import BLOCK_BYTES, Block, Blocks, CountMin
from tallygrid.llm.rows import restore_columns, stash_columns
from tallygrid.plans.joins import KeyCensus, lookup_join
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.workspace import checkpoint, checkpoint_counted
from tallygrid.session import override_settings
from tallygrid.solvers.components import connected_components

# Frequencies are only used to sort the shingles, so a count-min sketch with one wide row is accurate enough.
SKETCH_DEPTH = 1
COUNTERS_PER_BYTE = 3

# The text shuffle is by far the largest, and its files are not needed once the shingle sets are checkpointed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_SHINGLE_SETS_SCHEMA = "doc_id bigint, n_rows bigint, size bigint, shared array<bigint>"


def near_duplicate_components(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and the input row count ``n_rows`` for each ``doc_id``.

    Shingles are word n-grams with ASCII letters lowercased. A text shorter than ``shingle_words`` is one shingle, and
    a text that is null or has no words has no shingles and no matches. Two documents match if their Jaccard similarity
    is at least ``percent`` / 100. The component id is the smallest id in the connected component. Rows with the same
    id are treated as one document with the union of their shingles. Rows with a null id cannot be referenced by an
    edge and are dropped. Shingles are compared by 64-bit hash.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    join = _PrefixFilterJoin(percent)
    shingle_sets = _build_shingle_sets(
        docs.where(col("doc_id").isNotNull()), percent, shingle_words, block_bytes
    )
    # A set with a unique shingle has no exact duplicate, so include its id in the fingerprint.
    fingerprint = _fingerprint(
        "shared", when(F.size("shared") < col("size"), col("doc_id"))
    )
    with override_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shingle_sets = checkpoint(
            shingle_sets.withColumn(
                "identity", when(F.size("shared") > 0, fingerprint)
            ),
            columnar=True,
        )

    candidate_sets = shingle_sets.where(col("identity").isNotNull())
    representatives = _Table.saved(
        candidate_sets.groupBy("identity").agg(F.min("doc_id").alias("node"))
    )
    nodes = representatives.select("node").filter(
        candidate_sets.select(col("doc_id").alias("node"), "size", "shared")
    )
    labels = _Table.saved(_relabel(representatives.df, "node", join.components(nodes)))
    component_id = coalesce("node", "doc_id").alias("component_id")
    labelled = labels.lookup(shingle_sets.drop("shared"), "identity", how="left")
    return labelled.select(
        "doc_id", col("size").alias("n_shingles"), component_id, "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per component and all rows with a null id."""
    components = near_duplicate_components(docs, percent, shingle_words)
    is_representative = col("doc_id") == col("component_id")
    duplicates = _Table.saved(
        components.where(~is_representative | (col("n_rows") > 1)).select(
            "doc_id", is_representative.alias("leads")
        )
    )
    rows = stash_columns(docs, "doc_id")
    deduplicated = duplicates.select("doc_id").filter(rows, how="left_anti")
    repeated_ids = _Table(
        duplicates.df.where("leads").select("doc_id"), duplicates.rows
    )
    if not repeated_ids.df.isEmpty():
        deduplicated = deduplicated.unionByName(
            repeated_ids.filter(rows).dropDuplicates(["doc_id"])
        )
    return restore_columns(deduplicated)


def _build_shingle_sets(
    docs: DataFrame, percent: int, width: int, block_bytes: int
) -> DataFrame:
    """Return each document's set ``size`` and its potentially ``shared`` shingles, sorted by ascending frequency.

    Unique shingles sort first and cannot be in any intersection, so only their count matters. If they fill the
    prefix, the document has no matches and ``shared`` is left empty. This is the case for most documents.
    """
    blocks = Blocks.deal(docs, block_bytes)
    sketch = CountMin(SKETCH_DEPTH, COUNTERS_PER_BYTE * blocks.n_bytes)

    def build_block_sets(block: Block) -> pa.Table:
        ids, n_rows = np.unique(block.id_numbers, return_counts=True)
        doc_indices, shingles = _hash_shingles(block, width)
        counts = sketch.estimate(shingles, block.replies[0])
        sizes, n_shared = (
            np.bincount(indices, minlength=len(ids))
            for indices in (doc_indices, doc_indices[counts > 1])
        )
        is_candidate = 100 * n_shared >= percent * sizes
        selected = np.flatnonzero((counts > 1) & is_candidate[doc_indices])
        selected = selected[
            np.lexsort((shingles[selected], counts[selected], doc_indices[selected]))
        ]
        shared = arrays.to_list_array(
            shingles[selected].view(np.int64), n_shared * is_candidate
        )
        return pa.table(
            {"doc_id": ids, "n_rows": n_rows, "size": sizes, "shared": shared}
        )

    return blocks.ask(
        sketch.question(lambda block: _hash_shingles(block, width)[1], blocks.count)
    ).apply(build_block_sets, _SHINGLE_SETS_SCHEMA)


def _hash_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, shingle hash) pairs, where the index is the id's rank in the block."""
    texts = block.texts
    starts, lengths = texts.words()
    lowercased = texts.data | (
        (texts.data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    )
    word_hashes = arrays.hash_slices(lowercased, starts, lengths)
    rows = texts.owners(starts)
    n_words = texts.tally(starts)
    window_hashes = arrays.hash_windows(word_hashes, width)
    valid_windows = np.flatnonzero(rows[: len(window_hashes)] == rows[width - 1 :])
    chunks = [(rows[valid_windows], window_hashes[valid_windows])]
    for short_width in range(1, width):
        short_rows = np.flatnonzero(n_words == short_width)
        short_hashes = word_hashes[
            arrays.concat_ranges(
                arrays.offsets(n_words)[short_rows], n_words[short_rows]
            )
        ]
        chunks.append(
            (
                short_rows,
                arrays.hash_windows(short_hashes, short_width)[::short_width]
                + arrays.salt_from_seed(short_width),
            )
        )
    rows, shingles = map(np.concatenate, zip(*chunks))
    doc_indices = np.unique(block.id_numbers, return_inverse=True)[1][rows]
    distinct = arrays.distinct_pair_indices(doc_indices, shingles)
    return doc_indices[distinct], shingles[distinct]


@dataclass(frozen=True)
class _Table:
    """A DataFrame with a row count bound, ``rows``, that decides whether joins broadcast it or salt their hot keys."""

    df: DataFrame
    rows: int

    @classmethod
    def saved(cls, df: DataFrame) -> "_Table":
        return cls(*checkpoint_counted(df, columnar=True))

    def select(self, *expressions: str) -> "_Table":
        return _Table(self.df.selectExpr(*expressions), self.rows)

    def lookup(self, facts: DataFrame, *on: str, how: str = "inner") -> DataFrame:
        return lookup_join(facts, self.df, on, how, self.rows)

    def filter(self, facts: DataFrame, how: str = "left_semi") -> DataFrame:
        return self.lookup(facts, *self.df.columns, how=how)


@dataclass(frozen=True)
class _PrefixFilterJoin:
    """A prefix-filter self-join of distinct sets, each a ``node`` with its ``size`` and ``shared`` shingles."""

    percent: int

    def components(self, nodes: DataFrame) -> list[_Table]:
        """Return the ``old`` to ``new`` label mappings that assign each node to its component, at most one per pass."""
        n_unique = col("size") - F.size("shared")
        prefix_length = expr(f"size * {100 - self.percent} div 100") + 1
        prefix = F.slice(
            "shared", 1, greatest(prefix_length - n_unique, lit(0)).cast("int")
        )
        prefixes = nodes.select(
            "node", "size", n_unique.alias("own"), prefix.alias("prefix")
        )
        group_keys = _Table.saved(
            prefixes.select("node", _fingerprint("size", "prefix").alias("key"))
        )
        representatives = _Table(
            group_keys.df.groupBy("key").agg(F.min("node").alias("group")),
            group_keys.rows,
        )
        members = _Table.saved(representatives.lookup(group_keys.df, "key").drop("key"))

        groups = _Table(
            members.df.where("node = group").select("node"), members.rows
        ).filter(prefixes)
        entries = _explode_prefixes(groups).withColumnRenamed("node", "group")
        entries = _Table.saved(
            _select_join_shingles(_explode_prefixes(prefixes)).filter(entries)
        )

        first_merges = _compute_component_merges(
            self._verified(self._likely_pairs(entries, members), nodes)
        )
        second_merges = _compute_component_merges(
            self._verified(self._open_pairs(entries, members, first_merges), nodes),
            first_merges,
        )
        return first_merges + second_merges

    def _links(self, overlap: Column, size: str, other_size: str) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (
            col(size) + col(other_size)
        )

    def _may_link(
        self, size: str, remaining: str, other_size: str, other_remaining: str
    ) -> Column:
        """Positional filter: check that both sets have enough shingles left, from the first common one, to match."""
        return self._links(least(remaining, other_remaining), size, other_size)

    def _likely_pairs(self, entries: _Table, members: _Table) -> _Table:
        """Pair members with their group's representative, and representatives with the hub of each prefix shingle.

        A shingle's hub is the set in which it occurs earliest, relative to set size. That set has the fewest rare
        shingles, so in a cluster of near-duplicates it is the closest to the original.
        """
        hub = F.min(struct(-col("rest") / col("size"), "group", "size", "rest")).alias(
            "hub"
        )
        hubs = entries.df.groupBy("shingle").agg(hub)
        hubs = _Table.saved(
            hubs.selectExpr(
                "shingle", "hub.group AS b", "hub.size AS b_size", "hub.rest AS b_rest"
            )
        )
        hub_pairs = hubs.lookup(entries.df, "shingle").where(
            self._may_link("size", "rest", "b_size", "b_rest")
        )
        pairs = (
            hub_pairs.select("group", "b")
            .union(members.df.select("node", "group"))
            .toDF("a", "b")
        )
        return _Table.saved(pairs.where("a != b").distinct())

    def _open_pairs(
        self, entries: _Table, members: _Table, merges: list[_Table]
    ) -> _Table:
        """Return all pairs of nodes in different components that pass the size and positional filters.

        Each entry is first checked against the bounds (minimum ``size``, maximum ``rest``) of every other component
        with the same shingle, and is joined to that component's entries only if the bounds allow a match. The larger
        set of each pair probes for the smaller one.
        """
        members = _Table.saved(
            _relabel(
                members.df.withColumn("component", col("node")), "component", merges
            )
        )
        group_components = _Table(
            members.df.select("group", "component").distinct(), members.rows
        )
        labelled = group_components.lookup(entries.df, "group")
        can_match_as_smaller = self._may_link("size", "rest", "size", "rest")
        is_unresolved = (F.min("component") < F.max("component")) & bool_or(
            can_match_as_smaller
        )
        shingles = (
            labelled.groupBy("shingle")
            .agg(is_unresolved.alias("open"))
            .where("open")
            .drop("open")
        )
        unresolved = _Table.saved(_Table.saved(shingles).filter(labelled))

        smaller = unresolved.df.where(can_match_as_smaller)
        smaller = smaller.withColumnsRenamed(
            {name: f"b_{name}" for name in ("group", "component", "size", "rest")}
        )
        bounds = smaller.groupBy("shingle", "b_component")
        bounds = bounds.agg(
            F.min("b_size").alias("least"), F.max("b_rest").alias("most")
        )
        probes = _Table(bounds, unresolved.rows).lookup(unresolved.df, "shingle")
        probes = probes.where("component != b_component AND least <= size")
        probes = _Table.saved(
            probes.where(self._may_link("size", "rest", "least", "most")).drop(
                "least", "most"
            )
        )
        candidates = probes.lookup(smaller, "shingle", "b_component").where(
            "(b_size, b_component) < (size, component)"
        )
        candidates = candidates.where(
            self._may_link("size", "rest", "b_size", "b_rest")
        )
        pairs = _Table.saved(
            candidates.select("group", "component", "b_group", "b_component").distinct()
        )

        for side, join_keys in (
            ("a", ("group", "component")),
            ("b", ("b_group", "b_component")),
        ):
            side_members = members.df.select("node", "group", "component").toDF(
                side, *join_keys
            )
            pairs = _Table.saved(
                pairs.lookup(side_members, *join_keys).drop(*join_keys)
            )
        return pairs

    def _verified(self, pairs: _Table, nodes: DataFrame) -> _Table:
        """Return the candidate pairs (``a``, ``b``) whose sets meet the Jaccard threshold."""
        if not pairs.rows:
            return pairs

        def get_shingle_sets(pairs_df: DataFrame, side: str) -> DataFrame:
            node_ids = _Table(pairs_df.select(side).distinct(), pairs.rows)
            return node_ids.filter(
                nodes.select("node", "size", "shared").toDF(
                    side, f"{side}_size", f"{side}_shared"
                )
            )

        # Pairs are far smaller than sets, so move them to the set of ``a``, which then moves only for the join on ``b``.
        # For a hot key (a node with too many pairs for one task), replicate its set to the pairs instead.
        spark = nodes.sparkSession
        regular_pairs, hot_pairs = (
            KeyCensus.take(pairs.df, ["a"])
            .salting(spark, compute_task_count(spark, pairs.rows))
            .split(pairs.df)
        )
        joined = _Table(regular_pairs, pairs.rows).lookup(
            get_shingle_sets(pairs.df, "a"), "a"
        )
        if hot_pairs is not None:
            joined = joined.unionByName(
                lookup_join(hot_pairs, get_shingle_sets(hot_pairs, "a"), ["a"])
            )
        joined = lookup_join(joined, get_shingle_sets(pairs.df, "b"), ["b"])
        overlap = F.size(array_intersect("a_shared", "b_shared")).cast("bigint")
        return _Table.saved(
            joined.where(self._links(overlap, "a_size", "b_size")).select("a", "b")
        )


def _explode_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``, with ``rest`` counting the set's shingles from that position onward."""
    entries = prefixes.select("*", posexplode("prefix").alias("place", "shingle"))
    return entries.selectExpr("shingle", "node", "size", "size - own - place AS rest")


def _select_join_shingles(entries: DataFrame) -> _Table:
    """Select one ``shingle`` as the join key for each distinct posting list of two or more nodes.

    Shingles found in the prefixes of exactly the same nodes generate the same pairs, and the earliest one passes the
    filters if any does. Near-duplicates share most of their prefix, so few shingles remain.
    """
    posting_signature = struct(
        count("*").alias("count"), F.min("node"), bit_xor(xxhash64("node"))
    )
    shingles = entries.groupBy("shingle").agg(
        F.max("rest").alias("rest"), posting_signature.alias("holders")
    )
    earliest = (
        shingles.where("holders.count > 1")
        .groupBy("holders")
        .agg(max_by("shingle", "rest").alias("shingle"))
    )
    return _Table.saved(earliest.drop("holders"))


def _compute_component_merges(
    matches: _Table, prior_merges: list[_Table] | None = None
) -> list[_Table]:
    """Return the label mapping that ``matches`` add after ``prior_merges``, or an empty list if there are no matches."""
    if not matches.rows:
        return []
    edges = _relabel(
        _relabel(matches.df, "a", prior_merges or []), "b", prior_merges or []
    )
    components = connected_components(edges.selectExpr("a AS i", "b AS j", "1L AS a"))
    return [
        _Table.saved(
            components.where("i != component").selectExpr(
                "i AS old", "component AS new"
            )
        )
    ]


def _relabel(df: DataFrame, column: str, merges: list[_Table]) -> DataFrame:
    for merge in merges:
        df = merge.select(f"old AS {column}", "new").lookup(df, column, how="left")
        df = df.withColumn(column, coalesce("new", column)).drop("new")
    return df


def _fingerprint(*columns: Column | str) -> Column:
    """Hash ``columns`` into a fixed-width decimal of more than 120 bits."""
    high, low = (xxhash64(lit(seed), *columns).cast("decimal(19,0)") for seed in (0, 1))
    return high * 10**18 + low
