"""Detects short benchmark items in long documents, using size-partitioned MinHash sketches and exact verification.

The containment of an item in a document is the fraction of the item's word shingles that occur in the document.
Jaccard similarity drops as the document grows, and so does the recall of standard MinHash banding. Containment does
not: each of an item's smallest shingle hashes occurs in the document with a probability equal to the containment.

Items are partitioned by size in powers of two. A partition's sketch size slightly exceeds the number of shingles
that may be missing from a match of its largest item, so a contained item always produces hits and there are no false
negatives. A partition's ceiling is the largest hash in its sketches. A document's sketch consists of its hashes up
to the highest ceiling among the partitions whose items it is long enough to contain. Everything runs in the JVM.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    lower,
    md5,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallygrid.llm.expressions import find_all, hash_elements, let, sliding_windows
from tallygrid.llm.rows import (
    with_columns_once,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import checkpoint, checkpoint_counted

# Minimum number of sketch values a candidate shares with an item, so that a single common phrase is not enough.
MIN_HITS = 3


def find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, threshold_pct: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose exact ``containment`` is at least ``threshold_pct`` percent.

    ``items`` has ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, so matching
    ignores case, punctuation and line breaks. An item shorter than one shingle must occur in full. Null texts, texts
    without words and documents with a null id never match. Rows with the same ``doc_id`` are treated as one document;
    for rows with the same ``item_id``, including null, the best match is reported.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be from 1 to 100")
    docs = docs.select("doc_id", "text").where(col("doc_id").isNotNull())
    item_index = checkpoint(
        _sketch_items(items, threshold_pct, shingle_words), columnar=True
    )
    # Safe to collect: at most one row per shingle width and power of two.
    partitions = (
        item_index.groupBy("width", "partition")
        .agg(
            F.max(array_max("sketch")).alias("ceiling"),
            F.min("needed").alias("least_needed"),
        )
        .collect()
    )
    widths = sorted({partition["width"] for partition in partitions}) or [shingle_words]
    candidates, n_candidates = checkpoint_counted(
        _find_candidate_pairs(docs, item_index, partitions, widths), columnar=True
    )

    candidate_docs = lookup_join(
        docs,
        candidates.select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
        n_candidates,
    )
    doc_shingles = candidate_docs.select(
        "doc_id",
        explode(_build_shingles(_tokenize_words(), widths, _join_words)).alias(
            "shingle"
        ),
    )
    item_shingles = item_index.select("item", explode("shingles").alias("shingle"))
    shared_by_pair = lookup_join(doc_shingles, item_shingles, ["shingle"]).groupBy(
        "doc_id", "item"
    )
    overlap_counts = shared_by_pair.agg(count_distinct("shingle").alias("shared")).join(
        candidates, ["doc_id", "item"]
    )
    matches = overlap_counts.where(col("shared") >= col("needed"))
    return matches.groupBy("doc_id", "item_id").agg(
        F.max(col("shared") / col("size")).alias("containment")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, threshold_pct: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the best match for every row of ``docs``.

    ``n_items`` counts the items reported by ``find_contaminated_pairs``. The best match is given by ``item_id``
    (the smallest on a tie; null for a clean document) and ``containment`` (0 for a clean document).
    """
    best_item_id = F.min(struct((-col("containment")).alias("rank"), "item_id"))[
        "item_id"
    ]
    matches = find_contaminated_pairs(
        docs, items, threshold_pct, shingle_words
    ).groupBy("doc_id")
    matches = matches.agg(
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("containment").alias("containment"),
    )
    flagged = (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold_pct: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is reported by ``find_contaminated_pairs``, leaving the rest unchanged."""
    contaminated_ids, n_pairs = checkpoint_counted(
        find_contaminated_pairs(docs, items, threshold_pct, shingle_words).select(
            "doc_id"
        ),
        columnar=True,
    )
    return restore_columns(
        lookup_join(
            stash_columns(docs, "doc_id"),
            contaminated_ids,
            ["doc_id"],
            "left_anti",
            n_pairs,
        )
    )


def _sketch_items(
    items: DataFrame, threshold_pct: int, shingle_words: int
) -> DataFrame:
    """Return each distinct ``item`` with its ``shingles``, the count ``needed`` to match and a bottom-k ``sketch``."""

    def distinct_shingles(tokens: Column, combine: Callable[..., Column]) -> Column:
        single_shingle = when(F.size(tokens) < shingle_words, array(combine(tokens)))
        return single_shingle.otherwise(
            array_distinct(_build_shingles(tokens, [shingle_words], combine))
        )

    words, size = col("words"), col("size")
    df = (
        with_columns_once(items.select("item_id", "text"), words=_tokenize_words())
        .where(F.size(words) > 0)
        .drop("text")
        .distinct()
    )
    df = with_columns_once(
        df,
        shingles=distinct_shingles(words, _join_words),
        hashes=distinct_shingles(hash_elements(words), xxhash64),
    )
    df = df.withColumn("size", F.size("shingles").cast("bigint")).withColumn(
        "partition", ceil(log2(size))
    )
    sketch_size = (
        floor(F.pow(2.0, "partition") * (100 - threshold_pct) / 100).cast("int")
        + MIN_HITS
    )
    return df.select(
        unhex(md5(to_json(struct("item_id", words)))).alias("item"),
        "item_id",
        "shingles",
        "size",
        "partition",
        least(F.size(words), lit(shingle_words)).alias("width"),
        expr(f"(size * {threshold_pct} + 99) div 100").alias("needed"),
        F.slice(sort_array("hashes"), 1, sketch_size).alias("sketch"),
    )


def _find_candidate_pairs(
    docs: DataFrame,
    item_index: DataFrame,
    partitions: Sequence[Row],
    widths: Sequence[int],
) -> DataFrame:
    """Return document-item pairs with no more missing sketch values than the item's allowed missing shingles."""

    def build_doc_sketch(hashes: Column) -> Column:
        eligible_ceilings = (
            when(F.size(hashes) >= p["least_needed"], lit(p["ceiling"]))
            for p in partitions
        )
        ceiling = array_max(array(*eligible_ceilings).cast("array<bigint>"))
        return let(
            ceiling, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
        )

    hashes = _build_shingles(hash_elements(_tokenize_words()), widths, xxhash64)
    probes = docs.select(
        "doc_id", explode(let(hashes, build_doc_sketch)).alias("value")
    )
    min_hits = F.size("sketch") - (col("size") - col("needed"))
    item_cols = ["item", "item_id", "size", "needed"]
    postings = item_index.select(
        *item_cols, min_hits.alias("min_hits"), explode("sketch").alias("value")
    )
    hit_counts = (
        lookup_join(probes, postings, ["value"])
        .groupBy("doc_id", *item_cols, "min_hits")
        .count()
    )
    return hit_counts.where(col("count") >= col("min_hits")).select(
        "doc_id", *item_cols
    )


def _tokenize_words() -> Column:
    return find_all(lower(text_or_empty()), r"[\p{L}\p{M}\p{N}]+")


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _build_shingles(
    words: Column, widths: Sequence[int], combine: Callable[..., Column]
) -> Column:
    return let(
        words,
        lambda tokens: concat(
            *(sliding_windows(tokens, width, combine) for width in widths)
        ),
    )
