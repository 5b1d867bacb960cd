"""Quality filter: heuristic rules, then a likelihood ratio of hashed word n-grams between trusted text and the corpus.

Unigrams and bigrams are hashed into a fixed number of buckets, as in Xie et al., "Data Selection for Language Models
via Importance Resampling" (2023). The first pass counts n-grams per bucket and shuffles only partial aggregates. The
second pass scores each document without a shuffle. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bitwise_not,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    log2,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallygrid.functions.predicates import all_of
from tallygrid.llm.expressions import find_all, hash_elements, let
from tallygrid.llm.rows import (
    with_columns_once,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import checkpoint_with_metrics

# In Java this matches a run of anything but ASCII whitespace, and is faster than the explicit character class.
WORD_PATTERN = r"\S+"

# Punctuation runs count as separate unigrams. Otherwise decorative punctuation would only appear as part of rare words.
PUNCTUATION_PATTERN = r"\p{Punct}+"

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
DEFAULT_SCORE_THRESHOLD = -0.3


@dataclass(frozen=True)
class LikelihoodRatios:
    """A ``table`` of ``bucket`` and ``log_ratio``, log(P in trusted text / P in the corpus), for all ``buckets``."""

    table: DataFrame
    buckets: int


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 1 << 16,
    smoothing: float = 10.0,
) -> LikelihoodRatios:
    """Fit per-bucket ratios from the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted_ids``.

    Both multinomials are mixed with the uniform distribution in the same proportion, ``smoothing`` n-grams per bucket
    of the trusted text, so a bucket with little evidence has a ratio near 1. Without trusted text every ratio is 1.
    A null id is never trusted, and duplicate documents are counted once per row.
    """
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    flagged_docs = lookup_join(
        docs.select("doc_id", "text"), trusted_flags, ["doc_id"], "left"
    )
    counts = (
        _explode_ngrams(_tokenize(flagged_docs), "trusted")
        .groupBy(pmod("ngram", lit(num_buckets)).alias("bucket"))
        .agg(count("*").alias("raw"), count("trusted").alias("target"))
    )
    counts, totals = checkpoint_with_metrics(
        counts, columnar=True, raw=F.sum("raw"), target=F.sum("target")
    )
    trusted_fraction = totals["target"] / totals["raw"] if totals["raw"] else 0.0
    log_ratio = log(
        (col("target") + smoothing) / (col("raw") * trusted_fraction + smoothing)
    )
    dense_counts = (
        docs.sparkSession.range(num_buckets)
        .toDF("bucket")
        .join(counts, "bucket", "left")
        .fillna(0)
    )
    return LikelihoodRatios(
        dense_counts.select("bucket", log_ratio.alias("log_ratio")), num_buckets
    )


def score_quality(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add quality columns to every row of ``docs``. A null text has no words, and duplicate rows get the same result.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOL_PATTERN`` matches.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a three-word window that occurs more than once in the text.
    - ``base_failed``: there are fewer than 50 words, or more than half of them are repeated.
    - ``log_ratio``: the mean log-likelihood ratio of the text's n-grams; 0 if it has none.
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``threshold``. The default rejects a text whose
      typical n-gram is about a quarter less likely in trusted text than in the corpus.
    """
    # A scalar subquery sends the tasks one fixed-size array. Subqueries are not allowed in lambdas, so use a column.
    ratios_by_bucket = sort_array(collect_list(struct("bucket", "log_ratio")))[
        "log_ratio"
    ]
    words = col("words")
    weights = col("weights")
    num_buckets = lit(ratios.buckets)
    df = _with_ngram_hashes(_tokenize(stash_columns(docs))).withColumn(
        "weights", ratios.table.agg(ratios_by_bucket).scalar()
    )
    log_ratio_sum = aggregate(
        "ngrams", lit(0.0), lambda acc, ngram: acc + weights[pmod(ngram, num_buckets)]
    )
    df = with_columns_once(
        df.withColumn(
            "log_ratio",
            log_ratio_sum / greatest(2 * size(words) - 1 + size("marks"), lit(1)),
        ),
        n_words=size(words).cast("bigint"),
        word_chars=length(concat_ws("", words)).cast("bigint"),
        n_symbols=regexp_count(concat_ws("", "marks"), lit(SYMBOL_PATTERN)).cast(
            "bigint"
        ),
        n_dup_lines=_count_duplicate_lines(col("text")).cast("bigint"),
        n_repeat_words=_count_repeated_words(words, col("windows"), col("mask")).cast(
            "bigint"
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    df = df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= threshold),
        }
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return restore_columns(df, *metric_columns, "base_failed", "kept", "log_ratio")


def drop_low_quality(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` flags as ``kept``, with only their original columns."""
    return restore_columns(
        score_quality(stash_columns(docs), ratios, threshold).where("kept")
    )


def _tokenize(df: DataFrame) -> DataFrame:
    """Add array columns of each text's ``words`` and punctuation runs (``marks``)."""
    return with_columns_once(
        df,
        words=find_all(text_or_empty(), WORD_PATTERN),
        marks=find_all(text_or_empty(), PUNCTUATION_PATTERN),
    )


def _explode_ngrams(tokenized: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per ``ngram``, hashed as in ``_with_ngram_hashes``. Avoids lambdas so the whole pass uses codegen."""
    next_words = F.slice("words", 2, size("words"))
    tokens = tokenized.select(
        *passthrough_columns,
        inline(arrays_zip(concat("words", "marks"), next_words)).alias("a", "b")
    )
    bigram = when(isnotnull("b"), xxhash64(xxhash64("a"), xxhash64("b")))
    return tokens.select(
        *passthrough_columns, explode(array(xxhash64("a"), bigram)).alias("ngram")
    ).dropna(subset="ngram")


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _with_ngram_hashes(tokenized: DataFrame) -> DataFrame:
    """Add the hashes of the ``ngrams`` and of the three-word ``windows``, the latter sorted so duplicates are adjacent.

    Each window's start index is packed into the low bits (``mask``) of its hash. A projection that contains a lambda
    is interpreted, so array slicing, concatenation and sorting get separate projections, which use codegen on primitives.
    """
    hashes = col("hashes")
    bigrams = col("bigrams")
    mask = col("mask")

    def window_key(third_hash: Column, start: Column) -> Column:
        return xxhash64(bigrams[start], third_hash).bitwiseOR(mask).bitwiseXOR(start)

    index_mask = zeroifnull(F.pow(2.0, ceil(log2(size("words")))).cast("bigint") - 1)
    df = with_columns_once(
        tokenized,
        hashes=hash_elements(col("words")),
        mark_hashes=hash_elements(col("marks")),
        mask=index_mask,
    )
    df = with_columns_once(
        df,
        seconds=F.slice(hashes, 2, size(hashes)),
        thirds=F.slice(hashes, 3, size(hashes)),
    )
    df = with_columns_once(
        df,
        bigrams=transform(
            "seconds", lambda second_hash, start: xxhash64(hashes[start], second_hash)
        ),
    )
    df = with_columns_once(df, windows=transform("thirds", window_key))
    return with_columns_once(
        df, windows=sort_array("windows"), ngrams=concat(hashes, bigrams, "mark_hashes")
    )


def _count_repeated_words(
    words: Column, sorted_windows: Column, mask: Column
) -> Column:
    """Count the words in repeated windows. Adjacent equal hashes are verified word by word to rule out collisions."""

    def word_positions(key: Column) -> list[Column]:
        return [
            bitwise_not(key).bitwiseAND(mask) + offset
            for offset in range(REPEAT_WINDOW)
        ]

    def positions_if_equal(i: Column) -> Column:
        previous = word_positions(sorted_windows[i - 1])
        current = word_positions(sorted_windows[i])
        return when(
            all_of(words[a] == words[b] for a, b in zip(previous, current)),
            array(*previous, *current),
        )

    hash_matches = F.filter(
        sequence(lit(1), size(sorted_windows) - 1),
        lambda i: sorted_windows[i - 1].bitwiseOR(mask)
        == sorted_windows[i].bitwiseOR(mask),
    )
    repeated_positions = array_distinct(
        flatten(array_compact(transform(hash_matches, positions_if_equal)))
    )
    return when(size(sorted_windows) > 1, size(repeated_positions)).otherwise(0)
