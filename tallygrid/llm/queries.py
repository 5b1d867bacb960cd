"""Queries that run the corpus operators with their default settings on a directory of Parquet tables.

The tables are ``documents``, ``labels`` (quality and toxicity of some documents) and ``benchmark`` (test items).
Each query returns one row per document and reports long outputs as SHA-256 digests, so that runs are easy to compare.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from tallygrid.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    pii,
    quality,
    secret_scan,
    spans,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from tallygrid.llm.expressions import WORD_PATTERN
from tallygrid.llm.pii_examples import generate_annotated_sentences
from tallygrid.llm.tables import read_table, read_trusted_ids
from tallygrid.llm.training import held_out


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using the documents labelled as good as trusted text."""
    docs = _read_texts(spark, data_dir)
    return quality.score_quality(
        docs, quality.fit_likelihood_ratios(docs, read_trusted_ids(spark, data_dir))
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of the credentials found in each document."""
    return _build_span_report(
        secret_scan.scan_secrets(_read_texts(spark, data_dir)), secret_scan.BASE_RULES
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item, and identify the item."""
    return decontamination.flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return jaccard_join.near_duplicate_components(_read_texts(spark, data_dir)).drop(
        "n_rows"
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[k:k + 4] FOR k IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    return bpe.encode(
        _read_texts(spark, data_dir), bpe.Vocabulary.load(), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document; report word counts and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_windows(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_WORD_RUNS_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS k,
           unnest([words[k:k + 12] FOR k IN range(1, len(words) + 1)]) AS run
    FROM split),
judged AS (SELECT *, len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS seen FROM placed),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY k ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY k) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    model = language_id.fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out())
    )
    predictions = language_id.identify_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of the PII found in each document."""
    model = pii.fit_pii_model(generate_annotated_sentences(spark))
    return _build_span_report(
        pii.find_pii(_read_texts(spark, data_dir), model), pii.BASE_RULES
    )


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier; report byte and span counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(
    scanned_docs: DataFrame, base_rules: Sequence[spans.Rule]
) -> DataFrame:
    return scanned_docs.select(
        "doc_id",
        *(
            spans.count_spans_of_kind("base_spans", rule.kind).alias(f"n_{rule.kind}")
            for rule in base_rules
        ),
        sha2(spans.format_spans("base_spans"), 256).alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    )
