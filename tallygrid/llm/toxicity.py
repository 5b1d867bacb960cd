"""Toxicity scoring on deobfuscated text, so that an obfuscated insult scores like its plain spelling.

The classifier is a logistic regression on binary word and word-prefix features. It keeps only features that are
significantly overrepresented in toxic documents after a multiple-testing correction, so one insult in a long text
is enough, and length alone does not raise the score. Scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    try_divide,
)

from tallygrid.llm import arrays
from tallygrid.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate_text,
)
from tallygrid.llm.training import sample_examples
from tallygrid.plans.workspace import checkpoint_with_metrics

# Lengths in bytes of the word prefixes used as stems to match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)

# Approximate upper bound on the expected number of features that pass the significance test by chance.
EXPECTED_FALSE_DISCOVERIES = 5

_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus the classifier ``weights`` for the sorted ``features``."""

    characters: CharacterModel
    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2048,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored. Duplicate texts count once.
    ``penalty`` regularizes each weight towards its feature's marginal log odds ratio, so an insult that only ever
    co-occurred with others in training still scores on its own. Without labels, every score is below 0.5.
    """
    character_model = fit_character_model(docs)
    examples = sample_examples(
        docs, labels.select("doc_id", (col("toxic") == 1).alias("label")), max_examples
    )
    examples = deobfuscate_text(
        examples.drop("doc_id").distinct(), character_model
    ).drop("text")
    examples, metrics = checkpoint_with_metrics(
        examples, columnar=True, toxic=count_if("label"), all=count("*")
    )
    features, toxic_counts, total_counts = _select_features(examples, max_features)

    def encode_features(texts: pa.Array) -> list[pa.Array]:
        text_indices, feature_indices = _lookup_features(texts, features)
        return [
            arrays.to_list_array(
                feature_indices.astype(np.int32),
                np.bincount(text_indices, minlength=len(texts)),
            )
        ]

    table = (
        arrays.add_derived_columns(
            examples, "restored", "present array<int>", encode_features
        )
        .drop("restored")
        .toArrow()
    )
    feature_lists = table["present"].combine_chunks()
    n_toxic = metrics["toxic"]
    n_clean = metrics["all"] - metrics["toxic"]
    prior = np.log((toxic_counts + 0.5) / (n_toxic + 1)) - np.log(
        (total_counts - toxic_counts + 0.5) / (n_clean + 1)
    )
    base_log_odds = math.log((n_toxic + 0.5) / (n_clean + 1))
    coo_indices = (
        feature_lists.value_parent_indices().to_numpy(),
        feature_lists.flatten().to_numpy(),
    )
    params = _fit_logistic(
        *coo_indices,
        table["label"].to_numpy(),
        np.append(prior, base_log_odds),
        penalty,
    )
    return ToxicityModel(character_model, features, params[:-1], float(params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    A null or empty text scores like any text with no matching features. Duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        text_indices, feature_indices = _lookup_features(
            model.characters.restore_all(texts), model.features
        )
        scores = arrays.sigmoid(
            model.bias
            + np.bincount(text_indices, model.weights[feature_indices], len(texts))
        )
        return [scores, (scores >= 0.5).astype(np.int32)]

    return arrays.add_derived_columns(
        docs, "text", "score double, predicted int", score_batch, portion=4 << 20
    )


def _extract_features(
    deobfuscated: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and feature hashes, first for whole words and then for each stem length."""
    texts = arrays.Texts.of(deobfuscated)
    starts, ends = arrays.find_runs(
        (texts.data > 127) | (texts.data - np.uint8(ord("a")) < 26)
    )
    text_indices = texts.owners(starts)
    lengths = ends - starts
    prefixes = arrays.sliding_uint64(texts.data)[starts]
    yield text_indices, arrays.hash_slices(texts.data, starts, lengths).view(np.int64)
    for stem_length in STEM_LENGTHS:
        yield text_indices[lengths >= stem_length], (
            prefixes[lengths >= stem_length] << 64 - 8 * stem_length
        ).view(np.int64)


def _lookup_features(
    deobfuscated: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) matches in ascending order. ``features`` must be sorted."""
    pairs = [np.empty(0, np.int64)]
    for text_indices, hashes in (
        _extract_features(deobfuscated) if len(features) else ()
    ):
        feature_indices = np.searchsorted(features[:-1], hashes)
        is_match = features[feature_indices] == hashes
        pairs.append(
            text_indices[is_match].astype(np.int64) << 32 | feature_indices[is_match]
        )
    return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _select_features(examples: DataFrame, max_features: int) -> list[np.ndarray]:
    """Return the features most significantly associated with toxicity, with their toxic and total document counts."""

    def explode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "restored", 1 << 20):
            text_indices, hashes = map(
                np.concatenate, zip(*_extract_features(batch["restored"]))
            )
            distinct = arrays.distinct_pair_indices(text_indices, hashes)
            yield pa.record_batch(
                {
                    "feature": hashes[distinct],
                    "label": batch["label"].take(text_indices[distinct]),
                }
            )

    counts = examples.mapInArrow(
        explode_features, "feature bigint, label boolean"
    ).groupBy("feature")
    counts = counts.agg(count_if("label").alias("toxic"), count("*").alias("n")).where(
        "n > 1"
    )
    counts, metrics = checkpoint_with_metrics(
        counts, columnar=True, tried=count("*"), rate=expr("sum(toxic) / sum(n)")
    )
    toxic = col("toxic")
    n = col("n")
    rate = metrics["rate"] or 1.0
    # Log-likelihood ratio (LLR) of the feature's toxic rate against the overall rate. log(0) is null and counts as 0.
    terms = (
        k * log(try_divide(k, n * p)) for k, p in ((toxic, rate), (n - toxic, 1 - rate))
    )
    llr = sum(coalesce(term, lit(0.0)) for term in terms)
    significant = counts.where(
        (toxic > n * rate)
        & (llr > math.log(metrics["tried"] / EXPECTED_FALSE_DISCOVERIES + 1))
    )
    selected = (
        significant.orderBy(llr.desc(), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return [column.to_numpy() for column in selected.columns]


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: float,
):
    """Fit a sparse binary COO matrix with projected RMSProp; return the non-negative weights followed by the bias."""
    params = prior.copy()
    squared_gradients = np.full(len(prior), 1e-6)
    for _ in range(_TRAINING_STEPS):
        errors = (
            arrays.sigmoid(params[-1] + np.bincount(rows, params[columns], len(labels)))
            - labels
        )
        gradient = np.append(
            np.bincount(columns, errors[rows], len(prior) - 1), errors.sum()
        )
        gradient += penalty * (params - prior)
        squared_gradients = 0.9 * squared_gradients + gradient**2
        params -= 0.2 * gradient / np.sqrt(squared_gradients + 1e-6)
        params[:-1] = np.maximum(params[:-1], 0)
    return params
