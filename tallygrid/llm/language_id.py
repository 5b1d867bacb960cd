"""Identify languages with multinomial logistic regression on TF-IDF weights of hashed character n-grams.

Document frequencies are computed over all training documents. The classifier is trained on a bounded sample with
FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013), whose L1 penalty leaves most
weights at exactly zero. In each epoch, several tasks train on their own partitions and their states are averaged.
Probabilities are calibrated by temperature scaling on a held-out set. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallygrid.functions.draws import hash_bucket
from tallygrid.llm import arrays
from tallygrid.llm.training import sample_examples
from tallygrid.plans.arrow import to_list_array, to_matrix
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
MAX_LANGUAGES = 256

# Examples are hashed into this many folds, and one fold is held out for calibration.
CALIBRATION_FOLDS = 8

_NUM_BUCKETS = 1 << BUCKET_BITS
_BATCH_BYTES = 1 << 18
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``idf`` per hash bucket, and ``weights`` with a row per ``active`` bucket and a column per language."""

    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits, with one row per text and one column per language."""
        text_indices, buckets, values = _tf_idf(texts, self.idf)
        bucket_to_row = np.full(_NUM_BUCKETS, -1, np.int32)
        bucket_to_row[self.active] = np.arange(len(self.active))
        is_active = bucket_to_row[buckets] >= 0
        text_indices, rows, values = (
            text_indices[is_active],
            bucket_to_row[buckets[is_active]],
            values[is_active] / self.temperature,
        )
        return np.array(
            [
                np.bincount(text_indices, values * column[rows], len(texts))
                for column in self.weights.T
            ],
            float,
        ).T


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters, with learning rate ``alpha / (beta + sqrt(n))`` and an elastic net penalty."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    learners: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised cumulative loss, given the adjusted and squared gradient sums."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (z and n for every bucket and language) in place with one training example."""
        z, n = state[:, buckets]
        weights = self.weights(z, n)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = n + gradient**2
        state[:, buckets] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 20_000, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null in either or in ``doc_id``.

    The classifier is trained on at most ``max_examples`` full texts, sampled to balance the languages where possible.
    """
    docs = docs.select("doc_id", "text", col("lang").alias("label")).dropna()
    label_counts = checkpoint(docs.groupBy("label").count(), columnar=True)
    languages = sorted(row["label"] for row in label_counts.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    model = LanguageModel(
        languages,
        _compute_idf(docs),
        np.empty(0, np.int64),
        np.empty((0, len(languages)), np.float32),
    )
    if not languages:
        return model

    labels = lookup_join(docs.drop("text"), label_counts, ["label"])
    examples = checkpoint(
        sample_examples(docs, labels, max_examples, col("count")), columnar=True
    )
    is_holdout = hash_bucket(lit(CALIBRATION_FOLDS), lit("calibration"), "doc_id") == 0
    state = np.zeros((2, _NUM_BUCKETS, len(languages)), np.float32)
    for epoch in range(ftrl.epochs):
        state = state + _train_epoch(
            examples.where(~is_holdout), model, ftrl, state, epoch
        )
    weights = ftrl.weights(*state)
    active = np.flatnonzero(weights.any(axis=1))
    model = replace(model, active=active, weights=weights[active])
    return replace(
        model, temperature=_fit_temperature(examples.where(is_holdout), model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its probability, ``score``. Ties are broken by language name.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        if not model.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        log_probs = _log_softmax(model.logits(texts))
        has_letter = pa.array(
            [any(map(str.isalpha, text)) for text in arrays.to_python_strings(texts)]
        )
        predictions = pa.array(model.languages).take(log_probs.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, np.exp(log_probs.max(axis=1)), 0.0),
        ]

    return arrays.add_derived_columns(
        docs, "text", "lang_pred string, score double", predict, _BATCH_BYTES
    )


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, bucket, count) arrays for the lowercased texts' n-grams, sorted by text and then bucket."""
    padded = [f" {text.lower()} " for text in arrays.to_python_strings(texts)]
    code_points = arrays.to_code_points("".join(padded))
    key_dtype = np.min_scalar_type(len(padded) << BUCKET_BITS)
    text_keys = np.repeat(
        np.arange(len(padded), dtype=key_dtype) << BUCKET_BITS,
        [len(text) for text in padded],
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (text_keys[offset:] | (hashes >> 32 - BUCKET_BITS))[
                text_keys[offset:] == text_keys[: len(hashes)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (keys >> BUCKET_BITS).astype(np.int64),
        (keys % _NUM_BUCKETS).astype(np.int64),
        counts,
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, bucket, TF-IDF weight) arrays, using sublinear TF and L2 normalisation per text."""
    text_indices, buckets, counts = _term_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return (
        text_indices,
        buckets,
        values
        / np.sqrt(np.bincount(text_indices, values**2), dtype=np.float32)[text_indices],
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every bucket. An extra bucket tracks the document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            np.add.at(totals, _term_counts(batch["text"])[1], 1)
            totals[-1] += len(batch)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_documents, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    frequencies = 1 + np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), _NUM_BUCKETS + 1
    )
    return (1 + np.log(frequencies[-1] / frequencies[:-1])).astype(np.float32)


def _train_epoch(
    examples: DataFrame,
    model: LanguageModel,
    ftrl: FtrlParams,
    state: np.ndarray,
    epoch: int,
) -> np.ndarray:
    """Train each learner from ``state`` on its partition of the examples, in hash order, and return the mean delta."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state.copy()
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            text_indices, buckets, values = _tf_idf(batch["text"], model.idf)
            offsets = arrays.offsets(np.bincount(text_indices))
            for start, end, label in zip(
                offsets, offsets[1:], batch["label"].to_pylist()
            ):
                ftrl.learn(
                    local_state,
                    buckets[start:end],
                    values[start:end],
                    model.languages.index(label),
                )
        delta = (local_state - state).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(delta), "change": delta[delta != 0]}
        )

    shuffle_key = xxhash64(lit(epoch), "doc_id")
    partitioned = examples.repartitionById(
        ftrl.learners, pmod(shuffle_key, lit(ftrl.learners)).cast("int")
    )
    deltas = partitioned.sortWithinPartitions(shuffle_key).mapInArrow(
        train_partition, "cell bigint, change float"
    )
    delta_sums = deltas.groupBy("cell").sum("change").toArrow()
    mean_delta = np.bincount(
        delta_sums[0].to_numpy(), delta_sums[1].to_numpy() / ftrl.learners, state.size
    )
    return mean_delta.astype(np.float32).reshape(state.shape)


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Label smoothing with a total weight of one example prevents overconfidence when the calibration set has no errors.
    """
    scored = arrays.add_derived_columns(
        examples,
        "text",
        "logits array<double>",
        lambda texts: [to_list_array(model.logits(texts))],
    )
    table = scored.select("label", "logits").toArrow()
    if not table.num_rows:
        return 1.0
    logits = to_matrix(table["logits"])
    labels = pc.index_in(table["label"], pa.array(model.languages)).to_numpy()
    targets = np.eye(len(model.languages))[labels] + 1 / logits.size
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
