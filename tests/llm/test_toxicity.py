"""Tests for toxicity scoring and deobfuscation. All insults and their obfuscated forms are synthetic test data."""

import itertools
import random

import pytest

from tallygrid.llm import deobfuscation
from tallygrid.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "id!ot": "idiot",
    "$tup1d": "stupid",
    "stuuuuupid": "stupid",
    "s.t.u.p.1.d": "stupid",
    "m*ron": "moron",
    "m_o_r_o_n": "moron",
    "m000r0n": "moron",
}


def create_labels_df(spark, records):
    return table(spark, "doc_id bigint, toxic bigint", records)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    insults = [
        rng.choice(["idiot", "stupid", "moron"]) * (k % 5 == 0) for k in range(600)
    ]
    texts = [
        f"{generate_text(rng, 30)} {insult} {generate_text(rng, 30)}"
        for insult in insults
    ]
    docs = create_documents_df(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, "idiot"), (0, texts[0])]
    )
    labels = [
        *enumerate(int(bool(insult)) for insult in insults),
        (None, 1),
        (0, 1),
        (600, 1),
        (601, 0),
        (602, None),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(create_labels_df(spark, labels)),
        max_examples=500,
    )


def test_deobfuscation_restores_only_obfuscated_words(spark, model):
    expected_by_text = {
        f"So {obfuscated}!": f"so {word}!"
        for obfuscated, word in OBFUSCATED_WORDS.items()
    }
    expected_by_text |= {"In 1984: 1 2 3": "in 1984: 1 2 3", None: ""}
    deobfuscated_df = deobfuscation.deobfuscate_text(
        create_documents_df(spark, enumerate(expected_by_text)), model.characters
    )
    assert [row.restored for row in deobfuscated_df.collect()] == list(
        expected_by_text.values()
    )


@pytest.mark.parametrize("stretch", ["1d10t", "b4 k 0", "m*r**n", "tuuu1"])
def test_viterbi_matches_exhaustive_search(model, stretch):
    def log_likelihood(path):
        ngrams = deobfuscation._extract_ngrams("".join(edge[0] for edge in path) + " ")
        return (
            sum(edge[2] for edge in path)
            + model.characters.log_probs[ngrams[ngrams > 0]].sum()
        )

    lattice = [
        deobfuscation._lattice_edges(char, char == prev_char)
        for prev_char, char in zip("\0" + stretch, stretch)
    ]
    best_path = max(itertools.product(*lattice), key=log_likelihood)
    assert model.characters.decode(stretch) == "".join(edge[0] for edge in best_path)


def test_single_insult_flags_unseen_text_of_any_length(spark, model):
    rng = random.Random(17)
    toxic_texts = [
        f"{generate_text(rng, n_words)} {insult}."
        for insult in ["Moron", *OBFUSCATED_WORDS]
        for n_words in (0, 50, 20_000)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n_words) for n_words in (5, 50, 500, 50_000)),
    ]
    predictions = score_toxicity(
        with_conflicting_columns(
            create_documents_df(
                spark, [(None, text) for text in toxic_texts + clean_texts]
            )
        ),
        model,
    ).collect()
    assert [row.predicted for row in predictions] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.kept == "own"
        for row in predictions
    )


@pytest.mark.parametrize("records", [[], [(1, "no labels")]])
def test_predicts_non_toxic_without_training_labels(spark, records):
    docs = create_documents_df(spark, records)
    scored_df = score_toxicity(docs, fit_toxicity(docs, create_labels_df(spark, [])))
    assert [row.predicted for row in scored_df.collect()] == [0] * len(records)
