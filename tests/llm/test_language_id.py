import random
import zlib

import numpy as np
import pytest

from tallygrid.llm.language_id import FtrlParams, fit_language_model, identify_language
from tallygrid.llm.training import held_out, sample_examples
from tests.helpers import rows, table
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "xa": "ba ko mi tu re",
    "xb": "ba ko sch ün ge",
    "xc": "ba ré eau qu on",
    "xd": "中 文 字 の は",
}


def create_labelled_df(spark, records):
    return table(spark, "doc_id bigint, text string, lang string", records)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    languages = ["xa"] * 2000 + ["xb", "xc", "xd"] * 60
    records = [
        (k, generate_text(rng, rng.randint(3, 60), SYLLABLES[lang]), lang)
        for k, lang in enumerate(languages)
    ]
    edge_cases = [
        (None, "ba", "no id"),
        (5000, None, "no text"),
        (5001, "ba", None),
        (5002, "", "xa"),
        records[0],
    ]
    return fit_language_model(
        with_conflicting_columns(create_labelled_df(spark, records + edge_cases)),
        max_examples=400,
    )


def test_identifies_rare_and_common_languages_in_unseen_texts(spark, model):
    rng = random.Random(19)
    records = [
        (None, generate_text(rng, n, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in [12] * 25 + [60_000]
    ]
    predictions = identify_language(
        with_conflicting_columns(create_labelled_df(spark, records)), model
    ).collect()
    assert model.languages == list(SYLLABLES)
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.98
    assert 0.9 < np.mean([row.score for row in predictions]) < 1


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        create_documents_df(spark, enumerate([None, "", " 12 ?! 😀"])), model
    )
    assert rows(predictions_df.select("lang_pred", "score")) == [("und", 0.0)] * 3


def test_empty_input(spark, model):
    assert identify_language(create_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_language_model(create_labelled_df(spark, []))
    assert rows(
        identify_language(create_documents_df(spark, [(1, "ba")]), untrained_model)
    ) == [(1, "ba", "und", 0.0)]


def test_l1_penalty_keeps_weak_feature_weights_at_zero():
    ftrl = FtrlParams()
    state = np.zeros((2, 3, 2), np.float32)
    for label in [0, 1] * 20:
        ftrl.learn(state, np.array([label, 2]), np.array([1.0, 0.01]), label)
    assert np.sign(ftrl.weights(*state)).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_holdout_split_and_sample_are_deterministic_and_bounded(spark):
    docs = create_documents_df(spark, [(k, "text") for k in range(-50, 50)])
    assert rows(docs.select("doc_id", held_out())) == [
        (k, zlib.crc32(b"%d" % k) % 5 == 0) for k in range(-50, 50)
    ]
    samples = [
        rows(sample_examples(df, df.selectExpr("doc_id", "1 AS label"), 7))
        for df in (docs, docs.repartition(3))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 7
