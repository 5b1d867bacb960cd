import math
import random
import re
from collections import Counter

import pytest

from tallygrid.llm.quality import drop_low_quality, fit_likelihood_ratios, score_quality
from tests.helpers import sort_rows, physical_plan, rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def ids(spark, doc_ids):
    return table(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    rng = random.Random(8)
    unique_words = [f"w{k}" for k in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n \n<a|b>\r\n<a|b>\r",
        "a a a a",
        generate_text(rng, 80_000),
        generate_text(rng, 300, "a b"),
    ]
    texts += map(
        " ".join,
        (
            unique_words[:49],
            unique_words[:50],
            unique_words[:45] + unique_words[:15],
            unique_words[:44] + unique_words[:15],
        ),
    )
    records = [*enumerate(texts), (None, texts[-2]), (3, texts[3])]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    scored_df = score_quality(docs, fit_likelihood_ratios(docs, ids(spark, [None])))
    assert rows(scored_df.select(METRIC_COLUMNS)) == sort_rows(
        expected_base_metrics(*record) for record in records
    )
    assert rows(scored_df.select("words", "weights", "log_ratio").distinct()) == [
        ("own", "own", 0.0)
    ]


def test_drops_low_quality_documents_that_pass_base_rules(spark, either_join):
    rng = random.Random(9)
    clean_texts = [generate_text(rng, 200) for _ in range(400)]
    low_quality_texts = [
        generate_text(rng, 100).replace(" ", rng.choice([" | ", "### ", "!! "]))
        for _ in range(60)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(clean_texts + low_quality_texts))
    )
    filtered_df = drop_low_quality(
        docs, fit_likelihood_ratios(docs, ids(spark, [0, *range(0, 400, 3)]))
    )
    assert filtered_df.columns == docs.columns and rows(
        filtered_df.select("doc_id", "text")
    ) == list(enumerate(clean_texts))


def test_log_ratio_matches_smoothed_multinomial_likelihoods(spark):
    docs = create_documents_df(
        spark, [(1, "good"), (2, "good"), (3, "bad"), (4, "bad")]
    )
    scored_df = score_quality(
        docs, fit_likelihood_ratios(docs, ids(spark, [1, 2]), smoothing=1.0)
    )
    assert [row.log_ratio for row in scored_df.collect()] == pytest.approx(
        [math.log(3 / 2)] * 2 + [math.log(1 / 2)] * 2
    )
    assert "AS weights" not in physical_plan(
        scored_df
    ) and "Python" not in physical_plan(scored_df)


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert score_quality(docs, fit_likelihood_ratios(docs, ids(spark, []))).isEmpty()
