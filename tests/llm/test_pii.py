"""Tests for PII detection and redaction. All addresses, numbers and dates are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallygrid.llm import spans
from tallygrid.llm.boosting import TreeEnsemble
from tallygrid.llm.pii import find_pii, fit_pii_model, redact_pii
from tallygrid.llm.pii_examples import generate_annotated_sentences
from tests.helpers import physical_plan, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_annotated_sentences(spark))


def base_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        luhn_sum = sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return 14 <= len(extract_digits(candidate)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    matched_spans = [
        (*match.span(), kind)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(matched_spans, key=lambda span: span[0])


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(15)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "255.",
        "256.",
        "0007.",
        "1.2",
        " ",
        "-",
        "+1 ",
        "(555)",
        "4111",
        "18",
        "😀",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(150)),
        "4111 1111 1111 1111",
        "1 " * 9000,
    ]
    texts += [
        "".join(rng.choices("0123456789 x", [3] * 10 + [2, 2], k=400))
        for _ in range(30)
    ] + ["a@b" + ".c" * 9000]
    pii_df = find_pii(
        with_conflicting_columns(
            create_documents_df(
                spark, [(None, texts[9]), (9, texts[9]), *enumerate(texts)]
            )
        ),
        model,
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(pii_df))
    result = pii_df.collect()
    assert len(result) == len(texts) + 2
    for row in result:
        assert list(map(tuple, row.base_spans)) == base_spans(row.text)
        assert set(row.base_spans) <= set(row.spans) and row.spans == sorted(
            row.spans, key=lambda span: span.start
        )


def test_accuracy_on_unseen_sentences(spark, model):
    test_df = generate_annotated_sentences(spark, 1000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    result = find_pii(test_df, model).collect()
    assert (
        np.mean(
            [
                row.truth[0][:2] in [span[:2] for span in row.spans]
                for row in result
                if row.truth
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row.spans == row.base_spans for row in result if not row.truth]) > 0.95
    )


def test_redaction_depends_on_format_and_context(spark, model):
    expected_redactions = {
        "\ufeff😀 Call 415-555-0134 today or mail jo@example.org": "\ufeff😀 Call [PHONE] today or mail [EMAIL]",
        "I am jo [at] example [dot] com, born 1984-03-12.": "I am [EMAIL], born [BIRTH_DATE].",
        "My SSN is 219-09-9999 and my card is 4111 1111 1111 1111": "My SSN is [NATIONAL_ID] and my card is [CARD]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Your order 415-555-0134 was released 1984-03-12 at 10:30:15.",
    ]
    clean_texts.append(generate_text(random.Random(1), 900))
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate([*expected_redactions, *clean_texts]))
    )
    redacted_df = redact_pii(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_empty_input(spark, model):
    assert find_pii(create_documents_df(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="no candidates"):
        fit_pii_model(generate_annotated_sentences(spark, 0))


def test_merges_and_redacts_overlapping_spans(spark):
    base = [(1, 4, "a"), (2, 3, "b")]
    extra = [(1, 4, "c"), (3, 6, "d"), (3, 6, "e"), (4, 5, "f"), (6, 7, "g")]
    spans_df = table(
        spark,
        f"text string, base {SPANS_TYPE}, extra {SPANS_TYPE}",
        [("0123456789", base, extra)],
    )
    spans_df = spans_df.withColumn(
        "spans", spans.add_uncovered_spans(col("base"), col("extra"))
    )
    result = spans_df.select(
        spans.format_spans("spans"), spans.redact(col("text"), col("spans"))
    ).first()
    assert result == ("a:1:4,b:2:3,d:3:6,g:6:7", "0[A][G]789")


def test_tree_ensemble_margins_match_between_spark_and_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (300, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 3)
    ensemble = TreeEnsemble.fit(features, labels)
    assert np.array_equal(ensemble.margins(features) > 0, labels)
    margins_df = table(
        spark, "x array<int>", [(row,) for row in features.tolist()]
    ).select(ensemble.margin(col("x")))
    assert [row[0] for row in margins_df.collect()] == pytest.approx(
        ensemble.margins(features)
    )
