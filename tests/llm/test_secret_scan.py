"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallygrid.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    scan_secrets,
)
from tests.helpers import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matched_spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matched_spans, key=lambda span: span[0])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(10)
    fragments = ["token", "Api_Key", "PASSWD", "ſecret", "=", ": ", '"', " "]
    fragments += ["AKIA", "Q7Z2M4XW", "0123456789ab", "😀", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(200)),
        "é token=abcdef " * 20_000,
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(
            create_documents_df(
                spark, [(None, texts[9]), (9, texts[9]), *enumerate(texts)]
            )
        )
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))
    result = scanned_df.collect()
    assert len(result) == len(texts) + 2
    for row in result:
        assert list(map(tuple, row.base_spans)) == base_spans(row.text)
        assert [
            span for span in row.spans if span.kind != "entropy"
        ] == row.base_spans and row.row == "own"


def test_incremental_entropy_matches_full_recomputation(spark):
    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(11)
    texts = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(15, 70)))
        for _ in range(100)
    ]
    actual = (
        create_documents_df(spark, enumerate(texts))
        .select(max_window_entropy(col("text"), "abcdefgh"))
        .collect()
    )
    expected = [
        max((entropy(text[k : k + 20]) for k in range(len(text) - 19)), default=0)
        for text in texts
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_detects_random_keys_of_every_character_class(spark):
    rng = random.Random(12)
    alphabets = [
        "0123456789ABCDEF",
        *(char_class.alphabet for char_class in CHARACTER_CLASSES[1:]),
    ]
    texts = [
        f"é {''.join(rng.choices(alphabet, k=32))}."
        for alphabet in alphabets
        for _ in range(100)
    ]
    is_detected = [
        row.spans == [(2, 34, "entropy")]
        for row in scan_secrets(create_documents_df(spark, enumerate(texts))).collect()
    ]
    assert all(
        sum(is_detected[start : start + 100]) >= 95 for start in range(0, 400, 100)
    )


def test_allow_list_suppresses_false_positives(spark):
    texts = [
        "123e4567-e89b-42d3-a456-9f6614174c00",
        string.ascii_letters,
        "AbstractSingletonProxyFactoryBean2",
        "/blog/2024/quick-brown-fox-jumps",
        "sk_EXAMPLE_9fQ2xLw7Zp0Rb4Tn",
        "zwoelfboxkaempferjagenviktor",
    ]
    docs = create_documents_df(
        spark, [*enumerate(texts), (99, generate_text(random.Random(13), 5000))]
    )
    assert scan_secrets(docs).where("size(spans) > 0").isEmpty()
    assert scan_secrets(docs, allow_list=[]).where("size(spans) > 0").count() >= 5


def test_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()
