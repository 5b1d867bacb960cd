"""Validate the built-in corpus queries on the sample tables against SQL, brute-force references or held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from tallygrid.llm import bpe, queries
from tests.helpers import assert_same_table, rows
from tests.llm import (
    test_bpe,
    test_decontamination,
    test_pii,
    test_quality,
    test_secret_scan,
    test_suffix_dedup,
)

QUERY_NAMES = [
    "near_duplicate_groups",
    "personal_data_spans",
    "quality_verdicts",
    "toxicity_scores",
    "language_predictions",
    "benchmark_leaks",
    "secret_spans",
    "token_round_trip",
    "repeated_word_runs",
    "repeated_byte_runs",
]


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, tables):
    """Map each query name to its result future. Queries run concurrently because one alone leaves most cores idle."""

    def run_query(name):
        return getattr(queries, name)(spark.newSession(), str(tables)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in QUERY_NAMES}


def column_by_id(tables, table_name, column_name):
    table = pq.read_table(tables / f"{table_name}.parquet")
    return dict(rows(table.select([0, column_name])))


@pytest.fixture(scope="module")
def texts(tables):
    return list(column_by_id(tables, "documents", "text").items())


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("near_duplicate_groups", queries.NEAR_DUPLICATE_GROUPS_SQL),
        ("repeated_word_runs", queries.REPEATED_WORD_RUNS_SQL),
    ],
    ids=["near duplicates", "word runs"],
)
def test_query_matches_reference_sql(results, tables, name, sql):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{tables}/documents.parquet'")
        assert_same_table(results[name].result(), conn.sql(sql).to_arrow_table())


def test_quality_verdicts(results, tables, texts):
    actual = rows(results["quality_verdicts"].result())
    quality_labels = column_by_id(tables, "labels", "quality")
    assert [row[:7] for row in actual] == [
        test_quality.expected_base_metrics(*record)[:7] for record in texts
    ]
    assert all(
        is_kept == (not base_failed and quality_labels[doc_id])
        for doc_id, *_, base_failed, is_kept, _ in actual
        if doc_id in quality_labels
    )


@pytest.mark.parametrize(
    ("name", "base_spans", "kinds"),
    [
        ("secret_spans", test_secret_scan.base_spans, ["assign", "access", "hex"]),
        ("personal_data_spans", test_pii.base_spans, ["email", "ip", "card", "phone"]),
    ],
)
def test_span_reports(results, texts, name, base_spans, kinds):
    result = results[name].result()
    assert result.column_names == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    for row, (doc_id, text) in zip(rows(result), texts, strict=True):
        expected_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in base_spans(text)
        ]
        counts = (
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        )
        assert row[:-1] == (doc_id, *counts, sha256(",".join(expected_spans))) and set(
            expected_spans
        ) <= set(row[-1].split(","))


def test_token_round_trip(results, texts):
    encode = test_bpe.build_tiktoken_encoding(bpe.Vocabulary.load()).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in texts
    ]
    assert rows(results["token_round_trip"].result()) == expected


def test_repeated_byte_runs(results, texts):
    deduplicated = test_suffix_dedup.brute_force_suffix_dedup(texts)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in deduplicated
    ]
    assert rows(results["repeated_byte_runs"].result()) == expected


def test_benchmark_leaks(results, tables, texts):
    expected_pairs = test_decontamination.brute_force_contamination(
        texts, column_by_id(tables, "benchmark", "text").items()
    )
    flagged_ids = {
        doc_id
        for doc_id, contaminated, *_ in rows(results["benchmark_leaks"].result())
        if contaminated
    }
    assert flagged_ids and flagged_ids == {doc_id for doc_id, *_ in expected_pairs}


@pytest.mark.parametrize(
    ("name", "output", "truth", "accuracy"),
    [
        ("toxicity_scores", "predicted", ("labels", "toxic"), 0.95),
        ("language_predictions", "lang_pred", ("documents", "lang"), 0.99),
    ],
)
def test_held_out_accuracy(results, tables, texts, name, output, truth, accuracy):
    predictions = rows(results[name].result().select(["doc_id", "held_out", output]))
    labels = column_by_id(tables, *truth)
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id, _ in texts
    ]
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)
