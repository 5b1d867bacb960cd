import random

import pytest

from tallygrid.llm import substring_dedup
from tallygrid.llm.substring_dedup import remove_repeated_windows
from tests.helpers import INT64_MAX, INT64_MIN, sort_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.test_recovery import simulate_executor_loss


def brute_force_substring_dedup(records, width=13):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in records]
    min_doc_id = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            window = tuple(words[start : start + width])
            min_doc_id[window] = min(min_doc_id.get(window, doc_id), doc_id)
    result = []
    for doc_id, words in tokenized:
        starts = range(len(words) - width + 1 if doc_id is not None else 0)
        removed_indices = {
            s + k
            for s in starts
            if min_doc_id[tuple(words[s : s + width])] < doc_id
            for k in range(width)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                " ".join(w for k, w in enumerate(words) if k not in removed_indices),
            )
        )
    return sort_rows(result)


def generate_docs_with_shared_passages():
    rng = random.Random(1)
    passages = [generate_text(rng, n_words) for n_words in (12, 13, 14, 40, 90)]
    texts = [
        f"{generate_text(rng, rng.randrange(30))}\n{rng.choice(passages)}\t {generate_text(rng, 5)}"
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        passages[3].upper(),
        *[generate_text(rng, 60_000)] * 2,
    ]
    id_edge_cases = [
        (None, passages[4]),
        (None, None),
        (INT64_MIN, passages[3]),
        (INT64_MAX, passages[3]),
        (7, texts[7]),
        (8, texts[9]),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(13, 4 << 20), (13, 20_000), (1, 4 << 20)]
)
def test_matches_brute_force(spark, width, block_bytes):
    records = generate_docs_with_shared_passages()
    result = remove_repeated_windows(
        with_conflicting_columns(create_documents_df(spark, records)),
        width,
        block_bytes,
    )
    assert rows(result) == brute_force_substring_dedup(records, width)


def test_result_is_exact_with_saturated_count_min_sketch(spark, monkeypatch):
    undersized_sketch = substring_dedup.CountMin(1, 3)
    monkeypatch.setattr(
        substring_dedup, "CountMin", lambda depth, width: undersized_sketch
    )
    records = generate_docs_with_shared_passages()[:150]
    assert rows(
        remove_repeated_windows(create_documents_df(spark, records))
    ) == brute_force_substring_dedup(records)


@pytest.mark.parametrize("records", [[], [(1, None)], [(None, "a b")]])
def test_input_without_windows(spark, records):
    assert rows(
        remove_repeated_windows(create_documents_df(spark, records))
    ) == brute_force_substring_dedup(records)


def test_lost_shuffle_output_is_recomputed_deterministically(spark):
    records = generate_docs_with_shared_passages()[:150]
    result = remove_repeated_windows(create_documents_df(spark, records))
    rows_before_loss = rows(result)
    simulate_executor_loss(spark)
    assert rows_before_loss == rows(result) == brute_force_substring_dedup(records)


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_windows(
        create_documents_df(spark, generate_docs_with_shared_passages()[:20])
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("LocalTableScan") == 1
