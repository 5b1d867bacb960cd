import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallygrid.llm import suffix_dedup
from tallygrid.llm.arrays import Texts
from tallygrid.llm.blocks import Block, CountMin
from tallygrid.llm.suffix_arrays import find_lcp_intervals
from tallygrid.llm.suffix_dedup import remove_repeats, find_repeat_groups
from tests.helpers import INT64_MAX, INT64_MIN, sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_suffix_dedup(records, min_length=100):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    first_occurrence = {}
    for doc_id, data in sorted(record for record in encoded if record[0] is not None):
        for start in range(len(data) - min_length + 1):
            substring = data[start : start + min_length]
            first_occurrence[substring] = min(
                first_occurrence.get(substring, (doc_id, start)), (doc_id, start)
            )
    result = []
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_occurrence[data[start : start + min_length]] < (doc_id, start):
                removed_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(result)


def collect_dedup_results(df):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in df.collect()
    )


def generate_overlapping_excerpts():
    rng = random.Random(2)
    source = generate_text(rng, 300, "ba kö mi 中 re \x00 😀")
    excerpts = (
        source[start : start + rng.randrange(40, 220)]
        for start in rng.choices(range(len(source)), k=120)
    )
    texts = [
        generate_text(rng, rng.randrange(9))
        + excerpt
        + generate_text(rng, rng.randrange(9))
        for excerpt in excerpts
    ]
    boundary_text = generate_text(rng, 99)
    return [
        *texts,
        *[boundary_text[:99], boundary_text[200:300], boundary_text[300:401]] * 2,
        "".join(rng.choices("ab", k=4000)),
    ]


@pytest.mark.parametrize(
    ("length", "hot_anchor", "block_bytes"),
    [(100, 50_000, 4 << 20), (100, 4, 20_000), (16, 50_000, 50_000)],
)
def test_matches_brute_force(spark, length, hot_anchor, block_bytes):
    long_text = generate_text(random.Random(3), 20_000)
    texts = [
        *generate_overlapping_excerpts(),
        *EDGE_CASE_TEXTS * 2,
        long_text + long_text[5000:70_000],
        long_text[60_000:],
    ]
    records = [
        *enumerate(texts),
        (None, texts[0]),
        (INT64_MIN, texts[1]),
        (INT64_MAX, texts[2]),
        (3, texts[3]),
        (4, texts[5]),
    ]
    result = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, records)),
        length,
        hot_anchor,
        block_bytes,
    )
    assert collect_dedup_results(result) == brute_force_suffix_dedup(records, length)


@pytest.mark.parametrize(
    "records", [[], [(1, None)], [(1, "x" * 100)], [(1, "x" * 101)]]
)
def test_empty_null_and_boundary_length_input(spark, records):
    assert collect_dedup_results(
        remove_repeats(create_documents_df(spark, records))
    ) == brute_force_suffix_dedup(records)


def test_repeat_groups_include_all_occurrences(spark):
    texts = [text.encode() for text in generate_overlapping_excerpts()]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        create_documents_df(spark, enumerate(map(bytes.decode, texts)))
    ).collect():
        groups[row[:4]].append((row.doc_id, row.start))
    assert max(map(len, groups.values())) > 3
    for (doc_id, start, length, count), occurrences in groups.items():
        pattern = re.compile(
            b"(?=" + re.escape(texts[doc_id][start : start + length]) + b")"
        )
        expected = [
            (k, match.start())
            for k, text in enumerate(texts)
            for match in pattern.finditer(text)
        ]
        assert (
            sorted(occurrences) == expected
            and count == len(expected)
            and expected[0] == (doc_id, start)
        )


@pytest.mark.parametrize("hot_anchor", [50_000, 1])
def test_segments_are_evenly_distributed_across_shards(hot_anchor):
    search = suffix_dedup._Search(100, 32, hot_anchor, CountMin(2, 100_000))
    block = Block(
        pa.array([1, 2]),
        Texts.of(pa.array([generate_text(random.Random(1), 20_000)] * 2)),
        [],
    )
    count_query = search.sketch.question(
        lambda local_block: search.anchors(local_block)[0], shards=1
    )
    block.replies.append(count_query.answer(count_query.ask(block))[1])
    shard_sizes = np.bincount(
        (search.stretches(block)["key"] >> 61).astype(int), minlength=8
    )
    assert shard_sizes.max() < 1.5 * shard_sizes.min()


def test_lcp_intervals_match_textbook_example():
    text = "acaaacatat"
    suffixes = sorted(text[start:] for start in range(len(text)))
    lcp = [
        next(k for k in range(11) if a[k : k + 1] != b[k : k + 1])
        for a, b in zip(suffixes, suffixes[1:])
    ]
    interval_sizes = {
        suffixes[start][:depth]: size
        for depth, start, size in zip(*find_lcp_intervals(np.array(lcp)))
    }
    assert interval_sizes == {"a": 6, "aa": 2, "aca": 2, "at": 2, "ca": 2, "t": 2}
