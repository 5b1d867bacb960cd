import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm import bpe
from tests.helpers import physical_plan, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def build_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(4)
    alphabet = "ab's re 12 \n\t\r\x1c\x85\u00a0\u3000éß中😀.!<|>"
    texts = [*EDGE_CASE_TEXTS * 2, "<|endoftext|> I'll  go\n\n ", " " * 999]
    texts += [generate_text(rng, 50_000), generate_text(rng, 3000).replace(" ", "")]
    texts += ["".join(rng.choices(alphabet, k=200)) for _ in range(100)]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, texts[5]), *enumerate(texts)])
    )
    encoded_df = bpe.encode(docs, vocabulary, round_trip=True)
    assert "Exchange" not in physical_plan(encoded_df)
    reference_encoding = build_tiktoken_encoding(vocabulary)
    result = encoded_df.collect()
    assert len(result) == len(texts) + 1
    for row in result:
        assert row.token_ids == reference_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode() and row["a.b"] == "own"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("aab ", max_size=30), min_size=1),
)
def test_merges_follow_rank_order_even_if_token_precedes_its_subtokens(tokens, texts):
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = bpe.Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(token_bytes)}
    )
    expected = [
        build_tiktoken_encoding(vocabulary).encode_ordinary(text) for text in texts
    ]
    assert bpe._encode(pa.array(texts), vocabulary).to_pylist() == expected


def test_decode_handles_partial_utf8_and_empty_null_or_invalid_ids(spark, vocabulary):
    token_id_lists = [
        [int(vocabulary.byte_ids[0xC3])],
        [],
        None,
        [1, None],
        [-1],
        [10**6],
    ]
    decoded_df = bpe.decode(
        table(spark, "token_ids array<int>", [(ids,) for ids in token_id_lists]),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, vocabulary, records):
    assert [
        row.token_ids
        for row in bpe.encode(create_documents_df(spark, records), vocabulary).collect()
    ] == [[]] * len(records)
