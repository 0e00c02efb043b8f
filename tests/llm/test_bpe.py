from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import bpe
from earshot.llm.queries import BYTE_BPE_RANKS
from earshot.llm.vocabularies import vocabulary_path
from tests.helpers import rows, table
from tests.llm.brute_force import load_tiktoken_encoding


@pytest.fixture(scope="module", params=[BYTE_BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def assert_like_library(request):
    ranks_file = vocabulary_path(request.param)
    with open(ranks_file) as file:
        codec = bpe.BpeCodec(bpe.parse_ranks(file.read()))
    encoding = load_tiktoken_encoding(ranks_file)

    def assert_matches_tiktoken(texts: list[str]) -> None:
        token_ids = codec.encode(pa.array(texts))
        assert token_ids.to_pylist() == [
            encoding.encode_ordinary(text) for text in texts
        ]
        assert codec.decode(token_ids) == [text.encode() for text in texts]

    return assert_matches_tiktoken


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.text("aae st'l1\n\t\0\x1c\x85\xa0é́漢🎵.<|>"), min_size=1, max_size=20)
)
def test_encoding_matches_tiktoken_and_round_trips(assert_like_library, texts):
    assert_like_library(texts)


def test_encoding_matches_tiktoken_for_very_long_words(assert_like_library):
    rng = Random(0)
    random_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("ab", "etaoinshr", "-=", "漢字語")
    ]
    assert_like_library(
        [
            *random_words,
            "a" * 100_000,
            "b" + "a" * 9_999,
            "*" + "-" * 9_999,
            " " * 9_999,
            "0" * 9_999,
        ]
    )


def test_round_trips_edge_case_documents(odd_docs):
    ranks_file = vocabulary_path(BYTE_BPE_RANKS)
    encoded = bpe.encode(odd_docs, ranks_file, keep=["doc_id", "ids", "a.b"])
    assert encoded.columns == ["doc_id", "a.b", "ids"]
    expected = [
        (doc_id, (text or "").encode())
        for doc_id, text in rows(odd_docs, "doc_id", "text")
    ]
    assert rows(bpe.decode(encoded, ranks_file)) == expected
    assert rows(bpe.encode(odd_docs.limit(0), ranks_file, round_trip=True)) == []


def test_invalid_token_ids_decode_to_null(spark):
    encoded = table(
        "doc_id long, ids array<int>",
        (1, [64]),
        (2, [64, 60_000]),
        (3, [None]),
        (4, None),
    )
    decoded = bpe.decode(encoded, vocabulary_path(BYTE_BPE_RANKS))
    assert rows(decoded) == [(1, b"a"), (2, None), (3, None), (4, b"")]
