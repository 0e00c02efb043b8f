from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm.suffix_array import build_suffix_array
from earshot.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import rows
from tests.llm.brute_force import (
    LONG_TEXT,
    make_documents_df,
    dedup_byte_substrings,
    make_overlapping_texts,
    random_text,
)


@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 4),
    st.lists(st.integers(0, 5)),
)
def test_suffix_array_matches_naive_sort(pattern, repeats, tail):
    symbols = pattern * repeats + tail
    assert build_suffix_array(symbols) == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def assert_matches_brute_force(texts: dict[int, str], length: int, **options) -> None:
    deduped_df = remove_repeated_bytes(
        make_documents_df(texts).repartition(3), length, **options
    )
    assert dict(rows(deduped_df, "doc_id", "kept")) == dedup_byte_substrings(
        texts, length
    )


@pytest.mark.parametrize(
    "length, vocabulary", [(400, 5_000), (100, 1), (50, 2), (9, 5_000)]
)
def test_overlapping_duplicates_match_brute_force(spark, length, vocabulary):
    assert_matches_brute_force(make_overlapping_texts(length, 300, vocabulary), length)


def test_boilerplate_exceeding_max_variants_matches_brute_force(spark):
    rng = Random(2)
    boilerplate = [random_text(rng, 100)[:size] for size in (150, 395, 398, 450)]
    texts = [
        random_text(rng, 70) + rng.choice(boilerplate) + random_text(rng, 70)
        for _ in range(80)
    ]
    assert_matches_brute_force(dict(enumerate(texts)), 400, max_variants=3)


def test_repeats_can_overlap_and_split_characters_but_not_span_documents(spark):
    texts = ["xaaaaay", "bcd", "ebcde", "pqré", "pqrè", "\0\0\0z\0\0\0"]
    assert rows(
        remove_repeated_bytes(make_documents_df(texts), length=4),
        "doc_id",
        "kept",
        "removed",
    ) == [
        (0, b"xy", [{"start": 1, "end": 6}]),
        (1, b"bcd", []),
        (2, b"ebcde", []),
        (3, b"\xa9", [{"start": 0, "end": 4}]),
        (4, b"\xa8", [{"start": 0, "end": 4}]),
        (5, b"\0\0\0z\0\0\0", []),
    ]


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    size = len(LONG_TEXT)
    assert rows(remove_repeated_bytes(odd_docs), "doc_id", "n_bytes", "n_removed") == [
        *[(1, 0, 0), (2, 0, 0), (3, 3, 0), (4, 9, 0), (5, 29, 0), (6, 9, 0)],
        *[(7, size, size), (8, size, size)],
    ]
    assert rows(remove_repeated_bytes(odd_docs.limit(0))) == []
