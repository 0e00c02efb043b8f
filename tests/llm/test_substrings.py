from random import Random

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import substrings
from earshot.llm.substrings import remove_repeated_passages
from tests.helpers import rows
from tests.llm.brute_force import (
    LONG_TEXT,
    LONG_TEXT_WORD_COUNT,
    make_documents_df,
    dedup_word_windows,
    make_overlapping_texts,
    random_text,
)


def assert_matches_brute_force(texts: dict[int, str], window: int) -> None:
    deduped_df = remove_repeated_passages(
        make_documents_df(texts).repartition(3), window
    )
    actual = {
        doc_id: text.encode().split()
        for doc_id, text in rows(deduped_df, "doc_id", "text")
    }
    assert actual == dedup_word_windows(texts, window)


@pytest.mark.parametrize(
    "window, vocabulary", [(50, 5_000), (50, 1), (12, 2), (7, 5), (1, 3_000)]
)
def test_overlapping_duplicates_match_brute_force(spark, window, vocabulary):
    assert_matches_brute_force(make_overlapping_texts(window, 300, vocabulary), window)


def test_large_near_duplicate_group_matches_brute_force(spark):
    rng = Random(1)
    original = random_text(rng, 400).split()
    variants = [
        [w if rng.random() > 0.01 else "edit" for w in original[n % 30 :]]
        for n in range(200)
    ]
    assert_matches_brute_force(
        {n: " ".join(words) for n, words in enumerate(variants)}, 50
    )


def test_duplicates_of_unresolved_run_skip_per_window_comparison(spark, monkeypatch):
    original_late_windows = substrings._late_windows
    compared_docs = set()

    def spy_late_windows(runs_df, window):
        compared_docs.update(rows(runs_df, "doc_id"))
        return original_late_windows(runs_df, window)

    monkeypatch.setattr(substrings, "_late_windows", spy_late_windows)
    # The first synthetic text differs from the rest by one word, leaving some windows unresolved.
    words = [f"w{i}" for i in range(200)]
    edited_text = " ".join([*words[:110], "edit", *words[111:]])
    assert_matches_brute_force(
        {0: edited_text} | dict.fromkeys(range(1, 100), " ".join(words)), 50
    )
    assert len(compared_docs) < 10


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    texts = {9: "x\ta b c d\ny  a b", 2: "a b c d", 5: "k l m k l m"}
    actual = rows(remove_repeated_passages(make_documents_df(texts), window=3))
    assert actual == [
        (2, "a b c d", 4, 0, []),
        (5, "k l m k l m", 6, 0, []),
        (9, "x\ty  a b", 8, 4, [{"start": 1, "end": 5}]),
    ]


def test_common_passage_does_not_cause_shard_skew():
    def find_largest_shard(seed: int) -> int:
        texts = [b"same " * 60] * 50 + [random_text(Random(seed), 60).encode()]
        batch = pa.record_batch({"doc_id": range(51), "text": texts})
        shards, probes = substrings._AnchorMatcher(50).probes(batch, 1_000)
        return shards[np.argmax([len(shard_probes) for shard_probes in probes])]

    assert len({find_largest_shard(seed) for seed in range(20)}) > 15


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    assert rows(
        remove_repeated_passages(odd_docs), "doc_id", "text", "n_words", "n_removed"
    ) == [
        (1, "", 0, 0),
        (2, "", 0, 0),
        (3, " \t\n", 0, 0),
        (4, "12 + 34 !", 4, 0),
        (5, "Même texte, même ligne 🎵", 5, 0),
        (6, "two texts", 2, 0),
        (7, LONG_TEXT, LONG_TEXT_WORD_COUNT, 0),
        (8, "", LONG_TEXT_WORD_COUNT, LONG_TEXT_WORD_COUNT),
    ]
    assert rows(remove_repeated_passages(odd_docs.limit(0))) == []
