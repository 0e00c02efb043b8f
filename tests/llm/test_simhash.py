import tracemalloc
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from earshot.llm import golay
from earshot.llm.simhash import find_near_duplicates, simhash
from tests.helpers import rows
from tests.llm.brute_force import (
    LONG_TEXT,
    find_connected_components,
    make_documents_df,
    compute_simhash,
    random_text,
)


def test_golay_decode_corrects_up_to_three_bit_errors():
    error_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(23), n)
    ]
    codeword = 0b110001110101 << 5
    assert set(golay.decode(np.array(error_masks) ^ codeword)) == {codeword >> 11}


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_lsh_keys_always_collide_within_distance_and_rarely_otherwise(distance):
    rng = Random(distance)
    originals = [rng.getrandbits(64) for _ in range(3_000)]
    flipped_bits = [
        rng.sample(range(64), max(0, distance - n % 3 // 2)) for n in range(3_000)
    ]
    variants = [
        value ^ sum(1 << bit for bit in bits)
        for value, bits in zip(originals, flipped_bits)
    ]
    keys, fingerprints = golay.lsh_keys(
        np.array(originals + variants, np.uint64).view(np.int64), distance
    )
    keys_by_fingerprint = defaultdict(set)
    for key, fingerprint in zip(keys.tolist(), fingerprints.view(np.uint64).tolist()):
        keys_by_fingerprint[fingerprint].add(key)
    assert all(
        keys_by_fingerprint[a] & keys_by_fingerprint[b]
        for a, b in zip(originals, variants)
    )
    assert (
        sum(
            bool(keys_by_fingerprint[a] & keys_by_fingerprint[b])
            for a, b in zip(originals, variants[1:])
        )
        < 3
    )


@pytest.mark.parametrize(
    "text", ["", "One", "A b\tC", "É a\xa0b c d e a\xa0b c d e", LONG_TEXT], ids=len
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 4) % 2**64 == compute_simhash(text)


@pytest.mark.parametrize("count", [1, 3, 4, 5, 9])
def test_long_words_and_separators_do_not_split_shingles(count):
    words = [f"{i}É" + "Ab" * 40_000 for i in range(count)]
    for separator in ("\x0b", " \n" * 70_000):
        text = separator.join(words)
        assert simhash(text.encode(), 4) % 2**64 == compute_simhash(text)


def test_simhash_peak_memory_does_not_scale_with_text_length():
    def measure_peak_memory(text: bytes) -> int:
        tracemalloc.start()
        try:
            simhash(text, 4)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    text = random_text(Random(4), 70_000).encode()
    assert measure_peak_memory(text * 4) < 1.2 * measure_peak_memory(text)


@pytest.mark.parametrize("tile_size", [8, 2_048])
def test_components_match_brute_force_regardless_of_tile_size(spark, tile_size):
    rng, texts = Random(3), []
    for _ in range(4):
        words = random_text(rng, 300).split()
        for _ in range(60):
            words[rng.randrange(len(words))] = random_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = find_connected_components(
        {doc_id: compute_simhash(text) for doc_id, text in enumerate(texts)}, 4
    )
    result_df = find_near_duplicates(make_documents_df(texts), tile_size=tile_size)
    assert dict(rows(result_df, "doc_id", "component_id")) == expected
    assert 4 < len(set(expected.values())) < 120


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    component_ids = dict(rows(find_near_duplicates(odd_docs), "doc_id", "component_id"))
    assert component_ids == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7}
    assert rows(find_near_duplicates(odd_docs.limit(0))) == []
