"""Brute-force reference implementations of the operators and small synthetic test corpora."""

import os
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from earshot.llm.bpe import SPLIT_PATTERN, parse_ranks
from tests.helpers import table


def make_documents_df(texts: dict[int, str | None] | list) -> DataFrame:
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table("doc_id long, text string", *pairs)


def read_texts(data_dir: str) -> dict[int, str]:
    records = pq.read_table(os.path.join(data_dir, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in records}


def random_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT_WORD_COUNT = 150_000
LONG_TEXT = random_text(Random(0), LONG_TEXT_WORD_COUNT)


def make_overlapping_texts(seed: int, count: int, vocabulary: int) -> dict[int, str]:
    """Generate texts that share passages with minor edits, keyed by random document IDs."""
    rng, texts = Random(seed), []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 4)):
            source_words = (
                rng.choice(texts).split() if texts and rng.random() < 0.7 else []
            )
            start = rng.randint(0, len(source_words))
            words += source_words[start : start + rng.randint(1, 200)]
            words += random_text(rng, rng.choice((0, 1, 30)), vocabulary).split()
        texts.append("".join(word + rng.choice("    \n\t") for word in words))
    return dict(zip(rng.sample(range(-count, 9 * count), count), texts))


def dedup_word_windows(
    texts: dict[int, str], window_size: int
) -> dict[int, list[bytes]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = texts[doc_id].encode().split()
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_mask = np.zeros(len(words), bool)
        for i, window in enumerate(windows):
            if window in seen:
                duplicate_mask[i : i + window_size] = True
        seen.update(windows)
        deduplicated[doc_id] = [
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ]
    return deduplicated


def dedup_byte_substrings(texts: dict[int, str], length: int) -> dict[int, bytes]:
    def hash_substrings(data: bytes) -> list[int]:
        return [hash(data[i : i + length]) for i in range(len(data) - length + 1)]

    hash_counts = Counter(
        h for text in texts.values() for h in hash_substrings(text.encode())
    )
    deduplicated = {}
    for doc_id, text in texts.items():
        data = text.encode()
        keep_mask = np.ones(len(data), bool)
        for i, substring_hash in enumerate(hash_substrings(data)):
            if hash_counts[substring_hash] > 1:
                keep_mask[i : i + length] = False
        deduplicated[doc_id] = np.frombuffer(data, np.uint8)[keep_mask].tobytes()
    return deduplicated


def compute_simhash(text: str, shingle_size: int = 4) -> int:
    words = text.encode().lower().split()
    offsets = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), seed=42)
        for i in offsets
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprint ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return component_ids


def load_tiktoken_encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file) as file:
        ranks = parse_ranks(file.read())
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
