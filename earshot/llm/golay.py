"""Locality-sensitive hash keys for 64-bit fingerprints, based on the perfect Golay (23, 12) code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its one-bit neighbours yields either one or six codeword indices. Two words that differ in at
most two bits share a neighbour, and therefore an index (Berkovich and El-Qawasmeh, "Reversing the
Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).

Each fingerprint is split into three segments. If ``d`` bits differ, the two segments with the
fewest errors contain at most ``2d // 3`` in total and ``d // 2`` each. There is one hash table for
each pair of segments and each distribution of those errors, so no pair of fingerprints within
Hamming distance 5 is ever missed.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from earshot.llm.arrays import lengths_to_offsets, concat_ranges

MAX_DISTANCE = 5

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11
# The (bit offset, width) of each segment. A segment occupies the high bits of a word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    positions = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in positions], np.int32)
    return errors[np.argsort(_syndromes(errors))]


_SYNDROME_TABLE = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_syndromes(words)]) >> _CHECK_BITS


def segment_keys(
    segments: np.ndarray, width: int, errors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash keys of all segments and the number of keys per segment.

    Segments that differ in at most ``errors`` bits share a key. When two words differ in one bit,
    exactly one has odd parity, so only that one needs to probe its neighbours.
    """
    if errors == 0:
        return segments, np.ones(len(segments), np.int64)
    words = (segments << _WORD_BITS - width).astype(np.int32)[:, None]
    flips = np.array(
        [0, *(1 << bit for bit in range(_WORD_BITS - width, _WORD_BITS))], np.int32
    )
    if errors == 1:
        flips = flips * (np.bitwise_count(words) & 1)
    indices = np.sort(decode(words ^ flips), axis=1)
    is_distinct = np.diff(indices, axis=1, prepend=-1) != 0
    return indices[is_distinct].astype(np.int64), is_distinct.sum(axis=1)


def _tables(distance: int) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
    """Yield the two (segment index, allowed bit errors) pairs that define each hash table."""
    max_total = 2 * distance // 3
    max_per_segment = distance // 2
    for first, second in combinations(range(len(_SEGMENTS)), 2):
        for errors in range(max_total - max_per_segment, max_per_segment + 1):
            yield (first, errors), (second, max_total - errors)


def lsh_keys(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of LSH keys and their fingerprints.

    Fingerprints that differ in at most ``distance`` bits share at least one key.
    """
    tables = list(_tables(distance))
    subkeys = {}
    for segment, errors in {spec for table in tables for spec in table}:
        offset, width = _SEGMENTS[segment]
        bits = fingerprints >> offset & (1 << width) - 1
        subkeys[segment, errors] = segment_keys(bits, width, errors)
    keys, key_fingerprints = [], []
    for table_idx, table in enumerate(tables):
        (left, left_counts), (right, right_counts) = (subkeys[spec] for spec in table)
        repeats = np.repeat(right_counts, left_counts)
        right_idx = concat_ranges(
            np.repeat(lengths_to_offsets(right_counts)[:-1], left_counts), repeats
        )
        prefix = table_idx << _WORD_BITS | np.repeat(left, repeats)
        keys.append(prefix << _WORD_BITS | right[right_idx])
        key_fingerprints.append(np.repeat(fingerprints, left_counts * right_counts))
    return np.concatenate(keys), np.concatenate(key_fingerprints)
