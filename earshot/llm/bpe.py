"""Byte-level BPE as recursive DuckDB queries, run by each Spark task over its own partition."""

import base64
from bisect import bisect_left
from collections.abc import Callable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from earshot.llm.arrays import lengths_to_offsets, concat_ranges
from earshot.llm.batches import (
    MB,
    map_column,
    dictionary_encode_words,
    clean_text,
    slice_by_size,
)
from earshot.llm.vocabularies import read_vocabulary

# The pre-tokenization pattern that the common 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_BATCH_BYTES = 16 * MB
_ROWS_PER_QUERY = 1 << 19
_WINDOW_BYTES = 192
_OVERLAP_BYTES = 64

# Two tokens can merge if their concatenation is also a token, whose id is the merge rank.
# Token bytes are stored as Latin-1 strings, one character per byte.
_MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.token AS first, tail.token AS second, whole.token AS merged
FROM (SELECT *, unnest(range(1, length(spelling))) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.spelling = left(whole.spelling, cut)
JOIN vocabulary AS tail ON tail.spelling = substr(whole.spelling, cut + 1)
"""

# Each iteration merges the leftmost lowest-rank pair in every word. A word is done when it has no
# mergeable pair left.
_APPLY_MERGES_SQL = """
WITH RECURSIVE state(word, place, token, next_token, done) AS (
    SELECT word, place, token, next_token, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(merged::BIGINT << 32 | place) AS choice
            FROM state JOIN merges ON token = first AND next_token = second
            GROUP BY word
        ), best AS (
            SELECT word, (choice >> 32)::INT AS merged, (choice & 4294967295)::INT AS pair
            FROM lowest
        )
        SELECT word,
               CASE WHEN place > pair THEN place - 1 ELSE place END,
               CASE WHEN place = pair + 1 THEN merged ELSE token END,
               CASE WHEN place = pair - 1 THEN merged ELSE next_token END,
               pair IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT done AND place IS DISTINCT FROM pair
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, place
"""

_DECODE_SQL = """
SELECT text_no, string_agg(spelling, '' ORDER BY place), count(*)
FROM tokens JOIN vocabulary USING (token)
GROUP BY text_no
"""


def parse_ranks(contents: str) -> dict[bytes, int]:
    """Parse lines of Base64-encoded tokens and their ranks into a token-to-rank mapping."""
    pairs = (line.split() for line in contents.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


class BpeCodec:
    """BPE encoder and decoder with a per-task in-memory database of the vocabulary and merges."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern).findall
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._sizes = np.zeros(self._ids.max() + 1, np.int64)
        self._sizes[self._ids] = pc.binary_length(self._tokens)
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        token_strings = [token.decode("latin-1") for token in ranks]
        vocabulary = pa.table({"token": self._ids, "spelling": token_strings})
        self._db.from_arrow(vocabulary).create("vocabulary")
        self._db.execute(_MERGE_TABLE_SQL)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pattern match only once."""
        matches = (self._split(text.as_py(), concurrent=False) for text in texts)
        words = dictionary_encode_words(
            pa.array(matches, pa.list_(pa.string()), size=len(texts))
        )
        encoded = self._encode_words(words.vocabulary.cast(pa.binary()))
        ids, offsets = words.expand(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> list[bytes | None]:
        """Decode each list of ids to bytes, or to None if it contains a null or unknown id."""
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        decoded = [b""] * len(id_lists)
        missing_counts = np.diff(offsets)
        for start in range(0, len(ids), _ROWS_PER_QUERY):
            chunk = ids[start : start + _ROWS_PER_QUERY]
            positions = np.arange(start, start + len(chunk), dtype=np.int32)
            text_indices = (
                np.searchsorted(offsets, positions, "right").astype(np.int32) - 1
            )
            tokens = pa.table(
                {"text_no": text_indices, "place": positions, "token": chunk}
            )
            self._db.register("tokens", tokens)
            for text_idx, fragment, count in self._db.execute(_DECODE_SQL).fetchall():
                decoded[text_idx] += fragment.encode("latin-1")
                missing_counts[text_idx] -= count
        return [
            None if missing else text for text, missing in zip(decoded, missing_counts)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Look up words that are already in the vocabulary and apply BPE merges to the rest."""
        index = pc.index_in(words, value_set=self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        known = np.flatnonzero(index >= 0)
        short = np.flatnonzero((index < 0) & ~is_long)
        long = np.flatnonzero((index < 0) & is_long)
        parts = [
            pa.ListArray.from_arrays(
                np.arange(len(known) + 1), self._ids[index[known]]
            ),
            self._contract(words.take(short)),
            self._contract_long(words.take(long).to_pylist()),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([known, short, long]))
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        all_sizes = pc.binary_length(words).to_numpy()
        parts = [pa.array([], pa.list_(pa.int32()))]
        for chunk in slice_by_size(all_sizes, _ROWS_PER_QUERY):
            sizes = all_sizes[chunk]
            data = b"".join(words[chunk].to_numpy(zero_copy_only=False))
            tokens = self._byte_ids[np.frombuffer(data, np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[lengths_to_offsets(sizes)[1:] - 1] = -1
            byte_tokens = {
                "word": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                "place": concat_ranges(0, sizes).astype(np.int32),
                "token": tokens,
                "next_token": next_tokens,
            }
            self._db.register("letters", pa.table(byte_tokens))
            result = self._db.execute(_APPLY_MERGES_SQL).fetchnumpy()
            offsets = lengths_to_offsets(np.bincount(result["word"]))
            parts.append(pa.ListArray.from_arrays(offsets, result["token"]))
        return pa.concat_arrays(parts)

    def _contract_long(self, words: list[bytes]) -> pa.ListArray:
        """Encode long words in overlapping windows, since merging is quadratic in word length."""
        cache = {}

        def cache_windows(windows: list[bytes]) -> None:
            cache.update(
                zip(windows, self._contract(pa.array(windows, pa.binary())).to_pylist())
            )

        def encode_window(window: bytes) -> list[int]:
            if window not in cache:
                cache_windows([window])
            return cache[window]

        cache_windows(
            list(
                {
                    word[start:end]
                    for word in words
                    for start, end in _window_bounds(len(word))
                }
            )
        )
        encodings = [
            _merge_window_encodings(word, encode_window, self._sizes) for word in words
        ]
        return pa.array(encodings, pa.list_(pa.int32()))


def _window_bounds(length: int) -> list[tuple[int, int]]:
    starts = range(0, length - _OVERLAP_BYTES, _WINDOW_BYTES - _OVERLAP_BYTES)
    return [(start, start + _WINDOW_BYTES) for start in starts]


def _merge_window_encodings(
    word: bytes, encode_window: Callable[[bytes], list[int]], token_sizes: np.ndarray
) -> list[int]:
    """Build the exact encoding of a word from the encodings of its windows.

    A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its
    own bytes. Two encodings can therefore be spliced at any token they share at the same offset.
    If a window has no such token, it is re-encoded from progressively earlier accepted tokens.
    """
    tokens, offsets = [], []

    def try_splice(start: int, end: int) -> bool:
        new_tokens = encode_window(word[start:end])
        new_offsets = (
            start + lengths_to_offsets(token_sizes[new_tokens])[:-1]
        ).tolist()
        for i, (token, offset) in enumerate(zip(new_tokens, new_offsets)):
            idx = bisect_left(offsets, offset)
            if offset == 0 or (
                offsets[idx : idx + 1] == [offset] and tokens[idx] == token
            ):
                tokens[idx:], offsets[idx:] = new_tokens[i:], new_offsets[i:]
                return True
        return False

    for start, end in _window_bounds(len(word)):
        lookback = 2
        while not try_splice(start, end):
            lookback *= 2
            start = offsets[max(0, len(offsets) - lookback)]
    return tokens


class _LazyCodec:
    """Serializable wrapper that creates a :class:`BpeCodec` on first use in each task."""

    def __init__(self, ranks: Broadcast, pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = pattern
        self._codec = None

    def __call__(self) -> BpeCodec:
        self._codec = self._codec or BpeCodec(self._ranks.value, self._pattern)
        return self._codec


def _broadcast_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(parse_ranks(read_vocabulary(spark, ranks_file)))


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    *,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and token ``ids`` of every row, without special tokens.

    Each match of ``pattern`` is encoded separately, regardless of length. Null and empty texts
    produce no ids, duplicate rows are preserved, and empty input returns no rows. ``round_trip``
    also decodes the ids, in the same task, into a ``decoded`` column.
    """
    codec = _LazyCodec(_broadcast_ranks(docs.sparkSession, ranks_file), pattern)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec().encode(texts)
        return [ids, codec().decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_column(
        docs, clean_text(), encode_batch, schema, keep, limit=_MAX_BATCH_BYTES
    )


def decode(
    encoded: DataFrame, ranks_file: str, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``decoded`` bytes of every row's ``ids``.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    codec = _LazyCodec(_broadcast_ranks(encoded.sparkSession, ranks_file))
    ids = coalesce("ids", array()).cast("array<int>")
    return map_column(
        encoded, ids, lambda batch: [codec().decode(batch)], "decoded binary", keep
    )
