"""ORC storage for token IDs, sorted by ascending ``doc_id``.

A store consists of two ORC tables. ``tokens`` has one row per document. ORC stores each stripe's
token IDs as a single run-length-encoded integer stream, and gives each row group an index entry
and a Bloom filter on ``doc_id``. ``shards`` has one row per ``tokens`` file, with its ``doc_id``
range and global token offset. It is written last, so its presence marks the store as complete.
"""

import zlib
from collections.abc import Iterator, Sequence
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from earshot.llm.arrays import lengths_to_offsets, concat_ranges
from earshot.llm.batches import (
    MB,
    EncodedWords,
    map_column,
    broadcast_model,
    map_batches,
    split_on_whitespace,
    clean_text,
)
from earshot.llm.vocabularies import read_vocabulary

_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1_000_000
_SHORT_WORD_BYTES = 24
_SEPARATOR = "\x01"


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_separately(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text individually. Return the concatenated token IDs and per-text counts."""
    encoded = [np.array(_encode(tokenizer, text), np.int32) for text in texts]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words[start : start + _WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()


def _encode_joined(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Encode many words per tokenizer call to amortize the call overhead.

    Words are joined with a rare separator. A batch falls back to :func:`_encode_separately` if the
    separator is not a single token, or if that token also occurs within a word.
    """
    separator_ids = _encode(tokenizer, _SEPARATOR)
    for batch in _iter_word_batches(words):
        ids = np.array(
            _encode(tokenizer, f" {_SEPARATOR} ".join([*batch, ""])), np.int32
        )
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(word_ends) == len(batch):
            yield ids[ids != separator_ids[0]], np.diff(word_ends, prepend=-1) - 1
        else:
            yield _encode_separately(tokenizer, batch)


def _encode_plain(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Encode words that need no preprocessing by calling the tokenizer's model directly."""
    for batch in _iter_word_batches(words):
        tokens_per_word = list(map(tokenizer.model.tokenize, batch))
        ids = [token.id for word_tokens in tokens_per_word for token in word_tokens]
        yield np.array(ids, np.int32), np.fromiter(map(len, tokens_per_word), np.int64)


def _is_plain(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    """Return a mask of the a-z only words, or all False if preprocessing could alter such words."""
    sample = ascii_lowercase
    if tokenizer.normalizer:
        sample = tokenizer.normalizer.normalize_str(sample)
    if tokenizer.pre_tokenizer:
        sample = tokenizer.pre_tokenizer.pre_tokenize_str(sample)[0][0]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_skip_preprocessing = sample == ascii_lowercase and not any(
        token.content.isalpha() for token in added_tokens
    )
    return (
        np.asarray(pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)))
        & can_skip_preprocessing
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs and per-word counts, in input order."""
    plain_mask = _is_plain(tokenizer, words)
    encoded_batches = [
        *_encode_joined(tokenizer, words.filter(~plain_mask)),
        *_encode_plain(tokenizer, words.filter(plain_mask)),
    ]
    ids, counts = map(np.concatenate, zip(*encoded_batches))
    order = np.argsort(np.argsort(plain_mask, kind="stable"))
    return (
        ids[concat_ranges(lengths_to_offsets(counts)[order], counts[order])],
        counts[order],
    )


class _WorkerTokenizer:
    """A broadcast tokenizer that each Python worker loads once and reuses across tasks.

    Caches the token IDs of the first ``_MAX_CACHED_WORDS`` short words it encodes.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._loaded = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def loaded(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words via the cache. Return the token IDs and per-word counts."""
        indices = np.array(pc.index_in(words, value_set=self._words).fill_null(-1))
        uncached_words = words.filter(indices < 0)
        id_lists = self._ids
        if len(uncached_words):
            ids, counts = _encode_words(self.loaded(), uncached_words)
            new_id_lists = pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)
            indices[indices < 0] = len(id_lists) + np.arange(len(uncached_words))
            id_lists = pa.concat_arrays([id_lists, new_id_lists])
            self._remember(uncached_words, new_id_lists)
        encoded = id_lists.take(indices)
        return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        short_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES
        )
        indices_to_cache = short_indices[: _MAX_CACHED_WORDS - len(self._words)]
        self._words = pa.concat_arrays(
            [self._words, words.take(indices_to_cache).cast(pa.string())]
        )
        self._ids = pa.concat_arrays([self._ids, ids.take(indices_to_cache)])


class _ShardEncoder:
    """Encodes a partition's batches in order, tracking the running token offset."""

    def __init__(self, tokenizer: Broadcast, end_id: int, by_word: bool):
        self.tokenizer = tokenizer
        self.end_id = end_id
        self.by_word = by_word
        self.written = 0

    def __call__(self, batch: pa.RecordBatch) -> list:
        if self.by_word:
            segments = split_on_whitespace(batch["text"])
            ids, counts = self.tokenizer.value.encode_words(segments.vocabulary)
        else:
            segments = EncodedWords(
                batch["text"], np.arange(len(batch)), np.arange(len(batch) + 1)
            )
            ids, counts = _encode_separately(
                self.tokenizer.value.loaded(), batch["text"].to_pylist()
            )
        segments_with_eos = segments._replace(
            codes=np.insert(segments.codes, segments.offsets[1:], len(counts)),
            offsets=segments.offsets + np.arange(len(segments.offsets)),
        )
        ids, offsets = segments_with_eos.expand(
            np.append(ids, np.int32(self.end_id)),
            lengths_to_offsets(np.append(counts, 1)),
        )
        doc_offsets = self.written + offsets[:-1]
        self.written += offsets[-1]
        id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return [batch["doc_id"], doc_offsets, np.diff(offsets), id_lists]


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    stripe_bytes: int = 32 * MB,
    rows_per_index_entry: int = 1_000,
) -> None:
    """Encode every text without special tokens, append ``end_id``, and write a new store.

    A null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` sort first, and
    rows with a duplicate ``doc_id`` are all written, ordered by text. An empty input produces an
    empty store.

    ``by_word`` encodes each distinct word once, which is several times faster. It produces the
    same token IDs provided the tokenizer discards whitespace and encodes words independently.
    """
    spark = docs_df.sparkSession
    tokenizer = broadcast_model(
        spark, _WorkerTokenizer(read_vocabulary(spark, tokenizer_file))
    )
    texts_df = docs_df.select(col("doc_id").cast("long"), clean_text())
    tokens_df = map_batches(
        texts_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"),
        _ShardEncoder(tokenizer, end_id, by_word),
        "doc_id long, place long, n_tokens long, ids array<int>",
        limit=32 * MB,
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens_df.withColumn("shard", spark_partition_id()).write.options(
        **orc_options
    ).orc(f"{path}/tokens")
    _build_shard_index(spark.read.orc(f"{path}/tokens")).write.orc(f"{path}/shards")


def _build_shard_index(tokens_df: DataFrame) -> DataFrame:
    shards_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    running_total = F.sum("shard_tokens").over(Window.orderBy("shard"))
    return shards_df.withColumn("shard_start", running_total - col("shard_tokens"))


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Files are split by stripe, so a single large file is read in parallel. With ``doc_ids``, or any
    other filter on ``doc_id``, predicate pushdown uses statistics and Bloom filters to skip
    stripes and row groups.
    """
    tokens_df = spark.read.orc(f"{path}/tokens")
    if doc_ids is not None:
        tokens_df = tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    joined_df = tokens_df.join(
        spark.read.orc(f"{path}/shards").select("shard", "shard_start"), "shard"
    )
    return joined_df.selectExpr(
        "doc_id", "shard_start + place AS start", "n_tokens", "ids"
    )


def with_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the IDs as little-endian uint32 values."""

    def compute_checksums(id_lists: pa.ListArray) -> list:
        return [[zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists]]

    passthrough_columns = [name for name in tokens_df.columns if name != "ids"]
    return map_column(
        tokens_df, col("ids"), compute_checksums, "ids_crc32 long", passthrough_columns
    )
