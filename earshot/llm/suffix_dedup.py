"""Byte-level exact substring deduplication, using one suffix array per shard of the corpus.

Equal substrings share the same *anchor* (minimizer): their byte n-gram with the lowest hash.
Consecutive substrings with the same anchor form a *chunk*, and chunks are partitioned by anchor,
so all occurrences of a substring end up in the same suffix array. A chunk with a unique anchor
cannot contain a repeat and is filtered out. Identical chunks are deduplicated into one *variant*
with a copy count before their bytes are shuffled.

An anchor inside boilerplate can have arbitrarily many variants, which would skew its shard. These
variants are recursively re-chunked with longer anchors. The recursion terminates because an anchor
that covers the whole substring has only one variant.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from earshot.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    sliding_reduce,
    find_true_runs,
)
from earshot.llm.batches import MB, map_batches, rows_to_columns, slice_by_size
from earshot.llm.corpus import (
    SPANS_TYPE,
    prepare_documents,
    mask_to_spans,
    shard_count,
    spans_to_mask,
    stored_steps,
    with_spans,
)
from earshot.llm.suffix_array import mark_repeated_starts
from earshot.operators.joins import splittable_join
from earshot.schemas import to_ddl
from earshot.sources.scratch import Scratch, materialize

_BYTES_PER_SHARD = 4 * MB
_CHUNK_BYTES = 1 << 16
_SYMBOLS_PER_STRING = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DIGEST_COLUMNS = ["high", "low"]
_PASSTHROUGH_COLUMNS = {
    **dict.fromkeys(["anchor", *_DIGEST_COLUMNS, "copies"], "long"),
    "lead": "int",
    "crowded": "boolean",
}


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 15) + right


def _minimizer_positions(data: bytes, length: int, anchor_bytes: int) -> np.ndarray:
    """Return the position of the leftmost minimizer in each substring of ``length`` bytes."""
    positions = [np.empty(0, np.uint32)]
    for start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        segment = np.frombuffer(data, np.uint8)[
            start : start + _CHUNK_BYTES + length - 1
        ]
        hashes = sliding_reduce(
            segment.astype(np.uint32), anchor_bytes, _combine_hashes
        ).astype(np.uint64)
        sort_keys = hashes << np.uint64(32) | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        positions.append(
            sliding_reduce(sort_keys, length - anchor_bytes + 1, np.minimum).astype(
                np.uint32
            )
        )
    return np.concatenate(positions)


def _split_into_chunks(
    texts: list[bytes], length: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return each chunk's text index, offset, size, anchor offset, anchor hash and digest."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchors = _minimizer_positions(data, length, anchor_bytes)
    text_ends = offsets[1:] - length + 1
    boundaries = np.unique(
        np.concatenate([find_equal_runs(anchors)[0], offsets[:-1], text_ends])
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < text_ends[text_indices]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + length - 1
    hashes = b"".join(
        xxh3_64_digest(data[anchor : anchor + anchor_bytes])
        + xxh3_128_digest(data[start:end])
        for anchor, start, end in zip(
            anchors[starts].tolist(), starts.tolist(), ends.tolist()
        )
    )
    location_columns = [
        text_indices,
        starts - offsets[text_indices],
        ends - starts,
        anchors[starts] - starts,
    ]
    return [*location_columns, *np.frombuffer(hashes, np.int64).reshape(-1, 3).T]


def _build_chunk_index(
    texts_df: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the location and hashes of every chunk, without its bytes."""

    def chunk_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        texts = batch["text"].to_pylist()
        text_ids = batch["text_id"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        parts = []
        for row_slice in slice_by_size([len(text) for text in texts], _CHUNK_BYTES):
            text_indices, *columns = _split_into_chunks(
                texts[row_slice], length, anchor_bytes
            )
            parts.append(
                [
                    text_ids[row_slice][text_indices],
                    copy_counts[row_slice][text_indices],
                    *columns,
                ]
            )
        return [np.concatenate(column) for column in zip(*parts)]

    return map_batches(
        texts_df.filter(octet_length("text") >= length),
        chunk_batch,
        "text_id long, copies long, offset int, size int, lead int, "
        "anchor long, high long, low long",
    )


def _filter_shared_anchors(chunks_df: DataFrame) -> DataFrame:
    shared_anchors_df = (
        chunks_df.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    return splittable_join(chunks_df, shared_anchors_df, "anchor", "left_semi")


def _fetch_chunk_bytes(owners: pa.RecordBatch) -> list:
    """Return the bytes of each text's requested chunks, followed by the passthrough columns."""
    texts = owners["text"].to_pylist()
    requested = owners["wanted"]
    chunks = requested.flatten()
    location_columns = (
        requested.value_parent_indices(),
        chunks.field("offset"),
        chunks.field("size"),
    )
    locations = zip(*[column.to_numpy().tolist() for column in location_columns])
    return [
        [texts[i][offset : offset + size] for i, offset, size in locations],
        *map(chunks.field, _PASSTHROUGH_COLUMNS),
    ]


def _deduplicate_chunks(
    chunks_df: DataFrame, texts_df: DataFrame, max_variants: int
) -> DataFrame:
    """Return the distinct chunks with their bytes, copy count and ``crowded`` (skewed anchor) flag.

    Bytes are always read from the first copy, so a retried task fetches them from the same text.
    """
    first_copy = F.min(struct("text_id", "offset", "size", "lead")).alias("first")
    variants_df = chunks_df.groupBy("anchor", *_DIGEST_COLUMNS).agg(
        F.sum("copies").alias("copies"), first_copy
    )
    is_skewed = (count_distinct(*_DIGEST_COLUMNS) > max_variants).alias("crowded")
    requested_df = (
        splittable_join(
            variants_df, chunks_df.groupBy("anchor").agg(is_skewed), "anchor"
        )
        .select("*", "first.*")
        .groupBy("text_id")
        .agg(
            collect_list(struct("offset", "size", *_PASSTHROUGH_COLUMNS)).alias(
                "wanted"
            )
        )
    )
    source_texts_df = texts_df.select("text_id", "text").join(requested_df, "text_id")
    fetched_df = map_batches(
        source_texts_df,
        _fetch_chunk_bytes,
        to_ddl({"text": "binary", **_PASSTHROUGH_COLUMNS}),
    )
    return fetched_df.withColumn("text_id", monotonically_increasing_id())


def _find_shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans covered by repeated substrings in one shard's variants."""
    texts = shard["text"].to_pylist()
    offsets = lengths_to_offsets([len(text) for text in texts])
    repeated_mask = mark_repeated_starts(
        np.frombuffer(b"".join(texts), np.uint8),
        offsets,
        shard["lead"].to_numpy(),
        shard["copies"].to_numpy(),
        length,
        width=max(1, length // _SYMBOLS_PER_STRING),
    )
    starts, ends = find_true_runs(repeated_mask)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "text_id": shard["text_id"].to_numpy()[text_indices],
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "end": (ends - offsets[text_indices] + length - 1).astype(np.int32),
        }
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated substrings of a fixed length."""

    length: int
    max_variants: int
    scratch: Scratch

    def spans(self, texts_df: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return ``text_id``, ``start`` and ``end`` of each repeated span. Spans may overlap."""
        with Scratch(texts_df.sparkSession) as temp_scratch:
            all_chunks_df = temp_scratch.keep(
                _build_chunk_index(texts_df, self.length, anchor_bytes)
            )
            chunks_df = self.scratch.keep(_filter_shared_anchors(all_chunks_df))
        variants_df = self.scratch.keep(
            _deduplicate_chunks(chunks_df, texts_df, self.max_variants)
        )
        is_skewed = col("crowded") & lit(anchor_bytes < self.length)
        total_bytes, has_skew = variants_df.agg(
            F.sum(octet_length("text")), bool_or(is_skewed)
        ).first()
        spans_df = self._sorted_repeats(variants_df.filter(~is_skewed), total_bytes)
        if has_skew:
            next_anchor_bytes = self.length - (self.length - anchor_bytes) // 8
            spans_df = spans_df.unionByName(
                self.spans(variants_df.filter(is_skewed), next_anchor_bytes)
            )
        digest_spans_df = spans_df.join(
            variants_df.select("text_id", *_DIGEST_COLUMNS), "text_id"
        ).drop("text_id")
        return splittable_join(chunks_df, digest_spans_df, _DIGEST_COLUMNS).selectExpr(
            "text_id", "`offset` + start AS start", "`offset` + `end` AS `end`"
        )

    def _sorted_repeats(
        self, variants_df: DataFrame, total_bytes: int | None
    ) -> DataFrame:
        length = self.length
        num_shards = shard_count(
            variants_df.sparkSession, total_bytes, _BYTES_PER_SHARD
        )
        shard_id = pmod("anchor", lit(num_shards)).alias("shard")
        return (
            variants_df.select(shard_id, "text_id", "text", "lead", "copies")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_shard_repeats(shard, length),
                "text_id long, start int, end int",
            )
        )


def _remove_spans(text: pa.Scalar, starts: pa.ListScalar, ends: pa.ListScalar) -> tuple:
    data = np.frombuffer(text.as_py(), np.uint8)
    removed_mask = spans_to_mask(len(data), starts, ends)
    remaining = data[~removed_mask].tobytes()
    return remaining, len(data), len(data) - len(remaining), mask_to_spans(removed_mask)


def remove_repeated_bytes(
    docs_df: DataFrame, length: int = 400, *, max_variants: int = 4_096
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries. Returns one row per document with ``doc_id``, the
    ``kept`` bytes (removal may split a multi-byte character), ``n_bytes``, ``n_removed`` and the
    maximal ``removed`` spans, as zero-based byte offsets with exclusive ends. Nothing is removed
    from null, empty or short texts. IDs are handled as in
    :func:`earshot.llm.corpus.prepare_documents`, and an empty input returns no rows.

    ``max_variants`` limits skew by capping the distinct chunks that one anchor can add to a shard.
    It does not affect the result.
    """
    if length < 2:
        raise ValueError("A repeat has at least two bytes.")
    texts_df = prepare_documents(docs_df).withColumn("text", col("text").cast("binary"))
    weighted_texts_df = texts_df.selectExpr("doc_id AS text_id", "text", "1L AS copies")
    with stored_steps(docs_df.sparkSession), Scratch(docs_df.sparkSession) as scratch:
        repeats_df = _RepeatFinder(length, max_variants, scratch).spans(
            weighted_texts_df, max(1, length // 4)
        )
        spans_df = materialize(repeats_df.withColumnRenamed("text_id", "doc_id"))
    return map_batches(
        with_spans(texts_df, spans_df),
        lambda batch: [
            batch["doc_id"],
            *rows_to_columns(map(_remove_spans, *batch.columns[1:]), 4),
        ],
        f"doc_id long, kept binary, n_bytes long, n_removed long, removed {SPANS_TYPE}",
    )
