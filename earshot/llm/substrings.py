"""Exact substring deduplication of word sequences across documents, using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains at
least one complete block.

1. **Probe.** Index the blocks by hash and look up every rolling half-window in that index.
2. **Extend.** Merge hits on the same diagonal into a seed. Join each seed to the source words
   around its block and extend it, word by word, to maximal exact matches.
3. **Resolve.** Each hit is extended against a single source, which keeps the cost linear rather
   than quadratic in the number of documents sharing a passage. If the block has other occurrences,
   the hit is flagged as *contested*, since one of them may give a longer match. Windows around such
   a hit that remain unresolved after extension are compared across all occurrences by 128-bit
   fingerprint. Near-duplicates leave identical runs of unresolved windows, so runs are deduplicated
   first and only the earliest is exploded into individual windows.
"""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    nullif,
    octet_length,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from earshot.llm.arrays import (
    find_equal_runs,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    window_hashes,
)
from earshot.llm.batches import MB, map_batches, rows_to_columns
from earshot.llm.corpus import (
    SPANS_TYPE,
    prepare_documents,
    mask_to_spans,
    shard_count,
    spans_to_mask,
    stored_steps,
    with_spans,
)
from earshot.operators.joins import splittable_join
from earshot.sources.scratch import Scratch, materialize

# Packed probe layout for the shuffle. The upper half of the hash selects the shard, and the two
# lowest bits of the key are flags. Key collisions only cause extra comparisons.
_PROBE_DTYPE = np.dtype([("key", "<u4"), ("place", "<i4"), ("doc_id", "<i8")])
_INDEXED, _CONTESTED, _FLAG_BITS = 1, 2, 2

_UNRESOLVED_RUN_TYPE = (
    "struct<start int, digest binary, high array<long>, low array<long>>"
)

_BYTES_PER_SHARD = 8 * MB
_UNSALTED_COPIES = 4
_TILE_WORDS = 128
_WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")


def _salt_frequent_hashes(
    hashes: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Salt a batch's frequent hashes to limit skew. Return probe indices, hashes and flags.

    Probes with a frequent hash are grouped under a hash salted with the batch's content, and one
    representative is also emitted under the original hash. This caps the number of probes that any
    batch contributes to a single hash.
    """
    order = np.argsort(hashes)
    group_starts, counts = find_equal_runs(hashes[order])
    is_frequent = counts > _UNSALTED_COPIES
    representatives = order[group_starts[is_frequent]]
    representative_flags = (
        np.maximum.reduceat(flags[order], group_starts)[is_frequent] | _CONTESTED
    )
    probe_indices = np.concatenate([np.arange(len(hashes)), representatives])
    hashes = hashes[probe_indices]
    flags = np.concatenate([flags, representative_flags])
    salted_indices = order[np.repeat(is_frequent, counts)]
    hashes[salted_indices] = mix64(hashes[salted_indices] + hashes.sum())
    flags[salted_indices] = _INDEXED | _CONTESTED
    return probe_indices, hashes, flags


def _probe_shard(shard: pa.Table) -> pa.Table:
    """Probe one shard of the block index, using a block's earliest occurrence as the hit's source.

    The earliest occurrence and any repeats within a document use themselves as the source. They
    are kept only if the block is contested.
    """
    probes = np.frombuffer(b"".join(shard["probes"].to_pylist()), _PROBE_DTYPE)
    probes = probes[np.argsort(probes["key"])]
    group_starts, counts = find_equal_runs(probes["key"] >> _FLAG_BITS)
    flags = np.bitwise_or.reduceat(probes["key"], group_starts)
    matched = ((flags & _INDEXED) > 0) & (counts > 1)
    contested = np.repeat(
        (((flags & _CONTESTED) > 0) | (counts > 2))[matched], counts[matched]
    )

    hits = probes[np.repeat(matched, counts)]
    hits = hits[np.lexsort((hits["place"], hits["doc_id"], hits["key"] >> _FLAG_BITS))]
    earliest = np.repeat(lengths_to_offsets(counts[matched])[:-1], counts[matched])
    first_in_document, _ = find_equal_runs(earliest, hits["doc_id"])
    sources = hits.copy()
    sources[first_in_document] = hits[earliest[first_in_document]]
    keep_mask = contested | (sources["doc_id"] != hits["doc_id"])
    columns = {
        "doc_id": hits["doc_id"],
        "place": hits["place"],
        "source_id": sources["doc_id"],
        "source_place": sources["place"],
        "contested": contested,
    }
    return pa.table({name: values[keep_mask] for name, values in columns.items()})


@dataclass(frozen=True)
class _AnchorMatcher:
    """Executor-side matching logic for windows of ``window`` words."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def excerpt_start(self, tile: int) -> int:
        return max(0, tile * _TILE_WORDS - self.block + 1)

    def probes(self, batch: pa.RecordBatch, num_shards: int) -> list:
        """Hash a batch's rolling half-windows and pack them into one binary value per shard."""
        texts = batch["text"].to_pylist()
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        lengths = np.array([len(doc_hashes) for doc_hashes in word_hashes])
        counts = np.where(lengths >= self.window, lengths - self.block + 1, 0)
        positions = concat_ranges(0, counts)
        rolling_hashes = window_hashes(np.concatenate(word_hashes), self.block)
        probe_indices, hashes, flags = _salt_frequent_hashes(
            rolling_hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)],
            (positions % self.block == 0).astype(np.uint32) * _INDEXED,
        )
        packed = np.empty(len(probe_indices), _PROBE_DTYPE)
        packed["key"] = hashes.astype(np.uint32) << _FLAG_BITS | flags
        packed["place"] = positions[probe_indices]
        packed["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), counts)[probe_indices]
        shard_ids = ((hashes >> np.uint64(32)) % np.uint64(num_shards)).astype(
            np.min_scalar_type(num_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        shard_starts, sizes = find_equal_runs(shard_ids[order])
        payloads = [
            packed[order[start : start + size]].tobytes()
            for start, size in zip(shard_starts, sizes)
        ]
        return [shard_ids[order[shard_starts]], payloads]

    def excerpts(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each source's requested tiles, with enough context to extend any hit in them."""
        for source in batch.to_pylist():
            words = source["text"].split()
            for tile in source["tiles"]:
                bounds = slice(
                    self.excerpt_start(tile), (tile + 1) * _TILE_WORDS + self.window - 1
                )
                yield source["doc_id"], tile, b" ".join(words[bounds])

    def extend(self, doc_id: int, text: bytes, seeds: list[dict]) -> tuple:
        """Extend a document's seeds. Return its id, exact repeats and unresolved window runs."""
        words = text.split()
        resolved = np.zeros(len(words) - self.window + 1, bool)
        contested = np.zeros_like(resolved)
        for seed in seeds:
            if seed["first_contested"] is not None:
                first_window = max(0, seed["first_contested"] - self.block + 1)
                contested[first_window : seed["last_contested"] + 1] = True
            if seed["excerpt"] is not None:
                offset = self.excerpt_start(seed["tile"]) - seed["shift"]
                for start, end in _matching_spans(
                    words, seed["excerpt"].split(), offset
                ):
                    resolved[start : max(start, end - self.window + 1)] = True
        repeats = [
            (start, end + self.window - 1) for start, end in mask_to_spans(resolved)
        ]
        return (
            doc_id,
            repeats,
            [
                self.open_run(words, *span)
                for span in mask_to_spans(contested & ~resolved)
            ],
        )

    def open_run(self, words: list[bytes], start: int, end: int) -> tuple:
        """Return a run's start, its digest, and the high and low halves of each window's digest."""
        windows = (
            b" ".join(words[pos : pos + self.window]) for pos in range(start, end)
        )
        digests = b"".join(map(xxh3_128_digest, windows))
        halves = np.frombuffer(digests, np.int64)
        return start, xxh3_128_digest(digests), halves[::2], halves[1::2]


def _matching_spans(
    words: list[bytes], excerpt: list[bytes], place: int
) -> Iterator[tuple]:
    """Return the maximal spans where ``words`` matches ``excerpt`` aligned at offset ``place``."""
    excerpt = excerpt[max(0, -place) :]
    place = max(0, place)
    matches = np.fromiter(
        map(operator.eq, words[place : place + len(excerpt)], excerpt), bool
    )
    starts, ends = find_true_runs(matches)
    return zip(starts + place, ends + place)


def _find_seeds(texts_df: DataFrame, matcher: _AnchorMatcher) -> DataFrame:
    """Group each document's hits into seeds by source, diagonal and source tile.

    Documents are sorted within partitions so that a retried task produces the same batches and
    therefore the same salts.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0]
    num_shards = shard_count(texts_df.sparkSession, total_bytes, _BYTES_PER_SHARD)
    probes_df = map_batches(
        texts_df.sortWithinPartitions("doc_id"),
        lambda batch: matcher.probes(batch, num_shards),
        "shard int, probes binary",
    )
    hits_df = probes_df.groupBy("shard").applyInArrow(
        _probe_shard,
        "doc_id long, place int, source_id long, source_place int, contested boolean",
    )
    contested_position = when(col("contested"), col("place"))
    return hits_df.groupBy(
        "doc_id",
        "source_id",
        expr(f"int(source_place div {_TILE_WORDS}) AS tile"),
        expr("source_place - place AS shift"),
    ).agg(
        F.min(contested_position).alias("first_contested"),
        F.max(contested_position).alias("last_contested"),
    )


def _extend_seeds(
    texts_df: DataFrame, seeds_df: DataFrame, matcher: _AnchorMatcher
) -> DataFrame:
    """Join seeds to their source excerpts and extend them. Each excerpt is extracted only once."""
    requested_tiles_df = (
        seeds_df.filter("source_id != doc_id")
        .groupBy(col("source_id").alias("doc_id"))
        .agg(collect_set("tile").alias("tiles"))
    )
    excerpts_df = map_batches(
        texts_df.join(requested_tiles_df, "doc_id"),
        lambda batch: rows_to_columns(matcher.excerpts(batch), 3),
        "source_id long, tile int, excerpt binary",
    )
    keyed_seeds_df = seeds_df.withColumn("source_id", nullif("source_id", "doc_id"))
    seed_struct = struct(
        "tile", "shift", "excerpt", "first_contested", "last_contested"
    )
    joined_df = splittable_join(
        keyed_seeds_df, excerpts_df, ["source_id", "tile"], "left"
    )
    return map_batches(
        texts_df.join(
            joined_df.groupBy("doc_id").agg(collect_list(seed_struct).alias("seeds")),
            "doc_id",
        ),
        lambda batch: rows_to_columns(
            (matcher.extend(**doc) for doc in batch.to_pylist()), 3
        ),
        f"doc_id long, repeats {SPANS_TYPE}, runs array<{_UNRESOLVED_RUN_TYPE}>",
    )


def _resolve_open_windows(extended_df: DataFrame, window: int) -> DataFrame:
    """Return the spans of unresolved windows that also occur in an earlier document."""
    runs_df = extended_df.select("doc_id", inline("runs"))
    owners_df = runs_df.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    joined_df = splittable_join(runs_df, owners_df, "digest")
    end = col("start") + F.size("high") + (window - 1)
    duplicates_df = joined_df.filter("doc_id > owner").select(
        "doc_id", "start", end.alias("end")
    )
    return duplicates_df.unionByName(
        _late_windows(joined_df.filter("doc_id <= owner"), window)
    )


def _late_windows(runs: DataFrame, window: int) -> DataFrame:
    """Return the spans of individual windows that also occur in a run of an earlier document."""
    exploded_df = runs.select("doc_id", "start", posexplode(arrays_zip("high", "low")))
    windows_df = exploded_df.selectExpr("doc_id", "start + pos AS start", "col.*")
    shared_df = (
        windows_df.groupBy("high", "low")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .filter("earliest < latest")
    )
    duplicates_df = splittable_join(windows_df, shared_df, ["high", "low"]).filter(
        "doc_id > earliest"
    )
    return duplicates_df.select("doc_id", "start", (col("start") + window).alias("end"))


def _remove_spans(text: pa.Scalar, starts: pa.ListScalar, ends: pa.ListScalar) -> tuple:
    """Remove the words in the given spans, and their trailing whitespace, from one document."""
    text = text.as_py()
    removed_mask = spans_to_mask(len(text.split()), starts, ends)
    spans = mask_to_spans(removed_mask)
    if spans:
        word_starts = [word.start() for word in _WORD_PATTERN.finditer(text)] + [
            len(text)
        ]
        boundaries = [
            0,
            *[word_starts[word_index] for span in spans for word_index in span],
            len(text),
        ]
        text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return text, len(removed_mask), int(removed_mask.sum()), spans


def remove_repeated_passages(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per
    document with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the maximal
    ``removed`` spans, as zero-based word offsets with exclusive ends. The first occurrence of a
    passage is kept, as are repeats within a single document. Nothing is removed from null, empty
    or short texts. IDs are handled as in :func:`earshot.llm.corpus.prepare_documents`, and an
    empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    matcher = _AnchorMatcher(window)
    texts_df = prepare_documents(docs_df).withColumn("text", col("text").cast("binary"))
    with stored_steps(docs_df.sparkSession), Scratch(docs_df.sparkSession) as scratch:
        seeds_df = scratch.keep(_find_seeds(texts_df, matcher))
        extended_df = scratch.keep(_extend_seeds(texts_df, seeds_df, matcher))
        repeats_df = extended_df.select("doc_id", inline("repeats"))
        spans_df = materialize(
            repeats_df.unionByName(_resolve_open_windows(extended_df, window))
        )
    return map_batches(
        with_spans(texts_df, spans_df),
        lambda batch: [
            batch["doc_id"],
            *rows_to_columns(map(_remove_spans, *batch.columns[1:]), 4),
        ],
        f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}",
    )
