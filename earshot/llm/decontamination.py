"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Token windows from both sides are normalized to templates and joined on their hashes. Matches
between a document and an item on the same diagonal (relative offset) form an alignment. An
alignment is reported if its slots are consistent, meaning that item values map one-to-one to
document values. An alignment containing a verbatim window is always reported, as that window would
be on its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    lit,
    sha2,
    size,
    to_json,
    try_divide,
)

from earshot.llm.arrays import concat_ranges, window_hashes
from earshot.llm.batches import MB, broadcast_model, map_batches, clean_text
from earshot.llm.corpus import prepare_documents
from earshot.llm.templates import Tokens, tokenize
from earshot.operators.joins import splittable_join
from earshot.operators.ordering import first_per_key
from earshot.sources.scratch import materialize

_BLOOM_FILTER_WORDS = 1 << 19
_PROBE_SHIFTS = (32, 38, 44, 50)
_MAX_BATCH_BYTES = 8 * MB


def _concat_columns(parts: Iterator[list], num_columns: int) -> list:
    columns = [
        pa.concat_arrays([pa.array(part) for part in column]) for column in zip(*parts)
    ]
    return columns or [[] for _ in range(num_columns)]


def _repeat_distances(tokens: Tokens, last_kind: int) -> np.ndarray:
    """Return each slot's distance to the previous occurrence of its value in the same text.

    First occurrences and non-slot tokens get 0.
    """
    text_idx = np.repeat(np.arange(len(tokens.offsets) - 1), np.diff(tokens.offsets))
    order = np.argsort(tokens.values, kind="stable")
    prev, curr = order[:-1], order[1:]
    is_repeat = (tokens.values[prev] == tokens.values[curr]) & (
        text_idx[prev] == text_idx[curr]
    )
    distances = np.zeros(len(text_idx), np.uint64)
    distances[curr[is_repeat]] = (curr - prev)[is_repeat]
    return distances * tokens.is_slot(last_kind)


def _item_windows(
    batch: pa.RecordBatch, window: int, min_literals: int
) -> Iterator[list]:
    """Yield the benchmark windows that have enough literal tokens to identify an item."""
    tokens = tokenize(batch["text"])
    lengths = np.diff(tokens.offsets)
    widths = np.minimum(lengths, window)
    for width in np.unique(widths[widths >= min_literals]).tolist():
        counts = np.where(widths == width, lengths - width + 1, 0)
        starts = concat_ranges(tokens.offsets[:-1], counts)
        item_indices = np.repeat(np.arange(len(batch)), counts)
        for last_kind, keys in tokens.readings(width):
            is_valid = (
                width - tokens.slot_counts(starts, width, last_kind) >= min_literals
            )
            valid_starts = starts[is_valid]
            valid_items = item_indices[is_valid]
            yield [
                keys[valid_starts].view(np.int64),
                window_hashes(_repeat_distances(tokens, last_kind), width)[
                    valid_starts
                ].view(np.int64),
                batch["item_id"].take(valid_items),
                valid_starts - tokens.offsets[valid_items],
                np.full(len(valid_starts), width),
                tokens.slots(valid_starts, width, last_kind),
            ]


def _benchmark_windows(
    benchmark: DataFrame, window: int, min_literals: int
) -> DataFrame:
    """Return one row per item window. Windows with the same template have the same ``key``."""
    return map_batches(
        benchmark.select(col("item_id").cast("long"), clean_text()),
        lambda batch: _concat_columns(_item_windows(batch, window, min_literals), 6),
        "key long, shape long, item_id long, item_place int, width int, item_slots array<long>",
        limit=MB,
    )


def _build_window_index(members: DataFrame) -> DataFrame:
    """Deduplicate benchmark windows by template key and slot repetition pattern.

    A template shared by thousands of items then matches a document once rather than once per item.
    """
    return first_per_key(members, ["key", "shape"], ["item_id", "item_place"]).drop(
        "shape"
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A fixed-size Bloom filter over the index keys, used to drop most windows before the join.

    A larger benchmark raises the false positive rate but never causes a missed match.
    """

    words: np.ndarray
    widths: tuple[int, ...]

    def windows(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Yield the document windows that may be in the index."""
        tokens = tokenize(batch["text"])
        for width in self.widths:
            for last_kind, keys in tokens.readings(width):
                starts = self._admitted(keys)
                doc_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
                in_bounds = starts + width <= tokens.offsets[doc_indices + 1]
                valid_starts = starts[in_bounds]
                valid_docs = doc_indices[in_bounds]
                yield [
                    keys[valid_starts].view(np.int64),
                    batch["doc_id"].take(valid_docs),
                    valid_starts - tokens.offsets[valid_docs],
                    tokens.slots(valid_starts, width, last_kind),
                ]

    def _admitted(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        words = self.words[keys & _BLOOM_FILTER_WORDS - 1]
        candidates = np.flatnonzero(words)
        for shift in _PROBE_SHIFTS:
            candidates = candidates[
                words[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _build_bloom_filter(index: DataFrame) -> _BloomFilter:
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    words_df = index.groupBy(expr(f"key & {_BLOOM_FILTER_WORDS - 1}")).agg(
        expr(f"bit_or({bits})")
    )
    word_indices, values = words_df.toArrow().columns
    words = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    words[word_indices.to_numpy()] = values.to_numpy()
    return _BloomFilter(words, tuple(index.agg(collect_set("width")).first()[0]))


def _merge_alignments(matches: DataFrame) -> DataFrame:
    """Merge the matched windows on each diagonal and score their slot consistency."""
    merged = matches.groupBy(
        "doc_id", "item_id", expr("place - item_place AS shift")
    ).agg(
        F.min("place").alias("start"),
        F.max(col("place") + col("width")).alias("end"),
        expr(
            "array_distinct(flatten(collect_set(arrays_zip(item_slots, slots)))) AS fillings"
        ),
        expr("bool_or(item_slots = slots) AS verbatim"),
    )
    distinct_counts = [
        size(array_distinct(f"fillings.{side}")) for side in ("item_slots", "slots")
    ]
    consistency = coalesce(
        try_divide(least(*distinct_counts), size("fillings")), lit(1.0)
    )
    return merged.select(
        "doc_id",
        "item_id",
        "start",
        "end",
        expr(
            "exists(fillings, slot -> slot.item_slots != slot.slots) AS reparameterised"
        ),
        consistency.alias("consistency"),
        "verbatim",
    )


def _align_with_items(
    windows: DataFrame, index: DataFrame, members: DataFrame
) -> DataFrame:
    """Align documents with every item that shares a matched window, using each item's own slots.

    Documents with identical matches are aligned only once, so a passage shared by many documents
    and many items fans out only in the final result.
    """
    matched = splittable_join(windows, index.select("key").distinct(), "key")
    grouped = matched.groupBy("doc_id").agg(
        F.min("place").alias("origin"),
        expr("sort_array(collect_list(struct(place, key, slots))) AS hits"),
    )
    relative_hits = expr(
        "transform(hits, h -> struct(h.place - origin AS place, h.key, h.slots))"
    )
    digest = sha2(to_json("hits"), 256)
    doc_hits = materialize(
        grouped.withColumn("hits", relative_hits).withColumn("digest", digest)
    )
    deduped = first_per_key(doc_hits, ["digest"], ["doc_id"])
    hits = deduped.selectExpr("digest AS doc_id", "inline(hits)")
    aligned = _merge_alignments(splittable_join(hits, members, "key"))
    doc_digests = doc_hits.select("doc_id", "origin", "digest")
    joined = splittable_join(
        doc_digests, aligned.withColumnRenamed("doc_id", "digest"), "digest"
    )
    absolute_bounds = {bound: col(bound) + col("origin") for bound in ("start", "end")}
    return joined.withColumns(absolute_bounds).drop("digest", "origin")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    min_literals: int = 5,
    min_consistency: float = 0.85,
    every_item: bool = False,
) -> DataFrame:
    """Find document passages that match ``window`` tokens of an item, or all of a shorter item.

    ``benchmark`` has the columns ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, the
    ``start`` and exclusive ``end`` token offsets, whether the passage is ``reparameterised``, and
    its slot ``consistency``: the smaller of the two sides' distinct value counts divided by the
    number of distinct value pairs. A passage below ``min_consistency`` is reported only if it
    contains a full verbatim window. A passage shared by several items is attributed to the first.
    With ``every_item``, it is scored against each item and gets one row per item, which is required
    to list or count the leaked items.

    A window needs at least ``min_literals`` non-placeholder tokens, so null, empty and shorter
    items never match. Ids are handled as in :func:`earshot.llm.corpus.prepare_documents`.
    """
    if not 1 <= min_literals <= window:
        raise ValueError("min_literals must lie between 1 and the window's length.")
    members = _benchmark_windows(benchmark, window, min_literals)
    if every_item:
        members = materialize(members)
    index = materialize(_build_window_index(members))
    bloom_filter = broadcast_model(docs.sparkSession, _build_bloom_filter(index))
    windows = map_batches(
        prepare_documents(docs),
        lambda batch: _concat_columns(bloom_filter.value.windows(batch), 4),
        "key long, doc_id long, place int, slots array<long>",
        limit=_MAX_BATCH_BYTES,
    )
    if every_item:
        aligned = _align_with_items(windows, index, members)
    else:
        aligned = _merge_alignments(splittable_join(windows, index, "key"))
    is_consistent = col("consistency") >= min_consistency
    return aligned.filter(is_consistent | col("verbatim")).drop("verbatim")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize :func:`find_leaks` results per ``doc_id``, with a ``contaminated`` flag.

    ``n_items`` is the number of matched items, ``longest_match`` is measured in tokens, and
    ``reparameterised`` is true if any slot was changed. Clean, null and empty texts get false and
    zeros. Items that share a passage are all counted if the leaks were found with ``every_item``.
    """
    leak_stats = leaks.groupBy("doc_id").agg(
        size(collect_set("item_id")).alias("n_items"),
        F.max(col("end") - col("start")).alias("longest_match"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    report = doc_ids.join(leak_stats, "doc_id", "left").fillna(0).fillna(False)
    contaminated = (col("longest_match") > 0).alias("contaminated")
    return report.select(
        "doc_id", contaminated, "n_items", "longest_match", "reparameterised"
    )
