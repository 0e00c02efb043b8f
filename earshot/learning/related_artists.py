"""Exact top-k related artists by Jaccard similarity of their listener sets.

Even the best overlaps are small, often three or four listeners, so locality-sensitive hashing would
miss most of them. Instead, the artist lists of each artist's listeners are scanned, and two filters
prune most of the scan without losing a neighbour:

* Size filter: similarity cannot exceed the smaller audience divided by the larger. Lists are sorted
  by audience size, and the size range is widened only while it could beat the current k-th best.
* Prefix filter: a neighbour shares at least ``min_shared`` listeners, so it is still found if the
  ``min_shared - 1`` longest lists are skipped. Those are only probed for candidates from the rest.

Artists are partitioned into tiles of bounded work, and each list is shuffled once per tile. A
popular artist is split across several tiles, each of which ranks a disjoint subset of candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from earshot.operators.joins import splittable_join
from earshot.operators.ordering import number_rows, top_per_group
from earshot.session import register_pickle_by_value, shuffle_partitions
from earshot.sources.scratch import Scratch

AUDIENCE_COLUMNS = ("audience", "related_audience")

# An artist code packs the audience size (high bits) and the row number by artist id (low bits).
_NUMBER_BITS = 32
_NUMBER_MASK = (1 << _NUMBER_BITS) - 1
_SIZE_RATIOS = (0.8, 0.5, 0.25, 0.0)


class ListenerLists:
    """Index of the artist lists of one tile's listeners, keyed by zero-based listener index."""

    def __init__(self, listeners: np.ndarray, artists: np.ndarray):
        self._artists, artist_indices = np.unique(artists, return_inverse=True)
        self._audiences = (self._artists >> _NUMBER_BITS).astype(float)
        self._entries = np.sort(listeners << _NUMBER_BITS | artist_indices)
        self._places = (self._entries & _NUMBER_MASK).astype(np.int32)
        self.compared = 0

    def neighbours(
        self, artist: int, listeners: np.ndarray, count: int, min_shared: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return codes, shared listener counts and similarities of the top ``count`` neighbours."""
        audience = artist >> _NUMBER_BITS
        list_keys = listeners << _NUMBER_BITS
        starts, ends = self._entries.searchsorted([list_keys, list_keys | _NUMBER_MASK])
        probe_keys, scan_keys = np.split(
            list_keys[np.argsort(starts - ends)], [min_shared - 1]
        )
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        low = high = self._audiences.searchsorted(audience)
        threshold = 0.0
        for ratio in _SIZE_RATIOS:
            min_ratio = max(ratio, threshold, 1e-12) * (1 - 1e-9)
            new_low, new_high = self._audiences.searchsorted(
                [audience * min_ratio, audience / min_ratio]
            )
            indices, shared = self._overlaps(
                scan_keys, probe_keys, [new_low, high], [low, new_high]
            )
            low, high = new_low, new_high
            codes = self._artists[indices]
            candidates = (
                codes,
                shared,
                shared / (audience + self._audiences[indices] - shared),
            )
            is_eligible = (
                (shared >= min_shared)
                & (codes != artist)
                & (candidates[2] >= threshold)
            )
            top_k = [
                np.concatenate([old, new[is_eligible]])
                for old, new in zip(top_k, candidates)
            ]
            order = np.lexsort((top_k[0] & _NUMBER_MASK, -top_k[2]))[:count]
            top_k = tuple(column[order] for column in top_k)
            threshold = top_k[2][-1] if len(order) == count else 0.0
            if threshold >= ratio:
                break
        return top_k

    def _overlaps(
        self, scan_keys, probe_keys, range_starts, range_ends
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan for artist indices in the given ranges and count the scanned and probed lists with each."""
        starts, stops = (
            self._entries.searchsorted(scan_keys[:, None] + bounds).ravel()
            for bounds in (range_starts, range_ends)
        )
        lengths = stops - starts
        positions = np.arange(lengths.sum()) + np.repeat(
            stops - np.cumsum(lengths), lengths
        )
        indices, shared = np.unique(self._places[positions], return_counts=True)
        lookup_keys = probe_keys[:, None] + indices
        is_present = (
            self._entries.take(self._entries.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        self.compared += positions.size + lookup_keys.size
        return indices, shared + is_present.sum(axis=0)


def _rank_tile(tile: pa.Table, count: int, min_shared: int) -> pa.Table:
    listeners = np.unique(tile["listener_id"].to_numpy(), return_inverse=True)[1]

    def explode_column(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = tile[name].combine_chunks()
        return listeners[lists.value_parent_indices()], lists.flatten().to_numpy()

    index = ListenerLists(*explode_column("others"))
    query_listeners, query_artists = explode_column("visitors")
    order = np.argsort(query_artists)
    artists, group_starts = np.unique(query_artists[order], return_index=True)
    neighbours = [
        index.neighbours(artist, np.unique(artist_listeners), count, min_shared)
        for artist, artist_listeners in zip(
            artists, np.split(query_listeners[order], group_starts[1:])
        )
    ]
    artist_codes = np.repeat(artists, [len(related) for related, _, _ in neighbours])
    columns = [artist_codes, *map(np.concatenate, zip(*neighbours))]
    return pa.table(
        columns, names=["code", "related_code", "shared_listeners", "similarity"]
    )


def _encode_artists(
    pairs: DataFrame, min_shared: int, list_size: int, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Return ``audience``, ``code``, ``tile`` and ``parts`` for each artist with enough listeners.

    A very long list is shared by many artists in a tile, so each artist's work estimate counts only
    one chunk of it. If a single list would exceed the tile size, all tiles get more parts.
    """
    artist_stats = pairs.groupBy("artist_id").agg(
        F.count("*").alias("audience"),
        F.sum(least("breadth", lit(list_size))).alias("work"),
        F.max("breadth").alias("longest"),
    )
    artists = number_rows(
        artist_stats.filter(col("audience") >= min_shared),
        ["artist_id"],
        "no",
        scratch=scratch,
    )
    total_work, max_list_length = (
        artists.agg(F.sum("work"), F.max("longest")).fillna(0).first()
    )
    num_tiles = max(shuffle_partitions(pairs.sparkSession), total_work // tile_size)
    num_parts = ceil(col("work") / tile_size)
    return artists.select(
        "artist_id",
        "audience",
        (shiftleft("audience", _NUMBER_BITS) + col("no")).alias("code"),
        when(num_parts > 1, -col("no")).otherwise(col("no") % num_tiles).alias("tile"),
        (num_parts * (max_list_length // tile_size + 1)).alias("parts"),
    )


def _build_tiles(encoded_pairs: DataFrame, list_size: int) -> DataFrame:
    """Join each tile's query artists (``visitors``) to every chunk of their listeners' lists."""
    chunk_id = pmod(xxhash64("code"), ceil(col("breadth") / list_size))
    list_chunks = encoded_pairs.groupBy("listener_id", chunk_id).agg(
        collect_list("code").alias("others")
    )
    queries = encoded_pairs.groupBy("listener_id", "tile", "parts").agg(
        collect_list("code").alias("visitors")
    )
    part_ids_expr = "if(parts = 1, array(0L), array_distinct(transform(others, code -> code % parts)))"
    part_filter_expr = (
        "if(parts = 1, others, filter(others, code -> code % parts = part)) AS others"
    )
    return (
        splittable_join(queries, list_chunks, "listener_id")
        .withColumn("part", explode(expr(part_ids_expr)))
        .selectExpr("tile", "part", "listener_id", "visitors", part_filter_expr)
    )


def find_related_artists(
    plays: DataFrame,
    count: int = 10,
    min_shared: int = 3,
    *,
    list_size: int = 16_384,
    tile_size: int = 8_000_000,
) -> DataFrame:
    """Return each artist's top ``count`` neighbours with at least ``min_shared`` shared listeners.

    ``plays`` must have ``listener_id`` and ``artist_id``. ``similarity`` is the Jaccard index of the
    two audiences, whose sizes are also returned. Lists are shuffled in chunks of about ``list_size``
    entries, and a tile holds about ``tile_size`` entries; neither setting affects the result.
    """
    scratch = Scratch(plays.sparkSession)
    pairs = plays.select("listener_id", "artist_id").dropna().distinct()
    artist_counts = pairs.groupBy("listener_id").agg(F.count("*").alias("breadth"))
    pairs = scratch.keep(splittable_join(pairs, artist_counts, "listener_id"))
    artists = _encode_artists(pairs, min_shared, list_size, tile_size, scratch)
    similarities = (
        _build_tiles(splittable_join(pairs, artists, "artist_id"), list_size)
        .repartition(shuffle_partitions(plays.sparkSession), "tile", "part")
        .groupBy("tile", "part")
        .applyInArrow(
            lambda tile: _rank_tile(tile, count, min_shared),
            "code long, related_code long, shared_listeners long, similarity double",
        )
    )
    order = [desc("similarity"), col("related_code").bitwiseAND(_NUMBER_MASK)]
    top_k = top_per_group(similarities, ["code"], order, count, "related_rank")
    related_lookup = artists.selectExpr(
        "code AS related_code",
        "artist_id AS related_id",
        "audience AS related_audience",
    )
    return splittable_join(
        top_k.join(artists, "code"), related_lookup, "related_code"
    ).select(
        "artist_id",
        "related_rank",
        "related_id",
        "shared_listeners",
        "similarity",
        *AUDIENCE_COLUMNS,
    )


register_pickle_by_value(__name__)
