"""Approximate nearest-neighbour search on audio features using randomly shifted Z-order curves.

Nearby points tend to be close on a Z-order curve, and a pair that is separated on one curve is
likely to be close on another. Each curve is split into equal-sized blocks that are searched by
brute force, so the work is linear in the number of tracks and balanced even for clustered data.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    expr,
    flatten,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from earshot.functions.numbers import integer_divide
from earshot.functions.planning import typed_literal
from earshot.operators.joins import splittable_join
from earshot.operators.ordering import number_rows, top_per_group
from earshot.schemas import RATIO_FEATURES
from earshot.session import register_pickle_by_value, shuffle_partitions
from earshot.sources.scratch import Scratch

_DIMENSIONS = len(RATIO_FEATURES)
_WORD_BITS = 9
_WORD_VALUES = 1 << _WORD_BITS
_NEIGHBOURS_SCHEMA = (
    "track_id string, found array<struct<distance double, neighbour_id string>>"
)


def _z_order_key(word_index: int) -> Column:
    """Interleave one 9-bit word of each shifted coordinate; word 0 is the most significant."""
    spread_bits = [
        sum((value >> bit & 1) << (_DIMENSIONS * bit) for bit in range(_WORD_BITS))
        for value in range(_WORD_VALUES)
    ]
    lookup_table = typed_literal(spread_bits, "array<bigint>")
    scale = _WORD_VALUES ** (word_index + 1) // 2
    words = [
        expr(f"int(({name} + shift[{axis}]) * {scale}) % {_WORD_VALUES}")
        for axis, name in enumerate(RATIO_FEATURES)
    ]
    return reduce(lambda acc, word: acc * 2 + get(lookup_table, word), words, lit(0))


def _nearest_in_block(count: int, block: pa.Table) -> pa.Table:
    """Return each track's nearest neighbours within the block, as one list per track."""
    points = np.column_stack([block[name].to_numpy() for name in RATIO_FEATURES])
    track_ids = block["track_id"].combine_chunks()
    count = min(count, len(points) - 1)
    centred = points - points.mean(axis=0)
    distance_proxy = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_proxy, np.inf)
    nearest = np.argpartition(distance_proxy, count - 1, axis=1)[:, :count]
    distances = np.sqrt(((points[nearest] - points[:, None]) ** 2).sum(axis=2))
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), track_ids.take(nearest.ravel())],
        ["distance", "neighbour_id"],
    )
    offsets = pa.array(np.arange(len(points) + 1) * count, pa.int32())
    return pa.table(
        {"track_id": track_ids, "found": pa.ListArray.from_arrays(offsets, neighbours)}
    )


def _assign_blocks(
    points: DataFrame, num_points: int, curves: int, block_size: int
) -> DataFrame:
    """Replicate each point once per ``curve`` and assign it a ``block`` on that curve."""
    shifts = np.random.default_rng(0).random((curves, _DIMENSIONS)).tolist()
    curve_shifts = posexplode(typed_literal(shifts, "array<array<double>>")).alias(
        "curve", "shift"
    )
    z_order_keys = {"coarse": _z_order_key(0), "fine": _z_order_key(1)}
    with_keys = points.select("*", curve_shifts).withColumns(z_order_keys).drop("shift")
    order = ["curve", *z_order_keys, *RATIO_FEATURES, "track_id"]
    # Merge the remainder into each curve's last block so no block is too small for a full result.
    last_block = max(num_points // block_size - 1, 0)
    block = least(
        integer_divide(col("place") % max(num_points, 1), block_size), lit(last_block)
    )
    numbered = number_rows(with_keys, order, "place", start=0)
    return numbered.select(*points.columns, "curve", block.alias("block"))


def _search_neighbours(blocks: DataFrame, count: int) -> DataFrame:
    """Search every block and merge the results into each track's ``count`` nearest neighbours."""

    def search_block(block: pa.Table) -> pa.Table:
        return _nearest_in_block(count, block)

    top_k = F.slice(
        sort_array(array_distinct(flatten(collect_list("found")))), 1, count
    )
    return (
        blocks.repartition(shuffle_partitions(blocks.sparkSession), "curve", "block")
        .groupBy("curve", "block")
        .applyInArrow(search_block, _NEIGHBOURS_SCHEMA)
        .groupBy("track_id")
        .agg(top_k.alias("found"))
    )


def _excess_duplicate_neighbours(
    points: DataFrame, search_points: DataFrame, count: int
) -> DataFrame:
    """Match each track excluded from the search to the first ``count`` with identical features."""
    duplicate_ids = sort_array(collect_list("track_id")).alias("twins")
    duplicate_groups = (
        search_points.groupBy(*RATIO_FEATURES)
        .agg(duplicate_ids)
        .filter(size("twins") > count)
    )
    neighbours = transform(
        F.slice("twins", 1, count),
        lambda track_id: struct(
            lit(0.0).alias("distance"), track_id.alias("neighbour_id")
        ),
    )
    return (
        splittable_join(points, duplicate_groups, RATIO_FEATURES)
        .filter(col("track_id") > array_max("twins"))
        .select("track_id", neighbours.alias("found"))
    )


def find_similar_tracks(
    points: DataFrame, count: int = 10, curves: int = 7, block_size: int = 1024
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each track.

    ``points`` is the output of :func:`~earshot.learning.audio.select_audio_features`. Distances are
    exact Euclidean distances. The defaults give over 95% recall even on uniformly distributed
    points, which is the worst case; more ``curves`` improve recall. Among tracks with identical
    features, only the first ``count + 1`` need to be included in the search.
    """
    representatives = top_per_group(
        points, RATIO_FEATURES, ["track_id"], count + 1, "twin"
    ).drop("twin")
    search_points, metrics = Scratch(points.sparkSession).keep_measured(
        representatives, size=F.count("*")
    )
    blocks = _assign_blocks(
        search_points, metrics["size"], curves, max(block_size, count + 1)
    )
    return (
        _search_neighbours(blocks, count)
        .union(_excess_duplicate_neighbours(points, search_points, count))
        .select("track_id", posexplode("found").alias("place", "near"))
        .selectExpr(
            "track_id",
            "place + 1 AS neighbour_rank",
            "near.neighbour_id",
            "near.distance",
        )
    )


register_pickle_by_value(__name__)
