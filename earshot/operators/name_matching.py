"""Fuzzy-match tag cache misses to the closest cached title by the same artist.

There is no similarity threshold, so an index cannot prune candidates. Instead, each artist's missing
and cached titles are split into small blocks. Each block pair (a tile) is a bounded unit of work
that emits only its best matches, so an artist with many titles is distributed across all tasks.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    split,
    struct,
    trim,
)

from earshot.functions.text import NAME_KEY_SEPARATOR
from earshot.operators.joins import splittable_join
from earshot.session import register_pickle_by_value, shuffle_partitions
from earshot.sources.scratch import materialize


def nearest_titles(titles: Sequence[str], candidates: Sequence[str]) -> list[int]:
    """Return, per title, the index of the first candidate with the lowest normalized edit distance.

    Runs Myers' bit-vector algorithm (1999) on all candidates at once. They are packed into one
    integer, with one bit per character and a guard bit between candidates to stop carries. In the
    usual notation, ``vp``/``vn`` mark the +1/-1 vertical deltas (along a candidate), ``hp``/``hn``
    the horizontal deltas, and ``d0`` the zero diagonal deltas.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    offsets = np.cumsum(lengths + 1) - (lengths + 1)
    code_points = np.array(
        [code for text in candidates for code in (*map(ord, text), -1)]
    )

    def pack_bits(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little"), "little")

    def unpack_bits(bits: int) -> np.ndarray:
        raw_bytes = np.frombuffer(
            bits.to_bytes(len(code_points) // 8 + 1, "little"), np.uint8
        )
        return np.unpackbits(raw_bytes, bitorder="little").view(np.int8)

    get_match_mask = cache(lambda char: pack_bits(code_points == ord(char)))
    char_mask = pack_bits(code_points >= 0)
    start_mask = char_mask & ~(char_mask << 1)
    best_indices = []
    for title in titles:
        vp, vn = char_mask, 0
        for char in title:
            match_or_vn = get_match_mask(char) | vn
            d0 = ((((match_or_vn & vp) + vp) ^ vp) | match_or_vn) & char_mask
            hp = (vn | (char_mask ^ (d0 | vp))) << 1 & char_mask | start_mask
            hn = (vp & d0) << 1 & char_mask
            vp, vn = hn | (char_mask ^ (d0 | hp)), hp & d0
        distances = len(title) + np.add.reduceat(
            unpack_bits(vp) - unpack_bits(vn), offsets, dtype=int
        )
        best_indices.append(
            int(np.argmin(distances / np.maximum(lengths, max(len(title), 1))))
        )
    return best_indices


def _nearest_per_tile(titles: pd.Series, candidates: pd.Series) -> pd.Series:
    tiles = zip(titles, candidates)
    return pd.Series(
        [[] if c is None else nearest_titles(t, c) for t, c in tiles], dtype=object
    )


def _split_keys(keys: DataFrame, cached: bool) -> DataFrame:
    parts = split("lookup_key", rf"\Q{NAME_KEY_SEPARATOR}\E", 2)
    name = struct("lookup_key", trim(get(parts, 1)).alias("title"))
    return keys.where(col("lookup_key").contains(NAME_KEY_SEPARATOR)).select(
        trim(get(parts, 0)).alias("artist"),
        lit(cached).alias("cached"),
        name.alias("name"),
    )


def _build_block_pairs(names: DataFrame, block_size: int) -> DataFrame:
    """Pair each artist's blocks of ``missing`` names with every block of ``candidates``, if any."""
    block_counts = names.groupBy("artist").agg(
        expr(f"ceil(count_if(NOT cached) / {block_size}) AS rows"),
        expr(f"greatest(ceil(count_if(cached) / {block_size}), 1) AS columns"),
    )
    return (
        splittable_join(names, block_counts.where("rows > 0"), "artist")
        .withColumn("block", expr("pmod(xxhash64(name), if(cached, columns, rows))"))
        .groupBy("artist", "rows", "columns", "cached", "block")
        .agg(sort_array(collect_list("name")).alias("names"))
        .withColumn(
            "other", explode(expr("sequence(0, if(cached, rows, columns) - 1)"))
        )
        .withColumn(
            "tile", expr("if(cached, other * columns + block, block * columns + other)")
        )
        .repartition(shuffle_partitions(names.sparkSession), "artist", "tile")
        .groupBy("artist", "tile")
        .agg(
            expr("max(names) FILTER (WHERE NOT cached) AS missing"),
            expr("max(names) FILTER (WHERE cached) AS candidates"),
        )
    )


def match_names(
    missing_keys: DataFrame, tag_cache: DataFrame, block_size: int = 1024
) -> DataFrame:
    """Return the best ``matched_key`` per missing ``lookup_key``, or null if the artist has none.

    ``match_score`` is 1 minus the edit distance divided by the longer title's length. Names that
    differ only in leading or trailing spaces are resolved by an equi-join; only the rest are
    fuzzy-matched.
    """
    missing_names = _split_keys(missing_keys, cached=False)
    cached_names = _split_keys(tag_cache, cached=True)
    join_key = struct("artist", "name.title").alias("titled")
    exact_lookup = cached_names.groupBy(join_key).agg(
        F.min("name.lookup_key").alias("matched_key")
    )
    joined = materialize(
        missing_names.select("*", join_key).join(exact_lookup, "titled", "left")
    )
    exact_matches = joined.dropna(subset="matched_key").selectExpr(
        "name.lookup_key", "matched_key", "1D AS match_score"
    )
    unmatched = joined.where("matched_key IS NULL").select(*missing_names.columns)
    return exact_matches.union(
        _nearest_names(unmatched.union(cached_names), block_size)
    )


def _nearest_names(names: DataFrame, block_size: int) -> DataFrame:
    """Find the closest cached title for each missing name using a pandas UDF.

    Spark's built-in ``levenshtein`` only scores each tile's best matches, since it is far slower
    for the search itself.
    """
    nearest_udf = pandas_udf(_nearest_per_tile, "array<int>")
    max_length = greatest(length("name.title"), length("match.title"), lit(1))
    normalized_distance = (levenshtein("name.title", "match.title") / max_length).alias(
        "changed"
    )
    return (
        _build_block_pairs(names, block_size)
        .withColumn("nearest", nearest_udf("missing.title", "candidates.title"))
        .select("candidates", "nearest", posexplode("missing").alias("place", "name"))
        .withColumn("match", get("candidates", get("nearest", col("place"))))
        .groupBy("name.lookup_key")
        .agg(
            F.min(
                struct(normalized_distance, col("match.lookup_key").alias("key"))
            ).alias("best")
        )
        .selectExpr(
            "lookup_key", "best.key AS matched_key", "1 - best.changed AS match_score"
        )
    )


register_pickle_by_value(__name__)
