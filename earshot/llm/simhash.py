"""Near-duplicate detection with SimHash fingerprints, joined on Golay-code LSH keys."""

import re
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from earshot.graphs.components import connected_components
from earshot.llm.arrays import find_equal_runs
from earshot.llm.batches import map_column, clean_text
from earshot.llm.corpus import prepare_documents, shard_count, stored_steps
from earshot.llm.golay import MAX_DISTANCE, lsh_keys
from earshot.operators.joins import splittable_join
from earshot.sources.scratch import Scratch, materialize

_SEED = 42
_FINGERPRINTS_PER_SHARD = 10_000
_SAMPLED_PER_TILE = 64
_WORD_PATTERN = re.compile(rb"\S+")
# Match up to 64 KB, extended to the end of the last word, so a chunk's word count fits in 16 bits.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def _shingle_hashes(text: bytes, shingle: int) -> Iterator[np.ndarray]:
    """Yield shingle hashes per chunk, since a word list takes far more memory than its text."""
    shingle_size = len(list(islice(_WORD_PATTERN.finditer(text), shingle)))
    words = []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shingles = map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_size)]),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        del words[: len(hashes)]
        yield hashes


def simhash(text: bytes, shingle: int) -> int:
    """Compute the SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle`` words forms a single
    shingle, and a text with no words returns 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def compute_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and its :func:`simhash` as a signed 64-bit ``fingerprint``."""
    return map_column(
        docs,
        clean_text().cast("binary"),
        lambda texts: [[simhash(text, shingle) for text in texts.to_pylist()]],
        "fingerprint long",
        ["doc_id"],
    )


def _explode_lsh_keys(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = lsh_keys(batch["fingerprint"].to_numpy(), max_distance)
            yield pa.record_batch(list(columns), names=["key", "fingerprint"])

    return fingerprints_df.select("fingerprint").mapInArrow(
        explode_batches, "key long, fingerprint long"
    )


def _find_skewed_keys(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Estimate how many ``parts`` each skewed bucket needs. Sampling only affects load balance."""
    stride = max(1, tile_size // _SAMPLED_PER_TILE)
    sample_df = fingerprints_df.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
    num_parts = ceil(count("*") * stride / tile_size).cast("int").alias("parts")
    return (
        _explode_lsh_keys(sample_df, max_distance)
        .groupBy("key")
        .agg(num_parts)
        .filter("parts > 1")
    )


def _assign_tiles(keyed_df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Salt skewed buckets and assign a ``tile`` to each pair of parts. Most buckets are one tile."""
    num_parts = coalesce("parts", lit(1))
    salted_df = splittable_join(keyed_df, skewed_keys_df, "key", "left").select(
        "key",
        "fingerprint",
        pmod(F.hash("fingerprint"), num_parts).alias("own"),
        explode(sequence(lit(0), num_parts - 1)).alias("other"),
    )
    tile = xxhash64("key", least("own", "other"), greatest("own", "other"))
    return salted_df.select(tile.alias("tile"), "fingerprint")


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find each node's union-find root, applying path halving to ``parents`` in place."""
    while not np.array_equal(node_parents := parents[nodes], nodes):
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _verified_spanning_forest(shard: pa.Table, max_distance: int) -> pa.Table:
    """Verify each tile's candidate pairs and return only a spanning forest of the matches."""
    order = np.argsort(tiles := shard["tile"].to_numpy())
    fingerprints = shard["fingerprint"].to_numpy()[order]
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(unique_fingerprints))
    tile_starts, tile_sizes = find_equal_runs(tiles[order])
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(fingerprints))
    for offset in range(1, tile_sizes.max()):
        rows = rows[rows + offset < tile_ends[rows]]
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        _union_sets(parents, nodes[matched_rows], nodes[matched_rows + offset])
    roots = unique_fingerprints[
        _find_roots(parents, np.arange(len(unique_fingerprints)))
    ]
    has_parent = roots != unique_fingerprints
    return pa.table(
        {"fingerprint": unique_fingerprints[has_parent], "link": roots[has_parent]}
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, *, tile_size: int = 2_048
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents match if the Hamming distance between their fingerprints is at most ``max_distance``,
    with no false negatives. ``component_id`` is the smallest id in the connected component. Null
    texts and texts with no words have fingerprint 0 and match like any other. Ids are handled as in
    :func:`earshot.llm.corpus.prepare_documents`, and empty input returns no rows.

    To avoid skew from exact and near duplicates, fingerprints are deduplicated first, and buckets
    larger than ``tile_size`` are split across tasks.
    """
    if shingle < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Need a shingle of 1 or more and a distance from 0 to {MAX_DISTANCE}."
        )
    spark = docs.sparkSession
    with stored_steps(spark), Scratch(spark) as scratch:
        fingerprints_df = scratch.keep(
            compute_fingerprints(prepare_documents(docs), shingle)
        )
        distinct_df, metrics = scratch.keep_measured(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id")
            ),
            size=count("*"),
        )
        skewed_keys_df = scratch.keep(
            _find_skewed_keys(distinct_df, max_distance, tile_size)
        )
        num_shards = shard_count(spark, metrics["size"], _FINGERPRINTS_PER_SHARD)
        edges_df = (
            _assign_tiles(_explode_lsh_keys(distinct_df, max_distance), skewed_keys_df)
            .withColumn("shard", pmod("tile", lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _verified_spanning_forest(shard, max_distance),
                "fingerprint long, link long",
            )
        )
        endpoints = explode(array("fingerprint", "link")).alias("fingerprint")
        memberships_df = scratch.keep(edges_df.select(endpoints, "link").distinct())
        components_df = connected_components(
            distinct_df, memberships_df, "fingerprint", "root"
        )
        component_ids_df = components_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        result_df = splittable_join(
            fingerprints_df,
            splittable_join(components_df, component_ids_df, "root"),
            "fingerprint",
        )
        return materialize(result_df.select("doc_id", "fingerprint", "component_id"))
