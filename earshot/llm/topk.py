"""Exact top-k inner-product search by block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). A term is a signed dimension, so the upper bounds also hold for negative components.

Each query first searches the home shard of its own id range. The k-th score found there is its
threshold (``floor``) in all other shards, which can then be pruned on their upper bounds alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from earshot.llm.arrays import find_equal_runs, concat_ranges
from earshot.operators.ordering import top_per_group
from earshot.sources.scratch import Scratch

_LONG = np.iinfo(np.int64)


def quantize_vectors(
    vectors: DataFrame, scale: float, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantized as ``floor(scale * x)``.

    Vectors that are null, or contain a null or non-finite component, are dropped.
    """
    is_finite = forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    quantized = transform(column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(is_finite).select("vec_id", quantized.alias("vector"))


def _to_dense_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    dense = np.zeros((len(vectors), width), np.int64)
    dense[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return dense


def _cast_for_exact_product(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to floats for speed if every dot product stays exact, otherwise to Python integers."""
    max_abs = [
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, vectors)
    ]
    dtype = float if max_abs[0] * max_abs[1] * vectors.shape[1] < 2**52 else object
    return queries.astype(dtype), vectors.astype(dtype)


class BlockIndex:
    """Vectors sorted by id and split into blocks, each with a forward index and term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self.ids = ids
        self.starts = np.arange(0, len(ids), block_size)
        self.forward = np.split(vectors, self.starts[1:])
        self.highest = np.maximum.reduceat(vectors, self.starts)
        self.lowest = np.minimum.reduceat(vectors, self.starts)
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: list | float = -np.inf,
    ) -> list[np.ndarray]:
        """Return the query index, id and score of each query's top ``k`` hits, excluding its own id.

        Each query scans blocks by descending upper bound and stops at the first bound below its
        k-th score or its floor. All queries advance together, in rounds that double in size.
        """
        bounds = (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        scan_order = np.argsort(-bounds, axis=1)
        thresholds = np.full(len(queries), np.array(floors, queries.dtype))
        top_hits = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.dtype),
        ]
        for round_blocks in np.array_split(
            scan_order, 2 ** np.arange(len(self.starts).bit_length()), axis=1
        ):
            active_queries, step = np.nonzero(
                np.take_along_axis(bounds, round_blocks, 1) >= thresholds[:, None]
            )
            if not len(active_queries):
                break
            blocks = round_blocks[active_queries, step]
            order = np.argsort(blocks)
            candidates = [top_hits]
            for start, count in zip(*find_equal_runs(blocks[order])):
                block_queries = active_queries[order[start : start + count]]
                candidates.append(
                    self._score(
                        blocks[order[start]],
                        block_queries,
                        query_ids,
                        queries,
                        thresholds,
                        k,
                    )
                )
            top_hits = _select_top_hits(
                [np.concatenate(column) for column in zip(*candidates)], k
            )
            run_starts, counts = find_equal_runs(top_hits[0])
            kth_idx = run_starts[counts == k] + k - 1
            thresholds[top_hits[0][kth_idx]] = top_hits[2][kth_idx]
        return top_hits

    def _score(
        self, block, block_queries, query_ids, queries, thresholds, k
    ) -> list[np.ndarray]:
        """Score one block and return each query's top hits at or above its threshold."""
        self.blocks_scored += len(block_queries)
        scores = queries[block_queries] @ self.forward[block].T
        row, offset = np.nonzero(scores >= thresholds[block_queries, None])
        query_idx = block_queries[row]
        ids = self.ids[self.starts[block] + offset]
        not_self = ids != query_ids[query_idx]
        return _select_top_hits(
            [query_idx[not_self], ids[not_self], scores[row, offset][not_self]], k
        )


def _select_top_hits(hits: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Return each query's top ``k`` hits by descending score, breaking ties by ascending id."""
    query_idx, ids, scores = hits
    order = np.lexsort((ids, -scores, query_idx))
    run_starts, counts = find_equal_runs(query_idx[order])
    selected = order[concat_ranges(run_starts, np.minimum(counts, k))]
    return [column[selected] for column in hits]


def _search_tile(
    query_table: pa.Table, vector_table: pa.Table, k: int, block_size: int
) -> pa.Table:
    columns = [np.empty(0, np.int64)] * 3
    if len(query_table) and len(vector_table):
        vector_table = vector_table.sort_by("vec_id")
        arrays = [query_table["vector"], vector_table["vector"]]
        width = max(
            array.combine_chunks().value_lengths().to_numpy().max() for array in arrays
        )
        queries, vectors = _cast_for_exact_product(
            *[_to_dense_matrix(array, width) for array in arrays]
        )
        query_ids = query_table["vec_id"].to_numpy()
        index = BlockIndex(vector_table["vec_id"].to_numpy(), vectors, block_size)
        floors = [
            -np.inf if floor is None else floor
            for floor in query_table["floor"].to_pylist()
        ]
        query_idx, ids, scores = index.search(query_ids, queries, k, floors)
        columns = [
            query_ids[query_idx],
            ids,
            np.clip(scores, _LONG.min, _LONG.max).astype(np.int64),
        ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    max_vector = F.max(col("vector").cast("array<long>")).alias("vector")
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(max_vector)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_shards(
    query_df: DataFrame, vector_df: DataFrame, num_groups: int, k: int, block_size: int
) -> DataFrame:
    """Return each query's top ``k`` hits in its ``shard`` that score at least its ``floor``."""
    query_df = query_df.withColumn(
        "query_group", pmod(F.hash("vec_id"), lit(num_groups))
    )
    vector_df = vector_df.withColumn("query_group", _explode_range(num_groups))
    tiles = query_df.groupBy("shard", "query_group").cogroup(
        vector_df.groupBy("shard", "query_group")
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, block_size),
        "query_id long, vec_id long, score long",
    )


def _kth_score_thresholds(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th score, or null if it has too few hits or the score underflowed."""
    min_score = F.min("score")
    floor = when((F.count("*") == k) & (min_score > _LONG.min), min_score)
    return hits.groupBy(col("query_id").alias("vec_id")).agg(floor.alias("floor"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    block_size: int = 64,
    shard_size: int = 16_384,
    queries_per_tile: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches the row with its
    own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped, and
    duplicate ids are deduplicated to their greatest vector. Shorter vectors are zero-padded, and
    scores are clipped to the 64-bit range. If either input is empty, so is the result.

    Each task holds one shard of id ranges and one group of queries, regardless of input size.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    scratch = Scratch(vectors.sparkSession)
    vector_df, vector_metrics = scratch.keep_measured(
        _deduplicate_vectors(vectors), size=F.count("*")
    )
    query_df, query_metrics = scratch.keep_measured(
        _deduplicate_vectors(queries), size=F.count("*")
    )
    num_shards = vector_metrics["size"] // shard_size + 1
    num_groups = query_metrics["size"] // queries_per_tile + 1
    home_shard = pmod(xxhash64(expr(f"vec_id div {block_size}")), lit(num_shards)).cast(
        "int"
    )
    vector_df = vector_df.withColumn("shard", home_shard)
    home_queries = query_df.withColumns(
        {"shard": home_shard, "floor": lit(None).cast("long")}
    )
    hits = _search_shards(
        home_queries, vector_df, -(-num_groups // num_shards), k, block_size
    )
    if num_shards > 1:
        hits = scratch.keep(hits)
        with_thresholds = query_df.join(
            _kth_score_thresholds(hits, k), "vec_id", "left"
        )
        fanout_queries = with_thresholds.withColumn(
            "shard", _explode_range(num_shards)
        ).filter(col("shard") != home_shard)
        hits = hits.unionByName(
            _search_shards(fanout_queries, vector_df, num_groups, k, block_size)
        )
    ranked = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
