"""Table clustering for data skipping, so that a few keys can be read without a full scan.

Each row has a cluster key derived from its key. Files hold ranges of cluster keys in small pages,
whose statistics let Parquet skip the pages that a filter on the cluster key rules out.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    unix_date,
    xxhash64,
)

CLUSTER_KEY = "key_slot"
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}

_HASH_BITS = 32
_MAX_RANGES = 512
_MAX_SPANS = 16_384
# Numbers of low cluster key bits to drop, tried in order until at most _MAX_SPANS ranges remain.
_COARSENING_SHIFTS = (0, 32, 38, 63)


def compute_cluster_key(key: str, day: Column | None = None) -> Column:
    """Return a cluster key that co-locates rows by ``key``, or by ``day`` and ``key`` if given."""
    epoch_days = lit(0) if day is None else unix_date(day)
    key_hash = shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS)
    return (shiftleft(epoch_days.cast("bigint"), _HASH_BITS) + key_hash).alias(
        CLUSTER_KEY
    )


def sort_by_cluster_key(df: DataFrame) -> DataFrame:
    """Range-partition and sort by cluster key. A hot key may span several partitions."""
    return df.repartitionByRange(
        CLUSTER_KEY, xxhash64(*df.columns)
    ).sortWithinPartitions(CLUSTER_KEY)


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate as a balanced OR tree, since a long chain would overflow the stack."""
    if len(ranges) > 1:
        middle = len(ranges) // 2
        return f"({_build_range_predicate(ranges[:middle])} OR {_build_range_predicate(ranges[middle:])})"
    return (
        f"({CLUSTER_KEY} >= {ranges[0][0]}L AND {CLUSTER_KEY} <= {ranges[0][1]}L)"
        if ranges
        else "false"
    )


def _merge_closest_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges across the smallest gaps until at most ``_MAX_RANGES`` remain."""
    indices_by_gap_desc = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = sorted({0, *indices_by_gap_desc[: _MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def build_pruning_filter(keys_df: DataFrame) -> Column:
    """Build a range filter matching every cluster key in ``keys_df`` and as few others as possible.

    The filter only prunes the scan: the more scattered the keys, the wider the ranges become.
    """
    for shift in _COARSENING_SHIFTS:
        bounds_df = keys_df.groupBy(shiftright(CLUSTER_KEY, shift)).agg(
            F.min(CLUSTER_KEY), F.max(CLUSTER_KEY)
        )
        ranges = sorted(row[1:] for row in bounds_df.take(_MAX_SPANS + 1))
        if len(ranges) <= _MAX_SPANS:
            break
    return expr(_build_range_predicate(_merge_closest_ranges(ranges)))
