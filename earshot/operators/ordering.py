"""Deduplicate, rank and number rows by an explicit sort order, regardless of physical order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
)

from earshot.functions.numbers import integer_divide
from earshot.functions.planning import typed_literal
from earshot.sources.scratch import Scratch

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def _extreme_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [*order, *[name for name in rows.columns if name not in (*key, *order)]]
    deduplicated = rows.groupBy(*key).agg(
        expr(f"{agg_func}(struct({', '.join(fields)})) AS chosen")
    )
    return deduplicated.selectExpr(
        *[name if name in key else f"chosen.{name}" for name in rows.columns]
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire first row per key, including nulls. Partially aggregates before shuffling."""
    return _extreme_per_key(rows, key, order, "min")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire last row per key. Nulls in the ``order`` columns sort first."""
    return _extreme_per_key(rows, key, order, "max")


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in
    full to a single task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    *,
    start: int = 1,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in the given order, which must have no ties.

    A global ``row_number`` would sort everything in one task. Instead, the rows are range-partitioned,
    numbered within each partition and materialized, so that a retry cannot change the partition
    boundaries. Each partition is then offset by the row count of the preceding ones; only one count
    per partition is collected to the driver.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = (scratch or Scratch(rows.sparkSession)).keep(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    row_offset = col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return materialized.withColumn(
        output_col,
        get(typed_literal(list(partition_starts), "array<bigint>"), partition_id)
        + row_offset,
    )


def with_preceding_sum(
    rows: DataFrame,
    order: Sequence[str],
    value_col: str,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, distributed as in ``number_rows``."""
    partitioned = rows.repartitionByRange(*order).withColumn(
        "range_no", spark_partition_id()
    )
    materialized = scratch.keep(partitioned)
    partition_sums = dict(materialized.groupBy("range_no").sum(value_col).collect())
    prefix_sums = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    partition_offset = get(
        typed_literal(list(prefix_sums), "array<bigint>"), col("range_no")
    )
    running_sum = F.sum(value_col).over(Window.partitionBy("range_no").orderBy(*order))
    return materialized.withColumn(
        output_col, partition_offset + running_sum - col(value_col)
    ).drop("range_no")


def assign_batches(
    rows: DataFrame, key: str, batch_size: int, num_shards: int
) -> DataFrame:
    """Add ``shard`` and ``batch`` columns that together identify a batch. ``key`` must be unique.

    No global order is needed, so each shard is batched independently. Only the last batch of a shard
    may have fewer than ``batch_size`` rows.
    """
    sharded = rows.withColumn("shard", pmod(F.hash(key), lit(num_shards)))
    row_index = row_number().over(Window.partitionBy("shard").orderBy(key)) - 1
    return sharded.withColumn("batch", integer_divide(row_index, batch_size))
