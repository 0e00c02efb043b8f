"""Many-to-one joins that handle skewed join keys.

Tracks, artists and listeners all grow with the data, so nothing here forces a broadcast. Spark
broadcasts a side when its measured size allows it, and otherwise uses the shuffle joins set up here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from earshot.session import shuffle_partitions

MAX_HOT_KEYS = 1000
HOT_KEY_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 20
_SALT_COLUMN = "_slot"


def splittable_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions of ``rows``.

    AQE only splits a join that has its own shuffle on both sides and whose output partitioning no
    downstream operator relies on. That excludes the common case of a lookup side grouped by the join
    key. Adding the key's hash to the join keys meets both conditions without changing the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined = rows.withColumn(_SALT_COLUMN, key_hash).join(
        lookup.withColumn(_SALT_COLUMN, key_hash), [_SALT_COLUMN, *join_keys], how
    )
    return joined.drop(_SALT_COLUMN)


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return up to ``MAX_HOT_KEYS`` values that would each fill a quarter of a shuffle partition.

    The keys are estimated from a sample. They only affect partitioning, never query results.
    """
    sample = rows.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    return find_weighted_hot_keys(sample, key, lit(1))


def find_weighted_hot_keys(rows: DataFrame, key: str, weight: Column | str) -> list:
    """Like :func:`find_hot_keys`, but without sampling and counting each row ``weight`` times."""
    key_weights = rows.rollup(key).agg(F.sum(weight).alias("total"))
    top_counts = key_weights.orderBy(desc("total")).take(MAX_HOT_KEYS + 1)
    grand_total = top_counts[0]["total"] if top_counts else 0
    threshold = max(
        _MIN_HOT_ROWS, grand_total / shuffle_partitions(rows.sparkSession) / 4
    )
    return [
        value for value, count in top_counts if value is not None and count >= threshold
    ]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: Sequence[str],
    hot: list | None = None,
) -> DataFrame:
    """Join unaggregated rows to a lookup table, salting hot keys across all partitions.

    The salt is a hash of the ``spread_by`` columns, which should uniquely identify a row, so
    partitioning is deterministic across task retries. Only the lookup rows of hot keys are
    replicated. Unless ``hot`` lists those keys, detecting them takes an extra pass over ``rows``,
    so it should be a plain scan.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return splittable_join(rows, lookup, key, how)
    num_salts = when(
        col(key).isin(hot), 4 * shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_rows = rows.withColumn(_SALT_COLUMN, pmod(F.hash(*spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
