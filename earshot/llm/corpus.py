"""DataFrame-level helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    max_by,
    struct,
    xxhash64,
)

from earshot.llm.arrays import coverage_mask, find_true_runs
from earshot.llm.batches import clean_text
from earshot.session import shuffle_partitions

SPANS_TYPE = "array<struct<start: int, end: int>>"

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark for a sequence of steps that each materialize a table.

    Spark deletes a step's shuffle files as soon as its table is written, so only one step's shuffle
    data is on disk at a time. It also splits skewed joins even if that adds an exchange.
    """
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row whose text sorts last for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    max_count = valid_docs.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    if not max_count or max_count == 1:
        return valid_docs
    deduped = valid_docs.groupBy("doc_id").agg(
        max_by(struct("*"), clean_text()).alias("row")
    )
    return deduped.select("row.*")


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), clean_text()))


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``size`` distinct rows.

    Each task pre-filters its rows by hash, which keeps the final selection small for any input.
    """
    row_hash = xxhash64(*df.columns)
    modulus = max(1, df.count() // (4 * size))
    return df.filter(row_hash % modulus == 0).distinct().orderBy(row_hash).limit(size)


def shard_count(spark: SparkSession, size: int | None, per_shard: int) -> int:
    """Return a shard count that gives at most about ``per_shard`` each and several per task."""
    return max(4 * shuffle_partitions(spark), -(-(size or 0) // per_shard))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``starts`` and ``ends`` arrays to each document from its rows in ``spans``."""
    grouped = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    spans_col = coalesce("spans", array().cast(SPANS_TYPE))
    return docs.join(grouped, "doc_id", "left").select(
        "doc_id",
        "text",
        spans_col["start"].alias("starts"),
        spans_col["end"].alias("ends"),
    )


def spans_to_mask(
    length: int, starts: pa.ListScalar, ends: pa.ListScalar
) -> np.ndarray:
    """Return a boolean mask of the positions covered by one row of :func:`with_spans`."""
    if not len(starts):
        return np.zeros(length, bool)
    return coverage_mask(length, starts.values.to_numpy(), ends.values.to_numpy())


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the maximal runs of true values in ``mask`` as a ``SPANS_TYPE`` value."""
    starts, ends = find_true_runs(mask)
    return list(zip(starts.tolist(), ends.tolist()))
