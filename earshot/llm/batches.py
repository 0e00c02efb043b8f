"""Helpers for running Python kernels over text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.arrays import lengths_to_offsets, concat_ranges

MB = 1 << 20


def clean_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


class _CloudpickleWrapper:
    """Serialises a value with cloudpickle, which Spark uses for task code but not broadcasts."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    *,
    sized_by: str = "text",
    limit: int = 4 * MB,
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch and return its output columns as a DataFrame.

    Batches are never empty. Unless it is a single row, a batch holds at most ``limit`` bytes or list
    items in the ``sized_by`` column, which must not contain nulls.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[sized_by]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(length_fn(values).to_numpy(), limit):
                yield _to_record_batch(kernel(batch[row_slice]), arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    source: Column,
    kernel: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
    *,
    limit: int = 4 * MB,
) -> DataFrame:
    """Return the ``keep`` columns followed by the columns ``kernel`` computes from ``source``."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_names = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    passthrough_cols = [
        col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
    ]
    input_df = df.select(*passthrough_cols, source.alias("source"))
    result_df = map_batches(
        input_df,
        lambda batch: [*batch.columns[:-1], *kernel(batch["source"])],
        StructType([*input_df.schema.fields[:-1], *result_schema.fields]),
        sized_by="source",
        limit=limit,
    )
    return result_df.toDF(*passthrough_names, *result_schema.names)


def rows_to_columns(rows: Iterable[tuple], num_columns: int) -> list[list]:
    """Transpose rows into ``num_columns`` column lists."""
    return [list(column) for column in zip(*rows)] or [[] for _ in range(num_columns)]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so costly work runs once per distinct word.

    Text ``n`` consists of ``vocabulary[code]`` for each code in ``codes[offsets[n]:offsets[n + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand per-vocabulary-entry lists into per-text lists, both as flat values and offsets."""
        word_values = pa.LargeListArray.from_arrays(offsets, values).take(self.codes)
        return (
            word_values.values.to_numpy(),
            word_values.offsets.to_numpy()[self.offsets],
        )


def dictionary_encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode lists of words as :class:`EncodedWords`."""
    words = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return EncodedWords(words.dictionary, words.indices.to_numpy(), offsets)


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Leading or trailing whitespace yields an empty word."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts))


def extract_letter_words(texts: pa.Array) -> EncodedWords:
    """Extract lowercased runs of Unicode letters and combining marks."""
    tokens = split_on_whitespace(texts)
    letters_only = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+", " "
    )
    words = split_on_whitespace(pc.ascii_trim_whitespace(letters_only))
    has_letters = (
        pc.binary_length(words.vocabulary).to_numpy()[words.codes[words.offsets[:-1]]]
        > 0
    )
    word_counts = np.diff(words.offsets) * has_letters
    codes = words.codes[concat_ranges(words.offsets[:-1], word_counts)]
    return EncodedWords(
        words.vocabulary, *tokens.expand(codes, lengths_to_offsets(word_counts))
    )
