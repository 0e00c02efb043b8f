"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are
interleaved, so each slot holds one bit per language. ANDing an n-gram's slots gives a bitmask of
the languages that contain it. A text is assigned to the language with the most hits, after
correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, create_map, lit

from earshot.llm.arrays import mix64, lengths_to_offsets, concat_ranges, window_hashes
from earshot.llm.batches import (
    MB,
    map_column,
    broadcast_model,
    extract_letter_words,
    map_batches,
    clean_text,
)
from earshot.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (1, 2, 3, 4)
_NUM_HASHES = 3
_MAX_BATCH_BYTES = 8 * MB


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes of space-padded words and the count per word, for each order."""
    padded_text = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    char_hashes = mix64(
        np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(np.uint64)
    )
    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths + 1)[:-1]
    for order in _NGRAM_ORDERS:
        padding = min(order - 1, 1)
        counts = np.maximum(lengths + 2 * padding - order + 1, 0)
        yield window_hashes(char_hashes, order)[
            concat_ranges(starts + 1 - padding, counts)
        ], counts


def _bloom_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Compute each n-gram's slots by double hashing. ``num_slots`` must be a power of two."""
    base = ngrams.astype(np.uint32)
    step = (ngrams >> np.uint64(32)).astype(np.uint32) | 1
    return [(base + probe * step) & (num_slots - 1) for probe in range(_NUM_HASHES)]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter. ``masks`` has one row per slot, with one bit per language."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, ngrams_by_lang: dict[str, np.ndarray], slot_bits: int
    ) -> "LanguageFilter":
        masks = np.zeros((1 << slot_bits, -(-len(ngrams_by_lang) // 8)), np.uint8)
        fp_rates = []
        for lang_index, ngrams in enumerate(ngrams_by_lang.values()):
            filled_slots = np.unique(np.concatenate(_bloom_slots(ngrams, len(masks))))
            masks[filled_slots, lang_index // 8] |= np.uint8(1 << lang_index % 8)
            fp_rates.append((len(filled_slots) / len(masks)) ** _NUM_HASHES)
        return cls(tuple(ngrams_by_lang), masks, np.array(fp_rates))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of n-grams that match, as a (language, text) matrix."""
        words = extract_letter_words(texts)
        ngrams_per_word = np.zeros(len(words.vocabulary), np.int64)
        hit_counts = np.zeros((len(self.languages), len(ngrams_per_word)), np.int32)
        for ngrams, counts in _hash_ngrams(words.vocabulary):
            slots = _bloom_slots(ngrams, len(self.masks))
            masks = np.bitwise_and.reduce([self.masks[slot] for slot in slots])
            ngrams_per_word += counts
            offsets = lengths_to_offsets(counts)
            for lang_index, hits in enumerate(hit_counts):
                hits += _segment_sums(
                    masks[:, lang_index // 8] >> lang_index % 8 & 1, offsets
                )
        totals = np.maximum(
            _segment_sums(ngrams_per_word[words.codes], words.offsets), 1
        )
        hit_rates = (
            np.array(
                [_segment_sums(hits[words.codes], words.offsets) for hits in hit_counts]
            )
            / totals
        )
        fp_rates = self.false_positive_rates[:, None]
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language and its score for each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        scores = self.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(scores.argmax(axis=0))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores.max(axis=0), 0.0),
        ]


def _count_ngrams(batch: pa.RecordBatch) -> list:
    """Count n-gram occurrences per language in a batch."""
    count_tables = []
    for language in batch["lang"].unique():
        words = extract_letter_words(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        for ngrams, counts in _hash_ngrams(words.vocabulary):
            occurrences = pa.table(
                {"ngram": ngrams.view(np.int64), "uses": np.repeat(word_counts, counts)}
            )
            totals = occurrences.group_by("ngram", use_threads=False).aggregate(
                [("uses", "sum")]
            )
            count_tables.append(
                totals.append_column("lang", pa.repeat(language, len(totals)))
            )
    combined = pa.concat_tables(count_tables)
    return [combined[name].combine_chunks() for name in ("lang", "ngram", "uses_sum")]


def fit_language_model(
    docs: DataFrame,
    *,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.3,
    slot_bits: int = 22,
) -> LanguageFilter:
    """Fit the Bloom filters on all rows that have both ``text`` and ``lang``.

    Real documents quote other languages, so an n-gram is added to a language's filter only if its
    relative frequency there is at least ``min_frequency``, and at least ``min_ratio`` times its
    highest frequency in any language. The first threshold also bounds the model size to
    ``1 / min_frequency`` n-grams per language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), clean_text()
    )
    partial_counts_df = map_batches(
        labelled_df,
        _count_ngrams,
        "lang string, ngram long, uses long",
        limit=_MAX_BATCH_BYTES,
    )
    with Scratch(docs.sparkSession) as scratch:
        counts_df = scratch.keep(
            partial_counts_df.filter("uses > 0")
            .groupBy("lang", "ngram")
            .agg(F.sum("uses").alias("uses"))
        )
        totals = dict(counts_df.groupBy("lang").sum("uses").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        if not totals:
            return LanguageFilter.of({}, slot_bits)
        totals_map = create_map(
            *[lit(item) for entry in totals.items() for item in entry]
        )
        max_frequency = F.max("frequency").over(Window.partitionBy("ngram"))
        profiles = (
            counts_df.withColumn("frequency", col("uses") / totals_map[col("lang")])
            .filter(col("frequency") >= min_frequency)
            .withColumn("ratio", col("frequency") / max_frequency)
            .filter(col("ratio") >= min_ratio)
            .groupBy("lang")
            .agg(collect_list("ngram").alias("ngrams"))
            .toArrow()
            .sort_by("lang")
        )
    ngrams = [
        lang_ngrams.values.to_numpy().view(np.uint64)
        for lang_ngrams in profiles["ngrams"]
    ]
    return LanguageFilter.of(dict(zip(profiles["lang"].to_pylist(), ngrams)), slot_bits)


def identify_languages(
    docs: DataFrame, model: LanguageFilter, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns of every row, with ``lang_pred`` and a ``score`` from 0 to 1.

    The score is the fraction of the text's n-grams that match the predicted language. Ties go to
    the language that sorts first. Null texts and texts without letters get ``und`` and 0, as do all
    texts if the model has no languages. Duplicate rows are preserved, and empty input returns no
    rows.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_column(
        docs,
        clean_text(),
        lambda texts: model_broadcast.value.predict(texts),
        "lang_pred string, score double",
        keep,
        limit=_MAX_BATCH_BYTES,
    )
