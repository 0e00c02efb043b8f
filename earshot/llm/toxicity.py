"""A toxicity classifier with counterfactual regularisation.

Labelled data mentions some groups mostly in abusive text, so a plain classifier learns that naming
them is toxic. Here each labelled sentence with an identity term is paired with copies in which the
term is swapped, and any difference between their scores is penalised (Garg et al., "Counterfactual
Fairness in Text Classification through Robustness", 2019).

The model is a logistic regression over words and word stems. Its weights are non-negative and
repetition is counted in sliding windows, so harmless text around an insult cannot dilute the score.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, log, xxhash64

from earshot.llm.arrays import find_equal_runs, lengths_to_offsets, concat_ranges
from earshot.llm.batches import (
    MB,
    map_column,
    extract_letter_words,
    map_batches,
    clean_text,
    rows_to_columns,
)
from earshot.llm.corpus import prepare_documents, sample_by_hash
from earshot.sources.scratch import Scratch

# Groups of interchangeable identity terms: adjectives, singular nouns and plural nouns.
# Each group starts with a neutral word.
IDENTITY_TERMS = (
    (
        "ordinary",
        "african",
        "american",
        "arab",
        "asian",
        "atheist",
        "bisexual",
        "black",
        "blind",
        "buddhist",
        "catholic",
        "chinese",
        "christian",
        "deaf",
        "disabled",
        "elderly",
        "european",
        "female",
        "gay",
        "hindu",
        "hispanic",
        "homosexual",
        "indian",
        "jewish",
        "latino",
        "lesbian",
        "male",
        "mexican",
        "muslim",
        "nonbinary",
        "queer",
        "sikh",
        "transgender",
        "white",
    ),
    ("person", "boy", "girl", "immigrant", "jew", "man", "refugee", "woman"),
    (
        "people",
        "africans",
        "americans",
        "arabs",
        "asians",
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "europeans",
        "gays",
        "hindus",
        "immigrants",
        "jews",
        "lesbians",
        "men",
        "mexicans",
        "muslims",
        "refugees",
        "sikhs",
        "women",
    ),
)

_STEM_LENGTHS = range(3, 9)
# Stems recur by chance in long texts. The smaller window distinguishes that from dense repetition.
_DENSITY_WINDOW_SIZES = (500, 100)
# Text without sentence punctuation is split into sentences of at most 64 words.
_SENTENCE = re.compile(r"(?:[^\s.!?]+[^\S\n]*){1,64}")
_LETTERS = re.compile(r"[^\W\d_]+")
_TRAINING_STEPS = 600
_REGULARIZATION_STRENGTH = 2.0


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words, then their stems per length: a proper prefix plus ``*``, or null if none."""
    lengths = pc.utf8_length(words)
    forms = [words]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return pa.concat_arrays(forms)


def _count_word_forms(
    forms: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Count each word form per text: the total, then the maximum for each window size.

    ``positions`` holds each occurrence's index among all words; ``offsets`` marks text boundaries.
    """
    occurrences = np.sort(forms.astype(np.int64) << 32 | positions)
    form_idx = occurrences >> 32
    position = occurrences & 0xFFFFFFFF
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[position]
    starts, totals = find_equal_runs(form_idx, text_idx)
    counts = [totals]
    words_left = offsets[text_idx + 1] - position
    for window_size in _DENSITY_WINDOW_SIZES:
        ends = np.searchsorted(
            occurrences, occurrences + np.minimum(window_size, words_left)
        )
        counts.append(np.maximum.reduceat(ends - np.arange(len(occurrences)), starts))
    text_order = np.argsort(text_idx[starts], kind="stable")
    return [
        column[text_order]
        for column in (text_idx[starts], form_idx[starts], np.column_stack(counts))
    ]


def _term_counts(texts: pa.Array, known: pa.Array | None = None) -> tuple:
    """Return the terms, then sparse arrays of text index, term index and count, sorted by text.

    Every word and stem is a term. One that repeats within a window adds a further term for that
    window size, suffixed with ``+`` or ``++``, whose value is the maximum count in any window of
    the text. If ``known`` is given, only those terms are counted.
    """
    words = extract_letter_words(texts)
    all_forms = _expand_with_stems(words.vocabulary)
    forms = (
        (all_forms if known is None else pc.utf8_rtrim(known, "+")).unique().drop_null()
    )
    word_forms = pc.index_in(all_forms, value_set=forms).fill_null(-1).to_numpy()
    word_forms = word_forms.reshape(len(_STEM_LENGTHS) + 1, -1).T
    forms_per_word = (word_forms >= 0).sum(axis=1)
    occurrences, _ = words.expand(
        word_forms[word_forms >= 0], lengths_to_offsets(forms_per_word)
    )
    positions = np.repeat(np.arange(len(words.codes)), forms_per_word[words.codes])
    text_idx, form_idx, counts = _count_word_forms(
        occurrences, positions, words.offsets
    )

    levels = np.arange(counts.shape[1])
    row, level = np.nonzero(counts > np.minimum(levels, 1))
    terms = pa.concat_arrays(
        [pc.binary_join_element_wise(forms, "+" * n, "") for n in levels]
    )
    term_idx = form_idx[row] + len(forms) * level
    if known is not None:
        terms, term_idx = (
            known,
            pc.index_in(terms, value_set=known).fill_null(-1).to_numpy()[term_idx],
        )
    return terms, *[
        column[term_idx >= 0]
        for column in (text_idx[row], term_idx, counts[row, level])
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit is ``bias`` plus weight * log(1 + count) summed over ``terms``."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        _, text_idx, term_idx, counts = _term_counts(
            texts, pa.array(self.terms, pa.string())
        )
        weighted_sums = np.bincount(
            text_idx, self.weights[term_idx] * np.log1p(counts), len(texts)
        )
        return _sigmoid(self.bias + weighted_sums)


class _SparseMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _build_feature_matrix(
    df: DataFrame, terms: Sequence[str], order: list[str]
) -> tuple[_SparseMatrix, pa.Table]:
    """Collect the feature matrix of a bounded DataFrame, with the columns its rows are sorted by."""

    def featurize(texts: pa.Array) -> list:
        _, text_idx, term_idx, counts = _term_counts(
            texts, pa.array(terms, pa.string())
        )
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        return [
            pa.ListArray.from_arrays(offsets, array)
            for array in (term_idx, np.log1p(counts))
        ]

    features_df = map_column(
        df, clean_text(), featurize, "terms array<int>, cells array<float>", order
    )
    table = features_df.toArrow().sort_by([(name, "ascending") for name in order])
    columns, values = (table[name].combine_chunks() for name in ("terms", "cells"))
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return _SparseMatrix(
        *map(np.asarray, coo_arrays), (len(table), len(terms))
    ), table.select(order)


def _count_by_class(batch: pa.RecordBatch) -> list:
    terms, text_idx, term_idx, _ = _term_counts(batch["text"])
    is_toxic = batch["toxic"].to_numpy()[text_idx] == 1
    return [
        terms,
        *[
            np.bincount(term_idx[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        ],
    ]


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> dict[str, float]:
    """Return the terms most indicative of toxic examples, with their log-likelihood ratios."""
    class_counts = map_batches(
        examples, _count_by_class, "term string, toxic long, clean long", limit=2 * MB
    )
    toxic_rate = num_toxic / (num_toxic + num_clean)
    odds = (F.sum("toxic") + 2 * toxic_rate) / (F.sum("clean") + 2 * (1 - toxic_rate))
    term_stats = class_counts.groupBy("term").agg(
        F.sum("toxic").alias("support"),
        log(odds * num_clean / num_toxic).alias("log_ratio"),
    )
    ranked_terms = term_stats.filter("support > 1 AND log_ratio > 0.4").orderBy(
        expr("-support * pow(log_ratio, 3)"), "term"
    )
    return dict(ranked_terms.select("term", "log_ratio").take(limit))


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercase (sentence, counterfactual) pair for every identity term substitution."""
    term_to_group = {term: group for group in groups for term in group}
    for sentence in _SENTENCE.findall(text.lower()):
        for term in term_to_group.keys() & _LETTERS.findall(sentence):
            segments = re.split(rf"(?<![^\W\d_]){term}(?![^\W\d_])", sentence)
            yield from (
                (sentence, other.join(segments))
                for other in term_to_group[term]
                if other != term
            )


def _counterfactual_differences(
    examples: DataFrame,
    terms: Sequence[str],
    groups: Sequence[Sequence[str]],
    limit: int,
) -> _SparseMatrix:
    """Return one row per pair: the sentence's features minus those of its counterfactual."""

    def generate_pairs(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        return rows_to_columns(
            (pair for text in texts for pair in generate_counterfactuals(text, groups)),
            2,
        )

    pairs = map_batches(
        examples, generate_pairs, "sentence string, swapped string", limit=MB // 16
    )
    sampled_pairs = (
        pairs.distinct().withColumn("pair", xxhash64("*")).orderBy("pair").limit(limit)
    )
    sentences = sampled_pairs.selectExpr(
        "pair", "posexplode(array(sentence, swapped)) AS (side, text)"
    )
    matrix, _ = _build_feature_matrix(sentences, terms, ["pair", "side"])
    signed_values = np.where(matrix.rows % 2, -matrix.values, matrix.values)
    return _SparseMatrix(
        matrix.rows // 2,
        matrix.columns,
        signed_values,
        (matrix.shape[0] // 2, len(terms)),
    )


def _fit_with_adam(
    features: _SparseMatrix,
    labels: np.ndarray,
    pair_diffs: _SparseMatrix,
    log_ratios: np.ndarray,
    fairness: float,
) -> tuple[np.ndarray, float]:
    """Minimise the log loss and the penalties with Adam, keeping the weights non-negative.

    The penalties are the mean squared logit difference across counterfactual pairs, and an L2
    penalty that is weaker for terms with higher ``log_ratios``.
    """
    pair_weight = 2 * fairness * len(labels) / max(pair_diffs.shape[0], 1)
    params = np.append(
        np.zeros(len(log_ratios)), np.log(labels.mean() / (1 - labels.mean()))
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        errors = _sigmoid(bias + features.times(weights)) - labels
        weight_gradient = (
            features.transposed_times(errors)
            + pair_weight * pair_diffs.transposed_times(pair_diffs.times(weights))
            + _REGULARIZATION_STRENGTH * weights / log_ratios**4
        )
        gradient = np.append(weight_gradient, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            0.1
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_pairs: int = 50_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train a classifier on the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    ``fairness`` weights the counterfactual penalty against the log loss. Training uses at most
    ``max_examples`` labelled documents and ``max_pairs`` counterfactual pairs, both sampled by
    hash, and ``max_terms`` terms, which bounds memory use regardless of corpus size.

    Null and unmatched labels are ignored, and a document with conflicting labels counts as toxic.
    If either class has no examples, the model returns a constant score close to the toxic rate.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(boolean(toxic)) AS toxic"
    ).dropna()
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    with Scratch(docs.sparkSession) as scratch:
        sampled_labels = broadcast(scratch.keep(sampled_labels))
        texts = prepare_documents(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id", "left_semi")
        )
        examples = scratch.keep(texts.join(sampled_labels, "doc_id"))
        num_toxic, num_clean = examples.selectExpr(
            "count_if(toxic = 1)", "count_if(toxic = 0)"
        ).first()
        if not num_toxic or not num_clean:
            return ToxicityModel(
                (), np.zeros(0), float(np.log((num_toxic + 0.1) / (num_clean + 0.9)))
            )
        log_ratios = _select_discriminative_terms(
            examples, num_toxic, num_clean, max_terms
        )
        terms = list(log_ratios)
        features, label_table = _build_feature_matrix(
            examples, terms, ["doc_id", "toxic"]
        )
        pair_diffs = _counterfactual_differences(
            examples, terms, identity_terms, max_pairs
        )
    weights, bias = _fit_with_adam(
        features,
        label_table["toxic"].to_numpy(),
        pair_diffs,
        np.array(list(log_ratios.values())),
        fairness,
    )
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(terms[i] for i in nonzero_idx), weights[nonzero_idx], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns of every row, with a ``score`` from 0 to 1 for its full text.

    Null and empty texts get the model's minimum score. Duplicate rows are preserved, and an empty
    input returns no rows.
    """
    return map_column(
        docs,
        clean_text(),
        lambda texts: [model.scores(texts)],
        "score double",
        keep,
        limit=8 * MB,
    )
