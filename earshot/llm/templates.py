"""Template tokenization, which treats numbers, names and units as typed placeholders."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

from earshot.llm.arrays import lengths_to_offsets, window_hashes
from earshot.llm.batches import dictionary_encode_words, split_on_whitespace

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words.
NUMBER_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
    "thirteen",
    "fourteen",
    "fifteen",
    "sixteen",
    "seventeen",
    "eighteen",
    "nineteen",
    "twenty",
    "thirty",
    "forty",
    "fifty",
    "sixty",
    "seventy",
    "eighty",
    "ninety",
    "hundred",
    "thousand",
    "million",
    "billion",
    "dozen",
    "half",
)
# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
UNIT_WORDS = (
    "mm",
    "cm",
    "m",
    "km",
    "millimeter",
    "centimeter",
    "meter",
    "kilometer",
    "millimetre",
    "centimetre",
    "metre",
    "kilometre",
    "inch",
    "inches",
    "ft",
    "foot",
    "feet",
    "yard",
    "mile",
    "mg",
    "g",
    "kg",
    "milligram",
    "gram",
    "kilogram",
    "oz",
    "ounce",
    "lb",
    "pound",
    "ton",
    "tonne",
    "ml",
    "l",
    "milliliter",
    "liter",
    "millilitre",
    "litre",
    "cup",
    "pint",
    "quart",
    "gallon",
    "sec",
    "second",
    "min",
    "minute",
    "hr",
    "hour",
    "day",
    "week",
    "month",
    "year",
    "cent",
    "dollar",
    "euro",
    "yen",
    "rupee",
    "usd",
    "eur",
    "gbp",
    "percent",
    "degree",
    "celsius",
    "fahrenheit",
    "mph",
    "kph",
    "watt",
    "volt",
    "calorie",
)
# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_OPENERS = (
    "a",
    "after",
    "all",
    "an",
    "and",
    "are",
    "as",
    "at",
    "before",
    "but",
    "by",
    "calculate",
    "can",
    "compute",
    "did",
    "do",
    "does",
    "each",
    "every",
    "find",
    "for",
    "from",
    "given",
    "he",
    "her",
    "his",
    "how",
    "i",
    "if",
    "in",
    "is",
    "it",
    "let",
    "of",
    "on",
    "she",
    "so",
    "solve",
    "suppose",
    "that",
    "the",
    "their",
    "then",
    "there",
    "these",
    "they",
    "this",
    "to",
    "was",
    "we",
    "what",
    "when",
    "where",
    "which",
    "while",
    "who",
    "why",
    "with",
    "you",
)

# Matches a number, a single Han or kana character (these scripts don't separate words with
# spaces), a run of letters, or a unit symbol.
_TOKEN_PATTERN = regex.compile(
    r"\d+(?:[.,]\d+)*|[\p{Han}\p{Hiragana}\p{Katakana}]"
    r"|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+|[\p{Sc}%°]",
    regex.VERSION1,
)


class Tokens(NamedTuple):
    """Case-folded token hashes (``values``), token ``kinds`` and per-text start ``offsets``."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def readings(self, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the highest masked token kind and all window hashes for three masking levels.

        Names are detected by capitalization, so the middle level, which leaves names unmasked, is
        the one that matches a copy with different numbers and different casing.
        """
        for max_kind in (LITERAL, UNIT, NAME):
            symbols = np.where(self.is_slot(max_kind), self.kinds, self.values)
            yield max_kind, window_hashes(symbols, width) + np.uint64(
                max_kind + (width << 2)
            )

    def is_slot(self, max_kind: int) -> np.ndarray:
        return (self.kinds != LITERAL) & (self.kinds <= max_kind)

    def slot_counts(self, starts: np.ndarray, width: int, max_kind: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(self.is_slot(max_kind))
        return prefix_sums[starts + width] - prefix_sums[starts]

    def slots(self, starts: np.ndarray, width: int, max_kind: int) -> pa.ListArray:
        """Return the hashes of the tokens that placeholders replace in each window."""
        positions = starts[:, None] + np.arange(width)
        is_slot = self.is_slot(max_kind)[positions]
        values = self.values[positions[is_slot]].view(np.int64)
        return pa.ListArray.from_arrays(lengths_to_offsets(is_slot.sum(axis=1)), values)


def _classify_tokens(tokens: pa.Array, casefolded: pa.Array) -> np.ndarray:
    def is_in(words) -> np.ndarray:
        return np.asarray(pc.is_in(casefolded, value_set=pa.array(words)))

    def matches(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(tokens, pattern))

    rules = {
        NUMBER: matches(r"^\p{Nd}") | is_in(NUMBER_WORDS),
        UNIT: matches(r"^[\p{Sc}%°]")
        | is_in([*UNIT_WORDS, *[f"{unit}s" for unit in UNIT_WORDS]]),
        NAME: matches(r"^\p{Lu}\p{Ll}") & ~is_in(SENTENCE_OPENERS),
    }
    return np.select(list(rules.values()), list(rules), LITERAL).astype(np.uint8)


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts with NFKC normalization, ignoring punctuation and whitespace."""
    words = split_on_whitespace(texts)
    tokens_per_word = (
        _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word), concurrent=False)
        for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    tokens = dictionary_encode_words(
        pa.array(tokens_per_word, pa.list_(pa.string()), size=len(words.vocabulary))
    )
    casefolded = [
        token.casefold() for token in tokens.vocabulary.to_numpy(zero_copy_only=False)
    ]
    hashes = np.fromiter(map(xxh3_64_intdigest, map(str.encode, casefolded)), np.uint64)
    kinds = _classify_tokens(tokens.vocabulary, pa.array(casefolded, pa.string()))
    codes, offsets = words.expand(tokens.codes, tokens.offsets)
    return Tokens(hashes[codes], kinds[codes], offsets)
