"""Quantized DOM node features for the gradient-boosted tree model."""

import numpy as np

from earshot.llm.arrays import find_equal_runs, lengths_to_offsets, concat_ranges
from earshot.llm.html.boosting import NUM_BINS
from earshot.llm.html.dom import NODE_FLAGS, DomForest


def _log_scale(values: np.ndarray) -> np.ndarray:
    return 2 * np.log2(1 + values)


def _quantize_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.ceil((NUM_BINS - 1) * numerator / np.maximum(denominator, 1))


def _density_features(
    forest: DomForest, chars: np.ndarray, link_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute text length, text density and link density features for each subtree."""
    text_runs = forest.subtree_sums(forest.chars > 0)
    root = forest.roots[forest.page]
    return [
        forest.chars > 0,
        _log_scale(chars),
        _log_scale(text_runs),
        _log_scale(chars / np.maximum(text_runs, 1)),
        _log_scale(chars / np.maximum(forest.subtree_sums(forest.tags), 1)),
        _quantize_ratio(link_chars, chars),
        _quantize_ratio(chars - link_chars, (chars - link_chars)[root]),
    ]


def _position_features(forest: DomForest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute features for each node's position in its page and relative to the page's titles."""
    root = forest.roots[forest.page]
    chars_before = lengths_to_offsets(forest.chars)
    is_title = forest.marks & NODE_FLAGS["title"] > 0
    titles_before = lengths_to_offsets(is_title)
    is_untitled = forest.subtree_sums(is_title) == 0
    untitled_ends = np.bincount(
        forest.end[is_untitled], minlength=len(is_untitled) + 1
    )[:-1]
    return [
        forest.depth,
        _log_scale(chars_before[:-1] - chars_before[root]),
        _log_scale(chars_before[forest.end[root]] - chars_before[forest.end]),
        _quantize_ratio(chars_before[:-1] - chars_before[root], chars[root]),
        titles_before[:-1] - titles_before[root],
        titles_before[forest.end[root]] - titles_before[forest.end],
        np.cumsum(is_untitled - untitled_ends) * ~is_untitled[root],
    ]


def _sibling_features(
    forest: DomForest, chars: np.ndarray, link_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute features that compare each node with its parent, grandparent and siblings."""
    parent = np.where(forest.parent < 0, np.arange(len(chars)), forest.parent)
    group_key = np.where(forest.parent < 0, -1 - forest.page, forest.parent)
    order = np.argsort(group_key, kind="stable")
    _, sizes = find_equal_runs(group_key[order])
    rank = np.argsort(order)
    sibling_index = concat_ranges(0, sizes)[rank]
    group_size = np.repeat(sizes, sizes)[rank]
    prev_sibling = np.roll(order, 1)[rank]
    next_sibling = np.roll(order, -1)[rank]
    has_prev = sibling_index > 0
    has_next = sibling_index < group_size - 1
    page_chars = chars[forest.roots[forest.page]]
    return [
        _log_scale(sibling_index),
        _log_scale(group_size - 1 - sibling_index),
        _quantize_ratio(chars, chars[parent]),
        _quantize_ratio(chars[parent], page_chars),
        _quantize_ratio(chars[parent[parent]], page_chars),
        _quantize_ratio(link_chars, chars)[parent],
        _quantize_ratio(link_chars, chars)[parent[parent]],
        _log_scale(group_size)[parent],
        _log_scale(chars)[prev_sibling] * has_prev,
        _log_scale(chars)[next_sibling] * has_next,
        _quantize_ratio(link_chars, chars)[prev_sibling] * has_prev,
        _quantize_ratio(link_chars, chars)[next_sibling] * has_next,
    ]


def _tokens(forest: DomForest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute an indicator and a text coverage ratio for each tag type and attribute cue."""
    root = forest.roots[forest.page]
    features = []
    for name, bit in NODE_FLAGS.items():
        flagged_chars = forest.subtree_sums(forest.chars * (forest.inherited & bit > 0))
        features += [forest.marks & bit > 0, _quantize_ratio(flagged_chars, chars)]
        if name in ("article", "main", "content_cue"):
            features.append(_quantize_ratio(flagged_chars, chars)[root])
    return features


def node_features(forest: DomForest) -> np.ndarray:
    """Return a (feature, node) matrix. Each page's features are independent of other pages."""
    chars = forest.subtree_sums(forest.chars)
    link_chars = forest.subtree_sums(forest.link_chars)
    features = [
        *_density_features(forest, chars, link_chars),
        *_position_features(forest, chars),
        *_sibling_features(forest, chars, link_chars),
        *_tokens(forest, chars),
    ]
    return np.array(
        [np.minimum(feature, NUM_BINS - 1).astype(np.uint8) for feature in features]
    )
