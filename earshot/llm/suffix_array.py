"""Suffix array construction by Lyndon grouping, and repeated substring detection.

See Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (2016).
"""

from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earshot.llm.arrays import find_equal_runs, lengths_to_offsets, concat_ranges


def _lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Sort the suffixes into groups by their longest Lyndon prefix.

    Returns each suffix's group and previous smaller suffix, and each group's first slot in the
    suffix array. Suffixes are initially grouped by first symbol, and groups are processed in
    descending order. Processing a group appends its prefix to those of its members' previous
    smaller suffixes, which then move to a new group directly above their old one.
    """
    alphabet_size = max(symbols) + 1
    group_ids = list(symbols)
    members = [[] for _ in range(alphabet_size)]
    for suffix, symbol in enumerate(symbols):
        members[symbol].append(suffix)
    prev_group = list(range(-1, alphabet_size - 1))
    next_group = list(range(1, alphabet_size + 1))
    first_slot = [0] * alphabet_size
    prev_smaller = [None] * len(symbols)
    current_group = alphabet_size - 1
    num_unassigned = len(symbols)
    while current_group >= 0:
        extension_counts = {}
        for suffix in members[current_group]:
            if group_ids[suffix] == current_group:
                candidate = suffix - 1
                while candidate >= 0 and prev_smaller[candidate] is not None:
                    candidate = prev_smaller[candidate]
                prev_smaller[suffix] = candidate
                extension_counts[candidate] = extension_counts.get(candidate, 0) + 1
                num_unassigned -= 1
        first_slot[current_group], members[current_group] = num_unassigned, None
        extension_counts.pop(-1, None)
        suffixes_to_move = {}
        for suffix, count in extension_counts.items():
            suffixes_to_move.setdefault((count, group_ids[suffix]), []).append(suffix)
        for (_, old_group), suffixes in sorted(suffixes_to_move.items(), reverse=True):
            new_group = len(members)
            members.append(suffixes)
            first_slot.append(0)
            prev_group.append(old_group)
            next_group.append(next_group[old_group])
            prev_group[next_group[old_group]] = new_group
            next_group[old_group] = new_group
            for suffix in suffixes:
                group_ids[suffix] = new_group
        current_group = prev_group[current_group]
    return group_ids, prev_smaller, first_slot


def build_suffix_array(symbols: list[int]) -> list[int]:
    """Return the start positions of all suffixes in lexicographic order.

    Symbols must be small non-negative integers. Within a group, suffixes are ordered by the suffix
    that follows their Lyndon prefix. That suffix is smaller and has already been placed, so a
    single ascending scan is enough, with no symbol renaming or recursion.
    """
    if not symbols:
        return []
    group_ids, prev_smaller, next_slot = _lyndon_groups(symbols)
    suffix_array = [0] * len(symbols)
    is_placed = bytearray(len(symbols))
    for successor in chain([len(symbols)], suffix_array):
        suffix = successor - 1
        while suffix >= 0 and not is_placed[suffix]:
            suffix_array[next_slot[group_ids[suffix]]] = suffix
            next_slot[group_ids[suffix]] += 1
            is_placed[suffix] = 1
            suffix = prev_smaller[suffix]
    return suffix_array


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View each row of a byte matrix as a sortable fixed-width byte string."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _encode_symbols(
    data: np.ndarray, offsets: np.ndarray, phases: np.ndarray, width: int
) -> tuple:
    """Encode the texts as ``width``-byte symbols, terminating each text with a unique sentinel.

    Returns the symbols, along with each symbol's text index and position in ``data``.
    """
    counts = np.maximum(np.diff(offsets) - phases, 0) // width + 1
    text_indices = np.repeat(np.arange(len(counts)), counts)
    positions = (offsets[:-1] + phases)[text_indices] + width * concat_ranges(0, counts)
    is_full_block = np.ones(len(text_indices), bool)
    is_full_block[lengths_to_offsets(counts)[1:] - 1] = False
    blocks = _as_byte_strings(
        sliding_window_view(data, width)[positions[is_full_block]]
    )
    symbols = text_indices.copy()
    symbols[is_full_block] = len(counts) + np.unique(blocks, return_inverse=True)[1]
    return symbols, text_indices, positions


def _repeated_run_mask(weights: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that belong to a run with a total weight greater than one."""
    return np.repeat(
        np.diff(lengths_to_offsets(weights)[lengths_to_offsets(run_lengths)]) > 1,
        run_lengths,
    )


def mark_repeated_starts(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    copy_counts: np.ndarray,
    length: int,
    width: int,
) -> np.ndarray:
    """Return a mask of the positions in ``data`` where a repeated ``length``-byte substring starts.

    ``data`` holds concatenated texts delimited by ``offsets``, and ``copy_counts`` gives the number
    of copies each text represents. Texts are encoded as ``width``-byte symbols aligned to their
    anchor; equal substrings must have the same alignment. Each substring then consists of a core
    of whole symbols plus a few edge bytes on either side. Equal cores are adjacent in the suffix
    array, and their edge bytes are compared directly.
    """
    core_symbols = (length - width + 1) // width
    edge_bytes = length - core_symbols * width
    symbols, text_indices, positions = _encode_symbols(
        data, offsets, anchors % width, width
    )
    suffix_array = np.array(build_suffix_array(symbols.tolist()))
    padded = np.concatenate([symbols, np.full(core_symbols, -1)])
    _, run_lengths = find_equal_runs(
        *[
            padded[suffix_array + depth].astype(np.int32)
            for depth in range(core_symbols)
        ]
    )
    has_repeated_core = _repeated_run_mask(
        copy_counts[text_indices[suffix_array]], run_lengths
    )
    interval_ids = np.repeat(np.arange(len(run_lengths), dtype=">u4"), run_lengths)[
        has_repeated_core
    ]
    text_indices = text_indices[suffix_array[has_repeated_core]]
    positions = positions[suffix_array[has_repeated_core]]

    repeated_mask = np.zeros(len(data), bool)
    for prefix_bytes in range(width):
        starts = positions - prefix_bytes
        in_bounds = (starts >= offsets[text_indices]) & (
            starts + length <= offsets[text_indices + 1]
        )
        starts = starts[in_bounds]
        key_parts = [
            interval_ids[in_bounds].view(np.uint8).reshape(-1, 4),
            sliding_window_view(data, prefix_bytes)[starts],
            sliding_window_view(data, edge_bytes - prefix_bytes)[
                positions[in_bounds] + core_symbols * width
            ],
        ]
        keys = _as_byte_strings(np.hstack(key_parts))
        order = np.argsort(keys, kind="stable")
        is_repeated = _repeated_run_mask(
            copy_counts[text_indices[in_bounds][order]], find_equal_runs(keys[order])[1]
        )
        repeated_mask[starts[order[is_repeated]]] = True
    return repeated_mask
