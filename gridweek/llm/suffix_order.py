"""Suffix arrays for a batch of sequences, and the longest common prefix (LCP) lengths of adjacent suffixes."""

import numpy as np

from gridweek.llm.support.ragged import Ragged, find_run_offsets

_COMPARISON_BATCH_SIZE = 1 << 20


def find_adjacent_suffixes(
    sequences: Ragged, min_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs of adjacent suffixes in each sequence's suffix array, and their LCP lengths.

    Symbols are non-negative integers, and a suffix is identified by its start index in ``sequences.values``. Only
    pairs with an LCP length of at least ``min_lcp`` are returned; ``min_lcp`` must be at least 1.
    """
    # End each sequence with a unique sentinel, smaller than any symbol, so no common prefix crosses a sequence boundary.
    sentinels = np.arange(len(sequences))
    symbols = np.insert(
        sequences.values.astype(np.int64) + len(sequences),
        sequences.offsets[1:],
        sentinels,
    )
    sequence_ids = np.repeat(sentinels, sequences.lengths + 1)
    suffix_array = _build_suffix_array(
        symbols, sequences.offsets[sequence_ids] + sequence_ids
    )

    first = suffix_array[:-1]
    second = suffix_array[1:]
    for offset in range(min_lcp):
        is_match = symbols[first + offset] == symbols[second + offset]
        first, second = first[is_match], second[is_match]
    position_order = np.argsort(first)
    first = first[position_order]
    second = second[position_order]

    # If pair (i, j) is followed by (i + 1, j + 1), its LCP is exactly one longer than that pair's.
    # Comparing only the last pair of each such chain bounds the work to O(n log n) (Karkkainen et al., 2009).
    pair_indices = np.arange(len(first))
    chain_offsets = find_run_offsets(first - pair_indices, second - pair_indices)
    chain_ends = chain_offsets[1:] - 1
    lcp = (
        np.repeat(
            _compute_lcp_lengths(symbols, first[chain_ends], second[chain_ends])
            + chain_ends,
            np.diff(chain_offsets),
        )
        - pair_indices
    )
    return first - sequence_ids[first], second - sequence_ids[second], lcp


def _build_suffix_array(symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007), skipping suffixes with a unique rank.

    A suffix's rank is the start index of its group of tied suffixes. Initially, each sequence is one group.
    """
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    depth = 0
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | (
            ranks[suffixes + depth] if depth else symbols[suffixes]
        )
        key_order = np.argsort(keys)
        group_offsets = find_run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        suffix_array[tied] = suffixes = suffixes[key_order]
        ranks[suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        depth = max(2 * depth, 1)
    return suffix_array


def _compute_lcp_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix pair by comparing in doubling strides until the first mismatch."""
    lcp, pending, stride = np.zeros(len(first), np.int64), np.arange(len(first)), 4
    while len(pending):
        stride = min(2 * stride, _COMPARISON_BATCH_SIZE // len(pending) + 1)
        offsets = lcp[pending, None] + np.arange(stride)
        left, right = (
            symbols.take(starts[pending, None] + offsets, mode="clip")
            for starts in (first, second)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lcp[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        pending = pending[~has_mismatch]
    return lcp
