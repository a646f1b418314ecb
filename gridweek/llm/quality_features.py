"""Text features for the quality ranker: composition and repetition statistics, and byte and word frequencies."""

import string

import numpy as np
import pyarrow as pa

from gridweek.llm.support.ragged import Ragged, row_sums, find_run_offsets
from gridweek.llm.support.words import WordSpans

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    " \t",
    "\n",
)
_NON_ASCII = 128
_WORD_BUCKETS = 256
_SHORT_WORD_BYTES = 3
N_SUMMARY_STATS = len(_BYTE_CLASSES) + 7
N_FEATURES = N_SUMMARY_STATS + _NON_ASCII + 1 + _WORD_BUCKETS


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, computed without truncation.

    Each vector holds ``N_SUMMARY_STATS`` statistics, followed by the square roots of the relative byte and
    hashed-word frequencies. Null or empty text produces all zeros.
    """
    text_bytes = Ragged.of(texts)
    words = WordSpans.of(text_bytes)
    hashes = words.hashes()
    row_indices = hashes.owners
    n_words = np.maximum(hashes.lengths, 1)
    byte_freqs = _compute_bin_frequencies(
        text_bytes.owners,
        np.minimum(text_bytes.values, _NON_ASCII),
        _NON_ASCII + 1,
        len(text_bytes),
    )
    word_freqs = _compute_bin_frequencies(
        row_indices,
        hashes.values.view(np.int64) % _WORD_BUCKETS,
        _WORD_BUCKETS,
        len(text_bytes),
    )

    term_keys = np.sort(
        (row_indices << 32) | (hashes.values >> np.uint64(32)).view(np.int64)
    )
    run_offsets = find_run_offsets(term_keys)
    term_rows = term_keys[run_offsets[:-1]] >> 32
    term_counts = np.diff(run_offsets)
    max_repeats = np.zeros(len(text_bytes))
    np.maximum.at(max_repeats, term_rows, term_counts - 1.0)
    is_adjacent_repeat = (hashes.values[1:] == hashes.values[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    word_lengths = words.ends - words.starts
    summary_stats = [
        *(
            np.sqrt(byte_freqs[:, list(byte_class.encode())].sum(axis=1))
            for byte_class in _BYTE_CLASSES
        ),
        np.log1p(hashes.lengths),
        np.log1p(row_sums(word_lengths, words.offsets) / n_words),
        row_sums(word_lengths <= _SHORT_WORD_BYTES, words.offsets) / n_words,
        row_sums(word_lengths == 1, words.offsets) / n_words,
        np.bincount(term_rows, term_counts - 1, len(text_bytes)) / n_words,
        max_repeats / n_words,
        np.bincount(row_indices[1:][is_adjacent_repeat], minlength=len(text_bytes))
        / n_words,
    ]
    return np.column_stack(
        [*summary_stats, np.sqrt(byte_freqs), np.sqrt(word_freqs)]
    ).astype(np.float32)


def _compute_bin_frequencies(
    row_indices: np.ndarray, bins: np.ndarray, n_bins: int, n_texts: int
) -> np.ndarray:
    counts = np.bincount(
        row_indices * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
