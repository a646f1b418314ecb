"""Remove passages that already occur in an earlier document, using a count-min sketch as a prefilter.

1. Each block of documents builds a sketch of its word windows, and the sketches are merged by counter range.
2. Only the candidate windows that the merged sketch estimates as repeated are grouped exactly, by 128-bit
   fingerprint, to find the first document of each. The sketch never underestimates, so there are no false negatives.
3. Each block removes the words covered by windows that first occur in another document.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridweek.llm.count_min import CountMinSketch
from gridweek.llm.support.blocks import MAX_BLOCK_BYTES, DocumentBlocks
from gridweek.llm.support.frames import deduplicate_by_id
from gridweek.llm.support.ragged import Ragged, covered, row_sums, find_run_offsets
from gridweek.llm.support.words import WordSpans, hash_windows, get_window_starts


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    sketch_depth: int = 2,
    counters_per_byte: float = 1.0,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for each document.

    A word and its trailing whitespace are removed if the word is in a window of ``window_words`` words that also
    occurs in a document with a smaller id. Windows are matched on the original input, and repeats within a single
    document are kept. Each sketch row has ``counters_per_byte`` counters per byte of the corpus; a smaller
    sketch sends more candidates to the exact pass but never changes the result.

    Text shorter than one window is unchanged, null text becomes empty, and long text is not truncated.
    Rows with a null id are dropped, and ids are deduplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    blocks = DocumentBlocks.of(deduplicate_by_id(docs), max_block_bytes)
    sketch = CountMinSketch(
        sketch_depth, math.ceil(blocks.text_bytes * counters_per_byte)
    )
    kernels = _SubstringDedupKernels(window_words, sketch)
    counters = blocks.ask(kernels.sketch_windows, n_keys=sketch.depth * sketch.width)
    saturated_counters = blocks.answer(counters, sketch.merge, n_columns=1)
    candidates = blocks.ask_again(
        saturated_counters, kernels.suspect_windows, n_keys=2**64
    )
    duplicates = blocks.answer(candidates, _find_first_occurrences, n_columns=2)
    cleaned = blocks.finish(
        duplicates,
        kernels.cut,
        "doc_id long, text binary, n_words long, n_removed long",
    )
    return cleaned.withColumn("text", cleaned["text"].cast("string"))


class _WordWindows:
    """The sliding word windows of a block, indexed in document id order."""

    def __init__(self, docs: pa.Table, width: int):
        self.words = WordSpans.of(Ragged.of(docs["text"]))
        self.starts = get_window_starts(self.words.offsets, width)
        self._ids = docs["doc_id"].to_numpy().astype(np.int64)
        self._width = width

    @property
    def doc_ids(self) -> np.ndarray:
        return np.repeat(self._ids, self.starts.lengths)

    def fingerprints(self, seed: int) -> np.ndarray:
        return hash_windows(
            self.words.hashes(seed=seed).values, self.starts.values, self._width
        )


@dataclass(frozen=True)
class _SubstringDedupKernels:
    width: int
    sketch: CountMinSketch

    def sketch_windows(self, _block: int, docs: pa.Table) -> np.ndarray:
        return self.sketch.sketch(_WordWindows(docs, self.width).fingerprints(0))

    def suspect_windows(
        self, _block: int, docs: pa.Table, saturated_counters: np.ndarray
    ) -> np.ndarray:
        """Return the fingerprint, first document id and tag of each distinct candidate window.

        The tag packs the window index with a bit that is set if a later document in the block also has the window.
        """
        windows = _WordWindows(docs, self.width)
        high = windows.fingerprints(0)
        low = windows.fingerprints(1)
        ids = windows.doc_ids.view(np.uint64)
        candidates, group_offsets = _group_by_fingerprint(
            self.sketch.reaching_limit(high, saturated_counters[0]), high, low
        )
        first = candidates[group_offsets[:-1]]
        last = candidates[group_offsets[1:] - 1]
        tags = (2 * first + (ids[first] != ids[last])).astype(np.uint64)
        return np.stack([high[first], low[first], ids[first], tags])

    def cut(self, _block: int, docs: pa.Table, duplicates: np.ndarray) -> tuple:
        windows = _WordWindows(docs, self.width)
        high = windows.fingerprints(0)
        low = windows.fingerprints(1)
        ids = windows.doc_ids
        window_indices, first_ids = duplicates.view(np.int64)
        min_doc_ids = ids.copy()
        min_doc_ids[window_indices] = first_ids
        candidates, group_offsets = _group_by_fingerprint(
            np.flatnonzero(_approx_isin(high, high[window_indices])), high, low
        )
        min_doc_ids = np.repeat(
            np.minimum.reduceat(min_doc_ids[candidates], group_offsets[:-1]),
            np.diff(group_offsets),
        )
        starts = windows.starts.values[candidates[ids[candidates] > min_doc_ids]]
        words = windows.words
        is_removed = covered(starts, starts + self.width, len(words.starts))
        cleaned_text = words.without(is_removed).to_binary()
        return (
            docs["doc_id"],
            cleaned_text,
            np.diff(words.offsets),
            row_sums(is_removed, words.offsets),
        )


def _find_first_occurrences(suspects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select the candidates whose block has a duplicate to remove, with their window indices and first document ids."""
    high, low, ids, tags = suspects
    order, group_offsets = _group_by_fingerprint(np.arange(len(high)), high, low)
    first_ids = np.empty_like(ids)
    first_ids[order] = np.repeat(
        np.minimum.reduceat(ids.view(np.int64)[order], group_offsets[:-1]),
        np.diff(group_offsets),
    )
    window_indices, repeated_in_block = np.divmod(tags, np.uint64(2))
    duplicate_indices = np.flatnonzero((first_ids != ids) | (repeated_in_block == 1))
    return duplicate_indices, np.stack(
        [window_indices[duplicate_indices], first_ids[duplicate_indices]]
    )


def _group_by_fingerprint(
    positions: np.ndarray, high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort positions by fingerprint and return them with the group offsets."""
    sorted_positions = positions[np.lexsort((low[positions], high[positions]))]
    return sorted_positions, find_run_offsets(
        high[sorted_positions], low[sorted_positions]
    )


def _approx_isin(hashes: np.ndarray, target_hashes: np.ndarray) -> np.ndarray:
    """Test membership with no false negatives and about 1 in 16 false positives, to avoid sorting most non-matches."""
    bitmap = np.zeros(16 * len(target_hashes) + 1, bool)
    bitmap[target_hashes % np.uint64(len(bitmap))] = True
    return bitmap[hashes % np.uint64(len(bitmap))]
