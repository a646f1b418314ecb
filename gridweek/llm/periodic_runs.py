"""Find and collapse periodic runs (tandem repeats) in text, such as those from broken templates or looping generators.

Two suffixes that start ``q`` words apart and have a longest common prefix (LCP) of at least ``q`` words lie in a
repeat with period ``q``. They are found as in Kruskal's algorithm: suffixes that are adjacent in suffix order are
merged by descending LCP, and each disjoint set keeps its positions sorted. When a union at a given LCP makes two
positions adjacent, they share exactly that many words, and no suffix between them shares as many. So if their
distance is at most the LCP, it is the smallest period of a right-maximal repeat. The repeats that are also
left-maximal are the runs.
"""

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridweek.llm.suffix_order import find_adjacent_suffixes
from gridweek.llm.support.ragged import Ragged, covered, map_chunks, row_sums
from gridweek.llm.support.words import WordSpans

_FIELDS = """doc_id long, text binary, n_words long, n_dropped long,
    runs array<struct<start: long, length: long, period: long>>"""
_POSITIONS_PER_BLOCK = 512
_UNIONS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class PeriodicRuns:
    """Detects runs: periodic word sequences that cannot be extended either way with the same smallest period.

    A run is reported if it has at least ``min_words`` words and repeats its period at least ``min_repeats``
    times. Words are compared byte by byte, never by hash.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_words < 2:
            raise ValueError(f"A run needs at least two words and two repeats: {self}")

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, the collapsed ``text``, ``n_words``, ``n_dropped`` and ``runs``.

        Each run has a ``start``, ``length`` and ``period``, measured in input words. Runs are sorted by start and
        then period, and may overlap or nest. A word and its trailing whitespace are removed if the word lies in
        any run beyond that run's first period. No shuffle is required.

        Null or empty text has no runs and yields an empty string. Long texts are processed in full, in near-linear
        time in the word count. Rows with null or duplicate ids are processed like any other. Other columns are
        ignored, and empty input returns no rows.
        """
        collapsed = map_chunks(
            docs.select("doc_id", "text"), self._collapse_chunk, _FIELDS
        )
        return collapsed.withColumn("text", collapsed["text"].cast("string"))

    def find(self, sequences: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start in ``sequences.values``, length and period, sorted by start and then period."""
        extra_repeats = self.min_repeats - 1
        adjacent_suffixes = find_adjacent_suffixes(
            sequences, math.ceil(self.min_words * extra_repeats / self.min_repeats)
        )
        sequence_starts = set(sequences.offsets.tolist())
        symbols = memoryview(sequences.values)
        runs = [
            (start, period, lcp + period)
            for start, period, lcp in _iter_run_seeds(
                *adjacent_suffixes, periods_in_common=extra_repeats
            )
            if lcp + period >= self.min_words
            and (
                start in sequence_starts
                or symbols[start - 1] != symbols[start + period - 1]
            )
        ]
        starts, periods, lengths = np.array(sorted(runs), np.int64).reshape(-1, 3).T
        return starts, lengths, periods

    def _collapse_chunk(self, chunk: pa.RecordBatch) -> tuple:
        words = WordSpans.of(Ragged.of(chunk["text"]))
        starts, lengths, periods = self.find(words.coded()[0])
        drop_mask = covered(starts + periods, starts + lengths, len(words.starts))
        starts_by_text = Ragged(starts, np.searchsorted(starts, words.offsets))
        fields = {
            "start": starts - words.offsets[starts_by_text.owners],
            "length": lengths,
            "period": periods,
        }
        runs = Ragged(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
            starts_by_text.offsets,
        ).to_lists()
        n_words = np.diff(words.offsets)
        n_dropped = row_sums(drop_mask, words.offsets)
        return (
            chunk["doc_id"],
            words.without(drop_mask).to_binary(),
            n_words,
            n_dropped,
            runs,
        )


def _iter_run_seeds(
    first: np.ndarray, second: np.ndarray, lcps: np.ndarray, periods_in_common: int
) -> Iterator[tuple[int, int, int]]:
    """Merge suffix pairs by descending LCP, yielding (start, distance, LCP) for nearby positions that become adjacent."""
    union_find = _SuffixUnionFind(int(np.max([first, second], initial=0)) + 1)
    unions = np.column_stack([first, second, lcps])[np.argsort(-lcps)]
    batches = (
        unions[offset : offset + _UNIONS_AT_ONCE].tolist()
        for offset in range(0, len(unions), _UNIONS_AT_ONCE)
    )
    for position_a, position_b, lcp in chain.from_iterable(batches):
        for left, right in union_find.unite(position_a, position_b):
            if (right - left) * periods_in_common <= lcp:
                yield left, right - left, lcp


class _SuffixUnionFind:
    """Union-find over suffix positions. Each set stores its positions in sorted blocks to keep insertions cheap."""

    def __init__(self, n_positions: int):
        self._parents = memoryview(np.arange(n_positions))
        self._sizes = memoryview(np.ones(n_positions, np.int64))
        self._blocks: dict[int, list[list[int]]] = {}

    def unite(self, position_a: int, position_b: int) -> list[tuple[int, int]]:
        """Merge the smaller set into the larger and return the cross-set position pairs that become adjacent.

        A later insertion may still separate a pair, but not one whose distance is at most its LCP: any suffix
        that starts inside a repeat with the same words has already been merged with the start of that repeat.
        """
        small_root = self._root(position_a)
        large_root = self._root(position_b)
        if self._sizes[small_root] > self._sizes[large_root]:
            small_root, large_root = large_root, small_root
        self._parents[small_root] = large_root
        self._sizes[large_root] += self._sizes[small_root]

        blocks = self._blocks.setdefault(large_root, [[large_root]])
        adjacent_pairs = []
        last_inserted = None
        for source_block in reversed(
            self._blocks.pop(small_root, None) or [[small_root]]
        ):
            for position in reversed(source_block):
                predecessor, successor = _insert_sorted(blocks, position)
                if predecessor is not None:
                    adjacent_pairs.append((predecessor, position))
                if successor is not None and successor != last_inserted:
                    adjacent_pairs.append((position, successor))
                last_inserted = position
        return adjacent_pairs

    def _root(self, position: int) -> int:
        parents = self._parents
        while (parent := parents[position]) != position:
            parents[position] = position = parents[parent]
        return position


def _insert_sorted(
    blocks: list[list[int]], position: int
) -> tuple[int | None, int | None]:
    """Insert a position into a sorted set and return its predecessor and successor."""
    next_block_index = bisect(blocks, [position], 1)
    block = blocks[next_block_index - 1]
    index = bisect(block, position)
    predecessor = block[index - 1] if index else None
    successor = (
        block[index]
        if index < len(block)
        else blocks[next_block_index][0] if next_block_index < len(blocks) else None
    )
    block.insert(index, position)
    if len(block) == 2 * _POSITIONS_PER_BLOCK:
        blocks[next_block_index - 1 : next_block_index] = (
            block[:_POSITIONS_PER_BLOCK],
            block[_POSITIONS_PER_BLOCK:],
        )
    return predecessor, successor
