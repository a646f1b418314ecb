"""A minimal acyclic finite-state transducer (FST) that maps words to token ids (Mihov and Maurel, 2001).

Each arc consumes a byte and emits ids. An id is emitted on the earliest arc where it is common to all words using
that arc, and states with identical arcs are merged, so words share both prefixes and suffixes. The FST is stored
as four flat arrays in one file, which is memory-mapped and shared by all workers on a machine.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix
from typing import Self

import numpy as np

from gridweek.llm.support.ragged import Ragged, lengths_to_offsets

# Terminator symbol appended to every word. Its arc emits any remaining ids.
_END_OF_WORD = 256
_ALPHABET_SIZE = 257


@dataclass(frozen=True)
class Lexicon:
    """FST stored as arcs sorted by the key ``state * 257 + symbol``. The last state is the start state."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, tuple[int, ...]]) -> Self:
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[tuple, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for symbol, group in groupby(entries, lambda entry: entry[0][depth]):
                group = list(group)
                common_prefix = (
                    group[0][1]
                    if len(group) == 1
                    else commonprefix([ids for _, ids in group])
                )
                target = (
                    0
                    if symbol == _END_OF_WORD
                    else build_state(group, depth + 1, len(common_prefix))
                )
                arcs.append((symbol, target, common_prefix[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            [((*word, _END_OF_WORD), ids) for word, ids in sorted(ids_by_word.items())],
            0,
            0,
        )
        arcs = sorted(
            (state * _ALPHABET_SIZE + arc[0], *arc[1:])
            for out_arcs, state in states.items()
            for arc in out_arcs
        )
        keys, targets = (
            np.array([arc[field] for arc in arcs], np.int64) for field in range(2)
        )
        return cls(keys, targets, Ragged.from_rows([arc[2] for arc in arcs], np.int64))

    @classmethod
    def map_file(cls, path: str) -> Self:
        """Memory-map a lexicon serialized by ``to_bytes`` instead of reading it into memory."""
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        n_arcs = data[0]
        keys, targets, offsets, ids = np.split(
            data[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        return cls(keys, targets, Ragged(ids, offsets))

    def to_bytes(self) -> bytes:
        sections = (
            [len(self.keys)],
            self.keys,
            self.targets,
            self.outputs.offsets,
            self.outputs.values,
        )
        return np.concatenate(sections).astype("<i8").tobytes()

    @property
    def n_states(self) -> int:
        return int(self.keys[-1]) // _ALPHABET_SIZE + 1 if len(self.keys) else 1

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Look up all words in one vectorized traversal. Return a mask of the known words and their token ids."""
        symbols = Ragged(
            np.insert(words.values.astype(np.int64), words.offsets[1:], _END_OF_WORD),
            lengths_to_offsets(words.lengths + 1),
        )
        path = np.zeros(len(symbols.values), np.int64)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.keys) else 0)
        positions = symbols.offsets[active]
        states = np.full(len(active), self.n_states - 1)
        while len(active):
            keys = states * _ALPHABET_SIZE + symbols.values[positions]
            path[positions] = arcs = np.minimum(
                np.searchsorted(self.keys, keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == keys
            is_last = symbols.values[positions] == _END_OF_WORD
            is_known[active[has_arc & is_last]] = True
            remaining = np.flatnonzero(has_arc & ~is_last)
            active = active[remaining]
            positions = positions[remaining] + 1
            states = self.targets[arcs[remaining]]
        paths = Ragged(path, symbols.offsets).take(np.flatnonzero(is_known))
        outputs = self.outputs.take(paths.values)
        return is_known, Ragged(outputs.values, outputs.offsets[paths.offsets])
