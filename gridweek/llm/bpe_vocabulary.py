"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file and apply its merges exactly, in rank order."""

import heapq
import json
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np

from gridweek.llm.support.ragged import Ragged, lengths_to_offsets, find_run_offsets

_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging is quadratic in word length, so longer words are merged individually with a heap.
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token bytes by id, ids of single bytes and special tokens, and merges sorted by pair."""

    spellings: Ragged
    byte_ids: np.ndarray
    specials: dict[bytes, int]
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a local tokenizer file. Raise ``ValueError`` for unsupported settings that would change the ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        token_bytes |= {token_id: text for text, token_id in special_tokens.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [(vocab[left] << 32) | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            Ragged.from_rows(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 1)
                ],
                np.uint8,
            ),
            np.array([vocab[char] for char in alphabet], np.int64),
            special_tokens,
            np.sort(pairs),
            np.argsort(pairs).astype(np.int32),
            np.array([vocab[left + right] for left, right in merges], np.int32),
        )

    def merge(self, words: Ragged) -> Ragged:
        """Encode the bytes of each non-empty word to ids by repeatedly merging the leftmost lowest-rank pair."""
        is_long = words.lengths > _LONG_WORD_BYTES
        short_idx = np.flatnonzero(~is_long)
        long_idx = np.flatnonzero(is_long)
        ranks = (
            dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
            if len(long_idx)
            else {}
        )
        heap_merged = Ragged.from_rows(
            [self._merge_with_heap(words.row(idx), ranks) for idx in long_idx], np.int64
        )
        merged = Ragged.stacked(self._merge_in_step(words.take(short_idx)), heap_merged)
        return merged.take(
            np.argsort(np.concatenate([short_idx, long_idx]), kind="stable")
        )

    def _merge_in_step(self, words: Ragged) -> Ragged:
        """Merge all words in a vectorized loop. Each iteration applies one merge per word and drops finished words."""
        ids = self.byte_ids[words.values]
        word_idx = words.owners
        ranks = self._ranks_at(np.arange(len(ids)), ids, word_idx)
        finished_ids = [ids[:0]]
        finished_word_idx = [word_idx[:0]]
        while len(ids):
            offsets = find_run_offsets(word_idx)
            best_merge = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_merge >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(offsets))
            finished_ids.append(ids[~is_active])
            finished_word_idx.append(word_idx[~is_active])

            left = best_merge[can_merge] & 0xFFFFFFFF
            ids[left] = self.merged_ids[ranks[left]]
            ranks[left] = ranks[left - 1] = -1
            is_active[left + 1] = False
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            word_idx = word_idx[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(stale_idx, ids, word_idx)
        ids = np.concatenate(finished_ids)
        word_idx = np.concatenate(finished_word_idx)
        return Ragged(
            ids[np.argsort(word_idx, kind="stable")],
            lengths_to_offsets(np.bincount(word_idx, minlength=len(words))),
        )

    def _ranks_at(
        self, left: np.ndarray, ids: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(ids) - 1)
        pairs = (ids[left] << 32) | ids[right]
        pair_idx = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        is_merge = (
            (self.pairs[pair_idx] == pairs)
            & (word_idx[left] == word_idx[right])
            & (left < right)
        )
        return np.where(is_merge, self.pair_ranks[pair_idx], _NO_MERGE).astype(np.int64)

    def _merge_with_heap(self, word: np.ndarray, ranks: dict[int, int]) -> list[int]:
        ids = [*self.byte_ids[word].tolist(), -1]
        next_idx = list(range(1, len(ids) + 1))
        prev_idx = list(range(-1, len(ids) - 1))

        def get_rank(left: int) -> int | None:
            return (
                None
                if ids[left] < 0
                else ranks.get((ids[left] << 32) | ids[next_idx[left]])
            )

        heap = sorted(
            (rank, left)
            for left in range(len(word))
            if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_idx[left]
                ids[left], ids[right] = int(self.merged_ids[rank]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for changed_idx in (prev_idx[left], left):
                    if (rank := get_rank(changed_idx)) is not None:
                        heapq.heappush(heap, (rank, changed_idx))
        return [token_id for token_id in ids if token_id >= 0]


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table: visible characters map to themselves, the rest to code points from 256."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model.get("type") == "BPE" and is_byte_level and not any(unsupported_options)
