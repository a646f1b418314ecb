"""Vectorized tokenization and hashing of words and word windows. Words are separated by ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length, regexp_replace

from gridweek.llm.support.ragged import (
    Ragged,
    covered,
    lengths_to_offsets,
    ranges,
    row_sums,
)

# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit load.
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def single_spaced(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into one space. Null becomes an empty string."""
    # The pattern skips single spaces, by far the most common run, to avoid needless replacements.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def stored_size(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes plus one for a separator, so that even a null text has a nonzero size."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of the words in ``texts``. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> Self:
        is_word_byte = _is_non_whitespace(texts.values)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[:-1] != is_word_byte[1:]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self, seed: int = 0) -> Ragged:
        """Return a 64-bit hash of every word, one row per text. Different seeds give independent hashes."""
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_lane(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = end - start
            return mix(
                mix(remaining + (seed << 32))
                ^ (uint64_view[start] & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)])
            )

        hashes = hash_lane(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_lanes = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_lanes)
        np.add.at(
            hashes,
            word_indices,
            hash_lane(
                self.starts[word_indices] + 8 * ranges(1, n_extra_lanes),
                self.ends[word_indices],
            ),
        )
        return Ragged(mix(hashes), self.offsets)

    def coded(self) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words, returning each text's word ids and the vocabulary. Unlike hashes, ids never collide."""
        words = Ragged(
            self.texts.values[_is_non_whitespace(self.texts.values)],
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = words.to_binary().dictionary_encode()
        return Ragged(encoded.indices.to_numpy(), self.offsets), encoded.dictionary

    def without(self, word_mask: np.ndarray) -> Ragged:
        """Return the texts without the words flagged in ``word_mask`` and their trailing whitespace."""
        texts = self.texts
        text_ends = np.repeat(texts.offsets[1:], np.diff(self.offsets))
        ends = np.minimum(np.append(self.starts, len(texts.values))[1:], text_ends)
        byte_mask = covered(self.starts[word_mask], ends[word_mask], len(texts.values))
        lengths = texts.lengths - row_sums(
            (ends - self.starts) * word_mask, self.offsets
        )
        return Ragged(texts.values[~byte_mask], lengths_to_offsets(lengths))


def get_window_starts(offsets: np.ndarray, width: int) -> Ragged:
    """Return the index of the first word of every sliding window of ``width`` words that fits within one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return Ragged(ranges(offsets[:-1], counts), lengths_to_offsets(counts))


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of the window of ``width`` words at each start."""
    rolling_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += word_hashes[position : position + len(rolling_hashes)]
    return mix(rolling_hashes[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ascii_lower(texts: Ragged) -> Ragged:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + (is_upper.view(np.uint8) << 5), texts.offsets)


def _is_non_whitespace(text_bytes: np.ndarray) -> np.ndarray:
    return (text_bytes != 0x20) & (text_bytes - np.uint8(0x09) > 0x04)
