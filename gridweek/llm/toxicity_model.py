"""End-to-end toxicity model: maps a batch of raw texts to one logit per overlapping window.

Each word is represented by its word embedding, if it is in the training vocabulary, and by its character n-gram
embeddings, which also cover inflected, misspelled and out-of-vocabulary words. The n-gram embeddings are
max-pooled, so suffixes do not dilute an informative stem.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridweek.llm.gru import BiGru
from gridweek.llm.support.ragged import Ragged, lengths_to_offsets, ranges
from gridweek.llm.support.words import WordSpans, ascii_lower

_NGRAM_BYTES = (3, 5)
# Inflection mostly changes suffixes, so prefixes are also extracted at the other lengths that fit in 64 bits.
_STEM_BYTES = (4, 6, 7, 8)
_WINDOW_BATCH_SIZE = 256
# Matrix multiplication rounds a partial last block of columns differently. Padding batches to a multiple of this
# size gives identical texts identical scores.
_LANES = 64

# Punctuation separates words, except for symbols that are used as letter substitutes.
_SEPARATOR_BYTES = bytes(set(string.punctuation.encode()) - set(b"$*@"))
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES)), np.uint8
)


def tokenize_normalized(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Tokenize texts after lowercasing ASCII and replacing punctuation with spaces. Byte offsets are preserved."""
    lowered = ascii_lower(Ragged.of(texts))
    return WordSpans.of(
        Ragged(_PUNCTUATION_TO_SPACE.take(lowered.values), lowered.offsets)
    )


def extract_char_ngrams(tokens: pa.Array) -> Ragged:
    """Return the prefixes and sliding byte n-grams of each token, padded with a space on both sides.

    Each n-gram's bytes are packed into an integer rather than hashed, so there are no hash collisions.
    """
    space, empty = (pa.scalar(text, tokens.type) for text in (b" ", b""))
    delimited = Ragged.of(pc.binary_join_element_wise(space, tokens, space, empty))
    padded = np.concatenate([delimited.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def pack_ngrams(
        starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...]
    ) -> np.ndarray:
        packed = uint64_view[starts]
        remaining = (ends - starts).astype(np.uint64)
        return np.column_stack(
            [packed << 64 - 8 * np.minimum(remaining, size) for size in sizes]
        ).reshape(-1)

    token_starts = delimited.offsets[:-1]
    ends = delimited.offsets[1:]
    counts = delimited.lengths - 2
    sliding_ngrams = pack_ngrams(
        ranges(token_starts, counts), np.repeat(ends, counts), _NGRAM_BYTES
    )
    prefix_positions = np.repeat(
        lengths_to_offsets(len(_NGRAM_BYTES) * counts)[:-1], len(_STEM_BYTES)
    )
    ngrams = np.insert(
        sliding_ngrams, prefix_positions, pack_ngrams(token_starts, ends, _STEM_BYTES)
    )
    return Ragged(
        ngrams, lengths_to_offsets(len(_NGRAM_BYTES) * counts + len(_STEM_BYTES))
    )


@dataclass(frozen=True)
class Windows:
    """Sliding word windows, stored as start and length. Text ``i`` has windows ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, texts: Ragged, width: int, stride: int) -> Self:
        """Build windows ``stride`` words apart, aligning the last to the text's end. Texts without words get none."""
        max_starts = np.maximum(texts.lengths - width, 0)
        counts = np.where(texts.lengths > 0, -(-max_starts // stride) + 1, 0)
        relative_starts = np.minimum(
            stride * ranges(0, counts), np.repeat(max_starts, counts)
        )
        lengths = np.repeat(np.minimum(texts.lengths, width), counts)
        return cls(
            np.repeat(texts.offsets[:-1], counts) + relative_starts,
            lengths,
            lengths_to_offsets(counts),
        )

    def words(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given windows' word indices, shaped (step, window), and a mask that is false for padding."""
        steps = np.arange(self.lengths[window_indices].max())[:, None]
        mask = steps < self.lengths[window_indices]
        return self.starts[window_indices] + steps * mask, mask

    def highest(self, logits: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has any. Ties go to the first."""
        counts = np.diff(self.offsets)
        return np.lexsort((-logits, np.repeat(np.arange(len(counts)), counts)))[
            self.offsets[:-1][counts > 0]
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """The learned parameters. The last row of each embedding table is the out-of-vocabulary embedding."""

    window_words: int
    stride_words: int
    vocabulary: pa.Array
    word_vectors: np.ndarray
    ngram_vocabulary: pa.Array
    ngram_vectors: np.ndarray
    network: BiGru

    def word_rows(self, tokens: pa.Array) -> np.ndarray:
        return _lookup_vocabulary_indices(self.vocabulary, tokens)

    def ngram_rows(self, tokens: pa.Array) -> Ragged:
        ngrams = extract_char_ngrams(tokens)
        return Ragged(
            _lookup_vocabulary_indices(self.ngram_vocabulary, pa.array(ngrams.values)),
            ngrams.offsets,
        )

    def embedded(self, word_rows: np.ndarray, ngram_rows: Ragged) -> np.ndarray:
        """Concatenate each distinct word's embedding with its max-pooled n-gram embeddings."""
        rows = ngram_rows.values
        starts = ngram_rows.offsets[:-1]
        pooled = (
            np.maximum.reduceat(component.take(rows), starts)
            for component in self.ngram_vectors.T
        )
        return np.column_stack([self.word_vectors[word_rows], *pooled])

    def windows(self, texts: Ragged) -> Windows:
        return Windows.over(texts, self.window_words, self.stride_words)

    def window_logits(
        self, windows: Windows, token_ids: np.ndarray, embeddings: np.ndarray
    ) -> np.ndarray:
        """Score every window over ``token_ids``, which index into ``embeddings``. Windows are batched by length."""
        logits = np.empty(len(windows.starts), np.float32)
        length_order = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(length_order), _WINDOW_BATCH_SIZE):
            batch = length_order[start : start + _WINDOW_BATCH_SIZE]
            batch = np.pad(batch, (0, -len(batch) % _LANES), mode="edge")
            word_indices, mask = windows.words(batch)
            logits[batch] = self.network.logits(
                embeddings.take(token_ids[word_indices], axis=0).mT, mask
            )
        return logits

    def worst_windows(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, ...]:
        """Return each text's maximum logit, that window's start and end byte offsets, and the window count."""
        words = tokenize_normalized(texts)
        token_ids, unique_tokens = words.coded()
        windows = self.windows(token_ids)
        counts = np.diff(windows.offsets)
        max_logits, (starts, ends) = np.full(len(token_ids), -np.inf), np.zeros(
            (2, len(token_ids)), np.int64
        )
        if len(unique_tokens):
            embeddings = self.embedded(
                self.word_rows(unique_tokens), self.ngram_rows(unique_tokens)
            )
            logits = self.window_logits(windows, token_ids.values, embeddings)
            worst = windows.highest(logits)
            scored = np.flatnonzero(counts)
            max_logits[scored] = logits[worst]
            starts[scored] = (
                words.starts[windows.starts[worst]] - words.texts.offsets[scored]
            )
            ends[scored] = (
                words.ends[windows.starts[worst] + windows.lengths[worst] - 1]
                - words.texts.offsets[scored]
            )
        return max_logits, starts, ends, counts


def _lookup_vocabulary_indices(vocabulary: pa.Array, entries: pa.Array) -> np.ndarray:
    return (
        pc.index_in(entries, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.intp)
    )
