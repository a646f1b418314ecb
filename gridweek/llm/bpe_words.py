r"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE merges operate on.

A word is either a special token or, between special tokens, a match of
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Whether a word starts at a byte
depends only on a few surrounding characters, so all word boundaries can be found with array operations.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from gridweek.llm.support.ragged import Ragged

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(
    texts: Ragged, special_tokens: Collection[bytes]
) -> tuple[Ragged, np.ndarray]:
    """Return the flattened words of all texts and each text's offset into them."""
    data = texts.values
    special_spans = _find_special_token_spans(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans] = True
    classes = _classify_bytes(data)
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run. If it is an ASCII space, it prefixes the word.
    is_space = classes == _SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1])
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    starts = np.flatnonzero(is_start)
    return Ragged(data, starts), np.searchsorted(starts, texts.offsets)


def _find_special_token_spans(
    texts: Ragged, special_tokens: Collection[bytes]
) -> np.ndarray:
    content, spans = texts.values.tobytes(), []
    if any(token in content for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in zip(texts.offsets, texts.offsets[1:]):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    ascii_table = bytes(_classify_code_points(range(128))) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii_idx] = np.repeat(
        np.array(_classify_code_points(unique_points), np.uint8)[inverse], byte_lengths
    )
    return classes


def _classify_code_points(code_points) -> list[int]:
    """Classify code points by probing the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return [
        next(
            (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            ),
            _SPACE,
        )
        for code_point in code_points
    ]
