"""Detect PII with validated regex patterns, supplemented by a conditional random field (CRF) over word shapes."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from gridweek.llm.crf import PackedSequences, Crf
from gridweek.llm.pii_patterns import (
    PII_KINDS,
    extract_digits,
    is_card,
    is_octet,
    find_pattern_spans,
)
from gridweek.llm.support.frames import sanitize_texts
from gridweek.llm.support.ragged import Ragged, map_chunks, lengths_to_offsets, row_sums
from gridweek.llm.support.words import WordSpans

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)

# Letters are masked up front; digits are kept because the checksum and range features need their values.
_LETTER_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase).encode() + bytes(range(128, 256)),
    b"X" * 26 + b"x" * 154,
)
_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "")
_FEATURES_PER_SHAPE = 10
# Words at or beyond this position in a span share one label.
_MAX_SPAN_POSITION = 7


def extract_shape_features(shape: str) -> list[str]:
    """Return the features of a word whose letters have already been masked as ``x`` and ``X``."""
    stripped = shape.strip(string.punctuation)
    prefix, _, suffix = shape.partition(stripped) if stripped else (shape, "", "")
    short_shape = re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "d", stripped))
    numbers = re.findall("[0-9]+", stripped)
    symbol_counts = sorted(Counter(re.sub("[0-9xX]+", "", stripped)).items())
    return [
        "word",
        f"outline {short_shape}",
        f"numbers {short_shape.lower()} {[len(number) for number in numbers]} {stripped.startswith('0')}",
        f"octets {short_shape.lower()} {all(map(is_octet, numbers))}",
        f"digits {min(len(extract_digits(stripped)), 20)} {'x' in short_shape.lower()}",
        f"checksum {is_card(stripped) and 'x' not in short_shape.lower()}",
        f"marks {[(symbol, min(count, 4)) for symbol, count in symbol_counts]}",
        f"at {'@' in stripped} {'.' in stripped.partition('@')[2]}",
        f"edges {prefix[-1:]} {suffix[:1]} {min(len(stripped), 5) if prefix else ''}",
        (
            f"short {stripped[:1].lower()} {len(stripped)} {suffix[:1] if stripped.isalpha() else ''}"
            if len(stripped) <= 4
            else "long"
        ),
    ]


@dataclass(frozen=True)
class PiiTagger:
    """Tags each word in a line with one of ``labels``, a (kind, position in span) pair. The first label is non-PII.

    With a single continuation label, the Viterbi path could stay inside a span across out-of-distribution text.
    """

    labels: tuple[tuple[str, int], ...]
    features: dict[str, int]
    crf: Crf

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 5000,
        penalty: float = 0.3,
        max_steps: int = 300,
    ) -> Self:
        """Train on short examples: a ``text`` and its ``spans`` of ``kind``, ``start`` and ``end`` in code points.

        At most ``max_examples`` rows are used, sampled by hash. A null text or span list is treated as empty, and
        spans with a null field are ignored. If there are no spans, the tagger finds only pattern matches.
        """
        valid_spans = F.filter(
            "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
        )
        examples = labelled_df.where(length("text") > 0).select(
            "text", valid_spans.alias("spans")
        )
        rows = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
        labels = {("", 0): 0}
        lines = _Lines(
            Ragged.of(pa.array([row.text for row in rows] or [""], pa.string()))
        )
        feature_names = sorted(
            {name for shape in lines.shapes for name in extract_shape_features(shape)}
        )
        features = {
            name: feature_id for feature_id, name in enumerate(feature_names, start=1)
        }

        targets = np.zeros(len(lines.tokens.values), np.int64)
        for row_index, row in enumerate(rows):
            starts, ends = lines.word_bounds(row_index)
            for span in row.spans or ():
                overlapping_words = lines.words.offsets[row_index] + np.flatnonzero(
                    (starts < span.end) & (ends > span.start)
                )
                for position, word_index in enumerate(overlapping_words):
                    targets[word_index] = labels.setdefault(
                        (span.kind, min(position, _MAX_SPAN_POSITION)), len(labels)
                    )
        return cls(
            tuple(labels),
            features,
            Crf.fit(lines.chains(features), targets, len(labels), penalty, max_steps),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id`` and its PII ``spans`` in code points, sorted by start and then kind.

        All pattern matches are kept and flagged ``by_pattern``. Predicted spans are trimmed of surrounding
        punctuation and added unless pattern matches already cover them. Null or empty text has no spans, and
        long texts are processed in full. Other columns are ignored, and empty input returns no rows.
        """
        return map_chunks(
            sanitize_texts(docs),
            lambda chunk: (chunk["doc_id"], self.spans(chunk["text"])),
            f"doc_id long, spans {SPANS_SCHEMA}",
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id`` and its ``text`` with each PII span replaced by ``<KIND>``.

        Null text stays null, and long texts are processed in full. Other columns are ignored, and empty input
        returns no rows.
        """

        def redact_chunk(chunk: pa.RecordBatch) -> tuple:
            return chunk["doc_id"], list(
                map(_redact_spans, chunk["text"].to_pylist(), self.spans(chunk["text"]))
            )

        return map_chunks(
            sanitize_texts(docs), redact_chunk, "doc_id long, text string"
        )

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return the PII spans of each text in a batch."""
        text_bytes = Ragged.of(texts)
        predicted_spans = defaultdict(list)
        for row, span in self._tagged(_Lines(text_bytes)):
            predicted_spans[row].append(span)
        # Every pattern requires a digit or an at sign, so skip decoding texts with neither and no predicted spans.
        may_match = row_sums(
            (text_bytes.values - np.uint8(ord("0")) < 10)
            | (text_bytes.values == ord("@")),
            text_bytes.offsets,
        )
        return [
            (
                _merge_spans(texts[row].as_py(), predicted_spans[row])
                if may_match[row] or row in predicted_spans
                else []
            )
            for row in range(len(texts))
        ]

    def _tagged(self, lines: "_Lines") -> Iterator[tuple[int, tuple[str, int, int]]]:
        """Yield ``(row, (kind, start, end))`` for each span the model predicts."""
        path = self.crf.decode(lines.chains(self.features))
        kind_names, kind_ids = np.unique(
            [kind for kind, _ in self.labels], return_inverse=True
        )
        kind_ids = kind_ids[path]
        has_inside_label = np.array([position > 0 for _, position in self.labels])[path]
        continues_span = np.append(
            has_inside_label & (kind_ids == np.roll(kind_ids, 1)), False
        )
        continues_span[lines.tokens.offsets] = False
        first_words = np.flatnonzero((kind_ids > 0) & ~continues_span[:-1])
        last_words = np.flatnonzero((kind_ids > 0) & ~continues_span[1:])
        word_offsets = lines.words.offsets
        span_offsets = np.searchsorted(first_words, word_offsets)
        for row in np.flatnonzero(np.diff(span_offsets)).tolist():
            starts, ends = lines.word_bounds(row)
            for first, last in zip(
                first_words[span_offsets[row] : span_offsets[row + 1]],
                last_words[span_offsets[row] : span_offsets[row + 1]],
            ):
                bounds = int(starts[first - word_offsets[row]]), int(
                    ends[last - word_offsets[row]]
                )
                yield row, (str(kind_names[kind_ids[first]]), *bounds)


class _Lines:
    """The lines of a batch of texts as sequences of word shapes. Features are extracted once per distinct shape."""

    def __init__(self, texts: Ragged):
        self.words = words = WordSpans.of(texts)
        masked = np.frombuffer(
            texts.values.tobytes().translate(_LETTER_SHAPES), np.uint8
        )
        words_and_gaps = Ragged(
            masked, np.append(np.column_stack([words.starts, words.ends]), len(masked))
        )
        shapes = (
            words_and_gaps.to_binary()
            .take(2 * np.arange(len(words.starts)))
            .dictionary_encode()
        )
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(texts.values == ord("\n"))
        )
        self.shapes = [shape.decode() for shape in shapes.dictionary.to_pylist()]
        self.tokens = Ragged(
            shapes.indices.to_numpy(), np.union1d(line_starts, words.offsets)
        )

    def chains(self, features: dict[str, int]) -> PackedSequences:
        feature_ids = [
            [features.get(name, 0) for name in extract_shape_features(shape)]
            for shape in self.shapes
        ]
        return PackedSequences(
            self.tokens,
            np.array(feature_ids, np.int64).reshape(-1, _FEATURES_PER_SHAPE),
        )

    def word_bounds(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the words in one text, in code points."""
        texts = self.words.texts
        word_slice = slice(*self.words.offsets[row : row + 2])
        byte_to_code_point = lengths_to_offsets(texts.row(row) & 0xC0 != 0x80)
        return tuple(
            byte_to_code_point[bounds[word_slice] - texts.offsets[row]]
            for bounds in (self.words.starts, self.words.ends)
        )


def _merge_spans(
    text: str, predicted_spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    is_unmatched = np.ones(len(text), bool)
    for _, start, end, _ in spans:
        is_unmatched[start:end] = False
    for kind, start, end in predicted_spans:
        value = text[start:end].rstrip(string.punctuation)
        end = start + len(value)
        start = end - len(
            value.lstrip(
                _LEADING_PUNCTUATION if ")" in value else _LEADING_PUNCTUATION + "("
            )
        )
        if is_unmatched[start:end].any():
            spans.append((kind, start, end, False))
    return sorted(
        spans,
        key=lambda span: (span[1], (*PII_KINDS, span[0]).index(span[0]), not span[3]),
    )


def _redact_spans(
    text: str | None, spans: list[tuple[str, int, int, bool]]
) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if spans else text
