import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridweek.llm import periodic_runs
from gridweek.llm.periodic_runs import PeriodicRuns
from gridweek.llm.queries import build_periodic_run_report
from gridweek.llm.suffix_order import find_adjacent_suffixes
from gridweek.llm.support.ragged import Ragged
from tests.llm.corpora import documents, prose, with_edge_case_texts, split_words

REPEATED_SEGMENTS = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)
)
REPETITIVE_SEQUENCES = st.lists(REPEATED_SEGMENTS, max_size=5).map(
    lambda segments: [word for segment, n in segments for word in segment * n]
)
NESTED_SEQUENCES = st.tuples(
    REPETITIVE_SEQUENCES, st.integers(1, 5), REPETITIVE_SEQUENCES
).map(lambda parts: parts[0] * parts[1] + parts[2])


def brute_force_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return every run as (start, length, period) by checking each period at each position."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1].astype(np.int32)
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            min_period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_report(words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    runs_by_length = [
        (*run, 1000 * run[1] // run[2]) for run in sorted(runs, key=lambda run: -run[1])
    ] or [(None,) * 4]
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
    return (
        len(runs),
        *runs_by_length[0],
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def detect_runs(
    sequences: list[list[int]], detector: PeriodicRuns = PeriodicRuns()
) -> list[tuple[int, int, int]]:
    return list(
        zip(
            *(
                column.tolist()
                for column in detector.find(Ragged.from_rows(sequences, np.int32))
            )
        )
    )


@settings(deadline=None, max_examples=100, database=None)
@given(st.lists(REPETITIVE_SEQUENCES, max_size=3), st.integers(1, 6))
def test_adjacent_suffixes_and_lcp_match_naive_suffix_array(sequences, min_lcp):
    expected, offset = set(), 0
    for words in sequences:
        suffix_array = sorted(range(len(words)), key=lambda start: words[start:])
        for first, second in zip(suffix_array, suffix_array[1:]):
            lcp = max(
                n
                for n in range(len(words) + 1)
                if words[first : first + n] == words[second : second + n]
            )
            expected |= (
                {(offset + first, offset + second, lcp)} if lcp >= min_lcp else set()
            )
        offset += len(words)
    assert (
        set(
            zip(*find_adjacent_suffixes(Ragged.from_rows(sequences, np.int32), min_lcp))
        )
        == expected
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(NESTED_SEQUENCES, max_size=3), st.sampled_from([(6, 4), (2, 2), (11, 3)])
)
def test_runs_match_brute_force_and_respect_text_boundaries(sequences, thresholds):
    with_offsets = zip(np.cumsum([0, *map(len, sequences)]).tolist(), sequences)
    expected = [
        (offset + start, *rest)
        for offset, words in with_offsets
        for start, *rest in brute_force_runs(words, *thresholds)
    ]
    assert detect_runs(sequences, PeriodicRuns(*thresholds)) == expected


def test_runs_match_brute_force_when_classes_span_multiple_blocks(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_POSITIONS_PER_BLOCK", 2)
    rng, fibonacci = random.Random(0), ([0], [0, 1])
    while len(fibonacci[1]) < 1500:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    for words in (fibonacci[1], rng.choices([0, 0, 0, 0, 1], k=2000)):
        assert detect_runs([words], PeriodicRuns(2, 2)) == brute_force_runs(words, 2, 2)


def test_detects_all_runs_in_very_long_texts():
    separators = random.Random(0).sample(range(1, 30_001), 30_000)
    assert detect_runs([[7] * 300_000]) == [(0, 300_000, 1)]
    assert detect_runs(
        [[word for separator in separators for word in (*[0] * 7, separator)]]
    ) == [(8 * i, 7, 1) for i in range(30_000)]


def test_report_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    passage = prose(rng, 700)
    texts = with_edge_case_texts(
        [
            "a a a a a",
            "\ta a\na  a a\x0ca ",
            "a A a A a A a",
            "x " + "ha ha ha ha ha ha ho " * 4 + "y",
            "a " * 6 + "b a " * 4 + "c " * 9,
            f"{passage} " * 4 + passage[:2000],
            f"{passage} " * 3 + passage[:2000],
            # These two words are crafted to have the same 64-bit hash.
            "responsibilities anxhiroz=%6x@8.x " * 3,
        ]
    )
    report = build_periodic_run_report(documents(spark, texts)).collect()
    assert len(report) == len(texts) + 2
    expected = {
        doc_id: reference_report(split_words(text)) for doc_id, text in texts.items()
    }
    assert {row[0]: row[1:8] for row in report if row[0] is not None} == expected


def test_collapse_keeps_first_period_and_preserves_whitespace(spark):
    texts = {1: "Menu\n" + "buy now\n" * 5 + "End.\n", 2: None}
    collapsed_df = (
        PeriodicRuns()
        .collapse(documents(spark, texts))
        .where("doc_id IS NOT NULL")
        .distinct()
    )
    assert sorted(collapsed_df.collect()) == [
        (1, "Menu\nbuy now\nEnd.\n", 12, 8, [(1, 10, 2)]),
        (2, "", 0, 0, []),
    ]


def test_report_handles_empty_table_and_blank_texts(spark):
    assert build_periodic_run_report(documents(spark, {})).count() == 0
    assert (
        build_periodic_run_report(documents(spark, {1: None, 2: " "}))
        .where("n_runs = 0")
        .count()
        == 4
    )


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two repeats"):
        PeriodicRuns(min_repeats=1)
