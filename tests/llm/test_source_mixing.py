import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from gridweek.llm.source_mixing import (
    compute_capped_weights,
    mix_sources,
    schedule_fragments,
    schedule_sources,
)
from tests.llm.corpora import collect_by_id, documents, with_edge_case_texts

# With these weights, sorting by deadline alone would put the dominant source several blocks ahead of its target share.
WEIGHTS = {"hot": 11, None: 3, "b": 2, "c": 1, "d": 1, "e": 1, "f": 1}
SIZES = {"hot": 300, None: 20, "b": 30, "c": 4, "d": 9, "e": 9, "f": 9, "unwanted": 3}
SOURCES = dict(enumerate(Counter(SIZES).elements()))
# Each text plus its separator fills exactly one 10-byte block.
TEXTS = dict.fromkeys(SOURCES, "nine long")


def table(spark, weights: dict):
    return spark.createDataFrame(
        [(name, float(w)) for name, w in weights.items()],
        "source string, weight double",
    )


def make_single_block_documents(spark, sizes: dict):
    sources = dict(enumerate(Counter(sizes).elements()))
    return documents(spark, dict.fromkeys(sources, "nine long"), sources)


def reference_schedule(sizes: dict, weights: dict) -> dict:
    """Compute the release, deadline, slot and ``in_mix`` for each (source, block) using exact fractions."""
    weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    periods = {name: sum(weights.values()) / weight for name, weight in weights.items()}
    mix_end = min(sizes[name] * period for name, period in periods.items())
    pending = sorted(
        (math.ceil((block + 1) * period), name, block, math.floor(block * period))
        for name, period in periods.items()
        for block in range(sizes[name])
    )
    slot, scheduled = -1, {}
    while pending:
        slot = max(slot + 1, min(job[-1] for job in pending))
        deadline, name, block, release = pending.pop(
            next(n for n, job in enumerate(pending) if job[-1] <= slot)
        )
        scheduled[name, block] = (
            release,
            deadline,
            slot,
            block * periods[name] < mix_end,
        )
    return scheduled


def index_by_block(rows: list) -> dict:
    return {
        (row.source, row.block): (row.release, row.deadline, row.slot, row.in_mix)
        for row in rows
    }


@pytest.fixture(scope="module")
def schedule(spark) -> list:
    weights = table(spark, WEIGHTS | {"absent": 5, "unwanted": float("nan")})
    return schedule_sources(
        documents(spark, TEXTS, SOURCES), weights, block_bytes=10, resolution=20
    ).collect()


def test_every_prefix_is_within_one_block_of_target_shares(schedule):
    mix = sorted((row for row in schedule if row.in_mix), key=lambda row: row.slot)
    block_counts = Counter()
    assert [row.slot for row in mix] == list(range(len(mix)))
    for length, row in enumerate(mix, start=1):
        block_counts[row.source] += 1
        assert all(
            abs(20 * block_counts[name] - length * weight) < 20
            for name, weight in WEIGHTS.items()
        )
    assert block_counts["c"] == SIZES["c"] and len(mix) == 80


def test_every_prefix_is_within_byte_bound_for_skewed_document_sizes(spark):
    rng = random.Random(5)
    sources = dict(enumerate(rng.choices(list(WEIGHTS), list(WEIGHTS.values()), k=600)))
    texts = {doc_id: "é" * int(rng.lognormvariate(3, 1.5)) for doc_id in sources}
    fragments = schedule_fragments(
        documents(spark, texts, sources), table(spark, WEIGHTS), block_bytes=100
    ).collect()

    for doc_id, text in texts.items():
        starts, ends = zip(
            *sorted(
                (fragment.start, fragment.end)
                for fragment in fragments
                if fragment.doc_id == doc_id
            )
        )
        assert (*starts, 2 * len(text) + 1) == (0, *ends)
    first_exhausted_slot = min(
        max(fragment.slot for fragment in fragments if fragment.source == name)
        for name in WEIGHTS
    )
    fragment_bytes = Counter()
    doc_bytes = Counter()
    max_doc_size = max(fragment.size for fragment in fragments)
    assert first_exhausted_slot > 200 and max_doc_size > 2000
    for slot in range(first_exhausted_slot):
        for fragment in (fragment for fragment in fragments if fragment.slot == slot):
            fragment_bytes[fragment.source] += fragment.end - fragment.start
            doc_bytes[fragment.source] += fragment.size * (fragment.start == 0)
        assert all(
            abs(fragment_bytes[name] - fragment_bytes.total() * weight / 20) < 100
            for name, weight in WEIGHTS.items()
        )
        assert all(
            0 <= doc_bytes[name] - fragment_bytes[name] < max_doc_size
            for name in WEIGHTS
        )


def test_released_blocks_are_scheduled_earliest_deadline_first(schedule):
    scheduled = [row for row in schedule if row.source != "unwanted"]
    for row in scheduled:
        weight = WEIGHTS[row.source]
        assert (row.release, row.deadline) == (
            row.block * 20 // weight,
            -(-(row.block + 1) * 20 // weight),
        )
        assert row.release <= row.slot < row.deadline
        assert row.deadline == min(
            other.deadline
            for other in scheduled
            if other.release <= row.slot <= other.slot
        )


def test_schedule_has_one_row_per_document(schedule):
    assert sorted(row.doc_id for row in schedule) == list(SOURCES)
    assert {(row.slot, row.in_mix) for row in schedule if row.source == "unwanted"} == {
        (None, False)
    }


def test_mix_returns_rows_in_slot_order(spark, schedule):
    docs = documents(spark, TEXTS, SOURCES).repartition(5)
    mix = mix_sources(docs, table(spark, WEIGHTS), block_bytes=10, resolution=20)
    assert mix.columns == docs.columns
    expected_order = sorted((row.slot, row.doc_id) for row in schedule if row.in_mix)
    assert [row.doc_id for row in mix.collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_dominant_source_is_capped_and_tiny_sources_do_not_truncate_mix(spark):
    texts = with_edge_case_texts(["a" * 9999] * 900)
    sources = {
        doc_id: f"s{n % 10}" if n < 300 else "hot" for n, doc_id in enumerate(texts)
    }
    sources |= {
        doc_id: f"tiny {text}" for doc_id, text in texts.items() if len(text or "") < 20
    }
    docs = documents(spark, texts, sources)
    actual = collect_by_id(
        schedule_sources(docs, compute_capped_weights(docs)), "in_mix", "size"
    )
    assert {sources[doc_id] for doc_id in texts if not actual[doc_id][0]} == {"hot"}
    cap_bytes = 0.1 * sum(size for _, size in actual.values())
    hot_bytes = sum(
        size
        for doc_id, (in_mix, size) in actual.items()
        if in_mix and sources[doc_id] == "hot"
    )
    assert cap_bytes - 50_000 < hot_bytes < cap_bytes + 350_000


def test_long_tail_of_uncapped_sources_keeps_every_document(spark):
    sizes = {f"large {n}": 70 for n in range(10)} | {
        f"small {n}": 15 for n in range(20)
    }
    docs = make_single_block_documents(spark, sizes)
    mix = mix_sources(
        docs, compute_capped_weights(docs), block_bytes=10, resolution=100
    )
    assert Counter(row.source for row in mix.collect()) == sizes


@pytest.mark.parametrize("resolution", [7, 10_000])
def test_skewed_weights_match_reference_schedule(spark, resolution):
    rng = random.Random(3)
    sizes = {"hot": 500} | {f"s{n}": rng.randint(1, 60) for n in range(25)}
    weights = {name: size * rng.uniform(0.07, 0.1) for name, size in sizes.items()}
    rows = schedule_sources(
        make_single_block_documents(spark, sizes), table(spark, weights), 10, resolution
    ).collect()
    assert index_by_block(rows) == reference_schedule(sizes, weights)


def test_large_low_weight_source_does_not_starve_other_low_weight_sources(spark):
    sizes = {"main": 200, "bulk": 300} | {f"small {n}": 2 for n in range(5)}
    weights = dict.fromkeys(sizes, 1) | {"main": 94}
    rows = schedule_sources(
        make_single_block_documents(spark, sizes),
        table(spark, weights),
        10,
        resolution=20,
    ).collect()
    assert Counter(row.source for row in rows if row.in_mix) == {
        name: 2 * w for name, w in weights.items()
    }
    assert all(row.target_share == weights[row.source] / 100 for row in rows)
    assert index_by_block(rows) == reference_schedule(sizes, weights)


def test_deadlines_are_per_source_at_high_source_cardinality(spark):
    names = [f"s{n:05}" for n in range(12_000)]
    docs = make_single_block_documents(spark, dict.fromkeys(names, 2))
    assert index_by_block(
        schedule_sources(docs, compute_capped_weights(docs), block_bytes=10).collect()
    ) == {
        (name, block): (block * 12_000, (block + 1) * 12_000, block * 12_000 + n, True)
        for n, name in enumerate(names)
        for block in range(2)
    }


def test_near_zero_weight_source_contributes_only_first_block(spark):
    docs = make_single_block_documents(spark, {"a": 3, "b": 3})
    weights = table(spark, {"a": 1e30, "b": 1e-30})
    assert [
        row.source for row in mix_sources(docs, weights, block_bytes=10).collect()
    ] == ["a", "a", "a", "b"]


def test_empty_table(spark):
    docs = documents(spark, {})
    assert mix_sources(docs, compute_capped_weights(docs)).collect() == []
