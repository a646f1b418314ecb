import random
from collections import Counter

import numpy as np
import pytest

from gridweek.llm.count_min import CountMinSketch
from gridweek.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    with_edge_case_texts,
    split_words,
)


def brute_force_dedup(texts: dict, width: int) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        expected[doc_id] = (
            [word for i, word in enumerate(words) if i not in removed],
            len(words),
            len(removed),
        )
        seen.update(windows)
    return expected


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    sketch = CountMinSketch(depth=2, width=60_000)
    partitions = [
        rng.integers(0, 50_000, 2500).astype(np.uint64) * np.uint64(1 << 40)
        for _ in range(4)
    ]
    counts = Counter(np.concatenate(partitions).tolist())
    sketches = [sketch.sketch(keys) for keys in partitions]
    input_rows, (saturated_counters,) = sketch.merge(np.hstack(sketches))
    partition_ids = np.repeat(range(4), [counters.size for counters, _ in sketches])[
        input_rows
    ]
    for partition_id, keys in enumerate(partitions):
        saturated = saturated_counters[partition_ids == partition_id]
        duplicates = {i for i, key in enumerate(keys.tolist()) if counts[key] > 1}
        candidates = set(sketch.reaching_limit(keys, saturated).tolist())
        assert duplicates <= candidates and len(candidates - duplicates) < 0.05 * len(
            keys
        )


@pytest.mark.parametrize(
    "max_block_bytes", [100_000, 4_000], ids=["large blocks", "small blocks"]
)
@pytest.mark.parametrize(("width", "counters_per_byte"), [(13, 1.0), (3, 1e-5)])
def test_matches_brute_force_regardless_of_sketch_size(
    spark, width, counters_per_byte, max_block_bytes
):
    rng = random.Random(1)
    passages = [prose(rng, length) for length in (12, 13, 14, 60, 200)]
    texts = [
        f"{prose(rng, n % 20)}\n{rng.choice(passages)} {prose(rng, n % 3)}"
        for n in range(150)
    ]
    texts += [apply_random_edits(rng, passages[-1], 4) for _ in range(10)]
    texts = with_edge_case_texts(
        [*texts, "la " * 40, "la " * 13, "la " * 12, f"{prose(rng, 20)} " * 2]
    )
    deduped_df = remove_repeated_passages(
        documents(spark, texts), width, 2, counters_per_byte, max_block_bytes
    )
    actual = collect_by_id(deduped_df, "text", "n_words", "n_removed")
    assert {
        doc_id: (split_words(text), *counts)
        for doc_id, (text, *counts) in actual.items()
    } == brute_force_dedup(texts, width)
    assert all(
        text == (texts[doc_id] or "")
        for doc_id, (text, _, n_removed) in actual.items()
        if not n_removed
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ({}, {}),
        ({1: None, 2: ""}, {1: ("",), 2: ("",)}),
        ({1: "a b", 2: " x\n\na\tb  y\nz a b"}, {1: ("a b",), 2: (" x\n\ny\nz ",)}),
    ],
    ids=["empty table", "no words", "layout stays"],
)
def test_small_tables(spark, texts, expected):
    assert (
        collect_by_id(
            remove_repeated_passages(documents(spark, texts), window_words=2), "text"
        )
        == expected
    )


def test_preserves_invalid_utf8_bytes(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "concat('a b ', string(x'FF'), id) AS text"
    )
    deduped_df = remove_repeated_passages(docs, window_words=2).selectExpr(
        "doc_id", "binary(text) AS left"
    )
    assert collect_by_id(deduped_df, "left") == {0: (b"a b \xff0",), 1: (b"\xff1",)}
