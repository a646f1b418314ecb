import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridweek.llm import strassen
from gridweek.llm.hard_negatives import HardNegativeMiner
from gridweek.llm.queries import mine_hard_negative_triples
from gridweek.llm.score_heaps import ScoreHeaps, merge_heaps
from tests.llm.corpora import COLLIDING_COLUMN_NAMES

SMALL_TILE_MINER = HardNegativeMiner(tile_rows=40, slice_values=4000, slices_per_task=3)
MARGIN_MINER = replace(SMALL_TILE_MINER, n_positives=2, highest_share=Fraction(9, 10))


def table(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, label, vector) rows, adding a duplicate and a null-ID copy of the first row, if any."""
    rows = [*rows, *rows[:1], *((None, *row[1:]) for row in rows[:1])]
    schema = pa.schema(
        {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in (*COLLIDING_COLUMN_NAMES, "slice", "rank", "positives")
        )
    )


def brute_force_triples(
    rows: list[tuple],
    anchor_stride: int,
    miner: HardNegativeMiner = HardNegativeMiner(),
) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(Fraction(x) * miner.scale) for x in vector])
        for vec_id, label, vector in rows
        if label is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in valid_rows
            if vec_id != anchor_id
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for positive_score, positive_id, _ in [
            entry for entry in scored if entry[2] == anchor_label
        ][: miner.n_positives]:
            low, high = (
                miner.lowest_share * positive_score,
                miner.highest_share * positive_score,
            )
            negatives = [
                (score, vec_id)
                for score, vec_id, label in scored
                if label != anchor_label and low <= score <= high
            ]
            for rank, (score, vec_id) in enumerate(negatives[: miner.n_negatives], 1):
                triples.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sorted(triples)


def mine_triples(
    spark,
    rows: list[tuple],
    anchor_stride: int,
    miner: HardNegativeMiner = HardNegativeMiner(),
) -> list[tuple]:
    return sorted(
        map(
            tuple,
            miner.mine(
                table(spark, rows), col("vec_id") % anchor_stride == 0
            ).collect(),
        )
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.tuples(*[st.integers(0, 21)] * 4), st.integers(2, 8), st.sampled_from([9, 2**62])
)
def test_strassen_matches_matmul_for_any_shape_including_overflow(
    dims, leaf_size, limit
):
    rng = np.random.default_rng(dims)
    left = rng.integers(-limit, limit, dims[:2])
    right = rng.integers(-limit, limit, dims[2:])
    inner_dim = min(dims[1], dims[3])
    for dtype in (np.int64, object):
        expected = (
            left[:, :inner_dim].astype(dtype) @ right[:, :inner_dim].astype(dtype).T
        )
        assert np.array_equal(
            strassen.inner_products(left.astype(dtype), right, leaf_size), expected
        )


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    leaf_flags = []
    original_multiply = strassen._multiply
    monkeypatch.setattr(
        strassen,
        "_multiply",
        lambda a, b, depth: leaf_flags.append(depth == 0)
        or original_multiply(a, b, depth),
    )
    assert (
        strassen.inner_products(
            np.ones((99, 101), np.int64), np.ones((130, 101), np.int64)
        ).dtype
        == np.int64
    )
    assert sum(leaf_flags) == 7 * 7


def test_merge_heaps_returns_global_top_k(spark):
    scores = [10**30, 10**30, -(10**30), -9, -10, -11, 0, 9, 10, 11, 11, 11]
    ids, entries = np.arange(len(scores)), []
    for partition_ids in (ids[::2], ids[1::2]):
        heaps = ScoreHeaps(4, [(-math.inf, math.inf), (-math.inf, 0), (10, 9)])
        for batch_ids in np.array_split(partition_ids, 2)[::-1]:
            heaps.offer(
                np.arange(3),
                np.array([scores] * 3, object)[:, batch_ids],
                batch_ids,
                np.ones((3, 1), bool),
            )
        entries += [
            (heap, str(score), vec_id) for heap, score, vec_id in heaps.entries()
        ]
    merged_df = merge_heaps(
        spark.createDataFrame(entries, "heap long, score string, vec_id long"),
        ["heap"],
        4,
    )
    assert [row.vec_id for row in merged_df.orderBy("heap", "rank").collect()] == [
        0,
        1,
        9,
        10,
        6,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("miner", [HardNegativeMiner(), SMALL_TILE_MINER, MARGIN_MINER])
def test_triples_match_brute_force_regardless_of_partitioning(spark, miner):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-2, 3, (600, 70)) / 256).tolist()
    labels = np.where(rng.random(600) < 1 / 3, 0, rng.integers(0, 40, 600)).tolist()
    rows = [(i - 100, labels[i], vectors[i if i % 3 else 0]) for i in range(600)]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 70,
        [0.5],
        [0.01] * 5000,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-1e-9] * 70,
    ]
    rows += [(1000 + 5 * i, 0, vector) for i, vector in enumerate(edge_case_vectors)]
    rows += [
        (2000, None, vectors[0]),
        (2005, 99, vectors[1]),
        (2**63 - 1, 1, vectors[0]),
        (-(2**63), 2, vectors[0]),
    ]
    expected = brute_force_triples(rows, 5, miner)
    assert (
        len(expected) > 200 * miner.n_positives
        and mine_triples(spark, rows, 5, miner) == expected
    )


def test_score_range_is_inclusive_and_empty_for_positives_scoring_below_zero(spark):
    candidates = {
        1: (0, 100),
        2: (1, 101),
        3: (1, 100),
        4: (1, 80),
        5: (1, 79),
        6: (0, -10),
        7: (1, -9),
        8: (1, -10),
    }
    rows = [
        (100, 0, [1 / 256]),
        *(
            (vec_id, label, [score / 256])
            for vec_id, (label, score) in candidates.items()
        ),
    ]
    triples_df = mine_hard_negative_triples(table(spark, rows))
    assert sorted(triples_df.collect()) == [
        (100, 1, 1, 3, 100, 100),
        (100, 1, 2, 4, 100, 80),
    ]
    assert [dtype for _, dtype in triples_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_large_components_are_scored_exactly(spark):
    rows = [
        (0, 0, [3e9, 1, 0]),
        (1, 0, [1, 0, 1e308]),
        (2, 1, [0.9, 1 / 256, -3e38]),
        (3, 0, [3e38]),
        (4, 1, [-1e30]),
    ]
    expected = brute_force_triples(rows, 100)
    assert len(expected) == 1 and mine_triples(spark, rows, 100) == expected
    assert mine_triples(spark, rows, 100, HardNegativeMiner(n_positives=1)) == []


def test_raises_when_returned_score_overflows_int64(spark):
    with pytest.raises(PySparkException, match="does not fit a long"):
        mine_triples(spark, [(0, 0, [1e20]), (1, 0, [1e20]), (2, 1, [1e20])], 100)


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, [1.0]), (2, 0, [1.0])], [(0, 0, [1.0]), (1, 1, [1.0])]]
)
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert mine_triples(spark, rows, 100) == []
