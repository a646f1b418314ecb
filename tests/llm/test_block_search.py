import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from gridweek.llm.block_search import (
    BlockIndex,
    SegmentSearch,
    quantize_embedding,
    search_top_k,
)


def embeddings(spark, rows: list):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "0 AS segment", "0 AS rank").withColumn(
        "vector", quantize_embedding("embedding", scale=2)
    )


def brute_force_top_k(rows: list, k: int) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = {
        vec_id: [math.floor(2 * x) for x in values] for vec_id, values in valid_rows
    }
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 10 == 0):
        candidate_ids = vectors.keys() - {query_id}
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return results


def make_random_rows() -> list:
    rng = random.Random(6)
    rows = [
        (vec_id, [rng.uniform(-1.5, 1.5) for _ in range(4)])
        for vec_id in range(-50, 300)
    ]
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [],
        [9.0],
        [0.0] * 4,
        [1.0] * 2000,
    ]
    return [*rows, *zip(range(1000, 2000, 10), edge_cases), rows[0], (None, [9.0] * 4)]


@pytest.mark.parametrize(
    "rows", [make_random_rows(), [(0, [1.0]), (1, [-1.0])], [(1, [1.0])], []], ids=len
)
def test_search_matches_brute_force(spark, rows):
    vectors_df = embeddings(spark, rows)
    result_df = search_top_k(
        vectors_df,
        vectors_df.where("vec_id % 10 = 0"),
        k=7,
        block_rows=4,
        segment_rows=50,
        batch_rows=20,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, 7)


@pytest.mark.parametrize(
    "vectors",
    [
        [[3e9, 0.0], [1.0, 0.0], [0.5, 1.0]],
        [[1.0, 0.0, 3e38], [2.0, -3e38], [-1e30], [1.5, 1e300], [1.0]],
    ],
    ids=["large query", "large candidates"],
)
def test_search_handles_vectors_with_large_components(spark, vectors):
    rows = list(enumerate(vectors))
    result_df = search_top_k(
        embeddings(spark, rows), embeddings(spark, rows[:1]), k=2, segment_rows=2
    )
    assert (
        sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, 2)
        and result_df.count() == 2
    )


def test_raises_when_returned_score_overflows_int64(spark):
    vectors_df = embeddings(spark, [(0, [1e20]), (1, [1e20])])
    with pytest.raises(PySparkException, match="does not fit a long"):
        search_top_k(vectors_df, vectors_df).collect()


def test_pruned_segments_are_not_read():
    rng, segments_read = np.random.default_rng(0), []
    vectors = np.repeat(rng.integers(-100, 100, (50, 32)), 64, axis=0) + rng.integers(
        -5, 5, (3200, 32)
    )
    table = pa.table({"vec_id": np.arange(3200), "vector": list(vectors)})
    query_ids = [70, 1000, 3199]
    search = SegmentSearch(
        lambda segment: segments_read.append(segment) or table.slice(64 * segment, 64),
        k=10,
        block_rows=8,
    )
    summaries = pa.table(
        search.summaries(pa.array(range(50))),
        ["segment", "first_id", "highest", "lowest"],
    )

    segments_read.clear()
    hits = search.best_hits(table.take(query_ids), summaries, summaries)

    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(3), query_ids] = -(10**9)
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert {(q, vec_id) for q, _, vec_id in hits} == {
        (q, vec_id) for q, ids in zip(query_ids, top_ids) for vec_id in ids
    }
    assert set(segments_read) == {query_id // 64 for query_id in query_ids}


def test_most_blocks_are_pruned_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (50, 16)), 64, axis=0) + rng.integers(
        -5, 5, (3200, 16)
    )
    query_ids = np.arange(0, 3200, 100)
    ids, _, n_scored_blocks = BlockIndex.build(np.arange(3200), vectors, 32).search(
        query_ids, vectors[query_ids], 10
    )
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(32), query_ids] = -(10**9)
    assert np.array_equal(ids, np.argsort(-scores, axis=1, kind="stable")[:, :10])
    assert n_scored_blocks < 0.1 * 32 * 100


def test_min_score_prunes_blocks_but_keeps_ties():
    index = BlockIndex.build(np.arange(64), np.arange(64)[:, None], 8)
    query = (np.array([-1]), np.array([[1]]))
    ids, scores, n_scored_blocks = index.search(*query, 20, floors=np.array([62]))
    assert ids[scores >= 0].tolist() == [63, 62] and n_scored_blocks == 1
    assert index.search(*query, 20, floors=np.array([64]))[2] == 0


def test_external_queries_break_ties_by_id_across_segments(spark):
    vectors_df = spark.range(0, 6000, 500).selectExpr(
        "id AS vec_id", "array(1) AS vector"
    )
    queries_df = spark.range(100_000, 110_000, 250).selectExpr(
        "id AS vec_id", "array(3) AS vector"
    )
    result_df = search_top_k(vectors_df, queries_df, k=2, segment_rows=1, batch_rows=16)
    assert sorted(result_df.groupBy("rank", "vec_id", "score").count().collect()) == [
        (1, 0, 3, 40),
        (2, 500, 3, 40),
    ]


def test_scores_are_exact_beyond_double_precision():
    vectors = np.array([[2**30, last] for last in (1, 3, 2)])
    ids, scores, _ = BlockIndex.build(np.arange(3), vectors, 2).search(
        np.array([-1]), np.array([[2**30, 1]]), 3
    )
    assert ids.tolist() == [[1, 2, 0]] and (scores - 2**60).tolist() == [[3, 2, 1]]


def test_batched_queries_match_brute_force(monkeypatch):
    monkeypatch.setattr("gridweek.llm.block_search._MATRIX_VALUES", 100)
    vectors = np.random.default_rng(1).integers(-2, 3, (500, 3))
    ids, _, _ = BlockIndex.build(np.arange(500), vectors, 3).search(
        np.arange(60), vectors[:60], 10
    )
    scores = vectors[:60] @ vectors.T - 10**9 * np.eye(60, 500, dtype=np.int64)
    assert np.array_equal(ids, np.argsort(-scores, axis=1, kind="stable")[:, :10])


def test_block_index_raises_on_score_overflow():
    large_vectors = np.full((2, 1), 2**32)
    with pytest.raises(OverflowError):
        BlockIndex.build(np.arange(2), large_vectors, 2).search(
            np.arange(2), large_vectors, 1
        )
