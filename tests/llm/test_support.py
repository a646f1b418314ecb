import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridweek.llm.support import frames
from gridweek.llm.support.components import connected_components
from gridweek.llm.support.descent import minimize
from gridweek.llm.support.frames import StagingArea, deduplicate_by_id, exclude_ids
from gridweek.llm.support.ordering import (
    compute_balanced_ranges,
    lookup_range,
    with_running_totals,
)
from gridweek.llm.support.ragged import MAX_CHUNK_BYTES, Ragged, iter_chunks
from gridweek.llm.support.words import WordSpans
from gridweek.storage.workspace import get_shared_folder
from tests.llm.corpora import collect_by_id, with_edge_case_texts, split_words


def test_word_hashes_are_consistent_and_collision_free():
    texts = list(
        with_edge_case_texts(
            ["abcdefgh abcdefghi abcdefgh\x00 12345678abcdefgh abcdefgh12345678"]
        ).values()
    )
    hashes = WordSpans.of(Ragged.of(pa.array(["skipped", *texts]).slice(1))).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_chunks_respect_size_limit_without_splitting_texts():
    texts = [
        "a" * size
        for size in (
            10,
            3 * MAX_CHUNK_BYTES,
            0,
            MAX_CHUNK_BYTES // 2,
            MAX_CHUNK_BYTES // 2,
            MAX_CHUNK_BYTES // 2,
        )
    ]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(
        chunk.num_rows == 1 or chunk.nbytes <= MAX_CHUNK_BYTES for chunk in chunks
    )


def test_minimize_finds_minimum_and_warns_on_non_convergence(caplog):
    curvature = np.array([1.0, 30.0, 900.0])
    target = np.array([3.0, -2.0, 1.0])

    def objective(point):
        return 1 + curvature @ (point - target) ** 2, 2 * curvature * (point - target)

    assert (
        np.allclose(minimize(objective, 3, 100, tolerance=1e-12), target, atol=1e-4)
        and not caplog.text
    )
    minimize(objective, 3, 1)
    assert "not converged" in caplog.text


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (None, "d")]
    dfs = [
        spark.createDataFrame(ordered_rows, "doc_id long, row string")
        for ordered_rows in (rows, rows[::-1])
    ]
    deduped = [collect_by_id(deduplicate_by_id(df), "row") for df in dfs]
    assert deduped[0] == deduped[1] and set(deduped[0]) == {1, 2}


def test_exclude_ids_skips_broadcast_above_threshold(spark, monkeypatch):
    docs = spark.range(10).toDF("doc_id")
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 3)
    for n_dropped, is_broadcast in ((3, True), (4, False)):
        filtered_df = exclude_ids(docs, spark.range(n_dropped).toDF("doc_id"))
        assert (
            "broadcast" in filtered_df._jdf.queryExecution().optimizedPlan().toString()
        ) == is_broadcast
        assert filtered_df.count() == 10 - n_dropped


def test_running_totals_span_ranges_and_staging_tables_are_cleaned_up(spark):
    df = spark.range(300).selectExpr(
        "id AS doc_id", "least(id % 5, 2) AS lane", "id % 7 + 1 AS weight"
    )
    with StagingArea(spark, "totals") as staging:
        actual = collect_by_id(
            with_running_totals(df, ["doc_id"], staging, "lane"), "before", "total"
        )
        ranges_df = df.select(
            lookup_range(
                compute_balanced_ranges(df, ["doc_id"], 7, staging), "doc_id"
            ).alias("run"),
            "weight",
        )
    for group in range(3):
        ids = [doc_id for doc_id in range(300) if min(doc_id % 5, 2) == group]
        *prefix_sums, total = accumulate((doc_id % 7 + 1 for doc_id in ids), initial=0)
        assert [actual[doc_id] for doc_id in ids] == [
            (prefix_sum, total) for prefix_sum in prefix_sums
        ]
    range_weights = [
        row[1] for row in ranges_df.groupBy("run").agg(F.sum("weight")).collect()
    ]
    assert len(range_weights) == 7 and max(range_weights) - min(range_weights) <= 14
    assert "from_json" not in ranges_df._jdf.queryExecution().optimizedPlan().toString()
    assert not get_shared_folder(spark).names("scratch-totals")


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    with StagingArea(spark, "components") as staging:
        components_df = connected_components(
            spark.createDataFrame(edges, "doc_id long, linked_id long"), staging
        )
        expected = dict.fromkeys(range(1, 100), (0,)) | dict.fromkeys(
            [*range(501, 600), 999], (500,)
        )
        assert collect_by_id(components_df, "component_id") == expected
