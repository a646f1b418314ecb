import random
from itertools import product

import numpy as np
import pytest

from gridweek.llm.hilbert_shards import HilbertShards, hilbert_index
from gridweek.llm.support.words import stored_size
from tests.llm.corpora import collect_by_id, documents, prose, with_edge_case_texts


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_contiguous_ranges_covering_all_rows(spark, tmp_path):
    rng = random.Random(5)
    texts = with_edge_case_texts(
        [prose(rng, n % 40) for n in range(120)] + ["tie"] * 100
    )
    HilbertShards.write(
        documents(spark, texts),
        str(tmp_path),
        ["source", "lang", "n_chars"],
        n_shards=8,
    )
    actual = collect_by_id(
        HilbertShards.open(spark, str(tmp_path)).read(),
        "curve_index",
        "shard",
        "slot",
        "text",
        "file",
    )
    assert {doc_id: row[3:] for doc_id, row in actual.items()} == {
        doc_id: (text, "file") for doc_id, text in texts.items()
    }
    shard_sizes = np.bincount([row[1] for row in actual.values()])
    assert len(shard_sizes) == 8 and np.ptp(shard_sizes) <= 1
    in_curve_order = [
        actual[doc_id][1:3]
        for doc_id in sorted(actual, key=lambda doc_id: (actual[doc_id][0], doc_id))
    ]
    assert in_curve_order == [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]


def test_curve_index_matches_rank_based_reference(spark, tmp_path):
    rng = random.Random(6)
    docs_df = documents(
        spark, with_edge_case_texts([prose(rng, n % 90) for n in range(200)])
    )
    rows = (
        HilbertShards.write(
            docs_df, str(tmp_path), ["source", "n_chars"], n_shards=4, bits=5
        )
        .read()
        .collect()
    )

    def assign_cells(values: list) -> list[int]:
        """Map each value to the grid cell containing its midrank, with nulls sorted first."""
        sorted_values = sorted(values, key=lambda value: (value is not None, value))
        return [
            (2 * sorted_values.index(value) + sorted_values.count(value))
            * 32
            // (2 * len(values))
            for value in values
        ]

    expected = hilbert_index(
        np.array(
            [
                assign_cells([row[name] for row in rows])
                for name in ("source", "n_chars")
            ]
        ),
        5,
    )
    assert [row.curve_index for row in rows] == expected.tolist()


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "id % 32 AS x", "exp(id div 32) AS y", "repeat('a', 9) AS text"
    )
    shards = HilbertShards.write(
        grid_df, str(tmp_path), ["x", "y"], n_shards=16, weight=stored_size("text")
    )
    for range_filter in ({"x": (8, 15)}, {"y": (0.0, 1100.0)}):
        assert shards.files(range_filter).select("shard").distinct().count() == 4
        assert shards.read(range_filter).count() == 256


def test_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        HilbertShards.open(spark, str(tmp_path))
    assert (
        HilbertShards.write(documents(spark, {}), str(tmp_path), ["lang"], n_shards=8)
        .read()
        .collect()
        == []
    )
