"""Tests for the built-in queries on the sample corpus."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from gridweek.llm import queries, queries_sql
from gridweek.llm.corpus import read_corpus
from tests.support import assert_same_rows, run_sql, to_pandas

REFERENCE_SQL = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


@pytest.fixture(scope="module")
def folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(
        to_pandas(query(spark, folder)), run_sql(folder, REFERENCE_SQL[query])
    )


def test_quality_accuracy_on_held_out_documents(spark, folder):
    held_out_df = queries.compute_quality_scores(spark, folder).where("held_out")
    labelled_df = held_out_df.join(read_corpus(spark, folder, "labels"), "doc_id")
    assert labelled_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97


def test_toxicity_recall_on_held_out_documents(spark, folder):
    held_out_df = queries.toxicity_scores(spark, folder).where("held_out")
    labelled_df = held_out_df.join(read_corpus(spark, folder, "labels"), "doc_id")
    recall_by_label = dict(
        labelled_df.groupBy("toxic").agg(expr("avg(int(predicted = toxic))")).collect()
    )
    assert recall_by_label[0] >= 0.97 and recall_by_label[1] >= 0.6
