import random

import numpy as np
import pyarrow as pa
import pytest

from gridweek.llm.quality import QualityClassifier, QualityRanker
from gridweek.llm.quality_features import N_SUMMARY_STATS, extract_text_features
from tests.llm.corpora import collect_by_id, documents, prose, with_edge_case_texts

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(text: str, kind: int) -> str:
    """Return a synthetic low-quality variant of the text."""
    return [text.upper(), text.replace(" ", " ~~ "), " ".join(text.split()[:1] * 60)][
        kind % 3
    ]


@pytest.fixture(scope="module")
def corpus() -> tuple[dict, dict]:
    rng = random.Random(8)
    clean_texts = [prose(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = with_edge_case_texts(
        [text if n % 5 else corrupt_text(text, n) for n, text in enumerate(clean_texts)]
    )
    return texts, {
        doc_id: int(n % 5 > 0) for n, doc_id in enumerate(texts) if n < len(clean_texts)
    }


def test_features_are_independent_of_batching(corpus):
    texts = list(corpus[0].values())[-30:]
    unbatched = np.vstack(
        [extract_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert (
        np.array_equal(extract_text_features(pa.array(texts)), unbatched)
        and np.isfinite(unbatched).all()
    )
    assert not unbatched[texts.index(None)].any()


def test_ranker_recovers_full_ranking_from_adjacent_pairs(spark):
    rng = random.Random(9)
    texts = {
        doc_id: prose(rng, 300).replace(" ", " # ", 10 * (doc_id % 20))
        for doc_id in range(120)
    }
    pairs = [(doc_id, doc_id + 1) for doc_id in range(100) if doc_id % 20 < 19] + [
        (None, 1),
        (1, 999),
    ]
    docs = documents(spark, texts)
    ranker = QualityRanker.fit(
        docs, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    held_out_strengths = collect_by_id(
        ranker.strengths(docs.where("doc_id >= 100")), "strength"
    )
    assert (
        np.corrcoef(
            sorted(held_out_strengths, key=held_out_strengths.get, reverse=True),
            range(20),
        )[0, 1]
        > 0.95
    )


def test_strengths_match_newton_fit_on_feature_differences(spark, corpus):
    texts, true_labels = corpus
    rng, ids = random.Random(10), list(true_labels)
    # Flip 10% of the preferences so that the pairs are not linearly separable.
    pairs = [rng.sample(range(len(ids)), 2) for _ in range(600)]
    pairs = np.array(
        [
            sorted(pair, key=lambda n: true_labels[ids[n]], reverse=rng.random() < 0.9)
            for pair in pairs
        ]
    )
    preferences = spark.createDataFrame(
        [(ids[a], ids[b]) for a, b in pairs], "winner_id long, loser_id long"
    )
    ranker = QualityRanker.fit(documents(spark, texts), preferences, penalty=0.1)

    features = extract_text_features(
        pa.array([texts[doc_id] for doc_id in ids])
    ).astype(float)
    scales = np.where(
        np.arange(features.shape[1]) < N_SUMMARY_STATS,
        features[np.unique(pairs)].std(axis=0) + 0.05,
        1,
    )
    differences = (features[pairs[:, 0]] - features[pairs[:, 1]]) / scales
    weights = np.zeros(len(scales))
    for _ in range(15):
        residuals = 1 / (1 + np.exp(differences @ weights))
        hessian = differences.T * (residuals * (1 - residuals)) @ differences / len(
            pairs
        ) + 0.1 * np.eye(len(scales))
        weights += np.linalg.solve(
            hessian, residuals @ differences / len(pairs) - 0.1 * weights
        )
    np.testing.assert_allclose(
        differences @ (ranker.weights * scales), differences @ weights, atol=0.02
    )


def test_classifier_is_accurate_on_unlabelled_documents(spark, corpus):
    texts, true_labels = corpus
    labels = spark.createDataFrame(
        [*list(true_labels.items())[:200], (None, 1), (7, None), (10**9, 0)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, texts)
    accepted_df = QualityClassifier().keep_accepted(docs, labels)
    assert accepted_df.columns == docs.columns
    accepted_ids = collect_by_id(accepted_df)
    assert (
        np.mean(
            [
                (doc_id in accepted_ids) == true_labels[doc_id]
                for doc_id in list(true_labels)[200:]
            ]
        )
        >= 0.99
    )


def test_reject_share_sets_quantile_threshold(spark, corpus):
    texts, true_labels = corpus
    labels = spark.createDataFrame(list(true_labels.items()), LABELS_SCHEMA)
    actual = collect_by_id(
        QualityClassifier(reject_share=0.6).score(documents(spark, texts), labels),
        "score",
        "accepted",
    )
    assert set(actual) == set(texts)
    assert all(
        0 <= score <= 1 and accepted == (score >= 0.7)
        for score, accepted in actual.values()
    )
    assert sum(not accepted for _, accepted in actual.values()) == round(
        0.6 * len(texts)
    )
    assert len({actual[doc_id] for doc_id, text in texts.items() if not text}) == 1


@pytest.mark.parametrize(
    "texts", [{}, {1: "good", 2: None, 3: "?!"}], ids=["empty table", "one label"]
)
def test_accepts_all_documents_without_training_pairs(spark, texts):
    accepted_df = QualityClassifier().keep_accepted(
        documents(spark, texts), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert set(collect_by_id(accepted_df)) == set(texts)
