"""Tests for toxicity scoring. All toxic words are made up."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from gridweek.llm.gru import BiGru
from gridweek.llm.support.ragged import Ragged
from gridweek.llm.toxicity import ToxicityScorer
from gridweek.llm.toxicity_model import (
    Windows,
    extract_char_ngrams,
    tokenize_normalized,
)
from gridweek.llm.toxicity_training import (
    TrainingConfig,
    _backprop_max_pool,
    logits_to_probabilities,
)
from tests.llm.corpora import collect_by_id, documents, prose, with_edge_case_texts

TOXIC_WORDS = ("zorkwit", "skrumpf", "pixvurk", "jubjakk")
FAST_TRAINING = TrainingConfig(window_words=32, stride_words=24, steps=80)


def abusive(
    generator: random.Random, n_words: int, words: tuple[str, ...] = TOXIC_WORDS
) -> str:
    tokens = prose(generator, n_words).split()
    for _ in range(3):
        tokens.insert(generator.randint(0, len(tokens)), generator.choice(words))
    return " ".join(tokens)


def make_labelled_texts(n_texts: int, seed: int) -> dict[int, str]:
    """Generate texts keyed by document ID. Texts whose ID is a multiple of 5 are toxic."""
    rng = random.Random(seed)
    return {
        doc_id: (prose if doc_id % 5 else abusive)(rng, rng.randint(5, 120))
        for doc_id in range(n_texts)
    }


def labels(spark, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.selectExpr("*", "'other' AS text")


def reference_logit(network: BiGru, inputs: np.ndarray) -> float:
    """Compute the logit for a single window, one word at a time, using the standard GRU and attention equations."""
    outputs = []
    for direction, step in enumerate((1, -1)):
        state = np.zeros(network.from_state.shape[-1])
        states = []
        for embedding in inputs[::step]:
            input_proj = np.split(
                network.from_input[direction] @ embedding
                + network.gate_bias[direction, :, 0],
                3,
            )
            hidden_proj = np.split(network.from_state[direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states.append(state)
        outputs.append(states[::step])
    states = np.hstack(outputs)
    weights = np.exp(states @ network.attention)
    return float(weights @ states @ network.readout / weights.sum() + network.bias[0])


@pytest.fixture(scope="module")
def scorer(spark) -> ToxicityScorer:
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (10**9, 1),
    ]
    return ToxicityScorer.fit(
        documents(spark, make_labelled_texts(400, 0)),
        labels(spark, label_rows),
        FAST_TRAINING,
    )


def test_gradient_matches_finite_differences_of_reference_network():
    rng = np.random.default_rng(0)
    network = BiGru(
        *(rng.normal(0, 0.7, weights.shape) for weights in BiGru.random(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 3))
    lengths = np.array([5, 1, 3])
    logit_grads = rng.normal(size=3)

    def loss() -> float:
        return logit_grads @ [
            reference_logit(network, inputs[:length, :, window])
            for window, length in enumerate(lengths)
        ]

    logits, backward = network.traced(inputs, np.arange(5)[:, None] < lengths)
    param_grads, input_grads = backward(logit_grads)
    assert logit_grads @ logits == pytest.approx(loss())
    for values, gradient in zip([*network, inputs], [*param_grads, input_grads]):
        for index in np.ndindex(values.shape):
            base_loss = loss()
            values[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (loss() - base_loss) / 1e-7, abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    windows = Windows.over(
        Ragged.from_rows([[0] * n for n in (0, 3, 4, 5, 11)], np.int32),
        width=4,
        stride=3,
    )
    assert (
        list(windows.starts) == [0, 3, 7, 8, 12, 15, 18, 19]
        and list(windows.lengths) == [3] + [4] * 7
    )
    with pytest.raises(ValueError, match="overlap"):
        TrainingConfig(window_words=8, stride_words=8)


def test_text_logit_is_max_of_window_logits(scorer):
    model = scorer.model
    texts = list(make_labelled_texts(12, 1).values())
    for text, logit in zip(texts, model.worst_windows(pa.array(texts))[0]):
        codes, unique_words = tokenize_normalized(pa.array([text])).coded()
        inputs = model.embedded(
            model.word_rows(unique_words), model.ngram_rows(unique_words)
        )[codes.values]
        last_start = max(len(inputs) - 32, 0)
        window_logits = [
            reference_logit(model.network, inputs[start : start + 32])
            for start in (*range(0, last_start, 24), last_start)
        ]
        assert logit == pytest.approx(max(window_logits), abs=1e-3)


def test_scores_are_independent_of_batching(scorer):
    texts = pa.array(make_labelled_texts(100, 6).values())
    unbatched = [
        scorer.model.worst_windows(texts[row : row + 1])[0][0]
        for row in range(len(texts))
    ]
    assert list(scorer.model.worst_windows(texts)[0]) == unbatched


def test_drop_toxic_is_accurate_on_unseen_documents(spark, scorer):
    texts = make_labelled_texts(500, 2)
    retained = collect_by_id(scorer.drop_toxic(documents(spark, texts)), "score")
    assert (
        set(retained.values()) == {("score",)}
        and len(set(retained) ^ {doc_id for doc_id in texts if doc_id % 5}) <= 2
    )


def test_char_ngrams_detect_out_of_vocabulary_variants(scorer):
    rng = random.Random(3)
    variants = ("ZORKWITS!", "skrumpfs", "(pixvurks)", "jubjakks,")
    texts = pa.array([abusive(rng, 20, variants) for _ in range(50)])
    assert (
        np.mean(logits_to_probabilities(scorer.model.worst_windows(texts)[0]) >= 0.3)
        >= 0.9
    )


@pytest.mark.parametrize("seed", range(10, 15))
def test_detects_known_stems_with_long_suffixes_across_seeds(seed):
    texts = make_labelled_texts(400, seed)
    rng = random.Random(seed)
    model = replace(FAST_TRAINING, seed=seed).fit(
        pa.array(texts.values()), np.arange(400) % 5 == 0, 0.2
    )
    variants = ("zorkwittedness", "skrumpfungen", "pixvurkísimo", "jubjakkerie")
    held_out = [abusive(rng, 20, variants) for _ in range(100)] + [
        prose(rng, 99) for _ in range(100)
    ]
    recall, false_positive_rate = (
        (logits_to_probabilities(model.worst_windows(pa.array(held_out))[0]) >= 0.3)
        .reshape(2, -1)
        .mean(axis=1)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.02


def test_char_ngrams_do_not_cross_word_boundaries():
    words = [word.encode() for word in ("a", "né", "😀", "unquestionably")]
    ngrams = extract_char_ngrams(pa.array(words))
    for word, word_ngrams in zip(words, np.split(ngrams.values, ngrams.offsets[1:-1])):
        padded = b" " + word + b" "
        prefixes = [padded[:size] for size in (4, 6, 7, 8)]
        sliding = [
            padded[start : start + size]
            for start in range(len(word))
            for size in (3, 5)
        ]
        assert [
            ngram.to_bytes(8, "little").lstrip(b"\0") for ngram in word_ngrams.tolist()
        ] == prefixes + sliding


def test_max_pool_backprop_routes_updates_to_argmax_ngrams():
    ngrams = Ragged.from_rows([[0, 1, 2], [0, 3], [3]], np.int64)
    rows, updates = _backprop_max_pool(
        np.array([0.0, 2.0, 2.0, -1.0]), ngrams, np.array([1.0, 3.0, 5.0])
    )
    assert list(zip(rows, updates)) == [(1, 0.5), (2, 0.5), (0, 3), (3, 5)]


def test_model_learns_word_order():
    rng = random.Random(4)
    is_toxic = np.arange(600) % 2 == 0
    phrases = np.where(is_toxic, "you zork it", "it zork you")
    texts = pa.array(
        [f"{prose(rng, 3)} {phrase} {prose(rng, 3)}" for phrase in phrases]
    )
    model = replace(FAST_TRAINING, steps=400).fit(texts[:500], is_toxic[:500], 0.5)
    assert np.mean((model.worst_windows(texts[500:])[0] > 0) == is_toxic[500:]) >= 0.95


def test_flags_toxic_passage_at_end_of_long_text_but_not_edge_case_rows(spark, scorer):
    rng = random.Random(5)
    long_text = f"{prose(rng, 50_000)} {abusive(rng, 8)}"
    texts = with_edge_case_texts([long_text, "?!", long_text])
    rows = scorer.score(documents(spark, texts)).collect()

    assert len(rows) == len(texts) + 2
    for row in (row for row in rows if row.doc_id is not None):
        text = texts[row.doc_id]
        assert (
            (row.score >= 0.3) == (text == long_text)
            and (row.score == 0) == (row.n_windows == 0)
            and row.score <= 1
        )
        if text == long_text:
            assert (
                sum(
                    map(
                        text.encode()[row.worst_start : row.worst_end].decode().count,
                        TOXIC_WORDS,
                    )
                )
                >= 2
            )


def test_fit_respects_size_limits_and_is_independent_of_ids_and_partitioning(
    spark, scorer
):
    texts = make_labelled_texts(400, 0)
    labels_df = labels(
        spark, [(-doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    docs = documents(
        spark, {-doc_id: text for doc_id, text in texts.items()}
    ).repartition(5)
    assert np.array_equal(
        ToxicityScorer.fit(docs, labels_df, FAST_TRAINING).model.word_vectors,
        scorer.model.word_vectors,
    )

    assert (
        len(
            ToxicityScorer.fit(
                docs, labels_df, replace(FAST_TRAINING, steps=1, max_ngrams=99)
            ).model.ngram_vectors
        )
        == 100
    )
    full_vocab_config = replace(FAST_TRAINING, steps=1, min_texts_per_word=1)
    for limit in ({"max_texts_per_label": 2}, {"max_bytes_per_label": 2000}):
        assert (
            0
            < len(
                ToxicityScorer.fit(
                    docs, labels_df, full_vocab_config, **limit
                ).model.vocabulary
            )
            < 500
        )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_falls_back_to_class_prior_when_either_class_has_no_words(
    spark, known, score
):
    docs = documents(spark, {1: "some words", 2: None})
    scored_df = (
        ToxicityScorer.fit(docs, labels(spark, known)).score(docs).dropna().distinct()
    )
    assert collect_by_id(scored_df, "score") == {1: (score,), 2: (0,)}


def test_empty_table_returns_no_rows(spark):
    docs = documents(spark, {})
    assert ToxicityScorer.fit(docs, labels(spark, [(1, 1)])).score(docs).count() == 0
