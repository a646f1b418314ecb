"""Train the toxicity model on a bounded sample of labelled texts.

Labels apply to whole texts, and a text's score is the maximum over its windows. Each step scores all windows in a
mini-batch and backpropagates the logistic loss through each text's highest-scoring window to the embeddings.

With random initialization, a few hundred labels are too few to learn which words account for a text's label.
One component of each embedding is therefore initialized to the word's or n-gram's polarity: a conservative
estimate of its association with toxic texts.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridweek.llm.gru import BiGru
from gridweek.llm.support.ragged import Ragged, find_run_offsets
from gridweek.llm.toxicity_model import (
    ToxicityModel,
    extract_char_ngrams,
    tokenize_normalized,
)

_WORD_COUNT_BATCH_SIZE = 1 << 17
# Upper bound on the initial polarity, approached by features that occur only in toxic texts.
_POLARITY_SCALE = 5.0
# With this many features, some correlate with the label by chance, and any long text will contain a few of them.
# Each word is max-pooled over about twenty n-grams, so n-grams need a stricter confidence bound than words.
_WORD_STANDARD_ERRORS = 3.0
_NGRAM_STANDARD_ERRORS = 3.5


@dataclass(frozen=True)
class TrainingConfig:
    """Architecture and training hyperparameters. Training is deterministic for the same texts and settings.

    Each step treats a ``word_dropout`` fraction of words as out-of-vocabulary, forcing the model to use their n-grams.
    At most ``max_ngrams`` n-grams get an embedding, ranked by polarity and then by document frequency.
    """

    window_words: int = 128
    stride_words: int = 96
    word_size: int = 4
    ngram_size: int = 4
    hidden_size: int = 12
    min_texts_per_word: int = 2
    max_ngrams: int = 8192
    word_dropout: float = 0.15
    steps: int = 120
    texts_per_label_and_step: int = 16
    step_size: float = 0.02
    embedding_step_size: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride_words < self.window_words:
            raise ValueError(
                f"Windows must overlap, so that no phrase is only ever seen cut in two: {self}"
            )

    def fit(
        self, texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float
    ) -> ToxicityModel:
        """Train on class-balanced batches, then shift the bias to match the corpus prevalence ``toxic_prior``.

        If either class has no words, training is skipped and every window scores the prior.
        """
        rng = np.random.default_rng(self.seed)
        token_ids, unique_tokens = tokenize_normalized(texts).coded()
        model = self._untrained(token_ids, unique_tokens, is_toxic, rng)
        by_label = [
            np.flatnonzero((is_toxic == label) & (token_ids.lengths > 0))
            for label in (False, True)
        ]
        if all(map(len, by_label)):
            optimizer = _Optimizer(
                self,
                model,
                model.word_rows(unique_tokens),
                model.ngram_rows(unique_tokens),
                rng,
            )
            for step in range(self.steps):
                batch = np.concatenate(
                    [
                        rng.choice(indices, self.texts_per_label_and_step)
                        for indices in by_label
                    ]
                )
                optimizer.step(
                    token_ids.take(batch),
                    is_toxic[batch],
                    fading=min(1.0, 2 - 2 * step / self.steps),
                )
        else:
            model.network.readout[:] = 0
        with np.errstate(divide="ignore"):
            model.network.bias[:] += np.log(toxic_prior) - np.log1p(-toxic_prior)
        return model

    def _untrained(
        self,
        token_ids: Ragged,
        unique_tokens: pa.Array,
        is_toxic: np.ndarray,
        rng: np.random.Generator,
    ) -> ToxicityModel:
        words, ngrams = _deduplicate_within_rows(token_ids), extract_char_ngrams(
            unique_tokens
        )
        encoded = pa.array(ngrams.values).dictionary_encode()
        ngrams = Ragged(encoded.indices.to_numpy(), ngrams.offsets)
        batches = np.array_split(
            np.arange(len(words)), len(words.values) // _WORD_COUNT_BATCH_SIZE + 1
        )
        word_counts = _count_doc_frequency_by_label(
            [(words, is_toxic)], len(unique_tokens)
        )
        ngram_batches = (
            (_get_ngrams_per_text(words.take(batch), ngrams), is_toxic[batch])
            for batch in batches
        )
        vocab_ids = np.flatnonzero(word_counts.sum(axis=0) >= self.min_texts_per_word)
        ngram_counts = _count_doc_frequency_by_label(
            ngram_batches, len(encoded.dictionary)
        )
        polarities = _compute_polarity(*ngram_counts, _NGRAM_STANDARD_ERRORS)
        top_ngram_ids = np.lexsort((-ngram_counts.sum(axis=0), -polarities))[
            : self.max_ngrams
        ]
        return ToxicityModel(
            self.window_words,
            self.stride_words,
            vocabulary=unique_tokens.take(vocab_ids),
            word_vectors=_init_embeddings(
                _compute_polarity(*word_counts, _WORD_STANDARD_ERRORS)[vocab_ids],
                self.word_size,
            ),
            ngram_vocabulary=encoded.dictionary.take(top_ngram_ids),
            ngram_vectors=_init_embeddings(polarities[top_ngram_ids], self.ngram_size),
            network=BiGru.random(
                self.word_size + self.ngram_size, self.hidden_size, rng
            ),
        )


class _Optimizer:
    """Update a model in place, using Adam (Kingma and Ba, 2015) for the network weights.

    Embeddings use plain SGD, since Adam would update a word seen only once as much as an informative one.
    """

    def __init__(
        self,
        settings: TrainingConfig,
        model: ToxicityModel,
        word_rows: np.ndarray,
        ngrams: Ragged,
        rng: np.random.Generator,
    ):
        self._settings = settings
        self._model = model
        self._word_rows = word_rows
        self._ngrams = ngrams
        self._moments = [
            np.zeros((2, *weights.shape), weights.dtype) for weights in model.network
        ]
        self._dice, self._n_steps = rng, 0

    def step(self, texts: Ragged, is_toxic: np.ndarray, fading: float) -> None:
        model = self._model
        unique_ids, local_ids = np.unique(texts.values, return_inverse=True)
        is_dropped = self._dice.random(len(unique_ids)) < self._settings.word_dropout
        word_rows = np.where(
            is_dropped, len(model.vocabulary), self._word_rows[unique_ids]
        )
        ngrams = self._ngrams.take(unique_ids)
        embeddings = model.embedded(word_rows, ngrams)
        windows = model.windows(texts)
        word_indices, mask = windows.words(
            windows.highest(model.window_logits(windows, local_ids, embeddings))
        )
        logits, backward = model.network.traced(
            embeddings[local_ids[word_indices]].mT, mask
        )
        network_grads, input_grads = backward(
            (logits_to_probabilities(logits) - is_toxic) / len(logits)
        )
        self._move_network(network_grads, fading * self._settings.step_size)
        updates = -fading * self._settings.embedding_step_size * input_grads.mT[mask]
        active_ids = local_ids[word_indices[mask]]
        self._move_embeddings(word_rows[active_ids], ngrams.take(active_ids), updates)

    def _move_network(self, gradients: BiGru, step_size: float) -> None:
        self._n_steps += 1
        for weights, gradient, (first_moment, second_moment) in zip(
            self._model.network, gradients, self._moments
        ):
            first_moment += (gradient - first_moment) * max(0.1, 1 / self._n_steps)
            second_moment += (gradient * gradient - second_moment) * max(
                0.01, 1 / self._n_steps
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _move_embeddings(
        self, word_rows: np.ndarray, ngrams: Ragged, updates: np.ndarray
    ) -> None:
        word_updates, ngram_updates = np.hsplit(updates, [self._settings.word_size])
        np.add.at(self._model.word_vectors, word_rows, word_updates)
        for component, update in zip(self._model.ngram_vectors.T, ngram_updates.T):
            np.add.at(component, *_backprop_max_pool(component, ngrams, update))


def logits_to_probabilities(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _init_embeddings(polarities: np.ndarray, size: int) -> np.ndarray:
    """Build an embedding table with the polarities as its first component, plus an out-of-vocabulary row."""
    embeddings = np.zeros((len(polarities) + 1, size), np.float32, order="F")
    embeddings[:-1, 0] = polarities
    return embeddings


def _backprop_max_pool(
    component: np.ndarray, ngrams: Ragged, updates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's argmax n-grams and their updates. Ties split the word's update equally."""
    values = component[ngrams.values]
    word_indices = ngrams.owners
    max_indices = np.flatnonzero(
        values == np.maximum.reduceat(values, ngrams.offsets[:-1])[word_indices]
    )
    split_updates = updates / np.bincount(
        word_indices[max_indices], minlength=len(updates)
    ).astype(updates.dtype)
    return ngrams.values[max_indices], split_updates[word_indices[max_indices]]


def _deduplicate_within_rows(rows: Ragged) -> Ragged:
    keys = np.sort(rows.owners << 32 | rows.values)
    keys = keys[find_run_offsets(keys)[:-1]]
    return Ragged(
        keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(rows) + 1))
    )


def _get_ngrams_per_text(words: Ragged, ngrams: Ragged) -> Ragged:
    """Return the distinct n-grams of each text."""
    word_ngrams = ngrams.take(words.values)
    return _deduplicate_within_rows(
        Ragged(word_ngrams.values, word_ngrams.offsets[words.offsets])
    )


def _count_doc_frequency_by_label(
    batches: Iterable[tuple[Ragged, np.ndarray]], n_features: int
) -> np.ndarray:
    """Count the clean and the toxic texts that contain each feature."""
    counts = np.zeros((2, n_features), np.int64)
    for features, is_toxic in batches:
        np.add.at(
            counts.reshape(-1),
            features.values + n_features * is_toxic[features.owners],
            1,
        )
    return counts


def _compute_polarity(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, z_score: float
) -> np.ndarray:
    """Score how far the Wilson lower bound of each feature's toxic rate exceeds the base rate over all features."""
    total_counts = clean_counts + toxic_counts
    z_squared = z_score**2
    spread = np.sqrt(
        toxic_counts * clean_counts / np.maximum(total_counts, 1) + z_squared / 4
    )
    lower_bound = (toxic_counts + z_squared / 2 - z_score * spread) / (
        total_counts + z_squared
    )
    base_rate = toxic_counts.sum() / (total_counts.sum() + 1)
    return _POLARITY_SCALE * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
