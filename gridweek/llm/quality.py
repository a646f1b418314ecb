"""Rank documents by quality with a Bradley-Terry model, and reject those below a corpus quantile.

A text's strength is a weighted sum of its features. The probability that one text is preferred to another is
the logistic function of their strength difference (Bradley and Terry, 1952), so the weights are fitted by
logistic regression on feature differences.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    expr,
    floor,
    xxhash64,
    zeroifnull,
)

from gridweek.llm.quality_features import (
    N_FEATURES,
    N_SUMMARY_STATS,
    extract_text_features,
)
from gridweek.llm.support.descent import minimize
from gridweek.llm.support.frames import StagingArea, deduplicate_by_id, exclude_ids
from gridweek.llm.support.ragged import Ragged, map_chunks
from gridweek.storage.workspace import stage


@dataclass(frozen=True)
class QualityRanker:
    """A fitted Bradley-Terry model that uses text features only."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 40_000,
        penalty: float = 1e-3,
        max_steps: int = 500,
    ) -> Self:
        """Fit the model on at most ``max_pairs`` (``winner_id``, ``loser_id``) rows, sampled by hash.

        Pairs that reference an unknown document are ignored. If no pairs remain, all texts get the same strength.
        """
        valid_pairs = preferences.selectExpr(
            "cast(winner_id AS long)", "cast(loser_id AS long)"
        ).dropna()
        pairs = np.column_stack(
            valid_pairs.orderBy(xxhash64("winner_id", "loser_id"))
            .limit(max_pairs)
            .toArrow()
            .columns
        )
        ids, features = _collect_features(docs, np.unique(pairs))
        winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
        if not len(winners):
            return cls(np.zeros(N_FEATURES))
        # Standardize only the summary statistics, so the many byte and word frequencies are regularized more strongly.
        scales = np.ones(N_FEATURES)
        scales[:N_SUMMARY_STATS] = features[:, :N_SUMMARY_STATS].std(axis=0) + 0.05
        features = features / scales

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            strengths = features @ weights
            margins = strengths[winners] - strengths[losers]
            residuals = np.exp(-np.logaddexp(0, margins)) / len(margins)
            strength_grads = np.bincount(losers, residuals, len(ids)) - np.bincount(
                winners, residuals, len(ids)
            )
            loss = np.logaddexp(0, -margins).mean() + penalty / 2 * (weights @ weights)
            return loss, strength_grads @ features + penalty * weights

        return cls(minimize(objective, N_FEATURES, max_steps) / scales)

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``strength`` for each input row. Null or empty text has strength 0."""

        def score_batch(batch: pa.RecordBatch) -> tuple:
            return batch["doc_id"], (
                extract_text_features(batch["text"]) * self.weights
            ).sum(axis=1)

        return map_chunks(
            docs.select("doc_id", "text"), score_batch, "doc_id long, strength double"
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A quality classifier trained on ``labels`` (``doc_id``, ``quality``), where 1 is preferred to 0.

    Up to ``max_per_label`` documents per class are sampled and paired ``pairings`` times. The threshold is the
    ``reject_share`` quantile of all document strengths, estimated from a histogram with bin width ``resolution``.
    If ``reject_share`` is None, the threshold maximizes accuracy on the labels. Documents with equal strength
    always get the same prediction.

    Labels that are null or reference an unknown document are ignored; nothing is rejected unless both classes are
    present. Null text is scored as empty, and long text is not truncated. Rows with a null id are dropped, and ids
    are deduplicated. Other columns do not affect the score, and empty input returns no rows.
    """

    reject_share: float | None = None
    accept_score: float = 0.7
    max_per_label: int = 5000
    pairings: int = 8
    resolution: float = 0.001

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``score`` and ``accepted`` for each document.

        The score, from 0 to 1, is the probability of being preferred to a fixed reference strength, calibrated
        so that the threshold maps to ``accept_score``.
        """
        return self._score(deduplicate_by_id(docs), labels)

    def keep_accepted(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the accepted documents with all their columns unchanged."""
        docs = deduplicate_by_id(docs)
        return exclude_ids(docs, self._score(docs, labels).where("NOT accepted"))

    def _score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        with StagingArea(docs.sparkSession, "quality") as staging:
            valid_labels = labels.select("doc_id", "quality").where("quality IN (0, 1)")
            labels = staging.stage(
                valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            )
            ranker = QualityRanker.fit(
                docs, self._preferences(labels), self.max_per_label * self.pairings
            )
            strengths = stage(ranker.strengths(docs), "quality")
            reference = self._threshold(strengths, labels) - math.log(
                self.accept_score / (1 - self.accept_score)
            )
        scored = strengths.withColumn(
            "score", 1 / (1 + exp(reference - col("strength")))
        )
        return scored.withColumn("accepted", col("score") >= self.accept_score)

    def _preferences(self, labels: DataFrame) -> DataFrame:
        """Build preference pairs by zipping positive and negative samples, rotating the negatives by one each round."""

        def sample_ids(quality: int) -> np.ndarray:
            ids = labels.where(col("quality") == quality).selectExpr(
                "cast(doc_id AS long)"
            )
            return (
                ids.orderBy(xxhash64("doc_id"))
                .limit(self.max_per_label)
                .toArrow()["doc_id"]
                .to_numpy()
            )

        pos_ids, neg_ids = sample_ids(1), sample_ids(0)
        shifts, indices = np.indices(
            (
                self.pairings,
                max(len(pos_ids), len(neg_ids)) if len(pos_ids) and len(neg_ids) else 0,
            )
        )
        pairs = {
            "winner_id": pos_ids.take(indices, mode="wrap"),
            "loser_id": neg_ids.take(indices + shifts, mode="wrap"),
        }
        return labels.sparkSession.createDataFrame(
            pa.table({name: ids.reshape(-1) for name, ids in pairs.items()})
        )

    def _threshold(self, strengths: DataFrame, labels: DataFrame) -> float:
        """Return the midpoint between the highest rejected strength and the lowest accepted strength.

        Features are bounded, so the number of histogram bins depends on the weights, not on the corpus size.
        """
        label_votes = labels.groupBy("doc_id").agg(
            expr("sum(1 - 2 * quality) AS against")
        )
        bins = strengths.join(label_votes, "doc_id", "left").groupBy(
            floor(col("strength") / self.resolution)
        )
        histogram = bins.agg(
            F.min("strength"),
            F.max("strength"),
            count("*"),
            zeroifnull(F.sum("against")),
        )
        _, bin_mins, bin_maxes, counts, net_negatives = (
            np.array(sorted(histogram.collect())).reshape(-1, 5).T
        )
        if len(counts) < 2:
            return float(bin_mins.sum()) - 1
        lower = np.append(bin_mins[0] - 2, bin_maxes)
        upper = np.append(bin_mins, bin_maxes[-1] + 2)
        if self.reject_share is None:
            split_index = np.lexsort(
                (upper - lower, np.append(0, np.cumsum(net_negatives)))
            )[-1]
        else:
            split_index = np.abs(
                np.append(0, np.cumsum(counts)) / counts.sum() - self.reject_share
            ).argmin()
        return float(lower[split_index] + upper[split_index]) / 2


def _collect_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and features of the documents that match a bounded list of ids, sorted by id."""

    def featurize_batch(batch: pa.RecordBatch) -> tuple:
        flat_features = extract_text_features(batch["text"]).reshape(-1)
        return (
            batch["doc_id"],
            Ragged(
                flat_features, N_FEATURES * np.arange(batch.num_rows + 1)
            ).to_lists(),
        )

    requested_ids = broadcast(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": ids.astype(np.int64)}))
    )
    sample = docs.select("doc_id", "text").join(requested_ids, "doc_id", "left_semi")
    table = (
        map_chunks(sample, featurize_batch, "doc_id long, features array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    return table["doc_id"].to_numpy(), Ragged.of(table["features"]).values.reshape(
        -1, N_FEATURES
    )
