"""Score documents for toxicity by running a bidirectional recurrent network over all their overlapping windows.

A document's score is its maximum window score, so an abusive passage is not diluted by long, harmless text around it.
Training needs only a bounded sample of labelled texts, and scoring is a single pass without a shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from gridweek.llm.support.frames import StagingArea, deduplicate_by_id, exclude_ids
from gridweek.llm.support.ragged import map_chunks
from gridweek.llm.support.words import stored_size
from gridweek.llm.toxicity_model import ToxicityModel
from gridweek.llm.toxicity_training import TrainingConfig, logits_to_probabilities
from gridweek.storage.workspace import stage

_SCORES_SCHEMA = (
    "doc_id long, score double, worst_start long, worst_end long, n_windows long"
)


@dataclass(frozen=True)
class ToxicityScorer:
    """A trained toxicity classifier. Text is its only input, and its size is bounded by that of the training sample."""

    model: ToxicityModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        max_texts_per_label: int = 3000,
        max_bytes_per_label: int = 8 << 20,
    ) -> Self:
        """Train on ``labels``, which has the columns ``doc_id`` and ``toxic`` (1 or 0).

        Whole texts are sampled by a hash of their id, subject to both per-label limits, and then deduplicated.
        Labels that are null or match no document are ignored, and a document with both labels counts as toxic.
        Unless both classes occur, every text with words scores the fraction of toxic labels (0 if there are none).
        """
        with StagingArea(docs.sparkSession, "toxicity") as staging:
            valid_labels = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
            doc_labels = valid_labels.groupBy("doc_id").agg(
                (F.max("toxic") == 1).alias("toxic")
            )
            matched_labels = staging.stage(
                doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            )
            toxic_fraction = (
                matched_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
            )
            sample = _sample_training_data(
                docs, matched_labels, max_texts_per_label, max_bytes_per_label, staging
            )
        return cls(
            training.fit(
                sample["text"].combine_chunks(),
                sample["toxic"].to_numpy(),
                toxic_fraction,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, the most toxic window's span and ``n_windows`` for each input row.

        ``worst_start`` and ``worst_end`` are 0-based UTF-8 byte offsets, end-exclusive; ties go to the first
        window. A text that is null or has no words has no windows and scores 0. Long texts are not truncated. Rows
        with null or duplicate ids are scored like any other. Other columns are ignored, and an empty input
        returns no rows.
        """

        def score_chunk(chunk: pa.RecordBatch) -> tuple:
            logits, *window_columns = self.model.worst_windows(chunk["text"])
            return chunk["doc_id"], logits_to_probabilities(logits), *window_columns

        return map_chunks(docs.select("doc_id", "text"), score_chunk, _SCORES_SCHEMA)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the documents that score below ``threshold``, deduplicated by id and with all their columns."""
        docs = deduplicate_by_id(docs)
        return exclude_ids(
            docs, stage(self.score(docs).where(col("score") >= threshold), "toxic")
        )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int,
    max_bytes: int,
    staging: StagingArea,
) -> pa.Table:
    """Sample distinct (``text``, ``toxic``) training pairs, sorted so that their order does not depend on the ids."""
    sample_order = xxhash64("doc_id"), "doc_id"
    non_toxic, toxic = (
        labels.where(col("toxic") == label).orderBy(*sample_order).limit(max_texts)
        for label in (False, True)
    )
    texts = docs.select("doc_id", col("text").cast("binary")).join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    candidates = deduplicate_by_id(staging.stage(texts))

    remaining_bytes = dict.fromkeys((False, True), max_bytes)
    selected_ids = []
    for _, doc_id, label, size in sorted(
        candidates.select(*sample_order, "toxic", stored_size("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.array(selected_ids, np.int64)})
    )
    table = candidates.join(broadcast(selected_ids_df), "doc_id", "left_semi").toArrow()
    return (
        table.group_by(["text", "toxic"])
        .aggregate([])
        .sort_by([("text", "ascending"), ("toxic", "ascending")])
    )
